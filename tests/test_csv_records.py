"""CSV files read in many blocks hold the same records as when one task reads them whole."""

from __future__ import annotations

import os
import random

import pytest

from conftest import rows_of, table
from crashlens.sources.csv import read_csv, read_written_csv, write_single_csv
from crashlens.sources.csv_records import csv_records, files_to_join, read_csv_records

SCHEMA = "crash_id bigint, damaged_property string, note string"


@pytest.fixture
def small_blocks(spark):
    """File blocks of 64 bytes, so that records reach over many of them."""
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_same_rows_as_one_task(spark, scratch, small_blocks):
    draw = random.Random(4)
    odd = ["", None, "\n", "a\nb", 'say "hi"', '"', ",", " x ", "é\r\ny", "\n" * 40, "long " * 60, "plain"]
    rows = [(i, draw.choice(odd), draw.choice(odd)) for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    for part, some in enumerate([frame.where("crash_id < 250"), frame.where("crash_id >= 250"),
                                 frame.limit(0)]):
        write_single_csv(some, f"{scratch}/in/{part}")
    path = f"{scratch}/in/*"
    assert csv_records(spark, path).rdd.getNumPartitions() > 50
    found = read_csv_records(spark, path, frame.schema)
    assert rows_of(found) == rows_of(read_csv(spark, path, frame.schema, multiLine="true"))
    assert found.count() == 400


def test_headers_and_line_ends_of_other_systems(spark, scratch, small_blocks):
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/x.csv", "w", newline="") as file:  # made up for this test
        file.write('crash_id,"a header\r\nof ' + "many " * 30 + 'words",note\r\n')
        file.write('1,"two\r\nlines",x\r\n\r\n2,,"y"\r\nbad,z\r\n3,"' + "q\r\n" * 50 + '",end')
    rows = spark.createDataFrame([], SCHEMA).schema
    assert rows_of(read_csv_records(spark, f"{scratch}/x.csv", rows)) == sorted([
        (1, "two\r\nlines", "x"), (2, None, "y"), (3, "q\r\n" * 50, "end"), (None, "z", None)],
        key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


def test_only_files_with_longer_records_are_joined(spark, scratch):
    texts = {"plain": ['say "hi"', " x ", None], "lines": ["a\nb", "c", ""]}
    frames = {name: spark.createDataFrame([(i, t, "end") for i, t in enumerate(some)], SCHEMA)
              for name, some in texts.items()}
    for name, frame in frames.items():
        write_single_csv(frame, f"{scratch}/in put/{name}")
    schema, path = frames["plain"].schema, f"{scratch}/in put"
    assert ["/lines/" in file for file in files_to_join(spark, f"{path}/*")] == [True]
    found = read_csv_records(spark, f"{path}/*", schema)
    assert rows_of(found) == rows_of(read_csv(spark, f"{path}/*", schema, multiLine="true"))
    plain = read_csv_records(spark, f"{path}/plain", schema)
    assert "MapInArrow" not in plain._jdf.queryExecution().toString()


def test_reports_keep_empty_texts_apart_from_nulls(spark, scratch):
    rows = table(spark, "crash_damages", [
        {"crash_id": 1, "damaged_property": ""}, {"crash_id": 2}, {"damaged_property": " a\n\"b\" "}])
    write_single_csv(rows, scratch)
    assert rows_of(read_written_csv(spark, scratch, rows.schema)) == rows_of(rows)
