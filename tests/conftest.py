"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.catalog import TABLE_NAMES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf* table sets")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[*]")
               .appName("crashlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch() -> str:
    """A fresh local folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per crash table of ``folder``, and per table of its supplement."""
    con = duckdb.connect()
    supplement = [name.replace("crash_", "supp_") for name in TABLE_NAMES]
    for name in (*TABLE_NAMES, *supplement, "supp_crashes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    rows = sorted((tuple(_normal(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    return list(rel.columns), rows


def assert_same_as_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame holds the same columns and the same multiset of rows as the SQL."""
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A crash table with the declared schema; columns not given are NULL."""
    from crashlens.sources.catalog import SCHEMAS

    schema = SCHEMAS[name]
    data = [tuple(r.get(c) for c in schema.names) for r in rows]
    return spark.createDataFrame(data, schema)
