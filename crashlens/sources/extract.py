"""Take in an extract as it is delivered: six CSV files under their own names."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.cleaning import clean_numeric
from crashlens.sources.catalog import NUMERIC_TEXT_COLUMNS, SCHEMAS, table_path
from crashlens.sources.csv import read_csv
from crashlens.sources.csv_records import read_csv_records

# Delivered file name -> the crash table it holds.
EXTRACT_FILES: dict[str, str] = {
    "Units_use.csv": "crash_units",
    "Primary_Person_use.csv": "crash_persons",
    "Charges_use.csv": "crash_charges",
    "Damages_use.csv": "crash_damages",
    "Endorse_use.csv": "crash_endorsements",
    "Restrict_use.csv": "crash_restrictions",
}


def import_extract(spark: SparkSession, extract: str, folder: str,
                   parallel: int = 3, split_files: bool = True) -> DataFrame:
    """Write the extract's files as typed Parquet tables to ``folder``; report the rows.

    Columns are bound by position to the declared schemas, and numeric text is
    cleaned to numbers. A missing file fails the import before anything is
    written. Each name may be a file or a folder of part files. Quoted texts may
    hold line breaks; large files are still read in many tasks. With
    ``split_files=False`` each part file is read by one task, which also takes
    files with stray quotes.
    """
    tables = {}
    for file, name in EXTRACT_FILES.items():
        path = f"{extract.rstrip('/')}/{file}"
        rows = (read_csv_records(spark, path, SCHEMAS[name]) if split_files
                else read_csv(spark, path, SCHEMAS[name], multiLine="true"))
        tables[file] = clean_numeric(rows, NUMERIC_TEXT_COLUMNS.get(name, {}))

    def write(file: str) -> None:
        target = table_path(folder, EXTRACT_FILES[file])
        tables[file].write.mode("errorifexists").parquet(target)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, tables))
    return reduce(DataFrame.unionAll, [
        spark.read.parquet(table_path(folder, name))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("crash_id").alias("crashes"))
             .select(F.lit(file).alias("file"), F.lit(name).alias("table"), "rows", "crashes")
        for file, name in EXTRACT_FILES.items()])
