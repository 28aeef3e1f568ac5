"""CSV scan and sink for crash tables and reports.

Reading binds columns by position under a declared schema: the header line is
skipped, never matched by name. A short line is padded with NULL, extra fields
are dropped, an empty field is NULL, and a field that does not parse as its
declared type becomes NULL while the rest of its line is kept.

Writing produces exactly one CSV file with a header line per folder and
replaces whatever the folder held before. Quotes follow RFC 4180 (a quote
inside a quoted field is doubled) in both directions, and outer spaces are
kept. An empty text is written as two quotes and NULL as nothing, and
:func:`read_written_csv` tells them apart, so what was written reads back unchanged.

A text with line breaks needs the option ``multiLine="true"``, which reads each
file in one task. Reports are read that way. Scans of whole tables are not, so
that large files stay splittable; :mod:`crashlens.sources.csv_records` reads
large files with such texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader settings shared by scans of crash tables and reports.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer settings: keep outer spaces, NULL as an empty field.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Scan CSV files with a header line under ``schema``, binding by position.

    ``options`` override the defaults in :data:`CSV_READ_OPTIONS`. Large
    inputs stay splittable: nothing here forces one task per file.
    """
    merged = {**CSV_READ_OPTIONS, **options}
    return spark.read.schema(schema).options(**merged).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_single_csv` wrote, with empty texts and NULLs as they were.

    The reader takes ``nullValue`` for quoted fields too, so NULL gets a marker
    that no text holds.
    """
    return read_csv(spark, path, schema, multiLine="true", nullValue="\x00")


def write_single_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as one CSV file with a header into ``path``, replacing it.

    Meant for reports, which are small by construction (a top-k, a count, or
    one row per group of a bounded label). The single output partition is
    taken after the result's last shuffle, so the work that produced it
    stays parallel. An empty result still gives a file holding the header.
    """
    merged = {**CSV_WRITE_OPTIONS, **options}
    df.coalesce(1).write.mode("overwrite").options(**merged).csv(path)
