"""Turn the numeric text columns of the crash tables into numbers, and audit them.

Five columns arrive as text: ``prsn_age`` and ``prsn_bac_test_rslt`` of
crash_persons, and ``fin_resp_proof_id``, ``force_dir_1_id`` and
``force_dir_2_id`` of crash_units. Cleaning replaces each in place (same
name, same position) by the clean int or clean float rule of
:mod:`crashlens.functions.cleaning`; every other column and every row passes
through unchanged. The audit and quarantine report what cleaning would lose,
before anything is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import clean_float, clean_int, null_if_sentinel
from crashlens.sources.catalog import NUMERIC_TEXT_COLUMNS, SCHEMAS

_RULES = {"int": clean_int, "float": clean_float}


def clean_numeric(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each named text column by its cleaned number, keeping order and names."""
    return df.withColumns({c: _RULES[kind](c) for c, kind in columns.items()})


def clean_units(units: DataFrame) -> DataFrame:
    """crash_units with its three numeric text columns cleaned to int."""
    return clean_numeric(units, NUMERIC_TEXT_COLUMNS["crash_units"])


def clean_persons(persons: DataFrame) -> DataFrame:
    """crash_persons with age cleaned to int and blood alcohol to float."""
    return clean_numeric(persons, NUMERIC_TEXT_COLUMNS["crash_persons"])


def _audit_table(df: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """One aggregation over ``df`` for all its audited columns, then one row per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (column, kind) in enumerate(columns.items()):
        raw, cleaned = F.col(column), _RULES[kind](column)
        aggs += [
            F.count_if(raw.isNull()).alias(f"_null{i}"),
            F.count_if(raw == "NA").alias(f"_na{i}"),
            F.count_if(cleaned.isNotNull()).alias(f"_parsed{i}"),
            F.count_if(null_if_sentinel(raw).isNotNull() & cleaned.isNull()).alias(f"_rejected{i}"),
        ]
    per_column = F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(column).alias("column"),
                 F.col("rows").alias("rows"), F.col(f"_null{i}").alias("null_values"),
                 F.col(f"_na{i}").alias("na_values"), F.col(f"_parsed{i}").alias("parsed"),
                 F.col(f"_rejected{i}").alias("rejected"))
        for i, column in enumerate(columns)])
    return df.agg(*aggs).select(F.inline(per_column))


def numeric_field_audit(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per numeric text column: rows, NULL, ``NA``, usable and rejected values.

    The counts of a column always add up to its table's row count. Each
    table is read once for all of its audited columns.
    """
    tables = {"crash_persons": persons, "crash_units": units}
    parts = [_audit_table(tables[t], t, cols) for t, cols in NUMERIC_TEXT_COLUMNS.items()]
    return reduce(DataFrame.unionAll, parts)


def bad_numeric_values(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every value of the five columns that is present, not ``NA``, and unusable.

    One row per bad value, with the table, column, crash and unit it came
    from and the raw text unchanged. A repeated input row gives repeated
    output rows, so the counts equal ``rejected`` of the audit.
    """
    tables = {"crash_persons": persons, "crash_units": units}
    parts = []
    for table, cols in NUMERIC_TEXT_COLUMNS.items():
        # One candidate per audited column of each row, kept when bad: one pass per table.
        candidates = F.array(*[
            F.struct(F.lit(column).alias("column"), F.col(column).alias("raw_value"),
                     (F.col(column).isNotNull() & (F.col(column) != "NA")
                      & _RULES[kind](column).isNull()).alias("bad"))
            for column, kind in cols.items()])
        parts.append(tables[table]
                     .select("crash_id", "unit_nbr", F.inline(candidates))
                     .where(F.col("bad"))
                     .select(F.lit(table).alias("table"), "column", "crash_id", "unit_nbr",
                             "raw_value"))
    return reduce(DataFrame.unionAll, parts)


def quarantine_bad_numbers(units: DataFrame, persons: DataFrame, path: str) -> DataFrame:
    """Write the bad numeric values to a new quarantine table at ``path`` and read it back.

    ``path`` must not exist yet; nothing already there is replaced.

    Cleaning itself never drops rows; the quarantine only records what
    became NULL so that it can be traced to its source.
    """
    bad_numeric_values(units, persons).write.mode("errorifexists").parquet(path)
    return units.sparkSession.read.parquet(path)


_WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_NUMBER_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def _cleaned_sql(column: str, kind: str) -> str:
    """The clean int or clean float rule of one column, for DuckDB."""
    t = f"trim({column}, {_WS_SQL})"
    if kind == "int":
        return (f"(CASE WHEN regexp_full_match({t}, {_NUMBER_SQL}) THEN "
                f"TRY_CAST(trunc(TRY_CAST(regexp_replace({t}, '([.][0-9]{{10}})[0-9]+$', '\\1') "
                "AS DECIMAL(38,10))) AS INTEGER) END)")
    return f"(CASE WHEN regexp_full_match({t}, {_NUMBER_SQL}) THEN TRY_CAST({t} AS FLOAT) END)"


def _audit_sql() -> str:
    parts = []
    for table, cols in NUMERIC_TEXT_COLUMNS.items():
        for column, kind in cols.items():
            cleaned = _cleaned_sql(column, kind)
            parts.append(f"""
SELECT '{table}' AS "table", '{column}' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_values,
       count(*) FILTER (WHERE {column} = 'NA') AS na_values,
       count(*) FILTER (WHERE {cleaned} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} <> 'NA' AND {cleaned} IS NULL) AS rejected
FROM {table}""")
    return "\nUNION ALL".join(parts)


NUMERIC_FIELD_AUDIT_SQL = _audit_sql()


def _clean_table_sql(table: str) -> str:
    cols = NUMERIC_TEXT_COLUMNS[table]
    select = ", ".join(f"{_cleaned_sql(c, cols[c])} AS {c}" if c in cols else c
                       for c in SCHEMAS[table].names)
    return f"SELECT {select} FROM {table}"


CLEAN_UNITS_SQL = _clean_table_sql("crash_units")
CLEAN_PERSONS_SQL = _clean_table_sql("crash_persons")

BAD_NUMERIC_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", crash_id, unit_nbr, {column} AS raw_value "
    f"FROM {table} WHERE {column} IS NOT NULL AND {column} <> 'NA' AND {_cleaned_sql(column, kind)} IS NULL"
    for table, cols in NUMERIC_TEXT_COLUMNS.items() for column, kind in cols.items())
