"""Column expressions that read numbers and labels out of dirty crash text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and push no Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.columns import as_column

# Characters removed from both ends before a numeric field is read.
OUTER_WHITE_SPACE = " \t\n\r\f\v"

# Optional sign, digits with at most one point, and at least one digit.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Wide enough for any integer part an int can hold, plus a fraction.
_EXACT_DECIMAL = "decimal(38,10)"


def trimmed(col: Column | str) -> Column:
    """Text with outer white space (spaces, tabs, line breaks) removed."""
    return F.btrim(as_column(col), F.lit(OUTER_WHITE_SPACE))


def null_if_sentinel(col: Column | str, marker: str = "NA") -> Column:
    """NULL where the text equals ``marker`` exactly, the text otherwise."""
    return F.nullif(as_column(col), F.lit(marker))


def exact_decimal(col: Column | str) -> Column:
    """Trimmed decimal text as an exact decimal, NULL when it is not a number.

    Decimals after the tenth are cut off, not rounded.
    """
    text = trimmed(col)
    # A cast would round what is beyond the last place; cut it off instead.
    cut = F.regexp_replace(text, "([.][0-9]{10})[0-9]+$", "$1")
    return F.when(text.rlike(NUMBER_TEXT), cut.try_cast(_EXACT_DECIMAL))


def clean_int(col: Column | str) -> Column:
    """The clean int rule.

    Trimmed text made of an optional sign, digits and at most one point (with
    at least one digit) is read as a number and cut toward zero. ``NA``, any
    other text, NULL and values outside the int range give NULL. So ``'12.5'``
    gives 12, ``' 7 '`` gives 7 and ``'99999999999'`` gives NULL.
    """
    return exact_decimal(col).try_cast("int")


def clean_float(col: Column | str) -> Column:
    """The clean float rule: trimmed decimal text as the nearest float, else NULL."""
    text = trimmed(col)
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("float"))


def first_digit(col: Column | str) -> Column:
    """First digit character of a label as an int; NULL when there is none.

    Only the first digit counts, so ``'DAMAGED 12'`` gives 1.
    """
    digit = F.regexp_extract(as_column(col), "[0-9]", 0)
    # Cast only a found digit: a failing cast per row would be far slower.
    return F.when(digit != "", digit.cast("int"))


def normalised_text(col: Column | str) -> Column:
    """Text trimmed of outer white space and upper-cased (inner spaces kept)."""
    return F.upper(trimmed(col))


# Age bands as (label, lowest age, highest age), both ends inclusive.
AGE_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("<15", None, 14),
    ("15-20", 15, 20),
    ("21-24", 21, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
)


def age_band(age: Column | str) -> Column:
    """Label of the band holding an integer age; NULL for a NULL age.

    Pass a column (not a long expression): each band tests the age twice.
    """
    age = as_column(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
