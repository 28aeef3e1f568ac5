"""Predicates over crash labels.

Every match here is case-sensitive and untrimmed unless its name says
otherwise, and a NULL never matches, so a predicate can sit in ``where``
without a NULL check and still push down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.columns import as_column

# Injury severity labels, worst first.
SEVERITY_ORDER: tuple[str, ...] = (
    "KILLED",
    "INCAPACITATING INJURY",
    "NON-INCAPACITATING INJURY",
    "POSSIBLE INJURY",
    "NOT INJURED",
)

KILLED = "KILLED"

# Body styles counted as motorcycles.
MOTORCYCLE_STYLES: tuple[str, ...] = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Contributing-factor keywords that mark alcohol involvement.
ALCOHOL_WORDS: tuple[str, ...] = ("ALCOHOL", "DRINKING")

# Licence types that do not count as a licence; and the class that does not.
NOT_LICENCE_TYPES: tuple[str, ...] = ("UNLICENSED", "NA", "UNKNOWN")
NOT_LICENCE_CLASSES: tuple[str, ...] = ("UNLICENSED",)


def any_of(conditions: Iterable[Column]) -> Column:
    """OR of several conditions.

    A NULL operand never makes the result true, so in ``where`` or
    ``count_if`` it acts as false; plain OR keeps the filter pushable.
    """
    return reduce(lambda a, b: a | b, conditions)


def contains_any(cols: Iterable[Column | str], words: Iterable[str]) -> Column:
    """Whether any of ``cols`` contains any of ``words`` as a substring."""
    words = list(words)
    return any_of(as_column(c).contains(w) for c in cols for w in words)


def contains_any_ignore_case(cols: Iterable[Column | str], words: Iterable[str]) -> Column:
    """Like :func:`contains_any`, comparing upper-cased text and words."""
    words = [w.upper() for w in words]
    return any_of(F.upper(as_column(c)).contains(w) for c in cols for w in words)


def any_above(cols: Iterable[Column | str], limit: int) -> Column:
    """Whether at least one of ``cols`` is strictly above ``limit``."""
    return any_of(as_column(c) > limit for c in cols)


def is_killed(col: Column | str = "prsn_injry_sev_id") -> Column:
    """The person's injury severity is exactly ``KILLED`` (NULL never is)."""
    return as_column(col) == KILLED


def is_licensed_driver(prsn_type: Column | str = "prsn_type_id",
                       lic_type: Column | str = "drvr_lic_type_id",
                       lic_class: Column | str = "drvr_lic_cls_id") -> Column:
    """A driver with a licence.

    The person type contains ``DRIVER``, the licence type is present and not
    one of :data:`NOT_LICENCE_TYPES`, and the licence class is present and
    not ``UNLICENSED`` (``NA`` and ``UNKNOWN`` classes are accepted).
    """
    lic_type, lic_class = as_column(lic_type), as_column(lic_class)
    return (
        as_column(prsn_type).contains("DRIVER")
        & ~lic_type.isin(*NOT_LICENCE_TYPES)
        & ~lic_class.isin(*NOT_LICENCE_CLASSES)
    )
