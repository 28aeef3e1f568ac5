"""The clean int and clean float rules agree with a plain Python reading of the rule
on generated text (made up by the test: digits, signs, points, blanks, letters)."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.functions.cleaning import clean_float, clean_int

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")
WHITE = " \t\n\r\f\v"


def expected_int(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not NUMBER.fullmatch(t):
        return None
    value = int(Decimal(t))  # int() of a Decimal cuts toward zero
    return value if -2**31 <= value < 2**31 else None


def expected_is_float(text):
    return text is not None and NUMBER.fullmatch(text.strip(WHITE)) is not None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. \tNAX", max_size=12),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,15})? ?\Z"),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(texts, min_size=50, max_size=200))
def test_clean_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", clean_int("s").alias("i"), clean_float("s").alias("f")).collect()
    for r in rows:
        assert r.i == expected_int(r.s), r.s
        assert (r.f is not None) == expected_is_float(r.s), r.s
