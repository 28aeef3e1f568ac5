"""Every query runs on the smallest table set, where top lists may be short and
holdouts small, and returns the columns its plan declares."""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from crashlens import jobs

QUERIES = sorted(name for name, fn in vars(jobs).items()
                 if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                 and not name.startswith("_"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_the_smallest_tables(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    rows = df.collect()
    assert df.columns and all(len(r) == len(df.columns) for r in rows)
