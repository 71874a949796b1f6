"""Per-frame moments: golden values, laws, and DuckDB oracles over the test tables."""

from __future__ import annotations

import math

import pytest
from trajframe import jobs


def by_frame(df, *cols):
    return {r["frame_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def test_single_exchange_for_frame_summary(spark, small_dir):
    plan = jobs.frame_summary_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
