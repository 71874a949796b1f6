"""Column helpers: Java-style number text against an independent formatter, truncation, finiteness."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from trajframe.functions import finite_or_null, java_double_text, java_trunc_int, java_trunc_long


def java_layout(v: float) -> str:
    """Shortest round-trip digits (Python's repr) laid out the way Java prints doubles."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    digits = repr(abs(v))
    # shortest digits and exponent from repr, normalised to d.ddd and an exponent
    if "e" in digits:
        m, e = digits.split("e")
        e = int(e)
    else:
        m, e = digits, 0
    if "." not in m:
        m += ".0"
    whole, frac = m.split(".")
    all_digits = (whole + frac).lstrip("0")
    point = len(whole) + e
    lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
    point -= lead_zeros
    all_digits = all_digits.rstrip("0") or "0"
    exp10 = point - 1
    if 1e-3 <= abs(v) < 1e7:
        if exp10 >= 0:
            int_part = all_digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac_part = all_digits[exp10 + 1:] or "0"
        else:
            int_part = "0"
            frac_part = "0" * (-exp10 - 1) + all_digits
        return f"{sign}{int_part}.{frac_part}"
    tail = all_digits[1:] or "0"
    return f"{sign}{all_digits[0]}.{tail}E{exp10}"


def test_java_text_matches_independent_layout(spark):
    rng = random.Random(11)
    values = [0.0, -0.0, 1e7, 9999999.0, 1e-3, 1e-4, 0.00099, 2.5, 1 / 3, 1e23, 8.41e21, 5e-324, 1.7976931348623157e308,
              float("nan"), float("inf"), -float("inf"), 123456789.125, -2.625, 100.0, 0.1 + 0.2]
    values += [rng.uniform(-1e3, 1e3) for _ in range(300)]
    values += [math.ldexp(rng.random(), rng.randint(-60, 60)) for _ in range(300)]
    values += [float(rng.randint(-10**9, 10**9)) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["t"] for r in df.select(java_double_text("v").alias("t")).collect()]
    for v, t in zip(values, got):
        assert t == java_layout(v), (v, t)
        if math.isfinite(v):
            assert float(t) == v


def test_java_truncation_and_finite(spark):
    vals = [(2.9,), (-2.9,), (float("nan"),), (1e30,), (-1e30,), (float("inf"),)]
    df = spark.createDataFrame(vals, "v double")
    rows = df.select(java_trunc_long("v").alias("l"), java_trunc_int("v").alias("i"),
                     finite_or_null(F.col("v")).alias("f")).collect()
    assert [r["l"] for r in rows] == [2, -2, 0, 2**63 - 1, -(2**63), 2**63 - 1]
    assert [r["i"] for r in rows] == [2, -2, 0, 2**31 - 1, -(2**31), 2**31 - 1]
    assert [r["f"] for r in rows] == [2.9, -2.9, None, 1e30, -1e30, None]
