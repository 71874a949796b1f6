"""Numeric column helpers: finiteness, NaN-aware comparisons, Java-style number text.

Spark orders NaN above every number, so ``NaN > 1.0`` is true in Spark SQL.  The
selection rules of this package treat every comparison with NaN as false, hence
the ``nan_safe_*`` comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    """True for a finite double, false for NaN and +-Infinity, null for null."""
    c = _c(col)
    return ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(col: Column | str) -> Column:
    """The value when finite, otherwise null (NaN and infinities become null)."""
    c = _c(col)
    return F.when(is_finite(c), c)


def _not_nan(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(c)
    return cond


def nan_safe_lt(a: Column, b: Column) -> Column:
    return (a < b) & _not_nan(a, b)


def nan_safe_le(a: Column, b: Column) -> Column:
    return (a <= b) & _not_nan(a, b)


def nan_safe_gt(a: Column, b: Column) -> Column:
    return (a > b) & _not_nan(a, b)


def nan_safe_ge(a: Column, b: Column) -> Column:
    return (a >= b) & _not_nan(a, b)


def java_trunc_long(col: Column | str) -> Column:
    """Truncate a double toward zero into BIGINT as a Java ``(long)`` cast does.

    NaN becomes 0 and out-of-range values saturate, so no value is null and
    ANSI mode never raises.
    """
    c = _c(col)
    return (
        F.when(F.isnan(c), F.lit(0).cast("bigint"))
        .when(c >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX).cast("bigint"))
        .when(c <= F.lit(float(LONG_MIN)), F.lit(LONG_MIN).cast("bigint"))
        .otherwise(c.try_cast("bigint"))
    )


def java_trunc_int(col: Column | str) -> Column:
    """Truncate a double toward zero into INT as a Java ``(int)`` cast does."""
    c = _c(col)
    return (
        F.when(F.isnan(c), F.lit(0))
        .when(c >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(c <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(c.try_cast("int"))
    )


def _shortest_scientific(a: Column) -> Column:
    """Fewest significant digits of a positive finite double that read back exactly.

    Tries ``%.0e`` .. ``%.16e`` and keeps the first whose text parses back to the
    same double; 17 significant digits always round-trip.
    """
    options = []
    for p in range(17):
        text = F.format_string(f"%.{p}e", a)
        options.append(F.when(text.try_cast("double") == a, text))
    return F.coalesce(*options)


def _layout(sci: Column) -> Column:
    """Lay out ``d.ddde[+-]x`` text of a positive double in Java's two notations."""
    mantissa = F.substring_index(sci, "e", 1)
    exponent = F.substring_index(sci, "e", -1).try_cast("int")
    digits = F.regexp_replace(mantissa, r"\.", "")
    n_digits = F.length(digits)
    # plain notation, exponent >= 0: the integer part is the first exponent + 1 digits
    int_part = F.rpad(digits, F.greatest(exponent + 1, n_digits), F.lit("0")).substr(F.lit(1), exponent + 1)
    frac_part = F.when(n_digits > exponent + 1, digits.substr(exponent + 2, F.lit(1000))).otherwise(F.lit("0"))
    plain_big = F.concat(int_part, F.lit("."), frac_part)
    # plain notation, exponent in -3..-1: zeros between the point and the digits
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    tail = F.when(n_digits > 1, digits.substr(F.lit(2), F.lit(1000))).otherwise(F.lit("0"))
    scientific = F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), tail, F.lit("E"), exponent.cast("string"))
    # a magnitude in [0.001, 10000000) has a decimal exponent between -3 and 6
    return (
        F.when((exponent >= 0) & (exponent <= 6), plain_big)
        .when((exponent < 0) & (exponent >= -3), plain_small)
        .otherwise(scientific)
    )


def java_double_text(col: Column | str) -> Column:
    """Render a double the way Java's ``Double.toString`` lays it out, with shortest digits.

    Magnitudes in [0.001, 10000000) and zero are written in plain notation with at
    least one digit after the point (``2.5``, ``0.001``, ``0.0``); others as mantissa,
    ``E`` and exponent (``1.0E7``, ``1.0E-4``).  NaN and infinities are written
    ``NaN``, ``Infinity`` and ``-Infinity``; null stays null.  The shortest digits are
    bound once through a one-element array so the expression is not repeated.
    """
    c = _c(col)
    body = F.transform(F.array(_shortest_scientific(F.abs(c))), _layout).getItem(0)
    # the text form keeps the sign of -0.0, which a numeric comparison cannot see
    sign = F.when(c.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(INF), F.lit("Infinity"))
        .when(c == F.lit(-INF), F.lit("-Infinity"))
        .when(c == 0, F.concat(sign, F.lit("0.0")))
        .otherwise(F.concat(sign, body))
    )
