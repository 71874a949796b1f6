"""Column-level helpers built only from ``pyspark.sql.functions``."""

from trajframe.functions.numeric import (
    finite_or_null,
    is_finite,
    java_double_text,
    java_trunc_int,
    java_trunc_long,
    nan_safe_ge,
    nan_safe_gt,
    nan_safe_le,
    nan_safe_lt,
)
from trajframe.functions.geometry import distance

__all__ = [
    "distance",
    "finite_or_null",
    "is_finite",
    "java_double_text",
    "java_trunc_int",
    "java_trunc_long",
    "nan_safe_ge",
    "nan_safe_gt",
    "nan_safe_le",
    "nan_safe_lt",
]
