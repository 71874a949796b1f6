"""Joins of atom rows with one value per frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 16


def join_frame_values(rows: DataFrame, values: DataFrame, keys: Sequence[str], spread_by: Sequence[str]) -> DataFrame:
    """Join rows with the row of ``values`` for their frame, however many rows one frame has.

    The join key has one more part: a hash of ``spread_by`` in one of ``SPREAD`` classes,
    for each of which ``values`` is repeated.  A frame with most of all rows so goes to many
    tasks, and a later aggregate by frame shuffles its partial results only.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(SPREAD)).cast("int")
    repeated = values.withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_spread", spread).join(repeated, [*keys, "_spread"]).drop("_spread")
