"""Text export of per-frame series for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.functions import java_double_text
from trajframe.operators import moments


def _number(col: str):
    return F.coalesce(java_double_text(F.col(col)), F.lit("null"))


SERIES = {"som": ("som",), "com": ("com_x", "com_y", "com_z"), "moi": ("moi_x", "moi_y", "moi_z"), "dm": ("dm_x", "dm_y", "dm_z"), "rog": ("rog",)}
"""The per-frame series and the columns of their values."""


def series_lines(atoms: DataFrame, rog_axis: str = "z") -> DataFrame:
    """Every per-frame scalar and vector series of all runs as text: run_id, series, frame_no, line.

    A line is ``(frame,value)``, a vector's parts separated by blanks, nulls written ``null``.
    """
    values = moments.all_series(atoms, rog_axis)
    value = lambda columns: F.concat_ws(" ", *[_number(c) for c in columns])
    each = F.array(*[F.struct(F.lit(name).alias("series"), value(columns).alias("value")) for name, columns in SERIES.items()])
    rows = values.select("run_id", "frame_no", F.explode(each).alias("s"))
    return rows.select("run_id", "s.series", "frame_no", F.concat(F.lit("("), F.col("frame_no").cast("string"), F.lit(","), F.col("s.value"), F.lit(")")).alias("line"))


def export_series(atoms: DataFrame, out_dir: str, rog_axis: str = "z") -> DataFrame:
    """Write all series as text, in a folder for each run and series, and return the lines read back."""
    lines = series_lines(atoms, rog_axis)
    lines.repartitionByRange("run_id", "series", "frame_no").sortWithinPartitions("run_id", "series", "frame_no").select(
        "run_id", "series", "line").write.partitionBy("run_id", "series").text(out_dir)
    back = atoms.sparkSession.read.text(out_dir)
    frame = F.regexp_extract("value", r"^\((-?[0-9]+),", 1).cast("int")
    return back.select(F.col("run_id").cast("bigint"), "series", frame.alias("frame_no"), F.col("value").alias("line"))


def com_lines(atoms: DataFrame, run_id: int) -> DataFrame:
    """One line ``(frame,com_x com_y com_z)`` per frame of a run; null values are written ``null``.

    Numbers are the shortest decimals that read back as the same double, laid out
    as Java prints doubles (plain in [0.001, 10000000), otherwise with an exponent).
    """
    com = moments.com(atoms.where(F.col("run_id") == F.lit(int(run_id))))
    line = F.concat(
        F.lit("("), F.col("frame_no").cast("string"), F.lit(","),
        _number("com_x"), F.lit(" "), _number("com_y"), F.lit(" "), _number("com_z"), F.lit(")"),
    )
    return com.select("frame_no", line.alias("line"))


def export_text(atoms: DataFrame, run_id: int, out_dir: str) -> DataFrame:
    """Write a run's centre-of-mass series as a text folder, one line per frame in frame order.

    Returns the exported lines read back with their frame numbers.
    """
    lines = com_lines(atoms, run_id)
    lines.orderBy("frame_no").select("line").write.mode("errorifexists").text(out_dir)
    back = atoms.sparkSession.read.text(out_dir)
    frame = F.regexp_extract(F.col("value"), r"^\((-?[0-9]+),", 1).cast("int")
    return back.select(frame.alias("frame_no"), F.col("value").alias("line"))
