"""Time series over frames: simulated time axis and centre-of-mass movement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.functions import finite_or_null
from trajframe.operators import moments
from trajframe.operators.quality import previous_value
from trajframe.sources.tables import FRAME_KEY


def frame_time_series(atoms: DataFrame, runs: DataFrame) -> DataFrame:
    """Per-frame total mass and centre of mass on the run's simulated time axis.

    sim_time_ps = frame_no * time_per_frame_ps, null when the run or its time step is unknown.
    """
    sums = atoms.groupBy(*FRAME_KEY).agg(
        F.sum("mass").alias("som"), *[F.sum(F.col("mass") * F.col(a)).alias(f"_m{a}") for a in "xyz"])
    info = runs.select("run_id", "dataset_id", "time_per_frame_ps")
    out = sums.join(info, "run_id", "left")
    return out.select(
        "run_id", "frame_no", "dataset_id",
        (F.col("frame_no") * F.col("time_per_frame_ps")).alias("sim_time_ps"),
        "som",
        *[finite_or_null(F.try_divide(F.col(f"_m{a}"), F.col("som"))).alias(f"com_{a}") for a in "xyz"],
    )


def com_drift_rate(atoms: DataFrame, runs: DataFrame) -> DataFrame:
    """Linear drift velocity of each run's centre of mass: slopes of least-squares lines over simulated time.

    Frames count when their time and centre are defined; with fewer than two different
    times the velocity is null.  One row per run of ``atoms``.
    """
    series = frame_time_series(atoms, runs)
    counts = finite_or_null(F.col("sim_time_ps")).isNotNull()
    for a in "xyz":
        counts = counts & F.col(f"com_{a}").isNotNull()
    moving = F.count(F.when(counts, 1))
    used = lambda c: F.when(counts, F.col(c))
    slopes = [F.regr_slope(used(f"com_{a}"), used("sim_time_ps")).alias(f"v_{a}") for a in "xyz"]
    spread = (F.max(used("sim_time_ps")) > F.min(used("sim_time_ps"))).alias("_spread")
    fits = series.groupBy("run_id").agg(moving.alias("n_frames"), spread, *slopes)
    v = {a: F.when(F.col("_spread"), F.col(f"v_{a}")) for a in "xyz"}
    return fits.select("run_id", "n_frames", *[v[a].alias(f"v_{a}") for a in "xyz"], F.sqrt(v["x"] * v["x"] + v["y"] * v["y"] + v["z"] * v["z"]).alias("speed"))


def com_displacement_series(atoms: DataFrame) -> DataFrame:
    """Frame-to-frame movement of each run's centre of mass, to spot drift and jumps.

    prev_frame is the previous frame of the run that has rows; d_a is the change of
    com_a and step its Euclidean length, null when anything they need is null.
    """
    com = moments.com(atoms)
    linked = previous_value(com, ["run_id"], "frame_no")
    prev = com.select("run_id", F.col("frame_no").alias("prev_frame_no"),
                      *[F.col(f"com_{a}").alias(f"_p{a}") for a in "xyz"])
    joined = linked.join(prev, ["run_id", "prev_frame_no"], "left")
    d = {a: F.col(f"com_{a}") - F.col(f"_p{a}") for a in "xyz"}
    step = F.sqrt(d["x"] * d["x"] + d["y"] * d["y"] + d["z"] * d["z"])
    return joined.select(
        "run_id", "frame_no", F.col("prev_frame_no").alias("prev_frame"),
        *[finite_or_null(d[a]).alias(f"d_{a}") for a in "xyz"],
        finite_or_null(step).alias("step"),
    )


FRAME_TIME_SERIES_SQL = """
SELECT a.run_id, a.frame_no, r.dataset_id, a.frame_no * r.time_per_frame_ps AS sim_time_ps, sum(a.mass) AS som,
       CASE WHEN sum(a.mass) <> 0 AND isfinite(sum(a.mass * a.x) / sum(a.mass)) THEN sum(a.mass * a.x) / sum(a.mass) END AS com_x,
       CASE WHEN sum(a.mass) <> 0 AND isfinite(sum(a.mass * a.y) / sum(a.mass)) THEN sum(a.mass * a.y) / sum(a.mass) END AS com_y,
       CASE WHEN sum(a.mass) <> 0 AND isfinite(sum(a.mass * a.z) / sum(a.mass)) THEN sum(a.mass * a.z) / sum(a.mass) END AS com_z
FROM frame_atoms a LEFT JOIN sim_runs r ON a.run_id = r.run_id
GROUP BY a.run_id, a.frame_no, r.dataset_id, r.time_per_frame_ps"""

COM_DISPLACEMENT_SQL = """
WITH c AS (
  SELECT run_id, frame_no,
         CASE WHEN sum(mass) <> 0 AND isfinite(sum(mass * x) / sum(mass)) THEN sum(mass * x) / sum(mass) END AS cx,
         CASE WHEN sum(mass) <> 0 AND isfinite(sum(mass * y) / sum(mass)) THEN sum(mass * y) / sum(mass) END AS cy,
         CASE WHEN sum(mass) <> 0 AND isfinite(sum(mass * z) / sum(mass)) THEN sum(mass * z) / sum(mass) END AS cz
  FROM frame_atoms GROUP BY run_id, frame_no),
l AS (SELECT *, lag(frame_no) OVER w AS pf, lag(cx) OVER w AS px, lag(cy) OVER w AS py, lag(cz) OVER w AS pz
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY frame_no))
SELECT run_id, frame_no, pf AS prev_frame,
       CASE WHEN isfinite(cx - px) THEN cx - px END AS d_x,
       CASE WHEN isfinite(cy - py) THEN cy - py END AS d_y,
       CASE WHEN isfinite(cz - pz) THEN cz - pz END AS d_z,
       CASE WHEN isfinite(sqrt((cx - px) * (cx - px) + (cy - py) * (cy - py) + (cz - pz) * (cz - pz)))
            THEN sqrt((cx - px) * (cx - px) + (cy - py) * (cy - py) + (cz - pz) * (cz - pz)) END AS step
FROM l"""
