"""Quantities that are compared with measured spectra: scattering by wave vector, dipole correlation by time lag."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.functions import is_finite
from trajframe.operators.motion import atom_positions
from trajframe.operators.portions import map_portions, part_by_size, starts
from trajframe.operators.quality import previous_value
from trajframe.session import materialize
from trajframe.sources.tables import ATOM_COLUMNS, FRAME_KEY


ATOMS_IN_TASK = 1 << 16
"""Frames of more rows are spread over many tasks."""
WAVES_AT_ONCE = 1 << 21


def _intensities(order: int, table: pa.Table) -> Iterator[pa.Table]:
    """Sums of the intensities of whole frames by run and wave vector; x, y and z are angles of the longest wave."""
    run, frame, b = (table[c].to_numpy() for c in ("run_id", "frame_no", "b"))
    steps = np.arange(-order, order + 1)
    vectors = np.stack(np.meshgrid(steps[order:], steps, steps, indexing="ij"), axis=-1).reshape(-1, 3)
    half = np.array([tuple(v) > (0, 0, 0) for v in vectors.tolist()])
    begin, at_once = np.flatnonzero(starts(run, frame)), max(1, WAVES_AT_ONCE // len(steps) ** 2)
    found: dict[int, list] = {}
    for low, high in zip(begin, [*begin[1:], len(run)]):
        total = np.zeros((order + 1, len(steps) ** 2), dtype=complex)
        for first in range(low, high, at_once):
            part = slice(first, min(first + at_once, high))
            x, y, z = (np.exp(1j * np.outer(steps, table[a].to_numpy()[part])) for a in "xyz")
            total += (x[order:] * b[part]) @ (y[:, None] * z[None]).reshape(len(steps) ** 2, -1).T
        held = found.setdefault(int(run[low]), [0, 0.0])
        held[0] += 1
        held[1] = held[1] + np.square(np.abs(total.ravel()[half])) / np.square(b[low:high]).sum()
    for number, (n, total) in found.items():
        h, k, l = vectors[half].astype(np.int32).T
        yield pa.table({"run_id": np.full(len(h), number), "h": h, "k": k, "l": l, "n": np.full(len(h), n), "total": total})


def structure_factor(atoms: DataFrame, length: float, order: int, weights: Mapping[int, float], atoms_in_task: int = ATOMS_IN_TASK) -> DataFrame:
    """Mean scattering intensity of each run by wave vector: run_id, h, k, l, n_frames, s.

    Wave vectors are 2 pi / ``length`` times (h, k, l), whole numbers from -``order`` to
    ``order``, not all 0.  A frame's intensity is the squared sum of weighted waves over its
    atoms, divided by the sum of squared weights.  Atoms count when they have one position and
    one type in the frame, and ``weights`` gives the type a weight other than 0.

    The sums are linear in the atoms: no pairs are formed.  Opposite vectors scatter alike, so
    only half of them are summed up.  Whole frames are summed up inside one task, and only sums by
    run leave it; the atoms of larger frames become a row for each wave vector.
    """
    if not 0 < float(length) < math.inf or int(order) < 1:
        raise ValueError(f"the length must be positive and the order at least 1, got {length!r} and {order!r}")
    used = [(int(kind), float(weight)) for kind, weight in weights.items() if weight]
    kinds = F.broadcast(atoms.sparkSession.createDataFrame(used, "atom_type int, b double"))
    short, large = part_by_size(atoms.dropna(subset=FRAME_KEY), FRAME_KEY, atoms_in_task)

    def turns(positions: DataFrame) -> DataFrame:
        # places within one wavelength of the longest wave: the phase keeps its precision far from the origin
        return positions.join(kinds, "atom_type").select(
            *FRAME_KEY, "b", *[(F.col(a) % float(length) * (2 * math.pi / float(length))).alias(a) for a in "xyz"])

    sums = map_portions(turns(atom_positions(short.repartition(*FRAME_KEY), ("atom_type",))), FRAME_KEY, [],
                        lambda table: _intensities(int(order), table), "run_id long, h int, k int, l int, n long, total double")
    if large is not None:
        sums = sums.unionByName(_spread_intensities(turns(atom_positions(large, ("atom_type",))), int(order)))
    means = sums.groupBy("run_id", "h", "k", "l").agg(F.sum("n").alias("n_frames"), (F.sum("total") / F.sum("n")).alias("s"))
    both = means.withColumn("_sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    return both.select("run_id", *[(F.col(c) * F.col("_sign")).alias(c) for c in "hkl"], "n_frames", "s")


def _spread_intensities(turns: DataFrame, order: int) -> DataFrame:
    """What :func:`_intensities` gives, for frames with too many atoms for one task."""
    waves = turns
    for name in "hkl":
        waves = waves.withColumn(name, F.explode(F.sequence(F.lit(-order), F.lit(order))))
    waves = waves.where("h > 0 OR (h = 0 AND (k > 0 OR (k = 0 AND l > 0)))")
    phase = F.col("h") * F.col("x") + F.col("k") * F.col("y") + F.col("l") * F.col("z")
    sums = waves.groupBy(*FRAME_KEY, "h", "k", "l").agg(F.sum(F.col("b") * F.cos(phase)).alias("re"), F.sum(F.col("b") * F.sin(phase)).alias("im"), F.sum(F.col("b") * F.col("b")).alias("b2"))
    intensity = (F.col("re") * F.col("re") + F.col("im") * F.col("im")) / F.col("b2")
    return sums.groupBy("run_id", "h", "k", "l").agg(F.count(F.lit(1)).alias("n"), F.sum(intensity).alias("total"))


# ---------------------------------------------------------------- dipole correlation

STEPS_PER_BLOCK = 1 << 13
SAME_DIPOLE = 1e-12
"""Dipoles that differ by less than this share of their largest terms are equal but for rounding."""


def frame_units(frames: DataFrame) -> DataFrame:
    """First frame and largest common step of the frame numbers of each run: run_id, first, unit.

    Starts from the smallest step and goes on with what that leaves over of any other one.
    """
    dated = previous_value(frames, ["run_id"], "frame_no")
    steps = materialize(dated.select("run_id", "frame_no", (F.col("frame_no").cast("bigint") - F.col("prev_frame_no")).alias("step")), "frame-steps")
    units = steps.groupBy("run_id").agg(F.min("frame_no").alias("first"), F.coalesce(F.min("step"), F.lit(1).cast("bigint")).alias("unit"))
    while True:
        units = materialize(units, "frame-units")
        rest = F.col("step") % F.col("unit")
        left = steps.join(units, "run_id").where(rest > 0).groupBy("run_id").agg(F.min(rest).alias("rest"))
        left = materialize(left, "frame-units")
        if left.isEmpty():
            return units
        units = units.join(left, "run_id", "left").select("run_id", "first", F.coalesce("rest", "unit").alias("unit"))


def _correlate(block: pd.DataFrame, steps: int) -> pd.DataFrame:
    """Sums of products over all pairs of frames of two blocks (or of one with itself), by lag in steps."""
    run, low, high = block[["run_id", "low", "high"]].iloc[0]
    size = 2 * steps

    def spectrum(number: int) -> np.ndarray:
        rows = block[block["block"] == number]
        series = np.zeros((4, size))
        series[:, rows["place"]] = rows[["x", "y", "z", "one"]].to_numpy().T
        return np.fft.rfft(series)

    early = spectrum(low)
    late = early if low == high else spectrum(high)
    products = np.fft.irfft(early.conj() * late, size)
    lag = np.arange(size)
    lag[steps:] -= size
    n = np.rint(products[3]).astype(np.int64)
    kept = (n > 0) & ((lag >= 0) | (low != high))
    return pd.DataFrame({"run_id": run, "lag": (lag + (high - low) * steps)[kept], "n": n[kept], "total": products[:3].sum(axis=0)[kept]})


def dipole_autocorrelation(atoms: DataFrame, runs: DataFrame, steps_per_block: int = STEPS_PER_BLOCK) -> DataFrame:
    """Autocorrelation of each run's dipole moment by time lag: run_id, lag, lag_ps, n_pairs, c.

    Repeated rows count once, and frames whose dipole isn't finite are left out.  c is the mean
    product of the deviations from the run's mean dipole, over that at lag 0; it is null when
    all dipoles of the run are equal.  ``lag_ps`` is null when the run's time step is unknown.

    A run is a series with a place for each step.  It is cut into blocks, and any two blocks are
    correlated by Fourier transforms, so that no two frames have to meet and long runs spread
    over many tasks.
    """
    terms = {a: F.col("charge") * F.col(a) for a in "xyz"}
    dipoles = atoms.select(*ATOM_COLUMNS).distinct().groupBy(*FRAME_KEY).agg(
        *[F.sum(term).alias(a) for a, term in terms.items()], F.sum(sum((F.abs(term) for term in terms.values()), F.lit(0.0))).alias("size"))
    dipoles = materialize(dipoles.where(is_finite("x") & is_finite("y") & is_finite("z")), "dipoles")
    spread = F.greatest(*[F.max(a) - F.min(a) for a in "xyz"])
    means = dipoles.groupBy("run_id").agg(*[F.avg(a).alias(f"mean_{a}") for a in "xyz"], (spread > F.max("size") * SAME_DIPOLE).alias("moves"))
    units = frame_units(dipoles.select(*FRAME_KEY))
    step = ((F.col("frame_no").cast("bigint") - F.col("first")) / F.col("unit")).cast("bigint")
    placed = dipoles.join(means, "run_id").join(units, "run_id").select(
        "run_id", (step / steps_per_block).cast("bigint").alias("block"), (step % steps_per_block).alias("place"), F.lit(1.0).alias("one"), *[(F.col(a) - F.col(f"mean_{a}")).alias(a) for a in "xyz"])
    placed = materialize(placed, "dipole-steps")
    blocks = placed.select("run_id", "block").distinct()
    pairs = blocks.withColumnRenamed("block", "low").join(blocks.withColumnRenamed("block", "high"), "run_id").where("low <= high")
    members = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    sums = placed.join(members, ["run_id", "block"]).groupBy("run_id", "low", "high").applyInPandas(lambda block: _correlate(block, steps_per_block), "run_id long, lag long, n long, total double")
    by_lag = materialize(sums.groupBy("run_id", "lag").agg(F.sum("n").alias("n_pairs"), (F.sum("total") / F.sum("n")).alias("mean")), "dipole-lags")
    start = by_lag.where("lag = 0").select("run_id", F.col("mean").alias("start"))
    whole = by_lag.join(start, "run_id").join(means.select("run_id", "moves"), "run_id").join(units.select("run_id", "unit"), "run_id").join(runs.select("run_id", "time_per_frame_ps"), "run_id", "left")
    lag = F.col("lag") * F.col("unit")
    return whole.select("run_id", lag.alias("lag"), (lag * F.col("time_per_frame_ps")).alias("lag_ps"), "n_pairs", F.when(F.col("moves"), F.try_divide("mean", "start")).alias("c"))
