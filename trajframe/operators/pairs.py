"""Pair work within frames: distances, largest distance and distance histograms.

Pair work is quadratic in the atoms of a frame, so a plain shuffle join on the frame
key would put a whole frame (possibly a third of all rows) into one task.  The pair
engine here avoids that in two steps.

1. **Weighted points.**  Rows of a frame with equal coordinates (and equal extra
   identity columns) collapse into one point with a multiplicity ``w``.  The
   collapse is an aggregate with a map-side partial step, so a hot group of
   repeated copies shrinks before any shuffle, and pair counts stay exact:
   two distinct points give ``wa * wb`` pairs, a point with itself gives
   ``w * (w - 1) / 2`` unordered pairs of different rows at distance 0.

2. **Tiles.**  Each frame's points are spread over ``nb = ceil(n / block_size)``
   blocks by a hash of the point.  A point of block ``b`` is copied to the tiles
   ``(b, j)`` for ``j >= b`` on the left side and ``(i, b)`` for ``i <= b`` on the
   right side, and the two sides are joined on ``(frame, i, j)``.  Every tile holds
   at most ``block_size`` points per side, so the work of one large frame spreads
   over ``nb * (nb + 1) / 2`` independent join keys.  On the diagonal only pairs
   with ``a <= b`` (by point order) are kept.

That is how frames of more than ``ROWS_IN_TASK`` rows are counted.  Smaller ones, which is most,
are shuffled once, whole frames together, and counted inside a task
(:mod:`trajframe.operators.distances`), where a pair costs far less than as a row of a join.

Pairs are never cached, written or shuffled: they stream from the tile join into
partial aggregates (a histogram row per frame and bin).  Non-finite points are
dropped before tiling, which is exact because every pair involving a NaN or
infinite coordinate has a non-finite distance; distances that overflow are
filtered after the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.functions import distance, finite_or_null, is_finite, java_double_text
from trajframe.operators.distances import apart, count_pairs, largest_distance, quantiles, sampled
from trajframe.operators.frames import join_frame_values
from trajframe.operators.portions import map_portions, part_by_size, starts
from trajframe.operators.selection import select_frames
from trajframe.sources.tables import FRAME_KEY

BLOCK_SIZE = 1024
ROWS_IN_TASK = 1 << 17
"""Frames of more rows than this are spread over many tasks."""
TASKS_PER_CORE = 4
"""Frames differ much in their pairs; several tasks for each core even that out."""
PAIRS_AT_ONCE = 1 << 16

HIST_SCHEMA = "array<struct<bin:int,bin_lo:double,bin_hi:double,pair_count:bigint>>"


def _finite_xyz() -> Column:
    return is_finite("x") & is_finite("y") & is_finite("z")


def weighted_points(atoms: DataFrame, keys: Sequence[str] = FRAME_KEY, extra: Sequence[str] = (),
                    finite_only: bool = True) -> DataFrame:
    """Distinct points of each group with their multiplicity ``w`` (repeated copies collapse)."""
    src = atoms.where(_finite_xyz()) if finite_only else atoms
    return src.groupBy(*keys, *extra, "x", "y", "z").agg(F.count(F.lit(1)).alias("w"))


def blocked(points: DataFrame, keys: Sequence[str], block_size: int, ident: Sequence[str]) -> DataFrame:
    """Attach the frame's block count ``_nb`` and the point's block ``_blk``.

    The per-frame sizes are a small aggregate joined back on the frame key; the
    points of a large frame spread over several join keys.
    """
    sizes = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(block_size)))).cast("int")
    hashed = F.xxhash64(*[F.col(c) for c in ident])
    return (
        join_frame_values(points, sizes, keys, ident)
        .withColumn("_nb", nb)
        .withColumn("_blk", F.pmod(hashed, F.col("_nb").cast("bigint")).cast("int"))
        .drop("_n")
    )


def self_pairs(points: DataFrame, keys: Sequence[str] = FRAME_KEY, extra: Sequence[str] = (),
               carry: Sequence[str] = (), block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every unordered pair {a, b} of points of a frame, a == b included, as a lazy stream.

    Columns: keys, carry columns (taken from point a), ``d`` (finite only),
    ``w_ordered`` (ordered pairs of rows, self-pairs included) and ``w_unordered``
    (unordered pairs of two different rows).

    On diagonal tiles a pair is kept once: points are ordered by a 64-bit hash,
    ties broken by the point values, so the common case is one long comparison.
    Columns stay flat (no structs) to keep the per-pair work inside generated code.
    """
    ident = [*extra, "x", "y", "z"]
    b = blocked(points, keys, block_size, ident).withColumn("_h", F.xxhash64(*[F.col(c) for c in ident]))
    left = b.select(
        *keys,
        F.col("_blk").alias("_i"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_j"),
        *[F.col(c).alias(f"{c}_a") for c in ident],
        F.col("w").alias("_wa"),
        F.col("_h").alias("_ha"),
        *carry,
    )
    right = b.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_i"),
        F.col("_blk").alias("_j"),
        *[F.col(c).alias(f"{c}_b") for c in ident],
        F.col("w").alias("_wb"),
        F.col("_h").alias("_hb"),
    )
    ha, hb = F.col("_ha"), F.col("_hb")
    values_a = F.struct(*[F.col(f"{c}_a") for c in ident])
    values_b = F.struct(*[F.col(f"{c}_b") for c in ident])
    same_values = F.lit(True)
    for c in ident:
        same_values = same_values & (F.col(f"{c}_a") == F.col(f"{c}_b"))
    once = (F.col("_i") < F.col("_j")) | (ha < hb) | ((ha == hb) & (values_a <= values_b))
    joined = left.join(right, [*keys, "_i", "_j"]).where(once)
    d = distance(F.col("x_a"), F.col("y_a"), F.col("z_a"), F.col("x_b"), F.col("y_b"), F.col("z_b"))
    same = (ha == hb) & same_values
    wa, wb = F.col("_wa"), F.col("_wb")
    return joined.select(
        *keys,
        *carry,
        d.alias("d"),
        F.when(same, wa * wa).otherwise(F.lit(2) * wa * wb).alias("w_ordered"),
        F.when(same, wa * (wa - 1) / 2).otherwise(wa * wb).cast("bigint").alias("w_unordered"),
    ).where(is_finite("d"))


def cross_pairs(left_points: DataFrame, right_points: DataFrame, keys: Sequence[str] = FRAME_KEY,
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every pair (a from the left points, b from the right points) of the same frame.

    Both sides are blocked by their own frame sizes and every left block meets every
    right block once.  Columns: keys, ``d`` (finite only), ``w`` = wa * wb.
    """
    ident = ["x", "y", "z"]
    lb = blocked(left_points, keys, block_size, ident)
    rb = blocked(right_points, keys, block_size, ident)
    l_nb = rb.groupBy(*keys).agg(F.max("_nb").alias("_nb_other"))
    r_nb = lb.groupBy(*keys).agg(F.max("_nb").alias("_nb_other"))
    left = join_frame_values(lb, l_nb, keys, ident).select(
        *keys, F.col("_blk").alias("_i"), F.explode(F.sequence(F.lit(0), F.col("_nb_other") - 1)).alias("_j"),
        F.col("x").alias("_xa"), F.col("y").alias("_ya"), F.col("z").alias("_za"), F.col("w").alias("_wa"))
    right = join_frame_values(rb, r_nb, keys, ident).select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("_nb_other") - 1)).alias("_i"), F.col("_blk").alias("_j"),
        F.col("x").alias("_xb"), F.col("y").alias("_yb"), F.col("z").alias("_zb"), F.col("w").alias("_wb"))
    joined = left.join(right, [*keys, "_i", "_j"])
    d = distance(F.col("_xa"), F.col("_ya"), F.col("_za"), F.col("_xb"), F.col("_yb"), F.col("_zb"))
    return joined.select(*keys, d.alias("d"), (F.col("_wa") * F.col("_wb")).alias("w")).where(is_finite("d"))


# ---------------------------------------------------------------- whole frames in one task

Counts = Iterator[tuple[np.ndarray, np.ndarray]]


def _parted(atoms: DataFrame, keys: Sequence[str], rows_in_task: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows with finite coordinates: those of frames that fit one task, and those of larger frames if there are any."""
    return part_by_size(atoms.where(_finite_xyz()).dropna(subset=list(keys)), keys, rows_in_task)


def _tasks(atoms: DataFrame) -> int:
    spark = atoms.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def _map_frames(atoms: DataFrame, keys: Sequence[str], work: Callable[[np.ndarray, dict[str, np.ndarray]], Iterator[dict[str, np.ndarray]]],
                made: str, extra: Sequence[str] = ()) -> DataFrame:
    """Keys and the columns ``made`` from each whole frame; ``work`` gets its x, y and z and its ``extra`` columns."""
    keys = list(keys)
    rows = atoms.select(*keys, *extra, "x", "y", "z")
    kinds = ", ".join(f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in keys)

    def run(table: pa.Table) -> Iterator[pa.Table]:
        begin = np.flatnonzero(starts(*[table[key].to_numpy() for key in keys]))
        places = np.array([table[a].to_numpy() for a in "xyz"])
        others = {name: table[name].to_numpy() for name in extra}
        frames, found = [], []
        for frame, (low, high) in enumerate(zip(begin, [*begin[1:], len(table)])):
            for part in work(places[:, low:high], {name: column[low:high] for name, column in others.items()}):
                frames.append(np.full(len(next(iter(part.values()))), begin[frame]))
                found.append(part)
        if found:
            columns = {name: np.concatenate([part[name] for part in found]) for name in found[0]}
            named = table.select(keys).take(pa.array(np.concatenate(frames)))
            yield pa.table({**{key: named[key] for key in keys}, **columns})

    return map_portions(rows.repartition(_tasks(atoms), *keys), keys, [], run, f"{kinds}, {made}")


# ---------------------------------------------------------------- largest distance

# Directions whose extreme points bound the largest distance from below: the axes,
# the face diagonals and the body diagonals of a cube.
EXTREME_DIRECTIONS = (
    (1, 0, 0), (0, 1, 0), (0, 0, 1),
    (1, 1, 0), (1, -1, 0), (1, 0, 1), (1, 0, -1), (0, 1, 1), (0, 1, -1),
    (1, 1, 1), (1, 1, -1), (1, -1, 1), (-1, 1, 1),
)


def far_pair_candidates(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The points that can be an end of a frame's farthest pair; the others are dropped.

    L is the largest extent of the frame along a few fixed directions u, divided by
    |u|; the extent along a direction never exceeds the largest distance, so
    L <= d_max.  A point whose distance to the farthest corner of the frame's bounding
    box is below L cannot be an end of a pair at d_max, so it is dropped.  The
    bound is lowered by a margin far above the rounding of the projections, so
    floating point never drops a needed point.  Where squares of the frame's extents
    overflow, some distances do too and the bound says nothing about the others, so
    every point of such a frame stays.  Everything is plain min and max
    aggregates plus one join per frame; the pair pass then runs on the survivors.
    """
    keys = list(keys)
    aggs = [f(a).alias(f"_{f.__name__}_{a}") for a in ("x", "y", "z") for f in (F.min, F.max)]
    aggs.append(F.max(F.abs("x") + F.abs("y") + F.abs("z")).alias("_size"))
    extents = []
    for i, (ux, uy, uz) in enumerate(EXTREME_DIRECTIONS):
        proj = F.col("x") * ux + F.col("y") * uy + F.col("z") * uz
        aggs += [F.max(proj).alias(f"_hi{i}"), F.min(proj).alias(f"_lo{i}")]
        extents.append((F.col(f"_hi{i}") - F.col(f"_lo{i}")) / F.lit(float((ux * ux + uy * uy + uz * uz) ** 0.5)))
    ext = points.groupBy(*keys).agg(*aggs)
    lower = F.greatest(*extents)
    margin = F.lit(1e-9) * (F.col("_size") + lower)
    ext = ext.select(*keys, *[f"_{f}_{a}" for a in ("x", "y", "z") for f in ("min", "max")],
                     (lower - margin).alias("_L"))
    joined = join_frame_values(points, ext, keys, ["x", "y", "z"])
    reach = {a: F.greatest(F.col(a) - F.col(f"_min_{a}"), F.col(f"_max_{a}") - F.col(a)) for a in ("x", "y", "z")}
    far = F.sqrt(reach["x"] * reach["x"] + reach["y"] * reach["y"] + reach["z"] * reach["z"])
    diagonal = [F.col(f"_max_{a}") - F.col(f"_min_{a}") for a in ("x", "y", "z")]
    bounded = is_finite(diagonal[0] * diagonal[0] + diagonal[1] * diagonal[1] + diagonal[2] * diagonal[2]) & is_finite("_L")
    return joined.where((far >= F.col("_L")) | ~bounded).select(*points.columns)


def frame_d_max(points: DataFrame, keys: Sequence[str], block_size: int = BLOCK_SIZE) -> DataFrame:
    """Largest finite pair distance of each group of weighted points (0 for a single point)."""
    candidates = far_pair_candidates(points, keys)
    return self_pairs(candidates, keys, block_size=block_size).groupBy(*keys).agg(F.max("d").alias("d_max"))


def max_pair_distance(atoms: DataFrame, keys: Sequence[str] = FRAME_KEY, block_size: int = BLOCK_SIZE,
                      rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Largest finite pair distance of each frame (0 for a lone atom) and its row count."""
    keys = list(keys)
    counts = atoms.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_atoms"))
    whole, large = _parted(atoms, keys, rows_in_task)
    dmax = _map_frames(whole, keys, lambda places, _: iter([{"d_max": np.array([largest_distance(places)])}]), "d_max double")
    if large is not None:
        dmax = dmax.unionByName(frame_d_max(weighted_points(large, keys), keys, block_size))
    return counts.join(dmax, keys, "left").select(*keys, "n_atoms", F.coalesce(F.col("d_max"), F.lit(0.0)).alias("d_max"))


# ---------------------------------------------------------------- the project's histogram

def _edges(prefix_w: Column, upto: int) -> list[Column]:
    """Edges e0 = 0, e(j+1) = e(j) + w by repeated double addition, for j < upto."""
    edges = [F.lit(0.0)]
    for _ in range(upto):
        edges.append(edges[-1] + prefix_w)
    return edges


def _check_bins(n_bins: int) -> int:
    if n_bins is None or int(n_bins) < 1:
        raise ValueError(f"n_bins must be at least 1, got {n_bins!r}")
    return int(n_bins)


def _third_bins(places: np.ndarray, _: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
    """Largest distance of a frame and ordered pairs in its closed bins 0 to 3, each a third of that wide."""
    d_max = largest_distance(places)
    edges = np.cumsum([0.0, *[d_max / 3] * 4])

    def bins(d: np.ndarray) -> np.ndarray:
        return np.concatenate([np.full(np.count_nonzero((edges[j] <= d) & (d <= edges[j + 1])), j) for j in range(4)])

    counts = np.bincount(bins(np.zeros(1)), minlength=4) * places.shape[1]
    for k, n in count_pairs(places, d_max / 3, bins):
        counts[k] += 2 * n
    yield {"d_max": np.array([d_max]), **{f"_c{j}": counts[j:j + 1] for j in range(4)}}


def sdh(atoms: DataFrame, n_bins: int | str, keys: Sequence[str] = FRAME_KEY, block_size: int = BLOCK_SIZE,
        rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """The project's spatial distance histogram of all ordered pairs, self-pairs included.

    Bin width is d_max / 3 whatever ``n_bins`` is; edges come from repeated addition;
    bins are closed at both ends, so a pair on an inner edge counts twice and the
    farthest pair can be lost to rounding.  Bins with equal lower edges merge
    (least bin number, largest upper edge, summed count), so d_max = 0 gives one bin
    (0, 0, 0) holding ``n_bins`` times the pairs.  Empty bins are kept.

    ``n_bins`` is a number, or the name of a column of ``atoms`` holding each
    group's bin count (constant within a group), so groups with different bin
    counts share one computation.

    Two pair passes: one for d_max, one for the counts.  When d_max > 0 only bins
    0-3 can be non-empty, so pairs are counted in those four bins, and the remaining
    bins are filled with zeros.
    """
    keys = list(keys)
    if isinstance(n_bins, str):
        bins_col = n_bins
        src = atoms.where(F.col(bins_col) >= 1)
    else:
        bins_col = "_n_bins"
        src = atoms.withColumn(bins_col, F.lit(_check_bins(n_bins)))
    # the bin count is constant within a group, so it can ride along as a grouping key
    groups = keys + [bins_col]
    whole, large = _parted(src, groups, rows_in_task)
    counts = _map_frames(whole, groups, _third_bins, "d_max double, " + ", ".join(f"_c{j} long" for j in range(4)))
    if large is not None:
        counts = counts.unionByName(_spread_third_bins(large, groups, block_size))
    bins = counts.withColumn("_w", F.col("d_max") / F.lit(3.0)).withColumn("bin", F.explode(F.sequence(F.lit(0), F.col(bins_col) - 1)))
    # edges by running sums: a running sum adds w to the previous edge, row by row
    upto_here = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("bin_hi", F.sum("_w").over(upto_here)).withColumn(
        "bin_lo", F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    count = (
        F.when(F.col("bin") == 0, F.col("_c0"))
        .when(F.col("bin") == 1, F.col("_c1"))
        .when(F.col("bin") == 2, F.col("_c2"))
        .when(F.col("bin") == 3, F.col("_c3"))
        .when(F.col("_w") == 0, F.col("_c0"))
        .otherwise(F.lit(0))
    )
    merged = bins.groupBy(*keys, "bin_lo").agg(
        F.min("bin").alias("bin"), F.max("bin_hi").alias("bin_hi"), F.sum(count).cast("bigint").alias("pair_count")
    )
    return merged.select(*keys, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi", "pair_count")


def _spread_third_bins(atoms: DataFrame, groups: Sequence[str], block_size: int) -> DataFrame:
    """What :func:`_third_bins` gives, for frames that are too large for one task."""
    points = weighted_points(atoms, groups)
    dmax = frame_d_max(points, groups, block_size)
    e = _edges(F.col("d_max") / F.lit(3.0), 4)
    framed = dmax.select(*groups, "d_max", *[e[j].alias(f"_e{j}") for j in range(5)])
    pts = join_frame_values(points, framed, groups, ["x", "y", "z"])
    pairs = self_pairs(pts, groups, carry=["d_max", *[f"_e{j}" for j in range(5)]], block_size=block_size)
    d = F.col("d")
    return pairs.groupBy(*groups).agg(
        F.max("d_max").alias("d_max"),
        *[F.sum(F.when((F.col(f"_e{j}") <= d) & (d <= F.col(f"_e{j + 1}")), F.col("w_ordered")).otherwise(F.lit(0)))
          .alias(f"_c{j}") for j in range(4)]
    )


def sdh_text(atoms: DataFrame, n_bins: int, keys: Sequence[str] = FRAME_KEY, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each frame's project histogram as one string ``(lo:count)(lo:count)...`` in increasing lower edge.

    A frame without any finite point has an empty string.
    """
    texts = hist_to_text(sdh(atoms, n_bins, keys, block_size), keys)
    return atoms.select(*keys).distinct().join(texts, list(keys), "left").select(*keys, F.coalesce("hist", F.lit("")).alias("hist"))


def hist_to_text(hist: DataFrame, keys: Sequence[str] = FRAME_KEY) -> DataFrame:
    """Fold histogram rows (bin_lo, pair_count) into the printable per-frame string."""
    item = F.concat(F.lit("("), java_double_text(F.col("bin_lo")), F.lit(":"), F.col("pair_count").cast("string"), F.lit(")"))
    parts = hist.select(*keys, "bin_lo", item.alias("_item"))
    folded = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("bin_lo", "_item"))).alias("_parts"))
    return folded.select(*keys, F.array_join(F.transform("_parts", lambda s: s["_item"]), "").alias("hist"))


def _equal_bins(n: int) -> Callable[[np.ndarray, dict[str, np.ndarray]], Iterator[dict[str, np.ndarray]]]:
    """Counts the ordered pairs of a frame in ``n`` bins up to its largest distance; in one bin if that is 0."""

    def work(places: np.ndarray, _: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        d_max = largest_distance(places)

        def bins(d: np.ndarray) -> np.ndarray:
            return np.minimum(n - 1, np.floor((d / d_max) * n)).astype(np.int64) if d_max > 0 else np.zeros(len(d), dtype=np.int64)

        counts = np.zeros(n, dtype=np.int64)
        counts[0] = places.shape[1]
        for k, pairs in count_pairs(places, d_max / n, bins):
            # a product that rounds to the largest distance belongs to the last bin
            np.add.at(counts, np.minimum(k, n - 1), 2 * pairs)
        held = np.flatnonzero(counts)
        yield {"d_max": np.full(len(held), d_max), "bin": held, "_c": counts[held]}

    return work


def sdh_equal_width(atoms: DataFrame, n: int, keys: Sequence[str] = FRAME_KEY, block_size: int = BLOCK_SIZE,
                    rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Histogram of all ordered pairs in ``n`` equal bins over [0, d_max]; right-open except the last.

    d_max = 0 gives a single bin 0 with both edges 0.  Empty bins are kept with count 0.
    """
    n = _check_bins(n)
    keys = list(keys)
    whole, large = _parted(atoms, keys, rows_in_task)
    counts = _map_frames(whole, keys, _equal_bins(n), "d_max double, bin long, _c long")
    if large is not None:
        points = weighted_points(large, keys)
        pts = join_frame_values(points, frame_d_max(points, keys, block_size), keys, ["x", "y", "z"])
        pairs = self_pairs(pts, keys, carry=["d_max"], block_size=block_size)
        bin_of = F.when(
            F.col("d_max") > 0, F.least(F.lit(n - 1), F.floor((F.col("d") / F.col("d_max")) * F.lit(n)).cast("int"))
        ).otherwise(F.lit(0))
        counts = counts.unionByName(pairs.groupBy(*keys, "d_max", bin_of.cast("bigint").alias("bin")).agg(F.sum("w_ordered").alias("_c")))
    # every frame has a pair in bin 0, an atom with itself: its row brings the empty bins
    last_bin = F.when((F.col("bin") == 0) & (F.col("d_max") > 0), F.lit(n - 1)).otherwise(F.lit(0)).cast("bigint")
    own = F.struct("bin", F.col("_c").alias("n"))
    empty = F.transform(F.sequence(F.lit(1).cast("bigint"), last_bin), lambda k: F.struct(k.alias("bin"), F.lit(0).cast("bigint").alias("n")))
    filled = F.when(last_bin > 0, F.concat(F.array(own), empty)).otherwise(F.array(own))
    out = counts.select(*keys, "d_max", F.explode(filled).alias("_b")).groupBy(*keys, "d_max", F.col("_b.bin").alias("bin")).agg(F.sum("_b.n").alias("_c"))
    lo = F.when(F.col("d_max") > 0, (F.col("bin") * F.col("d_max")) / F.lit(float(n))).otherwise(F.lit(0.0))
    hi = F.when(F.col("d_max") > 0, ((F.col("bin") + 1) * F.col("d_max")) / F.lit(float(n))).otherwise(F.lit(0.0))
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), lo.alias("bin_lo"), hi.alias("bin_hi"),
                      F.col("_c").cast("bigint").alias("pair_count"))


# ---------------------------------------------------------------- fixed-width histograms

def _check_width(width: float) -> float:
    if width is None or not (float(width) > 0) or float(width) == float("inf"):
        raise ValueError(f"width must be a positive number, got {width!r}")
    return float(width)


def _fixed_bins(width: float) -> Callable[[np.ndarray], np.ndarray]:
    def bins(d: np.ndarray) -> np.ndarray:
        k = np.floor(d / width)
        return np.where(k < 2.0**63, k, 0).astype(np.int64) + np.where(k < 2.0**63, 0, np.iinfo(np.int64).max)

    return bins


def _count_widths(whole: DataFrame, keys: Sequence[str], width: float, types: tuple[int, int] | None = None) -> DataFrame:
    """Bins and pair counts of frames that fit one task: of all pairs, or of those between two types."""
    bins = _fixed_bins(width)

    def work(places: np.ndarray, extra: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        sides = [places, None] if types is None else [places[:, extra["atom_type"] == kind] for kind in types]
        for k, n in count_pairs(sides[0], width, bins, sides[1]):
            yield {"bin": k, "pair_count": n}

    return _map_frames(whole, keys, work, "bin long, pair_count long", () if types is None else ("atom_type",))


def _by_bin(counted: DataFrame, pairs: DataFrame | None, group: Sequence[str], width: float, weight: str) -> DataFrame:
    """Sums by bin of frames counted in one task and of the pairs of larger ones."""
    counted = counted.select(*group, "bin", "pair_count")
    if pairs is not None:
        k = F.floor(F.col("d") / F.lit(width)).cast("bigint")
        counted = counted.unionByName(pairs.where(F.col(weight) > 0).groupBy(*group, k.alias("bin")).agg(F.sum(weight).cast("bigint").alias("pair_count")))
    sums = counted.groupBy(*group, "bin").agg(F.sum("pair_count").alias("pair_count"))
    return sums.select(*group, "bin", (F.col("bin") * F.lit(width)).alias("bin_lo"), "pair_count")


def _all_widths(atoms: DataFrame, width: float, keys: Sequence[str], group: Sequence[str], block_size: int, rows_in_task: int) -> DataFrame:
    whole, large = _parted(atoms, keys, rows_in_task)
    pairs = None if large is None else self_pairs(weighted_points(large, keys), keys, block_size=block_size)
    return _by_bin(_count_widths(whole, keys, width), pairs, group, width, "w_unordered")


def sdh_fixed_width(atoms: DataFrame, width: float, keys: Sequence[str] = FRAME_KEY, block_size: int = BLOCK_SIZE,
                    rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Histogram of the N(N-1)/2 pairs of different rows in bins [k w, (k+1) w); non-empty bins only."""
    return _all_widths(atoms, _check_width(width), keys, keys, block_size, rows_in_task)


def type_pair_sdh(atoms: DataFrame, type_a: int, type_b: int, width: float, keys: Sequence[str] = FRAME_KEY,
                  block_size: int = BLOCK_SIZE, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Fixed-width histogram of distances between atoms of types A and B in each frame.

    For A = B: unordered pairs of two different rows of type A.  Otherwise every
    pair of one row of type A and one of type B.  Swapping A and B gives the same rows.
    """
    width, types = _check_width(width), (int(type_a), int(type_b))
    used = atoms.where(F.col("atom_type").isin(*types))
    if types[0] == types[1]:
        return sdh_fixed_width(used, width, keys, block_size, rows_in_task)
    whole, large = _parted(used, keys, rows_in_task)
    pairs = None
    if large is not None:
        left, right = (weighted_points(large.where(F.col("atom_type") == F.lit(kind)), keys) for kind in types)
        pairs = cross_pairs(left, right, keys, block_size)
    return _by_bin(_count_widths(whole, keys, width, types), pairs, keys, width, "w")


def sdh_run_total(atoms: DataFrame, width: float, block_size: int = BLOCK_SIZE, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Fixed-width pair histogram summed over the frames of each run, with the run's frame count.

    Pairs never span two frames; the counts of a run's frames are summed before and after one shuffle.
    """
    hist = _all_widths(atoms, _check_width(width), FRAME_KEY, ["run_id"], block_size, rows_in_task)
    frames = atoms.groupBy("run_id").agg(F.countDistinct("frame_no").alias("n_frames"))
    return hist.join(frames, "run_id").select("run_id", "bin", "bin_lo", "pair_count", "n_frames")


def added_pairs(new: DataFrame, earlier: DataFrame, width: float, keys: Sequence[str] = FRAME_KEY, group: Sequence[str] = FRAME_KEY,
                block_size: int = BLOCK_SIZE, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Fixed-width histogram of the pairs that new rows make, with each other and with earlier rows of their frame."""
    width = _check_width(width)
    bins = _fixed_bins(width)

    def work(places: np.ndarray, extra: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        fresh = places[:, extra["_new"] == 1]
        for other in (None, places[:, extra["_new"] == 0]):
            for k, n in count_pairs(fresh, width, bins, other):
                yield {"bin": k, "pair_count": n}

    rows = [side.select(*keys, "x", "y", "z", F.lit(mark).alias("_new")) for side, mark in ((new, 1), (earlier, 0))]
    whole, large = _parted(rows[0].unionByName(rows[1]), keys, rows_in_task)
    pairs = None
    if large is not None:
        fresh, old = (weighted_points(large.where(F.col("_new") == mark), keys) for mark in (1, 0))
        among_new = self_pairs(fresh, keys, block_size=block_size).select(*keys, "d", F.col("w_unordered").alias("w"))
        pairs = among_new.unionByName(cross_pairs(fresh, old, keys, block_size))
    return _by_bin(_map_frames(whole, keys, work, "bin long, pair_count long", ("_new",)), pairs, group, width, "w")


def rdf(atoms: DataFrame, type_a: int, type_b: int, width: float, keys: Sequence[str] = FRAME_KEY,
        block_size: int = BLOCK_SIZE) -> DataFrame:
    """Radial distribution function between two atom types: how much denser than average each shell is.

    Bins and pair counts are those of :func:`type_pair_sdh`.  g is the density of pairs in the
    shell divided by that in the bounding box of the frame's finite positions; null when the
    box has no volume or the ratio is not finite.
    """
    counts = type_pair_sdh(atoms, type_a, type_b, width, keys, block_size)
    frames = atoms.where(_finite_xyz()).groupBy(*keys).agg(*[(F.max(a) - F.min(a)).alias(f"_d{a}") for a in "xyz"])
    total = counts.groupBy(*keys).agg(F.sum("pair_count").alias("_pairs")).join(frames, list(keys))
    k, w = F.col("bin").cast("double"), float(width)
    shell = F.lit(4 / 3 * math.pi * w * w * w) * (3 * k * k + 3 * k + 1)
    volume = F.col("_dx") * F.col("_dy") * F.col("_dz")
    g = F.when(volume > 0, F.try_divide(F.col("pair_count") / shell, F.col("_pairs") / volume))
    return counts.join(total, list(keys)).select(*keys, "bin", F.col("bin_lo").alias("r_lo"), "pair_count", finite_or_null(g).alias("g"))


# ---------------------------------------------------------------- every pair

def pair_distances(atoms: DataFrame, keys: Sequence[str] = FRAME_KEY, block_size: int = BLOCK_SIZE,
                   copy_chunk: int = 64, run_id: int | None = None, first: int | None = None, last: int | None = None,
                   rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Every ordered pair (a, b) of rows within each frame, a = b included: N squared rows.

    ``run_id`` and the frame range ``first`` to ``last`` (inclusive) bound the output; without
    them all frames of the table are taken.  d is returned as computed, NaN and infinite values
    included.

    Whole frames are shuffled once and paired inside a task, some atoms at a time, so what is
    shuffled grows with the atoms and not with their pairs.  Larger frames are spread over many tasks.
    """
    keys = list(keys)
    rows = select_frames(atoms, run_id, first, last).select(*keys, "atom_id", "x", "y", "z").dropna(subset=keys)
    whole, large = part_by_size(rows, keys, rows_in_task)
    kinds = ", ".join(f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in keys)
    out = map_portions(whole.repartition(_tasks(atoms), *keys), keys, [], lambda table: _every_distance(table, keys),
                       f"{kinds}, atom_id_a {rows.schema['atom_id'].dataType.simpleString()}, atom_id_b {rows.schema['atom_id'].dataType.simpleString()}, d double")
    return out if large is None else out.unionByName(_spread_distances(large, keys, block_size, copy_chunk))


def _every_distance(table: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Every ordered pair of the rows of each frame, about ``PAIRS_AT_ONCE`` at a time."""
    begin = np.flatnonzero(starts(*[table[key].to_numpy() for key in keys]))
    places = np.array([table[a].to_numpy() for a in "xyz"])
    unknown = np.any([table[a].is_null().to_numpy() for a in "xyz"], axis=0)
    for low, high in zip(begin, [*begin[1:], len(table)]):
        others = np.arange(low, high)
        step = max(1, PAIRS_AT_ONCE // len(others))
        for top in range(low, high, step):
            ones = others[top - low:top - low + step]
            with np.errstate(over="ignore", invalid="ignore"):
                d = apart(places[:, ones, None], places[:, None, low:high]).ravel()
            null = (unknown[ones, None] | unknown[low:high]).ravel() if unknown[low:high].any() else None
            frame = table.select(keys).take(np.full(len(d), low))
            yield pa.table({**{key: frame[key] for key in keys}, "atom_id_a": table["atom_id"].take(np.repeat(ones, len(others))),
                            "atom_id_b": table["atom_id"].take(np.tile(others, len(ones))), "d": pa.array(d, mask=null)})


def _spread_distances(rows: DataFrame, keys: Sequence[str], block_size: int, copy_chunk: int) -> DataFrame:
    """Every ordered pair of frames that are too large for one task.

    Equal rows (same atom id and position) are collapsed into a point with a multiplicity,
    split into chunks of at most ``copy_chunk`` copies so that one hot group of
    copies spreads over many blocks; each pair of chunks expands to its
    ``wa * wb`` output rows.
    """
    grouped = rows.groupBy(*keys, "atom_id", "x", "y", "z").agg(F.count(F.lit(1)).alias("_m"))
    n_chunks = F.ceil(F.col("_m") / F.lit(float(copy_chunk))).cast("int")
    chunked = grouped.select(
        *keys, "atom_id", "x", "y", "z", "_m", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk")
    ).withColumn("w", F.least(F.lit(copy_chunk).cast("bigint"), F.col("_m") - F.col("_chunk") * F.lit(copy_chunk)))
    ident = ["atom_id", "x", "y", "z", "_chunk"]
    b = blocked(chunked.drop("_m"), keys, block_size, ident)
    left = b.select(*keys, F.col("_blk").alias("_i"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_j"),
                    F.col("atom_id").alias("atom_id_a"), F.col("x").alias("_xa"), F.col("y").alias("_ya"),
                    F.col("z").alias("_za"), F.col("w").alias("_wa"))
    right = b.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_i"), F.col("_blk").alias("_j"),
                     F.col("atom_id").alias("atom_id_b"), F.col("x").alias("_xb"), F.col("y").alias("_yb"),
                     F.col("z").alias("_zb"), F.col("w").alias("_wb"))
    joined = left.join(right, [*keys, "_i", "_j"])
    d = distance(F.col("_xa"), F.col("_ya"), F.col("_za"), F.col("_xb"), F.col("_yb"), F.col("_zb"))
    repeat = F.col("_wa") * F.col("_wb")
    out = joined.select(*keys, "atom_id_a", "atom_id_b", d.alias("d"), repeat.alias("_r"))
    return out.select(*keys, "atom_id_a", "atom_id_b", "d", F.explode(F.sequence(F.lit(1), F.col("_r").cast("int"))).alias("_k")).drop("_k")


# ---------------------------------------------------------------- approximate answers

QUANTILES = (0.1, 0.5, 0.9)
SAMPLE_BLOCK = 256
NEIGHBOURS = 4
SKETCH_SIZE = 4096
COPY_RUN = 4096


def _single_rows(atoms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Finite positions, one row per atom row; copies get a number ``_copy``, so that a hash can part them."""
    runs = weighted_points(atoms, keys).withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("w") - 1) / COPY_RUN))))
    in_run = F.least(F.lit(COPY_RUN).cast("bigint"), F.col("w") - F.col("_run") * COPY_RUN)
    numbered = runs.select(*keys, "x", "y", "z", "_run", F.explode(F.sequence(F.lit(1).cast("bigint"), in_run)).alias("_k"))
    return numbered.select(*keys, "x", "y", "z", (F.col("_run") * COPY_RUN + F.col("_k")).alias("_copy"))


def sampled_pairs(atoms: DataFrame, keys: Sequence[str] = FRAME_KEY, block_size: int = SAMPLE_BLOCK,
                  neighbours: int = NEIGHBOURS) -> DataFrame:
    """A random share of each frame's unordered pairs of different rows: keys, ``n_pairs`` and ``d`` (finite only).

    Rows are dealt into blocks by hash and the blocks stand in a ring; each meets itself and
    the next ``neighbours`` ones.  Every row takes part and every pair is equally likely to be
    included, so the work grows with a frame's rows, not with their square.  In a ring of at
    most ``2 * neighbours + 1`` blocks all pairs meet.  ``n_pairs`` is the number of all pairs
    of the frame.  It is null where distances can overflow: such a frame's finite pairs
    have to be counted, so its blocks all meet.
    """
    keys = list(keys)
    ident = ["x", "y", "z", "_copy"]
    rows = _single_rows(atoms, keys)
    frames = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[(F.max(a) - F.min(a)).alias(f"_d{a}") for a in "xyz"])
    bounded = is_finite(F.col("_dx") * F.col("_dx") + F.col("_dy") * F.col("_dy") + F.col("_dz") * F.col("_dz"))
    frames = frames.select(*keys, "_n", F.ceil(F.col("_n") / F.lit(float(block_size))).cast("int").alias("_nb"), bounded.alias("_bounded"))
    half = F.floor(F.col("_nb") / 2).cast("int")
    frames = frames.select(
        *keys, "_nb", F.when(F.col("_bounded"), F.least(F.lit(neighbours), half)).otherwise(half).alias("_reach"),
        F.when(F.col("_bounded"), (F.col("_n") * (F.col("_n") - 1) / 2).cast("bigint")).alias("n_pairs"))
    dealt = join_frame_values(rows, frames, keys, ident).withColumn("_h", F.xxhash64(*ident))
    steps = dealt.withColumn("_blk", F.pmod("_h", F.col("_nb").cast("bigint")).cast("int")).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_reach"))))
    # in an even ring, opposite blocks would meet twice
    left = steps.where((2 * F.col("_step") < F.col("_nb")) | (2 * F.col("_blk") < F.col("_nb"))).select(
        *keys, "_blk", "_step", "n_pairs", *[F.col(c).alias(f"{c}_a") for c in [*ident, "_h"]])
    right = steps.select(*keys, F.pmod(F.col("_blk") - F.col("_step"), F.col("_nb")).alias("_blk"), "_step",
                         *[F.col(c).alias(f"{c}_b") for c in [*ident, "_h"]])
    values_a, values_b = (F.struct(*[F.col(f"{c}_{side}") for c in ident]) for side in "ab")
    once = (F.col("_step") > 0) | (F.col("_h_a") < F.col("_h_b")) | ((F.col("_h_a") == F.col("_h_b")) & (values_a < values_b))
    joined = left.join(right, [*keys, "_blk", "_step"]).where(once)
    d = distance(F.col("x_a"), F.col("y_a"), F.col("z_a"), F.col("x_b"), F.col("y_b"), F.col("z_b"))
    return joined.select(*keys, "n_pairs", d.alias("d")).where(is_finite("d"))


def approx_pair_distance_quantiles(atoms: DataFrame, keys: Sequence[str] = FRAME_KEY, block_size: int = SAMPLE_BLOCK,
                                   neighbours: int = NEIGHBOURS, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each frame's pair distances.

    The population is every unordered pair of two different rows with a finite distance;
    ``n_pairs`` is its exact size.  Frames are dealt into rings of blocks as in :func:`sampled_pairs`,
    inside one task where they fit; with the default parameters the whole error stays well below
    1 % of the rank.  Distances of larger frames go into a mergeable sketch.
    """
    keys, names = list(keys), [f"q{round(p * 100)}" for p in QUANTILES]

    def work(places: np.ndarray, _: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        n_pairs, parts = sampled(places, block_size, neighbours)
        counted, found = quantiles(places.shape[1], parts, QUANTILES)
        if counted:
            yield {"n_pairs": np.array([counted if n_pairs is None else n_pairs]), **{name: found[k:k + 1] for k, name in enumerate(names)}}

    whole, large = _parted(atoms, keys, rows_in_task)
    out = _map_frames(whole, keys, work, "n_pairs long, " + ", ".join(f"{name} double" for name in names))
    if large is None:
        return out
    sketches = sampled_pairs(large, keys, block_size, neighbours).groupBy(*keys).agg(
        F.coalesce(F.max("n_pairs"), F.count(F.lit(1))).alias("n_pairs"), F.kll_sketch_agg_double("d", F.lit(SKETCH_SIZE)).alias("_sketch"))
    return out.unionByName(sketches.select(
        *keys, "n_pairs", *[F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(name) for p, name in zip(QUANTILES, names)]))


def approx_sdh_fixed_width(atoms: DataFrame, width: float, keys: Sequence[str] = FRAME_KEY, block_size: int = SAMPLE_BLOCK,
                           neighbours: int = NEIGHBOURS, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Estimated fixed-width histogram of each frame's pair distances, for frames too large to count every pair.

    Frames are dealt into rings of blocks as in :func:`sampled_pairs`, inside one task where they
    fit, and the counts are scaled to the number of all pairs.  With the default parameters a
    bin's standard error is below 0.1 % of all pairs of the frame.
    """
    width, keys = _check_width(width), list(keys)
    bins = _fixed_bins(width)

    def work(places: np.ndarray, _: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        n_pairs, parts = sampled(places, block_size, neighbours)
        found = [counts for one, other in parts for counts in count_pairs(one, width, bins, other)]
        held, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        counts = np.zeros(len(held), dtype=np.int64)
        np.add.at(counts, at, np.concatenate([n for _, n in found]))
        if n_pairs is not None:
            counts = np.rint(counts * (n_pairs / counts.sum())).astype(np.int64)
        yield {"bin": held, "est_count": counts}

    whole, large = _parted(atoms, keys, rows_in_task)
    out = _map_frames(whole, keys, work, "bin long, est_count long")
    if large is not None:
        counted = sampled_pairs(large, keys, block_size, neighbours).groupBy(*keys, F.floor(F.col("d") / F.lit(width)).cast("bigint").alias("bin")).agg(
            F.count(F.lit(1)).alias("_c"), F.max("n_pairs").alias("_all"))
        scale = counted.groupBy(*keys).agg((F.coalesce(F.max("_all"), F.sum("_c")) / F.sum("_c")).alias("_scale"))
        out = out.unionByName(counted.join(scale, keys).select(*keys, "bin", F.round(F.col("_c") * F.col("_scale")).cast("bigint").alias("est_count")))
    return out.select(*keys, "bin", (F.col("bin") * F.lit(width)).alias("bin_lo"), "est_count")


# DuckDB statements over ``frame_atoms`` that state what the pair queries return.

_ORDERED_PAIRS_SQL = """
ordered_pairs AS (
  SELECT a.run_id, a.frame_no,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS d
  FROM frame_atoms a JOIN frame_atoms b ON a.run_id = b.run_id AND a.frame_no = b.frame_no
), finite_pairs AS (SELECT * FROM ordered_pairs WHERE isfinite(d))"""

_DISTINCT_ROW_PAIRS_SQL = """
numbered AS (SELECT row_number() OVER () AS rid, * FROM {source}),
row_pairs AS (
  SELECT a.run_id, a.frame_no,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS d
  FROM numbered a JOIN numbered b ON a.run_id = b.run_id AND a.frame_no = b.frame_no AND a.rid < b.rid
)"""

MAX_PAIR_DISTANCE_SQL = (
    "WITH" + _ORDERED_PAIRS_SQL + """,
counts AS (SELECT run_id, frame_no, count(*) AS n_atoms FROM frame_atoms GROUP BY run_id, frame_no),
far AS (SELECT run_id, frame_no, max(d) AS d_max FROM finite_pairs GROUP BY run_id, frame_no)
SELECT run_id, frame_no, n_atoms, coalesce(d_max, 0.0) AS d_max FROM counts LEFT JOIN far USING (run_id, frame_no)"""
)


def project_sdh_sql(n_bins: int) -> str:
    """The project's histogram with repeated-addition edges, closed bins and merged equal edges."""
    return (
        "WITH RECURSIVE" + _ORDERED_PAIRS_SQL + f""",
edges(run_id, frame_no, j, w, lo, hi) AS (
  SELECT run_id, frame_no, 0, max(d) / 3, 0.0::DOUBLE, 0.0::DOUBLE + max(d) / 3 FROM finite_pairs GROUP BY run_id, frame_no
  UNION ALL
  SELECT run_id, frame_no, j + 1, w, hi, hi + w FROM edges WHERE j + 1 < {int(n_bins)}
)
SELECT run_id, frame_no, min(j)::INTEGER AS bin, lo AS bin_lo, max(hi) AS bin_hi,
       count(*) FILTER (WHERE d >= lo AND d <= hi) AS pair_count
FROM edges JOIN finite_pairs USING (run_id, frame_no)
GROUP BY run_id, frame_no, lo"""
    )


def equal_width_sdh_sql(n: int) -> str:
    return (
        "WITH" + _ORDERED_PAIRS_SQL + f""",
far AS (SELECT run_id, frame_no, max(d) AS d_max FROM finite_pairs GROUP BY run_id, frame_no),
bins AS (SELECT run_id, frame_no, d_max, unnest(range(0, CASE WHEN d_max > 0 THEN {n} ELSE 1 END)) AS bin FROM far),
counted AS (
  SELECT p.run_id, p.frame_no,
         CASE WHEN f.d_max > 0 THEN least({n} - 1, floor((p.d / f.d_max) * {n}))::BIGINT ELSE 0 END AS bin,
         count(*) AS c
  FROM finite_pairs p JOIN far f USING (run_id, frame_no) GROUP BY ALL
)
SELECT run_id, frame_no, bin::INTEGER AS bin,
       CASE WHEN d_max > 0 THEN (bin * d_max) / {float(n)} ELSE 0.0 END AS bin_lo,
       CASE WHEN d_max > 0 THEN ((bin + 1) * d_max) / {float(n)} ELSE 0.0 END AS bin_hi,
       coalesce(c, 0) AS pair_count
FROM bins LEFT JOIN counted USING (run_id, frame_no, bin)"""
    )


def fixed_width_sdh_sql(width: float, source: str = "frame_atoms") -> str:
    return (
        "WITH" + _DISTINCT_ROW_PAIRS_SQL.format(source=source) + f"""
SELECT run_id, frame_no, floor(d / {width!r})::BIGINT AS bin, floor(d / {width!r})::BIGINT * {width!r} AS bin_lo,
       count(*) AS pair_count
FROM row_pairs WHERE isfinite(d) GROUP BY ALL"""
    )


def type_pair_sdh_sql(type_a: int, type_b: int, width: float) -> str:
    if type_a == type_b:
        return fixed_width_sdh_sql(width, f"(SELECT * FROM frame_atoms WHERE atom_type = {int(type_a)})")
    return f"""
WITH p AS (
  SELECT a.run_id, a.frame_no,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS d
  FROM frame_atoms a JOIN frame_atoms b ON a.run_id = b.run_id AND a.frame_no = b.frame_no
  WHERE a.atom_type = {int(type_a)} AND b.atom_type = {int(type_b)}
)
SELECT run_id, frame_no, floor(d / {width!r})::BIGINT AS bin, floor(d / {width!r})::BIGINT * {width!r} AS bin_lo,
       count(*) AS pair_count
FROM p WHERE isfinite(d) GROUP BY ALL"""


def run_total_sdh_sql(width: float) -> str:
    return (
        "WITH" + _DISTINCT_ROW_PAIRS_SQL.format(source="frame_atoms") + f""",
frames AS (SELECT run_id, count(DISTINCT frame_no) AS n_frames FROM frame_atoms GROUP BY run_id),
hist AS (
  SELECT run_id, floor(d / {width!r})::BIGINT AS bin, count(*) AS pair_count
  FROM row_pairs WHERE isfinite(d) GROUP BY ALL
)
SELECT run_id, bin, bin * {width!r} AS bin_lo, pair_count, n_frames FROM hist JOIN frames USING (run_id)"""
    )


def every_pair_sql(run_id: int) -> str:
    return f"""
SELECT a.run_id, a.frame_no, a.atom_id AS atom_id_a, b.atom_id AS atom_id_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS d
FROM frame_atoms a JOIN frame_atoms b ON a.run_id = b.run_id AND a.frame_no = b.frame_no
WHERE a.run_id = {int(run_id)}"""
