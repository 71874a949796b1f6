"""Atoms near each other: clusters, nearest neighbours and contacts.

Near atoms are found through cells.  A frame is cut into cubes a little wider than twice the
distance asked for, so the surroundings of an atom touch at most two cubes along each axis.
Every atom lies in one cube and looks into the up to eight that its surroundings touch, which
is an equi-join on frame and cube.  The work grows with the number of near pairs, not with the
square of a frame's atoms, and a large frame spreads over as many join keys as it has cubes.

Most frames are small enough for one task.  Their atoms are shuffled once, whole frames together,
and compared there, cube by cube in the same way; only larger frames go through joins.

Distances are exact; cubes only choose what is compared.  Coordinates may be up to 10 ** 12
times the distance asked for.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.functions import distance, is_finite
from trajframe.operators.components import component_labels, roots
from trajframe.operators.frames import join_frame_values
from trajframe.operators.motion import atom_positions
from trajframe.operators.portions import map_portions, part_by_size, starts
from trajframe.operators.quality import previous_value
from trajframe.session import materialize
from trajframe.sources.tables import FRAME_KEY

CELL_WIDTH = 2.01
"""Width of a cube in units of the distance asked for."""
MARGIN = 1.001
"""How much further than asked an atom looks for cubes, so that rounding never hides one."""

ATOMS_IN_TASK = 1 << 16
"""Frames of more rows are spread over many tasks."""
PAIRS_AT_ONCE = 1 << 20


def _check_distance(r: float) -> float:
    if r is None or not 0 < float(r) < math.inf:
        raise ValueError(f"the distance must be a positive number, got {r!r}")
    return float(r)


def near_pairs(seekers: DataFrame, points: DataFrame, r: Column, keys: Sequence[str] = FRAME_KEY) -> DataFrame:
    """Pairs of a seeker and another atom of its frame at most ``r`` away: keys, atom_id, other_id, d.

    Both tables have keys, atom_id, finite x, y, z and the columns that ``r`` reads, which must
    be the same for all rows of a frame.
    """
    keys = list(keys)
    cell = lambda at: F.floor(at / (r * CELL_WIDTH))
    looking = seekers.select(*keys, "atom_id", "x", "y", "z", r.alias("_r"), *[
        F.array_distinct(F.array(cell(F.col(a) - r * MARGIN), cell(F.col(a) + r * MARGIN))).alias(f"_c{a}") for a in "xyz"])
    for a in "xyz":
        looking = looking.withColumn(f"_c{a}", F.explode(f"_c{a}"))
    placed = points.select(*keys, F.col("atom_id").alias("other_id"), *[F.col(a).alias(f"_{a}") for a in "xyz"], *[cell(F.col(a)).alias(f"_c{a}") for a in "xyz"])
    met = looking.join(placed, [*keys, "_cx", "_cy", "_cz"]).where("atom_id <> other_id")
    d = distance(F.col("x"), F.col("y"), F.col("z"), F.col("_x"), F.col("_y"), F.col("_z"))
    return met.select(*keys, "atom_id", "other_id", d.alias("d"), "_r").where(F.col("d") <= F.col("_r")).drop("_r")


def _cell_name(frame: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """A 64-bit hash of frame and cube."""
    name = frame.astype(np.uint64)
    for column in cells:
        name = (name ^ (name >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + column.view(np.uint64)
    return (name ^ (name >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def pairs_in_frames(frame: np.ndarray, places: np.ndarray, r: np.ndarray, seekers: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one frame at most ``r`` apart, some at a time: row, other row, distance.

    ``frame`` numbers the frames, ``places`` has the rows x, y and z, all finite, and ``r`` is the same
    for all rows of a frame.  Each pair comes once; with ``seekers`` (row numbers) it comes for
    each of its rows that is a seeker.
    """
    with np.errstate(over="ignore"):
        cells = np.clip(np.floor(places / (r * MARGIN)), -(2.0**62), 2.0**62).astype(np.int64)
    names = _cell_name(frame, cells)
    order = np.argsort(names)
    known, first, count = np.unique(names[order], return_index=True, return_counts=True)
    asking = np.arange(len(frame)) if seekers is None else seekers
    for step in itertools.product((-1, 0, 1), repeat=3):
        if seekers is None and step < (0, 0, 0):
            continue
        wanted = cells[:, asking] + np.array(step)[:, None]
        name = _cell_name(frame[asking], wanted)
        at = np.minimum(np.searchsorted(known, name), len(known) - 1)
        found = np.flatnonzero(known[at] == name)
        at, ends = at[found], np.cumsum(count[at[found]])
        low = 0
        while low < len(found):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
            n = count[at[low:high]]
            which = np.repeat(np.arange(low, high), n)
            b = order[first[at[which]] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)]
            a = asking[found[which]]
            # names may be shared by different cubes
            kept = (frame[a] == frame[b]) & (cells[:, b] == wanted[:, found[which]]).all(axis=0)
            if seekers is not None:
                kept &= a != b
            elif step == (0, 0, 0):
                kept &= a < b
            a, b = a[kept], b[kept]
            with np.errstate(over="ignore"):
                x, y, z = places[:, a] - places[:, b]
                d = np.sqrt(x * x + y * y + z * z)
            near = d <= r[a]
            if near.any():
                yield a[near], b[near], d[near]
            low = high


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Run, frame number, atom, number of the frame and places of rows sorted by frame."""
    run, frame_no, atom = (table[c].to_numpy() for c in (*FRAME_KEY, "atom_id"))
    return run, frame_no, atom, np.cumsum(starts(run, frame_no)), np.array([table[a].to_numpy() for a in "xyz"])


# ---------------------------------------------------------------- clusters

def _clusters(r: float, table: pa.Table) -> Iterator[pa.Table]:
    run, frame_no, atom, frame, places = _columns(table)
    first = starts(frame, atom)
    node = np.cumsum(first) - 1
    root = np.arange(first.sum())
    finite = np.flatnonzero(np.isfinite(places).all(axis=0))
    for a, b, _ in pairs_in_frames(frame[finite], places[:, finite], np.full(len(finite), r)):
        a, b = root[node[finite[a]]], root[node[finite[b]]]
        root = roots(len(root), a, b)[root]
    cluster, n_atoms = np.unique(root, return_counts=True)
    at = np.flatnonzero(first)[cluster]
    yield pa.table({"run_id": run[at], "frame_no": frame_no[at], "cluster_id": atom[at], "n_atoms": n_atoms})


def atom_clusters(atoms: DataFrame, r: float, atoms_in_task: int = ATOMS_IN_TASK) -> DataFrame:
    """Connected groups of atoms in each frame: run_id, frame_no, cluster_id (smallest atom_id), n_atoms.

    Atoms are linked when any of their rows lie at most ``r`` apart.  Repeated rows change
    nothing; atoms without finite coordinates are clusters of their own.
    """
    r = _check_distance(r)
    atom = [*FRAME_KEY, "atom_id"]
    named = F.col("run_id").isNotNull() & F.col("frame_no").isNotNull() & F.col("atom_id").isNotNull()
    small, large = part_by_size(atoms.where(named).select(*atom, *[F.coalesce(a, F.lit(math.nan)).alias(a) for a in "xyz"]), FRAME_KEY, atoms_in_task)
    together = small.repartition(*FRAME_KEY).distinct()
    clusters = map_portions(together, FRAME_KEY, ["atom_id"], lambda table: _clusters(r, table), "run_id long, frame_no int, cluster_id long, n_atoms long")
    if large is not None:
        clusters = clusters.unionByName(_spread_clusters(large, r))
    # rows without a frame or an atom number are linked with nothing
    alone = atoms.where(~named).select(*atom).distinct()
    return clusters.unionByName(alone.select(*FRAME_KEY, F.col("atom_id").alias("cluster_id"), F.lit(1).cast("bigint").alias("n_atoms")))


def _spread_clusters(atoms: DataFrame, r: float) -> DataFrame:
    """Clusters of frames that are too large for one task."""
    r = F.lit(r)
    # sorted into cubes twice: written once
    points = materialize(atoms.where(is_finite("x") & is_finite("y") & is_finite("z")).select(*FRAME_KEY, "atom_id", "x", "y", "z").distinct(), "points")
    links = near_pairs(points, points, r).where("atom_id < other_id").select(*FRAME_KEY, F.col("atom_id").alias("a"), F.col("other_id").alias("b"))
    labels = component_labels(links, FRAME_KEY).withColumnRenamed("node", "atom_id")
    every = atoms.select(*FRAME_KEY, "atom_id").distinct()
    named = every.join(labels, [*FRAME_KEY, "atom_id"], "left").select(*FRAME_KEY, F.coalesce("component", "atom_id").alias("cluster_id"))
    return named.groupBy(*FRAME_KEY, "cluster_id").agg(F.count(F.lit(1)).alias("n_atoms"))


# ---------------------------------------------------------------- nearest neighbours

SHELLS = 3
"""So often an atom without enough neighbours looks twice as far; the few that are left then look at their whole frame."""
ATOMS_PER_BLOCK = 1024


def _first_reach(points: DataFrame, k: int) -> DataFrame:
    """A distance for each frame within which an atom has about three times ``k`` neighbours.

    It comes from the extents of the frame's middle nine tenths, so that a few stray atoms
    don't matter; flat and stretched frames are taken as such.
    """
    edges = lambda a: F.percentile_approx(a, F.array(F.lit(0.05), F.lit(0.95)), F.lit(1000))
    frames = points.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("_n"), *[edges(a).alias(f"_e{a}") for a in "xyz"])
    extents = F.array_sort(F.array(*[(F.get(f"_e{a}", F.lit(1)) - F.get(f"_e{a}", F.lit(0))) / 0.9 for a in "xyz"]))
    share = F.lit(3.0 * k + 3) / F.col("_n")
    long, middle, short = (F.get("_extents", F.lit(at)) for at in (2, 1, 0))
    reach = F.greatest(share * long / 2, F.sqrt(share * long * middle / math.pi), F.cbrt(share * long * middle * short * 3 / (4 * math.pi)))
    return frames.withColumn("_extents", extents).select(*FRAME_KEY, F.when(is_finite(reach) & (reach > 0), reach).otherwise(1.0).alias("_reach"))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the neighbours found for each atom, with their rank.

    Spark drops the others before it shuffles, and sorts on disk where an atom has very many.
    """
    order = Window.partitionBy(*FRAME_KEY, "atom_id").orderBy("d", "other_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _frame_pairs(seekers: DataFrame, points: DataFrame) -> DataFrame:
    """Each seeker with every other atom of its frame, block by block: the columns of :func:`near_pairs`."""
    n_blocks = points.groupBy(*FRAME_KEY).agg(F.ceil(F.count(F.lit(1)) / ATOMS_PER_BLOCK).cast("int").alias("_nb"))
    blocks = join_frame_values(points, n_blocks, FRAME_KEY, ["atom_id"]).select(
        *FRAME_KEY, F.pmod(F.hash("atom_id"), F.col("_nb")).alias("_block"), F.col("atom_id").alias("other_id"), *[F.col(a).alias(f"_{a}") for a in "xyz"])
    asking = seekers.join(n_blocks, FRAME_KEY).select(*FRAME_KEY, "atom_id", "x", "y", "z", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_block"))
    met = asking.join(blocks, [*FRAME_KEY, "_block"]).where("atom_id <> other_id")
    return met.select(*FRAME_KEY, "atom_id", "other_id", distance(F.col("x"), F.col("y"), F.col("z"), F.col("_x"), F.col("_y"), F.col("_z")).alias("d"))


def _nearest(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of the pairs found for each row, and their rank from 0; rows are sorted by atom."""
    a, b, d = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((b, d, a))
    a, b, d = a[order], b[order], d[order]
    first = starts(a)
    rank = np.arange(len(a)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    kept = rank < k
    return a[kept], b[kept], d[kept], rank[kept]


def _neighbours(k: int, table: pa.Table) -> Iterator[pa.Table]:
    """Nearest neighbours in whole frames: atoms look twice as far until they have found enough."""
    run, frame_no, atom, frame, places = _columns(table)
    begin = np.flatnonzero(starts(frame))
    size = np.diff(np.append(begin, len(frame)))
    frame = np.repeat(np.arange(len(begin)), size)
    # the middle nine tenths of each frame, as single stray atoms say little about the others
    low, high = begin + size // 20, begin + size - 1 - size // 20
    ordered = [column[np.lexsort((column, frame))] for column in places]
    with np.errstate(over="ignore", invalid="ignore"):
        short, middle, long = np.sort([(column[high] - column[low]) / 0.9 for column in ordered], axis=0)
        share = (3.0 * k + 3) / size
        reach = np.max([share * long / 2, np.sqrt(share * long * middle / math.pi), np.cbrt(share * long * middle * short * 3 / (4 * math.pi))], axis=0)
    reach = np.where(np.isfinite(reach) & (reach > 0), reach, 1.0)[frame]
    enough = np.minimum(k, size - 1)[frame]
    seekers = np.flatnonzero(enough)

    def answer(found: list[tuple[np.ndarray, ...]], whole: bool) -> Iterator[pa.Table]:
        nonlocal seekers
        if not found:
            return
        a, b, d, rank = _nearest(found, k)
        full = whole | (np.bincount(a, minlength=len(frame)) >= enough)
        seekers = seekers[~full[seekers]]
        a, b, d, rank = (column[full[a]] for column in (a, b, d, rank))
        yield pa.table({"run_id": run[a], "frame_no": frame_no[a], "atom_id": atom[a], "rank": (rank + 1).astype(np.int32), "neighbour_id": atom[b], "d": d})

    for shell in range(SHELLS):
        found, held = [], 0
        for pairs in pairs_in_frames(frame, places, reach * 2.0**shell, seekers) if len(seekers) else ():
            found.append(pairs)
            held += len(pairs[0])
            if held > 8 * PAIRS_AT_ONCE:
                found = [_nearest(found, k)[:3]]
                held = len(found[0][0])
        yield from answer(found, False)
    while len(seekers):
        # the few that are left look at their whole frame
        some = seekers[: max(1, int(np.searchsorted(np.cumsum(size[frame[seekers]]), PAIRS_AT_ONCE)))]
        rest = seekers[len(some) :]
        n = size[frame[some]]
        a = np.repeat(some, n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + begin[frame[a]]
        a, b = a[a != b], b[a != b]
        with np.errstate(over="ignore"):
            x, y, z = places[:, a] - places[:, b]
            yield from answer([(a, b, np.sqrt(x * x + y * y + z * z))], True)
        seekers = rest


def nearest_atoms(atoms: DataFrame, k: int, atoms_in_task: int = ATOMS_IN_TASK) -> DataFrame:
    """The ``k`` nearest other atoms of every atom in each frame: run_id, frame_no, atom_id, rank, neighbour_id, d.

    Ranks go by distance, then by atom_id.  Only atoms with one finite position in the frame
    have neighbours or are any.  Every atom looks around in growing shells and stops when it
    has found ``k`` others.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    k = int(k)
    small, large = part_by_size(_placed(atoms), FRAME_KEY, atoms_in_task)
    near = map_portions(atom_positions(small.repartition(*FRAME_KEY)), FRAME_KEY, ["atom_id"], lambda table: _neighbours(k, table),
                        "run_id long, frame_no int, atom_id long, rank int, neighbour_id long, d double")
    return near if large is None else near.unionByName(_spread_nearest(large, k))


def _placed(atoms: DataFrame) -> DataFrame:
    """Rows that name a frame and an atom, with the columns that tell its place."""
    return atoms.select(*FRAME_KEY, "atom_id", "x", "y", "z").dropna(subset=[*FRAME_KEY, "atom_id"])


def _spread_nearest(atoms: DataFrame, k: int) -> DataFrame:
    """Nearest neighbours in frames that are too large for one task."""
    positions = atom_positions(atoms)
    points = materialize(join_frame_values(positions, _first_reach(positions, k), FRAME_KEY, ["atom_id"]), "positions")
    atom = [*FRAME_KEY, "atom_id"]
    seekers, every = points, None
    for shell in range(SHELLS):
        ranked = materialize(_ranked(near_pairs(seekers, points, F.col("_reach") * float(2**shell)), k), "neighbours")
        full = ranked.where(F.col("rank") == k).select(*atom)
        done = ranked.join(full, atom, "left_semi")
        every = done if every is None else every.unionByName(done)
        seekers = materialize(seekers.join(full, atom, "left_anti"), "seekers")
    every = every.unionByName(_ranked(_frame_pairs(seekers, points), k))
    return every.select(*atom, "rank", F.col("other_id").alias("neighbour_id"), "d")


# ---------------------------------------------------------------- contacts

def _touching(r: float, table: pa.Table) -> Iterator[pa.Table]:
    run, frame_no, atom, frame, places = _columns(table)
    for a, b, _ in pairs_in_frames(frame, places, np.full(len(frame), r)):
        a, b = np.minimum(a, b), np.maximum(a, b)
        yield pa.table({"run_id": run[a], "frame_no": frame_no[a], "atom_id": atom[a], "other_id": atom[b]})


def touching_atoms(atoms: DataFrame, r: float, atoms_in_task: int = ATOMS_IN_TASK) -> DataFrame:
    """Atoms at most ``r`` apart in each frame: run_id, frame_no, atom_id, other_id (the larger one)."""
    small, large = part_by_size(_placed(atoms), FRAME_KEY, atoms_in_task)
    touching = map_portions(atom_positions(small.repartition(*FRAME_KEY)), FRAME_KEY, ["atom_id"], lambda table: _touching(r, table),
                            "run_id long, frame_no int, atom_id long, other_id long")
    if large is None:
        return touching
    # sorted into cubes twice: written once
    positions = materialize(atom_positions(large), "positions")
    return touching.unionByName(near_pairs(positions, positions, F.lit(r)).where("atom_id < other_id").drop("d"))


def contact_lifetimes(atoms: DataFrame, runs: DataFrame, r: float, gap: int = 0, atoms_in_task: int = ATOMS_IN_TASK) -> DataFrame:
    """When any two atoms of a run touch and for how long: run_id, atom_a, atom_b, first_frame, last_frame, n_frames, lifetime_ps.

    Two atoms touch in a frame when they lie at most ``r`` apart.  A contact may miss ``gap``
    frames in a row, counted in steps of the run's smallest distance between frame numbers.
    The lifetime is null when the run's time step is unknown.
    """
    r, gap = _check_distance(r), int(gap)
    if gap < 0:
        raise ValueError(f"the gap must not be negative, got {gap!r}")
    touching = touching_atoms(atoms, r, atoms_in_task)
    frames = previous_value(atoms.select(*FRAME_KEY).distinct(), ["run_id"], "frame_no")
    steps = frames.groupBy("run_id").agg(F.min(F.col("frame_no").cast("bigint") - F.col("prev_frame_no")).alias("_step"))
    dated = touching.join(steps, "run_id").select("run_id", F.col("atom_id").alias("atom_a"), F.col("other_id").alias("atom_b"), "frame_no", "_step")
    pair = ["run_id", "atom_a", "atom_b"]
    in_time = Window.partitionBy(*pair).orderBy("frame_no")
    since = F.col("frame_no").cast("bigint") - F.lag("frame_no").over(in_time)
    opened = dated.withColumn("_opens", F.when(since <= F.col("_step") * (gap + 1), 0).otherwise(1))
    numbered = opened.withColumn("_contact", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    contacts = numbered.groupBy(*pair, "_contact").agg(F.min("frame_no").alias("first_frame"), F.max("frame_no").alias("last_frame"), F.count(F.lit(1)).alias("n_frames"))
    length = (F.col("last_frame").cast("bigint") - F.col("first_frame")) * F.col("time_per_frame_ps")
    return contacts.join(runs.select("run_id", "time_per_frame_ps"), "run_id", "left").select(*pair, "first_frame", "last_frame", "n_frames", length.alias("lifetime_ps"))
