"""Clusters, nearest neighbours and contacts against plain versions that compare all atoms of a frame."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import golden_atoms
from trajframe.operators import neighbours
from trajframe.operators.components import component_labels
from trajframe.sources.tables import read_atoms, read_table


def positions_by_frame(rows):
    """Positions of every atom in every frame: all different ones it has there."""
    found = defaultdict(lambda: defaultdict(set))
    for r in rows:
        found[r.run_id, r.frame_no][r.atom_id].add((r.x, r.y, r.z))
    return found


def single(atoms):
    """Atoms with one finite position, ordered by id."""
    return {a: next(iter(p)) for a, p in sorted(atoms.items()) if len(p) == 1 and all(map(math.isfinite, next(iter(p))))}


def distances(a, b):
    with np.errstate(invalid="ignore", over="ignore"):
        x, y, z = (a[:, None, k] - b[None, :, k] for k in range(3))
        return np.sqrt(x * x + y * y + z * z)


def plain_clusters(atoms, r):
    ids = [a for a, places in atoms.items() for _ in places]
    near = distances(*[np.array([p for places in atoms.values() for p in places])] * 2) <= r
    label = {a: a for a in atoms}

    def root(a):
        while label[a] != a:
            a = label[a]
        return a

    for i, j in zip(*np.nonzero(near)):
        a, b = sorted((root(ids[i]), root(ids[j])))
        label[b] = a
    sizes = defaultdict(int)
    for a in atoms:
        sizes[root(a)] += 1
    return dict(sizes)


# made up: places on cube edges, atoms at one place, copies, an atom at two places, one far away and one without coordinates
ODD_FRAME = [(1, 1, a, 1, *p, 0.0, 1.0) for a, p in [
    (1, (0.0, 0.0, 0.0)), (2, (2.0, 0.0, 0.0)), (3, (4.0, 0.0, 0.0)), (4, (4.0, 0.0, 0.0)), (4, (4.0, 0.0, 0.0)), (5, (9.0, 0.0, 0.0)), (5, (20.0, 0.0, 0.0)),
    (6, (10.5, 0.0, 0.0)), (7, (20.0, 2.0, 0.0)), (8, (-2.0, 0.0, 0.0)), (9, (1e7, 1e7, 0.0)), (10, (math.nan, 0.0, 0.0)), (11, (0.0, math.inf, 0.0)), (12, (1e7, 1e7, 2.0))]]


@pytest.mark.parametrize("r, atoms_in_task", [(0.5, 1 << 16), (2.0, 1 << 16), (30.0, 1 << 16), (2.0, 20)])
def test_clusters_equal_the_plain_version(spark, small_dir, r, atoms_in_task):
    atoms = read_atoms(spark, small_dir).union(golden_atoms(spark, [(99, *row[1:]) for row in ODD_FRAME]))
    found = defaultdict(dict)
    for row in neighbours.atom_clusters(atoms, r, atoms_in_task).collect():
        found[row.run_id, row.frame_no][row.cluster_id] = row.n_atoms
    frames = positions_by_frame(atoms.collect())
    assert found == {frame: plain_clusters(places, r) for frame, places in frames.items()}


@pytest.mark.parametrize("links_at_once", [1 << 20, 50])
def test_long_chains_of_many_graphs(spark, links_at_once):
    # made-up graphs: chains of different lengths with shuffled names, and a star
    rows = [(g, (k * 7919) % 10007, ((k + 1) * 7919) % 10007) for g, n in ((1, 3), (2, 700)) for k in range(n)] + [(3, 5, k) for k in range(5, 400)]
    links = spark.createDataFrame(rows, "g int, a long, b long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        labels = component_labels(links, ["g"], links_at_once).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = defaultdict(set)
    for r in labels:
        found[r.g, r.component].add(r.node)
    expected = defaultdict(set)
    for g, a, b in rows:
        expected[g] |= {a, b}
    assert found == {(g, min(nodes)): nodes for g, nodes in expected.items()}


@pytest.mark.parametrize("k, atoms_in_task", [(1, 1 << 16), (6, 1 << 16), (6, 20)])
def test_nearest_atoms_equal_the_plain_version(spark, small_dir, k, atoms_in_task):
    line = [(98, 1, a, 1, float(a), 0.0, 0.0, 0.0, 1.0) for a in range(40)]
    atoms = read_atoms(spark, small_dir).union(golden_atoms(spark, [(99, *row[1:]) for row in ODD_FRAME] + line))
    found = defaultdict(dict)
    for row in neighbours.nearest_atoms(atoms, k, atoms_in_task).collect():
        assert row.rank not in found[row.run_id, row.frame_no, row.atom_id]
        found[row.run_id, row.frame_no, row.atom_id][row.rank] = (row.neighbour_id, row.d)
    expected = {}
    for frame, places in positions_by_frame(atoms.collect()).items():
        at = single(places)
        ids = np.array(list(at))
        if len(ids) > 1:
            d = distances(*[np.array(list(at.values()))] * 2)
            np.fill_diagonal(d, np.nan)  # sorted last
            for i, a in enumerate(ids):
                nearest = np.argsort(d[i], kind="stable")[: min(k, len(ids) - 1)]
                expected[(*frame, int(a))] = {rank: (int(ids[j]), float(d[i, j])) for rank, j in enumerate(nearest, 1)}
    assert found == expected


@pytest.mark.parametrize("gap, atoms_in_task", [(0, 1 << 16), (2, 1 << 16), (2, 20)])
def test_contacts_equal_the_plain_version(spark, small_dir, gap, atoms_in_task):
    # made-up run: two atoms touch in some frames, frame 50 is lost, and the time step is unknown
    apart = {10: 1.0, 20: 1.0, 30: 5.0, 40: 1.0, 60: 1.0, 70: 5.0, 80: 5.0, 90: 5.0, 100: 2.0}
    rows = [(98, f, a, 1, x, 0.0, 0.0, 0.0, 1.0) for f, d in apart.items() for a, x in ((1, 0.0), (2, d))]
    atoms, runs, r = read_atoms(spark, small_dir).union(golden_atoms(spark, rows)), read_table(spark, small_dir, "sim_runs"), 2.0
    found = sorted(tuple(row) for row in neighbours.contact_lifetimes(atoms, runs, r, gap, atoms_in_task).collect())
    touching, frames = defaultdict(list), defaultdict(set)
    for (run, frame), places in sorted(positions_by_frame(atoms.collect()).items()):
        frames[run].add(frame)
        at = single(places)
        ids = list(at)
        if ids:
            for i, j in zip(*np.nonzero(distances(*[np.array(list(at.values()))] * 2) <= r)):
                if i < j:
                    touching[run, ids[i], ids[j]].append(frame)
    time, expected = {row.run_id: row.time_per_frame_ps for row in runs.collect()}, []
    for (run, a, b), dates in touching.items():
        order = sorted(frames[run])
        step = min((y - x for x, y in zip(order, order[1:])), default=0)
        held = [[dates[0]]]
        for before, now in zip(dates, dates[1:]):
            if now - before > (gap + 1) * step:
                held.append([])
            held[-1].append(now)
        expected += [(run, a, b, c[0], c[-1], len(c), None if time.get(run) is None else (c[-1] - c[0]) * time[run]) for c in held]
    assert found == sorted(expected)
    assert [row[3:6] for row in found if row[0] == 98] == ([(10, 20, 2), (40, 40, 1), (60, 60, 1), (100, 100, 1)] if gap == 0 else [(10, 60, 4), (100, 100, 1)])
