"""Pair distances and histograms: golden values, laws, tiling invariance and DuckDB oracles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import ODD_ROWS, assert_same_rows, golden_atoms
from trajframe import jobs
from trajframe.operators import pairs
from trajframe.sources.tables import read_atoms


def hist_by_frame(df, value="pair_count"):
    out: dict = {}
    for r in df.orderBy("frame_no", "bin").collect():
        out.setdefault(r["frame_no"], []).append(r[value])
    return out


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
@pytest.mark.parametrize("block", [1, 2, 1024])
def test_golden_max_distance(spark, block, rows):
    got = {r["frame_no"]: r["d_max"] for r in pairs.max_pair_distance(golden_atoms(spark), block_size=block, rows_in_task=rows).collect()}
    assert got[1] == 13.0 and got[2] == 3.0 and got[3] == 0.0 and math.isclose(got[5], math.sqrt(14))


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
@pytest.mark.parametrize("block", [1, 3, 1024])
def test_golden_project_sdh(spark, block, rows):
    atoms = golden_atoms(spark)
    want = {
        2: {1: [8, 2], 2: [10, 10], 3: [2], 5: [2, 0]},
        3: {1: [8, 2, 6], 2: [10, 10, 6], 3: [3], 5: [2, 0, 0]},
        4: {1: [8, 2, 6, 2], 2: [10, 10, 6, 2], 3: [4], 5: [2, 0, 0, 2]},
    }
    for n_bins, expected in want.items():
        assert hist_by_frame(pairs.sdh(atoms, n_bins, block_size=block, rows_in_task=rows)) == expected, n_bins
    with pytest.raises(ValueError):
        pairs.sdh(atoms, 0)


def test_golden_sdh_text(spark):
    got = {r["frame_no"]: r["hist"] for r in pairs.sdh_text(golden_atoms(spark), 3).collect()}
    assert got[2] == "(0.0:10)(1.0:10)(2.0:6)"
    assert got[3] == "(0.0:3)"


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
@pytest.mark.parametrize("block", [1, 1024])
def test_golden_equal_width(spark, block, rows):
    got = hist_by_frame(pairs.sdh_equal_width(golden_atoms(spark), 3, block_size=block, rows_in_task=rows))
    assert got == {1: [8, 2, 6], 2: [4, 6, 6], 3: [1], 5: [2, 0, 2]}


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
@pytest.mark.parametrize("block", [1, 2, 1024])
def test_golden_fixed_width(spark, block, rows):
    df = pairs.sdh_fixed_width(golden_atoms(spark), 2.0, block_size=block, rows_in_task=rows)
    got = {(r["frame_no"], r["bin"]): r["pair_count"] for r in df.collect()}
    assert got == {(1, 1): 1, (1, 2): 2, (1, 6): 3, (2, 0): 3, (2, 1): 3, (5, 1): 1}


def test_copies_are_separate_atoms(spark):
    atoms = golden_atoms(spark, ODD_ROWS)
    fixed = {(r["run_id"], r["frame_no"], r["bin"]): r["pair_count"] for r in pairs.sdh_fixed_width(atoms, 2.0).collect()}
    # the copied atom of frame 1 pairs with its twin at distance 0 and doubles its other pairs
    assert fixed[(1, 1, 0)] == 1
    assert sum(v for (run, f, _), v in fixed.items() if (run, f) == (1, 1)) == 10
    # NaN and infinite coordinates give no pairs; the lone finite atom of run 2 has no partner
    assert not any(run == 2 for run, _, _ in fixed)


def test_type_pairs_symmetry(spark):
    atoms = golden_atoms(spark, ODD_ROWS)
    a = sorted(tuple(r) for r in pairs.type_pair_sdh(atoms, 1, 3, 1.5).collect())
    b = sorted(tuple(r) for r in pairs.type_pair_sdh(atoms, 3, 1, 1.5).collect())
    assert a == b and a
    same = sorted(tuple(r) for r in pairs.type_pair_sdh(atoms, 1, 1, 1.5).collect())
    only = sorted(tuple(r) for r in pairs.sdh_fixed_width(atoms.where(F.col("atom_type") == 1), 1.5).collect())
    assert same == only


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
def test_pair_distances_counts(spark, rows):
    atoms = golden_atoms(spark, ODD_ROWS)
    out = pairs.pair_distances(atoms, block_size=2, rows_in_task=rows)
    n = {(r["run_id"], r["frame_no"]): r["n"] for r in out.groupBy("run_id", "frame_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert n[(1, 1)] == 25 and n[(1, 3)] == 1 and n[(2, 1)] == 9
    # pairs with the NaN atom and the infinite atom's self-pair (inf - inf) are NaN
    assert out.where((F.col("run_id") == 2) & F.isnan("d")).count() == 6
    assert out.where((F.col("run_id") == 2) & (F.col("d") == float("inf"))).count() == 2


def test_pair_distances_of_whole_frames_equal_those_of_spread_ones(spark):
    atoms = golden_atoms(spark, ODD_ROWS).withColumn("x", F.when(F.col("atom_id") != 2, F.col("x")))
    whole, spread = (pairs.pair_distances(atoms, rows_in_task=rows) for rows in (pairs.ROWS_IN_TASK, 0))
    assert "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, whole.collect())) == sorted(map(str, spread.collect()))


def test_pair_distances_job_covers_the_whole_run(spark, scratch):
    rows = [(1, frame, atom, 1, float(atom), 0.0, 0.0, 0.0, 1.0) for frame in (-3, 0, 5000, 5001, 158000) for atom in (1, 2, 3)]
    golden_atoms(spark, [*rows, (2, 7, 1, 1, 0.0, 0.0, 0.0, 0.0, 1.0)]).write.parquet(f"{scratch}/long-run/frame_atoms.parquet")
    counts = jobs.pair_distances_job(spark, f"{scratch}/long-run").groupBy("run_id", "frame_no").count().collect()
    assert {tuple(r) for r in counts} == {(1, frame, 9) for frame in (-3, 0, 5000, 5001, 158000)}


def _brute_pairs(rows):
    import itertools

    frames: dict = {}
    for r in rows:
        frames.setdefault((r[0], r[1]), []).append(r[4:7])
    out = {}
    for key, pts in frames.items():
        ds = [math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2]))
              for a, b in itertools.combinations(pts, 2)]
        out[key] = [d for d in ds if math.isfinite(d)]
    return out


def test_quantiles_bound_against_brute_force(spark, small_dir):
    atoms = spark.read.parquet(f"{small_dir}/frame_atoms.parquet").select(
        "run_id", "frame_no", "atom_id", "atom_type", "x", "y", "z", "charge", "mass")
    odd = golden_atoms(spark, ODD_ROWS)
    for df in (odd, atoms):
        brute = _brute_pairs([tuple(r) for r in df.collect()])
        got = {(r["run_id"], r["frame_no"]): r for r in pairs.approx_pair_distance_quantiles(df).collect()}
        assert set(got) == {k for k, v in brute.items() if v}
        for key, r in got.items():
            ds = brute[key]
            assert r["n_pairs"] == len(ds)
            for p, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
                q = r[col]
                assert sum(d <= q for d in ds) >= (p - 0.01) * len(ds)
                assert sum(d < q for d in ds) <= (p + 0.01) * len(ds)


@pytest.mark.parametrize("block", [7, 64])
def test_tiling_invariance_medium(spark, medium_dir, block):
    atoms = spark.read.parquet(f"{medium_dir}/frame_atoms.parquet")
    base = sorted(tuple(r) for r in pairs.sdh_fixed_width(atoms, 1.0).collect())
    tiled = sorted(tuple(r) for r in pairs.sdh_fixed_width(atoms, 1.0, block_size=block, rows_in_task=0).collect())
    assert base == tiled


ORACLES = [
    (jobs.max_pair_distance_job, pairs.MAX_PAIR_DISTANCE_SQL),
    (jobs.sdh_job, pairs.project_sdh_sql(jobs.SDH_BINS)),
    (jobs.sdh_equal_width_job, pairs.equal_width_sdh_sql(jobs.EQUAL_BINS)),
    (jobs.sdh_fixed_width_job, pairs.fixed_width_sdh_sql(jobs.BIN_WIDTH)),
    (jobs.type_pair_sdh_job, pairs.type_pair_sdh_sql(jobs.TYPE_A, jobs.TYPE_B, jobs.BIN_WIDTH)),
    (jobs.sdh_run_total_job, pairs.run_total_sdh_sql(jobs.BIN_WIDTH)),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_oracle_medium(spark, medium_dir, job, sql):
    assert assert_same_rows(job(spark, medium_dir), sql, medium_dir, ["frame_atoms"], rel=1e-9) > 0


def test_plan_has_no_python_or_cartesian(spark, small_dir):
    plan = jobs.sdh_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _brute_d_max(pts):
    best = 0.0
    for i, a in enumerate(pts):
        for b in pts[i:]:
            d = math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2]))
            if math.isfinite(d) and d > best:
                best = d
    return best


def _on_sphere(rng):
    v = (rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1))
    n = math.sqrt(sum(c * c for c in v))
    return tuple(c / n for c in v)


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
def test_far_pair_pruning_is_exact(spark, rows):
    import random

    rng = random.Random(7)
    frames = {
        1: [(rng.choice((0.0, 1.0)), rng.choice((0.0, 1.0)), rng.choice((0.0, 1.0))) for _ in range(40)],
        2: [_on_sphere(rng) for _ in range(300)],
        3: [(float(i), float(j), float(k)) for i in range(5) for j in range(5) for k in range(5)],
        4: [(1e7 + rng.random(), -1e7 + rng.random(), 3e6 + rng.random()) for _ in range(200)],
        5: [(2.5, 2.5, 2.5)] * 3,
        6: [(0.1, 0.2, 0.3)],
        7: [(rng.uniform(-5, 5), rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(400)],
    }
    points = [(9, f, i, 1, *p, 0.0, 1.0) for f, pts in frames.items() for i, p in enumerate(pts)]
    atoms = golden_atoms(spark, points)
    got = {r["frame_no"]: r["d_max"] for r in pairs.max_pair_distance(atoms, block_size=16, rows_in_task=rows).collect()}
    for f, pts in frames.items():
        assert got[f] == _brute_d_max(pts), f


def test_sdh_text_matches_bins_medium(spark, medium_dir):
    from tests.test_functions import java_layout

    atoms = spark.read.parquet(f"{medium_dir}/frame_atoms.parquet")
    bins: dict = {}
    for r in pairs.sdh(atoms, 4).collect():
        bins.setdefault((r["run_id"], r["frame_no"]), []).append((r["bin_lo"], r["pair_count"]))
    want = {k: "".join(f"({java_layout(lo)}:{n})" for lo, n in sorted(v)) for k, v in bins.items()}
    got = {(r["run_id"], r["frame_no"]): r["hist"] for r in pairs.sdh_text(atoms, 4).collect()}
    assert got == want and len(want) > 0


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
def test_sampled_pairs_estimate_a_large_frame(spark, rows):
    import numpy as np

    # made-up frame: two clouds, and one position that a third of all rows share
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(0, 2, (1200, 3)), rng.normal(6, 1, (800, 3)), np.full((1000, 3), 2.5)])
    atoms = golden_atoms(spark, [(1, 1, k, 1, *map(float, p), 0.0, 1.0) for k, p in enumerate(points)])
    a, b = np.triu_indices(len(points), 1)
    d = np.sort(np.sqrt(((points[a] - points[b]) ** 2).sum(axis=1)))
    assert pairs.sampled_pairs(atoms, block_size=32).count() < 0.11 * len(d)

    exact = np.bincount(np.floor(d).astype(int), minlength=64)
    estimate = np.zeros(64)
    for r in pairs.approx_sdh_fixed_width(atoms, 1.0, block_size=32, rows_in_task=rows).collect():
        estimate[r.bin] = r.est_count
    assert np.abs(estimate - exact).max() <= 0.01 * len(d)

    row = pairs.approx_pair_distance_quantiles(atoms, block_size=32, rows_in_task=rows).first()
    assert row.n_pairs == len(d)
    for p, q in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
        assert np.searchsorted(d, q, "right") >= (p - 0.01) * len(d) and np.searchsorted(d, q) <= (p + 0.01) * len(d)


@pytest.mark.parametrize("rows", [0, pairs.ROWS_IN_TASK])
@pytest.mark.parametrize("block", [1, 2, 3, 1024])
def test_small_rings_meet_in_full(spark, block, rows):
    atoms = golden_atoms(spark, ODD_ROWS + [(4, 1, 1, 1, 0.0, 0.0, 0.0, 0.0, 1.0), (4, 1, 2, 1, 1.0, 0.0, 0.0, 0.0, 1.0), (4, 1, 3, 1, 1e308, 0.0, 0.0, 0.0, 1.0)])
    exact = sorted(map(tuple, pairs.sdh_fixed_width(atoms, 1.5).collect()))
    assert sorted(map(tuple, pairs.approx_sdh_fixed_width(atoms, 1.5, block_size=block, rows_in_task=rows).collect())) == exact
    assert {r.run_id: r.n_pairs for r in pairs.approx_pair_distance_quantiles(atoms, block_size=block, rows_in_task=rows).collect()}[4] == 1


def test_pair_join_hashes_only_measured_partitions(spark, small_dir):
    """A large partition is sorted, which can spill; a hash table can't."""
    def joins():
        counted = pairs.sdh_fixed_width(read_atoms(spark, small_dir), jobs.BIN_WIDTH, rows_in_task=0)
        counted.collect()
        plan = counted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return "ShuffledHashJoin" in plan, "SortMergeJoin" in plan

    setting = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    before = spark.conf.get(setting)
    # no broadcast, which this small table would allow
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert joins() == (True, False)
        spark.conf.set(setting, "0")
        assert joins() == (False, True)
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
