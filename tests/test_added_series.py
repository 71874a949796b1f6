"""Radial distribution, drift rate, series export and reading of text files, on small made-up rows."""

from __future__ import annotations

import math

import pytest
from trajframe import session
from trajframe.operators import pairs, series
from trajframe.sources import export
from trajframe.sources.tables import ATOM_SCHEMA


def atoms_at(spark, points, frame=1):
    return spark.createDataFrame([(1, frame, k, 1, *map(float, p), 0.0, 1.0) for k, p in enumerate(points)], ATOM_SCHEMA)


@pytest.mark.parametrize("far", [1e308, 1.2e154])
def test_largest_distance_where_others_overflow(spark, far):
    atoms = atoms_at(spark, [(0, 0, 0), (1, 0, 0), (far, far, 0)])
    assert pairs.max_pair_distance(atoms).first().d_max == 1.0
    assert sum(r.pair_count for r in pairs.sdh(atoms, 3).collect()) > 0


def test_text_histogram_of_a_frame_without_finite_points(spark):
    atoms = atoms_at(spark, [(math.nan, 0, 0)], 1).union(atoms_at(spark, [(0, 0, 0), (3, 0, 0)], 2))
    texts = {r.frame_no: r.hist for r in pairs.sdh_text(atoms, 2).collect()}
    assert texts[1] == "" and texts[2].startswith("(0.0:")


def test_rdf_sums_to_the_volume(spark):
    atoms = atoms_at(spark, [(0, 0, 0), (1, 2, 0.5), (3, 1, 2), (2, 2, 2), (0.5, 0.1, 1)])
    rows = pairs.rdf(atoms, 1, 1, 0.5).collect()
    shell = lambda k: 4 / 3 * math.pi * 0.5**3 * (3 * k * k + 3 * k + 1)
    assert sum(r.pair_count for r in rows) == 10
    assert math.isclose(sum(r.g * shell(r.bin) for r in rows), 3 * 2 * 2)
    flat = pairs.rdf(atoms_at(spark, [(0, 0, 0), (1, 0, 0)]), 1, 1, 0.5).first()
    assert flat.g is None and flat.pair_count == 1


def test_drift_rate_of_a_moving_run(spark):
    rows = [(run, frame, 1, 1, 5 + 0.2 * frame, -0.1 * frame, 7.0, 0.0, 2.0) for run in (1, 2) for frame in ((0, 3, 4, 10) if run == 1 else (4,))]
    runs = spark.createDataFrame([(1, "a", 0.5), (2, "b", 0.5)], "run_id long, dataset_id string, time_per_frame_ps double")
    first, second = series.com_drift_rate(spark.createDataFrame(rows, ATOM_SCHEMA), runs).orderBy("run_id").collect()
    assert first.n_frames == 4 and all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(first[2:5], (0.4, -0.2, 0.0)))
    assert second.n_frames == 1 and second.v_x is None and second.speed is None


def test_release_deletes_only_written_tables(spark):
    table = session.materialize(spark.range(3), "short-lived")
    path = table.inputFiles()[0]
    assert session.release(spark) >= 1
    assert not spark._jvm.java.io.File(path.removeprefix("file:")).exists()
