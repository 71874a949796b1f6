"""Scattering against the formula over pairs of atoms, dipole correlation against all pairs of frames."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import golden_atoms
from trajframe.operators import spectra
from trajframe.sources.tables import read_atoms, read_table

WEIGHTS = {1: 1.0, 6: 6.0, 8: 8.0, 16: -2.0, 7: 0.0}


@pytest.mark.parametrize("atoms_in_task", [spectra.ATOMS_IN_TASK, 8])
def test_scattering_equals_the_sum_over_pairs(spark, small_dir, atoms_in_task):
    # made-up run: an atom with two types, copies, one without a place, and a far one
    odd = [(99, 1, 1, 8, 1.0, 2.0, 3.0, 0.0, 1.0), (99, 1, 1, 8, 1.0, 2.0, 3.0, 0.0, 1.0), (99, 1, 2, 1, 0.0, 0.0, 0.0, 0.0, 1.0), (99, 1, 2, 8, 0.0, 0.0, 0.0, 0.0, 1.0),
           (99, 1, 3, 1, math.nan, 0.0, 0.0, 0.0, 1.0), (99, 1, 4, 1, -1e7, 0.5, 0.25, 0.0, 1.0), (99, 2, 5, 7, 0.0, 0.0, 0.0, 0.0, 1.0)]
    atoms, length, order = read_atoms(spark, small_dir).union(golden_atoms(spark, odd)), 7.0, 1
    found = {(r.run_id, r.h, r.k, r.l): (r.n_frames, r.s) for r in spectra.structure_factor(atoms, length, order, WEIGHTS, atoms_in_task).collect()}
    held = defaultdict(lambda: defaultdict(set))
    for r in atoms.collect():
        held[r.run_id, r.frame_no][r.atom_id].add((r.atom_type, r.x, r.y, r.z))
    intensities = defaultdict(list)
    for (run, _), places in held.items():
        used = [next(iter(p)) for p in places.values() if len(p) == 1]
        used = [p for p in used if WEIGHTS.get(p[0]) and all(map(math.isfinite, p[1:]))]
        if used:
            b, at = np.array([WEIGHTS[p[0]] for p in used]), np.array([p[1:] for p in used])
            apart = at[:, None] - at[None, :]
            for q in np.ndindex(3, 3, 3):
                q = tuple(int(v) - order for v in q)
                if any(q):
                    waves = np.cos(2 * math.pi / length * (apart @ np.array(q)))
                    intensities[(run, *q)].append(float(b @ waves @ b / (b @ b)))
    assert found.keys() == intensities.keys()
    for key, values in intensities.items():
        assert found[key] == (len(values), pytest.approx(np.mean(values), rel=1e-5, abs=1e-5))


def test_scattering_makes_no_row_for_each_atom_and_wave(spark):
    plan = spectra.structure_factor(golden_atoms(spark), 7.0, 3, WEIGHTS)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(sequence" not in plan and plan.count("Generate") == 1


@pytest.mark.parametrize("steps_per_block", [spectra.STEPS_PER_BLOCK, 4])
def test_dipole_correlation_equals_all_pairs_of_frames(spark, small_dir, steps_per_block):
    # made-up runs: uneven steps with the common unit 2, copies, a frame without a dipole, and dipoles that never change
    draw = np.random.default_rng(4)
    rows = [(98, f, a, 1, *map(float, draw.normal(size=3)), q, 1.0) for f in (10, 16, 26, 30, 36, 52, 90) for a, q in ((1, 1.0), (2, -0.5))]
    rows += [rows[0], (98, 91, 1, 1, math.nan, 0.0, 0.0, 1.0, 1.0)] + [(97, f, a, 1, 0.1, 0.7 * a, 0.3, 0.3, 1.0) for f in (1, 2, 5) for a in (1, 2, 3)]
    atoms = golden_atoms(spark, rows)
    if steps_per_block == spectra.STEPS_PER_BLOCK:
        atoms = atoms.union(read_atoms(spark, small_dir))
    runs = read_table(spark, small_dir, "sim_runs")
    found = {(r.run_id, r.lag): r for r in spectra.dipole_autocorrelation(atoms, runs, steps_per_block).collect()}
    series = defaultdict(dict)
    for r in atoms.distinct().collect():
        series[r.run_id][r.frame_no] = series[r.run_id].get(r.frame_no, 0) + r.charge * np.array([r.x, r.y, r.z])
    time, n = {r.run_id: r.time_per_frame_ps for r in runs.collect()}, 0
    for run, dipoles in series.items():
        dated = sorted((f, m) for f, m in dipoles.items() if np.isfinite(m).all())
        if not dated:
            continue
        frames, u = np.array([f for f, _ in dated]), np.array([m for _, m in dated])
        same = np.ptp(u, axis=0).max() < 1e-12
        u = u - u.mean(axis=0)
        early, late = np.triu_indices(len(frames))
        lags, products = frames[late] - frames[early], (u[early] * u[late]).sum(axis=1)
        start = products[lags == 0].mean()
        for lag in np.unique(lags):
            n, r = n + 1, found[run, int(lag)]
            assert r.n_pairs == (lags == lag).sum() and r.lag_ps == (None if time.get(run) is None else lag * time[run])
            assert r.c is None if same else r.c == pytest.approx(products[lags == lag].mean() / start, abs=1e-6)
    assert n == len(found)
