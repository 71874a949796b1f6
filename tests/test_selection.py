"""Selections: golden counts, the box-inside-corners law, NaN handling and set semantics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import ODD_ROWS, golden_atoms
from trajframe.operators import selection
from trajframe.operators.selection import Selection


def test_golden_counts(spark):
    atoms = golden_atoms(spark)
    assert selection.select_frames(atoms, None, 1, 3, [2]).count() == 5
    assert selection.exclude_corners(atoms, (1, 1, 1), (2, 2, 2)).count() == 8
    assert selection.select_box(atoms, (1, 1, 1), (2, 2, 2)).count() == 2
    assert selection.exclude_corners(atoms, (0, 0, 0), (0, 0, 0)).count() == 5
    assert selection.select_atom_types(atoms, [1]).count() == 5
    assert selection.select_atom_ids(atoms, [1, 4]).count() == 5


def test_set_semantics(spark):
    atoms = golden_atoms(spark, ODD_ROWS)
    assert selection.select_atom_ids(atoms, [4, 4, None]).count() == 3  # the copied row returns twice, once per copy
    assert selection.select_atom_ids(atoms, []).count() == 0
    assert selection.select_atom_types(atoms, []).count() == 0
    assert selection.select_frames(atoms, 1, 1, 5, [3, 3, None, 99]).count() == 11
    assert selection.select_frames(atoms, None, 5, 1, []).count() == 0
    many = list(range(-5000, 5000))
    assert selection.select_atom_ids(atoms, many).count() == atoms.count()


def test_box_inside_corners_and_nan(spark):
    atoms = golden_atoms(spark, ODD_ROWS)
    for lower, upper in [((0, 0, 0), (3, 4, 12)), ((1, None, 1), (None, 2, 3)), ((-10, -10, -10), (10, 10, 10))]:
        box = selection.select_box(atoms, lower, upper)
        corners = selection.exclude_corners(atoms, lower, upper)
        assert box.subtract(corners).count() == 0
    # NaN fails every bounded box side and never drops a row under corners
    nan_rows = atoms.where(F.isnan("x"))
    assert selection.select_box(nan_rows, (0, 0, 0), (9, 9, 9)).count() == 0
    assert selection.exclude_corners(nan_rows, (5, 5, 5), (0, 0, 0)).count() == nan_rows.count()
    # the infinite x is above any finite bound
    inf_rows = atoms.where(F.col("x") == float("inf"))
    assert selection.select_box(inf_rows, (0, 0, 0), (None, 9, 9)).count() == 1


def test_selection_requires_region_with_bounds(spark):
    with pytest.raises(ValueError):
        Selection(lower=(0, 0, 0))
    with pytest.raises(ValueError):
        Selection(lower=(0, 0, 0), region="Box")
    atoms = golden_atoms(spark)
    sel = Selection(run_id=1, first=1, last=5, skip=(3,), lower=(1, 1, 1), upper=(2, 2, 2), region="corners",
                    atom_types=(1, 2))
    assert selection.select_atoms(atoms, sel).count() == 5
