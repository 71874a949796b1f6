"""Counts of distances in memory against every single distance."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.helpers import golden_atoms
from trajframe.operators import distances, pairs

DRAW = np.random.default_rng(1)
CLOUDS = {
    "even": DRAW.random((3, 900)) * 50,
    "on edges": np.array(np.meshgrid(*[np.arange(10.0)] * 3)).reshape(3, -1),
    "far away": DRAW.random((3, 700)) * 50 + 1e7,
    "one far atom": np.hstack([DRAW.random((3, 500)) * 50, [[2e7], [0], [0]]]),
    "too far to measure": np.hstack([DRAW.random((3, 300)), [[1e200], [0], [0]]]),
    "wide": DRAW.random((3, 500)) * 3000,
}


@pytest.mark.parametrize("width", [0.1, 1.0, 7.3])
@pytest.mark.parametrize("cloud", CLOUDS)
def test_bins_equal_those_of_every_distance(cloud, width):
    places = CLOUDS[cloud]
    with np.errstate(over="ignore"):
        every = np.sqrt(np.square(places[:, :, None] - places[:, None]).sum(axis=0))
    bins = lambda d: np.floor(d / width).astype(np.int64)
    for one, other, d in ((places, None, every[np.triu_indices(len(every), 1)]), (places[:, :99], places[:, 99:], every[:99, 99:])):
        found = Counter()
        for k, n in distances.count_pairs(one, width, bins, other):
            found.update(dict(zip(k.tolist(), n.tolist())))
        assert +found == Counter(bins(d[np.isfinite(d)]).tolist())
    assert distances.largest_distance(places) == every[np.isfinite(every)].max()


def test_whole_frames_are_counted_without_a_join_of_pairs(spark):
    atoms = golden_atoms(spark)
    for counted in (pairs.sdh_fixed_width(atoms, 1.0), pairs.type_pair_sdh(atoms, 1, 3, 1.0), pairs.sdh(atoms, 5), pairs.sdh_equal_width(atoms, 6),
                    pairs.approx_sdh_fixed_width(atoms, 1.0), pairs.approx_pair_distance_quantiles(atoms)):
        assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
