"""Distances between all points of one frame, counted in memory.

Squared distances of many pairs at once come from one matrix product, which is fast but slightly
off.  Its error has a bound, so only pairs that close to the edge of a bin are computed again,
exactly as ``sqrt(dx*dx + dy*dy + dz*dz)``; all other pairs are in the right bin anyway.
Memory grows with the points, not with their pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

ROWS, COLUMNS = 64, 512
"""Points whose distances are computed at once; they fit a processor's cache."""
WIDEST = 1 << 12
"""Frames that reach over more bins than this from their middle are computed exactly throughout."""
MOST_WRONG = 0.2
"""Error of squared distances, in bins, above which a more precise matrix product pays."""

Bins = Callable[[np.ndarray], np.ndarray]


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of points given as x, y and z."""
    total = np.square(a[0] - b[0])
    for k in (1, 2):
        d = a[k] - b[k]
        total += np.square(d, out=d)
    return total


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of points given as x, y and z."""
    d = squares(a, b)
    return np.sqrt(d, out=d)


@functools.lru_cache(maxsize=ROWS + 1)
def _triangle(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def exact_distances(a: np.ndarray, b: np.ndarray | None = None, measure: Callable[[np.ndarray, np.ndarray], np.ndarray] = apart) -> Iterator[np.ndarray]:
    """Distances of every pair, some at a time: within ``a``, or between ``a`` and ``b``."""
    for low in range(0, a.shape[1], ROWS):
        rows = a[:, low:low + ROWS]
        if b is None:
            one, other = _triangle(rows.shape[1])
            yield measure(rows[:, one], rows[:, other])
        others = a[:, low + ROWS:] if b is None else b
        for start in range(0, others.shape[1], COLUMNS):
            yield measure(rows[:, :, None], others[:, None, start:start + COLUMNS]).ravel()


def largest_distance(a: np.ndarray) -> float:
    """Largest finite distance between two of the points; 0 for a single one.

    A point can only end the farthest pair if it could reach, through the middle of the frame, as
    far as some pair that is known.  The margin is far above any rounding.
    """
    low, high = a.min(axis=1), a.max(axis=1)
    with np.errstate(over="ignore", invalid="ignore"):
        if not np.isfinite(np.square(high - low).sum()):
            return max((float(d[np.isfinite(d)].max(initial=0)) for d in exact_distances(a)), default=0.0)
        from_middle = apart(a, (low / 2 + high / 2)[:, None])
    end, known = int(from_middle.argmax()), 0.0
    for _ in range(3):
        away = apart(a, a[:, end, None])
        end = int(away.argmax())
        known = max(known, float(away[end]))
    margin = 1e-9 * (known + np.abs(a).max())
    return max((float(d.max(initial=0)) for d in exact_distances(a[:, from_middle + from_middle.max() >= known - margin])), default=0.0)


def _counted(bins: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Adds bins to the counts; those that lie beyond are handed on."""
    beyond = bins >= len(counts)
    if beyond.any():
        yield np.unique(bins[beyond], return_counts=True)
        bins = bins[~beyond]
    counts += np.bincount(bins, minlength=len(counts))


def count_pairs(a: np.ndarray, width: float, bins: Bins, b: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bins and numbers of pairs within ``a``, or between ``a`` and ``b``; a bin may come more than once.

    ``bins`` gives the bins of exact distances.  Except for rounding, bin k begins at k times ``width``.
    Pairs without a finite distance don't count.
    """
    if not a.shape[1] or (b is not None and not b.shape[1]):
        return
    others = a if b is None else b
    low, high = np.minimum(a.min(axis=1), others.min(axis=1)), np.maximum(a.max(axis=1), others.max(axis=1))
    with np.errstate(all="ignore"):
        middle = (low / 2 + high / 2)[:, None]
        reach = float(np.sqrt(np.square((high - low) / 2 / width).sum()))
        plain = reach < WIDEST and width > 1e-140 and np.isfinite(np.square(high - low).sum())
    if not plain or (b is None and a.shape[1] <= ROWS):
        counts = np.zeros(2 * WIDEST, dtype=np.int64)
        with np.errstate(over="ignore", invalid="ignore"):
            for d in exact_distances(a, b):
                yield from _counted(bins(d[np.isfinite(d)]), counts)
    else:
        counts = np.zeros(int(2 * reach) + 3, dtype=np.int64)
        yield from _count_near_edges(a, others, b is None, middle, width, reach, bins, counts)
    held = np.flatnonzero(counts)
    yield held, counts[held]


def _count_near_edges(a: np.ndarray, b: np.ndarray, same: bool, middle: np.ndarray, width: float, reach: float, bins: Bins,
                      counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts pairs by the matrix product, and those close to an edge by their exact distance."""
    for kind in (np.float32, np.float64):
        unit = float(np.finfo(kind).epsneg)
        # bound of the error of a squared distance in bins; it is added, so that distances are only ever too large
        error = 40 * unit * reach * reach
        if error < MOST_WRONG:
            break
    # a distance d that passed an edge k is so close to it that (d - k) * d stays below this; the last term is for the root's rounding
    close = 2 * error + 16 * unit * reach * (reach + 1)
    left, right = (((points - middle) / width).astype(kind) for points in (a, b))
    squares = [np.square(points, dtype=np.float64).sum(axis=0) for points in (left, right)]
    left = np.ascontiguousarray(np.vstack([-2 * left, squares[0] + error, np.ones(left.shape[1])]).T, dtype=kind)
    right = np.vstack([right, np.ones(right.shape[1]), squares[1]]).astype(kind)
    distance, whole, over, edge, number = (np.empty(ROWS * COLUMNS, dtype=t) for t in (kind, kind, kind, bool, np.int64))
    for top in range(0, len(left), ROWS):
        rows = left[top:top + ROWS]
        if same:
            one, other = _triangle(len(rows))
            yield from _counted(bins(apart(a[:, top + one], a[:, top + other])), counts)
        for start in range(top + ROWS if same else 0, right.shape[1], COLUMNS):
            columns = np.ascontiguousarray(right[:, start:start + COLUMNS])
            n, across = len(rows) * columns.shape[1], columns.shape[1]
            d, k, past, near, at = distance[:n], whole[:n], over[:n], edge[:n], number[:n]
            np.matmul(rows, columns, out=d.reshape(len(rows), across))
            np.sqrt(d, out=d)
            np.floor(d, out=k)
            np.copyto(at, k, casting="unsafe")
            np.less(np.multiply(np.subtract(d, k, out=past), d, out=past), close, out=near)
            counts += np.bincount(at, minlength=len(counts))
            edge[n:] = False
            # few are close: eight at a time are looked at first
            again = (8 * np.flatnonzero(edge.view(np.int64))[:, None] + np.arange(8)).ravel()
            again = again[edge[again]]
            if len(again):
                counts -= np.bincount(at[again], minlength=len(counts))
                yield from _counted(bins(apart(a[:, top + again // across], b[:, start + again % across])), counts)


# ---------------------------------------------------------------- a share of the pairs

Parts = Iterator[tuple[np.ndarray, np.ndarray | None]]

KEPT_WHOLE = 1 << 18
"""Distances of a frame that are all kept to find its quantiles; of more, every ``ONE_OF`` in order of length is."""
ONE_OF = 32


def sampled(a: np.ndarray, block_size: int, neighbours: int) -> tuple[int | None, Parts]:
    """A random share of the pairs of a frame, as parts: pairs within the first points, or between the first and the second.

    Points are dealt into blocks that stand in a ring; each meets itself and the next ``neighbours``
    ones.  The number of all pairs comes first.  It is None where all of them are given: in
    small rings, and where distances can overflow, as only the finite ones count.
    """
    n = a.shape[1]
    blocks = -(-n // block_size)
    with np.errstate(over="ignore"):
        bounded = np.isfinite(np.square(a.max(axis=1) - a.min(axis=1)).sum())
    if blocks <= 2 * neighbours + 1 or not bounded:
        return None, iter([(a, None)])
    # sorted first: the order in which rows arrive must not decide
    a = a[:, np.lexsort(a)][:, np.random.default_rng(n).permutation(n)]

    def parts() -> Parts:
        for block in range(blocks):
            end = (block + 1) * block_size
            one = a[:, end - block_size:end]
            yield one, None
            from_start = max(0, block + 1 + neighbours - blocks) * block_size
            yield one, np.hstack([a[:, end:end + neighbours * block_size], a[:, :from_start]])

    return n * (n - 1) // 2, parts()


def quantiles(n: int, parts: Parts, shares: Sequence[float]) -> tuple[int, np.ndarray]:
    """How many finite distances the parts of a frame of ``n`` points have, and their quantiles (none without any)."""
    step = 1 if n * (n - 1) // 2 <= KEPT_WHOLE else ONE_OF
    counted, kept = 0, []
    with np.errstate(over="ignore", invalid="ignore"):
        for one, other in parts:
            for d in exact_distances(one, other, squares):
                if step > 1:
                    d.sort()
                    d = d[:np.searchsorted(d, np.inf)]
                else:
                    d = d[np.isfinite(d)]
                counted += len(d)
                kept.append(d[step // 2::step].copy())
    in_order = np.sort(np.concatenate(kept)) if kept else np.empty(0)
    if not len(in_order):
        return counted, in_order
    return counted, np.sqrt(in_order[[max(math.ceil(share * len(in_order)) - 1, 0) for share in shares]])
