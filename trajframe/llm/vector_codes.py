"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers, so all distances and means are exact and every run gives
the same codes.  The codebooks are improved by passes over all vectors, of which only sums
for each entry leave the tasks.

Nearest entries are found through a grid.  A part lies in a coarse cell, and an entry can
only be nearest to something in the cell if its distance to the cell's closest corner does
not exceed the distance that some other entry keeps to the whole cell.  The entries that are
left are remembered for each cell, and only they are compared with the parts in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 4096
"""Components are multiplied by this and rounded down."""
LARGEST = 1 << 17
"""Components beyond this, up or down, count as this, so that squared distances fit 64 bits."""
PARTS, ENTRIES, ROUNDS = 8, 16, 6
CELL_BITS = 10
"""Cells are 2 ** CELL_BITS whole numbers wide, a quarter of the unit length."""
MOST_CELLS = 1 << 16
"""A task forgets its cells when it knows so many."""

_FACTORS = np.random.default_rng(12).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


class Grid:
    """Nearest entries of one codebook (a row for each entry), with the possible entries of each cell kept."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.forget()

    def forget(self) -> None:
        self.keys, self.cells, self.possible = np.zeros(0, np.uint64), np.zeros((0, self.entries.shape[1]), np.int64), np.zeros((0, len(self.entries)), bool)

    def _learn(self, keys: np.ndarray, cells: np.ndarray) -> None:
        low = (cells << CELL_BITS)[:, None, :]
        high = low + (1 << CELL_BITS) - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        possible = (nearest**2).sum(axis=2) <= (farthest**2).sum(axis=2).min(axis=1, keepdims=True)
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]))
        self.keys, self.cells, self.possible = all_keys[order], np.concatenate([self.cells, cells])[order], np.concatenate([self.possible, possible])[order]

    def _possible(self, parts: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to each part."""
        cells = parts >> CELL_BITS
        keys = (cells.astype(np.uint64) * _FACTORS[: parts.shape[1]]).sum(axis=1, dtype=np.uint64)
        found, first, which = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(found, self.keys)
        if new.any():
            if len(self.keys) + new.sum() > MOST_CELLS:
                self.forget()
                new[:] = True
            self._learn(found[new], cells[first[new]])
        at = np.searchsorted(self.keys, found)[which]
        # another cell with the same hash: all entries are compared
        return self.possible[at] | (self.cells[at] != cells).any(axis=1)[:, None]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part, the lowest on ties, and the squared distance."""
        possible, columns = self._possible(parts), np.ascontiguousarray(parts.T)
        code, best = np.zeros(len(parts), dtype=np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(possible[:, number])
            distance = sum((column[rows] - value) ** 2 for column, value in zip(columns, entry))
            closer = distance < best[rows]
            code[rows[closer]], best[rows[closer]] = number, distance[closer]
        return code, best


def _whole(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length without nulls as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE).astype(np.int64)


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows with a vector of the usual length whose components are all finite numbers.

    The usual length is the most frequent one, the largest on ties.
    """
    finite = vectors.where(F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & (F.size(vector_col) > 0))
    usual = finite.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(vector_col) == (usual["length"] if usual else 0))


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after some rounds over all vectors of :func:`usable`.

    They start as the parts of the vectors with the smallest ids.  A round moves every entry
    to the mean, rounded down, of the parts next to it; entries without any stay.  Fewer
    vectors than entries give fewer entries.  The length must be a multiple of ``parts``.
    """
    first = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL").orderBy("id", "vector").limit(entries).toArrow()
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    start = _whole(first.column("vector").combine_chunks())
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _improved(vectors.select(vector_col), books)
    return books


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            rows = _whole(batch.column(0)).reshape(batch.num_rows, parts, width)
            for part, grid in enumerate(grids):
                code, _ = grid.nearest(rows[:, part])
                counts[part] += np.bincount(code, minlength=entries)
                # exact: a batch's sums are far below 2 ** 53
                sums[part] += np.stack([np.bincount(code, column, minlength=entries) for column in rows[:, part].T], axis=1).astype(np.int64)
        part, entry, place = np.indices(books.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "place": place, "total": sums.ravel(), "n": np.repeat(counts.ravel(), width)})

    added = vectors.mapInArrow(add_up, "part int, entry int, place int, total long, n long").where("n > 0")
    moved = books.copy()
    for row in added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.part, row.entry, row.place] = row.total // row.n
    return moved


def assign_codes(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """Code of every vector of :func:`usable`: id, the columns of ``keep``, code, error.

    ``code`` has two hexadecimal digits for each part, the number of its entry; ``error`` is the
    squared distance to the entries.  Repeated rows and rows without an id get codes too.
    """
    digits = np.array([f"{number:02x}" for number in range(books.shape[1])], dtype="U2")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        for batch in batches:
            rows = _whole(batch.column(batch.num_columns - 1)).reshape(batch.num_rows, len(books), -1)
            found = [grid.nearest(rows[:, part]) for part, grid in enumerate(grids)]
            codes = np.ascontiguousarray(digits[np.stack([code for code, _ in found], axis=1)]).view(f"U{2 * len(books)}").ravel()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes), pa.array(sum(error for _, error in found))], names=[*batch.schema.names[:-1], "code", "error"])

    chosen = vectors.select(id_col, *keep, vector_col)
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in chosen.schema.fields[:-1])
    return chosen.mapInArrow(assign, f"{kinds}, code string, error long")


def codebook_text(books: np.ndarray) -> str:
    """All components by part, entry and place, divided by commas."""
    return ",".join(map(str, books.ravel().tolist()))
