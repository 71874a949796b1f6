"""Work on many small groups at once, such as all atoms of each frame.

Groups are brought together by one shuffle, and each task hands its rows over in portions that
hold whole groups, so that tiny groups cost no call of their own.  Groups too large for that
are set apart first and go through joins that spread one group over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.session import materialize

ROWS_AT_ONCE = 1 << 16


def part_by_size(rows: DataFrame, keys: Sequence[str], most: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows of groups of at most ``most`` rows, and those of larger ones (None if there are none)."""
    keys = list(keys)
    large = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*keys), "large-groups")
    if large.isEmpty():
        return rows, None
    return rows.join(large, keys, "left_anti"), rows.join(large, keys, "left_semi")


def starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any of the columns."""
    first = np.ones(len(columns[0]), dtype=bool)
    first[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return first


def map_portions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], work: Callable[[pa.Table], Iterator[pa.Table]], schema: str,
                 rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """What ``work`` makes of tables that hold whole groups, sorted by ``keys`` and ``order``.

    ``rows`` must be partitioned by ``keys`` or some of them.
    """
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting, least = 0, rows_at_once
        for batch in batches:
            held.append(batch)
            waiting += len(batch)
            if waiting < least:
                continue
            table = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(starts(*[table[key].to_numpy() for key in keys]))[-1])
            if cut:
                for made in work(table.slice(0, cut).combine_chunks()):
                    yield from made.to_batches()
            held = table.slice(cut).to_batches()
            waiting = len(table) - cut
            # a long group is looked through again only when it has doubled
            least = max(rows_at_once, 2 * waiting)
        if waiting:
            for made in work(pa.Table.from_batches(held).combine_chunks()):
                yield from made.to_batches()

    return rows.sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
