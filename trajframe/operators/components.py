"""Connected components of many graphs at once, such as one graph for each frame.

Links are brought together by graph, and each task ties up what it holds, a bounded number
of links at a time.  That settles every graph that fits into one portion.  Of a larger graph it
leaves groups that share nodes; those are joined by passes over the whole table, which shrink
all such graphs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.session import materialize

LINKS_AT_ONCE = 1 << 20


def roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that links (a, b) between nodes 0, 1, ... connect each one with."""
    root = np.arange(nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _tie(links: pa.Table) -> pa.Table:
    """Every node of some links with the smallest one it is connected with: keys, node, root."""
    *keys, a, b = (column.to_numpy() for column in links.columns)
    columns = [*(np.tile(key, 2) for key in keys), np.concatenate([a, b])]
    order = np.lexsort(columns[::-1])
    in_order = [column[order] for column in columns]
    first = np.append(True, np.any([column[1:] != column[:-1] for column in in_order], axis=0))
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(first) - 1
    *keys, node = (column[first] for column in in_order)
    return pa.table([*keys, node, node[roots(len(node), number[: len(a)], number[len(a) :])]], names=[*links.column_names[:-2], "node", "root"])


def component_labels(links: DataFrame, keys: Sequence[str], links_at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """The component of every linked node: ``keys``, node, component (its smallest node).

    ``links`` has the columns of ``keys``, which name the graph by numbers, and two BIGINT
    nodes a and b, none of them null.
    """
    keys = list(keys)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= links_at_once:
                yield from _tie(pa.Table.from_batches(held)).to_batches()
                held = []
        if sum(map(len, held)):
            yield from _tie(pa.Table.from_batches(held)).to_batches()

    # a rebalanced table has no huge partitions, whatever the size of one graph
    together = links.select(*keys, "a", "b").hint("rebalance", *keys)
    kinds = ", ".join(f"`{key}` {links.schema[key].dataType.simpleString()}" for key in keys)
    tied = materialize(together.mapInArrow(tie, f"{kinds}, node long, root long"), "tied-nodes")
    nodes = tied.groupBy(*keys, "node").agg(F.min("root").alias("root"), F.max("root").alias("_other"))
    shared = nodes.where("root < _other").select(*keys, "node", F.col("root").alias("a"))
    between = materialize(tied.join(shared, [*keys, "node"]).where("root <> a").select(*keys, "a", F.col("root").alias("b")).distinct(), "component-links")
    if between.isEmpty():
        return nodes.select(*keys, "node", F.col("root").alias("component"))
    joined = _shrink(between, keys).withColumnRenamed("node", "root")
    return nodes.join(joined, [*keys, "root"], "left").select(*keys, "node", F.coalesce("component", "root").alias("component"))


def _shrink(links: DataFrame, keys: list[str]) -> DataFrame:
    """Components by passes in which a node joins the neighbour that comes first in a random order.

    The links between what is left are then drawn anew, so the number of passes grows with the
    logarithm of the longest chain.  The order is that of a hash of the node, which is unique
    for 64-bit numbers.  Each pass is written, so a lost executor costs one pass at most.
    """
    left = links.select(*keys, F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"))
    joins: list[DataFrame] = []
    while True:
        both = left.union(left.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        join = materialize(both.groupBy(*keys, "u").agg(F.min("v").alias("to")).where("to < u"), "component-joins")
        if join.isEmpty():
            break
        joins.append(join)
        at_u, at_v = join.withColumnRenamed("to", "_u"), join.select(*keys, F.col("u").alias("v"), F.col("to").alias("_v"))
        moved = left.join(at_u, [*keys, "u"], "left").join(at_v, [*keys, "v"], "left").select(*keys, F.coalesce("_u", "u").alias("u"), F.coalesce("_v", "v").alias("v"))
        left = materialize(moved.where("u <> v").select(*keys, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "component-links")
    nodes = links.select(*keys, F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.xxhash64("node"))
    for join in joins:
        nodes = nodes.join(join.withColumnRenamed("u", "at"), [*keys, "at"], "left").select(*keys, "node", F.coalesce("to", "at").alias("at"))
    nodes = materialize(nodes, "component-nodes")
    smallest = nodes.groupBy(*keys, "at").agg(F.min("node").alias("component"))
    return nodes.join(smallest, [*keys, "at"]).select(*keys, "node", "component")
