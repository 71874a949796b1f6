"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that ``links`` (a BIGINT, b BIGINT) names: node, component (its smallest node).

    Each pass moves every node to the lowest of its neighbours in a random order
    (a bijective hash of the id) and rewrites the links between the nodes that are
    left, so the number of passes grows with the logarithm of the longest chain.
    A pass is a pre-aggregated minimum and two joins that adaptive execution can
    split, so a node with very many links is no problem.  Null ends and links of a
    node with itself tell nothing and are left out; without links the result is empty.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    ids = materialize(links.distinct(), "links")
    left = ids.select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"))
    moves: list[DataFrame] = []
    while True:
        both = left.union(left.select("v", "u"))
        move = materialize(both.groupBy("u").agg(F.min("v").alias("to")).select("u", F.least("u", "to").alias("to")), "moves")
        if move.isEmpty():
            break
        moves.append(move)
        ends = left.join(move.withColumnRenamed("to", "p"), "u").join(move.select(F.col("u").alias("v"), F.col("to").alias("q")), "v")
        left = materialize(ends.where("p <> q").select(F.least("p", "q").alias("u"), F.greatest("p", "q").alias("v")).distinct(), "links")
    nodes = ids.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.xxhash64("node"))
    for move in moves:
        nodes = nodes.join(move.withColumnRenamed("u", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    nodes = materialize(nodes, "roots")
    return nodes.join(nodes.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
