"""Corpus pipeline: documents to a deduplicated, clean, mixed and sharded training set.

Each stage takes (spark, docs, base_dir), works on the documents it is given and returns a
DataFrame, which is written as Parquet and read again for the next stage.

Ids may be missing or repeated.  The stages that reject documents judge every row by itself,
whatever its id; of copies one row stays, with or without ids.  Mixing repeats rows with the
same id equally often, and sharding puts them in one shard; in both, a row without an id goes
by its text instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.llm import decontamination, mixing, near_duplicates, quality, queries, sharding
from trajframe.session import materialize


def spare_name(columns: list[str], name: str) -> str:
    """A name that none of the columns has."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def number_rows(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row as ``doc_id``, and their own id under a spare name.

    Written first, so that a row has the same number whenever it is read.
    """
    return materialize(docs.withColumnRenamed("doc_id", spare_name(docs.columns, "own_id")).withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


def restore_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Undo number_rows()."""
    return rows.drop("doc_id").withColumnRenamed(spare_name(columns, "own_id"), "doc_id").select(columns)


def id_or_text(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column, and tell its name: the id, or a hash of the text for rows without one."""
    key = spare_name(docs.columns, "key")
    return docs.withColumn(key, F.coalesce("doc_id", F.xxhash64("text"))), key


def reject_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Rows that pass the quality rules."""
    rows = number_rows(docs)
    return restore_ids(rows.join(quality.judge(rows).where("kept").select("doc_id"), "doc_id", "left_semi"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of nearly equal ones: that with the smallest id, and one without an id only if none has one."""
    rows = number_rows(docs)
    own_id = spare_name(docs.columns, "own_id")
    groups = near_duplicates.near_duplicates(rows).select("doc_id", "component_id").join(rows.select("doc_id", own_id), "doc_id")
    order = F.struct(F.col(own_id).isNull(), own_id, "doc_id")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.doc_id")
    return restore_ids(rows.join(first, "doc_id", "left_semi"), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Rows that hold no passage of a benchmark item."""
    return restore_ids(decontamination.drop_contaminated(number_rows(docs), queries.read(spark, base_dir, "benchmark")), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that small sources get a larger share."""
    keyed, key = id_or_text(docs)
    return mixing.mix_sources(keyed, mixing.tempered_weights(docs, queries.SOURCE_POWER), id_col=key).drop(key)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    keyed, key = id_or_text(docs)
    return sharding.place(keyed, queries.SHARDS, id_col=key).drop(key)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
