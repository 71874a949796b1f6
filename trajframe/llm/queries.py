"""The corpus operators applied to the tables of a folder, with production parameters.

Each query reads ``<base_dir>/<table>.parquet``, works on the whole table and returns a row
for each document or copy.  Long texts are given as SHA-256 digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.llm import (
    byte_pairs,
    common_lines,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    toxicity,
    vector_codes,
)
from trajframe.session import materialize

SHARDS = [f"shard-{k:04}" for k in range(256)]
SOURCE_POWER = 0.7
"""Sources are mixed by their size to this power, which lifts small ones."""


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def default_ranks_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"the environment variable TOKENIZER_DIR must name the folder of {name}")
    return os.path.join(folder, name)


def repeated_passages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds."""
    kept = repeated_passages.remove_repeated_passages(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal documents, and the one of each group that stays."""
    return near_duplicates.near_duplicates(read(spark, base_dir, "documents"))


def toxicity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = read(spark, base_dir, "documents")
    grades = read(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, grades))


def sharding_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(read(spark, base_dir, "documents").select("doc_id", "source", "n_chars"), SHARDS)


def decontamination_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in which items."""
    found = decontamination.benchmark_overlap(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document, with the figures behind it."""
    return quality.judge(read(spark, base_dir, "documents"))


def mixing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One epoch of the corpus with small sources lifted: documents repeated or left out by chance, shuffled."""
    docs = read(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, SOURCE_POWER))


def common_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = read(spark, base_dir, "documents")
    kept = common_lines.apply_bitmaps(docs, common_lines.common_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_pairs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document in a vocabulary of many languages, and the bytes that they stand for."""
    ranks_file = default_ranks_file("byte_bpe_multi_50k.tiktoken")
    byte_pairs.declare_bytes(spark, ranks_file)
    encoded = byte_pairs.encode(read(spark, base_dir, "documents"), ranks_file)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), byte_pairs.token_digest("tokens").alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("tokens")), 256).alias("decoded_sha256"))


def vector_codes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short codes of all embeddings, with the error of each and of all that share its label."""
    vectors = vector_codes.usable(read(spark, base_dir, "embeddings"))
    books = vector_codes.fit_codebooks(vectors)
    coded = materialize(vector_codes.assign_codes(vectors, books, keep=("label",)), "codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(vector_codes.codebook_text(books).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
