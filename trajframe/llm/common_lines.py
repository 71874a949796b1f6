"""Lines that many documents share: menus, notices, licences and the like.

A line's key is the line without ASCII white space at its ends and with A-Z as a-z.
Keys found in at least ten documents lose all their lines in every document.

Hashes of the keys are range-partitioned together with document and position, so a
line found everywhere spreads over many tasks.  Each key's first line in a document
stands for the document, and those are counted.  The result is a bitmap for each
document that tells which lines stay; texts are only touched when it is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.llm.text import WHITE_SPACE, ascii_lower, computed_once
from trajframe.session import materialize

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1
KEY = ["key_a", "key_b"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keyed_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    """Every line with a key of the given length: doc_id, position, and 128 bits of hash."""
    lines = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    trimmed = computed_once(lines, "trimmed", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("trimmed") >= min_characters)
    keys = computed_once(trimmed, "key", ascii_lower(F.col("trimmed")))
    return keys.select("doc_id", "position", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"))


def common_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Documents that lose lines: doc_id, n_dropped, keep_bits.

    Bit p % 64 of element p div 64 of ``keep_bits`` is 1 when line p (from 0) stays;
    lines beyond the last element stay.  A document without common lines has no row.
    Null and empty texts are one empty line and lose nothing.  Rows with the same id
    count as one document; rows without an id are left out.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    lines = keyed_lines(docs, min_characters)
    # the ranges keep a document's lines of one key together, so the window only sorts them by position and streams
    in_document = Window.partitionBy(*KEY, "doc_id").orderBy("position")
    firsts = lines.repartitionByRange(*KEY, "doc_id").withColumn("occurrence", F.row_number().over(in_document)).where("occurrence = 1")
    common = materialize(firsts.groupBy(*KEY).count().where(F.col("count") >= min_documents).select(*KEY), "common-lines")

    dropped = lines.join(common, KEY).select("doc_id", "position").distinct()
    bits = dropped.groupBy("doc_id", F.expr("position div 64").alias("element")).agg(
        F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, CAST(position % 64 AS INT))")).alias("bits"))
    found = bits.groupBy("doc_id").agg(F.sum("n").alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("element", "bits"))).alias("by_element"))
    dense = F.transform(F.sequence(F.lit(0).cast("long"), F.array_max(F.map_keys("by_element"))), lambda at: F.bitwise_not(F.coalesce(F.element_at("by_element", at), F.lit(0).cast("long"))))
    return found.select("doc_id", "n_dropped", dense.alias("keep_bits"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the lines that its bitmap keeps: doc_id, n_lines, n_dropped, kept_text."""
    both = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(bitmaps, "doc_id", "left")
    word = lambda at: F.get("keep_bits", F.shiftright(at, 6))
    stays = lambda _, at: F.coalesce(F.bit_get(word(at), F.pmod(at, F.lit(64)).cast("int")), F.lit(1)) == 1
    kept = F.array_join(F.filter(_lines(F.col("text")), stays), "\n")
    return both.select(
        "doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.when(F.col("keep_bits").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept_text"))
