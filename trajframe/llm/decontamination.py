"""Benchmark passages in training documents.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z.
Every run of ten words of a benchmark item is a window, and so is a shorter item as a
whole.  The windows form a hash table under their longest word.  The documents' words
are looked up there as they stream past, and where one is found the whole window is
compared.  The table goes to every executor if its measured size allows; with a larger
one, hashes of the documents' own windows are shuffled to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.text import NO_LETTER_RUN, ascii_lower, words
from trajframe.session import materialize

WINDOW_WORDS = 10
BROADCAST_CHARACTERS = 32 << 20
"""Windows of up to this many characters in all are sent to every executor."""


def benchmark_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows: phrase, n_words, offset of the longest word, its hash (anchor), and the items that hold it."""
    split = items.select(F.col(item_col).cast("string").alias("item_id"), words(ascii_lower(F.col(text_col)), NO_LETTER_RUN).alias("w")).where("size(w) > 0")
    starts = split.select("item_id", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))).alias("start"))
    phrases = starts.select("item_id", F.array_join(F.slice("w", F.col("start"), F.lit(WINDOW_WORDS)), " ").alias("phrase"))
    held = phrases.groupBy("phrase").agg(F.collect_set("item_id").alias("items")).withColumn("w", F.split("phrase", " "))
    longest = F.array_max(F.transform("w", lambda word, at: F.struct(F.length(word).alias("length"), (-at).alias("back"), word.alias("word"))))
    return held.select("phrase", "items", F.size("w").alias("window_words"), longest.alias("l")).select(
        "phrase", "items", "window_words", (-F.col("l.back")).alias("offset"), F.xxhash64(F.lower("l.word")).alias("anchor"))


def find_windows(docs: DataFrame, items: DataFrame, broadcast_characters: int = BROADCAST_CHARACTERS) -> DataFrame:
    """Every place where a document (doc_id, text) holds a benchmark window: doc_id, start, window_words, items."""
    windows = materialize(benchmark_windows(items), "benchmark")
    size = windows.agg(F.sum(F.length("phrase") + F.length(F.array_join("items", " ")))).first()[0] or 0
    if size > broadcast_characters:
        return _find_by_shuffle(docs, windows)
    places = docs.select("doc_id", words(F.col("text"), NO_LETTER_RUN).alias("w")).select("doc_id", "w", F.posexplode("w").alias("at", "word"))
    found = places.withColumn("anchor", F.xxhash64(F.lower("word"))).join(F.broadcast(windows), "anchor")
    start = F.col("at") - F.col("offset")
    phrase = ascii_lower(F.array_join(F.slice("w", F.greatest(start + 1, F.lit(1)), F.col("window_words")), " "))
    return found.where((start >= 0) & (phrase == F.col("phrase"))).select("doc_id", start.alias("start"), "window_words", "items")


def _find_by_shuffle(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The same places for a table of any size: only hashes of 128 bits travel, one for each word and window length."""
    key = ["window_words", "key_a", "key_b"]
    hashes = lambda phrase: (F.xxhash64(phrase).alias("key_a"), F.xxhash64(F.lit(1), phrase).alias("key_b"))
    lengths = sorted(n for n, in windows.select("window_words").distinct().collect())
    split = docs.select("doc_id", words(ascii_lower(F.col("text")), NO_LETTER_RUN).alias("w")).select("doc_id", "w", F.explode(F.array(*map(F.lit, lengths))).alias("window_words"))
    last = F.size("w") - F.col("window_words")
    starts = split.select("doc_id", "w", "window_words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("start"))
    places = starts.select("doc_id", "start", "window_words", *hashes(F.array_join(F.slice("w", F.col("start") + 1, F.col("window_words")), " ")))
    return places.join(windows.select("window_words", *hashes(F.col("phrase")), "items"), key).select("doc_id", "start", "window_words", "items")


def _covered(spans: str) -> F.Column:
    """Number of words in a union of spans (start, window_words)."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far, span):
        end = span["start"] + span["window_words"]
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["n"] + F.greatest(end - F.greatest(so_far["end"], span["start"]), F.lit(0))).alias("n"))

    return F.aggregate(F.sort_array(spans), zero, add, lambda x: x["n"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What every document shares with the benchmark: doc_id, n_words, n_hit, items, contaminated.

    ``n_hit`` counts the words inside any window found, ``items`` lists the items whose
    windows were found (sorted as strings), and ``contaminated`` is n_hit > 0.  Null and
    empty texts have no words, and items without words or without an id match nothing.
    Other columns are ignored; equal items are all listed.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = find_windows(docs, items).groupBy("doc_id").agg(F.collect_set(F.struct("start", "window_words")).alias("spans"), F.collect_set("items").alias("items"))
    hits = found.select("doc_id", _covered("spans").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))
    counts = docs.select("doc_id", F.size(words(F.col("text"), NO_LETTER_RUN)).cast("long").alias("n_words"))
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, all columns as they are."""
    return docs.join(find_windows(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
