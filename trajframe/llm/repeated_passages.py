"""Removal of passages that an earlier document already holds, word by word.

Words are divided by ASCII white space and compared unchanged.  Every word covered by
a window of 50 consecutive words whose sequence also starts in a document with a
smaller id is removed; windows are judged on the input, not on what is left.

Candidates grow level by level to twice the length.  Each 50-word window is known by
the lowest hash among its 25-word windows, so two equal windows name the same one and
about one 25-word window in thirteen is enough for the first level.  Those found in
one document alone end there; around the others the 50-word windows are compared.
Both hashes form the key of a window, 128 bits together.

Copies of a text are set aside: the first one stands for all of them in the comparison,
and the later ones, if they hold a window at all, lose every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.wordhash import Words, mix, split_words
from trajframe.session import materialize

WINDOW_WORDS = 50
HALF = WINDOW_WORDS // 2


def _lowest(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of every run of ``length`` values, by doubling."""
    reach, low = 1, values
    while 2 * reach <= length:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(low) - (length - reach)], low[length - reach :]) if length > reach else low


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, text and lowest 25-word hash of every 50-word window that lies in one text."""
    if len(words.hashes) < WINDOW_WORDS:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    low = _lowest(words.window_hashes(HALF), HALF + 1)
    text = words.text_of()[: len(low)]
    start = np.flatnonzero(np.arange(len(low)) + WINDOW_WORDS <= words.first[text + 1])
    return start, text[start], low[start]


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1)):
            start, text, low = _windows(words)
            new = np.ones(len(start), dtype=bool)
            new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
            text, low = text[new], low[new]
            whole, other = words.text_hashes()[text], replace(words, hashes=mix(words.hashes)).text_hashes()[text]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + words.row)), *[pa.array(x.view(np.int64)) for x in (whole, other, low)]], names=["doc_id", "text_a", "text_b", "half"])


def _lists(column: pa.Array, row: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column for some rows, and the row of each, counted from the first."""
    part = column.slice(row, rows)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return part.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(rows), sizes)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """50-word windows whose lowest 25-word window is among the repeated ones of the document."""
    for batch in batches:
        for words in split_words(batch.column(1)):
            start, text, low = _windows(words)
            halves, owner = _lists(batch.column(2), words.row, len(words.first) - 1)
            held = np.isin(low ^ mix(text.astype(np.uint64)), halves.view(np.uint64) ^ mix(owner.astype(np.uint64)))
            start, text, low = start[held], text[held], low[held]
            full = words.window_hashes(WINDOW_WORDS)[start] if len(start) else low
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + words.row)), pa.array(low.view(np.int64)), pa.array(full.view(np.int64)), pa.array((start - words.first[text]).astype(np.int32))],
                names=["doc_id", "half", "full", "position"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1)):
            rows, n = len(words.first) - 1, len(words.hashes)
            positions, owner = _lists(batch.column(2), words.row, rows)
            steps = np.zeros(n + 1, dtype=np.int64)
            np.add.at(steps, words.first[owner] + positions, 1)
            np.add.at(steps, words.first[owner] + positions + WINDOW_WORDS, -1)
            copy = batch.column(3).slice(words.row, rows).to_numpy(zero_copy_only=False)
            text = words.text_of()
            kept = np.flatnonzero((np.cumsum(steps[:n]) == 0) & ~copy[text])
            text = text[kept]
            follows = np.zeros(len(kept), dtype=bool)
            follows[:-1] = text[1:] == text[:-1]
            starts, ends = words.starts[kept], words.ends[kept]
            data, edge = words.data.copy(), np.zeros(len(words.data) + 2, dtype=np.int8)
            data[ends[follows]] = 0x20
            edge[starts] += 1
            edge[ends + follows] -= 1
            used = np.cumsum(edge[: len(data)], dtype=np.int8).astype(bool)
            per_text = np.bincount(text, ends - starts + follows, minlength=rows).astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
            n_words = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.row, rows), pa.array(n_words, pa.int64()), pa.array(n_words - np.bincount(text, minlength=rows), pa.int64()),
                 pa.StringArray.from_buffers(rows, pa.py_buffer(bounds), pa.py_buffer(data[used]))],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that an earlier one holds: doc_id, n_words, n_removed, kept_text.

    ``kept_text`` has the kept words joined by single spaces.  A null or empty text has
    no words and gives an empty text; one of fewer than 50 words is kept whole.
    Repeats inside one document, or in rows with the same id, are no repeats.  Rows
    without an id are left out; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    halves = materialize(docs.mapInArrow(_halves, "doc_id long, text_a long, text_b long, half long"), "halves")
    same = ["text_a", "text_b"]
    repeated = halves.groupBy("half").agg(F.min("text_a").alias("low"), F.max("text_a").alias("high")).where("low < high").select("half")
    candidates = halves.join(repeated, "half").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.collect_set("half").alias("halves")).select("doc_id", "halves")

    windows = materialize(docs.join(candidates, "doc_id").mapInArrow(_extend, "doc_id long, half long, full long, position int"), "windows")
    firsts = windows.groupBy("half", "full").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    hits = windows.join(firsts, ["half", "full"]).where("first < doc_id").groupBy("doc_id").agg(F.collect_list("position").alias("positions"))

    owners = halves.select("doc_id", *same).distinct()
    copies = owners.join(owners.groupBy(*same).agg(F.min("doc_id").alias("first")), same).where("first < doc_id").select("doc_id", F.lit(True).alias("copy"))
    found = hits.join(copies, "doc_id", "full").select("doc_id", "positions", F.coalesce("copy", F.lit(False)).alias("copy"))
    judged = docs.join(found, "doc_id", "left").select("doc_id", "text", "positions", F.coalesce("copy", F.lit(False)).alias("copy"))
    return judged.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")
