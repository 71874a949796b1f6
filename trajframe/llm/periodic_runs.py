"""Periodic runs: stretches of text that repeat the same words at least four times in a row.

A run is a stretch with a smallest period q (words q apart are equal), at least 4 q and six
words long, that no neighbouring word extends.

1. Periods are handled by octaves, P to 2 P - 1.  For each octave a text is laid out in
   overlapping tiles with a boundary every P words.  In a tile, a period shows as P words from
   the boundary on that return between P and 2 P words later.  How far the text goes on
   repeating from there, ahead and back, gives a fragment of a run.  Tiles know nothing of each
   other, so a text costs about the same for every octave.
2. Fragments are shuffled by text and period, and those that overlap are stitched.  Only then
   is it known how long a run is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajframe.llm.wordhash import Words, split_words
from trajframe.session import materialize

MIN_REPEATS = 4
MIN_WORDS = 6
FIRST_OCTAVE = 8
"""Shorter periods are compared word by word over the whole text, as one tile."""

FRAGMENTS = "array<struct<period:int,from:int,to:int>>"


def _prime_factors(number: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return found + [number] * (number > 1)


def _short_periods(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Stretches in which words ``period`` apart are equal, for periods below the first octave."""
    hashes, text = words.hashes, words.text_of()
    for period in range(1, min(FIRST_OCTAVE, len(hashes))):
        equal = np.concatenate([[False], (hashes[:-period] == hashes[period:]) & (text[:-period] == text[period:]), [False]])
        start, end = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
        long = end - start + period >= max(MIN_WORDS, MIN_REPEATS * period)
        start, end = start[long], end[long]
        for factor in _prime_factors(period):
            # equal words a part of the period apart: the smallest period is a shorter one
            shorter = period // factor
            own = np.zeros(len(start), dtype=bool)
            for at in range(period - shorter):
                own |= hashes[start + at] != hashes[start + at + shorter]
            start, end = start[own], end[own]
        yield period, start, end


def _reach(hashes: np.ndarray, at: int, period: int, back: int, ahead: int) -> tuple[int, int]:
    """How many words before and from ``at`` on equal those a period later, up to the given numbers."""
    ahead = min(ahead, len(hashes) - at - period)
    differ = np.flatnonzero(hashes[at : at + ahead] != hashes[at + period : at + period + ahead])
    before = np.flatnonzero(hashes[at - back : at] != hashes[at - back + period : at + period])
    return back - 1 - int(before[-1]) if len(before) else back, int(differ[0]) if len(differ) else ahead


def _solve_boundary(hashes: np.ndarray, at: int, octave: int, periods: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Fragments around one boundary of a text, for the periods that its next words return after."""
    if len(periods) > 1:
        # the words ahead repeat at a shorter distance: where they go on doing so, its multiples are no smallest periods
        short = int(np.diff(periods).min())
        _, ahead = _reach(hashes, at, short, 0, 2 * octave)
        periods = periods[(periods % short != 0) | (ahead < periods - short)]
    for period in periods.tolist():
        back, ahead = _reach(hashes, at, period, min(at, octave), 2 * octave)
        if back + ahead < 2 * octave:
            continue
        block = hashes[at : at + period]
        if all((block[: -period // factor] != block[period // factor :]).any() for factor in _prime_factors(period)):
            yield period, at - back, at + ahead


def _long_periods(words: Words) -> Iterator[tuple[int, int, int, int]]:
    """Fragments of every octave: text, period, first word, and the end of the words that return a period later."""
    sizes = np.diff(words.first)
    octave = FIRST_OCTAVE
    while (sizes >= MIN_REPEATS * octave).any():
        window = words.window_hashes(octave)
        long = np.flatnonzero(sizes >= MIN_REPEATS * octave)
        begins, lengths = words.first[long], sizes[long] - 2 * octave + 1
        # every place from the second boundary on where a whole window fits, against the boundary one to two octaves before
        text = np.repeat(np.arange(len(long)), lengths)
        local = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + octave
        boundary = local // octave * octave - octave
        hits = np.flatnonzero(window[begins[text] + local] == window[begins[text] + boundary])
        if len(hits):
            text, local, boundary = text[hits], local[hits], boundary[hits]
            cuts = np.flatnonzero(np.diff(text) | np.diff(boundary)) + 1
            for group in np.split(np.arange(len(hits)), cuts):
                number, at = long[text[group[0]]], int(boundary[group[0]])
                hashes = words.hashes[words.first[number] : words.first[number + 1]]
                for period, start, end in _solve_boundary(hashes, at, octave, local[group] - at):
                    yield int(number), period, start, end
        octave *= 2


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the fragments of each text (last column)."""
    for batch in batches:
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for words in split_words(batch.column(batch.num_columns - 1)):
            for period, starts, ends in _short_periods(words):
                texts = np.searchsorted(words.first, starts, side="right") - 1
                for text, start, end in zip(texts.tolist(), (starts - words.first[texts]).tolist(), (ends - words.first[texts]).tolist()):
                    found[words.row + text].append({"period": period, "from": start, "to": end})
            for text, period, start, end in _long_periods(words):
                found[words.row + text].append({"period": period, "from": start, "to": end})
        kind = pa.list_(pa.struct([("period", pa.int32()), ("from", pa.int32()), ("to", pa.int32())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "fragments"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its words without the repeats of its runs."""
    for batch in batches:
        numbers, kept = [], []
        for text, runs in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
            words = (text.as_py() or b"").split()
            numbers.append(len(words))
            if len(runs):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                start, length, period = (runs.values.field(name).to_numpy() for name in ("start", "length", "period"))
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int64()), batch.column(2), pa.array(kept, pa.string())], names=["doc_id", "n_words", "runs", "kept_text"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every document, and its words without their repeats: doc_id, n_words, runs, kept_text.

    ``runs`` has start (counted from 0), length and period in words, ordered by start and
    period.  A word is left out if a run holds it after its first period.  Null and empty texts
    have no words.  Every row is judged by itself, with or without an id; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = materialize(texts.mapInArrow(_find, f"doc_id long, text string, fragments {FRAGMENTS}").withColumn("row", F.monotonically_increasing_id()), "fragments")

    pieces = found.select("row", F.inline("fragments"))
    in_order = Window.partitionBy("row", "period").orderBy("from", "to")
    reached = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("opens", F.when(F.col("from") <= reached, 0).otherwise(1))
    stitched = marked.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row", "period", "run").agg(
        F.min("from").alias("start"), (F.max("to") - F.min("from") + F.col("period")).alias("length"))
    whole = stitched.where((F.col("length") >= MIN_REPEATS * F.col("period")) & (F.col("length") >= MIN_WORDS))
    runs = whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*[F.col(c).cast("long").alias(c) for c in ("start", "period", "length")]))).alias("runs"))

    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    # only texts with fragments are shuffled
    with_runs = found.where(F.size("fragments") > 0).join(runs, "row", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    without = found.where(F.size("fragments") == 0).select("doc_id", "text", none.alias("runs"))
    return with_runs.union(without).mapInArrow(_collapse, "doc_id long, n_words long, runs array<struct<start:bigint,period:bigint,length:bigint>>, kept_text string")
