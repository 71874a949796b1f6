"""Severity of toxic language by ordinal regression on sparse text features.

Grades run from 0 (none) upwards.  One weight vector serves all grades: the chance of a
grade above k is the logistic function of (score - threshold k), with rising thresholds.
Features are the words of a text and the first letters of its words, hashed into a fixed
number of places, so inflected forms of a word support each other.  Only features that
are clearly more or less frequent in graded texts than chance allows get a weight.

The model is fitted on a bounded sample of graded documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.wordhash import LOWER_BYTES, PLAIN_BYTES, Words, byte_hashes, split_words

PLACES = 1 << 18
STEM_BYTES = 4
SAMPLE_DOCUMENTS = 8000
"""At most this many graded documents are used to fit the model."""
PASSES = 200
PENALTY = 1e-4
MIN_DEVIATION = 5.0
"""How many standard deviations a feature's share of graded texts must lie off the mean to count."""

_LETTERS = (PLAIN_BYTES >= 0x80) | ((LOWER_BYTES >= 0x61) & (LOWER_BYTES <= 0x7A))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place) pairs of a slice of texts."""
    long = words.ends - words.starts > STEM_BYTES
    stems = byte_hashes(words, words.starts[long], words.starts[long] + STEM_BYTES)
    text = words.text_of()
    places = np.concatenate([words.hashes, ~stems]) % np.uint64(PLACES)
    pairs = np.unique(np.concatenate([text, text[long]]).astype(np.uint64) * np.uint64(PLACES) + places)
    return (pairs // np.uint64(PLACES)).astype(np.int64), (pairs % np.uint64(PLACES)).astype(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1), LOWER_BYTES, _LETTERS):
            text, place = _features(words)
            rows = len(words.first) - 1
            bounds = np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.row, rows), pa.ListArray.from_arrays(bounds, place.astype(np.int32))], names=["grade", "places"])


@dataclass
class SeverityModel:
    """Weights of the feature places and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, a row for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def fit_ordinal(text: np.ndarray, place: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Cumulative-link model by gradient steps of adaptive size; ``grades`` count from 0."""
    levels = int(grades.max(initial=0))
    if levels == 0:
        return SeverityModel(np.zeros(PLACES, dtype=np.float32), np.full(1, 20.0))
    higher = grades[:, None] > np.arange(levels)
    share = np.clip(higher.mean(axis=0), 1e-6, 1 - 1e-6)
    model = SeverityModel(np.zeros(PLACES), np.log((1 - share) / share))
    held, graded = np.bincount(place, minlength=PLACES), np.bincount(place, higher[text, 0], minlength=PLACES)
    telling = np.abs(graded - held * share[0]) > MIN_DEVIATION * np.sqrt(np.maximum(held, 1) * share[0] * (1 - share[0]))
    text, place = text[telling[place]], place[telling[place]]
    seen_w, seen_t = np.full(PLACES, 1e-8), np.full(levels, 1e-8)
    for _ in range(PASSES):
        scores = np.bincount(text, model.weights[place], minlength=len(grades))
        chance = np.hstack([np.ones((len(grades), 1)), model.above(scores), np.zeros((len(grades), 1))])
        # the chance of the observed grade is the difference of its two neighbours
        up, down = np.take_along_axis(chance, grades[:, None], 1)[:, 0], np.take_along_axis(chance, grades[:, None] + 1, 1)[:, 0]
        own = np.maximum(up - down, 1e-9)
        rise, fall = up * (1 - up) / own, down * (1 - down) / own
        slope_w = -np.bincount(place, (rise - fall)[text], minlength=PLACES) / len(grades) + PENALTY * model.weights
        slope_t = np.array([(rise[grades == k + 1].sum() - fall[grades == k].sum()) / len(grades) for k in range(levels)])
        seen_w += slope_w**2
        seen_t += slope_t**2
        model.weights = model.weights - 0.3 * slope_w / np.sqrt(seen_w)
        model.thresholds = np.maximum.accumulate(model.thresholds - 0.1 * slope_t / np.sqrt(seen_t) + 1e-6 * np.arange(levels))
    return SeverityModel(model.weights.astype(np.float32), model.thresholds)


def fit_severity(docs: DataFrame, grades: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> SeverityModel:
    """Fit the model on documents with a grade (doc_id, grade), at most ``max_documents`` chosen by a hash of their id.

    Copies of a text count once.  Where grades only tell toxic (1) from other texts (0), the
    toxic half with the stronger evidence in a first fit becomes grade 2.
    """
    graded = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("grade").cast("int").alias("grade"))
    # the sample has a fixed size, so it can go to every executor
    sample = F.broadcast(graded.orderBy(F.xxhash64("_id"), "_id").limit(max_documents))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(sample, "_id").groupBy("text").agg(F.max("grade").alias("grade"))
    rows = texts.select("grade", "text").mapInArrow(_hashed, "grade int, places array<int>").toArrow()
    places = rows.column("places").combine_chunks()
    sizes = places.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    text, place = np.repeat(np.arange(len(sizes)), sizes), places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    found = rows.column("grade").to_numpy().astype(np.int64)
    model = fit_ordinal(text, place, found)
    if found.max(initial=0) == 1:
        scores = np.bincount(text, model.weights[place], minlength=len(found))
        severe = (found == 1) & (scores > np.median(scores[found == 1]))
        model = fit_ordinal(text, place, found + severe)
    return model


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every document: doc_id, expected_severity, toxic_chance (of any grade above 0), toxic.

    Null and empty texts have no features and get the severity of a text that says nothing.
    Equal rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for words in split_words(batch.column(1), LOWER_BYTES, _LETTERS):
                text, place = _features(words)
                rows = len(words.first) - 1
                above = model.above(np.bincount(text, model.weights[place], minlength=rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, rows), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] > 0.5)], names=["doc_id", "expected_severity", "toxic_chance", "toxic"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(score, "doc_id long, expected_severity double, toxic_chance double, toxic boolean")
