"""Near-duplicate documents: bands of minimum hashes find families, full shingle sets decide.

Words are divided by ASCII white space, A-Z count as a-z.  A document's set holds its
distinct runs of five words (all its words as one run if it has fewer); two documents
are linked when 100 * intersection >= 75 * union, and a component is a chain of links.

1. Documents with equal sets form one class, so copies cost nothing later.
2. A class has 32 bands of four minimum hashes.  Classes with an equal band are grouped,
   and each is tied to the lowest of its group.  Two sets at the threshold share none of
   the 32 with a probability of 5 in a million.  All bands have the same size: longer
   ones would thin out crowded groups, but lose links at the threshold.
3. Classes tied by any chain form a family.  A family's full sets are compared in
   blocks of a bounded size, as matrix products, and only a spanning forest of the
   links found leaves a block.  A large family spreads over many pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.components import connected_components
from trajframe.llm.wordhash import LOWER_BYTES, Words, mix, split_words
from trajframe.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 32
BAND_SIZE = 4
BLOCK_CLASSES = 512
"""Classes of a family that are compared with each other in one go."""

_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 2**32, (BANDS * BAND_SIZE, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_FLIPS = _RANDOM.integers(0, 2**32, (BANDS * BAND_SIZE, 1), dtype=np.uint64).astype(np.uint32)
_CHUNK = 4096


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty without words."""
    shingles, whole = words.window_hashes(SHINGLE_WORDS), words.text_hashes()
    for text, (first, last) in enumerate(zip(words.first[:-1], words.first[1:])):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(shingles[first : last - SHINGLE_WORDS + 1])
        else:
            yield whole[text : text + (last > first)]


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of its four minimum hashes and its number."""
    lowest = np.full(BANDS * BAND_SIZE, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _CHUNK):
        np.minimum(lowest, ((short[at : at + _CHUNK] ^ _FLIPS) * _FACTORS).min(axis=1), out=lowest)
    values = lowest.reshape(BANDS, BAND_SIZE).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SIZE):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
        for words in split_words(batch.column(1), LOWER_BYTES):
            for at, found in enumerate(shingle_sets(words), words.row):
                if len(found):
                    place = np.arange(1, len(found) + 1, dtype=np.uint64)
                    rows.append((len(found), mix(found + place).sum(dtype=np.uint64), mix(found ^ mix(place)).sum(dtype=np.uint64), _band_keys(found)))
                else:
                    rows.append((0, ids[at], np.uint64(0), np.zeros(0, dtype=np.uint64)))
        count, first, second, keys = zip(*rows) if rows else ((), (), (), ())
        bounds = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        flat = np.concatenate([*keys, np.zeros(0, dtype=np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)), pa.ListArray.from_arrays(bounds, flat)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "band_keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (last column) by its shingle set, eight bytes each."""
    for batch in batches:
        sets = [found.tobytes() for words in split_words(batch.column(batch.num_columns - 1), LOWER_BYTES) for found in shingle_sets(words)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], names=[*batch.schema.names[:-1], "shingles"])


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    sizes = [len(s) for s in (*left, *right)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values := np.concatenate([*left, *right]), kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    often = np.bincount(column)[column] > 1
    column, owner = column[often], owner[often]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _CHUNK):
        a, b = np.searchsorted(column, [low, low + _CHUNK])
        held = np.zeros((len(sizes), _CHUNK), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        shared += held[: len(left)] @ held[len(left) :].T
    return shared


def _forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links (a, b) connect: each node with the first of its group."""
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def _links(group: pa.Table) -> pa.Table:
    """Compare one block of a family with another one or with itself."""
    block = group.column("block").to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
    first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    sizes = np.array([len(s) for s in sets])
    shared = _shared([sets[i] for i in first], [sets[i] for i in second])
    a, b = np.nonzero(100 * shared >= MIN_PERCENT * (sizes[first][:, None] + sizes[second][None, :] - shared))
    a, b = _forest(group.column("class_id").to_numpy(), first[a], second[b])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document: doc_id, n_shingles (size of its set), component_id, kept.

    ``component_id`` is the smallest id that a chain of links reaches and ``kept``
    marks the document that has it.  A null, empty or blank text has no set and is
    linked with nothing.  Rows with the same id count as copies of one document.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, band_keys array<long>"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = materialize(signed.where("doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.min_by("band_keys", "doc_id").alias("band_keys")), "classes")

    placed = classes.select("class_id", F.explode("band_keys").alias("key"))
    regions = placed.groupBy("key").agg(F.min("class_id").alias("lowest"), F.max("class_id").alias("highest")).where("lowest < highest")
    ties = placed.join(regions, "key").where("class_id <> lowest").select(F.col("class_id").alias("a"), F.col("lowest").alias("b"))
    members = connected_components(ties).select(F.col("node").alias("class_id"), F.col("component").alias("family"))

    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("n_blocks"))
    # a merge join at every size, so that cost grows evenly with the input
    texts = docs.join(members.join(blocks, "family").hint("merge"), docs["doc_id"] == members["class_id"]).select(
        "class_id", "family", "n_blocks", F.expr("CAST(pmod(xxhash64(class_id), n_blocks) AS INT)").alias("block"), "text")
    sets = texts.mapInArrow(_sets, "class_id long, family long, n_blocks int, block int, shingles binary")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class_id", "block", "shingles")
    links = pairs.groupBy("family", "low", "high").applyInArrow(_links, "a long, b long")

    found = connected_components(links).select(F.col("node").alias("class_id"), "component")
    decided = classes.drop("band_keys").join(found, "class_id", "left").select(*same, F.coalesce("component", "class_id").alias("component_id"))
    return signed.drop("band_keys").join(decided, same, "left").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
