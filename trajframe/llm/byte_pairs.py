"""Byte-level BPE: texts to token ids and back.

A text is first divided into pieces (words with the blank before them, numbers, signs,
white space).  Tokens never reach across pieces, and a piece always gives the same tokens,
so the distinct pieces of a slice of texts are encoded once and its texts are put together
from them.

Encoding a piece is a fold over ranked merges: it starts as single bytes, and in each step the
neighbours that form the token of the lowest rank are joined.  All pieces of a slice take
their steps together.  The ranks are a table that every task gets; its size is that of the
vocabulary.  Decoding joins the bytes of the tokens, which stand in the plan as a literal.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trajframe.llm.wordhash import Words, byte_hashes

SLICE_CHARACTERS = 2 << 20
"""Texts are encoded in slices of about this size; a longer text is its own slice."""
BYTES = "byte_pair_bytes"
"""Session variable with the bytes of each token: Spark reads an array of this size from there without a copy for each row."""
LETTER, NUMBER, SPACE, SIGN = range(4)
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
"""Letters that form a piece of their own with an apostrophe in front; no two begin with the same letter."""


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ranks: a line for each, its bytes in base 64 and its number."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


# ---------------------------------------------------------------- pieces

@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or sign for every code point, as the tokenizer's library sees them."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([value]): value for value in range(256)}
    classes = np.full(0x110000, SIGN, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        finder = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        classes[_code_points(finder.decode_bytes(finder.encode_ordinary(every)).decode())] = kind
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character of consecutive texts; ``text_starts`` marks their first ones.

    A piece is a run of letters, of numbers or of signs, with one blank before it if there is
    one; an apostrophe that follows neither blank nor sign forms a piece with the ending after
    it.  White space that is left is a piece, but its last character is one of its own when
    text follows.
    """
    kinds = character_classes()[points]
    before, space = np.roll(kinds, 1), kinds == SPACE
    starts = text_starts | (kinds != before)
    last_space = space & np.append(~space[1:] & ~text_starts[1:], False)
    starts |= last_space
    blank_before = np.roll(points == 0x20, 1) & ~text_starts
    starts &= ~(blank_before & ~space)
    # apostrophes with an ending
    opens = np.flatnonzero(starts & (points == 0x27) & np.append(kinds[1:] == LETTER, False))
    ends = np.append(text_starts, True)
    padded = np.append(points, [0, 0])
    for ending in ENDINGS:
        at = opens[padded[opens + 1] == ord(ending[0])]
        at = at[~ends[at + 1]]
        if len(ending) == 2:
            at = at[padded[at + 2] == ord(ending[1])]
            at = at[~ends[at + 2]]
        starts[at + 1] = False
        after = at + 1 + len(ending)
        starts[after[(after < len(points))]] |= kinds[after[after < len(points)]] == LETTER
    return starts


def _distinct_pieces(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct pieces, the place of every piece among them, and how many pieces stand before the end of each text."""
    whole = "".join(texts)
    points, data = _code_points(whole), np.frombuffer(whole.encode(), dtype=np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    text_starts = np.zeros(len(points) + 1, dtype=bool)
    text_starts[bounds] = True
    at = np.flatnonzero(piece_starts(points, text_starts[:-1]))
    octets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    begin, end = octets[at], octets[np.append(at[1:], len(points))] if len(at) else octets[at]
    none = np.zeros(0, dtype=np.int64)
    _, first, place = np.unique(byte_hashes(Words(0, data, data, none, none, none, none), begin, end), return_index=True, return_inverse=True)
    return [data[a:b].tobytes() for a, b in zip(begin[first], end[first])], place, np.searchsorted(at, bounds[1:])


# ---------------------------------------------------------------- merges

NO_TOKEN = np.iinfo(np.int64).max


@dataclass
class Merges:
    """Tokens by their bytes, by a single byte, and by the two tokens that they consist of (sorted keys)."""

    whole: dict[bytes, int]
    single: np.ndarray
    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        pairs = sorted((ranks[token[:at]] << 32 | ranks[token[at:]], rank) for token, rank in ranks.items() for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks)
        keys, merged = np.array([*pairs, (NO_TOKEN, NO_TOKEN)], dtype=np.int64).T.copy()
        return cls(ranks, np.array([ranks[bytes([value])] for value in range(256)]), keys, merged)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours form, which is also its rank."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], NO_TOKEN)


def _next_merges(merges: Merges, tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of the tokens that merge with the one after them in this step.

    In each piece these are the pairs of the lowest rank, from the left and without overlaps.
    Only the first of them merges if that could bring up a lower rank before the next one's turn.
    """
    ranks = np.append(np.where(owner[1:] == owner[:-1], merges.pair(tokens[:-1], tokens[1:]), NO_TOKEN), NO_TOKEN)
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(owner))))
    hits = np.flatnonzero((ranks == lowest) & (ranks != NO_TOKEN))
    if not len(hits):
        return hits
    opens = np.append(True, np.diff(hits) > 1)
    hits = hits[(hits - hits[np.maximum.accumulate(np.where(opens, np.arange(len(hits)), 0))]) % 2 == 0]
    first = np.append(True, owner[hits[1:]] != owner[hits[:-1]])
    several = np.flatnonzero(~first | np.append(~first[1:], False))
    at, rank = hits[several], ranks[hits[several]]
    # neighbours of other pieces make this stricter than needed, not wrong
    before, after = tokens[np.maximum(at - 1, 0)], tokens[np.minimum(at + 2, len(tokens) - 1)]
    sooner = (merges.pair(before, rank) < rank) | (merges.pair(rank, after) < rank) | (merges.pair(rank, rank) < rank)
    return hits[first | ~np.isin(owner[hits], owner[at[sooner]])]


def encode_pieces(merges: Merges, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces one after another, and the number of tokens of each."""
    whole = np.array([merges.whole.get(piece, -1) for piece in pieces], dtype=np.int64)
    # a piece that is a token stays whole, even where merges don't lead there
    apart = np.flatnonzero(whole < 0)
    tokens = merges.single[np.frombuffer(b"".join(pieces[at] for at in apart), dtype=np.uint8)]
    owner = np.repeat(apart, [len(pieces[at]) for at in apart])
    done = [(whole[whole >= 0], np.flatnonzero(whole >= 0))]
    while len(tokens):
        at = _next_merges(merges, tokens, owner)
        going = np.zeros(len(pieces), dtype=bool)
        going[owner[at]] = True
        tokens[at] = merges.pair(tokens[at], tokens[np.minimum(at + 1, len(tokens) - 1)])
        left = np.ones(len(tokens), dtype=bool)
        left[at + 1] = False
        active = going[owner]
        done.append((tokens[~active], owner[~active]))
        tokens, owner = tokens[left & active], owner[left & active]
    tokens, owner = (np.concatenate(parts) for parts in zip(*done))
    return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))


# ---------------------------------------------------------------- texts

def _encode_texts(merges: Merges, texts: list[str]) -> pa.ListArray:
    pieces, places, ends = _distinct_pieces(texts)
    tokens, sizes = encode_pieces(merges, pieces)
    begins, taken = (np.cumsum(sizes) - sizes)[places], sizes[places]
    bounds = np.cumsum(np.append(0, taken))
    flat = tokens[np.repeat(begins - bounds[:-1], taken) + np.arange(bounds[-1])]
    return pa.ListArray.from_arrays(np.append(0, bounds[ends]).astype(np.int32), flat.astype(np.int32))


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document: doc_id, tokens.

    A null or empty text has no tokens.  Repeated rows and rows without an id are encoded
    each; other columns are ignored.  Special tokens aren't known: their strings are text.
    Only the driver reads ``ranks_file``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges.of(read_ranks(ranks_file)))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, size = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= SLICE_CHARACTERS or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, row - first), _encode_texts(shared.value, texts)], names=["doc_id", "tokens"])
                    texts, first, size = [], row, 0

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(follow, "doc_id long, tokens array<int>")


def declare_bytes(spark: SparkSession, ranks_file: str) -> None:
    """Set the literal that :func:`decode` reads."""
    ranks = read_ranks(ranks_file)
    table = spark.createDataFrame([(rank, bytearray(token)) for token, rank in ranks.items()], "rank int, token binary")
    numbers = spark.range(max(ranks.values()) + 1).join(table, F.col("id") == F.col("rank"), "left")
    tokens = numbers.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "token"))), lambda e: e["token"]))
    spark.sql(f"DECLARE OR REPLACE VARIABLE {BYTES} ARRAY<BINARY>")
    spark.sql(f"SET VARIABLE {BYTES} = (SELECT * FROM {{tokens}})", tokens=tokens)


def decode(tokens: Column) -> Column:
    """The bytes of token ids, joined in order, by the vocabulary last given to :func:`declare_bytes`."""
    return F.array_join(F.transform(tokens, lambda token: F.get(F.expr(BYTES), token).cast("string")), "").cast("binary")


@F.pandas_udf(StringType())
def token_digest(tokens: pd.Series) -> pd.Series:
    """SHA-256 of token ids as little-endian 32-bit integers, in lower-case hexadecimal digits."""
    return pd.Series([hashlib.sha256(np.asarray(ids, dtype="<u4").tobytes()).hexdigest() for ids in tokens])
