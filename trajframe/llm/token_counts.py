"""Token counts that follow edits without encoding the whole text again.

A text is cut into pieces of a few hundred characters, always in front of a blank or line
end that follows another character.  The tokenizer's own split never joins text across
such a place, so tokens add up over pieces.  The counts form a segment tree: ``tree``
holds the pieces' counts, then sums of pairs, and so on up to the whole text.

An edit is encoded together with the pieces it touches, the one that ends where it starts
included, since what stands there may no longer be a cut.  The sums above follow.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARACTERS = 512
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary divides text before it merges bytes."""

_CUT = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=4)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a line for each token, its bytes in base 64 and its number."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut(text: str) -> list[int]:
    """Lengths of the pieces; an empty text is one empty piece."""
    lengths, at = [], 0
    while found := _CUT.search(text, at + PIECE_CHARACTERS):
        lengths.append(found.start() - at)
        at = found.start()
    return [*lengths, len(text) - at]


def grow(counts: list[int]) -> list[int]:
    """Piece counts followed by the sums of pairs, of fours and so on; the last one is the total."""
    tree, level = list(counts), counts
    while len(level) > 1:
        level = [sum(level[k : k + 2]) for k in range(0, len(level), 2)]
        tree += level
    return tree


def _raise(tree: list[int], width: int, piece: int, change: int) -> None:
    """Add a change to a piece and to every sum above it."""
    start = 0
    while True:
        tree[start + piece] += change
        if width == 1:
            return
        start, width, piece = start + width, (width + 1) // 2, piece // 2


def edit(text: str, lengths: list[int], tree: list[int], edits: list[tuple[int, int, str]], tokens) -> tuple[str, list[int], list[int], int]:
    """New text, lengths and tree, and how many characters were encoded.

    ``edits`` replace the characters from a start up to an end by a text; they refer to the
    old text, must not overlap, and keep their order where they start at one place.  Places beyond the text mean its end.  ``tokens`` counts
    the tokens of a string.
    """
    lengths, tree, starts, at = list(lengths), list(tree), [], 0
    for length in lengths:
        starts.append(at)
        at += length
    groups: list[tuple[int, int, list]] = []
    for low, high, new in sorted(((min(max(a, 0), at), min(max(a, b, 0), at), new) for a, b, new in edits), key=lambda e: e[:2]):
        first = next(k for k in range(len(lengths)) if low <= starts[k] + lengths[k])
        last = next(k for k in reversed(range(len(lengths))) if high >= starts[k])
        if groups and first <= groups[-1][1]:
            groups[-1] = (groups[-1][0], max(last, groups[-1][1]), [*groups[-1][2], (low, high, new)])
        else:
            groups.append((first, last, [(low, high, new)]))
    parts, done, encoded = [], 0, 0
    for first, last, held in groups:
        begin, end, piece = starts[first], starts[last] + lengths[last], []
        parts.append(text[done:begin])
        for low, high, new in held:
            piece += [text[begin:low], new]
            begin = high
        parts.append(changed := "".join([*piece, text[begin:end]]))
        done, encoded = end, encoded + len(changed)
        for k in range(first, last + 1):
            _raise(tree, len(lengths), k, (tokens(changed) if k == first else 0) - tree[k])
            lengths[k] = len(changed) if k == first else 0
    return "".join([*parts, text[done:]]), lengths, tree, encoded


TREE = "doc_id long, piece_chars array<int>, tree array<int>"


def count_tokens(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Segment tree of every document: doc_id, piece_chars, tree (its last element is the token count).

    Null and empty texts have no tokens.  Repeated rows are counted each; other columns are
    ignored.  ``keep_text`` adds the text, for edits.  ``ranks_file`` must lie at the same
    path on every machine.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_file).encode_ordinary
        for batch in batches:
            lengths, trees = [], []
            for text in batch.column(1):
                text, at, counts = text.as_py() or "", 0, []
                lengths.append(cut(text))
                for length in lengths[-1]:
                    counts.append(len(encode(text[at : at + length])))
                    at += length
                trees.append(grow(counts))
            text = {"text": batch.column(1)} if keep_text else {}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "piece_chars": pa.array(lengths, pa.list_(pa.int32())), "tree": pa.array(trees, pa.list_(pa.int32())), **text})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(build, TREE + ", text string" * keep_text)


def apply_edits(counted: DataFrame, ranks_file: str) -> DataFrame:
    """Texts and trees after edits: doc_id, text, piece_chars, tree, encoded_chars, old_tree.

    ``counted`` has doc_id, text, piece_chars, tree as of :func:`count_tokens` and ``edits``,
    an array of (start, end, replacement); null or empty edits change nothing.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_file).encode_ordinary
        for batch in batches:
            rows = [edit(text.as_py() or "", lengths.as_py(), tree.as_py(), [(e["start"], e["end"], e["replacement"] or "") for e in edits.as_py() or []], lambda s: len(encode(s)))
                    for text, lengths, tree, edits in zip(*batch.columns[1:])]
            texts, lengths, trees, encoded = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(lengths, pa.list_(pa.int32())), pa.array(trees, pa.list_(pa.int32())), pa.array(encoded, pa.int64()), batch.column(3)],
                names=["doc_id", "text", "piece_chars", "tree", "encoded_chars", "old_tree"])

    return counted.select("doc_id", "text", "piece_chars", "tree", "edits").mapInArrow(follow, "doc_id long, text string, piece_chars array<int>, tree array<int>, encoded_chars long, old_tree array<int>")
