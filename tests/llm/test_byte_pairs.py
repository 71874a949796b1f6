"""Byte-level BPE against the tokenizer's own library."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from trajframe.llm import byte_pairs
from trajframe.llm.token_counts import SPLIT_PATTERN

regex = pytest.importorskip("regex")


@pytest.fixture(scope="module")
def ranks_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_multi_50k.tiktoken"


def test_pieces_equal_the_split_pattern():
    # made-up texts of the characters that matter to the pattern
    draw, pattern = random.Random(1), regex.compile(SPLIT_PATTERN)
    for _ in range(1500):
        texts = ["".join(draw.choice("'''  stremvld  \n\t!.aé中1२   reve") for _ in range(draw.randrange(14))) for _ in range(5)]
        whole = "".join(texts)
        first = np.zeros(len(whole) + 1, dtype=bool)
        first[np.cumsum([0, *map(len, texts)])] = True
        at = np.flatnonzero(byte_pairs.piece_starts(np.array([ord(c) for c in whole], dtype=np.uint32), first[:-1]))
        assert [whole[a:b] for a, b in zip(at, [*at[1:], len(whole)])] == [piece for text in texts for piece in pattern.findall(text)]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, ranks_file):
    # made-up odd texts: missing, long words of few letters, no blanks, strings of special tokens, repeated ids
    draw = random.Random(2)
    rows = [(1, None), (2, ""), (3, "Hello world's don't  you'll\n\n x"), (None, "a" * 900), (5, "thethe" * 150 + "=== " + "xyxyzz" * 60), (6, "中文字符测试漢字かな混じり文" * 8),
            (7, "".join(draw.choice("acgt") for _ in range(800))), (3, "Hello"), (3, "Hello"), (8, "<|endoftext|> \U0001f600 ok")]
    rows += [(100 + k, "".join(draw.choice("abcdeinrst é") for _ in range(200))) for k in range(60)]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, tokens string")
    byte_pairs.declare_bytes(spark, ranks_file)
    found = byte_pairs.encode(docs, ranks_file).select("doc_id", "tokens", byte_pairs.decode(F.col("tokens")).alias("bytes")).collect()
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks_file), special_tokens={})
    assert Counter((r.doc_id, tuple(r.tokens), bytes(r.bytes)) for r in found) == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)


def test_no_documents(spark, ranks_file):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), ranks_file).count() == 0
