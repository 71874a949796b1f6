"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

from trajframe.llm.periodic_runs import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)  # shorter periods come first
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def without_repeats(words, runs):
    repeats = {at for start, period, length in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in repeats)


def test_runs_equal_the_plain_search(spark):
    # made-up texts of repeated blocks, some of which repeat inside
    draw = random.Random(3)
    rows = [(1, None), (2, ""), (3, "a " * 700), (4, "a b " * 300 + "x " + "a b " * 300), (None, "b b b b b b"), (4, "c c c c c"), (5, ("a b " * 20 + "x ") * 9)]
    for number in range(250):
        words = []
        for _ in range(draw.randrange(1, 6)):
            block = [draw.choice("abc"[: draw.randrange(1, 4)]) for _ in range(draw.choice([1, 2, 3, 5, 7, 8, 9, 12, 17, 33, 40, 64]))]
            if draw.random() < 0.3 and len(block) > 3:
                block = block[: len(block) // 2] * 2
            words += block * draw.randrange(1, 9) + block[: draw.randrange(len(block) + 1)]
        rows.append((100 + number, "\n".join(words)))
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int").repartition(3)
    found = sorted(((r.doc_id, r.n_words, [(x.start, x.period, x.length) for x in r.runs], r.kept_text) for r in periodic_runs(docs).collect()), key=repr)
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        expected.append((doc_id, len(words), runs, without_repeats(words, runs)))
    assert found == sorted(expected, key=repr)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
