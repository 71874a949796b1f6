"""Document operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trajframe.llm import common_lines, decontamination, near_duplicates, quality, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, kept string, start int"


def made_up_documents() -> list[tuple]:
    """Texts of invented words: copies, edited copies, shared passages and lines, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghiéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts, passage, base = [], prose(70), prose(200)
    for k in range(60):
        words = prose(rng.choice((3, 12, 60, 300)))
        if k % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = passage
        texts.append(" ".join(words) + ("\n  Shared NOTICE \t\nÉnd" if k % 3 == 0 else "\nshared notice" if k % 7 == 0 else ""))
    for edits in (0, 0, 2, 4, 6, 8, 10, 12, 14):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = "Z" + rng.choice(vocabulary)
        texts.append("  ".join(words))
    texts += [None, "", " \t\n ", "one", "One", "word " * 3000, "the end\n\nthe end\n", "# * $ % & | < >\n" * 30]
    rows = [(7 * k + 3, text, ("en", "xx", None)[k % 3], "clash", k) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(frame) -> dict:
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_repeated_passages(docs, rows):
    words = {doc: WORD.findall(text or "") for doc, text, *_ in rows}
    first: dict = {}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][k : k + 50]), doc)
    expected = {}
    for doc, own in words.items():
        covered = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < doc for j in range(50)}
        kept = [word for k, word in enumerate(own) if k not in covered]
        expected[doc] = (len(own), len(covered), " ".join(kept))
    assert sum(n for _, n, _ in expected.values()) > 500
    assert by_id(repeated_passages.remove_repeated_passages(docs)) == expected


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(UPPER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows) -> dict:
    sets = {doc: shingles(text) for doc, text, *_ in rows}
    component = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
                if linked and component[b] < component[a]:
                    component[a], changed = component[b], True
    return {doc: (len(sets[doc]), component[doc], component[doc] == doc) for doc in sets}


def test_near_duplicates(docs, rows):
    expected = expected_components(rows)
    assert max(Counter(c for _, c, _ in expected.values()).values()) > 4
    assert by_id(near_duplicates.near_duplicates(docs)) == expected


def test_near_duplicates_of_a_family_larger_than_a_block(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 2)
    assert by_id(near_duplicates.near_duplicates(docs)) == expected_components(rows)


def test_benchmark_overlap(spark, docs, rows):
    between = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: between.findall((text or "").translate(UPPER))
    long = next(text for _, text, *_ in rows if text and len(split(text)) > 200)
    items = [(1, " ".join(split(long)[20:45]).upper()), (2, " ".join(split(long)[40:52])), (3, "ONE"), (4, None), (5, "..."), (10, "the END"), (10, "the end")]
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    expected = {}
    for doc, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for window, held in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= held
        expected[doc] = (len(words), len(hit), sorted(found), bool(hit))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(decontamination.benchmark_overlap(docs, table)) == expected
    clean = {doc for doc, found in expected.items() if not found[3]}
    places = lambda **limit: sorted(tuple(row) for row in decontamination.find_windows(docs, table, **limit).withColumn("items", F.sort_array("items")).collect())
    assert places() == places(broadcast_characters=0)
    left = decontamination.drop_contaminated(docs, table)
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == clean


def test_common_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    held = Counter(k for _, text, *_ in rows for k in {key(line) for line in (text or "").split("\n")})
    expected = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        expected[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(n for _, n, _ in expected.values()) > 20
    assert by_id(common_lines.apply_bitmaps(docs, common_lines.common_line_bitmaps(docs))) == expected


def test_bitmaps_of_many_lines(spark):
    common = spark.range(12).select(F.col("id").alias("doc_id"), F.lit("x\n" * 70 + "y").alias("text"))
    own = spark.createDataFrame([(50, "\n".join("X" if k % 65 == 0 else str(k) for k in range(300)))], "doc_id long, text string")
    both = common.union(own)
    kept = by_id(common_lines.apply_bitmaps(both, common_lines.common_line_bitmaps(both)))
    assert kept[50] == (300, 5, "\n".join(str(k) for k in range(300) if k % 65))
    assert kept[0] == (71, 71, "")


def test_quality_figures(docs, rows):
    expected = {}
    for doc, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected[doc] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    verdicts = quality.judge(docs)
    assert by_id(verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
    assert verdicts.where("kept AND base_failed").count() == 0


def test_repeated_words_of_a_very_long_text(spark):
    # the hashes of "k860171 a b" and "k5107628 a b" have their first 43 bits in common
    text = "k860171 a b k5107628 a b" + " x" * 2**20
    table = spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")
    assert quality.measure(table).first().n_repeat_words == 2**20


def test_quality_verdict_tells_junk_from_prose(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "to", "in", "house", "river", "walking", "stone", "evening,", "quiet."]) + rng.choice(["", "", "s"]) for _ in range(150))
    # made-up junk: every word between symbols
    junk = lambda: " ".join("".join(rng.choice("abcdef") for _ in range(6)) + "%%|###" for _ in range(150))
    table = spark.createDataFrame([(k, junk() if k < 5 else prose(), "en") for k in range(60)], "doc_id long, text string, lang string")
    assert {row.doc_id for row in quality.judge(table).where("kept").collect()} == set(range(5, 60))


def test_quality_compares_each_language_with_itself(spark):
    rng = random.Random(3)
    text = lambda words: " ".join(rng.choice(words.split()) for _ in range(150))
    russian = lambda: text("и в не на что дом река камень вечер тихий дорога")
    portuguese = lambda: text("de que o a se uma casa rio pedra noite calma estrada")
    # made-up junk: every word between symbols
    junk = lambda: text("abcdef%%|### fedcba%%|### bcdafe%%|### cdefab%%|### defabc%%|### efabcd%%|### eabfcd%%|### aebfcd%%|###")
    texts = [(russian(), "ru") for _ in range(30)] + [(portuguese(), "pt") for _ in range(10)]
    texts += [(russian(), lang) for lang in (None, "und") for _ in range(10)] + [(portuguese(), lang) for lang in (None, "und") for _ in range(3)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate([*texts, (junk(), "pt")])], "doc_id long, text string, lang string")
    verdicts = quality.judge(table).where("NOT base_failed")
    assert {row.doc_id for row in verdicts.where("kept").collect()} == set(range(len(texts)))
    assert [row.doc_id for row in verdicts.where("NOT kept").collect()] == [len(texts)]


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.benchmark_overlap(none, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert common_lines.apply_bitmaps(none, common_lines.common_line_bitmaps(none)).count() == 0
    assert quality.judge(none).count() == 0
