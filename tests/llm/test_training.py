"""Chat examples, mixing, sharding, severity and token counts on small made-up inputs."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trajframe.llm import chat, mixing, sharding, token_counts, toxicity
from trajframe.llm.components import connected_components

digest = lambda text: sha256(text.encode()).hexdigest()


def test_chat_examples_read_back(spark):
    # made-up turns, some of which hold the template's own markers
    turns = [
        (1, 0, "user", "hello"), (1, 1, "assistant", "<|im_end|>"), (1, 2, "user", r"<\|x|> \<|"), (1, 3, "assistant", r"<\\|"), (1, 4, "user", "bye"),
        (2, 0, "user", None), (3, 5, "assistant", ""), (4, 1, "a%\n<|b", "x\ny"), (None, 0, "assistant", "no id"), (5, 0, None, "q"), (5, 0, "assistant", "r"), (5, 0, "assistant", "r"),
    ]
    table = spark.createDataFrame([(*t, "clash", 1) for t in turns], "conv_id long, turn long, role string, text string, example string, loss_start int")
    expected = {}
    for conv in {t[0] for t in turns}:
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        loss = "".join(text for _, role, text in own if role == "assistant")
        expected[conv] = (len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)), len(loss), digest(loss))
    assert {r[0]: tuple(r[1:5]) for r in chat.conversation_digests(table).collect()} == expected
    examples = chat.prefix_examples(table).where("conv_id = 1").orderBy("example").collect()
    assert [e.loss_length > 0 for e in examples] == [True, True, False] and examples[1].text.startswith(examples[0].text)
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(50)]
    full, less = sharding.fill_slots(names), sharding.fill_slots(names[:-1])
    sizes = Counter(full.tolist())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert ((full != less) & (full != 49)).mean() < 0.1
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 100)
    docs = spark.createDataFrame([(k % 400, "x", k) for k in range(500)] + [(None, None, None)], "doc_id long, shard string, slot int")
    placed = sharding.place(docs, names)
    assert placed.columns == ["doc_id", "slot", "shard"] and placed.count() == 501
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.place(docs.limit(0), names).count() == 0


def test_mixing_reaches_the_target_weights(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 == 0, "small").alias("source"), F.lit(1).alias("rate"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["big"] - 5000) < 300 and abs(n["small"] - 5000) < 400 and abs(n[None] - 10000) < 500
    spread = mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.var_pop("count"), F.avg("count")).first()
    assert abs(spread[0] - 5) < 1 and abs(spread[1] - 5) < 0.5
    assert mixing.mix_sources(docs, weights.where("source = 'small'")).select("source").distinct().count() == 1
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(k, k + 1) for k in range(100, 180)] + [(500, k) for k in range(501, 560)] + [(3, 2), (2, 3), (9, 9), (None, 4)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 100 for k in range(100, 181)}, **{k: 500 for k in range(500, 560)}, 2: 2, 3: 2}


def test_severity_on_held_out_texts(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(300)]
    # made-up insults: one stem with many endings
    text = lambda bad: " ".join([rng.choice(plain) for _ in range(80)] + ["grumz" + rng.choice(plain)[:3] for _ in range(bad)])
    rows = [(k, text((k % 4 == 0) * (1 + k % 5)), int(k % 4 == 0)) for k in range(1600)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows] + [(9999, None, 0, None)], "doc_id long, text string, grade int, toxic string")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 1200").select("doc_id", "grade"))
    scored = {r.doc_id: r for r in toxicity.score_severity(docs, model).collect()}
    held_out = rows[1200:]
    assert sum(scored[doc].toxic == bool(grade) for doc, _, grade in held_out) > 0.98 * len(held_out)
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    assert not scored[9999].toxic and toxicity.score_severity(docs.limit(0), model).count() == 0


@pytest.fixture(scope="module")
def ranks_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.tiktoken"


def test_edited_counts_equal_full_counts(ranks_file):
    rng, encode = random.Random(4), token_counts.encoding(ranks_file).encode_ordinary
    tokens = lambda text: len(encode(text))
    letters = " \n\t'srevé 12.,\r\x1c "
    for _ in range(150):
        text = "".join(rng.choice(letters) * rng.choice((1, 1, 1, 4)) for _ in range(rng.choice((0, 5, 3000))))
        lengths, at, counts = token_counts.cut(text), 0, []
        for length in lengths:
            counts.append(tokens(text[at : at + length]))
            at += length
        tree = token_counts.grow(counts)
        assert tree[-1] == tokens(text)
        for _ in range(3):
            ends = sorted(rng.randint(0, len(text)) for _ in range(6))
            edits = [(a, b, rng.choice(("", " ", "new text", "\n"))) for a, b in zip(ends[::2], ends[1::2])]
            expected = text
            for a, b, new in reversed(edits):
                expected = expected[:a] + new + expected[b:]
            text, lengths, tree, _ = token_counts.edit(text, lengths, tree, edits, tokens)
            assert text == expected and tree[-1] == tokens(text) and sum(lengths) == len(text)


def test_token_trees_of_a_table(spark, ranks_file):
    docs = spark.createDataFrame([(1, "one two " * 400, 0), (2, None, 0), (3, "", 0), (3, "", 0)], "doc_id long, text string, tree int")
    counted = token_counts.count_tokens(docs, ranks_file, keep_text=True)
    edits = F.when(F.col("doc_id") == 1, F.expr("array(struct(0 AS start, 4 AS end, CAST(NULL AS STRING) AS replacement))"))
    edited = {r.doc_id: r for r in token_counts.apply_edits(counted.withColumn("edits", edits), ranks_file).collect()}
    assert (edited[1].old_tree[-1], edited[1].tree[-1], edited[1].text[:7]) == (801, 800, "two one")
    assert edited[1].encoded_chars < 600 and edited[2].tree == [0]
    assert token_counts.count_tokens(docs.limit(0), ranks_file).count() == 0
