"""Quality rules: documents whose letters and words are unlike those of their language.

Base rules look at length and repetition.  A document that passes them is compared
with its language's reference: the Jensen-Shannon distance between its histogram of
character classes and the reference's, and likewise for very common words.  References
are the medians over all documents of a language, so unusual ones hardly move them.
Only documents far off in both are rejected, so a language that uses none of the listed
words is in effect judged by the base rules.  Short texts have rough histograms, so they
may be farther off, and texts below a minimum length aren't compared at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajframe.llm.text import WHITE_SPACE, computed_once, words
from trajframe.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

CLASS_LIMIT = 0.17
CLASS_ALLOWANCE = 3.0
"""The distance of character classes may be this much larger for a text of one word, half as much for two, and so on."""
COMMON_LIMIT = 0.12

COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "de": ("der", "die", "und", "den", "von", "das", "mit", "ist"),
    "es": ("que", "el", "los", "se", "las", "por", "con", "una"),
}
"""Some of the most frequent words of each language."""

NO_LANGUAGE = ("", "und", "mul", "mis", "zxx")
"""Values that name no single language: blank, undetermined, multiple, uncoded, not linguistic."""

CLASSES = {"upper": "[^A-Z]+", "digit": "[^0-9]+", "mark": "[^.,;:!?]+", "symbol": "[^#*$%&|<>]+"}
"""Character classes and the pattern of everything outside."""


def _repeated_words(w: str, n: str) -> Column:
    """Words inside any run of three words that the text holds more than once.

    Each run is its hash and its position.  After sorting, equal runs stand side by side.
    """
    run = lambda word, at: F.struct(F.xxhash64(word, F.get(w, at + 1), F.get(w, at + 2)).alias("hash"), at.alias("at"))
    runs = F.sort_array(F.transform(F.slice(w, F.lit(1), F.col(n) - 2), run))
    pair = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))

    def covered(s: Column) -> Column:
        starts = F.flatten(F.array_compact(F.zip_with(F.slice(s, F.lit(1), F.col(n) - 3), F.slice(s, F.lit(2), F.col(n) - 3), pair)))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))))

    return F.when(F.col(n) > 3, F.get(F.transform(F.array(runs), covered), F.lit(0))).otherwise(0)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts that the rules need, one row per document: doc_id, lang, the base figures, and two histograms."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), text.alias("text"))
    docs = computed_once(docs, "w", words(F.col("text"))).withColumn("n", F.size("w"))
    listed = [word for group in COMMON_WORDS.values() for word in group]
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    common = F.concat(F.lit(" "), F.array_join(F.filter("w", lambda word: word.isin(listed)), "  "), F.lit(" "))
    counts = docs.select(
        "doc_id", "lang", F.col("n").cast("long").alias("n_words"), F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), _repeated_words("w", "n").cast("long").alias("n_repeat_words"),
        F.char_length("text").alias("n_chars"), (F.octet_length("text") - F.char_length("text")).alias("beyond"), common.alias("common"),
        *[F.char_length(F.regexp_replace("text", others, "")).alias(name) for name, others in CLASSES.items()])
    found = [((F.char_length("common") - F.char_length(F.replace("common", F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)) for word in listed]
    blank = F.col("n_chars") - F.col("word_chars")
    classes = [blank, F.col("beyond"), *[F.col(name) for name in CLASSES]]
    return counts.select(
        "doc_id", "lang", "n_words", "word_chars", F.col("symbol").cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        _shares(classes, F.col("n_chars") + F.col("beyond")).alias("classes"), _shares(found, F.col("n_words")).alias("common"))


def _shares(counts: list[Column], total: Column) -> Column:
    """Shares of the total, with what is left as the last one."""
    parts = [F.coalesce(F.try_divide(c.cast("double"), total), F.lit(0.0)) for c in counts]
    return F.array(*parts, F.greatest(F.lit(0.0), 1.0 - reduce(Column.__add__, parts)))


def _distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def references(measured: DataFrame) -> DataFrame:
    """Median histograms of each language; none for documents without one."""
    sizes = {"classes": len(CLASSES) + 3, "common": sum(map(len, COMMON_WORDS.values())) + 1}
    medians = [F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000).alias(f"{name}_{i}") for name, size in sizes.items() for i in range(size)]
    found = measured.where(F.col("n_words") >= MIN_WORDS).groupBy(_known_language().alias("known")).agg(*medians).where("known IS NOT NULL")
    whole = lambda name: F.array(*[F.col(f"{name}_{i}") / reduce(Column.__add__, [F.col(f"{name}_{k}") for k in range(sizes[name])]) for i in range(sizes[name])])
    return found.select("known", whole("classes").alias("ref_classes"), whole("common").alias("ref_common"))


def _known_language() -> Column:
    return F.when(~F.lower(F.btrim("lang")).isin(*NO_LANGUAGE), F.col("lang"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Verdict on every document: doc_id, the base figures, both distances, base_failed, kept.

    Null texts count as empty and fail.  Every value of the language column has a reference
    of its own.  Documents without a language are judged by the base rules alone, with
    distances of 0.  Equal rows get equal verdicts; other columns are ignored; an empty table
    gives an empty result.
    """
    measured = materialize(measure(docs, id_col, text_col, lang_col), "measured")
    # one small row for each language
    compared = measured.withColumn("known", _known_language()).join(F.broadcast(references(measured)), "known", "left")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    odd = (F.col("class_distance") > CLASS_LIMIT + CLASS_ALLOWANCE / F.greatest("n_words", F.lit(1))) & (F.col("common_distance") > COMMON_LIMIT)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        F.coalesce(_distance("classes", "ref_classes"), F.lit(0.0)).alias("class_distance"), F.coalesce(_distance("common", "ref_common"), F.lit(0.0)).alias("common_distance"),
    ).withColumn("kept", ~F.col("base_failed") & ~odd)
