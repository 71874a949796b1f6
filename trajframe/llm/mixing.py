"""Mixing of sources to target weights by repeating documents a random number of times.

A source's target rate says how often its text should appear on average.  Every document
draws its number of copies from a Poisson distribution with that mean: a hash of its id is
its place in the distribution, so the draw is the same in every run and needs no
coordination.  The copies are then shuffled over the whole output.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.session import materialize


def tempered_weights(docs: DataFrame, power: float, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Target weight of each source: its characters to a power below 1, which lifts small sources."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.char_length(text_col)), F.lit(0)).alias("chars"))
    return sizes.select("source", F.pow("chars", F.lit(power)).alias("weight"))


def _steps(rate: float) -> list[float]:
    """Cumulative Poisson probabilities, up to where nothing measurable is left."""
    k = np.arange(int(rate + 12 * math.sqrt(rate) + 25))
    if rate <= 0:
        return [1.0]
    logs = k * math.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.cumsum(np.exp(logs)).tolist()


def source_rates(docs: DataFrame, weights: DataFrame, epochs: float, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Mean number of copies of each source's documents (source, rate), for ``epochs`` times the text in all."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.char_length(text_col)), F.lit(0)).alias("chars"))
    wanted = weights.select(F.col("source").alias("wanted"), "weight")
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").select("source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = both.where("chars > 0").agg(F.sum("chars"), F.sum("weight")).first()
    factor = epochs * total[0] / total[1] if total[1] else 0.0
    return both.select("source", F.coalesce(F.try_divide(F.col("weight") * factor, F.col("chars")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents, each repeated as drawn, in random order; columns as they are.

    ``weights`` has one row (source, weight) for each source; only ratios matter.  A source
    without a weight, or with a weight of 0, gives nothing.  A null source is a source of
    its own.  Sources without any text get no copies.  Rows with the same id are repeated
    equally often; an empty table gives an empty result.
    """
    steps = F.pandas_udf(lambda rates: pd.Series([_steps(rate) for rate in rates]), "array<double>")
    # written first: Spark then knows the size, and sends the table to all executors only if it is small
    rates = materialize(source_rates(docs, weights, epochs, source_col, text_col).select(F.col("source").alias("_rate_source"), steps("rate").alias("_steps")), "rates")
    drawn = F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), docs[id_col]), F.lit(11)) / F.lit(2.0**53)
    # the documents' own columns travel as one, so that none can clash with those added here
    rows = docs.select(F.struct("*").alias("document"), docs[source_col].alias("source"), docs[id_col].alias("id"), drawn.alias("drawn"))
    counted = rows.join(rates, rows["source"].eqNullSafe(rates["_rate_source"]))
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("drawn")))
    repeated = counted.where(copies > 0).select("document", "id", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    placed = repeated.select("document", F.xxhash64(F.lit(seed + 1), "id", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("document.*")
