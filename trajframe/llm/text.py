"""Column expressions for words and letters of texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
NO_LETTER_RUN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""Characters between words of ASCII letters, digits and anything beyond ASCII."""


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, everything else as it is.  ``lower`` does that for pure ASCII, and much faster."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column, between: str = WHITE_SPACE_RUN) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read as often as they like without computing it anew.

    An explode of one element is a step that the optimizer doesn't merge into the next one.
    """
    return df.withColumn(name, F.explode(F.array(value)))
