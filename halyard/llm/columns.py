"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: the space and the ASCII controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def text_of(column: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a text, in order."""
    return F.array_remove(F.split(text, BLANKS), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def nested(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as one struct column ``row``.

    Operators add their own columns beside ``row`` and unpack it at the end, so that
    columns of the input never clash with theirs.
    """
    return docs.select(F.struct("*").alias("row"))
