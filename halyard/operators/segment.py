"""Sentence and token tables.

Splitting is a projection (``regexp_extract_all``) followed by ``posexplode``, so
it runs inside the task that holds the document: no shuffle, and the doc_id
partitioning of the input is kept for later per-sentence windows and aggregates.
Long text columns are dropped before tokens are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.functions.text import (
    clean_markup,
    has_markup,
    normalize_word,
    split_sentences,
    tokenize,
)


def sentence_rows(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sentence: ``key, sent_num (1-based), sentence`` plus ``keep`` columns.

    Null, empty or blank text gives no rows.
    """
    exploded = docs.select(
        key, *keep, F.posexplode(split_sentences(F.col(text))).alias("_pos", "sentence")
    )
    return exploded.select(
        key, (F.col("_pos") + 1).cast("int").alias("sent_num"), "sentence", *keep
    )


def sentence_words(sentences: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per sentence, its tokens as an ordered array ``words`` (no explode)."""
    return sentences.select("doc_id", "sent_num", *keep, tokenize(F.col("sentence")).alias("words"))


def token_rows(sentences: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``doc_id, sent_num, tok_idx (1-based), word, norm``."""
    exploded = sentences.select(
        "doc_id", "sent_num", *keep,
        F.posexplode(tokenize(F.col("sentence"))).alias("_pos", "word"),
    )
    return exploded.select(
        "doc_id", "sent_num", (F.col("_pos") + 1).cast("int").alias("tok_idx"),
        "word", normalize_word(F.col("word")).alias("norm"), *keep,
    )


def token_rows_with_sentence(sentences: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``token_rows`` with the whole ``sentence`` at its first token, and null at the others."""
    tokens = token_rows(sentences.withColumn("_s", F.array("sentence")), keep=("_s", *keep))
    return tokens.withColumn("sentence", F.get("_s", F.col("tok_idx") - 1)).drop("_s")


def document_token_counts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens per document without exploding (0 for null or blank text)."""
    sizes = F.transform(split_sentences(F.col(text)), lambda s: F.size(tokenize(s)))
    n = F.coalesce(F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x), F.lit(0))
    return docs.select(key, *keep, n.cast("int").alias("n_tokens"))


def markup_clean(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Markup removed, tokens rejoined by single spaces, and whether anything was removed."""
    return docs.where(F.col(text).isNotNull()).select(
        key, clean_markup(F.col(text)).alias("clean"), has_markup(F.col(text)).alias("had_markup")
    )
