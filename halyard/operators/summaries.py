"""Extractive summaries: the sentences of a document that together say most in little space.

A word weighs more the more sentences of the document hold it and the fewer documents do.
Choosing sentences within a number of tokens is then a knapsack problem per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.text import normalize_word, split_sentences, tokenize
from halyard.operators.optimum import best_choice
from halyard.session import materialize, ship_code

SUMMARY = "doc_id long, sent_nums array<int>, summary string, n_tokens int, value double, share double"

# So many words, of at most so many characters, are given to every task at any size of the corpus.
COMMON_WORDS = 10_000
COMMON_LENGTH = 50


def _words(docs: DataFrame) -> DataFrame:
    """One row for each document and distinct word with a letter. It takes no shuffle, since a document is one row."""
    words = F.filter(F.array_distinct(F.flatten("norms")), lambda w: w.rlike(r"\p{L}"))
    return docs.select("doc_id", F.explode(words).alias("word"))


def _word_rarity(docs: DataFrame) -> DataFrame:
    """``rarity`` of each word: the logarithm of all documents by those that hold it."""
    spread = _words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    return spread.select("word", F.log(F.lit(float(docs.count())) / F.col("documents")).alias("rarity"))


def _summarize(max_tokens: int, common: dict[str, float]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def summary(doc_id, sentences, norms, words, rarity) -> tuple:
        rare = dict(zip(words, rarity)) if words is not None else {}
        tokens = [s.split(" ") for s in norms]
        held = Counter(w for s in tokens for w in set(s))
        weight = dict(zip(held, np.array([*held.values()]) * np.array([rare.get(w, common.get(w, 0.0)) for w in held])))
        first = {}
        for i, s in enumerate(norms):
            first.setdefault(s, i)
        places = np.array(list(first.values()))
        sizes = np.array([len(tokens[i]) for i in places])
        values = np.array([sum(weight[w] for w in dict.fromkeys(tokens[i])) for i in places])
        chosen = best_choice(values, sizes, max_tokens)
        value, total = float(values[chosen].sum()), float(values.sum())
        share = None if total == 0 else 1.0 if len(chosen) == np.count_nonzero(values) else value / total
        return (doc_id, (places[chosen] + 1).tolist(), " ".join(sentences[i] for i in places[chosen]), int(sizes[chosen].sum()), value, share)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [summary(*r) for r in b[["doc_id", "sentences", "norms", "words", "rarity"]].itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["doc_id", "sent_nums", "summary", "n_tokens", "value", "share"])
    return apply


def summarize(spark: SparkSession, docs: DataFrame, max_tokens: int, common_words: int = COMMON_WORDS) -> DataFrame:
    """The most valuable sentences of every document that have at most ``max_tokens`` tokens together.

    ``docs`` has one row per doc_id with its text. A sentence is worth the weights of its
    distinct words; one that repeats the words of an earlier sentence doesn't count. Documents
    without sentences give no row. ``share`` is the part of the document's whole value that
    the summary keeps, null where no sentence has any.

    Most words of a text are common ones. The ``common_words`` that most documents hold are
    given to every task, so that only the others are joined, and no join has a very frequent key.
    """
    ship_code(spark)
    cut = docs.select("doc_id", split_sentences(F.col("text")).alias("sentences")).where(F.size("sentences") > 0)
    norms = F.transform("sentences", lambda s: F.transform(tokenize(s), normalize_word))
    cut = materialize(spark, cut.select("doc_id", "sentences", norms.alias("norms")), "summary-sentences")
    rarity = materialize(spark, _word_rarity(cut), "word-rarity")
    common = rarity.where(F.length("word") <= COMMON_LENGTH).orderBy("rarity", "word").limit(common_words).collect()
    others = _words(cut).join(F.broadcast(spark.createDataFrame(common, rarity.schema)), "word", "left_anti")
    rare = others.join(rarity, "word").groupBy("doc_id").agg(F.collect_list(F.struct("word", "rarity")).alias("w")).select(
        "doc_id", F.col("w.word").alias("words"), F.col("w.rarity").alias("rarity"))
    # No token has a space in it. One string per sentence takes far less room in the shuffle than one per token.
    lines = cut.select("doc_id", "sentences", F.transform("norms", lambda s: F.array_join(s, " ")).alias("norms"))
    return lines.join(rare, "doc_id", "left").mapInPandas(_summarize(max_tokens, dict(common)), SUMMARY)
