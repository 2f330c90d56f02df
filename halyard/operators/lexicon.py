"""Word lists used for annotation: sentiment terms, triggers, gazetteer, word forms.

All lists are normalised the same way as token norms (trimmed, lower case by
Unicode rules) so that joins against tokens are plain equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.functions.text import normalize_word, tokenize, trim_ws


def normalize_lexicon(terms: DataFrame) -> DataFrame:
    """One row per distinct (term, kind) with its weight, row count and conflicts.

    ``weight`` is the largest non-null weight for kind ``sentiment`` (null for the
    other kinds); ``conflicting`` flags rows that carry more than one distinct
    non-null weight.
    """
    t = terms.select(
        F.lower(trim_ws(F.col("term"))).alias("term"),
        F.lower(trim_ws(F.col("kind"))).alias("kind"),
        F.col("weight"),
    ).where((F.length("term") > 0) & F.col("kind").isNotNull())
    return t.groupBy("term", "kind").agg(
        F.when(F.col("kind") == "sentiment", F.max("weight")).cast("int").alias("weight"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("weight") > 1).alias("conflicting"),
    )


def sentiment_weights(lexicon: DataFrame) -> DataFrame:
    """``term, weight`` for every sentiment term with a weight."""
    return (
        lexicon.where((F.col("kind") == "sentiment") & F.col("weight").isNotNull())
        .select("term", "weight")
    )


def terms_of_kind(lexicon: DataFrame, kind: str) -> DataFrame:
    return lexicon.where(F.col("kind") == kind).select("term").distinct()


def normalize_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer phrases as token keys: ``key`` (norms joined by one space), ``n_tok``, ``entity``."""
    toks = F.transform(tokenize(F.col("phrase")), lambda w: normalize_word(w))
    g = gazetteer.select(
        toks.alias("toks"), F.upper(trim_ws(F.col("entity"))).alias("entity")
    ).where(F.col("entity").isNotNull() & (F.size("toks") > 0) & (F.length("entity") > 0))
    return g.select(
        F.array_join("toks", " ").alias("key"), F.size("toks").cast("int").alias("n_tok"), "entity"
    ).distinct()


def normalize_word_forms(forms: DataFrame) -> DataFrame:
    """Irregular forms keyed by ``(word, tag)``; the first lemma in code-point order wins."""
    f = forms.select(
        F.lower(trim_ws(F.col("word"))).alias("word"),
        F.upper(trim_ws(F.col("tag"))).alias("tag"),
        F.lower(trim_ws(F.col("lemma"))).alias("lemma"),
    ).where(F.col("word").isNotNull() & F.col("tag").isNotNull() & F.col("lemma").isNotNull())
    return f.groupBy("word", "tag").agg(F.min("lemma").alias("lemma"))


def labelled_tokens(tagged: DataFrame) -> DataFrame:
    """Distinct hand-tagged tokens with a usable label, normalised.

    Rows equal in (sent_id, tok_idx) are copies, so ``distinct`` keeps one of each.
    """
    t = tagged.distinct().where(
        F.col("tag").isNotNull() & (F.length(trim_ws(F.col("tag"))) > 0)
    )
    return t.select(
        "sent_id", "tok_idx", "annotator",
        F.col("word").alias("raw_word"),
        normalize_word(F.col("word")).alias("word"),
        F.upper(trim_ws(F.col("tag"))).alias("tag"),
    )


def best_tags(counts: DataFrame) -> DataFrame:
    """From ``word, tag, n`` counts: the most frequent tag per word, ties to the first tag."""
    best = counts.groupBy("word").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("tag"))).alias("best"),
        F.sum("n").alias("n_word"),
    )
    return best.select(
        "word", F.col("best.tag").alias("tag"), (-F.col("best.neg_n")).alias("n_tag"),
        F.col("n_word").cast("long").alias("n_word"),
    )


def learn_pos_lexicon(tagged: DataFrame) -> DataFrame:
    """Most frequent tag of every normalised word: ``word, tag, n_tag, n_word``."""
    counts = labelled_tokens(tagged).groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    return best_tags(counts)
