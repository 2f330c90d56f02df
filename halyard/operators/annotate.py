"""Token annotation: part of speech, lemmas, entities, mentions, spans.

Each annotator is a join against a small normalised list plus rules written as
``when`` chains; none calls Python per row. The rules are deliberately simple
word-list methods and are not trained models.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.functions.text import MONTHS, normalize_word, tokenize
from halyard.operators.joins import small_side

TOKEN_KEY = ["doc_id", "sent_num", "tok_idx"]


def fallback_tag(word: F.Column, norm: F.Column, tok_idx: F.Column) -> F.Column:
    """Tag of a word missing from the learned list, by the first rule that holds."""
    return (
        F.when(word.rlike(r"^\p{Nd}+$"), F.lit("CD"))
        .when(word.isin(".", "!", "?"), F.lit("."))
        .when(word == ",", F.lit(","))
        .when((F.length(word) == 1) & ~word.rlike(r"^[\p{L}\p{N}]$"), F.lit("SYM"))
        .when(word.rlike(r"^\p{Lu}") & (tok_idx > 1), F.lit("NNP"))
        .when(norm.endswith("ing"), F.lit("VBG"))
        .when(norm.endswith("ed"), F.lit("VBD"))
        .when(norm.endswith("ly"), F.lit("RB"))
        .when(norm.endswith("tion") | norm.endswith("ment"), F.lit("NN"))
        .when(norm.endswith("s"), F.lit("NNS"))
        .otherwise(F.lit("NN"))
    )


def pos_tags(tokens: DataFrame, pos_lexicon: DataFrame) -> DataFrame:
    """Every token with ``tag`` (learned, else by rule) and ``known``."""
    lex = small_side(pos_lexicon.select(F.col("word").alias("norm"), F.col("tag").alias("_tag")))
    t = tokens.join(lex, "norm", "left")
    tag = F.coalesce(F.col("_tag"), fallback_tag(F.col("word"), F.col("norm"), F.col("tok_idx")))
    return t.withColumn("tag", tag).withColumn("known", F.col("_tag").isNotNull()).drop("_tag")


def suffix_lemma(norm: Column, tag: Column) -> Column:
    """Base form by suffix rules for the tag; a rule that would leave fewer than two
    characters keeps the norm.

    The rules only choose how much to cut. Cutting stands there once, which keeps the code that
    Spark generates for a token small enough to be compiled.
    """
    es = functools.reduce(Column.__or__, [norm.endswith(s) for s in ("ches", "shes", "xes", "ses", "zes")])
    ies = (tag == "NNS") & norm.endswith("ies")
    cut = (
        F.when(ies, 3)
        .when((tag == "NNS") & es, 2)
        .when(tag.isin("NNS", "VBZ") & norm.endswith("s"), 1)
        .when(tag.isin("VBD", "VBN") & norm.endswith("ed"), 2)
        .when((tag == "VBG") & norm.endswith("ing"), 3)
    )
    base = F.concat(F.left(norm, F.length(norm) - cut), F.when(ies, "y").otherwise(""))
    return F.when(F.length(base) >= 2, base).otherwise(norm)


def lemmas(tagged_tokens: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Tagged tokens with ``lemma``: irregular form for (norm, tag), else suffix rules."""
    forms = small_side(word_forms.select(
        F.col("word").alias("norm"), "tag", F.col("lemma").alias("_irregular")))
    t = tagged_tokens.join(forms, ["norm", "tag"], "left")
    lemma = F.coalesce(F.col("_irregular"), suffix_lemma(F.col("norm"), F.col("tag")))
    return t.withColumn("lemma", F.lower(lemma)).drop("_irregular")


def entity_tags(tokens: DataFrame, gazetteer: DataFrame, longest: int) -> DataFrame:
    """Every token with ``entity`` and ``match_start``, the place where its phrase begins.

    ``gazetteer`` has the phrases' norms joined by spaces (``key``), their number ``n_tok``, up to
    ``longest``, and their ``entity``. A token takes the longest phrase that covers it, then the
    one that starts first, then the first entity name. Others: only digits NUMBER, a month
    name DATE, else O.

    The token rows stay one stream: the words ahead come from a window over the sentence and the
    phrases of each length from a broadcast lookup. Only the longest phrase that begins at a
    token matters, so a token looks back at one phrase for each of the few tokens before it.
    """
    sentence = Window.partitionBy("doc_id", "sent_num").orderBy("tok_idx")
    t = tokens.withColumns({f"_n{j}": F.lead("norm", j).over(sentence) for j in range(1, longest)})
    begins = []
    for n in range(longest, 0, -1):
        phrases = gazetteer.where(F.col("n_tok") == n).groupBy(F.col("key").alias("_key")).agg(F.min("entity").alias(f"_e{n}"))
        norms = [F.col("norm"), *[F.col(f"_n{j}") for j in range(1, n)]]
        t = t.join(small_side(phrases), F.when(norms[-1].isNotNull(), F.concat_ws(" ", *norms)) == F.col("_key"), "left").drop("_key")
        begins.append(F.when(F.col(f"_e{n}").isNotNull(), F.struct(
            F.lit(n).alias("n_tok"), (-F.col("tok_idx")).alias("before"), F.col(f"_e{n}").alias("entity"))))
    t = t.select(*tokens.columns, F.coalesce(*begins).alias("_p0"))
    t = t.withColumns({f"_p{j}": F.lag("_p0", j).over(sentence) for j in range(1, longest)})
    covering = [F.when(F.col(f"_p{j}.n_tok") > j, F.col(f"_p{j}")) for j in range(longest)]
    fallback = (
        F.when(F.col("word").rlike(r"^\p{Nd}+$"), F.lit("NUMBER"))
        .when(F.lower(F.col("word")).isin(*MONTHS), F.lit("DATE"))
        .otherwise(F.lit("O"))
    )
    return t.withColumn("_match", F.greatest(*covering) if longest > 1 else covering[0]).select(
        *tokens.columns, F.coalesce("_match.entity", fallback).alias("entity"), (-F.col("_match.before")).alias("match_start"))


NON_MENTION = ("NUMBER", "DATE", "O")


def entity_mentions(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Groups of tokens sharing a match start and entity, as 1-based inclusive ranges.

    ``keep`` names columns with one value per sentence that are passed on.
    """
    m = tagged.where(F.col("match_start").isNotNull() & ~F.col("entity").isin(*NON_MENTION))
    g = m.groupBy("doc_id", "sent_num", "match_start", "entity", *keep).agg(
        F.min("tok_idx").alias("start_idx"), F.max("tok_idx").alias("end_idx"),
        F.sort_array(F.collect_list(F.struct("tok_idx", "word"))).alias("_w"),
    )
    mention = F.array_join("_w.word", " ")
    return g.select(
        "doc_id", "sent_num", F.col("start_idx").cast("int"), F.col("end_idx").cast("int"),
        "entity", mention.alias("mention"), F.lower(mention).alias("norm"), *keep,
    )


def annotation_arrays(annotated: DataFrame) -> DataFrame:
    """Per sentence, its text and the ordered arrays of words, tags, lemmas and entity tags.

    ``annotated`` has the sentence's text in ``sentence``, at its first token at least.
    """
    out = annotated.groupBy("doc_id", "sent_num").agg(
        F.max("sentence").alias("sen"), F.sort_array(F.collect_list(F.struct("tok_idx", "word", "tag", "lemma", "entity"))).alias("_a"))
    return out.select(
        "doc_id", "sent_num", "sen",
        *[F.col(f"_a.{f}").alias(name)
          for f, name in (("word", "words"), ("tag", "pos_tags"), ("lemma", "lemmas"), ("entity", "ners"))],
    )


def token_at(sentences: DataFrame, pos_lexicon: DataFrame, word_forms: DataFrame, position: int) -> DataFrame:
    """Word and lemma at a 0-based ``position`` of every sentence (null when absent).

    The one word is taken from the sentence before anything is tagged.
    """
    word = F.get(tokenize(F.col("sentence")), F.lit(position))
    one = sentences.select("doc_id", "sent_num", F.lit(position + 1).alias("tok_idx"), word.alias("word"))
    tagged = pos_tags(one.withColumn("norm", normalize_word(F.col("word"))), pos_lexicon)
    return lemmas(tagged, word_forms).select("doc_id", "sent_num", "word", "lemma")


def span_tokens(spans: DataFrame, sentences: DataFrame) -> DataFrame:
    """Each span resolved to its words over the sentence's tokens (0-based, half-open)."""
    words = sentences.select("doc_id", "sent_num", tokenize(F.col("sentence")).alias("_toks"))
    j = spans.join(words, ["doc_id", "sent_num"], "left")
    start, end = F.col("span_start"), F.col("span_end")
    valid = (
        end.isNotNull() & (end > start) & F.col("_toks").isNotNull() & (end <= F.size("_toks"))
    )
    valid = F.coalesce(valid, F.lit(False))
    lo = F.greatest(start, F.lit(0))
    picked = F.slice("_toks", lo + 1, F.greatest(end - lo, F.lit(0)))
    return j.select(
        "span_id", "doc_id", "sent_num", valid.alias("valid"),
        F.when(valid, end - start).otherwise(F.lit(0)).cast("int").alias("n_tokens"),
        F.when(valid, F.array_join(picked, " ")).alias("words"),
    )



def leave_one_annotator_out(labelled: DataFrame) -> DataFrame:
    """Accuracy per annotator of a tagger learned from all other annotators' tokens.

    ``labelled`` is the output of ``lexicon.labelled_tokens``. Instead of one model
    per annotator, the learned counts for annotator ``a`` are the overall counts
    minus ``a``'s own, evaluated only for the words ``a`` actually tagged.
    """
    total = labelled.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("_all"))
    own = labelled.groupBy("annotator", "word", "tag").agg(F.count(F.lit(1)).alias("_own"))
    words = labelled.select("annotator", "word").distinct()
    rest = (
        words.join(total, "word")
        .join(own, ["annotator", "word", "tag"], "left")
        .select("annotator", "word", "tag", (F.col("_all") - F.coalesce(F.col("_own"), F.lit(0))).alias("n"))
        .where(F.col("n") > 0)
    )
    best = rest.groupBy("annotator", "word").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("tag"))).alias("_best"))
    t = labelled.join(best, ["annotator", "word"], "left")
    predicted = F.coalesce(
        F.col("_best.tag"), fallback_tag(F.col("raw_word"), F.col("word"), F.col("tok_idx")))
    scored = t.select(
        "annotator", (predicted == F.col("tag")).alias("_ok"), F.col("_best").isNull().alias("_unk"))
    return scored.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count(F.when(F.col("_ok"), 1)).alias("n_correct"),
        F.count(F.when(F.col("_unk"), 1)).alias("n_unknown"),
    ).select("annotator", "n_tokens", "n_correct", "n_unknown",
             (F.col("n_correct") / F.col("n_tokens")).alias("accuracy"))
