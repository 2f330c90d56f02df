"""Annotation queries over the current documents: tags, lemmas, entities, spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.text import utc_date
from halyard.operators import annotate as ann
from halyard.operators.corpus import current_documents
from halyard.operators import lexicon as lx
from halyard.operators import segment as seg
from halyard.operators import sentiment as senti
from halyard.plans.text import _lexicon, _sentences, _tokens
from halyard.session import materialize
from halyard.sources import read_table

# By default the word at position 1 (the second token) is read.
DEFAULT_POSITION = 1


def _pos_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.learn_pos_lexicon(read_table(spark, data_dir, "tagged_tokens"))


def _word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.normalize_word_forms(read_table(spark, data_dir, "word_forms"))


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.normalize_gazetteer(read_table(spark, data_dir, "gazetteer"))


def _tagged(spark: SparkSession, data_dir: str, tokens: DataFrame | None = None) -> DataFrame:
    return ann.pos_tags(_tokens(spark, data_dir) if tokens is None else tokens, _pos_lexicon(spark, data_dir))


def _lemmatized(spark: SparkSession, data_dir: str, tokens: DataFrame | None = None) -> DataFrame:
    return ann.lemmas(_tagged(spark, data_dir, tokens), _word_forms(spark, data_dir))


def _entity_tagged(spark: SparkSession, data_dir: str, tokens: DataFrame | None = None) -> DataFrame:
    gaz = materialize(spark, _gazetteer(spark, data_dir), "gazetteer")
    longest = gaz.agg(F.max("n_tok")).first()[0] or 1
    return ann.entity_tags(_tokens(spark, data_dir) if tokens is None else tokens, gaz, int(longest))


def _scored_mentions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mentions with the sentiment ``class`` of their sentence, from one pass over the tokens.

    Returns doc_id, sent_num, norm, entity, class, n (the mentions of that entity in the
    sentence) and the ``keep`` columns of the document.
    """
    tagged = _entity_tagged(spark, data_dir, _tokens(spark, data_dir, keep))
    hits = senti.token_hits(tagged, _lexicon(spark, data_dir), ("entity", "match_start", *keep))
    sentence = Window.partitionBy("doc_id", "sent_num")
    scored = hits.withColumn("class", senti.sentence_class(F.sum("contribution").over(sentence)))
    return ann.entity_mentions(scored, ("class", *keep)).groupBy("doc_id", "sent_num", "norm", "entity", "class", *keep).agg(
        F.count(F.lit(1)).alias("n"))


def pos_lexicon_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent tag of every word in the hand-tagged tokens."""
    return _pos_lexicon(spark, data_dir)


def pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of speech of every token of the current documents."""
    return _tagged(spark, data_dir).select("doc_id", "sent_num", "tok_idx", "word", "tag", "known")


def pos_tag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-annotator-out accuracy of the learned tagger."""
    return ann.leave_one_annotator_out(lx.labelled_tokens(read_table(spark, data_dir, "tagged_tokens")))


def lemma_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base form of every token from irregular forms and suffix rules."""
    return _lemmatized(spark, data_dir).select("doc_id", "sent_num", "tok_idx", "word", "tag", "lemma")


def entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity tag of every token by longest gazetteer match, numbers and month names."""
    return _entity_tagged(spark, data_dir).select(
        "doc_id", "sent_num", "tok_idx", "word", "entity", "match_start")


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gazetteer entity mention as a token range."""
    return ann.entity_mentions(_entity_tagged(spark, data_dir))


def entity_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, documents and sentences per (norm, entity)."""
    m = entity_mentions(spark, data_dir)
    return m.groupBy("norm", "entity").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.countDistinct("doc_id").alias("n_docs"),
        F.countDistinct("doc_id", "sent_num").alias("n_sentences"),
    )


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence class of the sentences that mention each entity."""
    return _scored_mentions(spark, data_dir).groupBy("norm", "entity").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.avg("class").alias("mean_class"),
        F.count(F.when(F.col("class") > 2, 1)).alias("n_pos_sentences"),
        F.count(F.when(F.col("class") < 2, 1)).alias("n_neg_sentences"),
    )


def feed_entity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and mean sentence class per feed, entity and week (its Monday), and the change since the last week with any."""
    rows = _scored_mentions(spark, data_dir, ("feed", "published_at"))
    day = utc_date(F.col("published_at"))
    weeks = rows.groupBy("feed", "norm", "entity", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_sentences"), F.avg("class").alias("mean_class"))
    before = F.lag("mean_class").over(Window.partitionBy("feed", "norm", "entity").orderBy("week"))
    return weeks.withColumn("change", F.col("mean_class") - before)


def entity_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of entities that sentences mention together, with how much more often than by chance.

    Each sentence is stored with the set of its entities, in order; pairs are made inside
    these sets only.
    """
    tagged = _entity_tagged(spark, data_dir)
    mentions = tagged.withColumn("_m", F.when(~F.col("entity").isin(*ann.NON_MENTION), F.col("match_start")))
    phrase = F.array_join(F.sort_array(F.collect_list(F.struct("tok_idx", "word")))["word"], " ")
    phrases = mentions.groupBy("doc_id", "sent_num", "_m", F.when(F.col("_m").isNotNull(), F.col("entity")).alias("entity")).agg(
        F.lower(phrase).alias("norm"))
    named = F.collect_set(F.when(F.col("_m").isNotNull(), F.struct("norm", "entity")))
    sentences = materialize(spark, phrases.groupBy("doc_id", "sent_num").agg(F.sort_array(named).alias("names")), "sentence-entities")

    seen = sentences.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    others = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = sentences.where(F.size("names") > 1).select("doc_id", F.explode(others).alias("p")).groupBy("p.a", "p.b", "doc_id").agg(
        F.count(F.lit(1)).alias("n")).groupBy("a", "b").agg(F.sum("n").alias("n_sentences"), F.count(F.lit(1)).alias("n_docs"))
    rows = pairs.join(seen.select(F.col("name").alias("a"), F.col("n").alias("n_a")), "a").join(
        seen.select(F.col("name").alias("b"), F.col("n").alias("n_b")), "b")
    lift = F.col("n_sentences") * F.lit(sentences.count()).cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return rows.select(F.col("a.norm").alias("norm_a"), F.col("a.entity").alias("entity_a"), F.col("b.norm").alias("norm_b"),
                       F.col("b.entity").alias("entity_b"), "n_sentences", "n_docs", lift.alias("lift"))


def sentence_annotation_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence: ordered words, tags, lemmas and entity tags."""
    tokens = seg.token_rows_with_sentence(_sentences(spark, data_dir))
    return ann.annotation_arrays(_entity_tagged(spark, data_dir, _lemmatized(spark, data_dir, tokens)))


def token_at(spark: SparkSession, data_dir: str, position: int = DEFAULT_POSITION) -> DataFrame:
    """Word and lemma at a 0-based position of every sentence."""
    return ann.token_at(_sentences(spark, data_dir), _pos_lexicon(spark, data_dir), _word_forms(spark, data_dir), position)


def _sentences_of(spark: SparkSession, data_dir: str, spans: DataFrame) -> DataFrame:
    """Sentences of the documents that the spans point into; no other text is cut up."""
    deliveries = read_table(spark, data_dir, "corpus_docs").join(spans.select("doc_id").distinct(), "doc_id", "left_semi")
    return seg.sentence_rows(current_documents(deliveries, ["text"]))


def span_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested token spans resolved to words, flagging spans that do not fit."""
    spans = read_table(spark, data_dir, "doc_spans")
    return ann.span_tokens(spans, _sentences_of(spark, data_dir, spans))
