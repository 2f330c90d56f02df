"""Text queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Every query starts from
the delivered rows and derives what it needs (current revisions, sentences,
tokens) with the operators of ``halyard.operators``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.text import strip_markup, tokenize, utc_date
from halyard.operators import corpus as corp
from halyard.operators import segment as seg
from halyard.operators import sentiment as senti
from halyard.operators.lexicon import normalize_lexicon
from halyard.operators.summaries import summarize
from halyard.plans.sinks import job_folder, write_table
from halyard.session import materialize
from halyard.sources import read_table

TOP_WORDS = 20
SUMMARY_TOKENS = 157


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_docs")


def _current(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    cols = None if columns is None else ["text", *columns]
    return corp.current_documents(_deliveries(spark, data_dir), cols)


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_lexicon(read_table(spark, data_dir, "lexicon_terms"))


def _sentences(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return seg.sentence_rows(_current(spark, data_dir, keep), keep=keep)


def _tokens(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return seg.token_rows(_sentences(spark, data_dir, keep), keep=keep)


def corpus_current(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   batch_id: int = 1) -> DataFrame:
    """One current row per document: the highest revision, with delivery counts.

    The deliveries are merged (upsert by doc_id) into the current-documents table
    under ``out_dir/current`` as batch ``batch_id``; rerunning a committed batch
    leaves the table as it is.
    """
    folder = os.path.join(job_folder(spark, out_dir, "corpus"), "current")
    corp.upsert_current(spark, _deliveries(spark, data_dir), folder, batch_id)
    return corp.read_current(spark, folder)


def corpus_delivery_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct delivery with its copies, status (blank/out_of_order/ok) and lateness.

    Blank and out-of-order deliveries are written to the quarantine table
    ``out_dir/delivery_quarantine``.
    """
    audit = corp.delivery_audit(_deliveries(spark, data_dir))
    folder = job_folder(spark, out_dir, "delivery-audit")
    stored = write_table(spark, audit, folder, "delivery_audit")
    write_table(spark, stored.where(F.col("status") != "ok"), folder, "delivery_quarantine")
    return stored


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and out-of-order deliveries, the rows a loader should set aside."""
    return corp.delivery_audit(_deliveries(spark, data_dir)).where(F.col("status") != "ok")


def late_delivery_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed: distinct rows, late rows under the 48-hour watermark, longest delay, share.

    The late rows themselves are written to the quarantine table ``out_dir/late_rows``.
    """
    marked = corp.mark_late(_deliveries(spark, data_dir).distinct())
    folder = job_folder(spark, out_dir, "late-deliveries")
    stored = write_table(spark, marked, folder, "marked_deliveries")
    write_table(spark, stored.where("late").drop("late"), folder, "late_rows")
    return corp.late_report_from_marked(stored)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late rows themselves (distinct), for quarantine."""
    return corp.mark_late(_deliveries(spark, data_dir).distinct()).where("late").drop("late")


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation word lists, one normalised row per (term, kind)."""
    return _lexicon(spark, data_dir)


def sentence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences of every current document."""
    return _sentences(spark, data_dir)


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered tokens of every sentence of the current documents."""
    return _tokens(spark, data_dir)


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class 0-4 of every sentence by the sentiment lexicon with negation."""
    return senti.sentence_sentiment(_tokens(spark, data_dir), _lexicon(spark, data_dir))


def doc_sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence class per current document that has sentences (key named ``id``)."""
    return senti.document_means(sentence_sentiment(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, keep: tuple[str, ...]) -> DataFrame:
    docs = _current(spark, data_dir, keep)
    tokens = seg.token_rows(seg.sentence_rows(docs))
    classes = senti.sentence_sentiment(tokens, _lexicon(spark, data_dir))
    return senti.sentiment_report(docs, classes, keep=keep)


def document_sentiment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole text job: every current document with sentence count, mean class and label.

    Deliveries are merged into current revisions, scored, and the report is written
    as the table ``out_dir/report`` (one row per doc_id), which is returned.
    """
    r = _report(spark, data_dir, keep=("text",))
    report = r.select("doc_id", "text", "n_sentences", "sentiment_avg", "sentiment")
    return write_table(spark, report, job_folder(spark, out_dir, "sentiment-report"), "report")


def documents_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment job on the shared ``documents`` table (each row its own document)."""
    # Texts are dealt out once, so that their many tokens never are.
    docs = corp.dealt_by_text(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    tokens = seg.token_rows(seg.sentence_rows(docs))
    classes = senti.sentence_sentiment(tokens, _lexicon(spark, data_dir))
    r = senti.sentiment_report(docs, classes, keep=())
    return r.select("doc_id", "n_sentences", "sentiment_avg", "sentiment")


def revision_sentiment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every revision but a document's first: mean sentence class beside that of the one before, and sentences added and removed.

    Sentences are compared with how often they occur. All rows of a document are in one
    task after the first shuffle, and stay there.
    """
    texts = _deliveries(spark, data_dir).select("doc_id", "revision", "text")
    versions = corp.dealt_by_text(texts, "doc_id").dropDuplicates(["doc_id", "revision"])
    key = ("doc_id", "revision")
    tokens = seg.token_rows_with_sentence(seg.sentence_rows(versions, keep=("revision",)), keep=("revision",))
    hits = senti.token_hits(tokens, _lexicon(spark, data_dir), ("revision", "sentence"), within=("revision",))
    sentences = hits.groupBy(*key, "sent_num").agg(
        F.max("sentence").alias("sentence"), senti.sentence_class(F.sum("contribution")).alias("class"))
    counts = sentences.groupBy(*key, "sentence").agg(F.count(F.lit(1)).alias("n"), F.sum("class").alias("class"))

    history = Window.partitionBy("doc_id").orderBy("revision")
    revisions = _deliveries(spark, data_dir).select(*key).distinct().withColumn("prev_revision", F.lag("revision").over(history))
    same = Window.partitionBy("doc_id", "sentence").orderBy("revision")
    earlier = F.struct(F.lag("revision").over(same).alias("revision"), F.lag("n").over(same).alias("n"))
    known = counts.withColumn("earlier", earlier).join(revisions, list(key), "right")
    shared = F.when(F.col("earlier.revision") == F.col("prev_revision"), F.least("n", "earlier.n")).otherwise(0)
    whole = known.groupBy(*key, "prev_revision").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), (F.sum("class") / F.sum("n")).alias("sentiment_avg"), F.sum(shared).alias("shared"))
    rows = whole.select("*", F.lag("n").over(history).alias("prev_n"), F.lag("sentiment_avg").over(history).alias("prev_avg"))
    return rows.where(F.col("prev_revision").isNotNull()).select(
        *key, "prev_revision", "sentiment_avg", "prev_avg", (F.col("sentiment_avg") - F.col("prev_avg")).alias("change"),
        (F.col("n") - F.col("shared")).cast("int").alias("n_added"), (F.col("prev_n") - F.col("shared")).cast("int").alias("n_removed"))


def markup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents with markup stripped and tokens rejoined by single spaces."""
    return seg.markup_clean(_current(spark, data_dir, ()))


def page_markup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages turned into clean token text by the same markup rule."""
    pages = read_table(spark, data_dir, "pages")
    toks = tokenize(strip_markup(F.col("html")))
    present = F.col("html").isNotNull()
    return pages.select(
        "page_id", "url",
        F.when(present, F.array_join(toks, " ")).alias("clean"),
        F.when(present, F.size(toks)).cast("int").alias("n_tokens"),
    )


def feed_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix of current documents per feed."""
    r = _report(spark, data_dir, keep=("feed",))
    label = F.col("sentiment")
    return r.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("sentiment_avg").isNull(), 1)).alias("n_empty"),
        F.count(F.when(label == "pos", 1)).alias("n_pos"),
        F.count(F.when(label == "neu", 1)).alias("n_neu"),
        F.count(F.when(label == "neg", 1)).alias("n_neg"),
        F.avg("sentiment_avg").alias("mean_sentiment"),
    )


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing seven-day mean document sentiment by UTC publication date."""
    r = _report(spark, data_dir, keep=("published_at",))
    daily = r.groupBy(utc_date(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("sentiment_avg").alias("n_scored"),
        F.sum("sentiment_avg").alias("_sum"),
    )
    # One row per calendar day: the trailing frame runs over a table bounded by the
    # number of days, not by the number of documents.
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    s7, n7 = F.sum("_sum").over(week), F.sum("n_scored").over(week)
    return daily.select(
        "day", "n_docs", "n_scored",
        F.when(F.col("n_scored") > 0, F.col("_sum") / F.col("n_scored")).alias("mean_sentiment"),
        F.when(n7 > 0, s7 / n7).alias("mean_7d"),
    )


def _letter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir, keep=("feed",)).where(F.col("norm").rlike(r"\p{L}"))


def token_frequency_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words per feed (norms with a letter), with their share."""
    counts = materialize(
        spark, _letter_tokens(spark, data_dir).groupBy("feed", "norm").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    # The window has the rank alone, so that Spark cuts every task's words to the top
    # before the shuffle; the totals are one row per feed.
    order = Window.partitionBy("feed").orderBy(F.col("n").desc(), F.col("norm"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_WORDS)
    totals = counts.groupBy(F.col("feed").alias("_feed")).agg(F.sum("n").alias("_total"))
    return top.join(F.broadcast(totals), F.col("feed").eqNullSafe(F.col("_feed"))).select(
        "feed", F.col("rank").cast("int"), "norm", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def lexicon_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of every weighted sentiment term, with how often it was negated."""
    lex = _lexicon(spark, data_dir)
    return senti.lexicon_hit_counts(senti.token_hits(_tokens(spark, data_dir), lex), lex)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per feed (HyperLogLog++, 1% relative error) and exact tokens."""
    return _letter_tokens(spark, data_dir).groupBy("feed").agg(
        F.approx_count_distinct("norm", rsd=0.01).alias("approx_words"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def doc_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of document length in tokens per feed."""
    lengths = seg.document_token_counts(_current(spark, data_dir, ("feed",)), keep=("feed",))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], 10_000)
    return lengths.groupBy("feed").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("_q")).select(
        "feed", "n_docs",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def document_summaries(spark: SparkSession, data_dir: str, max_tokens: int = SUMMARY_TOKENS) -> DataFrame:
    """Every current document in at most ``max_tokens`` tokens: its sentences of greatest total value."""
    return summarize(spark, _current(spark, data_dir, ("doc_id",)), max_tokens)
