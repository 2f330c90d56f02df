"""Streaming document sentiment under a 48-hour watermark.

Deliveries arrive in fetch order. A row is late when its publication time is more
than 48 hours before the greatest publication time of rows fetched strictly
earlier; late rows are dropped. Each document keeps its highest-revision on-time
row, scored by the lexicon sentiment job, and the result is the sentiment mix per
feed and publication day.

The job is a Structured Streaming query over arriving delivery files with ``foreachBatch``. Every micro-batch reads the state committed by the previous one
(greatest publication time seen, current on-time row per document), marks
lateness exactly inside the batch, upserts the on-time rows and commits a new
state version keyed by the batch id. A batch that is replayed after a stop finds
its version committed and does nothing, so no row is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.text import sentiment_label, utc_date
from halyard.operators import corpus as corp
from halyard.operators import segment as seg
from halyard.operators import sentiment as senti
from halyard.operators.lexicon import normalize_lexicon
from halyard.session import materialize, scratch_path
from halyard.sources import read_table, versioned
from halyard.streaming.arrivals import replay

DELAY_HOURS = 48
# Number of parts in which the table arrives when it is replayed as a stream.
ARRIVALS = 4

KEPT_COLUMNS = ["doc_id", "revision", "feed", "lang", "published_at", "fetched_at", "text", "sentiment_avg"]


def _score(spark: SparkSession, rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    tokens = seg.token_rows(seg.sentence_rows(rows.select("doc_id", "text")))
    means = senti.document_means(senti.sentence_sentiment(tokens, lexicon), key_name="doc_id")
    return rows.join(means.select("doc_id", "sentiment_avg"), "doc_id", "left")


def _process(spark: SparkSession, state_dir: str, lexicon: DataFrame, delay_hours: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if versioned.is_committed(spark, state_dir, batch_id):
            return
        previous = versioned.latest_version(spark, state_dir, below=batch_id)
        if previous is None:
            earlier_max, kept = None, None
        else:
            state = versioned.read_version(spark, state_dir, previous)
            earlier_max = state.where(F.col("doc_id").isNull()).agg(F.max("published_at")).first()[0]
            kept = state.where(F.col("doc_id").isNotNull()).select(*KEPT_COLUMNS)
        # Repeats change neither the watermark nor the current rows.
        rows = batch.select(*corp.DELIVERY_COLUMNS)
        marked = corp.mark_late(rows, delay_hours, earlier_max=earlier_max)
        on_time = materialize(spark, marked.where(~F.col("late")).select(*corp.DELIVERY_COLUMNS), "on-time-deliveries")
        fresh = corp.current_documents(on_time).select(*corp.DELIVERY_COLUMNS)
        scored = _score(spark, fresh, lexicon).select(*KEPT_COLUMNS)
        merged = scored if kept is None else scored.unionByName(kept)
        best = merged.groupBy("doc_id").agg(F.max(F.struct(
            "revision", "fetched_at", "text", "feed", "lang", "published_at", "sentiment_avg")).alias("w"))
        best = best.select("doc_id", *[F.col(f"w.{c}").alias(c) for c in KEPT_COLUMNS if c != "doc_id"])
        # A late row is older than an earlier one, so the greatest time is never lost with it.
        batch_max = on_time.agg(F.max("published_at")).first()[0]
        new_max = max([t for t in (earlier_max, batch_max) if t is not None], default=None)
        marker = spark.createDataFrame([(new_max,)], "published_at timestamp").select(
            *[(F.col("published_at") if c == "published_at" else F.lit(None)).cast(best.schema[c].dataType).alias(c)
              for c in KEPT_COLUMNS])
        versioned.write_version(spark, best.unionByName(marker), state_dir, batch_id)
    return handle


def run_sentiment_stream(spark: SparkSession, deliveries: DataFrame, lexicon_terms: DataFrame,
                         folder: str, delay_hours: int = DELAY_HOURS,
                         arrivals: int = ARRIVALS) -> DataFrame:
    """Replay ``deliveries`` as a stream into ``folder`` and return the kept, scored rows.

    Calling it again with the same ``folder`` resumes from the stream checkpoint.
    """
    state_dir = os.path.join(folder, "state")
    lexicon = normalize_lexicon(lexicon_terms).cache()
    replay(spark, deliveries, "fetched_at", folder, _process(spark, state_dir, lexicon, delay_hours), arrivals)
    lexicon.unpersist()
    state = versioned.read_version(spark, state_dir)
    return state.where(F.col("doc_id").isNotNull())


def daily_feed_sentiment(kept: DataFrame) -> DataFrame:
    """Per feed and UTC publication day: documents, scored documents, mean and label counts."""
    label = sentiment_label(F.col("sentiment_avg"))
    return kept.groupBy("feed", utc_date(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("sentiment_avg").alias("n_scored"),
        F.avg("sentiment_avg").alias("mean_sentiment"),
        F.count(F.when(label == "pos", 1)).alias("n_pos"),
        F.count(F.when(label == "neu", 1)).alias("n_neu"),
        F.count(F.when(label == "neg", 1)).alias("n_neg"),
    )


def sentiment_stream_daily(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming sentiment per feed and publication day of on-time documents."""
    folder = folder or scratch_path(spark, "sentiment-stream")
    kept = run_sentiment_stream(spark, read_table(spark, data_dir, "corpus_docs"),
                                read_table(spark, data_dir, "lexicon_terms"), folder)
    return daily_feed_sentiment(kept)
