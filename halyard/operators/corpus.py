"""Document deliveries: current revisions, delivery audit and lateness.

Deliveries arrive as rows of ``(doc_id, revision, feed, lang, published_at,
fetched_at, text)``; the same document can be delivered many times.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.text import is_blank
from halyard.sources import versioned

DELIVERY_COLUMNS = ["doc_id", "revision", "feed", "lang", "published_at", "fetched_at", "text"]
CURRENT_COLUMNS = DELIVERY_COLUMNS + ["n_deliveries", "first_fetched_at"]

# The winning revision is the greatest of this tuple: highest revision, then the
# latest fetch, then the greatest text (null lowest); the rest only break ties
# between rows that differ nowhere else.
_PRIORITY = ["revision", "fetched_at", "text", "feed", "lang", "published_at"]

# Bytes of text per task. Its tokens take some fifty times as much, and are still sorted in memory.
TASK_TEXT_BYTES = 2 ** 20


def dealt_by_text(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to as many tasks as their ``text`` needs.

    Texts are small beside the token rows made of them. Adaptive execution sees only the
    texts and would pack so many into one task that sorting their tokens spills to disk; it
    keeps an explicit number of tasks, which here grows with the input.
    """
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_TEXT_BYTES))
    return rows.repartition(tasks, *keys)


def _merge(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse rows carrying partial counts into one current row per doc_id.

    ``columns`` limits the delivery columns carried (the ordering fields revision,
    fetched_at and text always take part); rows equal in (doc_id, revision) are
    copies, so the other columns never decide which row wins and may be pruned.
    """
    wanted = [c for c in DELIVERY_COLUMNS if c != "doc_id" and (columns is None or c in columns)]
    priority = [c for c in _PRIORITY if c in ("revision", "fetched_at", "text") or c in wanted]
    agg = rows.groupBy("doc_id").agg(
        F.max(F.struct(*priority)).alias("cur"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return agg.select(
        "doc_id",
        *[F.col(f"cur.{c}").alias(c) for c in wanted],
        F.col("n_deliveries").cast("long").alias("n_deliveries"),
        "first_fetched_at",
    )


def as_partial(deliveries: DataFrame) -> DataFrame:
    """Delivery rows in the shape of current rows, each counting once."""
    return deliveries.select(
        *DELIVERY_COLUMNS,
        F.lit(1).cast("long").alias("n_deliveries"),
        F.col("fetched_at").alias("first_fetched_at"),
    )


def current_documents(deliveries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per doc_id holding its highest revision (upsert semantics).

    The deliveries are dealt by doc_id once, to tasks of little text each. The output
    stays so, and every later per-document and per-sentence step reuses it without
    another shuffle. ``columns`` keeps only those delivery columns, so the scan reads
    no more than the caller needs.
    """
    # doc_id is never null; stating it lets every branch over the same deliveries
    # share one scan and shuffle (joins on doc_id would otherwise add the filter to
    # one branch only and defeat exchange reuse).
    return _merge(as_partial(dealt_by_text(deliveries.where(F.col("doc_id").isNotNull()), "doc_id")), columns)


def upsert_current(spark: SparkSession, deliveries: DataFrame, table_dir: str, batch_id: int) -> str:
    """Merge one batch of deliveries into the current-documents table at ``table_dir``.

    Batch ``b`` reads the newest committed version below ``b``, merges the new rows
    (insert new doc_ids, replace older revisions, add delivery counts) and commits
    version ``b``. A committed batch is never merged twice, so rerunning after a
    stop gives the same table. Returns the folder of version ``b``.
    """
    if versioned.is_committed(spark, table_dir, batch_id):
        return versioned.version_path(table_dir, batch_id)
    rows = as_partial(deliveries)
    previous = versioned.latest_version(spark, table_dir, below=batch_id)
    if previous is not None:
        rows = rows.unionByName(versioned.read_version(spark, table_dir, previous).select(*CURRENT_COLUMNS))
    return versioned.write_version(spark, _merge(rows), table_dir, batch_id)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed current-documents table."""
    return versioned.read_version(spark, table_dir)


def mark_late(rows: DataFrame, delay_hours: int = 48, event: str = "published_at",
              arrival: str = "fetched_at", earlier_max=None) -> DataFrame:
    """Add ``late`` and ``watermark_base`` by the streaming watermark rule.

    A row is late when its event time is more than ``delay_hours`` before the
    greatest event time among rows that arrived strictly earlier. The running
    maximum over arrival order is built in three levels so that no window holds
    more than one second of distinct arrival times, one hour of seconds, or the
    list of hours: distinct arrival times -> per second -> per hour.
    ``earlier_max`` is the greatest event time of rows that arrived before all of
    ``rows`` (a streaming job's state), or None.
    """
    us = F.unix_micros(F.col(arrival))
    per_arrival = (
        rows.groupBy(arrival).agg(F.max(event).alias("_m"))
        .withColumn("_us", us)
        .withColumn("_sec", F.floor(F.col("_us") / 1_000_000))
        .withColumn("_hour", F.floor(F.col("_us") / 3_600_000_000))
    )
    before = Window.unboundedPreceding
    in_sec = Window.partitionBy("_sec").orderBy("_us").rowsBetween(before, -1)
    per_arrival = per_arrival.withColumn("_p_sec", F.max("_m").over(in_sec))

    per_second = per_arrival.groupBy("_hour", "_sec").agg(F.max("_m").alias("_ms"))
    in_hour = Window.partitionBy("_hour").orderBy("_sec").rowsBetween(before, -1)
    per_second = per_second.select("_sec", F.max("_ms").over(in_hour).alias("_p_hour"))

    # One row per hour of arrivals: bounded by the time span, not by the data.
    per_hour = per_arrival.groupBy("_hour").agg(F.max("_m").alias("_mh"))
    all_hours = Window.orderBy("_hour").rowsBetween(before, -1)
    per_hour = per_hour.select("_hour", F.max("_mh").over(all_hours).alias("_p_all"))

    prior = (
        per_arrival.join(per_second, "_sec").join(per_hour, "_hour")
        .select(arrival, F.greatest("_p_sec", "_p_hour", "_p_all", F.lit(earlier_max).cast("timestamp"))
                .alias("watermark_base"))
    )
    limit = F.expr(f"INTERVAL {int(delay_hours)} HOURS")
    return rows.join(prior, arrival).withColumn(
        "late",
        F.coalesce(F.col(event) < F.col("watermark_base") - limit, F.lit(False)),
    )


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Distinct delivery rows with their copy counts."""
    return deliveries.groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def delivery_audit(deliveries: DataFrame, delay_hours: int = 48) -> DataFrame:
    """Status of every distinct (doc_id, revision): blank, out_of_order or ok, plus lateness."""
    d = distinct_deliveries(deliveries)
    later = Window.partitionBy("doc_id").orderBy(F.col("revision").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_min_later_fetch", F.min("fetched_at").over(later))
    status = (
        F.when(is_blank(F.col("text")), F.lit("blank"))
        .when(F.col("_min_later_fetch") < F.col("fetched_at"), F.lit("out_of_order"))
        .otherwise(F.lit("ok"))
    )
    d = mark_late(d.withColumn("status", status), delay_hours)
    return d.select("doc_id", "revision", "fetched_at", F.col("n_copies").cast("long"), "status", "late")


def late_delivery_report(deliveries: DataFrame, delay_hours: int = 48) -> DataFrame:
    """Per feed: distinct rows, late rows, the longest late delay and the late share."""
    return late_report_from_marked(mark_late(deliveries.distinct(), delay_hours))


def late_report_from_marked(d: DataFrame) -> DataFrame:
    """``late_delivery_report`` from distinct rows already carrying ``late``."""
    delay_h = (F.unix_micros("fetched_at") - F.unix_micros("published_at")) / F.lit(3_600_000_000.0)
    return d.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.max(F.when(F.col("late"), delay_h)).alias("max_delay_hours"),
    ).select(
        "feed", "n_rows", "n_late", "max_delay_hours",
        (F.col("n_late") / F.col("n_rows")).alias("late_share"),
    )
