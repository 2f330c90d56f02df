"""Current revisions, delivery audit and watermark lateness against brute force."""

import datetime as dt

from pyspark.sql import functions as F

from halyard.operators import corpus as corp
from halyard.plans import text
from halyard.session import scratch_path
from halyard.sources import read_table


def test_current_documents_brute_force(spark, odd):
    raw = read_table(spark, odd, "corpus_docs")
    got = {r.doc_id: r for r in corp.current_documents(raw).collect()}
    rows = raw.collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert set(got) == set(by_doc)
    for doc_id, rs in by_doc.items():
        best = max(rs, key=lambda r: (r.revision, r.fetched_at, (r.text is not None, r.text or "")))
        g = got[doc_id]
        assert (g.revision, g.fetched_at, g.text, g.feed) == (best.revision, best.fetched_at, best.text, best.feed)
        assert g.n_deliveries == len(rs)
        assert g.first_fetched_at == min(r.fetched_at for r in rs)


def test_repeats_change_only_counts(spark, odd):
    raw = read_table(spark, odd, "corpus_docs")
    once = {r.doc_id: r for r in corp.current_documents(raw).collect()}
    twice = {r.doc_id: r for r in corp.current_documents(raw.unionByName(raw)).collect()}
    for k, r in once.items():
        assert twice[k].n_deliveries == 2 * r.n_deliveries
        assert twice[k].text == r.text and twice[k].revision == r.revision


def test_upsert_is_incremental_and_rerunnable(spark, odd):
    raw = read_table(spark, odd, "corpus_docs")
    folder = scratch_path(spark, "current-test")
    first = raw.where(F.col("fetched_at") < F.lit(dt.datetime(2026, 7, 1)))
    rest = raw.where(F.col("fetched_at") >= F.lit(dt.datetime(2026, 7, 1)))
    corp.upsert_current(spark, first, folder, 1)
    corp.upsert_current(spark, rest, folder, 2)
    corp.upsert_current(spark, rest, folder, 2)
    merged = {r.doc_id: r for r in corp.read_current(spark, folder).collect()}
    direct = {r.doc_id: r for r in corp.current_documents(raw).collect()}
    assert merged.keys() == direct.keys()
    for k in direct:
        assert (merged[k].revision, merged[k].text, merged[k].n_deliveries) == (
            direct[k].revision, direct[k].text, direct[k].n_deliveries)


def _late_brute_force(rows, hours=48):
    out = {}
    for r in rows:
        earlier = [s.published_at for s in rows if s.fetched_at < r.fetched_at]
        base = max(earlier) if earlier else None
        out[r] = base is not None and r.published_at < base - dt.timedelta(hours=hours)
    return out


def test_lateness_brute_force(spark, odd):
    raw = read_table(spark, odd, "corpus_docs").select("doc_id", "revision", "published_at", "fetched_at").distinct()
    rows = raw.collect()
    expected = _late_brute_force(rows)
    got = corp.mark_late(raw).collect()
    assert len(got) == len(rows)
    for r in got:
        key = type(rows[0])(r.doc_id, r.revision, r.published_at, r.fetched_at)
        assert r.late == expected[key]
    assert any(expected.values())


def test_audit_accounts_for_every_row(spark, odd):
    raw = read_table(spark, odd, "corpus_docs")
    audit = corp.delivery_audit(raw)
    assert audit.agg(F.sum("n_copies")).first()[0] == raw.count()
    assert audit.count() == raw.select("doc_id", "revision").distinct().count()
    assert {r.status for r in audit.select("status").distinct().collect()} <= {"blank", "out_of_order", "ok"}


def test_frequent_words_are_cut_before_the_shuffle(spark, odd):
    top = text.token_frequency_top(spark, odd)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    rows = top.collect()
    assert rows and max(r["rank"] for r in rows) <= text.TOP_WORDS


def test_tasks_hold_little_text_however_much_there_is(spark):
    # Texts that compress to almost nothing, as often-repeated sentences do.
    docs = spark.range(200).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("revision"), F.lit("a").alias("feed"), F.lit("en").alias("lang"),
        F.lit("2026-01-01").cast("timestamp").alias("published_at"), F.lit("2026-01-02").cast("timestamp").alias("fetched_at"),
        F.repeat(F.lit("Good. "), 20_000).alias("text"))
    tasks = corp.current_documents(docs, ["text"]).groupBy(F.spark_partition_id()).agg(F.sum(F.length("text")).alias("n")).collect()
    assert sum(t.n for t in tasks) == 200 * 120_000
    assert max(t.n for t in tasks) < 4 * corp.TASK_TEXT_BYTES
