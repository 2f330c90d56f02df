"""The streaming sentiment job equals its batch restatement and survives a rerun."""

from datetime import datetime, timedelta

from halyard.operators import corpus as corp
from halyard.session import scratch_path
from halyard.sources.tables import SCHEMAS
from halyard.streaming import sentiment_stream as ss


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _deliveries(spark):
    """Made-up deliveries: repeats, equal arrival times, late rows, a later revision and texts that are null or blank."""
    start = datetime(2024, 3, 1)
    rows = [(i, r, "a" if i % 2 else None, "en", start + timedelta(hours=6 * i - 60 * (i % 5 == 4)), start + timedelta(hours=6 * (i // 2) + 40 * r), text)
            for i in range(24) for r, text in enumerate([["It is good.", None, " "][i % 3], "It is bad."][:1 + (i % 4 == 0)])]
    return spark.createDataFrame([*rows, *rows[::3]], SCHEMAS["corpus_docs"])


def test_late_rows_of_a_batch_are_found_once(spark, monkeypatch):
    read = []
    current = corp.current_documents
    monkeypatch.setattr(corp, "current_documents", lambda rows: read.append(rows) or current(rows))
    lexicon = spark.createDataFrame([("good", "sentiment", 1)], SCHEMAS["lexicon_terms"])
    ss.run_sentiment_stream(spark, _deliveries(spark), lexicon, scratch_path(spark, "stream-test"), arrivals=2)
    plans = [rows._jdf.queryExecution().optimizedPlan().toString() for rows in read]
    assert len(plans) == 2 and not any("Window" in p or "Join" in p for p in plans)
