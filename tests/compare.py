"""Row-set comparison of Spark results with DuckDB results, tolerant to float rounding."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["corpus_docs", "doc_spans", "tagged_tokens", "point_lines", "knapsack_items", "run_configs",
          "population_snapshots", "lexicon_terms", "gazetteer", "word_forms", "documents", "pages",
          "lineitem", "embeddings", "part"]


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir, sql):
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
