"""Exact search of the highest inner products, with candidates ruled out by a pivot table.

The distances of every vector to many pivots are computed once and stored with it. For
a query and a candidate, each pivot gives a lower bound of their distance (triangle
inequality); the greatest of them bounds the inner product from above. Candidates are
evaluated in the order of their bounds, until no bound left reaches the k-th best score.

Queries are taken in blocks of bounded size. Each block goes to all tasks, which search
their own candidates; only the best k of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from halyard.session import materialize, ship_code

SCALE = 1024
K = 10
PIVOTS = 32
QUERY_BLOCK = 4096
AT_ONCE = 2048
EVERY = 100


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances; differences are summed directly, so that near pivots keep their precision."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots], axis=1)


def _with_pivot_table(spark: SparkSession, vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for w in np.unique(width):
                part = batch.filter(pa.array(width == w))
                table = _distances(_matrix(part.column("v"), w).astype(float), pivots[int(w)])
                ends = pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32))
                yield pa.record_batch([*(part.column(c) for c in ("vec_id", "width", "v")),
                                       pa.ListArray.from_arrays(ends, pa.array(table.ravel()))], ["vec_id", "width", "v", "d"])

    table = vectors.mapInArrow(run, "vec_id long, width int, v array<long>, d array<double>")
    return materialize(spark, table.withColumn("row", F.monotonically_increasing_id()), "pivot-table")


def best_of(query: np.ndarray, query_id: int, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(score, position) of the best k candidates, ties to the smaller id, evaluated in the order of ``bounds``."""
    order = np.argsort(-bounds, kind="stable")
    best_scores, best = np.empty(0, np.int64), np.empty(0, np.int64)
    for i in range(0, len(order), AT_ONCE):
        if len(best) == k and bounds[order[i]] < best_scores[-1]:
            break
        take = order[i:i + AT_ONCE]
        take = take[ids[take] != query_id]
        scores = np.concatenate([best_scores, vectors[take] @ query])
        found = np.concatenate([best, take])
        if len(scores) > 4 * k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, found = scores[scores >= least], found[scores >= least]
        top = np.lexsort((found, ids[found], -scores))[:k]
        best_scores, best = scores[top], found[top]
    return list(zip(best_scores.tolist(), best.tolist()))


def _searcher(queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], k: int):
    """queries: by width, the ids, vectors and pivot distances of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            out = []
            for w in np.unique(width):
                if int(w) not in queries:
                    continue
                part = batch.filter(pa.array(width == w))
                ids, rows, vectors = part.column("vec_id").to_numpy(), part.column("row").to_numpy(), _matrix(part.column("v"), w)
                table = _matrix(part.column("d"), part.column("d").value_lengths()[0].as_py())
                squares = (vectors.astype(float) ** 2).sum(1)
                # Floats multiply faster and are exact while every sum stays below 2^53.
                exact = w * float(np.abs(vectors).max(initial=0)) * max(np.abs(q).max(initial=0) for q in [queries[w][1]]) < 2.0 ** 53
                fast = vectors.astype(float) if exact else vectors
                for query_id, query, row in zip(*queries[int(w)]):
                    gap = np.abs(table - row).max(1)
                    length = float((query.astype(float) ** 2).sum())
                    bounds = (squares + length - gap * gap) / 2
                    bounds += 1e-9 * (squares + length) + 1e-6  # above any rounding error of the bound
                    q = query.astype(float) if exact else query
                    out += [(query_id, int(s), ids[i], rows[i]) for s, i in best_of(q, query_id, bounds, ids, fast, k)]
            if out:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], ["query_id", "score", "vec_id", "row"])
    return run


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    """The best k candidate rows of each query_id, each with its highest score."""
    once = hits.groupBy("query_id", "vec_id", "row").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id", "row")).alias("rank")
    return once.select("*", place).where(F.col("rank") <= k)


def usable(vector: Column) -> Column:
    """The vector has no null and no component that isn't a finite number."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def top_products(spark: SparkSession, vectors: DataFrame, k: int = K, every: int = EVERY) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding. Components x become floor(1024 x). Queries are
    the rows whose vec_id is divisible by ``every``; candidates are all rows with another
    vec_id and as many components. Returns query_id, rank from 1, vec_id and score, ties
    to the smaller vec_id; repeated candidate rows count once each. Repeated query rows are
    one query. So are rows with one vec_id and different vectors: a candidate's score is
    then its highest product with any of them. Rows with a null
    vec_id, a null vector or a component that is null or not finite take no part.
    """
    ship_code(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") > 0)).select(
        "vec_id", F.size("embedding").alias("width"), whole.alias("v"))
    by_width = Window.partitionBy("width").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = good.withColumn("n", F.row_number().over(by_width)).where(F.col("n") <= PIVOTS).collect()
    pivots = {w: np.array([r["v"] for r in chosen if r["width"] == w], dtype=float) for w in {r["width"] for r in chosen}}
    table = _with_pivot_table(spark, good, pivots)
    queries = materialize(spark, table.where(F.pmod("vec_id", F.lit(every)) == 0).select("vec_id", "width", "v", "d").distinct(), "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)) == b).collect()
        parts = {w: [r for r in block if r["width"] == w] for w in {r["width"] for r in block}}
        arrays = {w: (np.array([r["vec_id"] for r in rows]), np.array([r["v"] for r in rows], dtype=np.int64),
                      np.array([r["d"] for r in rows])) for w, rows in parts.items()}
        hits = table.mapInArrow(_searcher(arrays, k), "query_id long, score long, vec_id long, row long")
        found.append(materialize(spark, _ranked(hits, k), "top-products"))
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long, row long")
    for part in found:
        out = out.unionByName(part)
    # The vectors of one vec_id can lie in different blocks.
    return (_ranked(out, k) if blocks > 1 else out).select("query_id", "rank", "vec_id", "score")
