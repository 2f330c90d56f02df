"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest hash of ``key``.

    A first cut by the hash alone leaves about four times as many rows. Without it every
    task would send ``most`` rows to the driver, which grows with the table.
    """
    place = F.shiftrightunsigned(F.xxhash64(key), 32)
    n = rows.count()
    if n > 4 * most:
        rows = rows.where(place < int(4 * most / n * 2**32))
    return rows.orderBy(place, key).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """doc_id, text and ``column`` of at most ``per_class`` labelled rows for each label, 0 and 1.

    The rows are chosen by a hash of their doc_id. The sample is small by construction, so
    it is broadcast and the documents are only filtered, never shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("labelled"), F.col(column).alias("label"))
    classes = [hashed_sample(known.where(F.col("label") == v), "labelled", per_class) for v in (0, 1)]
    chosen = classes[0].union(classes[1]).dropDuplicates(["labelled"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(
        "doc_id", "text", F.col("label").cast("int").alias(column))
