"""Replay a stored table as a stream of arriving files."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.sources import versioned


def replay(spark: SparkSession, rows: DataFrame, order: str, folder: str, handle: Callable[[DataFrame, int], None], steps: int) -> None:
    """Let ``rows`` arrive in ``steps`` parts by the column ``order``, and call ``handle(batch, batch_id)`` on what is new each time.

    Rows with equal ``order`` arrive together. A part is written by all tasks as any number of
    files, which one micro-batch then reads. Parts that have arrived are not written again, and
    the stream's checkpoint remembers what was read, so a stopped replay goes on where it was;
    ``handle`` may get its last batch once more, under the same number.
    """
    plan, arrived, source = (os.path.join(folder, name) for name in ("plan", "arrived", "arrivals"))
    parts = rows.select(order).repartitionByRange(steps, order).groupBy(F.spark_partition_id().alias("part")).agg(
        F.min(order).alias("first"), F.max(order).alias("last"))
    versioned.write_version(spark, parts, plan, 0)
    for i, part in enumerate(versioned.read_version(spark, plan, 0).orderBy("first").collect()):
        if not versioned.is_committed(spark, arrived, i):
            rows.where(F.col(order).between(part["first"], part["last"])).write.mode("overwrite").parquet(os.path.join(source, f"step={i:06d}"))
            versioned.write_version(spark, spark.range(1), arrived, i)
        stream = spark.readStream.schema(T.StructType([*rows.schema.fields, T.StructField("step", T.IntegerType())])).parquet(source)
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(
            availableNow=True).start().awaitTermination()
