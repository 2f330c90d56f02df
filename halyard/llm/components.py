"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.session import materialize


def linked_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node in it.

    Alternates two steps until nothing changes: every node sends its larger neighbours
    to the smallest node it knows, then every node hands its smaller neighbours on to the
    smallest of them. The number of rounds grows with the logarithm of the number of
    nodes. Minima are combined before the shuffle, and each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    a, b = F.col("a"), F.col("b")
    pairs = materialize(spark, links.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        step = materialize(spark, small.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        if step.count() == pairs.count() and step.exceptAll(pairs).isEmpty():
            return step.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                step.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        pairs = step
