"""Lookup tables are broadcast by their size in bytes."""

from pyspark.sql import functions as F

from halyard.operators.joins import small_side


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_few_wide_rows_are_not_broadcast(spark):
    keys = spark.range(100)
    wide = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 10_000))
    assert "strategy=broadcast" in _plan(keys.join(small_side(wide), "id"))
    assert "strategy=broadcast" not in _plan(keys.join(small_side(wide, max_bytes=100_000), "id"))


def test_empty_table_is_small(spark):
    assert small_side(spark.range(0)).count() == 0
