"""Feature selection by island search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators import evolve as ev
from halyard.operators.moments import product_sums
from halyard.operators.numbering import numbered
from halyard.operators.points import valid_points
from halyard.operators.tuning import subset_errors, subset_objective
from halyard.plans.regression import _classified
from halyard.plans.search import SEED
from halyard.session import materialize, scratch_path


def feature_subset_search(spark: SparkSession, data_dir: str, objective: Callable = subset_objective, islands: int = 8, island_size: int = 1000,
                          rounds: int = 1001, fraction: float = 0.5, mut_prob: float = 0.01, table_dir: str | None = None) -> DataFrame:
    """For each data set, the half of its features with the least squared error, found by the island search.

    The points are read once, for their sums of products. ``objective(genes, means, ones, most)``
    scores a 0/1 matrix with one row per choice of features: ``means`` has the mean products of
    label and features, row by row, and ``most`` is half the number of features. Data sets
    with no more points than features are left out.
    """
    sums = product_sums(valid_points(_classified(spark, data_dir))).where(F.col("n") > F.col("width"))
    width = F.col("width")
    datasets = numbered(spark, sums.withColumnRenamed("n", "n_points"), ["dataset"]).select(
        F.col("place").alias("run_id"), "dataset", "n_points", "width", width.alias("n_items"),
        F.transform("sums", lambda x: x / F.col("n_points")).alias("values"), F.array_repeat(F.lit(1.0), width).alias("weights"),
        F.ceil(width / 2).cast("int").alias("max_weight"), F.lit(islands).alias("num_populations"), F.lit(island_size).alias("size_pop"),
        F.lit(rounds).alias("rounds"), F.lit(fraction).alias("selection_percentage"), F.lit(mut_prob).alias("mut_prob"))
    datasets = materialize(spark, datasets, "feature-sums")
    nothing = F.lit(None).cast("double")
    first = ev.random_individuals(datasets, SEED).select("run_id", "island", "ind_id", "genes", nothing.alias("fitness"),
                                                         nothing.alias("total_weight"), F.lit(0).alias("round_done"))
    final = ev.evolve_grouped(spark, first, datasets, SEED, table_dir or scratch_path(spark, "feature-search"), objective=objective)
    best = final.groupBy("run_id").agg(F.min_by("genes", F.struct(-F.col("fitness"), "island", "ind_id")).alias("genes"))

    @F.pandas_udf("struct<mse:double,mse_all:double>")
    def errors(genes: pd.Series, means: pd.Series) -> pd.DataFrame:
        pairs = [subset_errors(np.stack([g, np.ones(len(g))]), m) for g, m in zip(genes, means)]
        return pd.DataFrame(pairs, columns=["mse", "mse_all"])

    n_chosen = F.aggregate("genes", F.lit(0), lambda n, g: n + g)
    return best.join(datasets, "run_id").select(
        "dataset", "n_points", "width", "genes", n_chosen.alias("n_chosen"), errors("genes", "values").alias("e")).select(
        "dataset", "n_points", "width", "genes", "n_chosen", "e.*")
