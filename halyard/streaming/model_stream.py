"""Linear models that are kept up to date as files of points arrive.

Every file is predicted by the model of all earlier files before it is learned from. The
least-squares model follows from sums of products, so the state is one small matrix per data
set, and a batch of many files gives what the same files give one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators import points as pt
from halyard.operators.joins import small_side
from halyard.operators.moments import product_sums, squared_error
from halyard.plans.sinks import write_table
from halyard.session import materialize, scratch_path
from halyard.sources import read_table, versioned
from halyard.streaming.arrivals import replay

STEPS = 4

# Below this least eigenvalue, features scaled to length 1 count as dependent on each other.
DEPENDENT = 1e-12

SUMS = "dataset string, file_name string, n long, width int, sums array<double>"
# A row without a file name is the state of its data set after the batch.
TESTED = SUMS + ", n_before long, mse_before double, mse double, weights array<double>"


def least_squares(sums: np.ndarray) -> np.ndarray | None:
    """Weights of least squared error without intercept; None if several models are equally good."""
    products, with_label = sums[1:, 1:], sums[1:, 0]
    length = np.sqrt(np.diag(products))
    if not length.all():
        return None
    scaled = products / np.outer(length, length)
    if np.linalg.eigvalsh(scaled)[0] < DEPENDENT:
        return None
    return np.linalg.solve(scaled, with_label / length) / length


def _test_then_learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by data set and file, the earlier state first; only one data set's sums are held."""
    columns = [c.split()[0] for c in TESTED.split(", ")]
    dataset, n, total = None, 0, np.zeros((1, 1))

    def model() -> np.ndarray | None:
        return least_squares(total) if n >= 2 * (len(total) - 1) and n else None

    def state() -> tuple:
        return dataset, None, n, len(total) - 1, total.ravel(), None, None, None, model()

    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            sums = np.asarray(r.sums, dtype=float).reshape(r.width + 1, -1)
            if r.dataset != dataset:
                if dataset is not None:
                    rows.append(state())
                dataset, n, total = r.dataset, 0, np.zeros_like(sums)
            if r.file_name is not None:
                w = model()
                errors = (None, None) if w is None else (squared_error(total, w) / n, squared_error(sums, w) / r.n)
                rows.append((dataset, r.file_name, r.n, r.width, None, n, *errors, None))
            n, total = n + r.n, total + sums
        yield pd.DataFrame(rows, columns=columns)
    if dataset is not None:
        yield pd.DataFrame([state()], columns=columns)


def _learner(spark: SparkSession, widths: DataFrame, table_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if versioned.is_committed(spark, table_dir, batch_id):
            return
        valid = pt.checked_lines(batch.select("line_id", "dataset", "file_name", "line_no", "line")).where("_fail is null")
        points = valid.join(widths, "dataset").where("n_fields = width")
        # Sums are kept per data set and file: both names together are the key.
        key = F.to_json(F.struct("dataset", "file_name"))
        sums = product_sums(points.select(key.alias("dataset"), "label", "features")).withColumn(
            "key", F.from_json("dataset", "dataset string, file_name string")).select("key.*", "n", "width", "sums")
        previous = versioned.latest_version(spark, table_dir, below=batch_id)
        if previous is not None:
            sums = sums.unionByName(versioned.read_version(spark, table_dir, previous).where("file_name is null").select(*sums.columns))
        tested = sums.repartition("dataset").sortWithinPartitions("dataset", "file_name").mapInPandas(_test_then_learn, TESTED)
        versioned.write_version(spark, tested, table_dir, batch_id)
    return handle


def follow_models(spark: SparkSession, lines: DataFrame, folder: str, steps: int = STEPS) -> DataFrame:
    """Stream labelled ``lines`` in the order of their files; one row per data set and file with a point.

    ``mse_before`` is the error of the model of all earlier files on their points, ``mse`` that
    on the file's own. Both are null while there are fewer than two points a feature, or while
    several models fit equally well. The latest models are written to ``folder/models``.
    Calling it again with the same ``folder`` goes on after a stop. An empty table gives no rows.
    """
    table_dir = os.path.join(folder, "tested")
    widths = small_side(materialize(spark, pt.dataset_widths(pt.checked_lines(lines)), "widths"))
    replay(spark, lines, "file_name", folder, _learner(spark, widths, table_dir), steps)
    versions = versioned.committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], "dataset string, file_name string, n_before long, n_points long, mse_before double, mse double")
    write_table(spark, versioned.read_version(spark, table_dir).where("file_name is null").select(
        "dataset", F.col("n").alias("n_points"), "weights"), folder, "models")
    return spark.read.parquet(*[versioned.version_path(table_dir, v) for v in versions]).where("file_name is not null").select(
        "dataset", "file_name", "n_before", F.col("n").alias("n_points"), "mse_before", "mse")


def regression_stream_eval(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Test every arriving file of points on the model of the earlier ones, then learn from it."""
    return follow_models(spark, read_table(spark, data_dir, "point_lines"), folder or scratch_path(spark, "model-stream"))
