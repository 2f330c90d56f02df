"""Where jobs write their tables: quarantines, models, reports and winners."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from halyard.session import scratch_path


def job_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a new folder under the shared work folder."""
    return out_dir if out_dir is not None else scratch_path(spark, name)


def write_table(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``folder/name`` (replacing it) and return the stored table."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
