"""Plain text files that are named by their folder and file name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _decoded(text: Column) -> Column:
    """Percent-encoding undone; a plus sign stands for itself. Text that isn't encoded stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of all files in the folders under ``folder``: folder, file_name and value.

    Lines end at \\n, \\r or \\r\\n. Characters that a path can't hold, or that would hide a file
    (a leading dot or underscore), may be percent-encoded in its name; the names come back as
    they were. Large files are read in parts by several tasks.
    """
    # The path comes as an address, in which Spark has encoded the file's own name once more.
    parts = F.split(F.col("_metadata.file_path"), "/")
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(*[_decoded(_decoded(F.element_at(parts, i))).alias(name) for i, name in ((-2, "folder"), (-1, "file_name"))], "value")
