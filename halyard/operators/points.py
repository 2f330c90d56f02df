"""Labelled points from text lines ``label,f1 f2 ... fk``.

Parsing is a projection over the lines (split, regular-expression checks and
``try_cast``); the per-data-set feature width is one small aggregate. Lines that
cannot become points are kept with the first rule they fail, so parsing and
quarantine together account for every distinct line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.functions.text import trim_ws
from halyard.operators.joins import small_side

# An optional sign, digits with an optional point (at least one digit), an
# optional exponent.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

REASONS = ("no_comma", "bad_label", "bad_feature", "width")


def _finite(x: F.Column) -> F.Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _numbers(texts: F.Column) -> F.Column:
    """The values of valid number literals, else null (including non-finite values).

    They are read in a step of their own, since a check of each repeats what it checks.
    """
    read = F.transform(texts, lambda text: F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))
    return F.transform(read, lambda v: F.when(_finite(v), v))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``label``, ``features``, ``n_fields`` and ``_fail`` (first failed
    rule before the width check, or null)."""
    return checked_rows(lines.distinct())


def checked_rows(lines: DataFrame) -> DataFrame:
    """``checked_lines`` for rows that are each a line of their own, equal or not."""
    parts = F.split(F.col("line"), ",", -1)
    label_txt = trim_ws(parts.getItem(0))
    feat_txt = F.regexp_replace(F.get(parts, 1), r" +\z", "")
    fields = F.when(feat_txt == "", F.array().cast("array<string>")).otherwise(F.split(feat_txt, " ", -1))
    t = lines.select(
        *lines.columns,
        F.coalesce(F.instr(F.col("line"), ",") > 0, F.lit(False)).alias("_has_comma"),
        _numbers(F.array(label_txt))[0].alias("label"),
        _numbers(fields).alias("features"),
        F.size(fields).alias("_size"),  # counted before the numbers are read, which costs far more
    )
    ok_features = (F.col("_size") > 0) & F.forall("features", lambda x: x.isNotNull())
    fail = (
        F.when(~F.col("_has_comma"), F.lit("no_comma"))
        .when(F.col("label").isNull(), F.lit("bad_label"))
        .when(~ok_features, F.lit("bad_feature"))
    )
    return t.withColumn("_fail", fail).withColumn("n_fields", F.col("_size")).drop("_has_comma", "_size")


def dataset_widths(checked: DataFrame) -> DataFrame:
    """Per data set, the most common field count among otherwise-valid lines (smaller on ties)."""
    counts = checked.where(F.col("_fail").isNull()).groupBy("dataset", "n_fields").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("dataset").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("n_fields"))).alias("_b"))
    return best.select("dataset", F.col("_b.n_fields").cast("int").alias("width"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its ``reason`` (null for a valid point)."""
    return classify_checked(checked_lines(lines))


def classify_checked(checked: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """``classify_lines`` from the output of ``checked_lines`` (for example a stored copy,
    so that the lines are parsed once for both the widths and the final check).

    ``widths`` is a stored copy of their ``dataset_widths``, for callers that read the
    result several times; else each reading counts the widths again."""
    widths = small_side(dataset_widths(checked) if widths is None else widths)
    j = checked.join(widths, "dataset", "left")
    reason = F.coalesce(
        F.col("_fail"), F.when(F.col("n_fields") != F.col("width"), F.lit("width")))
    return j.withColumn("reason", reason)


def valid_points(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("line_id", "dataset", "label", "features")


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "dataset", "file_name", "line_no", "line", "reason")


def quality_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per data set: lines, repeats, valid points and rejects by reason, with the width."""
    raw = lines.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("line_id").alias("n_lines"))
    by_reason = classified.groupBy("dataset").agg(
        F.max("width").alias("width"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}") for r in REASONS],
    )
    return raw.join(by_reason, "dataset", "left").select(
        "dataset", F.col("width").cast("int"), "n_lines",
        (F.col("_rows") - F.col("n_lines")).alias("n_repeats"),
        "n_valid", *[f"n_{r}" for r in REASONS],
    )
