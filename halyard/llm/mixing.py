"""Mix the sources of a corpus to target weights by capped water-filling.

Every source has a weight and a size in words. The wanted total is shared out by
weight; a source never gets more than ``max_epochs`` times its size, and what a
clamped source leaves over goes to the others by weight until nobody is above the
limit. Documents then enter the mix once per whole repetition, and a seeded part of
them once more for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from halyard.llm.columns import nested, text_of, word_count
from halyard.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
DIGIT_BITS = 8
DIGITS = 3


def _order(seed: int, of: str = "") -> Column:
    """Seeded place of a document in its source's sampling order, a number of DIGITS digits."""
    mixed = F.xxhash64(F.lit(seed), F.col(f"{of}doc_id"), F.col(f"{of}text"))
    return F.shiftrightunsigned(mixed, 64 - DIGIT_BITS * DIGITS)


def _weighted_sources(spark: SparkSession, sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """source, source_size and weight; sources in code point order, null last, take the weights in turn.

    The rank is built from range partitions and their row counts, so that no task has to
    hold all sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    parts = materialize(spark, totals.repartitionByRange(F.col("source").asc_nulls_last())
                        .withColumn("part", F.spark_partition_id()), "mix-sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())
    rank = F.col("offset") + F.row_number().over(within) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = parts.join(offsets, "part").select(
        "source", "source_size", F.get(turn, F.pmod(rank, F.lit(len(weights))).cast("int")).alias("weight"))
    return materialize(spark, ranked, "mix-weights")


def _fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target``. Each round clamps the sources above their limit and raises the level for the rest.

    Only three sums leave Spark per round. A source once clamped stays clamped, so the
    level only rises and the rounds end.
    """
    limit = F.col("source_size") * float(max_epochs)
    wanted = share * float(sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    level = 0.0
    while True:
        clamped = limit <= level * F.col("weight")
        free, fixed = sources.agg(
            F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(clamped, limit)), F.lit(0.0))).first()
        if free <= 0 or (wanted - fixed) / free <= level:
            break
        level = (wanted - fixed) / free
    return sources.withColumn("target", F.least(limit, level * F.col("weight")))


def _cut_points(spark: SparkSession, sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``whole`` repetitions and ``cut``: documents ordered below ``cut`` enter once more.

    The cut is found digit by digit: a histogram of words over the next digit of the
    sampling order tells at which of its values the wanted extra words run out. A step
    aggregates to 256 rows a source at most, however many documents the source has.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    state = materialize(spark, targets.withColumn("whole", whole).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("cut")), "mix-cuts")
    for k in reversed(range(DIGITS)):
        above, digit = DIGIT_BITS * (k + 1), F.shiftrightunsigned("order", DIGIT_BITS * k).bitwiseAND(2**DIGIT_BITS - 1)
        goal = state.select(F.col("source").alias("s"), "cut", "left")
        bins = sizes.join(goal, F.col("source").eqNullSafe(F.col("s"))).where(
            F.shiftrightunsigned("order", above) == F.shiftrightunsigned("cut", above)).groupBy(
            "s", "left", digit.alias("digit")).agg(F.sum("size").alias("words"))
        bins = bins.withColumn("upto", F.sum("words").over(Window.partitionBy("s").orderBy("digit")))
        over = F.col("upto") > F.col("left")
        found = bins.groupBy("s").agg(
            F.min(F.when(over, F.col("digit"))).alias("digit"),
            F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("used"),
            F.min(F.when(over, F.col("upto"))).alias("next"))
        # The documents at the last digit itself enter if that comes nearer to the target.
        near = (F.col("next") - F.col("left") < F.col("left") - F.col("used")).cast("long") if k == 0 else F.lit(0)
        state = materialize(spark, state.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "weight", "target", "whole",
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            (F.col("cut") + F.coalesce(F.col("digit") * 2 ** (DIGIT_BITS * k) + near, F.lit(0))).cast("long").alias("cut"),
        ), "mix-cuts")
    return state


def _planned(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...], share: float, max_epochs: float,
             seed: int) -> DataFrame:
    """Per source: size, target, whole repetitions and cut."""
    sizes = materialize(spark, docs.select(
        "source", word_count(text_of("text")).alias("size"), _order(seed).alias("order")), "mix-sizes")
    return _cut_points(spark, sizes, _fill(_weighted_sources(spark, sizes, weights), share, max_epochs))


def _copies(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``row`` with its source's plan and ``copies``, the times that the document enters the mix."""
    plan = plan.select(F.col("source").alias("s"), "source_size", "target", "whole", "cut")
    df = nested(docs).withColumn("order", _order(seed, "row."))
    return df.join(plan, F.col("row.source").eqNullSafe(F.col("s"))).withColumn(
        "copies", (F.col("whole") + (F.col("order") < F.col("cut")).cast("long")).cast("long"))


def plan_mix(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """How much of every document the mix takes.

    Returns doc_id, size (words), source_size, target (words wanted from its source) and
    taken (words the mix takes, repetitions counted). Null texts have size 0; documents
    without a source are a source of their own, ranked last. The draw depends on the
    seed, doc_id and text only, so reruns agree and repeated rows share their fate. An
    empty table gives an empty result.
    """
    plan = _planned(spark, docs, weights, share, max_epochs, seed)
    size = word_count(text_of("row.text"))
    return _copies(docs, plan, seed).select("row.doc_id", size.alias("size"), "source_size", "target", "copies").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with all its columns."""
    plan = _planned(spark, docs, weights, share, max_epochs, seed)
    return _copies(docs, plan, seed).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
