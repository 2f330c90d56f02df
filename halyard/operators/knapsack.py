"""Knapsack search inputs: run settings, problems, and scoring of bit strings.

Run settings arrive as properties text (``key=value`` lines). They are parsed per
row with array functions (no explode, no shuffle), with the standard defaults
for missing keys and a quarantine of runs whose values cannot be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.functions.text import WS

# Settings in checking order: (key, output column, kind, default).
SETTINGS = [
    ("numGenerations", "num_generations", "int", 1000),
    ("mutProb", "mut_prob", "float", 0.01),
    ("selectionPercentage", "selection_percentage", "float", 0.5),
    ("numPopulations", "num_populations", "int", 8),
    ("sizePop", "size_pop", "int", 1000),
    ("chromSize", "chrom_size", "int", 300),
    ("maxWeight_problem", "max_weight", "int", 157),
]

# An overweight selection scores minus this times its total weight.
PENALTY = 1000.0

_INT_PATTERN = r"\A[+-]?[0-9]+\z"
_FLOAT_PATTERN = r"\A[" + WS + r"]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[" + WS + r"]*\z"

_RANGES = {
    "num_generations": lambda v: v >= 0,
    "num_populations": lambda v: v >= 1,
    "size_pop": lambda v: v >= 1,
    "mut_prob": lambda v: (v >= 0) & (v <= 1),
    "selection_percentage": lambda v: (v >= 0) & (v <= 1),
    "max_weight": lambda v: v >= 0,
}


def _key_is(key: str):
    return lambda p: p["k"] == F.lit(key)


def _parse_value(raw: Column, kind: str) -> Column:
    if kind == "int":
        return F.when(raw.rlike(_INT_PATTERN), raw.try_cast("int"))
    trimmed = F.regexp_replace(raw, r"\A[" + WS + r"]+|[" + WS + r"]+\z", "")
    return F.when(raw.rlike(_FLOAT_PATTERN), trimmed.try_cast("float").cast("double"))


def parse_run_configs(runs: DataFrame) -> DataFrame:
    """Every run with typed settings, ``bad_key`` and ``bad_value`` (null when usable).

    Lines split at ``\\n``, ``\\r\\n`` or ``\\r``; a line counts when it is non-empty, does
    not start with ``#`` and contains ``=``. Keys and values are not trimmed; the
    last line for a key wins.
    """
    lines = F.split(F.col("properties"), r"\r\n|\r|\n", -1)
    kept = F.filter(lines, lambda l: (F.length(l) > 0) & ~l.startswith("#") & (F.instr(l, "=") > 0))
    pairs = F.transform(kept, lambda l: F.struct(
        F.substring_index(l, "=", 1).alias("k"), F.get(F.split(l, "=", 3), 1).alias("v")))
    t = runs.select("run_id", "problem_id", pairs.alias("_kv"))
    raw_cols, typed_cols = [], []
    for key, name, kind, default in SETTINGS:
        raw = F.try_element_at(F.filter("_kv", _key_is(key)), F.lit(-1))["v"]
        raw_cols.append(raw.alias(f"_raw_{name}"))
    t = t.select("run_id", "problem_id", *raw_cols)
    checks = []
    for key, name, kind, default in SETTINGS:
        raw = F.col(f"_raw_{name}")
        parsed = _parse_value(raw, kind)
        dflt = F.lit(default).cast("int" if kind == "int" else "double")
        value = F.when(raw.isNull(), dflt).otherwise(parsed)
        typed_cols.append(value.alias(name))
        rule = _RANGES.get(name)
        ok = value.isNotNull() if rule is None else F.coalesce(rule(value), F.lit(False))
        checks.append((key, raw, ok))
    t = t.select("run_id", "problem_id", *[f"_raw_{s[1]}" for s in SETTINGS], *typed_cols)
    bad_key = F.lit(None).cast("string")
    bad_value = F.lit(None).cast("string")
    for key, raw, ok in reversed(checks):
        bad_key = F.when(~ok, F.lit(key)).otherwise(bad_key)
        bad_value = F.when(~ok, raw).otherwise(bad_value)
    return t.select(
        "run_id", "problem_id", *[s[1] for s in SETTINGS],
        bad_key.alias("bad_key"), bad_value.alias("bad_value"),
    )


def valid_runs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad_key").isNull()).drop("bad_key", "bad_value")


def rejected_runs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad_key").isNotNull()).select("run_id", "problem_id", "bad_key", "bad_value")


def check_problems(items: DataFrame) -> DataFrame:
    """Every problem with ordered ``values``/``weights`` and ``reason`` (null when valid).

    One problem's items are gathered into one row; a problem is small (its item
    count is the length of every bit string scored against it).
    """
    d = items.distinct()
    g = d.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("item_id").alias("_ids"),
        F.min("item_id").alias("_lo"), F.max("item_id").alias("_hi"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("_null_v"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("_null_w"),
        F.count(F.when(F.col("weight") < 0, 1)).alias("_neg_w"),
        F.array_sort(F.collect_list(F.struct("item_id", "value", "weight"))).alias("_items"),
    )
    reason = (
        F.when((F.col("_lo") != 0) | (F.col("_hi") != F.col("n_items") - 1) | (F.col("_ids") != F.col("n_items")),
               F.lit("item_ids"))
        .when(F.col("_null_v") > 0, F.lit("null_value"))
        .when(F.col("_null_w") > 0, F.lit("null_weight"))
        .when(F.col("_neg_w") > 0, F.lit("negative_weight"))
    )
    values = F.transform("_items", lambda x: x["value"])
    weights = F.transform("_items", lambda x: x["weight"])
    return g.select(
        "problem_id", F.col("n_items").cast("int"), values.alias("values"), weights.alias("weights"),
        F.aggregate(values, F.lit(0.0), lambda a, x: a + x).alias("total_value"),
        F.aggregate(weights, F.lit(0.0), lambda a, x: a + x).alias("total_weight"),
        reason.alias("reason"),
    )


def valid_problems(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def weighted_sum(genes: Column, coeffs: Column) -> Column:
    """``sum_i coeffs[i] * genes[i]`` over two equally long arrays."""
    return F.aggregate(F.zip_with(genes, coeffs, lambda g, c: g.cast("double") * c), F.lit(0.0),
                       lambda a, x: a + x)


def knapsack_fitness(total_value: Column, total_weight: Column, capacity: Column) -> Column:
    """Total value when within capacity, else minus the penalty times the total weight."""
    return F.when(total_weight <= capacity, total_value).otherwise(-F.lit(PENALTY) * total_weight)


def value_weight_fitness(genes: Column, values: Column, weights: Column, capacity: Column) -> Column:
    """The alternative objective: sum of value x weight of chosen items, same penalty."""
    vw = F.zip_with(values, weights, lambda v, w: v * w)
    total_weight = weighted_sum(genes, weights)
    return F.when(total_weight <= capacity, weighted_sum(genes, vw)).otherwise(-F.lit(PENALTY) * total_weight)


def score(df: DataFrame, genes: str = "genes") -> DataFrame:
    """Add ``total_weight``, ``total_value``, ``fitness`` and ``feasible`` from ``values``,
    ``weights`` and ``max_weight`` columns."""
    w = weighted_sum(F.col(genes), F.col("weights"))
    v = weighted_sum(F.col(genes), F.col("values"))
    return (
        df.withColumn("total_weight", w).withColumn("total_value", v)
        .withColumn("fitness", knapsack_fitness(F.col("total_value"), F.col("total_weight"), F.col("max_weight")))
        .withColumn("feasible", F.col("total_weight") <= F.col("max_weight"))
    )


def custom_fitness(df: DataFrame, objective, genes: str = "genes") -> DataFrame:
    """Score every row with any objective written as a Column function of the genes
    (it may also use the row's ``values``, ``weights`` and ``max_weight``)."""
    return df.withColumn("fitness", objective(F.col(genes)))


def run_problems(runs: DataFrame, problems: DataFrame) -> DataFrame:
    """Valid runs joined to their valid problems: settings plus item vectors."""
    return runs.join(problems.select("problem_id", "n_items", "values", "weights"), "problem_id")


def check_snapshots(snapshots: DataFrame, runs: DataFrame, problems: DataFrame) -> DataFrame:
    """Distinct snapshot rows with their run's problem and ``reason`` (null when scorable)."""
    s = snapshots.distinct()
    rp = runs.join(
        problems.select("problem_id", "n_items", "values", "weights", F.lit(True).alias("_problem_ok")),
        "problem_id", "left").withColumn("_run_ok", F.lit(True))
    j = s.join(rp, "run_id", "left")
    reason = (
        F.when(F.col("_run_ok").isNull(), F.lit("run"))
        .when(F.col("_problem_ok").isNull(), F.lit("problem"))
        .when(F.col("genes").isNull(), F.lit("null_genes"))
        .when(F.size("genes") != F.col("n_items"), F.lit("length"))
        .when(~F.forall("genes", lambda g: g.isin(0, 1)), F.lit("bit"))
    )
    return j.withColumn("reason", reason).drop("_run_ok", "_problem_ok")
