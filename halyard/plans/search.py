"""Knapsack island-search queries: settings, problems, scoring, operators, whole runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions import draws as dr
from halyard.operators import evolve as ev
from halyard.operators import knapsack as ks
from halyard.operators import population as popops
from halyard.operators.numbering import numbered
from halyard.operators.optimum import best_totals
from halyard.plans.sinks import job_folder, write_table
from halyard.session import materialize, scratch_path
from halyard.sources import read_table

# Seed of every random draw made by the search queries.
SEED = 2026


def _parsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.parse_run_configs(read_table(spark, data_dir, "run_configs"))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.valid_runs(_parsed_runs(spark, data_dir))


def _checked_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.check_problems(read_table(spark, data_dir, "knapsack_items"))


def _problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.valid_problems(_checked_problems(spark, data_dir))


def _checked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.check_snapshots(read_table(spark, data_dir, "population_snapshots"),
                              _runs(spark, data_dir), _problems(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.score(_checked_snapshots(spark, data_dir).where(F.col("reason").isNull()))


def run_config_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed search settings of every usable run, with the standard defaults.

    Runs that cannot be used go to the quarantine table ``out_dir/run_rejects``
    with the first offending key and its value.
    """
    folder = job_folder(spark, out_dir, "run-configs")
    parsed = write_table(spark, _parsed_runs(spark, data_dir), folder, "parsed_runs")
    write_table(spark, ks.rejected_runs(parsed), folder, "run_rejects")
    return ks.valid_runs(parsed)


def run_config_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose settings cannot be used, with the first offending key and its value."""
    return ks.rejected_runs(_parsed_runs(spark, data_dir))


def knapsack_problems(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid knapsack problems with their item values and weights as ordered vectors.

    Invalid problems go to the quarantine table ``out_dir/problem_rejects``.
    """
    folder = job_folder(spark, out_dir, "problems")
    checked = write_table(spark, _checked_problems(spark, data_dir), folder, "checked_problems")
    write_table(spark, checked.where(F.col("reason").isNotNull()).select("problem_id", "n_items", "reason"),
                folder, "problem_rejects")
    return ks.valid_problems(checked)


def knapsack_problem_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid knapsack problems with the reason."""
    return _checked_problems(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "problem_id", "n_items", "reason")


def knapsack_fitness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scorable saved individual with total weight, total value, fitness, feasibility.

    Unscorable snapshot rows go to the quarantine table ``out_dir/snapshot_rejects``.
    """
    folder = job_folder(spark, out_dir, "fitness")
    lean = _checked_snapshots(spark, data_dir).select(
        "run_id", "generation", "island", "ind_id", "genes", "problem_id", "max_weight", "reason")
    checked = write_table(spark, lean, folder, "checked_snapshots")
    write_table(spark, checked.where(F.col("reason").isNotNull()).select(
        "run_id", "generation", "island", "ind_id", "reason", F.size("genes").alias("genes_length")),
        folder, "snapshot_rejects")
    vectors = _problems(spark, data_dir).select("problem_id", "values", "weights")
    scorable = checked.where(F.col("reason").isNull()).join(vectors, "problem_id")
    return ks.score(scorable).select(
        "run_id", "generation", "island", "ind_id", "total_weight", "total_value", "fitness", "feasible")


def value_weight_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative objective (value x weight of chosen items) for every scorable individual."""
    s = _checked_snapshots(spark, data_dir).where(F.col("reason").isNull())
    fit = ks.value_weight_fitness(F.col("genes"), F.col("values"), F.col("weights"), F.col("max_weight"))
    return s.select("run_id", "generation", "island", "ind_id", fit.alias("fitness"))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved individuals that cannot be scored, with the first reason."""
    return _checked_snapshots(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "run_id", "generation", "island", "ind_id", "reason", F.size("genes").alias("genes_length"))


def generation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, saved generation and island: size, feasible count, mean, best, total positive."""
    s = _scored(spark, data_dir)
    return s.groupBy("run_id", "generation", "island").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("feasible"), 1)).alias("n_feasible"),
        F.avg("fitness").alias("mean_fitness"),
        F.max("fitness").alias("max_fitness"),
        F.coalesce(F.sum(F.when(F.col("fitness") > 0, F.col("fitness"))), F.lit(0.0)).alias("total_positive"),
    )


def population_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every scored individual within its saved island population."""
    r = popops.rank(_scored(spark, data_dir), ["run_id", "generation", "island"])
    return r.select("run_id", "generation", "island", "ind_id", "fitness", F.col("rank").cast("int"), "n")


def _generation_bounds(scored: DataFrame) -> DataFrame:
    """Greatest and smallest scored generation per run: one small row per run, made by
    a partial aggregate, so a run with very many saved rows never sits in one task."""
    return scored.groupBy("run_id").agg(
        F.max("generation").alias("_g_hi"), F.min("generation").alias("_g_lo"))


def _at_latest(scored: DataFrame) -> DataFrame:
    bounds = _generation_bounds(scored)
    return scored.join(bounds, "run_id").where(F.col("generation") == F.col("_g_hi")).drop("_g_hi", "_g_lo")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked latest population of every island, with ``k`` and the run's settings."""
    r = popops.rank(_at_latest(_scored(spark, data_dir)))
    return r.withColumn("k", popops.parent_count(F.col("n"), F.col("selection_percentage")))


def best_per_island(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best individual of each island in each run's latest saved generation."""
    return _latest(spark, data_dir).where(F.col("rank") == 1).select(
        "run_id", "generation", "island", "ind_id", "genes", "fitness", "feasible")


def island_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection and mutation strategy of every island of every valid run."""
    return popops.island_strategies(_runs(spark, data_dir))


def _next_round() -> F.Column:
    return F.col("generation") + 1


def select_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best k of each island's latest population."""
    return popops.select_top(_latest(spark, data_dir)).select("run_id", "island", "slot", "ind_id", "fitness")


def select_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly k distinct random individuals of each island's latest population."""
    return popops.select_random(_latest(spark, data_dir), SEED, _next_round()).select(
        "run_id", "island", "slot", "ind_id", "fitness")


def select_clone_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """k copies of each island's best individual."""
    return popops.select_clone_best(_latest(spark, data_dir)).select(
        "run_id", "island", "slot", "ind_id", "fitness")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return popops.pair_parents(popops.select_top(_latest(spark, data_dir)), carry=("genes",))


def pair_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive selected parents paired; an odd last parent has no mate."""
    return _pairs(spark, data_dir).select(
        "run_id", "island", "slot", "ind_id", "pair", F.col("mate_slot").cast("int"), "mate_ind_id")


def _crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.score(popops.crossover(_pairs(spark, data_dir), SEED, _next_round()))


def crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """One child per selected parent: tails swapped at the pair's random cut."""
    return _crossed(spark, data_dir).select("run_id", "island", "slot", "cut", "genes", "fitness", "total_weight")


def mutate_one_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossed children with at most one flipped bit (probability 1 - mutProb)."""
    crossed = _crossed(spark, data_dir).drop("total_weight", "total_value", "fitness", "feasible")
    mutated = ks.score(popops.mutate_one_point(crossed, SEED, _next_round(), F.col("mut_prob")))
    return mutated.select("run_id", "island", "slot", "flipped_pos", "genes", "fitness", "total_weight")


def _replacement_inputs(spark: SparkSession, data_dir: str):
    s = _scored(spark, data_dir)
    s = s.join(_generation_bounds(s), "run_id").where(F.col("_g_hi") > F.col("_g_lo"))
    latest = popops.rank(s.where(F.col("generation") == F.col("_g_hi"))).withColumn(
        "k", popops.parent_count(F.col("n"), F.col("selection_percentage")))
    ks_per_island = latest.select("run_id", "island", "k").distinct()
    children = s.where(F.col("generation") == F.col("_g_lo")).join(ks_per_island, ["run_id", "island"]).where(
        F.col("ind_id") < F.col("k"))
    cols = ["run_id", "island", "ind_id", "fitness", "generation"]
    return latest.select(*cols), children.select(*cols)


def replace_elitist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best n of children plus incumbents per island; incumbents win ties."""
    inc, ch = _replacement_inputs(spark, data_dir)
    return popops.replace_elitist(inc, ch).select("run_id", "island", "source", "ind_id", "fitness")


def replace_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst m incumbents of each island replaced by all m children."""
    inc, ch = _replacement_inputs(spark, data_dir)
    return popops.replace_worst(inc, ch).select("run_id", "island", "source", "ind_id", "fitness")


def replace_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """m random incumbents of each island replaced by all m children."""
    inc, ch = _replacement_inputs(spark, data_dir)
    return popops.replace_random(inc, ch, SEED, F.col("generation") + 1).select(
        "run_id", "island", "source", "ind_id", "fitness")


def _search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.run_problems(_runs(spark, data_dir), _problems(spark, data_dir))


def init_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial islands of fair random bit strings of every valid run, scored."""
    return ev.init_population(_search_runs(spark, data_dir), SEED).select(*ev.POP_COLUMNS)


def random_knapsack_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random problem of chromSize items per valid run: values in [0, 100), weights in [0, 10)."""
    runs = ev.spread(_runs(spark, data_dir), "run_id")
    items = runs.select("run_id", F.explode(
        F.when(F.col("chrom_size") > 0, F.sequence(F.lit(0), F.col("chrom_size") - 1))
        .otherwise(F.array().cast("array<int>"))).alias("item_id"))
    return items.select(
        "run_id", F.col("item_id").cast("int"),
        (dr.uniform(SEED, dr.ITEM_VALUE, F.col("run_id"), F.col("item_id")) * 100).alias("value"),
        (dr.uniform(SEED, dr.ITEM_WEIGHT, F.col("run_id"), F.col("item_id")) * 10).alias("weight"),
    )


def _final_population(spark: SparkSession, runs: DataFrame, table_dir: str | None,
                      block: int | None = None) -> DataFrame:
    settings = ev.island_settings(runs)
    init = ev.init_population(runs, SEED).select(*ev.POP_COLUMNS).withColumn("round_done", F.lit(0))
    table_dir = table_dir or scratch_path(spark, "search")
    return ev.evolve_grouped(spark, init, settings, SEED, table_dir, block)


def _winners(final: DataFrame, runs: DataFrame) -> DataFrame:
    best = ev.best_of_islands(final).join(runs.select("run_id", "max_weight"), "run_id")
    return best.select("run_id", "island", "genes", "fitness", "total_weight",
                       (F.col("total_weight") <= F.col("max_weight")).alias("feasible"))


def knapsack_island_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole search job: evolve every valid run's islands and report each island's best.

    Under ``out_dir`` it writes the run and problem quarantines (``run_rejects``,
    ``problem_rejects``), the saved populations of every block of rounds
    (``populations``; a rerun with the same folder resumes from the last one) and
    the winners table (``winners``), which is returned.
    """
    folder = job_folder(spark, out_dir, "island-search")
    runs = run_config_parse(spark, data_dir, folder)
    problems = knapsack_problems(spark, data_dir, folder)
    search_runs = ks.run_problems(runs, problems)
    final = _final_population(spark, search_runs, os.path.join(folder, "populations"))
    return write_table(spark, _winners(final, search_runs), folder, "winners")


def evolve_population(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The final population of every island after all rounds of the search."""
    runs = _search_runs(spark, data_dir)
    return _final_population(spark, runs, table_dir).select(*ev.POP_COLUMNS)


def part_items(spark: SparkSession, data_dir: str, n_items: int) -> DataFrame:
    """The first ``n_items`` parts by key as items: weight = size, value = price in cents.

    Parts without a size of 0 or more, or without a finite price, are passed over.
    """
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_size", "p_retailprice")
    price = F.col("p_retailprice")
    usable = (F.col("p_size") >= 0) & price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    first = parts.where(usable).orderBy("p_partkey").limit(n_items)
    w = Window.orderBy("p_partkey")
    return first.select(
        (F.row_number().over(w) - 1).cast("int").alias("item_id"),
        F.round(F.col("p_retailprice") * 100).alias("value"),
        F.col("p_size").cast("double").alias("weight"),
    )


def part_knapsack_search(spark: SparkSession, data_dir: str, n_items: int = 12, capacity: int = 157,
                         islands: int = 8, island_size: int = 1000, rounds: int = 1001,
                         fraction: float = 0.5, mut_prob: float = 0.01,
                         table_dir: str | None = None) -> DataFrame:
    """Island search on a knapsack made of the first parts; one winner per island."""
    items = ks.valid_problems(ks.check_problems(
        part_items(spark, data_dir, n_items).withColumn("problem_id", F.lit(0).cast("long"))))
    run = spark.createDataFrame(
        [(0, 0, rounds - 1, float(mut_prob), float(fraction), islands, island_size, capacity)],
        "run_id long, problem_id long, num_generations int, mut_prob double, selection_percentage double, "
        "num_populations int, size_pop int, max_weight int")
    runs = ks.run_problems(run, items)
    return _winners(_final_population(spark, runs, table_dir), runs).drop("run_id")


def search_resume(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Restart runs from their latest saved generation and finish the remaining rounds."""
    scored = _at_latest(_scored(spark, data_dir))
    start = scored.select(*ev.POP_COLUMNS, F.col("generation").alias("round_done"))
    runs = _search_runs(spark, data_dir).join(start.select("run_id").distinct(), "run_id", "left_semi")
    settings = ev.island_settings(runs)
    table_dir = table_dir or scratch_path(spark, "resume")
    final = ev.evolve_grouped(spark, start, settings, SEED, table_dir)
    resumed = start.groupBy("run_id").agg(F.max("round_done").alias("resumed_from"))
    return _winners(final, runs).join(resumed, "run_id").select(
        "run_id", "island", F.col("resumed_from").cast("int"), "genes", "fitness", "total_weight", "feasible")


def run_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every run's best individual over all islands beside the exact optimum of its problem, closest first.

    Runs the island search first (see ``knapsack_island_search`` for what it writes).
    """
    winners = knapsack_island_search(spark, data_dir, out_dir)
    order = F.struct(-F.col("fitness"), F.col("island"))
    best = winners.groupBy("run_id").agg(F.min_by(F.struct("island", "genes", "fitness", "total_weight", "feasible"), order).alias("b"))
    runs = materialize(spark, _search_runs(spark, data_dir), "search-runs")
    scored = best.select("run_id", "b.*").join(
        runs.select("run_id", "problem_id", "max_weight"), "run_id").join(best_totals(runs), ["problem_id", "max_weight"])
    gap = F.col("optimum") - F.col("fitness")
    share = F.when(gap == 0, 0.0).when(F.col("optimum") != 0, gap / F.col("optimum"))
    scored = scored.select("run_id", "problem_id", "island", "genes", "fitness", "total_weight", "feasible", "optimum",
                           gap.alias("gap"), share.alias("gap_share"))
    return numbered(spark, scored, [F.asc_nulls_last("gap_share"), "run_id"]).withColumn("place", F.col("place") + 1).drop("n")


MIXED, TOP_ONLY = popops.STRATEGIES, [("top", "one_point")]


def search_comparison(spark: SparkSession, data_dir: str, strategy_lists: dict[str, ev.Strategies] | None = None,
                      replacements: tuple[str, ...] = ("elitist", "worst", "random"), table_dir: str | None = None) -> DataFrame:
    """Every run searched once with each pair of a strategy list and a replacement rule, all in one job.

    Returns the best individual of each search, and its place among those of the run.
    """
    lists = strategy_lists or {"mixed": MIXED, "top": TOP_ONLY}
    for strategies in lists.values():
        for rule in replacements:
            ev.check_rules(strategies, rule)
    rules = F.array(*[F.struct(F.lit(name).alias("name"), ev.strategy_list(s).alias("strategies"), F.lit(rule).alias("replacement"))
                      for name, s in lists.items() for rule in replacements])
    runs = _search_runs(spark, data_dir).select("*", F.explode(rules).alias("rule")).select("*", "rule.*").drop("rule")
    # Each search is a run of its own, with its own number.
    searches = numbered(spark, runs.withColumnRenamed("run_id", "of_run"), ["of_run", "name", "replacement"]).withColumnRenamed("place", "run_id")
    final = _final_population(spark, searches, table_dir)
    best = final.groupBy("run_id").agg(F.min_by(F.struct("genes", "fitness", "total_weight"), F.struct(-F.col("fitness"), "island", "ind_id")).alias("b"))
    rows = searches.select("run_id", "of_run", "name", "replacement", "max_weight").join(best, "run_id")
    place = F.rank().over(Window.partitionBy("of_run").orderBy(F.desc("b.fitness")))
    return rows.select(F.col("of_run").alias("run_id"), F.col("name").alias("strategies"), "replacement", "b.*",
                       (F.col("b.total_weight") <= F.col("max_weight")).alias("feasible"), place.alias("place"))
