"""Laws of the whole-search queries on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from halyard.plans import search


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_population_top_equals_winner(spark, tiny):
    winners = {(r.run_id, r.island): r for r in search.knapsack_island_search(spark, tiny).collect()}
    final = search.evolve_population(spark, tiny)
    sizes = {(r.run_id, r.island): r["count"] for r in final.groupBy("run_id", "island").count().collect()}
    runs = {r.run_id: r for r in search.run_config_parse(spark, tiny).collect()}
    best = {}
    for r in final.collect():
        key = (r.run_id, r.island)
        if key not in best or (r.fitness, -r.ind_id) > (best[key].fitness, -best[key].ind_id):
            best[key] = r
        assert set(r.genes) <= {0, 1}
    assert winners.keys() == best.keys()
    for key, w in winners.items():
        assert sizes[key] == runs[key[0]].size_pop
        assert w.fitness == best[key].fitness and list(w.genes) == list(best[key].genes)
        assert w.feasible == (w.total_weight <= runs[key[0]].max_weight)


def test_resume_never_loses_the_best(spark, tiny):
    resumed = {(r.run_id, r.island): r for r in search.search_resume(spark, tiny).collect()}
    latest = {(r.run_id, r.island): r.fitness for r in search.best_per_island(spark, tiny).collect()}
    assert resumed
    for key, r in resumed.items():
        assert r.fitness >= latest[key]


def test_random_items_ranges(spark, tiny):
    items = search.random_knapsack_items(spark, tiny)
    runs = {r.run_id: r.chrom_size for r in search.run_config_parse(spark, tiny).collect()}
    counts = {r.run_id: r["count"] for r in items.groupBy("run_id").count().collect()}
    for run_id, size in runs.items():
        assert counts.get(run_id, 0) == max(size, 0)
    bad = items.where((F.col("value") < 0) | (F.col("value") >= 100) | (F.col("weight") < 0) | (F.col("weight") >= 10))
    assert bad.count() == 0


def test_initial_bits_are_fair(spark, data_root):
    pop = search.init_population(spark, os.path.join(data_root, "sf0.01"))
    ones = pop.select(F.aggregate("genes", F.lit(0), lambda a, g: a + g.cast("int")).alias("o"),
                      F.size("genes").alias("n")).agg(F.sum("o"), F.sum("n")).first()
    assert ones[1] >= 100_000 and abs(ones[0] / ones[1] - 0.5) <= 0.01
