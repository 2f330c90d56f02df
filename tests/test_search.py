"""Knapsack scoring, population operators, draws and the island search."""

import collections
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from halyard.operators import knapsack as ks
from halyard.operators import population as popops

VALUES = [4500.0, 5700.0, 2250.0, 1100.0, 6700.0]
WEIGHTS = [4.0, 5.0, 2.0, 1.0, 6.0]


def _problem(spark):
    items = spark.createDataFrame([(0, i, v, w) for i, (v, w) in enumerate(zip(VALUES, WEIGHTS))],
                                  "problem_id long, item_id int, value double, weight double")
    return ks.valid_problems(ks.check_problems(items))


def test_fitness_of_all_bit_strings(spark):
    prob = _problem(spark).withColumn("max_weight", F.lit(8))
    genes = [list(b) for b in itertools.product([0, 1], repeat=5)]
    pop = spark.createDataFrame([(i, g) for i, g in enumerate(genes)], "ind_id long, genes array<tinyint>")
    scored = {r.ind_id: r for r in ks.score(pop.crossJoin(prob)).collect()}
    best = max(scored.values(), key=lambda r: r.fitness)
    assert best.fitness == 9050.0 and list(genes[best.ind_id]) == [0, 1, 1, 1, 0]
    assert sum(r.feasible for r in scored.values()) == 15
    by_genes = {tuple(genes[k]): r.fitness for k, r in scored.items()}
    assert by_genes[(1, 1, 0, 0, 0)] == -9000.0 and by_genes[(0, 0, 1, 0, 1)] == 8950.0
    assert by_genes[(1, 1, 1, 1, 1)] == -18000.0 and by_genes[(0, 0, 0, 0, 0)] == 0.0


def test_problem_validation(spark):
    items = spark.createDataFrame(
        [(1, 0, 1.0, 1.0), (1, 2, 1.0, 1.0), (2, 0, None, 1.0), (3, 0, 1.0, -1.0), (4, 0, 1.0, 1.0), (4, 0, 1.0, 1.0)],
        "problem_id long, item_id int, value double, weight double")
    reasons = {r.problem_id: r.reason for r in ks.check_problems(items).collect()}
    assert reasons == {1: "item_ids", 2: "null_value", 3: "negative_weight", 4: None}


def test_run_config_parsing(spark):
    # Made-up properties texts for the test.
    props = [
        (1, "numGenerations=5\nmutProb=0.7\nselectionPercentage=0.7\nsizePop=10"),
        (2, "# c\r\nnumGenerations =  50\r\nsizePop=fifty\r\n"),
        (3, "numGenerations=10\nnumGenerations=-5"),
        (4, "mutProb= 0.25 \nmaxWeight_problem=1e3\nchromSize=-5"),
        (5, "numPopulations=0"),
    ]
    runs = spark.createDataFrame([(r, r * 10, None, p) for r, p in props],
                                 "run_id long, problem_id long, submitted_at timestamp, properties string")
    parsed = {r.run_id: r for r in ks.parse_run_configs(runs).collect()}
    assert parsed[1].bad_key is None and parsed[1].selection_percentage == pytest.approx(0.699999988079071)
    assert parsed[1].num_populations == 8 and parsed[1].num_generations == 5
    assert (parsed[2].bad_key, parsed[2].bad_value) == ("sizePop", "fifty")
    assert (parsed[3].bad_key, parsed[3].bad_value) == ("numGenerations", "-5")
    assert (parsed[4].bad_key, parsed[4].bad_value) == ("maxWeight_problem", "1e3")
    assert parsed[4].mut_prob == pytest.approx(0.25)
    assert parsed[5].bad_key == "numPopulations"
    k = popops.parent_count(F.lit(10), F.lit(parsed[1].selection_percentage))
    assert spark.range(1).select(k.alias("k")).first().k == 6


def _island(spark):
    # One island holding A, B, C, D (fitness 40, 30, 20, 10).
    return spark.createDataFrame(
        [(0, 0, i, f) for i, f in zip([1, 2, 3, 4], [40.0, 30.0, 20.0, 10.0])],
        "run_id long, island int, ind_id long, fitness double")


def test_selection_and_replacement_fixtures(spark):
    ranked = popops.rank(_island(spark))
    top = popops.select_top(ranked.withColumn("k", popops.parent_count(F.col("n"), F.lit(0.5))))
    assert [r.ind_id for r in top.orderBy("slot").collect()] == [1, 2]
    assert popops.select_top(ranked.withColumn("k", popops.parent_count(F.col("n"), F.lit(0.2)))).count() == 0
    clone = popops.select_clone_best(ranked.withColumn("k", popops.parent_count(F.col("n"), F.lit(0.75))))
    assert [r.ind_id for r in clone.collect()] == [1, 1, 1]
    rnd = popops.select_random(ranked.withColumn("k", F.lit(2)), 5, F.lit(1)).collect()
    assert len({r.ind_id for r in rnd}) == 2
    children = spark.createDataFrame([(0, 0, 10, 35.0), (0, 0, 11, 5.0)],
                                     "run_id long, island int, ind_id long, fitness double")
    inc = _island(spark)
    elit = popops.replace_elitist(inc, children).collect()
    assert sorted((r.fitness, r.source) for r in elit) == [(20.0, "incumbent"), (30.0, "incumbent"),
                                                         (35.0, "child"), (40.0, "incumbent")]
    worst = popops.replace_worst(inc, children).collect()
    assert sorted(r.ind_id for r in worst) == [1, 2, 10, 11]
    rand = popops.replace_random(inc, children, 3, F.lit(1)).collect()
    assert len(rand) == 4 and {10, 11} <= {r.ind_id for r in rand}
    five = spark.createDataFrame([(0, 0, 20 + i, 1.0) for i in range(5)], inc.schema)
    assert sorted(r.ind_id for r in popops.replace_worst(inc, five).collect()) == [1, 2, 3, 4]


def test_crossover_and_mutation_rules(spark):
    pairs = spark.createDataFrame(
        [(0, 0, 0, 0, 1, [1, 1, 1, 1, 1], [0, 0, 0, 0, 0]), (0, 0, 1, 0, 0, [0, 0, 0, 0, 0], [1, 1, 1, 1, 1]),
         (0, 0, 2, 1, None, [1, 0, 1, 0, 1], None)],
        "run_id long, island int, slot int, pair int, mate_slot int, genes array<tinyint>, mate_genes array<tinyint>")
    crossed = popops.crossover(pairs, 1, F.lit(1)).orderBy("slot").collect()
    cut = crossed[0].cut
    assert crossed[1].cut == cut and crossed[2].cut is None
    assert list(crossed[0].genes) == [1] * cut + [0] * (5 - cut)
    assert list(crossed[1].genes) == [0] * cut + [1] * (5 - cut)
    assert list(crossed[2].genes) == [1, 0, 1, 0, 1]
    fixed = pairs.where(F.col("mate_slot").isNotNull()).withColumn("cut", F.lit(2)).withColumn(
        "genes", F.concat(F.slice("genes", 1, F.col("cut")), F.slice("mate_genes", F.col("cut") + 1, F.lit(3))))
    assert [list(r.genes) for r in fixed.orderBy("slot").collect()] == [[1, 1, 0, 0, 0], [0, 0, 1, 1, 1]]
    mutated = popops.mutate_one_point(popops.crossover(pairs, 1, F.lit(1)), 1, F.lit(1), F.lit(0.0)).collect()
    for before, after in zip(sorted(crossed, key=lambda r: r.slot), sorted(mutated, key=lambda r: r.slot)):
        diff = sum(a != b for a, b in zip(before.genes, after.genes))
        assert diff == (1 if before.cut is not None else 0)


def _settings(spark, rounds, fraction=0.5, mut_prob=0.01, capacity=8):
    run = spark.createDataFrame(
        [(0, 0, rounds - 1, mut_prob, fraction, 4, 12, capacity)],
        "run_id long, problem_id long, num_generations int, mut_prob double, selection_percentage double, "
        "num_populations int, size_pop int, max_weight int")
    return ks.run_problems(run, _problem(spark))
