"""Runs compared with the exact optimum and with each other, and the numbering behind it."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from halyard.operators.optimum import best_values
from halyard.plans import search

ITEMS = st.lists(st.tuples(st.integers(-5, 30), st.integers(0, 12)), max_size=9)


@settings(max_examples=150, deadline=None)
@given(ITEMS, st.lists(st.integers(0, 80), min_size=1, max_size=4))
def test_optimum_equals_all_choices(items, capacities):
    values, weights = (np.array([i[j] for i in items], dtype=float) for j in (0, 1))
    choices = [(sum(w for _, w in c), sum(v for v, _ in c)) for n in range(len(items) + 1) for c in itertools.combinations(items, n)]
    expected = [max(v for w, v in choices if w <= capacity) for capacity in capacities]
    assert best_values(values, weights, np.array(capacities, dtype=float)).tolist() == expected


def test_optimum_of_known_problem():
    assert best_values(np.array([4500, 5700, 2250, 1100, 6700.0]), np.array([4, 5, 2, 1, 6.0]), np.array([8.0]))[0] == 9050


@pytest.fixture(scope="module")
def small_runs(spark, tmp_path_factory):
    """Made-up runs: two on a problem with whole weights, one on a problem without."""
    folder = tmp_path_factory.mktemp("runs")
    items = [(1, i, float(v), float(w)) for i, (v, w) in enumerate([(10, 5), (40, 4), (30, 6), (50, 3)])]
    items += [(2, 0, 5.0, 1.5), (2, 1, 7.0, 2.0)]
    spark.createDataFrame(items, "problem_id long, item_id int, value double, weight double").write.parquet(str(folder / "knapsack_items.parquet"))
    small = "numGenerations=6\nnumPopulations=3\nsizePop=10\nmaxWeight_problem="
    runs = [(7, 1, small + "10"), (3, 1, small + "0"), (5, 2, small + "3")]
    spark.createDataFrame(runs, "run_id long, problem_id long, properties string").withColumn("submitted_at", F.current_timestamp()).write.parquet(
        str(folder / "run_configs.parquet"))
    return str(folder)


def test_leaderboard(spark, small_runs):
    rows = {r["run_id"]: r for r in search.run_leaderboard(spark, small_runs).collect()}
    assert (rows[7]["optimum"], rows[7]["fitness"], rows[7]["genes"], rows[7]["gap_share"], rows[7]["place"]) == (90.0, 90.0, [0, 1, 0, 1], 0.0, 2)
    assert (rows[3]["optimum"], rows[3]["gap"], rows[3]["gap_share"], rows[3]["place"]) == (0.0, 0.0, 0.0, 1)
    assert (rows[5]["optimum"], rows[5]["gap"], rows[5]["gap_share"], rows[5]["place"], rows[5]["fitness"]) == (None, None, None, 3, 7.0)


def test_every_setting_searches_every_run(spark, small_runs):
    rows = search.search_comparison(spark, small_runs).collect()
    for run_id, capacity in ((7, 10), (3, 0), (5, 3)):
        mine = [r for r in rows if r["run_id"] == run_id]
        assert {(r["strategies"], r["replacement"]) for r in mine} == set(itertools.product(("mixed", "top"), ("elitist", "worst", "random")))
        assert len(mine) == 6 and all(r["place"] == 1 + sum(x["fitness"] > r["fitness"] for x in mine) for r in mine)
        assert all(r["feasible"] == (r["total_weight"] <= capacity) for r in mine)
    other = search.search_comparison(spark, small_runs, {"clones": [("clone_best", "none")]}, ("worst",)).collect()
    assert [(r["strategies"], r["replacement"], r["place"]) for r in other] == [("clones", "worst", 1)] * 3
    with pytest.raises(ValueError):
        search.search_comparison(spark, small_runs, replacements=("none",))


def test_statistics_of_saved_generations(spark, small_runs, tmp_path):
    for name in ("knapsack_items", "run_configs"):
        spark.read.parquet(f"{small_runs}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    saved = [(7, 0, 0, 0, [0, 1, 0, 1]), (7, 0, 0, 1, [1, 1, 1, 1]), (7, 0, 0, 2, [1, 0, 0, 0]), (7, 0, 1, 0, [0, 0, 0, 0])]
    spark.createDataFrame(saved + saved[:1], "run_id long, generation int, island int, ind_id long, genes array<tinyint>").withColumn(
        "written_at", F.lit("2026-01-01").cast("timestamp")).write.parquet(str(tmp_path / "population_snapshots.parquet"))
    rows = [tuple(r) for r in search.generation_stats(spark, str(tmp_path)).orderBy("island").collect()]
    # Fitness of the first island: 90, -1000 x 18 and 10; the second holds an empty choice.
    assert rows == [(7, 0, 0, 3, 2, pytest.approx(-17900 / 3), 90.0, 100.0), (7, 0, 1, 1, 1, 0.0, 0.0, 0.0)]
