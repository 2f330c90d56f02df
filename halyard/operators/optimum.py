"""Exact optimum of knapsack problems by dynamic programming."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.operators.evolve import spread
from halyard.session import ship_code


def best_values(values: np.ndarray, weights: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """The greatest total value of any choice of items that weighs at most each capacity.

    Items are added one at a time to a table of the total weights that can be reached, where
    only those stay that are worth more than every lighter one. It never has more entries
    than whole numbers up to the greatest capacity.
    """
    most = capacities.max(initial=0)
    weight, value = np.zeros(1), np.zeros(1)
    for v, w in zip(values, weights):
        if v <= 0 or w > most:
            continue
        both_w, both_v = np.concatenate([weight, weight + w]), np.concatenate([value, value + v])
        order = np.lexsort((-both_v, both_w))
        both_w, both_v = both_w[order], both_v[order]
        better = np.r_[True, both_v[1:] > np.maximum.accumulate(both_v)[:-1]] & (both_w <= most)
        weight, value = both_w[better], both_v[better]
    return value[np.searchsorted(weight, capacities, side="right") - 1]


def best_choice(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """Places, in order, of the items of greatest total value whose whole-number sizes sum to at most ``room``.

    Of items of one size only as many as fit can matter, the most valuable ones, so the table
    of choices stays small however many items there are. Items without value are left out.
    """
    order = np.lexsort((-values, sizes))
    order = order[(values[order] > 0) & (sizes[order] <= room)]
    rank = np.arange(len(order)) - np.searchsorted(sizes[order], sizes[order])
    order = order[rank * sizes[order] <= room - sizes[order]]
    best, taken = np.zeros(room + 1), np.zeros((len(order), room + 1), dtype=bool)
    for row, item in zip(taken, order):
        size = sizes[item]
        more = best[:room + 1 - size] + values[item]
        row[size:] = more > best[size:]
        best[size:] = np.maximum(more, best[size:])
    chosen = []
    for row, item in zip(taken[::-1], order[::-1]):
        if row[room]:
            chosen.append(item)
            room -= sizes[item]
    return np.sort(np.array(chosen, dtype=int))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["optimum"] = [
            best_values(np.asarray(v, dtype=float), np.asarray(w, dtype=float), np.asarray(c, dtype=float))
            for v, w, c in zip(batch["values"], batch["weights"], batch["capacities"])]
        yield batch[["problem_id", "capacities", "optimum"]]


def best_totals(runs: DataFrame) -> DataFrame:
    """``optimum`` for every problem_id and max_weight in ``runs``; null if a weight isn't a whole number.

    ``runs`` has one row per run with its problem's values and weights. A problem is solved
    once for all its capacities, in a task of its own.
    """
    ship_code(runs.sparkSession)
    problems = runs.groupBy("problem_id").agg(
        F.first("values").alias("values"), F.first("weights").alias("weights"), F.sort_array(F.collect_set("max_weight")).alias("capacities"))
    whole = F.forall("weights", lambda w: w == F.floor(w))
    solved = spread(problems.where(whole), "problem_id").mapInPandas(_solve, "problem_id long, capacities array<int>, optimum array<double>")
    found = solved.select("problem_id", F.explode(F.arrays_zip("capacities", "optimum")).alias("x")).select(
        "problem_id", F.col("x.capacities").alias("max_weight"), F.col("x.optimum").alias("optimum"))
    return runs.select("problem_id", "max_weight").distinct().join(found, ["problem_id", "max_weight"], "left")
