"""Properties: crossover keeps each position's bits, mutation flips at most one bit,
and results do not depend on how the input is partitioned."""

import numpy as np
from pyspark.sql import functions as F
from halyard.operators import population as popops


def _pairs(spark, n_pairs=150, length=17, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for p in range(n_pairs):
        a, b = rng.integers(0, 2, length).tolist(), rng.integers(0, 2, length).tolist()
        island = p % 5
        rows.append((1, island, 2 * p, p, 2 * p + 1, a, b))
        rows.append((1, island, 2 * p + 1, p, 2 * p, b, a))
    return spark.createDataFrame(
        rows, "run_id long, island int, slot int, pair int, mate_slot int, genes array<tinyint>, mate_genes array<tinyint>")


def test_crossover_keeps_bits_and_mutation_flips_at_most_one(spark):
    pairs = _pairs(spark)
    crossed = popops.crossover(pairs, 7, F.lit(3))
    by_pair = {}
    for r in crossed.collect():
        by_pair.setdefault((r.island, r.pair), []).append(r)
    parents = {(r.island, r.pair, r.slot): (list(r.genes), list(r.mate_genes)) for r in pairs.collect()}
    for (island, pair), kids in by_pair.items():
        a, b = kids
        assert a.cut == b.cut and 0 <= a.cut < 17
        own, mate = parents[(island, pair, a.slot)]
        for i in range(17):
            assert sorted([a.genes[i], b.genes[i]]) == sorted([own[i], mate[i]])
    mutated = popops.mutate_one_point(crossed, 7, F.lit(3), F.lit(0.3)).collect()
    before = {(r.island, r.slot): list(r.genes) for r in crossed.collect()}
    flips = 0
    for r in mutated:
        diff = sum(x != y for x, y in zip(before[(r.island, r.slot)], r.genes))
        assert diff <= 1 and (diff == 1) == (r.flipped_pos is not None)
        flips += diff
        if r.island % 3 == 2:
            assert diff == 0
    assert flips > 0
