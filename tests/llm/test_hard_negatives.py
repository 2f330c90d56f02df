"""Mined negatives against a plain loop over all pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halyard.llm.hard_negatives import mine_hard_negatives, strassen

VECTORS = "vec_id long, embedding array<float>, label int, score string"


@settings(max_examples=40, deadline=None)
@given(st.tuples(*[st.integers(1, 40)] * 3), st.integers(0, 2**32), st.sampled_from([3, 2**20, 2**29]))
def test_strassen_is_exact(shape, seed, most):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
    assert (strassen(a, b, leaf=4) == a @ b).all()


def brute_force(rows, every, positives, negatives):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, _ in rows]
    out = []
    for a, v, label in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, y) for b, w, y in rows if b != a)
        for p, b, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [(n, c) for n, c, y in scored if y != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, b, rank, c, -p, -n) for rank, (n, c) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 5])
def test_equals_brute_force(spark, parts):
    rng = np.random.default_rng(1)
    # Few different values, so that many scores tie.
    rows = [(i, (rng.integers(-1, 3, 3) / 2).tolist(), int(rng.integers(0, 3)), "x") for i in range(300)]
    df = spark.createDataFrame(rows, VECTORS).repartition(parts)
    found = mine_hard_negatives(spark, df, every=10, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10, 3, 4)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1, None), (1, [1.0, 1.0], 1, None), (2, [0.5, 0.0], 2, None), (3, [0.5, 9.0], 2, None)]
    odd = [(4, None, 1, None), (5, [1.0, None], 1, None), (6, [float("nan"), 1.0], 2, None), (7, [float("inf"), 1.0], 2, None),
           (8, [0.6, 0.0], None, None), (None, [0.6, 0.0], 2, None), (9, [], 2, None), (10, [0.6, 0.0, 0.0], 2, None)]
    expected = [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)]
    df = spark.createDataFrame(good + odd, VECTORS)
    assert sorted(map(tuple, mine_hard_negatives(spark, df).collect())) == expected
    assert sorted(map(tuple, mine_hard_negatives(spark, df.union(df)).collect())) == expected
    assert mine_hard_negatives(spark, df.limit(0)).count() == 0
