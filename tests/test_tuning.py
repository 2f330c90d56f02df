"""Everything that is computed from sums of products, against NumPy on the points themselves."""

import math

import numpy as np
import pytest
from halyard.operators.tuning import subset_errors, subset_objective, tune_steps
from halyard.plans import features

POINTS = "line_id long, dataset string, label double, features array<double>"


def made_points(seed=3, sizes=(("a", 3, 60), ("b", 1, 7), ("c", 5, 31))):
    rng = np.random.default_rng(seed)
    rows, n = [], 0
    for name, k, count in sizes:
        x = rng.normal(size=(count, k)).round(3)
        y = (x @ rng.normal(size=k) + rng.normal(scale=0.3, size=count)).round(3)
        for features_, label in zip(x.tolist(), y.tolist()):
            rows.append((n, name, label, features_))
            n += 3 if count > 10 else 5  # the small data set has all its points in one fold
    return rows


def descended(x, y, step, max_iter=100):
    w = np.zeros(x.shape[1])
    for t in range(1, max_iter + 1):
        new = w - step / math.sqrt(t) * ((x @ w - y)[:, None] * x).mean(axis=0) if len(x) else w
        close = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if t >= 2 and close:
            break
    return w, t


def test_tuned_steps_equal_plain_cross_validation(spark):
    rows, steps = made_points(), (1e-8, 0.1, 1.0, 40.0)
    found = {r["dataset"]: r for r in tune_steps(spark.createDataFrame(rows, POINTS).repartition(4), steps).collect()}
    for name in "abc":
        x, y, fold = (np.array(c) for c in zip(*[(r[3], r[2], r[0] % 5) for r in rows if r[1] == name]))
        errors = []
        with np.errstate(all="ignore"):
            for step in steps:
                models = [descended(x[fold != f], y[fold != f], step)[0] for f in range(5)]
                errors.append(np.mean([(y[i] - x[i] @ models[fold[i]]) ** 2 for i in range(len(y))]))
        least = min(e for e in errors if math.isfinite(e))
        best = min(s for s, e in zip(steps, errors) if e <= 1.001 * least)
        w, made = descended(x, y, best)
        r = found[name]
        assert (r["n_points"], r["best_step"], r["iterations"]) == (len(y), best, made)
        assert r["cv_mse"] == pytest.approx(errors[steps.index(best)], rel=1e-9)
        assert r["cv_mse_reference"] == pytest.approx(errors[0], rel=1e-9)
        assert np.allclose(r["weights"], w, rtol=1e-9) and r["mse"] == pytest.approx(np.mean((y - x @ w) ** 2), rel=1e-9)


def test_data_set_on_which_every_step_diverges(spark):
    df = spark.createDataFrame([(i, "wild", (-1.0) ** i, [1e100 * (-1) ** i]) for i in range(10)], POINTS)
    (r,) = tune_steps(df, (1.0, 10.0)).collect()
    assert (r["dataset"], r["n_points"]) == ("wild", 10) and all(r[c] is None for c in r.asDict() if c not in ("dataset", "n_points"))


def test_subset_errors_equal_least_squares():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 5)) * [1, 1000, 1, 1e-3, 1]
    x[:, 4] = x[:, 0] - 2 * x[:, 2]  # depends on others
    y = x @ [1, 0.002, -1, 500, 0] + rng.normal(size=40)
    xs = np.column_stack([y, x])
    genes = np.array([[i >> j & 1 for j in range(5)] for i in range(32)] * 2)
    expected = [np.mean((y - x[:, g == 1] @ np.linalg.lstsq(x[:, g == 1], y)[0]) ** 2) if g.any() else np.mean(y**2) for g in genes]
    means = (xs.T @ xs / 40).ravel()
    assert np.allclose(subset_errors(genes, means), expected, atol=1e-9 * np.mean(y**2))
    scored = subset_objective(genes.astype(float), means, np.ones(5), 3)
    assert np.allclose(scored, np.where(genes.sum(1) <= 3, -np.array(expected), -1000 * (1 + np.mean(y**2)) * genes.sum(1)))


@pytest.fixture(scope="module")
def point_lines(spark, tmp_path_factory):
    """A folder with point lines made from known points."""
    folder = tmp_path_factory.mktemp("points")
    rows = made_points(sizes=(("a", 4, 50), ("b", 1, 20), ("c", 3, 3)))
    lines = [(i, d, "f", n, f"{y},{' '.join(map(str, x))}") for n, (i, d, y, x) in enumerate(rows)]
    spark.createDataFrame(lines, "line_id long, dataset string, file_name string, line_no int, line string").write.parquet(str(folder / "point_lines.parquet"))
    return rows, str(folder)


def test_best_subset_is_found_and_the_objective_can_be_changed(spark, point_lines):
    rows, folder = point_lines
    found = {r["dataset"]: r for r in features.feature_subset_search(spark, folder, islands=2, island_size=20, rounds=10).collect()}
    assert set(found) == {"a", "b"}  # c has no more points than features
    for name, r in found.items():
        xs = np.array([[y, *x] for _, d, y, x in rows if d == name])
        k = xs.shape[1] - 1
        genes = np.array([[i >> j & 1 for j in range(k)] for i in range(2**k)])
        errors = subset_errors(genes, (xs.T @ xs / len(xs)).ravel())
        assert r["mse"] == pytest.approx(errors[genes.sum(1) <= -(-k // 2)].min()) and r["mse_all"] == pytest.approx(errors[-1])
        assert (r["n_points"], r["width"], r["n_chosen"]) == (len(xs), k, sum(r["genes"]))

    def most_features(genes, means, ones, most):
        return genes @ ones

    found = features.feature_subset_search(spark, folder, most_features, islands=2, island_size=20, rounds=10)
    assert {r["dataset"]: r["n_chosen"] for r in found.collect()} == {"a": 4, "b": 1}
