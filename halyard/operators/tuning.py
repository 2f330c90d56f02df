"""Choose step sizes by cross-validation, and feature subsets by their exact error, from sums of products."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.operators.knapsack import PENALTY
from halyard.operators.moments import descend, matrix_of, product_sums, squared_error

STEPS = (1e-8, 0.01, 0.1, 1.0, 10.0)
FOLDS = 5
# The smallest step within this factor of the least error is taken.
NEAR_BEST = 1.001

TUNED = ("dataset string, n_points long, best_step double, cv_mse double, cv_mse_reference double, "
         "weights array<double>, iterations int, mse double")


def _finite(x: float) -> float | None:
    return float(x) if np.isfinite(x) else None


def choose_step(folds: np.ndarray, n: np.ndarray, steps: tuple[float, ...], max_iter: int, tol: float) -> dict:
    """The row of ``tune_steps`` for one data set. ``folds`` has the product sums of each fold, ``n`` their points."""
    whole, total = folds.sum(0), int(n.sum())
    # One model per step and fold, each on all other folds, trained side by side.
    rest, count = np.tile(whole - folds, (len(steps), 1, 1)), np.tile(total - n, len(steps))
    w, _, finite = descend(rest, count, np.repeat(steps, len(n)), max_iter, tol)
    with np.errstate(all="ignore"):
        errors = np.array([squared_error(m, x) if ok else np.inf for m, x, ok in zip(np.tile(folds, (len(steps), 1, 1)), w, finite)])
    errors = errors.reshape(len(steps), -1).sum(1) / total
    out = dict.fromkeys(("best_step", "cv_mse", "cv_mse_reference", "weights", "iterations", "mse")) | {"n_points": total}
    good = np.flatnonzero(np.isfinite(errors) & (errors <= NEAR_BEST * np.min(errors[np.isfinite(errors)], initial=np.inf)))
    if not len(good):
        return out
    best = min(good, key=lambda i: steps[i])
    w, made, _ = descend(whole[None], np.array([total]), np.array([steps[best]]), max_iter, tol)
    return out | {"best_step": steps[best], "cv_mse": float(errors[best]), "cv_mse_reference": _finite(errors[int(np.argmin(steps))]),
                  "weights": w[0].tolist(), "iterations": int(made[0]), "mse": _finite(squared_error(whole, w[0]) / total)}


def tune_steps(points: DataFrame, steps: tuple[float, ...] = STEPS, max_iter: int = 100, tol: float = 0.001) -> DataFrame:
    """The best step size of each data set, and the model fitted with it on all points.

    ``points`` has line_id, dataset, label and features. A point's fold is the remainder of its
    line_id. The points are read once: a fold's sums are taken off the total to train without
    it. ``cv_mse_reference`` is the error of the smallest step. Steps whose error isn't finite are
    out; if all are, only dataset and n_points are filled.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        side = rows["width"].max() + 1
        folds = np.stack([np.pad(m, (0, side - len(m))) for m in map(matrix_of, rows.to_dict("records"))])
        row = choose_step(folds, rows["n"].to_numpy(), steps, max_iter, tol)
        return pd.DataFrame([{"dataset": rows["dataset"].iloc[0]} | row])

    folded = points.select("dataset", F.pmod("line_id", F.lit(FOLDS)).cast("int").alias("fold"), "label", "features")
    return product_sums(folded).groupBy("dataset").applyInPandas(run, TUNED)


@lru_cache(maxsize=1 << 16)
def _least_error(chosen: bytes, means: bytes) -> float:
    """Mean squared error of the least-squares fit on the chosen features (one byte each)."""
    pick = np.flatnonzero(np.frombuffer(chosen, dtype=np.int8)) + 1
    sums = np.frombuffer(means).reshape(len(chosen) + 1, -1)
    scale = np.sqrt(np.diag(sums)[pick])
    scale[scale == 0] = 1
    a, b = sums[np.ix_(pick, pick)] / np.outer(scale, scale), sums[pick, 0] / scale
    # Features that depend on each other leave the error as it is without one of them.
    w = np.linalg.lstsq(a, b, rcond=1e-13)[0] if len(pick) else b
    return max(float(sums[0, 0] - b @ w), 0.0)


def subset_errors(genes: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Error of every row of ``genes`` as a choice of features. ``means`` has the mean products, row by row, the label first."""
    rows = np.ascontiguousarray(genes.astype(np.int8))
    kinds, place = np.unique(rows.view(np.dtype((np.void, rows.shape[1]))).ravel(), return_inverse=True)
    key = np.asarray(means, dtype=float).tobytes()
    return np.array([_least_error(k.tobytes(), key) for k in kinds])[place]


def subset_objective(genes: np.ndarray, means: np.ndarray, ones: np.ndarray, most: float) -> np.ndarray:
    """Minus the error of each choice of features, or a penalty for each feature if there are more than ``most``."""
    chosen = genes @ ones
    return np.where(chosen <= most, -subset_errors(genes, means), -PENALTY * (1 + means[0]) * chosen)
