"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of a document
and the probabilities of the categories before it. In training those probabilities come
from models that did not see the document (out-of-fold), as they will in use.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from halyard.llm.batches import slices
from halyard.llm.samples import labelled_sample
from halyard.session import ship_code

# Categories that labels don't tell apart are marked by terms: a toxic document with one of them belongs.
INSULTS = ("idiot", "moron", "loser", "clown", "stupid", "fool", "dumb")
CONTEMPT = ("scum", "trash", "worthless", "pathetic", "disgusting", "vermin", "garbage")
CATEGORIES = ("insult", "contempt", "toxic")

TRAIN_PER_CLASS = 4000
STEMS = (5, 7)
PURITY = 15
BUCKETS = 1 << 20
KEPT_FEATURES = 4096
FOLDS = 3
STEPS = 250


def features(text: str | None) -> set[int]:
    """Hashes of the distinct lower-case words and of their beginnings, STEMS letters long.

    The words are made unique before they are hashed, so a long text costs little more
    than its vocabulary.
    """
    words = {w.strip(string.punctuation) for w in set((text or "").lower().split())}
    return {xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in words | {f"{w[:n]}-" for n in STEMS for w in words if len(w) >= n}}


class Sparse:
    """Rows of 0/1 features, as parallel arrays of row and feature numbers."""

    def __init__(self, rows: list[np.ndarray]) -> None:
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n), [len(r) for r in rows])
        self.col = np.concatenate([*rows, np.empty(0, int)]).astype(int)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.col], minlength=self.n)

    def back(self, values: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.col, values[self.row], minlength=width)


class Linear:
    """Logistic regression on 0/1 features and a few dense columns."""

    def __init__(self, width: int, dense: int) -> None:
        self.w, self.v, self.b = np.zeros(width), np.zeros(dense), 0.0

    def predict(self, x: Sparse, d: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x.times(self.w) + d @ self.v + self.b, -30, 30)))

    def fit(self, x: Sparse, d: np.ndarray, y: np.ndarray, use: np.ndarray, steps: int = STEPS, rate: float = 0.2) -> Linear:
        """Adam on the rows marked in ``use``."""
        p = np.zeros(len(self.w) + len(self.v) + 1)
        m, s = 0 * p, 0 * p
        for t in range(1, steps + 1):
            self.w, self.v, self.b = p[:len(self.w)], p[len(self.w):-1], p[-1]
            g = use * (self.predict(x, d) - y)
            grad = np.r_[x.back(g, len(self.w)), g @ d, g.sum()] / use.sum() + 1e-6 * p
            m, s = 0.9 * m + 0.1 * grad, 0.99 * s + 0.01 * grad * grad
            p = p - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-9)
        self.w, self.v, self.b = p[:len(self.w)], p[len(self.w):-1], p[-1]
        return self


class Chain:
    """Fitted chain: ``number`` maps a feature hash to its place in the models."""

    def __init__(self, number: dict[int, int], models: list[Linear]) -> None:
        self.number, self.models = number, models

    def rows(self, found: list[set[int]] | list[np.ndarray]) -> Sparse:
        known = self.number.keys()
        return Sparse([np.array(sorted(self.number[f] for f in known & (fs if isinstance(fs, set) else set(fs.tolist()))), dtype=int) for fs in found])

    def predict(self, found: list[set[int]]) -> np.ndarray:
        x, before = self.rows(found), np.empty((len(found), 0))
        for model in self.models:
            before = np.column_stack([before, model.predict(x, before)])
        return before


def fit_chain(found: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS, kept: int = KEPT_FEATURES) -> Chain:
    """``labels``: a row per document, a column per category in the order of the chain.

    The features kept are those whose frequency differs most between documents with any
    category and those without, by the log-likelihood ratio. They must be PURITY times as
    frequent in the former, so that words of a topic or a language don't count.
    """
    n, positive = len(found), labels.max(1) > 0
    hashes = np.concatenate([np.fromiter(f, int, len(f)) for f in found] + [np.empty(0, int)]).astype(int)
    toxic = np.repeat(positive, [len(f) for f in found])
    a, b = np.bincount(hashes[toxic], minlength=BUCKETS) + 0.5, np.bincount(hashes[~toxic], minlength=BUCKETS) + 0.5
    pa_, pb, p = a / (positive.sum() + 1), b / (n - positive.sum() + 1), (a + b) / (n + 2)
    gain = np.where((a + b > 3) & (pa_ > PURITY * pb), a * np.log(pa_ / p) + b * np.log(pb / p), 0)
    best = np.argsort(-gain, kind="stable")[:kept]
    # Among so many features some differ by chance; the bound grows with their number.
    chance = np.log(max(2, np.count_nonzero(a + b > 1)))
    chain = Chain({int(h): i for i, h in enumerate(best[gain[best] > chance])}, [])
    x, width = chain.rows(found), max(1, len(chain.number))
    fold, before = np.arange(n) % folds, np.empty((n, 0))
    for y in labels.T.astype(float):
        even = np.where(y > 0, n / max(1, 2 * y.sum()), n / max(1, 2 * (n - y.sum())))  # both classes weigh the same
        unseen = np.zeros(n)
        for k in range(folds):
            part = Linear(width, before.shape[1]).fit(x, before, y, even * (fold != k))
            unseen[fold == k] = part.predict(x, before)[fold == k]
        chain.models.append(Linear(width, before.shape[1]).fit(x, before, y, even))
        before = np.column_stack([before, unseen])
    return chain


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, toxic = batch.column("text").to_pylist(), batch.column("toxic").to_numpy(zero_copy_only=False)
        words = [{w.strip(string.punctuation) for w in set((t or "").lower().split())} for t in texts]
        marks = [[bool(y and not w.isdisjoint(terms)) for w, y in zip(words, toxic)] for terms in (INSULTS, CONTEMPT)]
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(m) for m in marks), pa.array(toxic == 1),
                               pa.array([sorted(features(t)) for t in texts], pa.list_(pa.int32()))],
                              ["doc_id", *CATEGORIES, "f"])


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> Chain | None:
    """Fit on at most ``per_class`` toxic and as many other labelled documents; None if either kind is missing."""
    ship_code(spark)
    rows = labelled_sample(docs, labels, "toxic", per_class).mapInArrow(
        _training_rows, "doc_id long, insult boolean, contempt boolean, toxic boolean, f array<int>").toArrow().sort_by("doc_id")
    y = np.column_stack([rows.column(c).to_numpy() for c in CATEGORIES])
    if len(np.unique(y[:, -1])) < 2:
        return None
    # Arrays hold the features of the sample in a tenth of the memory that Python numbers take.
    return fit_chain([f.values.to_numpy() for f in rows.column("f")], y)


def score_toxicity(spark: SparkSession, docs: DataFrame, chain: Chain | None, threshold: float = 0.5) -> DataFrame:
    """Probability of every category for every whole text, and ``is_toxic`` from the last of the chain.

    Returns doc_id, insult, contempt, toxic (doubles) and is_toxic. Texts without words
    (null, empty, blank) are never toxic; without a chain nothing is. Repeated rows get
    equal results; other columns are ignored.
    """
    ship_code(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [features(t) for t in batch.column("text").to_pylist()]
            p = np.zeros((len(batch), len(CATEGORIES))) if chain is None else chain.predict(found)
            p[[not f for f in found]] = 0.0
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c) for c in p.T.copy()), pa.array(p[:, -1] >= threshold)],
                                  ["doc_id", *CATEGORIES, "is_toxic"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, insult double, contempt double, toxic double, is_toxic boolean")
