"""Document quality by attention-based multiple-instance learning.

A label belongs to a whole document, though often only some of its passages are bad.
Every passage is encoded; a gated attention learns from the document labels alone which
passages matter; the attention-weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halyard.llm.batches import slices
from halyard.llm.samples import labelled_sample
from halyard.session import ship_code

PASSAGE_WORDS = 64
TRAIN_PER_CLASS = 2000
TRAIN_PASSAGES = 256
HIDDEN = 16
STEPS = 250

# Kinds of bytes: letters one by one, capitals, digits, bytes of other letters, and each ASCII mark.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
KIND = np.zeros(256, dtype=np.int64)
KIND[128:] = 1
KIND[ord("0"):ord("9") + 1] = 2
KIND[ord("A"):ord("Z") + 1] = 3
KIND[ord("a"):ord("z") + 1] = np.arange(4, 30)
KIND[_MARKS] = np.arange(30, 30 + len(_MARKS))
KINDS = 30 + len(_MARKS)
WIDTH = KINDS + 3


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of PASSAGE_WORDS words; a text without words is one row of zeros."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros((1, WIDTH), dtype=np.float32)
    parts = [words[i:i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)]
    joined = [b" ".join(p) for p in parts]
    lengths, sizes = np.array([len(j) for j in joined]), np.array([len(p) for p in parts])
    kinds = KIND[np.frombuffer(b"".join(joined), dtype=np.uint8)]
    place = np.repeat(np.arange(len(parts)) * KINDS, lengths)
    counts = np.bincount(place + kinds, minlength=len(parts) * KINDS).reshape(len(parts), KINDS)
    distinct = np.array([len(set(p)) for p in parts]) / sizes
    # Square roots spread rare marks out; every feature stays between 0 and about 2.
    return np.column_stack([np.sqrt(counts / lengths[:, None]), distinct, np.log(lengths / sizes) / 2,
                            np.log1p(sizes) / 4]).astype(np.float32)


class AttentionModel:
    """Gated attention over passages: a = softmax(w (tanh(V h) * sigmoid(U h))), score = sigmoid(c sum(a h))."""

    def __init__(self, width: int = WIDTH, hidden: int = HIDDEN, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        self.p = {"W": draw.normal(0, width ** -0.5, (width, hidden)), "b": np.zeros(hidden),
                  "V": draw.normal(0, hidden ** -0.5, (hidden, hidden)), "U": draw.normal(0, hidden ** -0.5, (hidden, hidden)),
                  "w": np.zeros(hidden), "c": draw.normal(0, hidden ** -0.5, hidden), "d": np.zeros(1)}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """``starts``: the first passage of each document."""
        p, sizes = self.p, np.diff(np.r_[starts, len(x)])
        h = np.tanh(x @ p["W"] + p["b"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (v * u) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))
        return score, z, a, h, v, u, sizes

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward(x, starts)[0]

    def fit(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, steps: int = STEPS, rate: float = 0.02,
            decay: float = 1e-4) -> AttentionModel:
        """Full-batch Adam on the logistic loss; the steps and the order of sums are fixed, so reruns agree."""
        p, m, s = self.p, {k: 0 * v for k, v in self.p.items()}, {k: 0 * v for k, v in self.p.items()}
        for t in range(1, steps + 1):
            score, z, a, h, v, u, sizes = self._forward(x, starts)
            g = (score - y) / len(y)
            gz = np.repeat(g[:, None] * p["c"], sizes, axis=0)
            ga = (gz * h).sum(1)
            ge = a * (ga - np.repeat(np.add.reduceat(a * ga, starts), sizes))
            gv, gu = ge[:, None] * p["w"] * u * (1 - v * v), ge[:, None] * p["w"] * v * u * (1 - u)
            gh = (a[:, None] * gz + gv @ p["V"].T + gu @ p["U"].T) * (1 - h * h)
            grads = {"W": x.T @ gh, "b": gh.sum(0), "V": h.T @ gv, "U": h.T @ gu, "w": (v * u).T @ ge,
                     "c": z.T @ g, "d": np.array([g.sum()])}
            for k, grad in grads.items():
                grad = grad + decay * p[k]
                m[k], s[k] = 0.9 * m[k] + 0.1 * grad, 0.99 * s[k] + 0.01 * grad * grad
                p[k] = p[k] - rate * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(s[k] / (1 - 0.99 ** t)) + 1e-8)
        return self


def _training_passages(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [passages(t) for t in batch.column("text").to_pylist()]
            rows = [r[np.linspace(0, len(r) - 1, min(len(r), most)).astype(int)].ravel().tolist() for r in rows]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.list_(pa.float32()))],
                                  ["doc_id", "quality", "x"])
    return run


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS,
                most_passages: int = TRAIN_PASSAGES) -> AttentionModel | None:
    """Fit on at most ``per_class`` documents of each label, with at most ``most_passages`` of each, evenly spread.

    None if the labels don't hold both classes.
    """
    ship_code(spark)
    rows = labelled_sample(docs, labels, "quality", per_class).mapInArrow(
        _training_passages(most_passages), "doc_id long, quality int, x array<float>").collect()
    if len({r["quality"] for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    bags = [np.array(r["x"]).reshape(-1, WIDTH) for r in rows]
    starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
    return AttentionModel().fit(np.concatenate(bags), starts, np.array([r["quality"] for r in rows], dtype=float))


def score_quality(spark: SparkSession, docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """doc_id and score, from 0 (bad) to 1 (good), over every passage of the whole text.

    Without a model every score is 0.5. Null, empty and blank texts are scored as one
    passage without words. Repeated rows get equal scores; other columns are never read.
    """
    ship_code(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if model is None:
                scores = np.full(len(batch), 0.5)
            else:
                bags = [passages(t) for t in batch.column("text").to_pylist()]
                scores = model.score(np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
