"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Anchors are multiplied with all candidates in tiles of whole numbers by Strassen's
method: seven half-size products instead of eight, odd sizes padded with zeros, all sums
exact. Scores go into small heaps, one for each anchor's positives and one for the window
below each positive. Heaps merge in any order, so each task keeps its own over all its
tiles and only their contents are shuffled.

Anchors are taken in blocks of bounded size. A block goes to every task twice: once for
the positives, and once, with their scores known, for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from halyard.llm.topk import usable
from halyard.session import materialize, ship_code

SCALE = 256
EVERY = 100
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
ANCHOR_BLOCK = 4096
ANCHOR_TILE, CANDIDATE_TILE = 1024, 2048
LEAF = 32


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two small tiles. Floats multiply faster and are exact while every sum stays below 2^53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2.0 ** 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Exact product of two int64 matrices, as long as its entries fit 64 bits."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= leaf:
        return _product(a, b)
    a, b = (np.pad(x, [(0, s % 2) for s in x.shape]) if any(s % 2 for s in x.shape) else x for x in (a, b))
    (h, k), w = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :k], a[:h, k:], a[h:, :k], a[h:, k:]
    b11, b12, b21, b22 = b[:k, :w], b[:k, w:], b[k:, :w], b[k:, w:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * h, 2 * w), dtype=np.int64)
    out[:h, :w] = p1 + p4 - p5 + p7
    out[:h, w:] = p3 + p5
    out[h:, :w] = p2 + p4
    out[h:, w:] = p1 - p2 + p3 + p6
    return out[:m, :n]


class Heaps(NamedTuple):
    """The best entries of many heaps: slot (which heap), score and vec_id, sorted by slot, best first."""

    slot: np.ndarray
    score: np.ndarray
    vec_id: np.ndarray

    def merged(self, other: Heaps, most: int) -> Heaps:
        """The best ``most`` entries of each slot of both, ties to the smaller vec_id; equal entries are one."""
        slot, score, vec_id = (np.concatenate(x) for x in zip(self, other))
        order = np.lexsort((vec_id, -score, slot))
        slot, score, vec_id = slot[order], score[order], vec_id[order]
        new = np.ones(len(slot), dtype=bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (vec_id[1:] != vec_id[:-1])
        slot, score, vec_id = slot[new], score[new], vec_id[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        return Heaps(slot[place < most], score[place < most], vec_id[place < most])

    def least(self, slots: int, most: int) -> np.ndarray:
        """The score that an entry must reach to enter each slot."""
        out = np.full(slots, np.iinfo(np.int64).min)
        last = np.flatnonzero(np.arange(len(self.slot)) - np.searchsorted(self.slot, self.slot) == most - 1)
        out[self.slot[last]] = self.score[last]
        return out


NO_HEAPS = Heaps(*(np.empty(0, np.int64) for _ in range(3)))


class Rows(NamedTuple):
    vec_id: np.ndarray
    label: np.ndarray
    v: np.ndarray


class Pairs(NamedTuple):
    """Anchor and positive pairs: the anchor's place in its block, and the scores that a negative may have."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_positives(anchors: Rows, tile: Rows, heaps: Heaps, most: int) -> Heaps:
    """Merge the candidates with the label of each anchor into the anchor's heap."""
    least = heaps.least(len(anchors.vec_id), most)
    for label in np.intersect1d(anchors.label, tile.label):
        rows, cols = np.flatnonzero(anchors.label == label), np.flatnonzero(tile.label == label)
        scores = strassen(anchors.v[rows], tile.v[cols].T)
        new = (scores >= least[rows, None]) & (anchors.vec_id[rows, None] != tile.vec_id[cols])
        r, c = np.nonzero(new)
        heaps = heaps.merged(Heaps(rows[r], scores[r, c], tile.vec_id[cols[c]]), most)
    return heaps


def find_negatives(anchors: Rows, pairs: Pairs, tile: Rows, heaps: Heaps, most: int) -> Heaps:
    """Merge the candidates with another label, inside each pair's window, into the pair's heap. Pairs are sorted by anchor."""
    for a in range(0, len(anchors.vec_id), ANCHOR_TILE):
        first, last = np.searchsorted(pairs.anchor, [a, a + ANCHOR_TILE])
        if first == last:
            continue
        scores = strassen(anchors.v[a:a + ANCHOR_TILE], tile.v.T)
        same = anchors.label[a:a + ANCHOR_TILE, None] == tile.label
        low = np.maximum(pairs.low, heaps.least(len(pairs.anchor), most))
        # The n-th pair of every anchor at a time, so that no array outgrows the tile.
        turn = np.arange(len(pairs.anchor)) - np.searchsorted(pairs.anchor, pairs.anchor)
        for t in np.unique(turn[first:last]):
            slots = first + np.flatnonzero(turn[first:last] == t)
            rows = pairs.anchor[slots] - a
            found = scores[rows]
            r, c = np.nonzero((found >= low[slots, None]) & (found <= pairs.high[slots, None]) & ~same[rows])
            heaps = heaps.merged(Heaps(slots[r], found[r, c], tile.vec_id[c]), most)
    return heaps


def _scan(width: int, add: Callable[[Rows, Heaps], Heaps]):
    """One pass of a task over its candidates of this width; the heaps come out once, at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = NO_HEAPS
        for batch in batches:
            for i in range(0, len(batch), CANDIDATE_TILE):
                part = batch.slice(i, CANDIDATE_TILE)
                v = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                heaps = add(Rows(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), v), heaps)
        yield pa.record_batch([pa.array(x) for x in heaps], ["slot", "score", "vec_id"])
    return run


def _best(heaps: DataFrame, most: int) -> DataFrame:
    """Merge the heaps of all tasks; each task sent ``most`` entries a slot at most."""
    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id"))
    return heaps.distinct().withColumn("rank", place).where(F.col("rank") <= most)


def _mine_block(spark: SparkSession, rows: DataFrame, anchors: Rows, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    width, heap = anchors.v.shape[1], "slot long, score long, vec_id long"
    rows = rows.where(F.col("width") == width).select("vec_id", "label", "v")
    near = _best(rows.mapInArrow(_scan(width, lambda tile, heaps: find_positives(anchors, tile, heaps, positives)), heap), positives)
    found = np.array(near.select("slot", "rank", "vec_id", "score").collect(), dtype=np.int64).reshape(-1, 4)
    slot, _, positive, score = found[np.lexsort((found[:, 1], found[:, 0]))].T
    pairs = Pairs(slot, -(-window[0] * score // 100), window[1] * score // 100)
    hard = _best(rows.mapInArrow(_scan(width, lambda tile, heaps: find_negatives(anchors, pairs, tile, heaps, negatives)), heap), negatives)
    named = spark.createDataFrame(
        pa.table({"slot": np.arange(len(slot)), "anchor_id": anchors.vec_id[slot], "positive_id": positive, "positive_score": score}))
    return materialize(spark, hard.join(F.broadcast(named), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")), "hard-negatives")


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, every: int = EVERY, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """The best candidates of another label that score within ``window`` percent of a positive.

    ``vectors`` has vec_id, embedding and label. Components x become floor(256 x); a score
    is the inner product of two such vectors, ties go to the smaller vec_id. Anchors are the
    rows whose vec_id is divisible by ``every``, candidates all rows. An anchor's positives
    are its best ``positives`` other rows of the same label. Returns anchor_id, positive_id,
    rank from 1, negative_id, positive_score and negative_score: up to ``negatives`` rows
    for each anchor and positive, none if nothing lies in the window (as below a positive
    with a negative score).

    Rows take no part if vec_id, label or vector is null, or a component is null or not
    finite. Vectors of different lengths are not compared. Repeated rows count once; rows
    that share a vec_id and differ otherwise are candidates of their own, but never of an
    anchor with that vec_id. An empty table gives an empty result; other columns are ignored.
    """
    ship_code(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = materialize(spark, vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") > 0)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.size("embedding").alias("width"), whole.alias("v")), "vectors")
    anchors = materialize(spark, rows.where(F.col("vec_id") % every == 0).distinct(), "anchors")
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for width, n in anchors.groupBy("width").count().collect():
        blocks = -(-n // ANCHOR_BLOCK)
        for b in range(blocks):
            # A hash deals evenly; half as many again is far beyond any chance deviation.
            mine = (F.col("width") == width) & (F.pmod(F.xxhash64("vec_id", "label", "v"), F.lit(blocks)) == b)
            block = anchors.where(mine).select("vec_id", "label", "v").toArrow()
            v = block.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            found = Rows(block.column("vec_id").to_numpy(), block.column("label").to_numpy(), v)
            out = out.unionByName(_mine_block(spark, rows, found, positives, negatives, window))
    return out
