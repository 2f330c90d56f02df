"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

Two fingerprints of 64 bits that differ in at most three bits differ in at most one bit
of their lower or of their upper half. In each half the anchors are the words of the
perfect Hamming code of length 31, with the last bit free: every half lies within one
bit of an anchor (the covering radius), so a fingerprint sent to all anchors within the
radius plus one meets every partner at the partner's nearest anchor. Only fingerprints
that meet at an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.components import linked_components
from halyard.llm.columns import nested
from halyard.session import materialize, ship_code

SHINGLE = 3
MAX_BITS = 3
SEED = 42
HASHES_AT_ONCE = 1 << 16
CROWD = 4096

# Parity-check masks of the Hamming code: mask k covers the positions 1 to 31 whose number has bit k set.
CHECKS = np.array([sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)], dtype=np.uint32)
FREE_BIT = np.uint32(1 << 31)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()
    n = max(1, len(words) - shingle + 1)
    stops = stops[shingle - 1:] if len(words) >= shingle else stops[-1:]
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        pairs = zip(starts[i:min(n, i + HASHES_AT_ONCE)], stops[i:i + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], dtype="<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                                  ["doc_id", "text_hash", "print"])
    return run


def _syndrome(half: np.ndarray) -> np.ndarray:
    return sum((np.bitwise_count(half & m) & 1).astype(np.uint32) << np.uint32(k) for k, m in enumerate(CHECKS))


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest anchor of each 32-bit half, and all anchors within the covering radius plus one.

    The second result has one row per half. Unused places repeat the nearest anchor.
    """
    s = _syndrome(half)
    bit = np.concatenate([[0], 1 << np.arange(31)]).astype(np.uint32)  # bit of position p; none for 0
    home = half ^ bit[s]
    near = [home, home ^ FREE_BIT]
    for p in range(1, 32):
        q = s ^ np.uint32(p)
        # Flipping positions p and q gives a code word; each pair is taken once.
        near.append(np.where((q > p) & (s > 0), half ^ bit[p] ^ bit[q], home))
    return home, np.stack(near, axis=1)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, print, home): a fingerprint at every anchor in reach, ``home`` at its nearest."""
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        for side in (0, 1):
            half = (prints >> np.uint64(32 * side)).astype(np.uint32)
            home, near = anchors(half)
            own = np.zeros(near.shape, dtype=bool)
            own[:, 0] = True
            used = own | (near != home[:, None])
            key = (near.astype(np.int64) << 1 | side)[used]
            yield pa.record_batch([
                pa.array(key), pa.array(np.repeat(prints, used.sum(1)).view(np.int64)), pa.array(own[used])],
                ["anchor", "print", "home"])


def _links(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """A chain of pairs that joins what is linked among these fingerprints, at most one pair for each.

    Rows are compared a block at a time; each takes the smallest label in reach until
    nothing changes.
    """
    labels = np.arange(len(prints))
    step = max(1, (1 << 22) // len(prints))
    while True:
        old = labels.copy()
        for i in range(0, len(prints), step):
            close = np.bitwise_count(prints[i:i + step, None] ^ prints[None, :]) <= max_bits
            least = np.where(close, labels[None, :], len(prints)).min(1)
            labels[i:i + step] = np.minimum(labels[i:i + step], least)
        labels = np.minimum(labels, labels[labels])
        if (labels == old).all():
            break
    rest = np.flatnonzero(labels != np.arange(len(prints)))
    return np.stack([prints[rest], prints[labels[rest]]], axis=1)


def _compare(max_bits: int, few: int = 32):
    """Compare what meets at an anchor. Rows come sorted by anchor; small groups are compared all at once."""

    def pairs_of(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray) -> list[np.ndarray]:
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        out = []
        small = np.repeat(sizes <= few, sizes)
        a, p, h = anchor[small], prints[small], home[small]
        for d in range(1, few):
            same = a[d:] == a[:-d]
            if not same.any():
                break
            hit = same & (h[d:] | h[:-d]) & (np.bitwise_count(p[d:] ^ p[:-d]) <= max_bits)
            out.append(np.stack([p[d:][hit], p[:-d][hit]], axis=1))
        for i in np.flatnonzero(sizes > few):
            out.append(_links(prints[starts[i]:starts[i] + sizes[i]], max_bits))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)]
        crowded = None
        for batch in batches:
            if not len(batch):
                continue
            new = [batch.column("anchor").to_numpy(), batch.column("print").to_numpy().view(np.uint64),
                   batch.column("home").to_numpy(zero_copy_only=False)]
            rows = [np.concatenate(x) for x in zip(held, new)]
            last = rows[0][-1]
            done = int(np.searchsorted(rows[0], last))
            if crowded is not None:
                skip = int(np.searchsorted(rows[0], crowded, side="right"))
                rows, done = [x[skip:] for x in rows], max(0, done - skip)
            yield from _as_batches(pairs_of(*[x[:done] for x in rows]) if done else [])
            held = [x[done:] for x in rows]
            if len(held[0]) > CROWD:
                # Too many at one anchor for a single task: named here, compared in pieces later.
                crowded = last
                yield pa.record_batch([pa.array([last]), pa.array([None], pa.int64())], ["a", "b"])
                held = [x[:0] for x in held]
        if len(held[0]):
            yield from _as_batches(pairs_of(*held))
    return run


def _as_batches(pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    found = [p for p in pairs if len(p)]
    if found:
        both = np.unique(np.concatenate(found), axis=0).view(np.int64)
        yield pa.record_batch([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])


def _link_prints(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that join all within ``max_bits`` of each other."""
    at = "anchor long, print long, home boolean"
    spread = prints.select("print").mapInArrow(_to_anchors, at)
    found = materialize(spark, spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(max_bits), "a long, b long"), "simhash-links")
    links, crowded = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("anchor"))
    if crowded.isEmpty():
        return links
    # A crowd is dealt into pieces of bounded size, and every two pieces meet in a task of their own.
    crowd = materialize(spark, spread.join(crowded, "anchor"), "simhash-crowds")
    pieces = crowd.groupBy("anchor").agg(F.ceil(F.count("*") * 2 / CROWD).cast("int").alias("k"))
    piece = F.pmod(F.xxhash64("print"), F.col("k")).cast("int")
    dealt = crowd.join(pieces, "anchor").withColumn("piece", piece).select(
        "anchor", "print", "piece", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("other")).select(
        "print", F.xxhash64("anchor", F.least("piece", "other"), F.greatest("piece", "other")).alias("meeting"))

    def within(group: pd.DataFrame) -> pd.DataFrame:
        pairs = _links(np.unique(group["print"].to_numpy().view(np.uint64)), max_bits).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links.unionByName(dealt.groupBy("meeting").applyInPandas(within, "a long, b long"))


def _grouped(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """doc_id, text_hash, print, ``group`` (a fingerprint that names the group) and component_id."""
    if not 0 <= max_bits <= 3:
        raise ValueError("halves within one bit find at most 3 differing bits")
    ship_code(spark)
    rows = materialize(spark, docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _fingerprints(shingle), "doc_id long, text_hash long, print long"), "simhash-prints")
    distinct = materialize(spark, rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = linked_components(spark, _link_prints(spark, distinct, max_bits))
    members = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("group"))
    least = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = materialize(spark, members.join(least, "group").select("print", "group", "component_id"), "simhash-groups")
    return rows.join(named, "print")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, ``print`` (the fingerprint as a signed 64-bit number) and
    ``component_id``, the smallest doc_id that can be reached over links. Documents link
    if their fingerprints differ in at most ``max_bits`` (up to 3) bits. Null, empty and
    blank texts have fingerprint 0, which links like any other. Repeated rows come back
    as often as they came. Other columns are ignored; an empty table gives an empty result.
    """
    return _grouped(spark, docs, shingle, max_bits).select("doc_id", "print", "component_id")


def keep_one_each(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group left: one with the smallest doc_id, once."""
    first = _grouped(spark, docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep = first.groupBy("group").agg(F.first("doc_id").alias("keep_id"), F.min("text_hash").alias("keep_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.xxhash64("row.text") == F.col("keep_hash"))
    return nested(docs).join(keep.drop("group"), same).dropDuplicates(["keep_id", "keep_hash"]).select("row.*")
