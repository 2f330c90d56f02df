"""Manifest of a data set as a tree of hashes, with a proof for every row.

Rows are the leaves of a tree per group, the groups' roots the leaves of the tree on top.
Conditional aggregates spread the children of each parent into one column per slot. The
columns joined together hash to the parent; without a child's own slot they are its
siblings. Each level is one aggregate over a third of the rows of the level below. On the
way down, every parent hands its own siblings on to its children, so a row ends up with all
that leads from it to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from halyard.session import materialize

FANOUT = 3


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts joined, as lowercase hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _joined(hashes: list[Column]) -> Column:
    """Hashes (binary) as one text of hexadecimal digits; missing ones are left out."""
    return F.lower(F.hex(F.concat(*[F.coalesce(h, F.lit(b"")) for h in hashes]))) if hashes else F.lit("")


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within the group, and ``n``, the group's size.

    Rows are sorted by range across all tasks, so a group of any size is spread over many.
    Only the number of rows that each task has of a group is added up group by group.
    """
    parts = spark.sparkContext.defaultParallelism * 4
    spread = rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    spread = materialize(spark, spread.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("at", 33)
    counts = spread.groupBy(F.col(group).alias("g"), part.alias("part")).agg(F.count("*").alias("here"), F.min("at").alias("first"))
    whole = Window.partitionBy("g")
    before = F.sum("here").over(whole.orderBy("part")) - F.col("here")
    offsets = materialize(spark, counts.select(
        "g", "part", (before - F.col("first")).alias("shift"), F.sum("here").over(whole).alias("n")), "leaf-offsets")
    return spread.join(offsets, (F.col(group) == F.col("g")) & (part == F.col("part"))).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("place"), "n")


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above: tree, place and n of each parent, ``hash``, and the children in columns s0, s1 …

    ``nodes`` has tree, place, n and ``node``, a struct that begins with the node's hash. A tree
    that is down to one node keeps its hash.
    """
    slot = F.col("place") % FANOUT
    slots = [F.max(F.when(slot == i, F.col("node"))).alias(f"s{i}") for i in range(FANOUT)]
    above = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(F.max("n").alias("below"), *slots)
    joined = F.unhex(F.sha2(_joined([F.col(f"s{i}.hash") for i in range(FANOUT)]), 256))
    return above.select(
        "tree", "place", "below", F.ceil(F.col("below") / FANOUT).alias("n"), *[f"s{i}" for i in range(FANOUT)],
        F.when(F.col("below") > 1, joined).otherwise(F.col("s0.hash")).alias("hash"))


def _levels(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """All levels above the leaves, up to the one where every tree has a single node."""
    levels = [materialize(spark, _parents(leaves), "hash-level")]
    while not levels[-1].where("n > 1").isEmpty():
        nodes = levels[-1].select("tree", "place", "n", F.struct("hash").alias("node"))
        levels.append(materialize(spark, _parents(nodes), "hash-level"))
    return levels


def _children(parents: DataFrame) -> DataFrame:
    """One row per child: tree, place, ``node``, top, and ``path``, the siblings to the left and right on each level up to the root."""
    slots = [F.col(f"s{i}") for i in range(FANOUT)]

    def child(i: int) -> Column:
        beside = F.struct(_binary(slots[:i]).alias("left"), _binary(slots[i + 1:]).alias("right"))
        path = F.when(F.col("below") > 1, F.concat(F.array(beside), F.col("path"))).otherwise(F.col("path"))
        return F.when(slots[i].isNotNull(), F.struct(F.lit(i).alias("slot"), slots[i].alias("node"), path.alias("path")))

    children = F.filter(F.array(*[child(i) for i in range(FANOUT)]), lambda c: c.isNotNull())
    return parents.select("tree", "place", "top", F.explode(children).alias("c")).select(
        "tree", (F.col("place") * FANOUT + F.col("c.slot")).alias("place"), "c.node", "c.path", "top")


def _binary(slots: list[Column]) -> Column:
    return F.concat(F.lit(b""), *[F.coalesce(s["hash"], F.lit(b"")) for s in slots])


def _proved(levels: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """tree, place, node, path and top of every leaf. ``tops`` has the path and top (any struct) of each tree's root."""
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    last = levels[-1]
    rows = last.join(tops, "tree") if tops is not None else last.select("*", nothing.alias("path"), F.struct("hash").alias("top"))
    for level in reversed(levels[:-1]):
        above = _children(rows).select("tree", "place", "path", "top")
        rows = level.join(above, ["tree", "place"])
    return _children(rows)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf (as text) leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(F.lower(F.hex(s["left"])), h, F.lower(F.hex(s["right"]))), 256))


def prove_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Root of the whole data set and the proof of every row.

    ``rows`` has ``group`` (string), ``key`` (long) and ``leaf`` (digest, hexadecimal), and
    may have ``seen``, the digest of the row as found elsewhere. In each group the leaves
    ascend by key. While a level has several nodes, every FANOUT consecutive ones are hashed
    together, the last ones too if they are fewer. The groups' roots, in the order of their
    names, form the top tree in the same way.

    Returns group, key, leaf, subroot (of the group), root, ``path`` (siblings to the left
    and right, from the leaf's level up), ``proof_sha256`` (digest of all siblings in that
    order), ``folded_root`` (recomputed from ``seen``, or from the leaf where it is null) and
    ``verified`` (whether that is the root).

    A null group is a group of its own, before all others. Null keys come first. Repeated
    rows are leaves of their own, and rows with one key are ordered by their leaves. A
    single row is its own root. An empty table gives an empty result.
    """
    seen = F.col("seen") if "seen" in rows.columns else F.lit(None).cast("string")
    # The prefix keeps a null group apart from an empty name, and the order of the names as it is.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree")
    packed = rows.select(tree, "key", F.unhex("leaf").alias("hash"), F.unhex(seen).alias("seen"))
    placed = numbered(spark, packed, "tree", ["key", "hash"])
    levels = _levels(spark, placed.select("tree", "place", "n", F.struct("hash", "key", "seen").alias("node")))

    roots = levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("name"), "hash")
    top = numbered(spark, roots, "all", ["name"]).select(
        F.col("all").alias("tree"), "place", "n", F.struct("hash", "name").alias("node"))
    tops = _proved(_levels(spark, top)).select(
        F.col("node.name").alias("tree"), "path", F.struct(F.col("node.hash").alias("subroot"), F.col("top.hash").alias("root")).alias("top"))

    leaf, folded = F.lower(F.hex("node.hash")), F.lower(F.hex(F.coalesce("node.seen", "node.hash")))
    siblings = F.array_join(F.transform("path", lambda s: F.lower(F.hex(F.concat(s["left"], s["right"])))), "")
    proved = _proved(levels, materialize(spark, tops, "group-roots")).select(
        F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("group"), F.col("node.key").alias("key"), leaf.alias("leaf"),
        F.lower(F.hex("top.subroot")).alias("subroot"), F.lower(F.hex("top.root")).alias("root"), "path",
        F.sha2(siblings, 256).alias("proof_sha256"), fold(folded, F.col("path")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_digest(text: Column | str = "text") -> Column:
    """Leaf of a document: its id, source, language, length and text."""
    return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text) if isinstance(text, str) else text)


def verify_documents(spark: SparkSession, docs: DataFrame, seen_text: str | None = None) -> DataFrame:
    """``prove_rows`` for documents, grouped by source. ``seen_text`` names a column with the text to verify; by default it is ``text``."""
    leaf = document_digest()
    seen = document_digest(seen_text) if seen_text else F.lit(None).cast("string")
    return prove_rows(spark, docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
        F.when(seen != leaf, seen).alias("seen"))).withColumnsRenamed({"group": "source", "key": "doc_id"})
