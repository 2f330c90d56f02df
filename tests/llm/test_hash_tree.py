"""The manifest against a plain recursive version, on small and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from halyard.llm.hash_tree import prove_rows, verify_documents

ROWS = "group string, key long, leaf string, seen string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """Root of a list of hashes, and for each the siblings (left, right) on the way up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = grow([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:]))] + above[n] for n, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = {g: grow([r[2] for r in leaves[g]]) for g in groups}
    root, tops = grow([trees[g][0] for g in groups])
    out = []
    for g, top in zip(groups, tops):
        for r, path in zip(leaves[g], trees[g][1]):
            folded = r[3] or r[2]
            for left, right in path + top:
                folded = digest(left, folded, right)
            out.append((g, r[1], r[2], trees[g][0], root, digest(*[a + b for a, b in path + top]), folded, folded == root))
    return out


def key(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"": 4, None: 2, "é": 10, "z": 28, "Z": 1}])
def test_equals_plain_tree(spark, sizes):
    rows = [(g, i * 7 % 31, digest(str(g), str(i)), digest("changed") if i % 4 == 1 else None) for g, n in sizes.items() for i in range(n)]
    rows += [(next(iter(sizes)), None, digest("no key"), None)] * 2
    found = prove_rows(spark, spark.createDataFrame(rows, ROWS)).drop("path").collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_documents_with_changed_text(spark, make_docs):
    docs = make_docs([(1, "one\ntwo"), (2, None), (3, ""), (4, "x" * 100_000, "b"), (4, "x" * 100_000, "b")]).withColumn("leaf", F.lit(1))
    seen = docs.withColumn("copy", F.replace("text", F.lit("\n"), F.lit("")))
    assert {r["doc_id"]: r["verified"] for r in verify_documents(spark, seen, "copy").collect()} == {1: False, 2: True, 3: True, 4: True}
    leaf = verify_documents(spark, docs).where("doc_id = 2").first()["leaf"]
    assert leaf == digest("1:2", "1:a", "2:en", "1:0", "-")


def test_empty_table(spark, make_docs):
    assert verify_documents(spark, make_docs([])).count() == 0
