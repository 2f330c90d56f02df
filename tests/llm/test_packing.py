"""Packing as an exact round trip: every token in one piece, every sequence full."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from halyard.llm.packing import END_ID, WINDOW, balanced_steps, pack_documents, tier


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def check(spark, folder, rows, docs):
    found = pack_documents(spark, docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in found:
        assert zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"] > 0
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        mine = sorted(pieces[doc_id], key=lambda r: r["start"])
        assert [i for r in mine for i in r["ids"]] == ids
        assert [r["start"] for r in mine] == [sum(x["length"] for x in mine[:i]) for i in range(len(mine))]
        assert {r["doc_tokens"] for r in mine} == {len(ids)}
    for s in sequences.values():
        s.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in s] == [sum(x["length"] for x in s[:i]) for i in range(len(s))]
        size = sum(r["length"] for r in s)
        assert size <= WINDOW and size & (size - 1) == 0
        assert len({r["step_id"] for r in s}) == 1
        steps[s[0]["step_id"]].add(size)
    assert all(len(sizes) == 1 for sizes in steps.values())
    return found


def test_round_trip(spark, folder, sample_docs):
    docs = sample_docs.select("doc_id", "text")
    found = check(spark, folder, [tuple(r) for r in docs.collect()], docs)
    sizes = defaultdict(int)
    for r in found:
        sizes[r["sequence_id"]] += r["length"]
    assert sum(n for n in sizes.values() if n >= 256) > 0.999 * sum(sizes.values())


def test_odd_texts(spark, folder, make_docs):
    rows = [(1, None), (2, ""), (3, "a <|endoftext|> b"), (4, "word " * 20_000), (5, "\n \t　" * 3000), (6, "é" * 9999), (7, "\x00\U0001f600")]
    check(spark, folder, rows, make_docs(rows))


def test_repeated_rows_and_empty_table(spark, folder, make_docs):
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    found = pack_documents(spark, make_docs([(1, "a b c")] * 3 + [(None, "d")]).coalesce(1), ranks).collect()
    assert sum(r["length"] for r in found if r["doc_id"] == 1) == 12 and sum(r["length"] for r in found) == 14
    assert pack_documents(spark, make_docs([]), ranks).count() == 0


def test_tiers_and_steps():
    assert [tier(n) for n in (1, 256, 257, 1024, 1025, 2048)] == [256, 256, 512, 1024, 2048, 2048]
    steps = balanced_steps(np.array([2048] * 33 + [256] * 5))
    assert sorted(np.bincount(steps).tolist()) == [5, 16, 17] and len(set(steps[33:])) == 1
