"""Every operator on documents takes nulls, empty and very long texts, repeated rows, an
empty table and columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

from halyard.llm import line_dedup, mixing, passage_quality, pieces, quality_rules, secrets, simhash, toxicity

ROWS = [(1, None), (2, ""), (3, " \t\n "), (None, "no id here"), (4, "same text twice"), (4, "same text twice"),
        (5, "word and the other " * 20_000), (6, "é😀 " * 60), (7, "x" * 300_000)]
CLASHING = ["n_words", "kept", "m", "size", "order", "copies", "hash", "gone", "clean", "print", "group", "score", "s", "t", "d"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


REPORTS = {
    "rules": lambda spark, docs: quality_rules.judge_documents(docs),
    "lines": line_dedup.remove_repeated_chunks,
    "secrets": secrets.find_secrets,
    "simhash": simhash.near_duplicates,
    "mix": mixing.plan_mix,
    "pieces": lambda spark, docs: pieces.encode_documents(spark, docs, model_file()),
    "quality": lambda spark, docs: passage_quality.score_quality(spark, docs, passage_quality.AttentionModel()),
    "toxicity": lambda spark, docs: toxicity.score_toxicity(spark, docs, None),
}
FILTERS = {
    "rules": lambda spark, docs: quality_rules.keep_good(docs),
    "lines": line_dedup.clean_documents,
    "simhash": simhash.keep_one_each,
    "mix": mixing.mix_documents,
}


def with_clashes(docs):
    return docs.withColumns({c: F.lit("extra") for c in CLASHING})


@pytest.mark.parametrize("name", REPORTS)
def test_a_row_for_each_row(spark, make_docs, name):
    rows = REPORTS[name](spark, with_clashes(make_docs(ROWS))).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 2, 3, 4, 4, 5, 6, 7]
    twice = [r for r in rows if r["doc_id"] == 4]
    assert twice[0] == twice[1]


@pytest.mark.parametrize("name", REPORTS)
def test_empty_table(spark, make_docs, name):
    assert REPORTS[name](spark, make_docs([])).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns(spark, make_docs, name):
    docs = with_clashes(make_docs(ROWS))
    kept = FILTERS[name](spark, docs)
    assert kept.columns == docs.columns
    assert {r["score"] for r in kept.collect()} <= {"extra"}
    assert FILTERS[name](spark, docs.limit(0)).count() == 0
