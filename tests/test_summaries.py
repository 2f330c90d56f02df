"""Summaries against all choices of sentences, and the choice of items behind them."""

import itertools
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halyard.operators.optimum import best_choice
from halyard.operators.summaries import summarize
from halyard.plans import text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9)), max_size=9), st.integers(0, 30))
def test_choice_equals_all_choices(items, room):
    values, sizes = (np.array([i[j] for i in items], dtype=t) for j, t in ((0, float), (1, int)))
    chosen = best_choice(values, sizes, room)
    subsets = (c for n in range(len(items) + 1) for c in itertools.combinations(items, n))
    assert sizes[chosen].sum() <= room and sorted(set(chosen.tolist())) == chosen.tolist()
    assert values[chosen].sum() == max(sum(v for v, _ in c) for c in subsets if sum(s for _, s in c) <= room)


DOCS = {
    1: "The heron waits. The heron eats a frog and a fish! Boats pass. the heron waits. 12 34.",
    2: "Boats pass the old lock. A frog sings at night? The lock is shut.",
    3: "The lock.",
    4: "42. 17!",
}


@pytest.mark.parametrize("common_words", [0, 3, 1000])
def test_summaries_equal_all_choices(spark, common_words):
    docs = spark.createDataFrame([*DOCS.items(), (5, " "), (6, None), (7, "")], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in summarize(spark, docs, 9, common_words).collect()}
    assert set(found) == set(DOCS)
    sentences = {k: re.findall(r"[^.!?]+[.!?]", t) for k, t in DOCS.items()}
    norms = {k: [tuple(re.findall(r"\w+|[.!?]", s.lower())) for s in ss] for k, ss in sentences.items()}
    for k, ss in norms.items():
        def value(s):
            return sum(sum(w in other for other in ss) * math.log(len(DOCS) / sum(any(w in o for o in d) for d in norms.values()))
                       for w in set(s) if re.search("[a-z]", w))
        counted = [i for i, s in enumerate(ss) if s not in ss[:i]]
        best = max(sum(value(ss[i]) for i in c) for n in range(len(counted) + 1)
                   for c in itertools.combinations(counted, n) if sum(len(ss[i]) for i in c) <= 9)
        r, total = found[k], sum(value(ss[i]) for i in counted)
        places = [n - 1 for n in r["sent_nums"]]
        assert set(places) <= set(counted) and places == sorted(places)
        assert r["value"] == pytest.approx(best) and sum(value(ss[i]) for i in places) == pytest.approx(best)
        assert r["n_tokens"] == sum(len(ss[i]) for i in places) <= 9
        assert r["summary"] == " ".join(sentences[k][i].strip() for i in places)
        assert r["share"] == (pytest.approx(best / total) if total else None)


def test_only_rare_words_are_shuffled(spark):
    docs = spark.createDataFrame([*DOCS.items()], "doc_id long, text string")
    plan = summarize(spark, docs, 9)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "LeftAnti" in plan


def test_summaries_of_no_documents_and_long_words(spark):
    docs = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert summarize(spark, docs, 9).collect() == []
    long = "x" * 1000
    docs = spark.createDataFrame([(1, f"{long} b. {long}."), (2, "c.")], "doc_id long, text string")
    found = {r["doc_id"]: r["value"] for r in summarize(spark, docs, 9).collect()}
    assert found == pytest.approx({1: 5 * math.log(2), 2: math.log(2)})


def test_summaries_of_odd_documents(spark, odd):
    rows = text.document_summaries(spark, odd).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == text.doc_sentiment_mean(spark, odd).count()
    assert all(r["n_tokens"] <= text.SUMMARY_TOKENS and (r["share"] is None or 0 <= r["share"] <= 1) for r in rows)
