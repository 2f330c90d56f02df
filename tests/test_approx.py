"""Approximate distinct words and length quantiles against exact computations."""

import math

from halyard.plans import text
from halyard.plans.text import _current, _letter_tokens
from halyard.operators import segment as seg


def test_distinct_words_within_five_percent(spark, sf001):
    approx = {r.feed: r for r in text.distinct_words_approx(spark, sf001).collect()}
    exact = {}
    for r in _letter_tokens(spark, sf001).select("feed", "norm").collect():
        exact.setdefault(r.feed, set()).add(r.norm)
    assert approx.keys() == exact.keys()
    for feed, words in exact.items():
        assert abs(approx[feed].approx_words - len(words)) <= 0.05 * len(words)


def test_length_quantiles_positions(spark, sf001):
    got = {r.feed: r for r in text.doc_length_quantiles_approx(spark, sf001).collect()}
    lengths = {}
    docs = seg.document_token_counts(_current(spark, sf001, ("feed",)), keep=("feed",))
    for r in docs.collect():
        lengths.setdefault(r.feed, []).append(r.n_tokens)
    for feed, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[feed].n_docs == n
        for q, v in ((0.5, got[feed].p50), (0.9, got[feed].p90), (0.99, got[feed].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (feed, q)
