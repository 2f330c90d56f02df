"""The learned parser and the learned mention linker, on small texts and against brute force."""

import itertools
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halyard.operators import parsing

TOKENS = "text_id long, sent_num int, tok_idx int, word string, tag string, head_idx int, relation string, chain int, annotator string"


def leads_to_root(heads):
    for start in range(1, len(heads) + 1):
        seen = set()
        while start:
            if start in seen:
                return False
            seen.add(start)
            start = heads[start - 1]
    return True


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 5).flatmap(lambda n: st.lists(st.lists(st.integers(-9, 9), min_size=n + 1, max_size=n + 1), min_size=n, max_size=n)))
def test_best_tree_is_best_of_all_trees(scores):
    n = len(scores)
    arcs = [{h: float(s) for h, s in enumerate(row) if h != i + 1} for i, row in enumerate(scores)]
    total = max(sum(arcs[i][h] for i, h in enumerate(heads))
                for heads in itertools.product(*arcs) if leads_to_root(heads))
    found = parsing.best_tree(arcs)
    assert leads_to_root(found) and sum(arcs[i][h] for i, h in enumerate(found)) == total


def test_heads_without_anything_learned_form_one_tree():
    for n in (1, 2, 300):
        heads, relations = parsing.choose_heads(["NN"] * n, [[]] * n)
        assert heads.count(0) == 1 and leads_to_root(heads) and len(relations) == n


def sentence(text_id, sent_num, annotator, words, heads):
    return [(text_id, sent_num, i, w, t, h, r, None, annotator) for i, ((w, t), (h, r)) in enumerate(zip(words, heads), 1)]


def test_parser_learns_from_other_annotators_only(spark):
    words = [("big", "JJ"), ("dogs", "NNS"), ("bark", "VBP")]
    rows = sentence(1, 1, "a", words, [(2, "amod"), (3, "NSUBJ"), (0, "root")])
    rows += sentence(2, 1, "b", words, [(2, "amod"), (3, "nsubj"), (None, None)])
    rows += sentence(3, 1, "c", words, [(3, "x"), (3, "x"), (3, "x")])  # the last one heads itself
    described = parsing.described_tokens(parsing.parsed_sentences(spark.createDataFrame(rows + rows[:2], TOKENS)))
    found = parsing.parse_tokens(described, parsing.head_counts(described.where("annotator = 'a'")), leave_out=True)
    heads = {(r["text_id"], r["tok_idx"]): (r["head"], r["relation"]) for r in found.collect()}
    assert [heads[2, i] for i in (1, 2, 3)] == [(2, "amod"), (3, "nsubj"), (0, "root")]
    assert [heads[3, i] for i in (1, 2, 3)] == [(2, "amod"), (3, "nsubj"), (0, "root")]
    # Nobody else taught the parser about a's own text: its heads are still a tree.
    assert leads_to_root([heads[1, i][0] for i in (1, 2, 3)])
    scores = {r["annotator"]: r for r in parsing.score_parses(described, found).collect()}
    assert (scores["b"]["n_tokens"], scores["b"]["n_correct"], scores["b"]["n_labelled"], scores["b"]["accuracy"]) == (2, 2, 2, 1.0)
    # c's second token has its true head, by another name; others' adjectives and nouns have their heads one to the right.
    assert (scores["c"]["n_tokens"], scores["c"]["n_correct"], scores["c"]["n_labelled"], scores["c"]["n_base"]) == (3, 1, 0, 2)


def mention_rows(text_id, annotator, mentions):
    """One sentence per mention: its words, then a verb."""
    rows = []
    for s, (words, tag, chain) in enumerate(mentions, 1):
        rows += [(text_id, s, i, w, tag, None, None, chain, annotator) for i, w in enumerate(words.split(), 1)]
        rows.append((text_id, s, len(words.split()) + 1, "sleeps", "VBZ", None, None, None, annotator))
    return rows


def n_needed(n_tokens):
    return 0.9 * n_tokens


def test_parsing_a_large_batch_takes_little_memory():
    heads = [{"tag": "NN", "step": s, "relation": "dep", "chance": 0.1} for s in range(1, 21)]
    tokens = [{"place": i, "tok_idx": i, "tag": "NN", "heads": heads} for i in range(1, 11)]
    batch = pa.table({"text_id": range(2000), "sent_num": [1] * 2000, "tokens": [tokens] * 2000}).to_batches()[0]
    tracemalloc.start()
    n = sum(b.num_rows for b in parsing._parse(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 20_000
    assert peak < 30e6
