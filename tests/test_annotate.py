"""Annotators on built sentences, and what is derived from their mentions and classes."""

import datetime
import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from halyard.operators import annotate as ann
from halyard.operators import lexicon as lx
from halyard.operators import relations as rel
from halyard.operators import segment as seg
from halyard.plans import annotate as pa
from halyard.plans import text

# Made-up word lists and sentences for the test: each sentence stands for the rules named beside it.
GAZ = [("Tolvane", "PERSON"), ("Tolvane Glassworks", "ORGANIZATION"), ("TOLVANE   glassworks", "ORGANIZATION"),
       ("Glassworks Lane", "LOCATION"), ("Ostrey", "LOCATION"), ("", "LOCATION"), ("Kettle", None)]
TAGS = [("the", "DT"), ("old", "JJ"), ("ferries", "NNS"), ("left", "VBD"), ("quietly", "RB"), ("geese", "NNS"), ("ate", "VBD")]
SENTS = [
    (11, "At 7 the owner, Tolvane, shut Tolvane Glassworks Lane"),  # the longest phrase wins, then the earlier one
    (12, "ostrey froze every January"),  # case doesn't matter; months are dates
    (13, "The old ferries left quietly. Geese ate"),  # two sentences of different length
]


@pytest.fixture(scope="module")
def annotated(spark):
    sentences = seg.sentence_rows(spark.createDataFrame(SENTS, "doc_id long, text string"))
    tokens = seg.token_rows(sentences)
    gaz = lx.normalize_gazetteer(spark.createDataFrame(GAZ, "phrase string, entity string"))
    entities = ann.entity_tags(tokens, gaz, 2)
    rows = [(n, 1, word, tag, "a") for n, (word, tag) in enumerate(TAGS)]
    lexicon = lx.learn_pos_lexicon(spark.createDataFrame(rows, "sent_id long, tok_idx int, word string, tag string, annotator string"))
    return sentences, entities, lexicon, ann.pos_tags(tokens, lexicon)


def test_entities(annotated):
    entities = annotated[1]
    found = {(r.doc_id, r.word, r.tok_idx): r.entity for r in entities.where("entity <> 'O'").collect()}
    assert found == {
        (11, "7", 2): "NUMBER", (11, "Tolvane", 6): "PERSON", (11, "Tolvane", 9): "ORGANIZATION",
        (11, "Glassworks", 10): "ORGANIZATION", (11, "Lane", 11): "LOCATION",
        (12, "ostrey", 1): "LOCATION", (12, "January", 4): "DATE"}
    mentions = {(r.doc_id, r.start_idx, r.end_idx, r.norm) for r in ann.entity_mentions(entities).collect()}
    assert mentions == {(11, 6, 6, "tolvane"), (11, 9, 10, "tolvane glassworks"), (11, 11, 11, "lane"), (12, 1, 1, "ostrey")}


def test_phrases_equal_listed_ones(spark):
    # Made up for the test: every phrase of up to three words over two letters, some with an entity.
    names = {" ".join(w): "ABC"[i % 3] for n in (1, 2, 3) for i, w in enumerate(itertools.product("xy", repeat=n)) if (i + n) % 3 == 0}
    gaz = spark.createDataFrame([(k, k.count(" ") + 1, e) for k, e in names.items()], "key string, n_tok int, entity string")
    sentences = [" ".join(w) for w in itertools.product("xyz", repeat=5)]
    tokens = seg.token_rows(spark.createDataFrame([(i, 1, s) for i, s in enumerate(sentences)], "doc_id int, sent_num int, sentence string"))
    for r in ann.entity_tags(tokens, gaz, 3).collect():
        words = sentences[r.doc_id].split()
        covering = [(-n, start, names[p]) for n in (1, 2, 3) for start in range(max(1, r.tok_idx - n + 1), r.tok_idx + 1)
                    if (p := " ".join(words[start - 1:start - 1 + n])) in names and start - 1 + n <= 5]
        assert (r.match_start, r.entity) == (min(covering)[1:] if covering else (None, "O")), (words, r.tok_idx)


def test_code_for_a_token_is_compiled(spark, annotated, capsys):
    # Java only interprets methods of more than 8000 bytes, which takes many times as long.
    forms = spark.createDataFrame([("geese", "NNS", "goose")], "word string, tag string, lemma string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan shows its code before it runs
    try:
        ann.lemmas(annotated[3], forms).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_token_at_a_position(spark, annotated):
    sentences, _, lexicon, _ = annotated
    forms = spark.createDataFrame([("geese", "NNS", "goose")], "word string, tag string, lemma string")

    def at(position):
        return {r.sent_num: (r.word, r.lemma) for r in ann.token_at(sentences, lexicon, forms, position).where("doc_id = 13").collect()}

    assert at(0) == {1: ("The", "the"), 2: ("Geese", "goose")}
    assert at(2) == {1: ("ferries", "ferry"), 2: (None, None)}
    assert at(-1) == {1: (None, None), 2: (None, None)}


def test_span_heads(spark, annotated):
    _, _, _, tagged = annotated
    spans = [(1, 13, 1, 0, 3), (2, 13, 1, 0, 5), (3, 13, 2, 1, 1), (4, 13, 2, 0, 3), (5, 13, 9, 0, 1)]
    df = spark.createDataFrame(spans, "span_id long, doc_id long, sent_num int, span_start int, span_end int")
    heads = {r.span_id: (r.valid, r.head_index, r.head_word) for r in rel.span_heads(df, tagged).collect()}
    nothing = (False, None, None)
    assert heads == {1: (True, 2, "ferries"), 2: (True, 3, "left"), 3: nothing, 4: nothing, 5: nothing}


def test_dependencies_form_a_tree(annotated):
    tagged = annotated[3]
    heads, sizes = {}, {}
    for r in rel.dependency_edges(tagged).collect():
        heads.setdefault((r.doc_id, r.sent_num), {})[r.target_index] = r.source_index
    for r in tagged.groupBy("doc_id", "sent_num").agg(F.count("*").alias("n")).collect():
        sizes[r.doc_id, r.sent_num] = r.n
    for sentence, n in sizes.items():
        up = heads[sentence]
        assert len(up) == n - 1
        for token in up:
            for _ in range(n):
                token = up.get(token, token)
            assert token not in up  # every way up ends at the root


def collected(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def mentions(spark, odd):
    return collected(pa.entity_mentions(spark, odd))


@pytest.fixture(scope="module")
def classes(spark, odd):
    return {(r["doc_id"], r["sent_num"]): r["class"] for r in collected(text.sentence_sentiment(spark, odd))}


def test_entity_network_equals_listed_pairs(spark, odd, mentions, classes):
    in_sentence, of_entity, together = defaultdict(set), defaultdict(set), defaultdict(set)
    for m in mentions:
        in_sentence[m["doc_id"], m["sent_num"]].add((m["norm"], m["entity"]))
        of_entity[m["norm"], m["entity"]].add((m["doc_id"], m["sent_num"]))
    for place, names in in_sentence.items():
        for pair in itertools.combinations(sorted(names), 2):
            together[pair].add(place)
    found = {((r["norm_a"], r["entity_a"]), (r["norm_b"], r["entity_b"])): r for r in collected(pa.entity_network(spark, odd))}
    assert found.keys() == together.keys() and found
    for (a, b), places in together.items():
        r = found[a, b]
        lift = len(places) * len(classes) / (len(of_entity[a]) * len(of_entity[b]))
        assert (r["n_sentences"], r["n_docs"], r["lift"]) == (len(places), len({d for d, _ in places}), pytest.approx(lift))


def test_entity_sentiment_and_trend(spark, odd, mentions, classes):
    docs = {r["doc_id"]: r for r in collected(text.corpus_current(spark, odd).select("doc_id", "feed", "published_at"))}
    whole, weekly = defaultdict(list), defaultdict(list)
    for m in mentions:
        doc, place = docs[m["doc_id"]], (m["doc_id"], m["sent_num"])
        day = doc["published_at"].date()
        whole[m["norm"], m["entity"]].append(place)
        weekly[doc["feed"], m["norm"], m["entity"], day - datetime.timedelta(day.weekday())].append(place)

    def mean(places):
        return sum(classes[p] for p in set(places)) / len(set(places))

    found = {(r["norm"], r["entity"]): (r["n_sentences"], r["mean_class"]) for r in collected(pa.entity_sentiment(spark, odd))}
    assert found == {name: (len(set(p)), pytest.approx(mean(p))) for name, p in whole.items()}
    trend = {(r["feed"], r["norm"], r["entity"], r["week"]): r for r in collected(pa.feed_entity_trend(spark, odd))}
    assert trend.keys() == weekly.keys()
    last = {}
    for key in sorted(weekly):
        r, here = trend[key], mean(weekly[key])
        change = here - last[key[:3]] if key[:3] in last else None
        assert (r["n_mentions"], r["n_sentences"], r["mean_class"]) == (len(weekly[key]), len(set(weekly[key])), pytest.approx(here))
        assert r["change"] == (None if change is None else pytest.approx(change, abs=1e-12))
        last[key[:3]] = here


def test_revision_changes(spark, tmp_path):
    # Made-up revisions for the test.
    texts = [(1, 1, "Fine. Good day. Fine."), (1, 3, "Fine. Fine. Bad luck. Fine. Fine."), (1, 4, None), (1, 7, "Good day."),
             (2, 5, "Alone."), (3, 1, ""), (3, 2, " ")]
    spark.createDataFrame(texts + texts[:2], "doc_id long, revision int, text string").write.parquet(str(tmp_path / "corpus_docs.parquet"))
    spark.createDataFrame([("good", "sentiment", 1), ("bad", "sentiment", -2)], "term string, kind string, weight int").write.parquet(
        str(tmp_path / "lexicon_terms.parquet"))
    rows = sorted(map(tuple, text.revision_sentiment_changes(spark, str(tmp_path)).collect()))
    assert rows == [
        (1, 3, 1, pytest.approx(8 / 5), pytest.approx(7 / 3), pytest.approx(8 / 5 - 7 / 3), 3, 1),
        (1, 4, 3, None, pytest.approx(8 / 5), None, 0, 5),
        (1, 7, 4, 3.0, None, None, 1, 0),
        (3, 2, 1, None, None, None, 0, 0)]


@pytest.mark.parametrize("query", [
    pa.entity_tags, pa.entity_mentions, pa.entity_sentiment, pa.feed_entity_trend, pa.sentence_annotation_arrays, pa.token_at, pa.lemma_rows,
    ])
def test_tokens_are_made_once(spark, odd, query):
    """The plan reads the deliveries in one place only."""
    plan = query(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation" in line and "published_at" in line]) == 1
