"""Rows that once gave wrong results or ended a query."""

from halyard.functions.text import split_sentences
from halyard.operators.annotate import span_tokens
from halyard.operators.relations import relation_triples
from halyard.plans.search import part_items


def test_span_before_the_sentence(spark):
    spans = spark.createDataFrame([(1, 1, 1, -3, -1)], "span_id long, doc_id long, sent_num int, span_start int, span_end int")
    sentences = spark.createDataFrame([(1, 1, "One two three.")], "doc_id long, sent_num int, sentence string")
    assert not span_tokens(spans, sentences).first().words


def test_an_adverb_is_no_relation(spark):
    rows = [(1, 1, "Ida", "NNP"), (1, 2, "quickly", "RB"), (1, 3, "Tom", "NNP"),
            (2, 1, "Ida", "NNP"), (2, 2, "quickly", "RB"), (2, 3, "called", "VBD"), (2, 4, "Tom", "NNP")]
    tagged = spark.createDataFrame([(d, 1, *r) for d, *r in rows], "doc_id long, sent_num int, tok_idx int, word string, tag string")
    assert [(r.doc_id, r.relation) for r in relation_triples(tagged).collect()] == [(2, "quickly called")]


def test_parts_that_cannot_be_items(spark, tmp_path):
    rows = [(1, "a", "b", "t", None, 5.0), (2, "a", "b", "t", 3, float("nan")), (3, "a", "b", "t", 4, 1.5), (4, "a", "b", "t", -1, 2.0)]
    spark.createDataFrame(rows, "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double").write.parquet(
        str(tmp_path / "part.parquet"))
    assert [tuple(r) for r in part_items(spark, str(tmp_path), 2).collect()] == [(0, 150.0, 4.0)]
