"""Sentence classes, document means, labels and the report, on built rows and the odd table."""

import math

import pytest
from pyspark.sql import functions as F

from halyard.functions.text import sentiment_label
from halyard.operators.lexicon import normalize_lexicon
from tests.brute_force_rules import norm, sentence_class, sentences, tokens

LEXICON = [("great", "sentiment", 1), (" Great ", "sentiment", 1), ("terrible", "sentiment", -2),
           ("not", "negator", None), ("NEVER", "negator", None), ("isn't", "negator", None),
           ("slow", "sentiment", -1), ("slow", "sentiment", -2), ("", "sentiment", 2), ("bad", None, -1)]

DOCS = [
    (1, "Quillmark Harbour opened a library last spring. It has a great reading room."),
    (2, "The ferry leaves Norvale at noon. Everyone says it is a great trip."),
    (3, "It is not great."),
    (4, None),
    (5, ""),
    (6, "   "),
    (7, "Never, ever terrible. Slow isn't great"),
    (8, "Bad bad bad."),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return normalize_lexicon(spark.createDataFrame(LEXICON, "term string, kind string, weight int"))


def test_lexicon_normalisation(lexicon):
    rows = {(r.term, r.kind): r for r in lexicon.collect()}
    assert rows[("great", "sentiment")].n_rows == 2 and rows[("great", "sentiment")].weight == 1
    assert rows[("slow", "sentiment")].weight == -1 and rows[("slow", "sentiment")].conflicting
    assert rows[("never", "negator")].weight is None
    assert ("", "sentiment") not in rows and not any(k[0] == "bad" for k in rows)


def test_labels(spark):
    values = [0.0, 1.99, 2.0, 2.01, 4.0, -1.0, -0.5, 4.01, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.l for r in df.select(sentiment_label(F.col("x")).alias("l")).collect()]
    assert got == ["neg", "neg", "neu", "pos", "pos", "unk", "", "", "", None]
