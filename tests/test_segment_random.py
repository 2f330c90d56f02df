"""Random texts built from the characters that matter to the rules, checked against the
brute-force restatement of sentences and tokens."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halyard.functions import text as tx
from tests.brute_force_rules import sentences, tokens

PIECES = ["Dr", "Mr", "Mrs", "Prof", "St", "Ms", "x", "ab", "É", "ø", "7", "3", "'", "’", ".", "..", "!", "?",
          " ", "  ", "\t", "\n", "\xa0", " ", ",", "-", "<", ">", "é", "\U0001F600", "isn't"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=40, max_size=40))
def test_random_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select("i", tx.split_sentences(F.col("text")).alias("s"),
                    F.transform(tx.split_sentences(F.col("text")), lambda s: tx.tokenize(s)).alias("t")).collect()
    for r in got:
        expected = sentences(texts[r.i])
        assert list(r.s) == expected, repr(texts[r.i])
        assert [list(x) for x in r.t] == [tokens(s) for s in expected], repr(texts[r.i])
