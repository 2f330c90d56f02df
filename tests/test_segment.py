"""Sentence and token rules against a brute-force restatement, on odd rows and the odd table."""

import time

from pyspark.sql import functions as F

from halyard.functions import text as tx
from halyard.operators import corpus as corp
from halyard.operators import segment as seg
from halyard.sources import read_table
from tests.brute_force_rules import norm, sentences, tokens

ODD_TEXTS = [
    "Dr. Lee paid 3.5.",
    "Hello.   ",
    ". Hello",
    "...and so on",
    "a\n\nb",
    "isn't rock'n'roll 90's ab1'c x'y' can’t",
    "St.St. Mr. X",
    "Wait... what?! ok",
    "\xa0 x.\xa0y",
    "No final punctuation",
    "Café and café \U0001F600!",
    "<p>Hello, <b>world</b>!</p>",
    "",
    "   ",
]


def test_rules_on_odd_rows(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(99, None)], "doc_id long, text string")
    got = {r.doc_id: list(r.s) if r.s is not None else None
           for r in df.select("doc_id", tx.split_sentences(F.col("text")).alias("s")).collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == sentences(t), t
    assert got[99] is None
    toks = seg.token_rows(seg.sentence_rows(df)).collect()
    by_sent = {}
    for r in toks:
        by_sent.setdefault((r.doc_id, r.sent_num), []).append((r.tok_idx, r.word, r.norm))
    for i, t in enumerate(ODD_TEXTS):
        for n, s in enumerate(sentences(t), start=1):
            words = [w for _, w, _ in sorted(by_sent[(i, n)])]
            assert words == tokens(s)
            assert [x for _, _, x in sorted(by_sent[(i, n)])] == [norm(w) for w in words]


def test_rules_on_odd_table(spark, odd):
    docs = corp.current_documents(read_table(spark, odd, "corpus_docs"))
    rows = docs.select("doc_id", "text", tx.split_sentences(F.col("text")).alias("s")).collect()
    for r in rows:
        assert (list(r.s) if r.s is not None else []) == sentences(r.text)
        # concatenating the sentences gives the text, ignoring white space
        if r.text:
            assert "".join("".join(r.s).split()) == "".join(r.text.split()) or any(
                c in r.text for c in "\x85     　")


def test_markup_clean(spark):
    df = spark.createDataFrame(
        [(1, "<p>Hello, <b>world</b>!</p>"), (2, "a <!-- x --> b <script>var s = '</p>';</script> c &amp; d"),
         (3, "no markup < 3"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.clean, r.had_markup) for r in seg.markup_clean(df).collect()}
    assert got[1] == ("Hello , world !", True)
    assert got[2] == ("a b c & amp ; d", True)
    assert got[3] == ("no markup < 3", False)
    assert 4 not in got


def test_tokens_reuse_document_partitioning(spark, sf001, capsys):
    docs = corp.current_documents(read_table(spark, sf001, "corpus_docs"))
    seg.token_rows(seg.sentence_rows(docs)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1


def test_very_long_runs(spark):
    """Long runs of dots and of joined letters neither exhaust the stack nor take long."""
    n = 100_000
    texts = {"dots": "." * n, "dots and a letter": "." * n + "x", "joined": "x'" * n + "x", "both": "a" + "." * n + " b'" + "c'd" * n}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    s = tx.split_sentences(F.col("text"))
    got = {r.name: (r.sentences, r.tokens) for r in df.select(
        "name", F.size(s).alias("sentences"), F.size(tx.tokenize(F.col("text"))).alias("tokens")).collect()}
    assert got == {"dots": (1, n), "dots and a letter": (1, n + 1), "joined": (1, 1), "both": (2, n + 2)}


def test_sentences_take_little_longer_than_a_plain_search(spark):
    """Most characters can't end a sentence and are passed over at once."""
    df = spark.range(1).select(F.repeat(F.lit("word and word "), 100_000).alias("text"))

    def fastest(found):
        times = []
        for _ in range(5):
            start = time.perf_counter()
            assert df.select(F.size(found)).first()[0] == 1
            times.append(time.perf_counter() - start)
        return min(times)

    plain = F.regexp_extract_all("text", F.lit(r"[^\n]+?(?:[.!?]|\n|\z)"), 0)
    assert fastest(tx.split_sentences(F.col("text"))) < 5 * fastest(plain)
