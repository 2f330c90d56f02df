"""SimHash groups, piece encoding, exact search, page text and the learned classifiers."""

import os
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from halyard.llm import html_blocks, main_text, passage_quality, pieces, simhash, topk, toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, odd_docs):
    prints = {(r.doc_id, r.text): plain_fingerprint(r.text) for r in odd_docs.collect()}
    nodes = list(prints.items())
    parent = list(range(len(nodes)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(nodes):
        for j, (_, b) in enumerate(nodes[:i]):
            if (a ^ b).bit_count() <= 3:
                parent[root(i)] = root(j)
    least = {}
    for i, ((doc_id, _), _) in enumerate(nodes):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    expected = {(doc_id, p, least[root(i)]) for i, ((doc_id, _), p) in enumerate(nodes)}
    got = {(r.doc_id, r["print"] % 2**64, r.component_id) for r in simhash.near_duplicates(spark, odd_docs).collect()}
    assert got == expected
    assert simhash.keep_one_each(spark, odd_docs).count() == len({root(i) for i in range(len(nodes))})


@pytest.mark.parametrize("crowd", [4096, 40])
def test_links_within_a_crowd(spark, monkeypatch, crowd):
    """Many fingerprints around one point: all links count, also when the crowd is dealt into pieces."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = np.random.default_rng(0)
    prints = {0} | {sum(1 << int(b) for b in draw.choice(62, k, replace=False)) for k in (1, 2, 3, 4, 5, 6) for _ in range(40)}
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    groups = {p: p for p in prints}
    for _ in range(8):
        for a in prints:
            groups[a] = min(groups[b] for b in prints if (a ^ b).bit_count() <= 3)
    found = simhash.linked_components(spark, simhash._link_prints(spark, df, 3))
    assert {r.node: r.component for r in found.collect()} == {p: g for p, g in groups.items() if list(groups.values()).count(g) > 1}


def test_every_close_pair_shares_an_anchor():
    draw = np.random.default_rng(1)
    half = draw.integers(0, 2**32, 2000, dtype=np.uint32)
    near = simhash.anchors(half)[1]
    for bit in range(32):
        home = simhash.anchors(half ^ np.uint32(1 << bit))[0]
        assert (near == home[:, None]).any(1).all()


def test_pieces_equal_the_library(spark, odd_docs, make_docs):
    hard = ["  a  b ", "a\tb\n c", "▁x", "a▁ ▁b▁", " ", "\x00a", "a</s>b <unk> <s>", "😀🏽 ü̈\n\n  x", "é 　x"]
    docs = odd_docs.select("doc_id", "text").union(make_docs(list(enumerate(hard, 10**9))).select("doc_id", "text"))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [r.text or "" for r in docs.collect()]
    expected = sorted((ids, library.decode(ids)) for ids in (library.encode(t, add_eos=True) for t in texts))
    assert sorted((r.ids, r.decoded) for r in pieces.encode_documents(spark, docs, MODEL).collect()) == expected


def test_chunk_table_is_emptied_when_full():
    small, large = pieces.ChunkTable(MODEL, limit=50), pieces.ChunkTable(MODEL)
    for k in range(30):
        text = " ".join(f"word{k}{i}" for i in range(5))
        assert small.encode(text) == large.encode(text)
        assert len(small.ids) <= 10


def test_top_products_are_exact(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(0, 0.2, 16).tolist()) for i in range(600)]
    vectors += [(i, vectors[i % 7][1]) for i in range(600, 660)]  # ties
    bad = [(1000, None), (1100, [None] * 16), (1200, [float("nan")] * 16), (1300, [float("inf")] * 16), (None, [0.5] * 16), (1400, [])]
    df = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    ids, x = np.array([i for i, _ in vectors]), np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    expected = []
    for q in ids[ids % 100 == 0]:
        scores = x @ x[q]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:10]
        expected += [(q, r, ids[k], scores[k]) for r, k in enumerate(order, 1)]
    got = topk.top_products(spark, df.repartition(5)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
    few = topk.top_products(spark, df.where("vec_id in (0, 3, 4)")).collect()
    assert len(few) == 2
    assert topk.top_products(spark, df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4096, 2])
def test_repeated_queries_are_one(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 0.2, 8).tolist()) for i in range(1, 90)]
    queries = [(0, draw.normal(0, 0.2, 8).tolist())] * 12 + [(100, draw.normal(0, 0.2, 8).tolist()) for _ in range(5)]
    whole = lambda v: np.floor(1024 * np.array(v)).astype(int)
    expected = []
    for q in (0, 100):
        mine = [whole(v) for i, v in queries if i == q]
        scores = sorted((-max(int(whole(v) @ m) for m in mine), i) for i, v in rows + queries if i != q)
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:10], 1)]
    df = spark.createDataFrame(rows + queries, "vec_id long, embedding array<double>").repartition(4)
    assert sorted(tuple(r) for r in topk.top_products(spark, df).collect()) == expected


def test_blocks_of_faulty_pages():
    page = '<p>One <b>tw</b>o&nbsp;&amp; th<p>next<br>line<script>var a="</p>";</script> <!-- no > --> x < y &am'
    assert [b.text for b in html_blocks.blocks(page)] == ["One two & th", "next", "line x < y &am"]
    assert html_blocks.blocks(None) == html_blocks.blocks("<div><p> </p>") == []
    assert html_blocks.blocks("<p>a<script>never closed")[0].text == "a"


@pytest.mark.parametrize("many", [
    "<ul>" + "<li>item <b>x</b>" * 400 + "</ul>", "<table>" + "<tr><td>a<td>b" * 300 + "</table>",
    "<dl>" + "<dt>a<dd>b" * 300 + "</dl>", "<div>" * 400 + "deep" + "</div>" * 400,
    "<ul>" + "<li>item" * 400 + '<div class="advert">Buy</div></ul>'])
def test_long_lists_and_deep_pages_keep_their_paths(many):
    page = f'<div class="article"><p>First{many}<div class="advert">Buy</div><p>Last</div><p>Outside'
    found = {b.text: b.path for b in html_blocks.blocks(page)}
    assert "advert" in found["Buy"] and "article" in found["Buy"]
    assert found["Last"] == {"div", "article", "p"} and found["Outside"] == {"p"}


def test_items_close_the_one_before():
    page = "<ul><li class=one>a<ul><li class=in>b</ul>c<li class=two>d</ul><table><tr class=r><td class=x>e<table><td>f</table>g<tr><th>h</table>"
    found = {b.text: b.path for b in html_blocks.blocks(page)}
    assert "one" in found["b"] and "in" not in found["c"] and "one" in found["c"] and found["d"] == {"ul", "li", "two"}
    assert "x" in found["f"] and "x" in found["g"] and found["h"] == {"table", "tr", "th"}


@pytest.mark.parametrize("unit", ["if x<y then ", "x<y don't ", 'x<y "a ', "</x ", "<li>x"])
def test_faulty_markup_takes_linear_time(unit):
    start = time.process_time()
    html_blocks.blocks("<p>" + unit * (2_000_000 // len(unit)))
    assert time.process_time() - start < 20


def test_deciding_names_stay_on_very_deep_pages():
    page = "".join(f'<div class="{"x" * (i % 97)}y{"z" * (i // 97)}">' for i in range(3000)) + '<div class="advert other">Buy'
    (block,) = html_blocks.blocks(page, frozenset(["advert"]))
    assert "advert" in block.path and "other" not in block.path


def test_main_text(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    labeller = main_text.fit_labeller(pages)
    # Made-up pages in layouts that the table doesn't have.
    first = """<div id="top-menu"><a>Home</a></div><div class="cookie-notice">We use cookies</div><main><h1>A title</h1>
      <p>First  paragraph &eacute;.</p><div class="ad-box">Buy now</div><p>Second paragraph of it.</p>
      <section class="comments"><p>Great, I liked it</p></section></main><aside><p>Related things</p></aside>"""
    second = """<header>Site</header><div class="post-content"><h1>Headline</h1><p>Some words here.</p></div><footer>(c)</footer>"""
    third = """<html class="no-menu"><body class="has-sidebar article-page"><div class="wrap with-sidebar"><main><h1>On top</h1><p>All of this stays.</p></main>
      <div class="sidebar"><p>Popular posts</p></div></div></body></html>"""
    rows = [(1, "u", first), (2, "u", second), (3, None, None), (4, "u", ""), (5, "u", "<nav><a>only a menu</a></nav>"), (6, "u", third)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark, df, labeller).collect()}
    assert got == {1: "A title First paragraph é. Second paragraph of it.", 2: "Headline Some words here.", 3: "", 4: "", 5: "", 6: "On top All of this stays."}
    assert main_text.extract_main_text(spark, df.limit(0)).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = passage_quality.fit_quality(spark, docs, labels.where(~unseen))
    scores = passage_quality.score_quality(spark, docs, model).join(labels.where(unseen), "doc_id")
    assert scores.select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    chain = toxicity.fit_toxicity(spark, docs, labels.where(~unseen))
    found = toxicity.score_toxicity(spark, docs, chain).join(labels.where(unseen).select("doc_id", F.col("toxic").alias("y")), "doc_id")
    hits, flagged, toxic = found.select(F.count_if(F.col("is_toxic") & (F.col("y") == 1)), F.count_if("is_toxic"), F.count_if(F.col("y") == 1)).first()
    assert hits > 0.85 * toxic and hits > 0.9 * flagged
