"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each block becomes a vector of its hashed tag path
and its hashed words, and a bidirectional LSTM labels every block as article or not,
with the whole page as context. It learns from pages of the table itself: blocks are
labelled by the names of the elements around them, and other arrangements of the same
blocks (side columns, comments, forms, notices, articles in differently named elements)
are added, so that it does not depend on one template.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.batches import slices
from halyard.llm.html_blocks import Block, blocks
from halyard.llm.samples import hashed_sample
from halyard.session import ship_code

# Names of elements, classes and ids that hold the article, and of those that hold something else.
ARTICLE = ("article", "main", "content", "post", "entry", "story")
OTHER = ("nav", "menu", "header", "footer", "aside", "sidebar", "ad", "advert", "advertisement", "banner", "promo", "sponsor",
         "sponsored", "cookie", "notice", "consent", "popup", "newsletter", "subscribe", "form", "button", "login", "search",
         "comment", "reply", "discussion", "related", "recommended", "share", "social", "breadcrumb", "pagination", "copyright")

DECIDING = frozenset(ARTICLE + OTHER)

PATH_BUCKETS, WORD_BUCKETS = 512, 32
WIDTH = PATH_BUCKETS + WORD_BUCKETS + 2
HIDDEN = 12
TRAIN_PAGES = 240
TRAIN_BLOCKS = 60
TRAIN_WORDS = 400
ROUNDS = 12
PAGES_AT_ONCE = 128


@lru_cache(maxsize=1 << 16)
def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % buckets


def vectors(page: list[Block], known: dict[frozenset[str], list[int]]) -> np.ndarray:
    """One row per block. ``known`` remembers the buckets of paths."""
    x = np.zeros((len(page), WIDTH), dtype=np.float32)
    for row, (path, text) in zip(x, page):
        if path not in known:
            known[path] = [_bucket(name, PATH_BUCKETS) for name in path]
        row[known[path]] = 1
        words = text.split()
        found = np.bincount([_bucket(word, WORD_BUCKETS) for word in words], minlength=WORD_BUCKETS)
        row[PATH_BUCKETS:PATH_BUCKETS + WORD_BUCKETS] = found / (4 * len(words))
        row[-2:] = np.log1p(len(words)) / 8, 1
    return x


class Lstm:
    """One direction of an LSTM over padded sequences (time, page, feature)."""

    def __init__(self, draw: np.random.Generator) -> None:
        self.wx = draw.normal(0, 0.1, (WIDTH, 4 * HIDDEN))
        self.wh = draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN))

    def run(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states and what the gradient needs. Steps where the mask is 0 keep the state."""
        steps, n = x.shape[:2]
        into = (x.reshape(-1, WIDTH) @ self.wx.astype(x.dtype)).reshape(steps, n, -1)
        h = c = np.zeros((n, HIDDEN))
        out, trace = np.empty((steps, n, HIDDEN)), []
        for t in range(steps):
            z = into[t] + h @ self.wh
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            trace.append((h, c, i, f, o, g, np.tanh(new), m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, trace

    def gradients(self, x: np.ndarray, trace: list[tuple], dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dz = np.zeros((*x.shape[:2], 4 * HIDDEN))
        dwh = np.zeros_like(self.wh)
        dh = dc = np.zeros(dout.shape[1:])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, tc, m = trace[t]
            dh = dh + dout[t]
            dnew = m * (dh * o * (1 - tc * tc) + dc)
            dz[t] = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tc * o * (1 - o),
                                    dnew * i * (1 - g * g)], axis=1)
            dwh += h.T @ dz[t]
            dh, dc = (1 - m) * dh + dz[t] @ self.wh.T, dnew * f + (1 - m) * dc
        return x.reshape(-1, WIDTH).T @ dz.reshape(-1, 4 * HIDDEN), dwh


class BlockLabeller:
    """Two LSTMs, one in each direction, and a logistic output for every block."""

    def __init__(self, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(draw), Lstm(draw)
        self.out = np.zeros(2 * HIDDEN + 1)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), WIDTH), dtype=np.float32)
        for k, p in enumerate(pages):
            x[:len(p), k] = p
        return x, (x[:, :, -1] > 0).astype(float)

    def _forward(self, x: np.ndarray, mask: np.ndarray) -> tuple:
        a, ta = self.ahead.run(x, mask)
        b, tb = self.back.run(x[::-1], mask[::-1])
        h = np.concatenate([a, b[::-1], np.ones((*x.shape[:2], 1))], axis=2)
        return 1 / (1 + np.exp(-np.clip(h @ self.out, -30, 30))), h, ta, tb

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks belong to the article. Pages of like length are run together."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, min(PAGES_AT_ONCE, 20_000 // longest)):]
            del order[-len(some):]
            p = self._forward(*self._padded([pages[k] for k in some]))[0]
            for j, k in enumerate(some):
                result[k] = p[:len(pages[k]), j] >= 0.5
        return result

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = ROUNDS, batch: int = 32, rate: float = 0.02) -> BlockLabeller:
        """Adam over batches in a fixed order."""
        parts = lambda: [self.ahead.wx, self.ahead.wh, self.back.wx, self.back.wh, self.out]
        m, s, t = [0 * w for w in parts()], [0 * w for w in parts()], 0
        for _ in range(rounds):
            for k in range(0, len(pages), batch):
                x, mask = self._padded(pages[k:k + batch])
                y = np.zeros(mask.shape)
                for j, l in enumerate(labels[k:k + batch]):
                    y[:len(l), j] = l
                p, h, ta, tb = self._forward(x, mask)
                g = mask * (p - y) / mask.sum()
                dh = g[:, :, None] * self.out
                grads = [*self.ahead.gradients(x, ta, dh[:, :, :HIDDEN]),
                         *self.back.gradients(x[::-1], tb, dh[::-1, :, HIDDEN:2 * HIDDEN]), (g[:, :, None] * h).sum((0, 1))]
                t += 1
                for i, (w, grad) in enumerate(zip(parts(), grads)):
                    m[i], s[i] = 0.9 * m[i] + 0.1 * grad, 0.99 * s[i] + 0.01 * grad * grad
                    w -= rate * (m[i] / (1 - 0.9 ** t)) / (np.sqrt(s[i] / (1 - 0.99 ** t)) + 1e-8)
        return self


def _named_as(path: frozenset[str]) -> bool:
    return not path.isdisjoint(ARTICLE) and path.isdisjoint(OTHER)


def arrangements(pages: list[list[Block]], seed: int = 5) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Training pages with a label per block: each page as it is, and once rearranged.

    The rearranged page keeps the order of its article but puts it into other elements,
    and gets blocks of other pages in elements that don't belong to the article, before,
    after and inside it.
    """
    draw = np.random.default_rng(seed)
    pick = lambda names: names[draw.integers(len(names))]
    texts = [b.text for p in pages for b in p] or ["text"]
    out, labels = [], []
    for page in pages:
        out.append(page)
        labels.append(np.array([_named_as(b.path) for b in page], dtype=float))
        article = [b.text for b in page if _named_as(b.path)] or [pick(texts) for _ in range(3)]
        within = frozenset(["html", "body", *(["div"] if draw.random() < 0.5 else []), pick(ARTICLE)])
        new, y = [], []

        def add_other(around: frozenset[str]) -> None:
            path = around | {pick(OTHER), pick(("div", "section", "ul", "li", "p", "span"))}
            for _ in range(draw.integers(1, 5)):
                text = pick(texts)
                new.append(Block(path, text if draw.random() < 0.5 else " ".join(text.split()[:4])))
                y.append(0.0)

        for _ in range(draw.integers(1, 4)):
            add_other(frozenset(["html", "body"]))
        for text in article:
            new.append(Block(within | {pick(("p", "p", "p", "h", "li", "div", "blockquote", "td"))}, text))
            y.append(1.0)
            if draw.random() < 0.15:
                add_other(within)
        for _ in range(draw.integers(1, 4)):
            add_other(within if draw.random() < 0.3 else frozenset(["html", "body"]))
        out.append(new)
        labels.append(np.array(y))
    return out, labels


def _spread(items: list, most: int) -> list:
    """At most ``most`` items, evenly from the first to the last."""
    return items if len(items) <= most else [items[i * len(items) // most] for i in range(most)]


def fit_labeller(pages: DataFrame, most: int = TRAIN_PAGES, most_blocks: int = TRAIN_BLOCKS, most_words: int = TRAIN_WORDS) -> BlockLabeller:
    """Fit on at most ``most`` pages, chosen by a hash of their page_id.

    Of longer pages ``most_blocks`` blocks are taken, spread over the whole page, and of longer
    blocks ``most_words`` words. The pages are cut up by the tasks, so the driver gets no more than that.
    """
    ship_code(pages.sparkSession)
    chosen = hashed_sample(pages.select("page_id").where("page_id is not null").distinct(), "page_id", most).withColumnRenamed("page_id", "chosen")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 2_000_000):
            cut = [_spread(blocks(page, DECIDING), most_blocks) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([
                batch.column("page_id"), pa.array([[sorted(b.path) for b in p] for p in cut], pa.list_(pa.list_(pa.string()))),
                pa.array([[" ".join(_spread(b.text.split(" "), most_words)) for b in p] for p in cut], pa.list_(pa.string()))],
                ["page_id", "paths", "texts"])

    rows = pages.select("page_id", "html").join(F.broadcast(chosen), F.col("page_id") == F.col("chosen")).select("page_id", "html").mapInArrow(
        run, "page_id long, paths array<array<string>>, texts array<string>").dropDuplicates(["page_id"]).where(F.size("texts") > 0).collect()
    rows.sort(key=lambda r: r["page_id"])
    found = [[Block(frozenset(path), text) for path, text in zip(r["paths"], r["texts"])] for r in rows]
    sample, labels = arrangements(found or [[Block(frozenset(["article"]), "text")]])
    known: dict[frozenset[str], list[int]] = {}
    return BlockLabeller().fit([vectors(p, known) for p in sample], labels)


def extract_main_text(spark: SparkSession, pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """The article of every page: its blocks in page order, joined by single spaces.

    Returns page_id, url, text and n_chars. Null, empty and article-less pages have an
    empty text. Pages are read whole, whatever their length or faults, in time that grows with
    their length. Repeated rows come back as often as they came; other columns are ignored.
    An empty table gives an empty result.
    """
    ship_code(spark)
    labeller = labeller or fit_labeller(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 2_000_000):
            cut = [blocks(page, DECIDING) for page in batch.column("html").to_pylist()]
            known: dict[frozenset[str], list[int]] = {}
            chosen = labeller.label([vectors(p, known) for p in cut])
            texts = [" ".join(b.text for b, keep in zip(p, k) if keep) for p, k in zip(cut, chosen)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
