"""Find credentials in texts: known formats, plus tokens that look randomly generated.

Known formats are regular expressions. Beyond them every long token that mixes letters
and digits is put through a battery of randomness tests for the encoding it seems to
be in. Three tests ask how far the token departs from a readable identifier of the same
length: by the evenness of its characters (chi-squared), by how often the kind of
character changes (runs), and by the correlation of neighbouring characters. A fourth
compares how likely the token is as evenly drawn characters and as text whose letters
follow each other as they do in this corpus; it tells short keys from names. Which tokens
count as found is decided for the whole corpus at once by false-discovery control within
bands of token length.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.columns import text_of
from halyard.session import materialize


class Format(NamedTuple):
    """A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Format("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of hexadecimal digits below 32 would be dropped anyway; asking for 32 finds the same runs faster.
    Format("hex", r"[0-9a-f]{32,}", 0, 32),
)

RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("[0-9]+", "[A-Z]+", "[a-z]+", "[+/_-]+")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"


class Encoding(NamedTuple):
    """Number of characters of an encoding, and how its readable tokens behave.

    ``agree`` is the chance that two characters agree, ``change`` that the kind of character
    changes to one of ``others``.
    """

    pattern: str
    size: int
    agree: float
    change: float
    others: int


ENCODINGS = (
    Encoding("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.11, 0.15, 1),  # hexadecimal; readable ones are mostly decimal
    Encoding("^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.068, 0.15, 1),  # one case and digits: base 32 and 36
    Encoding("", 64, 0.062, 0.25, 3),  # base 64 and its variant for addresses
)
READABLE_CORRELATION = 0.5
FALSE_DISCOVERY_RATE = 0.001
BANDS = (20, 28, 40, 80)
BINS_PER_DECADE, DECADES = 10, 40
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sum or maximum of an array of numbers from 0 up.

    A fold copies its state at every step. Running through blocks, and then through the last
    values of the blocks, keeps these states small on texts with very many matches.
    """
    def plain(block: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        whole = F.aggregate(block, start, lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))
        return F.slice(whole, 2, F.size(block))

    def join(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0).cast("long")), plain(F.transform(blocks, lambda b: F.element_at(b, -1))))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, b: F.transform(block, lambda x: combine(b, x))))

    return _let(values, lambda v: _let(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")), lambda i: plain(F.slice(v, i * BLOCK + 1, BLOCK))), join))


SPAN = "struct<from:bigint,upto:bigint,value:string>"


def _spans(text: Column, pattern: str, group: int = 0, needs: Column | None = None) -> Column:
    """Leftmost non-overlapping matches as an array of (from, upto, value), in code points.

    The text between matches and the matches themselves alternate, so their lengths add
    up to the positions. ``needs`` is a cheap condition that every text with a match meets.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def place(matches: Column) -> Column:
        ends = _running(F.transform(matches, lambda x: (F.length(x["gap"]) + F.length(x["all"])).cast("long")), lambda a, b: a + b)
        return F.zip_with(matches, ends, lambda x, end: F.struct(
            (end - F.length(x["all"])).alias("from"), end.alias("upto"), x["value"].alias("value")))

    return F.when(text.rlike(pattern) if needs is None else needs & text.rlike(pattern), _let(
        F.filter(found, lambda x: x["all"].isNotNull()), place)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _apart(tokens: Column, known: Column) -> Column:
    """The ``tokens`` that touch no ``known`` span; tokens don't overlap, known spans may.

    With all of them in order of position, a token is touched by a known span that starts
    before its end only if one before it reaches into it or the very next item is one.
    """
    def item(x: Column, value: Column) -> Column:
        return F.struct(x["from"].alias("from"), value.isNotNull().alias("is_token"), x["upto"].alias("upto"), value.alias("value"))

    def free(items: Column) -> Column:
        reach = _running(F.transform(items, lambda x: F.when(x["is_token"], 0).otherwise(x["upto"])), F.greatest)
        beside = F.arrays_zip(items.alias("item"), reach.alias("reach"), F.slice(items, 2, F.size(items)).alias("next"))
        kept = F.filter(beside, lambda x: x["item"]["is_token"] & (x["reach"] <= x["item"]["from"]) & F.coalesce(
            x["next"]["is_token"] | (x["next"]["from"] >= x["item"]["upto"]), F.lit(True)))
        return F.transform(kept, lambda x: F.struct(*[x["item"][c].alias(c) for c in ("from", "upto", "value")]))

    items = F.sort_array(F.concat(F.transform(known, lambda x: item(x, F.lit(None).cast("string"))),
                                  F.transform(tokens, lambda x: item(x, x["value"]))))
    return F.when((F.size(tokens) == 0) | (F.size(known) == 0), tokens).otherwise(_let(items, free))


def _known_spans(text: Column, f: Format) -> Column:
    needs = text.contains("=") | text.contains(":") if f.kind == "assign" else None
    long_enough = F.filter(_spans(text, f.pattern, f.group, needs), lambda x: F.length(x["value"]) >= f.least)
    return F.transform(long_enough, lambda x: F.struct(x["from"].alias("from"), x["upto"].alias("upto")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _letter_chances(docs: DataFrame) -> list[float]:
    """log10 of the chance of each letter after each other one in the whole corpus, a table of 27 x 27.

    Row and column 0 stand for what is no letter: the row holds the chance of a letter at the
    start of a run of letters, the column zeros. One tenth of every row is spread evenly, more
    where the corpus has few letters, so that no single rare pair makes a name look random.
    """
    words = docs.select(F.explode(F.split(F.lower(text_of("text")), "[^a-z]+")).alias("word")).groupBy("word").count()
    pairs = words.select("count", F.explode(F.regexp_extract_all("word", F.lit("(?=([a-z]{2}))"), F.lit(1))).alias("pair"))
    counts = {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    rows = {a: [counts.get(a + b, 0) for b in LETTERS] for a in LETTERS}
    table = []
    for row in [[sum(column) for column in zip(*rows.values())], *rows.values()]:
        even = 100 + sum(row) / 9
        table += [0.0, *(math.log10((k + even / 26) / (sum(row) + even)) for k in row)]
    return table


def _surprise(token: Column, letter_chances: list[float]) -> Column:
    """-log10 of the chance that a readable token of this length looks as random as this one."""
    n = F.length(token).cast("double")

    def of_encoding(value: Callable[[Encoding], float]) -> Column:
        out = F.lit(value(ENCODINGS[-1]))
        for e in reversed(ENCODINGS[:-1]):
            out = F.when(token.rlike(e.pattern), value(e)).otherwise(out)
        return out

    agree, change = of_encoding(lambda e: e.agree), of_encoding(lambda e: e.change)

    def alike(char: Column) -> Column:
        k = n - F.length(F.replace(token, char, F.lit("")))
        return k * (k - 1) / 2

    pairs = n * (n - 1) / 2
    same = _total(F.transform(F.array_distinct(F.split(token, "")), alike))
    even = (pairs * agree - same) / F.sqrt(2 * pairs * agree * (1 - agree))

    changes = sum((F.regexp_count(token, F.lit(kind)) for kind in KINDS), F.lit(-1))
    runs = (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))

    # Sums over the whole token, so that no inner loop repeats them.
    code = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(CHARACTERS), c).cast("double"))
    total = _total(code)
    mean = total / n
    spread = _total(F.transform(code, lambda x: x * x)) - n * mean * mean
    beside = _total(F.zip_with(F.slice(code, 1, F.length(token) - 1), F.slice(code, 2, F.length(token) - 1), lambda x, y: x * y))
    ends = F.element_at(code, 1) + F.element_at(code, -1)
    serial = beside - mean * (2 * total - ends) + (n - 1) * mean * mean
    serial = (READABLE_CORRELATION - serial / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n)

    # These tests are not independent; their mean is on the safe side whatever their correlation.
    z = F.greatest((even + runs + serial) / 3, F.lit(0.01))
    tail = (1 - F.exp(-1.4 * z)) / (1.135 * 2.5066 * z)  # times exp(-z^2/2): upper tail of the normal distribution
    battery = (z * z / 2) / 2.302585 - F.log10(tail)

    # A readable token is 10^x times likelier as random characters with a chance of at most 10^-x, whatever x;
    # with three encodings to choose from, at most three times that.
    letters = F.transform(F.split(F.lower(token), ""), lambda c: F.instr(F.lit(LETTERS), c))
    before = F.concat(F.array(F.lit(0)), F.slice(letters, 1, F.length(token) - 1))
    table = F.split(F.lit(" ".join(map(str, letter_chances))), " ").cast("array<double>")
    readable = _total(F.zip_with(before, letters, lambda a, b: F.get(table, a * 27 + b)))
    readable -= F.regexp_count(token, F.lit("[0-9]")) + math.log10(4) * F.regexp_count(token, F.lit("[+/_-]"))
    readable += changes * of_encoding(lambda e: math.log10(e.change / e.others))
    readable += (n - 1 - changes) * of_encoding(lambda e: math.log10(1 - e.change))
    likelier = -n * of_encoding(lambda e: math.log10(e.size)) - readable - math.log10(len(ENCODINGS))
    return F.greatest(battery, likelier, F.lit(math.log10(2))) - math.log10(2)  # the better of two tests


def _band(length: Column) -> Column:
    return sum((F.when(length >= b, 1).otherwise(0) for b in BANDS), F.lit(0))


def _scanned(docs: DataFrame) -> DataFrame:
    """doc_id, one array of spans per known format, and further ``tokens`` with their band and binned surprise."""
    df = docs.select("doc_id", text_of("text").alias("_text"))
    text = F.col("_text")
    known = [_known_spans(text, f).alias(f.kind) for f in FORMATS]
    mixed = F.filter(_spans(text, TOKEN, needs=text.rlike("[0-9]")), lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]"))
    kinds = [f.kind for f in FORMATS]
    chances = _letter_chances(docs)
    return df.select("doc_id", *known, mixed.alias("mixed")).select(
        "doc_id", *kinds, _apart(F.col("mixed"), F.concat(*kinds)).alias("apart")).select(
        "doc_id", *kinds, F.transform("apart", lambda x: F.struct(
            x["from"].alias("from"), x["upto"].alias("upto"), _band(x["upto"] - x["from"]).alias("band"),
            F.least(F.floor(_surprise(x["value"], chances) * BINS_PER_DECADE), F.lit(BINS_PER_DECADE * DECADES)).cast(
                "int").alias("bin"))).alias("tokens"))


def _least_bins(scanned: DataFrame) -> dict[int, int]:
    """Per length band the smallest bin of surprise that keeps the false-discovery rate (Benjamini-Hochberg).

    Works on counts per band and bin: a table of fixed size, whatever the corpus.
    """
    counts = scanned.select(F.explode("tokens").alias("t")).groupBy("t.band", "t.bin").count().collect()
    least = {}
    for band in {r["band"] for r in counts}:
        bins = sorted(((r["bin"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        total, above = sum(c for _, c in bins), 0
        for b, c in bins:
            above += c
            if 10.0 ** (-b / BINS_PER_DECADE) <= FALSE_DISCOVERY_RATE * above / total:
                least[band] = b
    return least


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All spans that hold a secret, one row per document.

    Returns doc_id and, for each known format and for ``random``, an array of (from,
    upto) in code points, end exclusive. A random token that touches a span of a known
    format is not listed again. Null and empty texts have no spans, an empty table gives no
    rows; every row is scanned on its own, so repeated rows get equal results; other columns
    are ignored. The time grows with the length of a text, however many matches it has.
    """
    scanned = materialize(spark, _scanned(docs), "secret-spans")
    least = _least_bins(scanned)
    wanted = F.lit(BINS_PER_DECADE * DECADES + 1)

    def is_new(x: Column) -> Column:
        enough = wanted
        for band, b in least.items():
            enough = F.when(x["band"] == band, b).otherwise(enough)
        return x["bin"] >= enough

    found = F.transform(F.filter("tokens", is_new), lambda x: F.struct(x["from"].alias("from"), x["upto"].alias("upto")))
    return scanned.select("doc_id", *[f.kind for f in FORMATS], found.alias(RANDOM))


def span_list(kinds: list[str]) -> Column:
    """The spans of the given columns as kind:from:upto, by start and then in the order of ``kinds``, joined by commas."""
    def tag(rank: int) -> Column:
        return F.transform(kinds[rank], lambda x: F.struct(
            x["from"].alias("from"), F.lit(rank).alias("rank"), x["upto"].alias("upto")))

    tagged = F.concat(*[tag(rank) for rank in range(len(kinds))])
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.sort_array(tagged), lambda x: F.concat_ws(
        ":", F.get(names, x["rank"]), x["from"].cast("string"), x["upto"].cast("string"))), ",")


def secrets_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts per known format, a digest of their spans, and the list of all spans, per document."""
    kinds = [f.kind for f in FORMATS]
    return find_secrets(spark, docs).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(span_list(kinds), 256).alias("base_sha256"), span_list([*kinds, RANDOM]).alias("spans"))
