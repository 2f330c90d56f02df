"""Remove passages that documents share, by content-defined chunks of lines.

A chunk reaches from a line to a boundary: the line with the least hash in the shortest
stretch of STRETCH_WORDS words behind it, or before it. Nothing but the lines of the stretch
decides that, so a passage is cut alike wherever it stands. Each line begins one chunk and
ends one (often the same as a neighbour's), which makes them overlap: every shared run of
several lines with CHUNK_WORDS words or more is exactly the union of the chunks inside it,
whatever stands around it.

Chunks are counted in the whole corpus by the hashes of their lines; lines with equal hashes
are compared byte by byte. Those that occur more than once go everywhere but at their first
place. Blank lines are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.columns import nested, text_of, words_of
from halyard.session import materialize

PASSAGE_WORDS = 50
CHUNK_WORDS = 16
STRETCH_WORDS = CHUNK_WORDS // 2
# More lines than any chunk has: a stretch has a word in each, and one line lies beside it.
LONGEST = STRETCH_WORDS + 2


def _is_passage(line: Column) -> Column:
    """The line holds at least PASSAGE_WORDS words; short lines are told by their length alone."""
    return (F.length(line) >= 2 * PASSAGE_WORDS - 1) & (
        F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= PASSAGE_WORDS - 1)


def _span(start: Column, upto: Column) -> Column:
    return F.struct(start.cast("int").alias("from"), upto.cast("int").alias("upto"))


def _chunks(marks: Column) -> Column:
    """Line ranges of all chunks, and of lines that are passages by themselves, each as one number: LONGEST x from + length."""
    size = F.size(marks)

    def end(first: Column, step: int) -> Column:
        """Where the stretch that begins at ``first`` has STRETCH_WORDS words; null if the text ends before."""
        far = F.greatest(F.least(first + step * (STRETCH_WORDS - 1), size - 1), F.lit(0))
        start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("at"))
        found = F.aggregate(F.sequence(first, far), start, lambda s, k: F.when(s["n"] >= STRETCH_WORDS, s).otherwise(
            F.struct((s["n"] + F.get(marks, k)["n"]).alias("n"), k.alias("at"))))
        return F.when(F.get(marks, first)["n"] >= STRETCH_WORDS, first).when(found["n"] >= STRETCH_WORDS, found["at"])

    def boundary(first: Column, last: Column) -> Column:
        least = F.array_min(F.transform(F.sequence(first, last), lambda k: F.struct(F.get(marks, k)["h"].alias("h"), k.alias("k"))))["k"]
        return F.when(first == last, first).otherwise(least)

    def packed(start: Column, upto: Column) -> Column:
        return start.cast("long") * LONGEST + upto - start

    onward = F.transform(marks, lambda m, i: F.when(i + 1 < size, packed(i, boundary(i + 1, end(i + 1, 1)) + 1)))
    back = F.transform(marks, lambda m, i: F.when(i > 0, packed(boundary(i - 1, end(i - 1, -1)), i + 1)))
    long = F.transform(marks, lambda m, i: F.when(m["long"], packed(i, i + 1)))
    return F.array_distinct(F.filter(F.concat(onward, back, long), lambda x: x.isNotNull()))


def _runs(docs: DataFrame) -> DataFrame:
    """One row per run that may be removed: doc_id, text_hash, line range (0-based, ``upto`` exclusive) and line hashes."""
    lines = F.transform(F.split(text_of("text"), "\n"), lambda x, i: F.struct(
        i.alias("i"), F.xxhash64(x).alias("h"), F.size(words_of(x)).alias("n"), _is_passage(x).alias("long")))
    df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.filter(lines, lambda m: m["n"] > 0).alias("marks"))
    marks = F.col("marks")

    def run(chunk: Column) -> Column:
        first = F.floor(chunk / LONGEST).cast("int")
        last = first + (chunk % LONGEST).cast("int") - 1
        return F.struct(F.get(marks, first)["i"].alias("from"), (F.get(marks, last)["i"] + 1).alias("upto"),
                        F.transform(F.sequence(first, last), lambda k: F.get(marks, k)["h"]).alias("hashes"))

    runs = F.transform(_chunks(marks), run)
    return df.select("doc_id", "text_hash", F.explode(runs).alias("r")).select("doc_id", "text_hash", "r.*")


def _ambiguous(docs: DataFrame) -> DataFrame:
    """Hashes that different lines share, found by comparing the lines' bytes. There are hardly ever any."""
    lines = docs.select(F.explode(F.split(text_of("text"), "\n")).alias("line"))
    return lines.groupBy(F.xxhash64("line").alias("h"), "line").agg(F.lit(1).alias("one")).groupBy("h").agg(
        F.count("*").alias("lines")).where("lines > 1").select("h")


def _repeated(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """id, hashes and first doc_id of the runs that occur at more than one place.

    Runs with an ambiguous hash are left out, so no text is ever removed for a hash alone.
    """
    place = F.xxhash64("doc_id", "text_hash", "from")
    runs = _runs(docs).groupBy("hashes").agg(
        F.min(place).alias("a"), F.max(place).alias("b"), F.min("doc_id").alias("first_id")).where("a != b")
    found = materialize(spark, runs.select(F.monotonically_increasing_id().alias("id"), "hashes", "first_id"), "repeated-runs")
    unsure = found.select("id", F.explode("hashes").alias("h")).join(_ambiguous(docs), "h").select("id")
    return found.join(unsure, "id", "left_anti")


def _removals(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document with removals: ``gone``, its line ranges to remove, disjoint and in order."""
    hits = _runs(docs).join(_repeated(spark, docs), "hashes").select(
        F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "id",
        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("first"), F.struct("from", "upto").alias("x"))
    # Repeated rows have the same runs at the same lines; the set holds them once.
    places = hits.repartition("d", "t").groupBy("d", "t", "id", "first").agg(F.sort_array(F.collect_set("x")).alias("xs"))
    # In the document that keeps a run, its first place stays whole.
    gone = F.filter("xs", lambda x: ~F.col("first") | (x["from"] >= F.get("xs", F.lit(0))["upto"]))
    spans = places.select("d", "t", gone.alias("xs")).where(F.size("xs") > 0).groupBy("d", "t").agg(
        F.flatten(F.collect_list("xs")).alias("xs"))
    lines = spans.select("d", "t", F.sort_array(F.array_distinct(F.flatten(F.transform(
        "xs", lambda x: F.sequence(x["from"], x["upto"] - 1))))).alias("lines"))
    first = F.filter("lines", lambda x, i: ~(x - 1).eqNullSafe(F.get("lines", i - 1)))
    last = F.filter("lines", lambda x, i: ~(x + 1).eqNullSafe(F.get("lines", i + 1)))
    return lines.select("d", "t", F.zip_with(first, last, lambda a, b: _span(a, b + 1)).alias("gone"))


def _passages(lines: Column, gone: Column) -> Column:
    """Those of the ranges that hold CHUNK_WORDS words or more."""
    def words(x: Column) -> Column:
        return F.aggregate(F.sequence(x["from"], x["upto"] - 1), F.lit(0), lambda n, i: n + F.size(words_of(F.get(lines, i))))

    return F.filter(gone, lambda x: words(x) >= CHUNK_WORDS)


def _without(lines: Column, gone: Column) -> Column:
    """The lines outside the ranges ``gone``, joined again."""
    edge = F.concat(gone, F.array(_span(F.size(lines), F.size(lines))))

    def before(x: Column, i: Column) -> Column:
        first, last = F.coalesce(F.get(gone, i - 1)["upto"], F.lit(0)), x["from"] - 1
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    return F.array_join(F.transform(F.flatten(F.transform(edge, before)), lambda i: F.get(lines, i)), "\n")


def _cleaned(spark: SparkSession, docs: DataFrame) -> DataFrame:
    df = nested(docs).join(
        _removals(spark, docs),
        F.col("row.doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("row.text") == F.col("t")), "left")
    df = df.select("row", "gone", F.when(F.col("gone").isNotNull(), F.split(F.col("row.text"), "\n")).alias("lines"))
    df = df.select("row", "lines", _passages(F.col("lines"), F.col("gone")).alias("gone"))
    return df.select("row", "gone", F.when(F.size("gone") > 0, _without(F.col("lines"), F.col("gone"))).otherwise(F.col("row.text")).alias("clean"))


def remove_repeated_chunks(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document with the shared passages taken out.

    Returns doc_id, text (cleaned; null stays null) and removed_lines. A shared passage is a run
    of lines with CHUNK_WORDS words or more that occurs elsewhere. It remains in the document with the smallest doc_id, at its first place there; rows without doc_id keep none that another
    document has. Shorter runs, such as a greeting or a signature, are left alone, and so are
    single lines below PASSAGE_WORDS words. Rows equal in doc_id and text are one document and
    get the same text. Texts without a shared run come back unchanged, byte for byte. Very
    long texts take time in proportion to their length. An empty table gives an empty result.
    """
    gone = F.aggregate("gone", F.lit(0).cast("long"), lambda n, x: n + x["upto"] - x["from"])
    return _cleaned(spark, docs).select(
        "row.doc_id", F.col("clean").alias("text"), F.coalesce(gone, F.lit(0)).alias("removed_lines"))


def clean_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with ``text`` cleaned and ``n_chars`` counted anew; other columns as they were."""
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return _cleaned(spark, docs).select(*[
        new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])
