"""Rule-based quality filter: a table of thresholds compiled into one projection.

The measures of a text are plain counts; each rule bounds one ratio of them. Adding a
rule means adding a line to ``RULES``. Everything is built-in Spark expressions on the
row itself, so the filter runs inside the scan without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.columns import nested, text_of, words_of


class Rule(NamedTuple):
    """``low <= ratio <= high``; None leaves a side open."""

    ratio: str
    low: float | None
    high: float | None


# Ratio name -> (numerator, denominator), both names of measures.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

RULES = (
    Rule("chars_per_word", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.04, None),
    Rule("dup_line_share", None, 0.5),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "as", "with", "be", "by", "are", "this",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "im", "dem", "nicht", "ein", "eine", "auf",
    "le", "la", "les", "des", "et", "un", "une", "du", "dans", "que", "qui", "pour", "est", "sur", "par",
    "el", "los", "las", "de", "en", "y", "del", "se", "con", "por", "su", "para", "no",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]+"


def _repeated_window_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: how many words lie in a 3-word window that the text holds more than once.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal windows
    together, so the work is n log n in the length of the text; texts without any
    repeated window skip the sort.
    """
    w = F.col(words)
    df = df.withColumn("_win", F.when(
        F.size(w) >= 3,
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(1))),
                    lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))
    win = F.col("_win")
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct(win)) < F.size(win),
        F.sort_array(F.transform(win, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("_sorted")
    df = df.withColumn("_at", F.transform(
        F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])),
        lambda x: x["i"]))
    at = F.col("_at")
    covered = F.array_distinct(F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))
    return df.withColumn(out, F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("_win", "_sorted", "_at")


def _measured(docs: DataFrame) -> DataFrame:
    """``row`` plus ``m``, a struct of the counts that the ratios use.

    The struct goes through a one-element explode. The optimizer moves no filter below it,
    so a condition on a count is checked on the count instead of repeating all that it is
    made from.
    """
    df = nested(docs).withColumn("_text", text_of("row.text"))
    text = F.col("_text")
    df = df.withColumn("_words", words_of(text)).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = _repeated_window_words(df, "_words", "_repeat")
    words, lines = F.col("_words"), F.col("_lines")
    return df.select("row", F.explode(F.array(F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.col("_repeat").alias("n_repeat_words"),
    ))).alias("m"))


def _passes(rules: tuple[Rule, ...]) -> Column:
    """All rules hold; a ratio over an empty text counts as 0."""
    verdict = F.lit(True)
    for rule in rules:
        top, bottom = RATIOS[rule.ratio]
        ratio = F.col(f"m.{top}") / F.greatest(F.col(f"m.{bottom}"), F.lit(1))
        if rule.low is not None:
            verdict &= ratio >= rule.low
        if rule.high is not None:
            verdict &= ratio <= rule.high
    return verdict


def _judged(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    base_failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))
    return _measured(docs).withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & _passes(rules))


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, the counts, ``base_failed`` (too short, or mostly repeated) and
    ``kept``. A null or empty text has no words and is not kept. Every row is judged on
    its own: repeated rows get equal verdicts, an empty table gives an empty result, and
    other columns are ignored whatever their names.
    """
    return _judged(docs, rules).select("row.doc_id", "m.*", "base_failed", "kept")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return _judged(docs, rules).where("kept").select("row.*")
