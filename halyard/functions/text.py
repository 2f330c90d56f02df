"""Column functions for segmenting and normalising text.

Groups are repeated possessively (``++``): Java keeps a stack frame for every repetition
that it might have to undo, and a text with a very long run would exhaust the stack.
White space is the Unicode ``White_Space`` property, spelled out because ``\\s`` means
ASCII space in Java's regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Abbreviations whose final '.' never ends a sentence (case as written).
ABBREVIATIONS = ["Dr", "Mr", "Mrs", "Ms", "Prof", "St"]

# A character that can end a sentence: the '.' of an abbreviation can't.
TERMINATOR = r"(?:[!?]|(?<!(?:\A|[" + WS + r"])(?:" + "|".join(ABBREVIATIONS) + r"))\.)"

# A whole run of them. It is tried only where it starts and never given back, so that time
# and stack stay bounded on texts with very long runs. The look at the next character comes
# first: it rules out most places, and looking back from every one takes most of the time.
TERMINATORS = r"(?=[.!?])(?<!" + TERMINATOR + r")" + TERMINATOR + r"++"

# A sentence: either a bare run of terminators followed by white space or the end,
# or a non-space start followed lazily by text up to the first terminator run that
# is followed by white space, a line break, or the end of the text.
SENTENCE_PATTERN = (
    TERMINATORS + r"(?:[" + WS + r"]|\z)"
    r"|[^" + WS + r"][^\n]*?(?:" + TERMINATORS + r"(?:[" + WS + r"]|\z)|\n|\z)"
)

TRAILING_WS_PATTERN = r"[" + WS + r"]+\z"
EDGE_WS_PATTERN = r"\A[" + WS + r"]+|[" + WS + r"]+\z"

# A token: letters and digits, where an apostrophe between two letters joins the
# run (isn't); any other non-space character stands alone.
_APOS = "'\u2019"
TOKEN_PATTERN = (
    r"[\p{L}\p{N}]*\p{L}(?:[" + _APOS + r"]\p{L}(?:[\p{L}\p{N}]*\p{L})?)++[\p{L}\p{N}]*"
    r"|[\p{L}\p{N}]+"
    r"|[^" + WS + r"]"
)

# Markup removed before tokenising pages: comments, script and style elements
# with their bodies, and tags that start with an ASCII letter after '<', '<!',
# '</' or '<?'.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    r"|<script\b.*?</script>"
    r"|<style\b.*?</style>"
    r"|<[!/?]?[a-z][^>]*>"
)

MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_WS_PATTERN, "")


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return col.isNull() | (F.length(trim_ws(col)) == 0)


def split_sentences(text: Column) -> Column:
    """Sentences of a text as an ordered ``array<string>``; null text gives null."""
    raw = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(raw, lambda s: F.regexp_replace(s, TRAILING_WS_PATTERN, ""))
    return F.filter(trimmed, lambda s: F.length(s) > 0)


def tokenize(text: Column) -> Column:
    """Tokens of a text as an ordered ``array<string>``."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def normalize_word(word: Column) -> Column:
    """Lower case by Unicode rules, with the curly apostrophe made straight."""
    return F.translate(F.lower(word), "\u2019", "'")


def strip_markup(text: Column) -> Column:
    """Text with comments, script/style elements and tags removed."""
    return F.regexp_replace(text, MARKUP_PATTERN, "")


def has_markup(text: Column) -> Column:
    return text.rlike(MARKUP_PATTERN)


def clean_markup(text: Column) -> Column:
    """Markup removed and the remaining tokens joined by single spaces."""
    return F.array_join(tokenize(strip_markup(text)), " ")


def sentiment_label(avg: Column) -> Column:
    """Label of a mean sentence class: [0, 2) neg, 2 neu, (2, 4] pos, -1 unk, else ''."""
    return (
        F.when(avg.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(avg), F.lit(""))
        .when((avg >= 0) & (avg < 2), F.lit("neg"))
        .when(avg == 2, F.lit("neu"))
        .when((avg > 2) & (avg <= 4), F.lit("pos"))
        .when(avg == -1, F.lit("unk"))
        .otherwise(F.lit(""))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
