"""Column expressions for the corpus text rules.

Every rule here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning deletes the ASCII digits 0-9 and every character that is not a Unicode
# letter, Unicode number, Unicode whitespace, '&', '.' or '-' (Java regex syntax).
NOT_KEPT_PATTERN = r"(?U)[0-9[^\p{L}\p{N}\s&.-]]"

# Words are separated by runs of ASCII whitespace: space, TAB, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
TRAILING_ASCII_SPACE = r"[ \t\n\x0B\f\r]+\z"

# A count field: an optional sign and ASCII digits, nothing else (no spaces,
# no line terminators: \A and \z anchor the whole value).
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"
# A year field: exactly four ASCII digits.
YEAR_PATTERN = r"\A[0-9]{4}\z"

# Reasons a corpus line is set aside.
TOO_FEW_FIELDS = "too_few_fields"
BAD_COUNT = "bad_count"


def clean(text: Column | str) -> Column:
    """The corpus cleaning rule: no trimming, case change or normalisation."""
    return F.regexp_replace(_col(text), NOT_KEPT_PATTERN, "")


def word_parts(ngram: Column | str) -> Column:
    """Split an n-gram at runs of ASCII whitespace.

    A leading run yields an empty first part, trailing runs yield no part, and
    an n-gram that is empty or only such whitespace has no parts.
    """
    trimmed = F.regexp_replace(_col(ngram), TRAILING_ASCII_SPACE, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ASCII_SPACE_RUN, -1)
    )


def part(parts: Column, i: int) -> Column:
    """The i-th part (0-based), or '' when there is none."""
    return F.coalesce(F.get(parts, i), F.lit(""))


def is_trigram(parts: Column) -> Column:
    """Exactly three parts, none empty (only the first can be empty)."""
    return (F.size(parts) == 3) & (F.get(parts, 0) != "")


def line_field(line: Column | str, i: int) -> Column:
    """The i-th (0-based) TAB-separated field of a raw corpus line, null if it has fewer.

    The optimizer repeats this in every filter and column that needs a field, so it
    searches for TABs instead of splitting the whole line each time.
    """
    upto = F.substring_index(_col(line), "\t", i + 1)
    if i == 0:
        return upto
    return F.when(F.substring_index(_col(line), "\t", i) != _col(line), F.substring_index(upto, "\t", -1))


def count_value(field: Column) -> Column:
    """The field as a signed 64-bit count, or null when it is not one."""
    return F.when(field.rlike(COUNT_PATTERN), field.try_cast("bigint"))


def year_value(field: Column) -> Column:
    """The field as a year when it is exactly four ASCII digits, else null."""
    return F.when(field.rlike(YEAR_PATTERN), field.cast("int"))


def single_word(word: Column | str) -> Column:
    """True when a cleaned word is non-empty and holds no ASCII whitespace."""
    w = _col(word)
    return (w != "") & ~w.rlike(r"[ \t\n\x0B\f\r]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
