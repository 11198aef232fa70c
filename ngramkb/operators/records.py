"""Parsing raw corpus lines into records, and setting damaged lines aside.

A line is ``ngram TAB year TAB match_count [TAB ...]``. It is valid when it
has at least three TAB-separated fields and the third is an optional sign and
ASCII digits that fit a signed 64-bit integer. Further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.functions import text


def with_parsed_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ngram_raw``, ``year``, ``occurrences`` and ``reason`` (null when valid)."""
    return lines.select(
        "*",
        text.line_field(line_col, 0).alias("ngram_raw"),
        text.year_value(text.line_field(line_col, 1)).alias("year"),
        text.count_value(text.line_field(line_col, 2)).alias("occurrences"),
        invalid_reason(line_col).alias("reason"),
    )


def invalid_reason(line: str) -> Column:
    """Why a line cannot be parsed, or null when it can."""
    count_field = text.line_field(line, 2)
    return F.when(text.count_value(count_field).isNotNull(), F.lit(None).cast("string")).otherwise(
        F.when(count_field.isNull() & F.col(line).isNotNull(), F.lit(text.TOO_FEW_FIELDS)).otherwise(F.lit(text.BAD_COUNT))
    )


def parse_ngram_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid lines as typed records: key, ngram (raw first field), year, occurrences.

    Repeated lines stay repeated: every delivered copy counts. With
    ``on_error="fail"`` the first invalid line a task meets fails the job
    with its key and reason (a JVM-side ``raise_error``); with ``"drop"``
    invalid lines are left out (see :func:`quarantine` for keeping them).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = with_parsed_fields(lines.select("key", "line"))
    if on_error == "fail":
        message = F.format_string("invalid corpus row key=%d (%s)", F.col("key"), F.col("reason"))
        parsed = parsed.where(
            F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
        )
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select("key", F.col("ngram_raw").alias("ngram"), "year", "occurrences")


def cleaned_records(lines: DataFrame) -> DataFrame:
    """Valid records with their n-gram cleaned: key, ngram, occurrences."""
    records = parse_ngram_records(lines)
    return records.select("key", text.clean("ngram").alias("ngram"), "occurrences")


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines with their reason, one row per distinct key.

    Rows sharing a key are copies, so keeping any one is exact. The dedup is a
    hash aggregate on ``key`` with map-side combining.
    """
    bad = lines.select(
        "key", "line", "shard", "loaded_at", invalid_reason("line").alias("reason")
    ).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["key"])


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct key; rows sharing a key are copies."""
    return lines.dropDuplicates(["key"])


def first_invalid_line(lines: DataFrame):
    """The invalid line with the smallest key, or None (a top-1, not a collect)."""
    bad = lines.select("key", "line", invalid_reason("line").alias("reason")).where(
        F.col("reason").isNotNull()
    )
    rows = bad.orderBy("key").limit(1).collect()
    return rows[0] if rows else None


def fold_of(key: Column | str) -> Column:
    """Fold 0 for even keys, fold 1 for odd keys."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(k, F.lit(2)).cast("int")
