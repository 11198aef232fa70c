"""Word-pair contexts: splitting n-grams and grouping trigrams by (w1, w2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.functions import text


def split_context(df: DataFrame, ngram_col: str = "ngram") -> DataFrame:
    """Add w1, w2, w3 ('' when missing), n_parts and is_trigram."""
    with_parts = df.withColumn("_parts", text.word_parts(ngram_col))
    parts = F.col("_parts")
    return with_parts.select(
        *[F.col(c) for c in df.columns],
        text.part(parts, 0).alias("w1"),
        text.part(parts, 1).alias("w2"),
        text.part(parts, 2).alias("w3"),
        F.size(parts).alias("n_parts"),
        text.is_trigram(parts).alias("is_trigram"),
    )


def sum_by_trigram(df: DataFrame, values: dict[str, Column], ngram_col: str = "ngram", keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum ``values`` per trigram (w1, w2, w3), and per value of ``keys`` if given,
    over the rows that are proper trigrams; other rows are left out.

    The trigram test is applied after the aggregation, as a flag aggregated
    with the sums. A plain filter before it would be pushed down by the
    optimizer, below any exchange, and evaluate the split and the cleaning
    again on the unshuffled rows; a flag on aggregated rows cannot move, so
    each expression runs once per row, in the parallel pre-aggregation.
    """
    split = split_context(df, ngram_col)
    tri = F.col("is_trigram")
    sums = [F.sum(F.when(tri, expr)).alias(name) for name, expr in values.items()]
    grouped = split.groupBy(*keys, "w1", "w2", "w3").agg(*sums, F.max(tri).alias("_tri"))
    return grouped.where(F.col("_tri")).drop("_tri")


def trigram_sums(df: DataFrame, value_cols: list[str], ngram_col: str = "ngram") -> DataFrame:
    """Merge cleaned n-grams that are the same trigram, summing ``value_cols``.

    Only proper trigrams are kept. Spellings that differ in whitespace runs
    split into the same (w1, w2, w3) and are added up.
    """
    return sum_by_trigram(df.select(ngram_col, *value_cols), {c: F.col(c) for c in value_cols}, ngram_col)
