"""Fold counts, the corpus total, frequency classes and their probabilities.

The pooled estimator keys both folds of an n-gram by its pooled count
r = c0 + c1. Per class r, n_r is twice the number of n-grams and t_r the sum
of their counts, so prob = t_r / (N * n_r) = r / (2N): the probabilities of
all n-grams add up to one half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators.records import fold_of


def fold_counts(records: DataFrame) -> DataFrame:
    """Per cleaned n-gram: c0, c1 (summed occurrences in each fold) and r.

    ``records`` has key, ngram, occurrences. One shuffle on ngram, with
    partial aggregation before it, so a frequent n-gram never piles up.
    """
    odd = fold_of("key") == 1
    occ = F.col("occurrences")
    zero = F.lit(0).cast("bigint")
    counts = records.groupBy("ngram").agg(
        F.sum(F.when(odd, zero).otherwise(occ)).alias("c0"),
        F.sum(F.when(odd, occ).otherwise(zero)).alias("c1"),
    )
    return counts.withColumn("r", F.col("c0") + F.col("c1"))


def cleaned_fold_counts(records: DataFrame, *keys: str) -> DataFrame:
    """Per cleaned n-gram, and value of ``keys``: c0, c1 and its number of records.

    ``records`` has key, ngram as it is spelled, occurrences. An n-gram has a record for
    each year, so they are summed first and each spelling is cleaned once.
    """
    odd, occ, zero = fold_of("key") == 1, F.col("occurrences"), F.lit(0).cast("bigint")
    spelled = records.groupBy(*keys, "ngram").agg(
        F.sum(F.when(odd, zero).otherwise(occ)).alias("c0"),
        F.sum(F.when(odd, occ).otherwise(zero)).alias("c1"),
        F.count(F.lit(1)).alias("lines"),
    )
    cleaned = spelled.withColumn("ngram", text.clean("ngram"))
    return cleaned.groupBy(*keys, "ngram").agg(*(F.sum(c).alias(c) for c in ("c0", "c1", "lines")))


def corpus_total(counts: DataFrame) -> DataFrame:
    """One row, ``n``: the sum of r over all n-grams (0 when there are none)."""
    return counts.agg(F.coalesce(F.sum("r"), F.lit(0).cast("bigint")).alias("n"))


def records_total(records: DataFrame) -> DataFrame:
    """One row: n = summed occurrences, valid_rows = number of records."""
    return records.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0).cast("bigint")).alias("n"),
        F.count(F.lit(1)).alias("valid_rows"),
    )


def frequency_classes(counts: DataFrame) -> DataFrame:
    """Per class r: n_r = 2 * (n-grams with that r), t_r = their summed r."""
    return counts.groupBy("r").agg(
        (F.count(F.lit(1)) * 2).alias("n_r"), F.sum("r").alias("t_r")
    )


def class_probabilities(classes: DataFrame, total: DataFrame) -> DataFrame:
    """Attach prob = t_r / (N * n_r) to each class; no rows when N is 0.

    ``total`` is a one-row frame; N enters as a scalar subquery, computed
    once and handed to every task as a value.
    """
    n = total.select("n").scalar()
    return classes.where(n != 0).select(
        "r",
        "n_r",
        "t_r",
        (F.col("t_r").cast("double") / (n.cast("double") * F.col("n_r"))).alias("prob"),
    )


def attach_probabilities(counts: DataFrame, class_probs: DataFrame, broadcast_classes: bool) -> DataFrame:
    """Inner join of n-grams to their class on r: ngram, r, prob.

    Distinct values of r are few (their sum is at most N when counts are
    positive), so the class table is broadcast when the caller has checked
    its size; otherwise the join is left to the planner.
    """
    classes = class_probs.select("r", "prob")
    if broadcast_classes:
        classes = F.broadcast(classes)
    return counts.join(classes, "r", "inner").select("ngram", "r", "prob")
