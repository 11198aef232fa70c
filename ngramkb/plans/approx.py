"""Approximate corpus statistics from sketches, for sizing jobs and judging
skew without exact distinct counts or full sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators import counting, prediction, records
from ngramkb.operators.context import split_context
from ngramkb.plans.prediction import corpus_trigrams
from ngramkb.sources import tables

# log2 of the registers of the HLL sketches (Apache DataSketches): 2^16
# registers give a relative standard error of about 0.4%, so the allowed 2%
# is five standard errors away. A sketch is one binary buffer of ~32 KiB.
HLL_LG_K = 16
QUANTILE_LEVELS = [0.5, 0.9, 0.99, 0.999]
# Rank error of percentile_approx is about n / accuracy: 1e-4 n, within 1e-3 n.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def _distinct(col):
    """Estimated number of distinct non-null values of a column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct n-grams, trigrams, contexts and words, and the
    universe words^3, in one pass of sketches over the cleaned records."""
    cleaned = records.cleaned_records(tables.ngram_lines(spark, tables_dir)).select("ngram")
    split = split_context(cleaned)
    tri = F.col("is_trigram")
    counts = split.agg(
        _distinct("ngram").alias("ngrams"),
        _distinct(F.when(tri, F.xxhash64("w1", "w2", "w3"))).alias("trigrams"),
        _distinct(F.when(tri, F.xxhash64("w1", "w2"))).alias("contexts"),
    )
    # Exploding a null array yields no rows, so non-trigrams drop out without
    # a filter the optimizer would move below the shuffle.
    words = (
        split.select(F.explode(F.when(tri, F.array("w1", "w2", "w3"))).alias("word"))
        .agg(_distinct("word"))
        .scalar()
    )
    return counts.select(
        "ngrams", "trigrams", "contexts", words.alias("words"), F.pow(words.cast("double"), 3).alias("universe")
    )


def approx_context_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Word pairs holding at least ``share`` of all trigram occurrences.

    Context sums are an aggregation with partial combining, so the result is
    exact (well inside the allowed error) and a hot pair costs nothing extra.
    """
    contexts = prediction.context_totals(corpus_trigrams(tables.ngram_lines(spark, tables_dir)))
    all_r = contexts.agg(F.sum("total")).scalar()
    shares = contexts.select(
        "w1", "w2", (F.col("total").cast("double") / all_r.cast("double")).alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= share)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of r over the distinct cleaned n-grams."""
    counts = counting.fold_counts(records.cleaned_records(tables.ngram_lines(spark, tables_dir)))
    q = counts.agg(F.percentile_approx("r", QUANTILE_LEVELS, QUANTILE_ACCURACY).alias("v"))
    levels = F.array(*[F.lit(x) for x in QUANTILE_LEVELS])
    return q.select(F.inline(F.arrays_zip(levels.alias("q"), F.col("v").alias("r_value")))).select(
        F.col("q").cast("double"), F.col("r_value").cast("bigint")
    )
