"""Adapting the model to what users type: next words accepted in the request
log are added to the corpus counts, and the weight of that feedback is tuned
on later requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators import prediction
from ngramkb.plans import sql as ref_sql
from ngramkb.plans.prediction import corpus_trigrams
from ngramkb.sources import tables

# Requests sent before this instant are feedback; later ones are the test.
FEEDBACK_CUT = dt.datetime(2026, 12, 22, tzinfo=dt.timezone.utc)
# Mixing weights of feedback against corpus statistics: 0, 0.1, ..., 1.
MIX_WEIGHTS = [i / 10 for i in range(11)]

_TRI = f"""
SELECT w1, w2, w3, CAST(sum(occurrences) AS BIGINT) AS r
FROM ({ref_sql.split_sql(ref_sql.cleaned_records_sql('ngram_lines'))}) WHERE is_trigram GROUP BY w1, w2, w3
"""
_FEEDBACK = f"""
SELECT w1, w2, w3, count(*) AS feedback FROM (
  SELECT {ref_sql.clean_sql('any_value(w1)')} AS w1, {ref_sql.clean_sql('any_value(w2)')} AS w2,
    {ref_sql.clean_sql('any_value(next_word)')} AS w3, any_value(sent_at) AS sent_at
  FROM context_requests GROUP BY request_id)
WHERE sent_at < TIMESTAMPTZ '2026-12-22 00:00:00+00' AND w1 IS NOT NULL AND w2 IS NOT NULL AND w3 IS NOT NULL
  AND w1 <> '' AND w2 <> '' AND w3 <> '' AND NOT regexp_matches(w1 || w2 || w3, '[ \t\n\x0B\f\r]')
GROUP BY w1, w2, w3
"""

# Reference SQL (DuckDB): corpus trigram counts plus accepted feedback.
KNOWLEDGE_BASE_WITH_FEEDBACK_SQL = f"""
WITH j AS (
  SELECT coalesce(t.w1, f.w1) AS w1, coalesce(t.w2, f.w2) AS w2, coalesce(t.w3, f.w3) AS w3,
    coalesce(t.r, 0) AS r, CAST(coalesce(f.feedback, 0) AS BIGINT) AS feedback
  FROM ({_TRI}) t FULL OUTER JOIN ({_FEEDBACK}) f ON t.w1 = f.w1 AND t.w2 = f.w2 AND t.w3 = f.w3),
c AS (SELECT *, (r + feedback) / sum(r + feedback) OVER (PARTITION BY w1, w2) AS cond_prob FROM j WHERE r + feedback > 0)
SELECT w1, w2, w3, r, feedback, cond_prob,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY cond_prob DESC, w3) AS INTEGER) AS rank FROM c
"""


def _cut():
    return F.timestamp_micros(F.lit(int(FEEDBACK_CUT.timestamp() * 1_000_000)))


def labelled_requests(requests: DataFrame) -> DataFrame:
    """Distinct labelled requests with cleaned words: request_id, sent_at, w1, w2, w3."""
    req = prediction.cleaned_requests(requests)
    req = req.where(F.col("w1").isNotNull() & F.col("w2").isNotNull() & F.col("next_word").isNotNull())
    return req.select("request_id", "sent_at", "w1", "w2", F.col("next_word").alias("w3"))


def feedback_counts(requests: DataFrame) -> DataFrame:
    """w1, w2, w3, feedback: accepted next words sent before the cut, each
    cleaned word a single non-empty word."""
    fb = labelled_requests(requests).where(F.col("sent_at") < _cut())
    fb = fb.where(text.single_word("w1") & text.single_word("w2") & text.single_word("w3"))
    return fb.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("feedback"))


def knowledge_base_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram probabilities from corpus counts plus accepted user feedback."""
    corpus = corpus_trigrams(tables.ngram_lines(spark, tables_dir))
    fb = feedback_counts(tables.context_requests(spark, tables_dir))
    zero = F.lit(0).cast("bigint")
    both = corpus.join(fb, ["w1", "w2", "w3"], "full_outer").select(
        "w1", "w2", "w3", F.coalesce("r", zero).alias("r"), F.coalesce("feedback", zero).alias("feedback")
    )
    mixed = both.select(
        "w1", "w2", "w3", F.col("r").alias("r_corpus"), "feedback", (F.col("r") + F.col("feedback")).alias("r")
    ).where(F.col("r") > 0)
    model = prediction.next_word_model(mixed)
    return model.select("w1", "w2", "w3", F.col("r_corpus").alias("r"), "feedback", "cond_prob", "rank")


def tune_feedback_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy at 1 of the mixed model for each mixing weight on the requests
    sent after the cut; the most accurate weight is marked chosen.

    Candidates are scored only for contexts that some test request asks
    about; per (context, weight) the best word is an aggregation, so a hot
    context is combined partially before the shuffle.
    """
    requests = tables.context_requests(spark, tables_dir)
    tests = labelled_requests(requests).where(F.col("sent_at") >= _cut()).select(
        "request_id", "w1", "w2", F.col("w3").alias("next_word")
    )
    asked = tests.select("w1", "w2").distinct()
    corpus = prediction.conditional(corpus_trigrams(tables.ngram_lines(spark, tables_dir)))
    corpus = corpus.join(asked, ["w1", "w2"], "left_semi").select("w1", "w2", "w3", F.col("cond_prob").alias("pc"))
    fb = prediction.conditional(feedback_counts(requests).withColumnRenamed("feedback", "r"))
    fb = fb.join(asked, ["w1", "w2"], "left_semi").select("w1", "w2", "w3", F.col("cond_prob").alias("pf"))
    cands = corpus.join(fb, ["w1", "w2", "w3"], "full_outer").select(
        "w1", "w2", "w3", F.coalesce("pc", F.lit(0.0)).alias("pc"), F.coalesce("pf", F.lit(0.0)).alias("pf")
    )
    each_weight = F.explode(F.array(*[F.lit(w) for w in MIX_WEIGHTS]))
    scored = cands.withColumn("mix_weight", each_weight).withColumn(
        "score", (1 - F.col("mix_weight")) * F.col("pc") + F.col("mix_weight") * F.col("pf")
    ).where(F.col("score") > 0)
    best = scored.groupBy("w1", "w2", "mix_weight").agg(
        F.min(F.struct(F.negative("score").alias("neg"), F.col("w3"))).alias("b")
    ).select("w1", "w2", "mix_weight", F.col("b.w3").alias("prediction"))
    n_tests = tests.agg(F.count(F.lit(1))).scalar()
    per_weight = tests.withColumn("mix_weight", each_weight).join(best, ["w1", "w2", "mix_weight"], "left")
    hits = per_weight.groupBy("mix_weight").agg(
        F.sum((F.col("prediction") == F.col("next_word")).cast("int")).alias("hits")
    )
    weights = spark.createDataFrame([(w,) for w in MIX_WEIGHTS], "mix_weight double")
    acc = weights.join(hits, "mix_weight", "left").select(
        "mix_weight", F.try_divide(F.coalesce("hits", F.lit(0)).cast("double"), n_tests.cast("double")).alias("accuracy_at_1")
    )
    order = F.struct(F.negative(F.coalesce("accuracy_at_1", F.lit(0.0))).alias("a"), F.col("mix_weight"))
    chosen = acc.agg(F.min(order)["mix_weight"]).scalar()
    return acc.select("mix_weight", "accuracy_at_1", (F.col("mix_weight") == chosen).alias("chosen"))
