"""Queries of the two-fold held-out (deleted) estimate, and its comparison
with the pooled estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators import counting, deleted, records
from ngramkb.plans import sql as ref_sql
from ngramkb.plans.knowledge_base import knowledge_base_rows, score_pooled
from ngramkb.plans.prediction import corpus_trigrams, ranked_model
from ngramkb.sources import tables

_CLEANED = ref_sql.cleaned_records_sql("ngram_lines")
_TRIGRAMS = f"""
SELECT w1, w2, w3, CAST(sum(CASE WHEN key % 2 = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS c0,
  CAST(sum(CASE WHEN key % 2 <> 0 THEN occurrences ELSE 0 END) AS BIGINT) AS c1
FROM ({ref_sql.split_sql(_CLEANED)}) WHERE is_trigram GROUP BY w1, w2, w3
"""
_STATS = f"""
SELECT (SELECT sum(c0 + c1) FROM t) AS n, (SELECT count(*) FROM t) AS trigrams,
  (SELECT count(DISTINCT w) FROM (SELECT w1 AS w FROM t UNION ALL SELECT w2 FROM t UNION ALL SELECT w3 FROM t)) AS words
"""
_CLASSES = f"""
WITH t AS ({_TRIGRAMS}), s AS ({_STATS}),
p AS (SELECT c0 AS k, c1 AS other FROM t UNION ALL SELECT c1, c0 FROM t),
g AS (SELECT k, count(*) AS n_pairs, sum(other) AS t_k FROM p GROUP BY k
      UNION ALL SELECT 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM p WHERE k = 0))
SELECT k, CAST(n_pairs AS DOUBLE) + CASE WHEN k = 0 THEN 2 * (pow(CAST(words AS DOUBLE), 3) - trigrams) ELSE 0 END AS n_k,
  CAST(t_k AS BIGINT) AS t_k, words, trigrams, n
FROM g, s
"""

# Reference SQL (DuckDB): held-out probability of each fold-count class.
DELETED_CLASS_TABLE_SQL = f"""
SELECT k, n_k, t_k, t_k / (CAST(n AS DOUBLE) * n_k) AS p_del FROM ({_CLASSES}) WHERE n_k > 0 OR k = 0
"""

# Reference SQL: every corpus trigram scored and ranked by the held-out estimate.
DELETED_ESTIMATION_SQL = f"""
WITH t AS ({_TRIGRAMS}), c AS ({DELETED_CLASS_TABLE_SQL}),
s AS (SELECT t.*, a.p_del + b.p_del AS prob FROM t JOIN c a ON a.k = t.c0 JOIN c b ON b.k = t.c1)
SELECT w1, w2, w3, c0, c1, prob,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS INTEGER) AS rank FROM s
"""


def _model(spark: SparkSession, tables_dir: str) -> deleted.DeletedModel:
    return deleted.DeletedModel(corpus_trigrams(tables.ngram_lines(spark, tables_dir), folds=True))


def deleted_class_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k, n_k, t_k, p_del of the corpus, unseen trigrams counted in class 0."""
    return _model(spark, tables_dir).classes


def deleted_estimation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus trigram with prob = p_del(c0) + p_del(c1), ranked per word pair."""
    return _model(spark, tables_dir).ranked().select("w1", "w2", "w3", "c0", "c1", "prob", "rank")


def probability_mass_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total probability of each estimator: 0.5 pooled, 1 held-out with unseen."""
    counts = counting.fold_counts(records.cleaned_records(tables.ngram_lines(spark, tables_dir)))
    pooled = knowledge_base_rows(score_pooled(counts)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("prob"), F.lit(0.0)).alias("seen_mass")
    )
    pooled = pooled.select(
        F.lit("pooled").alias("estimator"), "n_rows", "seen_mass", F.lit(0.0).alias("unseen_mass"),
        F.col("seen_mass").alias("total_mass"),
    )
    model = _model(spark, tables_dir)
    seen = model.scored().agg(F.count(F.lit(1)).alias("n_rows"), F.sum("prob").alias("seen_mass"))
    p0 = model.p_unseen().select("p0").scalar()
    unseen = 2.0 * p0 * (model.stats.select("universe").scalar() - model.stats.select("trigrams").scalar())
    held = seen.select(
        F.lit("deleted").alias("estimator"), "n_rows", "seen_mass", unseen.alias("unseen_mass"),
        (F.col("seen_mass") + unseen).alias("total_mass"),
    )
    return pooled.unionByName(held)


def compare_estimators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled and held-out probability and rank of every trigram side by side."""
    lines = tables.ngram_lines(spark, tables_dir)
    n = counting.records_total(records.parse_ngram_records(lines)).select("n").scalar()
    ranks = ranked_model(spark, tables_dir).select("w1", "w2", "w3", F.col("rank").alias("rank_pooled"))
    held = _model(spark, tables_dir).ranked()
    # A word pair whose counts add up to 0 has no pooled ranks, but its trigrams stay.
    return held.join(ranks, ["w1", "w2", "w3"], "left").select(
        "w1", "w2", "w3",
        ((F.col("c0") + F.col("c1")).cast("double") / (2.0 * n.cast("double"))).alias("prob_pooled"),
        F.col("prob").alias("prob_deleted"), "rank_pooled", F.col("rank").alias("rank_deleted"),
        (F.col("rank") - F.col("rank_pooled")).cast("int").alias("rank_change"),
    )
