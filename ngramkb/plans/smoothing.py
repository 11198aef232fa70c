"""Models of the corpus that know unseen trigrams: Kneser-Ney, also pruned, and
Good-Turing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators import smoothing
from ngramkb.operators.deleted import MAX_BROADCAST_CLASSES
from ngramkb.operators.ranking import rank_within
from ngramkb.plans.prediction import NEXT_WORD_PROBABILITIES_SQL, trigram_model
from ngramkb.session import stage, work_path
from ngramkb.sources.arpa import write_arpa

_SMOOTHED = f"""
WITH t AS MATERIALIZED (SELECT w1, w2, w3, r FROM ({NEXT_WORD_PROBABILITIES_SQL}) WHERE r > 0),
n AS (SELECT w2 AS a, w3 AS b, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT a AS word, count(*) AS starts, sum(n) AS total FROM n GROUP BY ALL),
e AS (SELECT b AS word, count(*) / (SELECT count(*) FROM n) AS p1 FROM n GROUP BY ALL),
v AS (SELECT word, coalesce(p1, 0) AS prob, {smoothing.DISCOUNT} * starts / total AS backoff, total
      FROM (SELECT DISTINCT unnest([w1, w2, w3]) AS word FROM t) LEFT JOIN s USING (word) LEFT JOIN e USING (word)),
x AS (SELECT w1 AS a, w2 AS b, sum(r) AS total, {smoothing.DISCOUNT} * count(*) / sum(r) AS backoff FROM t GROUP BY ALL),
p AS (SELECT a, b, x.total, x.backoff, CASE WHEN f.total IS NULL THEN l.prob ELSE
        greatest(coalesce(n.n, 0) - {smoothing.DISCOUNT}, 0) / f.total + f.backoff * l.prob END AS prob
      FROM (SELECT a, b FROM x UNION SELECT a, b FROM n) JOIN v f ON f.word = a JOIN v l ON l.word = b
      LEFT JOIN n USING (a, b) LEFT JOIN x USING (a, b)),
m AS MATERIALIZED (SELECT w1, w2, w3, r, c.total, c.backoff, q.prob AS p2, (r - {smoothing.DISCOUNT}) / c.total + c.backoff * q.prob AS prob
      FROM t JOIN p c ON c.a = w1 AND c.b = w2 JOIN p q ON q.a = w2 AND q.b = w3)
"""

# Reference SQL (DuckDB): the smoothed model's words, pairs and trigrams.
SMOOTHED_MODEL_SQL = f"""{_SMOOTHED}
SELECT CAST(1 AS INTEGER) AS n_words, word AS ngram, prob, backoff FROM v
UNION ALL SELECT 2, a || ' ' || b, prob, backoff FROM p
UNION ALL SELECT 3, w1 || ' ' || w2 || ' ' || w3, prob, NULL FROM m
"""

# Reference SQL: the same without the trigrams whose loss changes little.
PRUNED_MODEL_SQL = f"""{_SMOOTHED},
c AS (SELECT w1, w2, greatest(1 - sum(prob), 0) AS u, 1 - sum(p2) AS v FROM m GROUP BY ALL),
l AS (SELECT m.*, u, (u + prob) / (v + p2) AS x FROM m JOIN c USING (w1, w2)),
k AS MATERIALIZED (SELECT *, total / (SELECT sum(r) FROM t) * (prob * ln(prob / (x * p2)) + CASE WHEN u > 0 THEN u * ln(backoff / x) ELSE 0 END)
        >= {smoothing.MIN_LOSS} / (SELECT count(*) FROM t) AS kept FROM l),
d AS (SELECT w1 AS a, w2 AS b, coalesce((1 - sum(prob) FILTER (WHERE kept)) / (1 - sum(p2) FILTER (WHERE kept)), 1) AS rest
      FROM k GROUP BY ALL HAVING NOT bool_and(kept))
SELECT CAST(1 AS INTEGER) AS n_words, word AS ngram, prob, backoff FROM v
UNION ALL SELECT 2, a || ' ' || b, prob, coalesce(rest, backoff) FROM p LEFT JOIN d USING (a, b)
UNION ALL SELECT 3, w1 || ' ' || w2 || ' ' || w3, prob, NULL FROM k WHERE kept
"""

# Reference SQL: Good-Turing probability and rank of every trigram.
GOOD_TURING_SQL = f"""
WITH t AS MATERIALIZED (SELECT w1, w2, w3, r FROM ({NEXT_WORD_PROBABILITIES_SQL}) WHERE r > 0),
c AS (SELECT r, count(*) AS n FROM t GROUP BY r),
z AS (SELECT r, n, lead(r) OVER o AS t, coalesce(lag(r) OVER o, 0) AS q, lead(n) OVER o AS next FROM c WINDOW o AS (ORDER BY r)),
b AS (SELECT coalesce(regr_slope(ln(2 * n / (coalesce(t, 2 * r - q) - q)), ln(r)), -1) AS b FROM z),
e AS (SELECT r, n, r * pow(1 + 1 / r, b + 1) AS l, CASE WHEN t = r + 1 THEN (r + 1) * next / n END AS e,
        1.96 * (r + 1) * sqrt(next * (1 + next / n)) / n AS tolerance FROM z, b),
f AS (SELECT coalesce(min(r) FILTER (WHERE e IS NULL OR abs(e - l) <= tolerance), 9e18) AS first FROM e),
s AS (SELECT r, n, CASE WHEN r < first THEN e ELSE l END AS s FROM e, f),
p AS (SELECT r, (1 - coalesce((SELECT n FROM c WHERE r = 1), 0) / (SELECT sum(r * n) FROM c)) * s / (SELECT sum(n * s) FROM s) AS prob FROM s)
SELECT w1, w2, w3, r, prob, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS INTEGER) AS rank FROM t JOIN p USING (r)
"""


def _evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(smoothing.evidence(stage(trigram_model(spark, tables_dir), "corpus-trigrams")), "evidence")


def _exported(model: smoothing.BackoffModel, name: str) -> DataFrame:
    rows = stage(model.rows(), name)
    write_arpa(rows, work_path(rows.sparkSession, f"{name}-arpa"))
    return rows


def export_smoothed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's Kneser-Ney model, which also scores unseen trigrams, written as a
    back-off model in ARPA format: n_words, ngram, prob, backoff."""
    return _exported(smoothing.kneser_ney(_evidence(spark, tables_dir)), "smoothed-model")


def pruned_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothed model made small: without the trigrams whose loss hardly changes
    its predictions, written in ARPA format."""
    return _exported(smoothing.prune(smoothing.kneser_ney(_evidence(spark, tables_dir))), "pruned-model")


def good_turing_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trigram with its Good-Turing probability and its rank in its word pair.

    The probability of each count is written as a table of its own, with that of all
    unseen trigrams as class 0.
    """
    trigrams = _evidence(spark, tables_dir)
    classes = stage(smoothing.good_turing_classes(trigrams), "good-turing-classes").select("r", "prob")
    if classes.count() <= MAX_BROADCAST_CLASSES:
        classes = F.broadcast(classes)
    return rank_within(trigrams.join(classes, "r"), ["w1", "w2"], [F.desc("prob"), F.col("w3")]).select("w1", "w2", "w3", "r", "prob", "rank")
