"""Queries that keep unwanted wording out of the predictor: misprints of the scanned
books, and phrases that went out of use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators.change_points import change_points
from ngramkb.operators.misprints import MIN_LETTERS, MIN_TIMES, find_misprints, replace_misprints, word_totals
from ngramkb.operators.prediction import next_word_model
from ngramkb.operators.records import parse_ngram_records
from ngramkb.operators.smoothing import evidence
from ngramkb.plans.prediction import NEXT_WORD_PROBABILITIES_SQL, trigram_model
from ngramkb.session import stage
from ngramkb.sources import tables

# Reference SQL (DuckDB): next-word probabilities with misprints counted as what they stand for.
REPAIRED_MODEL_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED (SELECT w1, w2, w3, r FROM ({NEXT_WORD_PROBABILITIES_SQL}) WHERE r > 0),
v AS MATERIALIZED (SELECT word, sum(r) AS total FROM (SELECT unnest([w1, w2, w3]) AS word, r FROM t) WHERE length(word) >= {MIN_LETTERS} GROUP BY word),
d AS MATERIALIZED (SELECT *, left(word, i) || substring(word, i + 2) AS rest FROM (SELECT *, unnest(range(length(word))) AS i FROM v)),
near AS (
  SELECT a.word, b.word AS meant, b.total FROM d a JOIN d b USING (rest, i) WHERE b.total >= {MIN_TIMES} * a.total
  UNION SELECT v.word, d.word, d.total FROM v JOIN d ON d.rest = v.word WHERE d.total >= {MIN_TIMES} * v.total
  UNION SELECT d.word, v.word, v.total FROM v JOIN d ON d.rest = v.word WHERE v.total >= {MIN_TIMES} * d.total
),
m AS MATERIALIZED (SELECT word, first(meant ORDER BY total DESC, meant) AS meant FROM near GROUP BY word),
f AS (SELECT word, meant FROM m UNION ALL SELECT f.word, m.meant FROM f JOIN m ON m.word = f.meant),
e AS MATERIALIZED (SELECT word, meant FROM f ANTI JOIN (SELECT word AS meant FROM m) USING (meant)),
s AS (
  SELECT coalesce(a.meant, w1) AS w1, coalesce(b.meant, w2) AS w2, coalesce(c.meant, w3) AS w3, CAST(sum(r) AS BIGINT) AS r
  FROM t LEFT JOIN e a ON a.word = w1 LEFT JOIN e b ON b.word = w2 LEFT JOIN e c ON c.word = w3 GROUP BY ALL
)
SELECT w1, w2, w3, r, r / sum(r) OVER (PARTITION BY w1, w2) AS cond_prob,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY r DESC, w3) AS INTEGER) AS rank
FROM s
"""


def repair_misprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-word table with likely misprints counted as the words they stand for.

    The misprints are written as a table of their own: word, meant.
    """
    trigrams = stage(evidence(stage(trigram_model(spark, tables_dir), "corpus-trigrams")), "evidence")
    repaired = replace_misprints(trigrams, find_misprints(word_totals(trigrams)))
    return next_word_model(stage(repaired, "repaired-trigrams")).select("w1", "w2", "w3", "r", "cond_prob", "rank")


def yearly_counts(lines: DataFrame) -> DataFrame:
    """ngram, year, occurrences of the cleaned n-grams, from lines with a year and a positive count."""
    dated = parse_ngram_records(lines).where("year is not null and occurrences > 0")
    return dated.groupBy(text.clean("ngram").alias("ngram"), "year").agg(F.sum("occurrences").alias("occurrences"))


def usage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years in which n-grams came into use, spread or fell out of use, with their
    share of all text before and after."""
    return change_points(stage(yearly_counts(tables.ngram_lines(spark, tables_dir)), "yearly-counts"))
