"""Queries over the next-word model of the corpus: probabilities, bulk
prediction, per-context statistics, the serving table and phrase completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators import evaluation, prediction, records
from ngramkb.operators.context import trigram_sums
from ngramkb.operators.ranking import top_k_within
from ngramkb.plans import sql as ref_sql
from ngramkb.session import stage
from ngramkb.sources import tables

_CLEANED = ref_sql.cleaned_records_sql("ngram_lines")
_NWP = ref_sql.next_word_sql(f"SELECT ngram, occurrences FROM ({_CLEANED})")

PREDICT_K = 3
SERVING_K = 5
TOP_CONTEXTS = 100
PHRASE_STEPS = 5
BUSY_CONTEXTS = 1000
CONTINUATIONS = 3
REVIEW_FRACTION = 0.001
REVIEW_SEED = 17
REVIEW_DEPTH = 5

# Reference SQL (DuckDB): each trigram's probability given its word pair.
NEXT_WORD_PROBABILITIES_SQL = _NWP


def _clean_sql(col: str) -> str:
    return ref_sql.clean_sql(col)


# Reference SQL: requests once each, with cleaned words.
REQUESTS_SQL = f"""
SELECT request_id, any_value(session_id) AS session_id, any_value(sent_at) AS sent_at,
  {_clean_sql('any_value(w1)')} AS w1, {_clean_sql('any_value(w2)')} AS w2,
  {_clean_sql('any_value(next_word)')} AS next_word
FROM context_requests GROUP BY request_id
"""

# Reference SQL: the three likeliest next words of every request's word pair.
PREDICT_NEXT_WORDS_SQL = f"""
SELECT q.request_id, m.rank, m.w3, m.cond_prob
FROM ({REQUESTS_SQL}) q JOIN ({_NWP}) m ON q.w1 = m.w1 AND q.w2 = m.w2
WHERE m.rank <= {PREDICT_K}
"""

# Reference SQL: per word pair, size, evidence, top word and entropy.
CONTEXT_STATISTICS_SQL = f"""
SELECT w1, w2, count(*) AS continuations, CAST(sum(r) AS BIGINT) AS total,
  any_value(w3) FILTER (WHERE rank = 1) AS top_w3, max(cond_prob) AS top_cond_prob,
  -sum(CASE WHEN cond_prob > 0 THEN cond_prob * ln(cond_prob) ELSE 0 END) AS entropy
FROM ({_NWP}) GROUP BY w1, w2
"""

# Reference SQL: the hundred word pairs with the most evidence.
TOP_CONTEXTS_SQL = f"""
WITH c AS (SELECT w1, w2, CAST(sum(r) AS BIGINT) AS total, count(*) AS continuations FROM ({_NWP}) GROUP BY w1, w2),
a AS (SELECT sum(total) AS all_r FROM c)
SELECT CAST(row_number() OVER (ORDER BY total DESC, w1, w2) AS INTEGER) AS position, w1, w2, total, continuations,
  total / all_r AS share
FROM c, a ORDER BY total DESC, w1, w2 LIMIT {TOP_CONTEXTS}
"""

# Reference SQL: one row per word pair with its five likeliest next words.
EXPORT_SERVING_TABLE_SQL = f"""
SELECT w1, w2, list(w3 ORDER BY rank) FILTER (WHERE rank <= {SERVING_K}) AS words,
  list(cond_prob ORDER BY rank) FILTER (WHERE rank <= {SERVING_K}) AS probs, CAST(sum(r) AS BIGINT) AS total
FROM ({_NWP}) GROUP BY w1, w2
"""

# Reference SQL: request accuracy of the top-3 predictions.
REQUEST_ACCURACY_SQL = f"""
WITH q AS ({REQUESTS_SQL}),
m AS ({_NWP}),
c AS (SELECT DISTINCT w1, w2 FROM m),
j AS (
  SELECT q.*, (q.w1 IS NOT NULL AND q.w2 IS NOT NULL AND q.next_word IS NOT NULL) AS labelled,
    c.w1 IS NOT NULL AS covered, m.rank
  FROM q LEFT JOIN c ON q.w1 = c.w1 AND q.w2 = c.w2
  LEFT JOIN m ON q.w1 = m.w1 AND q.w2 = m.w2 AND q.next_word = m.w3
)
SELECT count(*) AS requests, count(*) FILTER (WHERE labelled) AS labelled,
  count(*) FILTER (WHERE labelled AND covered) AS covered,
  count(*) FILTER (WHERE labelled AND rank = 1) AS hits_at_1,
  count(*) FILTER (WHERE labelled AND rank <= {PREDICT_K}) AS hits_at_k,
  (count(*) FILTER (WHERE labelled AND rank = 1)) / nullif(count(*) FILTER (WHERE labelled), 0) AS accuracy_at_1,
  (count(*) FILTER (WHERE labelled AND rank <= {PREDICT_K})) / nullif(count(*) FILTER (WHERE labelled), 0) AS accuracy_at_k
FROM j
"""

# Reference SQL: word pairs asked for that the model does not know.
UNSEEN_REQUEST_CONTEXTS_SQL = f"""
WITH q AS ({REQUESTS_SQL}), c AS (SELECT DISTINCT w1, w2 FROM ({_NWP}))
SELECT q.w1, q.w2, count(*) AS requests, count(DISTINCT session_id) AS sessions, min(sent_at) AS first_sent
FROM q WHERE q.w1 IS NOT NULL AND q.w2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.w1 = q.w1 AND c.w2 = q.w2)
GROUP BY q.w1, q.w2
"""


def corpus_trigrams(lines: DataFrame, folds: bool = False) -> DataFrame:
    """Trigrams of the valid, cleaned corpus lines with r (and c0, c1).

    An n-gram has a line for each year. They are summed first, so that each spelling
    is cleaned and split once.
    """
    occ = F.col("occurrences")
    values = {"r": occ}
    if folds:
        odd = records.fold_of("key") == 1
        zero = F.lit(0).cast("bigint")
        values["c0"] = F.when(odd, zero).otherwise(occ)
        values["c1"] = F.when(odd, occ).otherwise(zero)
    spelled = records.parse_ngram_records(lines).groupBy("ngram").agg(*(F.sum(v).alias(name) for name, v in values.items()))
    # It depends on a sum: a filter on its words can't move to the lines and clean each.
    cleaned = F.when(F.col("r").isNotNull(), text.clean("ngram"))
    return trigram_sums(spelled.withColumn("ngram", cleaned), list(values))


def conditional_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unranked model of the corpus: w1, w2, w3, r, total, cond_prob."""
    return prediction.conditional(corpus_trigrams(tables.ngram_lines(spark, tables_dir)))


def trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's trigrams with their counts: w1, w2, w3, r."""
    return corpus_trigrams(tables.ngram_lines(spark, tables_dir))


def ranked_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked model of the corpus: w1, w2, w3, r, total, cond_prob, rank."""
    return prediction.next_word_model(corpus_trigrams(tables.ngram_lines(spark, tables_dir)))


def next_word_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus trigram with cond_prob = r / (context's total r) and its rank."""
    return ranked_model(spark, tables_dir).select("w1", "w2", "w3", "r", "cond_prob", "rank")


def predict_next_words(spark: SparkSession, tables_dir: str, k: int = PREDICT_K) -> DataFrame:
    """The k likeliest next words for every request in the log, in bulk."""
    requests = tables.context_requests(spark, tables_dir)
    return prediction.predict(requests, trigram_model(spark, tables_dir), k)


def context_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word pair: continuations, total, top word and its cond_prob, entropy."""
    model = conditional_model(spark, tables_dir)
    p = F.col("cond_prob")
    stats = model.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("continuations"),
        F.sum("r").alias("total"),
        F.min(F.struct(F.negative(p).alias("neg"), F.col("w3"))).alias("_top"),
        (-F.sum(F.when(p > 0, p * F.log(p)).otherwise(0.0))).alias("entropy"),
    )
    return stats.select(
        "w1",
        "w2",
        "continuations",
        "total",
        F.col("_top.w3").alias("top_w3"),
        F.negative(F.col("_top.neg")).alias("top_cond_prob"),
        "entropy",
    )


def _context_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    trigrams = corpus_trigrams(tables.ngram_lines(spark, tables_dir))
    return prediction.context_totals(trigrams).where(F.col("total") != 0)


def top_contexts(spark: SparkSession, tables_dir: str, m: int = TOP_CONTEXTS) -> DataFrame:
    """The m word pairs with the most evidence, with their share of all trigram r.

    ``limit`` after ``orderBy`` is a distributed top-m; the m rows are then
    numbered in a single small window.
    """
    contexts = _context_table(spark, tables_dir)
    all_r = contexts.agg(F.sum("total")).scalar()
    top = contexts.orderBy(F.desc("total"), "w1", "w2").limit(m)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("total"), "w1", "w2")))
    return numbered.select(
        F.col("position").cast("int"),
        "w1",
        "w2",
        "total",
        "continuations",
        (F.col("total").cast("double") / all_r.cast("double")).alias("share"),
    )


def serving_rows(trigrams: DataFrame, k: int = SERVING_K) -> DataFrame:
    """One row per word pair with its k likeliest next words and their probabilities."""
    best = prediction.top_k(trigrams, k)
    rows = best.groupBy("w1", "w2").agg(
        F.sort_array(F.collect_list(F.struct("rank", "w3", "cond_prob"))).alias("_ranked"),
        F.first("total").alias("total"),
    )
    return rows.select("w1", "w2", F.col("_ranked.w3").alias("words"), F.col("_ranked.cond_prob").alias("probs"), "total")


def export_serving_table(spark: SparkSession, tables_dir: str, k: int = SERVING_K) -> DataFrame:
    """One row per word pair with its k likeliest next words and their
    probabilities, written as the Parquet table a prediction service loads."""
    return stage(serving_rows(trigram_model(spark, tables_dir), k), "serving-table")


def _request_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = prediction.cleaned_requests(tables.context_requests(spark, tables_dir))
    return requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull())


def complete_phrases(spark: SparkSession, tables_dir: str, steps: int = PHRASE_STEPS) -> DataFrame:
    """Each request's word pair extended by up to five likeliest next words."""
    start = _request_pairs(spark, tables_dir).select("request_id", "w1", "w2")
    return prediction.complete_phrases(start, conditional_model(spark, tables_dir), steps)


def top_phrase_continuations(
    spark: SparkSession, tables_dir: str, contexts: int = BUSY_CONTEXTS, k: int = CONTINUATIONS
) -> DataFrame:
    """The k most probable three-word continuations of the busiest word pairs.

    Exact with pruning: for a fixed first word c only the k best (d, e) of
    the pair (b, c) can be among the k best continuations, and for a fixed
    (c, d) only the k best e of that pair. Each step keeps k rows per group
    with a partial window limit, so no step builds all paths.
    """
    model = conditional_model(spark, tables_dir).select("w1", "w2", "w3", "cond_prob")
    ctx = _context_table(spark, tables_dir).orderBy(F.desc("total"), "w1", "w2").limit(contexts).select("w1", "w2")
    last = top_k_within(model, ["w1", "w2"], [F.desc("cond_prob"), F.col("w3")], k).select(
        F.col("w1").alias("c"), F.col("w2").alias("d"), F.col("w3").alias("e"), F.col("cond_prob").alias("p3")
    )
    middle = model.select(
        F.col("w1").alias("b"), F.col("w2").alias("c"), F.col("w3").alias("d"), F.col("cond_prob").alias("p2")
    ).join(last, ["c", "d"], "inner")
    middle = top_k_within(
        middle.withColumn("s2", F.col("p2") * F.col("p3")), ["b", "c"], [F.desc("s2"), F.col("d"), F.col("e")], k
    ).drop("rank")
    first = model.join(F.broadcast(ctx), ["w1", "w2"], "left_semi").select(
        F.col("w1").alias("a"), F.col("w2").alias("b"), F.col("w3").alias("c"), F.col("cond_prob").alias("p1")
    )
    paths = first.join(middle, ["b", "c"], "inner").withColumn(
        "score", F.col("p1") * F.col("p2") * F.col("p3")
    )
    best = top_k_within(paths, ["a", "b"], [F.desc("score"), F.col("c"), F.col("d"), F.col("e")], k, "position")
    return best.select(
        F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("position").cast("int"), "c", "d", "e", "score"
    )


def sample_contexts_for_review(
    spark: SparkSession, tables_dir: str, fraction: float = REVIEW_FRACTION, seed: int = REVIEW_SEED
) -> DataFrame:
    """A seeded random sample of word pairs with their top five next words.

    A context is kept when a 64-bit hash of (w1, w2, seed) falls below the
    fraction; the choice is independent per context, repeatable, and does
    not depend on how the data is partitioned.
    """
    trigrams = trigram_model(spark, tables_dir)
    h = F.xxhash64(F.col("w1"), F.col("w2"), F.lit(seed))
    unit = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    kept = trigrams.where(unit < F.lit(fraction))
    best = prediction.top_k(kept, REVIEW_DEPTH)
    return best.select("w1", "w2", F.col("rank").cast("int"), "w3", "cond_prob")


def request_accuracy(spark: SparkSession, tables_dir: str, k: int = PREDICT_K) -> DataFrame:
    """How often the top predictions contain the word the user typed next."""
    requests = tables.context_requests(spark, tables_dir)
    return evaluation.request_accuracy(requests, trigram_model(spark, tables_dir), k)


def unseen_request_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs users asked about that the model cannot answer, with volume."""
    asked = _request_pairs(spark, tables_dir)
    known = prediction.context_totals(trigram_model(spark, tables_dir)).where("total <> 0").select("w1", "w2")
    missing = asked.join(known, ["w1", "w2"], "left_anti")
    return missing.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("sent_at").alias("first_sent"),
    )
