"""Next-word models: conditional probabilities per word pair, top-k lookups,
and phrase completion by chaining the likeliest next word.

Per-context quantities (totals, top words) are computed with aggregations,
which combine partially before the shuffle, and top words by cutting each task's
rows to k first. :func:`conditional`, which keeps every trigram, joins them with
their context's total; what follows may reuse that partitioning, so a hot word
pair can then fill one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators.context import trigram_sums
from ngramkb.operators.ranking import rank_within, top_k_within


def trigram_counts(counts: DataFrame) -> DataFrame:
    """Trigrams (w1, w2, w3) with their summed r, from scored or fold counts."""
    return trigram_sums(counts, ["r"])


def context_totals(trigrams: DataFrame, value: str = "r") -> DataFrame:
    """Per word pair: total (summed ``value``) and continuations (distinct w3)."""
    return trigrams.groupBy("w1", "w2").agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("continuations")
    )


def of_contexts(trigrams: DataFrame, asked: DataFrame) -> DataFrame:
    """The trigrams of the word pairs (w1, w2) that ``asked`` holds, so that what
    follows ranks no others."""
    return trigrams.join(asked.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")


def conditional(trigrams: DataFrame, value: str = "r") -> DataFrame:
    """Add cond_prob = value / context total and the context's total.

    Contexts whose total is 0 give no rows.
    """
    totals = context_totals(trigrams, value).select("w1", "w2", "total")
    joined = trigrams.join(totals, ["w1", "w2"], "inner").where(F.col("total") != 0)
    return joined.withColumn("cond_prob", F.col(value).cast("double") / F.col("total").cast("double"))


def rank_order() -> list:
    return [F.desc("cond_prob"), F.col("w3")]


def next_word_model(trigrams: DataFrame) -> DataFrame:
    """Ranked model: w1, w2, w3, r, cond_prob, total, rank (1 = likeliest)."""
    return rank_within(conditional(trigrams), ["w1", "w2"], rank_order())


def top_k(trigrams: DataFrame, k: int) -> DataFrame:
    """The k likeliest next words of every context: w1, w2, w3, r, rank, total, cond_prob.

    Within a context, r ranks words as cond_prob does. So each task first cuts
    its contexts to k rows, and only those are moved and joined with the totals.
    """
    counts = trigrams.select("w1", "w2", "w3", "r")
    best = top_k_within(counts, ["w1", "w2"], [F.desc("r"), F.col("w3")], k)
    totals = context_totals(counts).where("total <> 0").select("w1", "w2", "total")
    return best.join(totals, ["w1", "w2"]).withColumn("cond_prob", F.col("r").cast("double") / F.col("total").cast("double"))


def best_next_word(model: DataFrame) -> DataFrame:
    """Per context its rank-1 word (highest cond_prob, ties to the smaller w3).

    An aggregation of min(struct(-cond_prob, w3)), so partial results are
    combined before the shuffle.
    """
    best = model.groupBy("w1", "w2").agg(F.min(F.struct(F.negative("cond_prob").alias("neg"), F.col("w3"))).alias("b"))
    return best.select("w1", "w2", F.col("b.w3").alias("w3"), F.negative(F.col("b.neg")).alias("cond_prob"))


def cleaned_requests(requests: DataFrame) -> DataFrame:
    """Requests once each (rows sharing request_id are copies), words cleaned."""
    once = requests.dropDuplicates(["request_id"])
    return once.select(
        "request_id",
        "session_id",
        "sent_at",
        "received_at",
        text.clean("w1").alias("w1"),
        text.clean("w2").alias("w2"),
        text.clean("next_word").alias("next_word"),
    )


def predict(requests: DataFrame, trigrams: DataFrame, k: int) -> DataFrame:
    """request_id, rank, w3, cond_prob for the k likeliest words of each
    request's cleaned word pair; no rows for unknown pairs or null words."""
    asked = cleaned_requests(requests).where(F.col("w1").isNotNull() & F.col("w2").isNotNull())
    best = top_k(of_contexts(trigrams, asked), k).select("w1", "w2", "rank", "w3", "cond_prob")
    return asked.select("request_id", "w1", "w2").join(best, ["w1", "w2"], "inner").select(
        "request_id", "rank", "w3", "cond_prob"
    )


def complete_phrases(start: DataFrame, model: DataFrame, steps: int = 5) -> DataFrame:
    """Extend (request_id, w1, w2) by repeatedly appending the rank-1 word.

    Each step is one equi-join of the still-open phrases with the table of
    best next words (one row per context); stopped phrases keep their words.
    """
    best = best_next_word(model).select(F.col("w1").alias("_a"), F.col("w2").alias("_b"), F.col("w3").alias("_c"))
    state = start.select(
        "request_id",
        F.col("w1").alias("a"),
        F.col("w2").alias("b"),
        F.array().cast("array<string>").alias("words"),
        F.lit(True).alias("open"),
    )
    for _ in range(steps):
        joined = state.join(best, (state["a"] == best["_a"]) & (state["b"] == best["_b"]) & state["open"], "left")
        found = F.col("_c").isNotNull()
        state = joined.select(
            "request_id",
            F.when(found, F.col("b")).otherwise(F.col("a")).alias("a"),
            F.when(found, F.col("_c")).otherwise(F.col("b")).alias("b"),
            F.when(found, F.concat(F.col("words"), F.array(F.col("_c")))).otherwise(F.col("words")).alias("words"),
            found.alias("open"),
        )
    return state.select("request_id", "words", F.size("words").cast("int").alias("n_words"))
