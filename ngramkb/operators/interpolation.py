"""Linear interpolation of trigram, bigram and unigram estimates.

p(c | a, b) = l1 * p1(c) + l2 * p2(c | b) + l3 * p3(c | a, b), with
p3 = r(a, b, c) / r(a, b, .), p2 = r(., b, c) / r(., b, .) and
p1 = r(., ., c) / r(., ., .), all summed over corpus trigrams.

The weights maximise the weighted held-out log-likelihood, a concave function
on the simplex. It is maximised by a coarse-to-fine grid: each level scores a
fixed number of candidate weight pairs (at most 31 x 31, exploded from a
literal array) against every test row in one aggregation, then the next
level zooms in around the best one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.operators.prediction import conditional
from ngramkb.operators.ranking import top_k_within

# (step, half-width in steps) of each grid level; the last step is 0.0005.
GRID_LEVELS = [(0.05, None), (0.005, 15), (0.0005, 15)]


def bigram_probabilities(trigrams: DataFrame) -> DataFrame:
    """b, c, p2 = r(., b, c) / r(., b, .)."""
    pairs = trigrams.groupBy(F.col("w2").alias("b"), F.col("w3").alias("c")).agg(F.sum("r").alias("r"))
    totals = pairs.groupBy("b").agg(F.sum("r").alias("rb"))
    return pairs.join(totals, "b").where(F.col("rb") != 0).select(
        "b", "c", (F.col("r").cast("double") / F.col("rb").cast("double")).alias("p2")
    )


def unigram_probabilities(trigrams: DataFrame) -> DataFrame:
    """c, p1 = r(., ., c) / r(., ., .)."""
    words = trigrams.groupBy(F.col("w3").alias("c")).agg(F.sum("r").alias("r"))
    total = words.agg(F.sum("r")).scalar()
    return words.where(total != 0).select("c", (F.col("r").cast("double") / total.cast("double")).alias("p1"))


def components(tests: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Test rows (w1, w2, w3, weight) with p1, p2, p3 (0 where undefined); rows with
    p1 = 0 are left out."""
    p3 = conditional(trigrams).select("w1", "w2", "w3", F.col("cond_prob").alias("p3"))
    p2 = bigram_probabilities(trigrams).select(F.col("b").alias("w2"), F.col("c").alias("w3"), "p2")
    p1 = unigram_probabilities(trigrams).select(F.col("c").alias("w3"), "p1")
    joined = (
        tests.join(p3, ["w1", "w2", "w3"], "left")
        .join(p2, ["w2", "w3"], "left")
        .join(p1, ["w3"], "left")
        .fillna(0.0, ["p1", "p2", "p3"])
    )
    return joined.where(F.col("p1") > 0)


def component_table(components: DataFrame) -> DataFrame:
    """The weight of each distinct (p1, p2, p3)."""
    return components.groupBy("p1", "p2", "p3").agg(F.sum("weight").alias("weight"))


def _grid(step: float, center: tuple[float, float] | None, half: int | None):
    """Candidate (l2, l3) on a grid of the simplex, optionally around ``center``,
    as one literal array (at most 31 x 31 entries) to explode per row."""
    n = round(1 / step)
    if center is None:
        i_range = range(0, n + 1)
        j_range = range(0, n + 1)
    else:
        ci, cj = round(center[0] / step), round(center[1] / step)
        i_range = range(max(0, ci - half), min(n, ci + half) + 1)
        j_range = range(max(0, cj - half), min(n, cj + half) + 1)
    cands = [(i * step, j * step) for i in i_range for j in j_range if i + j <= n]
    return F.array(*[F.struct(F.lit(a).alias("l2"), F.lit(b).alias("l3")) for a, b in cands])


def fit_weights(components: DataFrame) -> DataFrame:
    """One row: l1, l2, l3, loglik (per unit weight), n_used."""
    best = None
    mix = F.col("p1") + F.col("l2") * (F.col("p2") - F.col("p1")) + F.col("l3") * (F.col("p3") - F.col("p1"))
    ll = F.when(mix > 0, F.col("weight") * F.log(mix)).otherwise(F.lit(float("-inf")))
    for step, half in GRID_LEVELS:
        grid = _grid(step, best, half)
        per_candidate = components.select("*", F.explode(grid).alias("_c")).select(
            "p1", "p2", "p3", "weight", F.col("_c.l2").alias("l2"), F.col("_c.l3").alias("l3")
        )
        scored = per_candidate.groupBy("l2", "l3").agg(F.sum(ll).alias("ll"))
        top = scored.orderBy(F.desc("ll"), "l2", "l3").limit(1).collect()
        best = (top[0]["l2"], top[0]["l3"])
    l2, l3 = best
    summary = components.withColumn("l2", F.lit(l2)).withColumn("l3", F.lit(l3)).agg(
        F.sum(ll).alias("ll"), F.sum("weight").alias("n_used")
    )
    return summary.select(
        (1.0 - F.lit(l2) - F.lit(l3)).alias("l1"),
        F.lit(l2).alias("l2"),
        F.lit(l3).alias("l3"),
        F.try_divide(F.col("ll"), F.col("n_used").cast("double")).alias("loglik"),
        F.coalesce(F.col("n_used"), F.lit(0).cast("bigint")).alias("n_used"),
    )


def predict(contexts: DataFrame, trigrams: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Top-k next words of each context (w1, w2) under the interpolated model.

    Exact with pruning: a word outside the context's trigrams scores
    l1 p1 + l2 p2, which depends on (b, c) only, so only the k best such
    words per b can reach the top k; and a word outside both the trigram and
    the bigram lists scores l1 p1, so only the k best unigram words can.
    """
    l1, l2, l3 = (weights.select(c).scalar() for c in ("l1", "l2", "l3"))
    uni = unigram_probabilities(trigrams)
    top_uni = top_k_within(uni.withColumn("_g", F.lit(0)), ["_g"], [F.desc("p1"), F.col("c")], k)
    top_uni = top_uni.agg(F.collect_list(F.struct("c", "p1"))).scalar()
    bi = bigram_probabilities(trigrams)
    wanted_b = contexts.select(F.col("w2").alias("b")).distinct()
    bi = bi.join(wanted_b, "b", "left_semi")
    per_b = bi.join(uni, "c", "left").select("b", "c", "p2", F.coalesce("p1", F.lit(0.0)).alias("p1"))
    uni_rows = wanted_b.select("b", F.explode(top_uni).alias("_u")).select(
        "b", F.col("_u.c").alias("c"), F.lit(0.0).alias("p2"), F.col("_u.p1").alias("p1")
    )
    per_b = per_b.unionByName(uni_rows)
    per_b = per_b.groupBy("b", "c").agg(F.max("p2").alias("p2"), F.max("p1").alias("p1"))
    per_b = per_b.withColumn("score", l1 * F.col("p1") + l2 * F.col("p2"))
    best_b = top_k_within(per_b, ["b"], [F.desc("score"), F.col("c")], k).select(
        F.col("b").alias("w2"), F.col("c").alias("w3"), "score"
    )
    from_b = contexts.select("w1", "w2").join(best_b, "w2")
    tri = conditional(trigrams).join(contexts.select("w1", "w2"), ["w1", "w2"], "left_semi")
    tri = (
        tri.select("w1", "w2", "w3", F.col("cond_prob").alias("p3"))
        .join(bi.select(F.col("b").alias("w2"), F.col("c").alias("w3"), "p2"), ["w2", "w3"], "left")
        .join(uni.select(F.col("c").alias("w3"), "p1"), "w3", "left")
        .select(
            "w1",
            "w2",
            "w3",
            (l1 * F.coalesce("p1", F.lit(0.0)) + l2 * F.coalesce("p2", F.lit(0.0)) + l3 * F.col("p3")).alias("score"),
        )
    )
    cands = tri.unionByName(from_b).groupBy("w1", "w2", "w3").agg(F.max("score").alias("prob"))
    return top_k_within(cands, ["w1", "w2"], [F.desc("prob"), F.col("w3")], k)
