"""Two-fold held-out (deleted) estimation.

Each trigram gives two pairs (c0, c1) and (c1, c0). Per class k, n_k counts
the pairs whose first value is k and t_k sums their second values; unseen
trigrams of the universe B = V^3 (V distinct words) add 2 * (B - T) pairs to
class 0. p_del(k) = t_k / (N * n_k), and a trigram's probability is
p_del(c0) + p_del(c1), so the mass over all B trigrams is exactly 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.operators.context import trigram_sums
from ngramkb.operators.ranking import rank_within
from ngramkb.session import stage

# Class tables hold one row per distinct fold count. Their values are positive
# and sum to at most 2N, so there are fewer than 2*sqrt(N) of them; above this
# many rows the join falls back to a shuffle.
MAX_BROADCAST_CLASSES = 2_000_000


def trigram_fold_counts(counts: DataFrame) -> DataFrame:
    """Trigrams with c0 and c1 summed over the cleaned n-grams that split to them."""
    return trigram_sums(counts, ["c0", "c1"])


def vocabulary(trigrams: DataFrame) -> DataFrame:
    """Distinct words among w1, w2 and w3 of the trigrams."""
    return trigrams.select(F.explode(F.array("w1", "w2", "w3")).alias("word")).distinct()


def universe_stats(trigrams: DataFrame) -> DataFrame:
    """One row: n (summed counts), trigrams (T), words (V), universe (B = V^3)."""
    sums = trigrams.agg(
        F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0).cast("bigint")).alias("n"),
        F.count(F.lit(1)).alias("trigrams"),
    )
    words = vocabulary(trigrams).agg(F.count(F.lit(1))).scalar()
    return sums.withColumn("words", words).withColumn("universe", F.pow(F.col("words").cast("double"), 3))


def class_table(trigrams: DataFrame, stats: DataFrame) -> DataFrame:
    """k, n_k (double), t_k, p_del; class 0 always present."""
    pairs = trigrams.select(
        F.inline(
            F.array(
                F.struct(F.col("c0").alias("k"), F.col("c1").alias("other")),
                F.struct(F.col("c1").alias("k"), F.col("c0").alias("other")),
            )
        )
    )
    seen = pairs.groupBy("k").agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("other").alias("t_k"))
    zero = stats.select(F.lit(0).cast("bigint").alias("k"))
    classes = seen.join(zero, "k", "full_outer")
    universe = stats.select("universe").scalar()
    n_trigrams = stats.select("trigrams").scalar()
    n_k = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("double") + F.when(
        F.col("k") == 0, 2.0 * (universe - n_trigrams)
    ).otherwise(F.lit(0.0))
    t_k = F.coalesce(F.col("t_k"), F.lit(0).cast("bigint"))
    out = classes.select("k", n_k.alias("n_k"), t_k.alias("t_k"), stats.select("n").scalar().alias("n"))
    out = out.where((F.col("n_k") > 0) | (F.col("k") == 0))
    return out.select(
        "k", "n_k", "t_k", F.try_divide(F.col("t_k").cast("double"), F.col("n").cast("double") * F.col("n_k")).alias("p_del")
    )


def score(trigrams: DataFrame, classes: DataFrame, broadcast: bool) -> DataFrame:
    """w1, w2, w3, c0, c1, prob = p_del(c0) + p_del(c1)."""
    p = classes.select("k", "p_del")
    if broadcast:
        p = F.broadcast(p)
    p0 = p.select(F.col("k").alias("c0"), F.col("p_del").alias("p0"))
    p1 = p.select(F.col("k").alias("c1"), F.col("p_del").alias("p1"))
    scored = trigrams.join(p0, "c0", "left").join(p1, "c1", "left")
    return scored.select("w1", "w2", "w3", "c0", "c1", (F.col("p0") + F.col("p1")).alias("prob"))


class DeletedModel:
    """The held-out estimate of a fold-count table, with its pieces reusable.

    The trigram, universe and class tables are staged as Parquet: each is
    read several times, and the class table's size is checked before it is
    broadcast.
    """

    def __init__(self, trigrams: DataFrame, universe: float | None = None):
        """``trigrams``: w1, w2, w3, c0, c1 (see :func:`trigram_fold_counts`).

        ``universe`` is the number of possible trigrams B; by default the
        cube of the number of distinct words.
        """
        self.trigrams = stage(trigrams.select("w1", "w2", "w3", "c0", "c1"), "deleted-trigrams")
        stats = universe_stats(self.trigrams)
        if universe is not None:
            stats = stats.withColumn("universe", F.lit(float(universe)))
        self.stats = stage(stats, "deleted-stats")
        self.classes = stage(class_table(self.trigrams, self.stats), "deleted-classes")
        self._small = self.classes.count() <= MAX_BROADCAST_CLASSES

    def scored(self) -> DataFrame:
        return score(self.trigrams, self.classes, self._small)

    def ranked(self) -> DataFrame:
        """Scored trigrams ranked within (w1, w2) by prob descending, then w3."""
        return rank_within(self.scored(), ["w1", "w2"], [F.desc("prob"), F.col("w3")])

    def p_unseen(self) -> DataFrame:
        """One row: p0 = p_del(0), the probability of each unseen trigram's fold pair."""
        return self.classes.where(F.col("k") == 0).select(F.col("p_del").alias("p0"))
