"""Smoothed trigram models, which also give unseen trigrams a probability.

Interpolated Kneser-Ney: a word's probability after one other counts how many
different words came before the two, not how often they were seen, so a word that
only ever follows one other isn't expected elsewhere. A discount taken from each count
is what a context gives to words never seen in it: its back-off weight.

    p3(c | a, b) = (r(a, b, c) - D) / r(a, b, .) + backoff(a, b) * p2(c | b)
    p2(c | b)    = (n(b, c) - D) / n(b, .) + backoff(b) * p1(c)
    p1(c)        = share of all different word pairs that end in c

Simple Good-Turing (Gale and Sampson 1995) corrects counts instead: it estimates from
the number of trigrams seen once how likely unseen ones are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ngramkb.operators.prediction import context_totals
from ngramkb.session import stage

DISCOUNT = 0.75
# A trigram is kept if leaving it out costs more than this share of the mean.
MIN_LOSS = 0.1


def evidence(trigrams: DataFrame) -> DataFrame:
    """The trigrams (w1, w2, w3, r) with a positive count, without contexts whose
    counts add up to 0."""
    void = context_totals(trigrams).where("total = 0").select("w1", "w2")
    return trigrams.select("w1", "w2", "w3", "r").where("r > 0").join(void, ["w1", "w2"], "left_anti")


class BackoffModel(NamedTuple):
    """words: word, prob, backoff. pairs: w1, w2, prob, backoff. trigrams: w1, w2, w3,
    r, prob, p2 (of its last two words). backoff is null where a word or pair starts
    nothing longer."""

    words: DataFrame
    pairs: DataFrame
    trigrams: DataFrame

    def rows(self) -> DataFrame:
        """All of them as n_words, ngram, prob, backoff."""
        none = F.lit(None).cast("double").alias("backoff")
        return (
            self.words.select(F.lit(1).alias("n_words"), F.col("word").alias("ngram"), "prob", "backoff")
            .union(self.pairs.select(F.lit(2), F.concat_ws(" ", "w1", "w2"), "prob", "backoff"))
            .union(self.trigrams.select(F.lit(3), F.concat_ws(" ", "w1", "w2", "w3"), "prob", none))
        )


def kneser_ney(trigrams: DataFrame, discount: float = DISCOUNT) -> BackoffModel:
    """Fit a model to trigrams (w1, w2, w3, r) with positive counts.

    Counts of neighbours come from aggregations that combine before they shuffle. The
    tables of words and pairs are written to the work folder, as each is joined twice.
    """
    seen = trigrams.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.count("*").alias("before"))
    contexts = trigrams.groupBy("w1", "w2").agg(F.sum("r").alias("total"), F.count("*").alias("after"))
    pairs = stage(
        seen.join(contexts, ["w1", "w2"], "full_outer").fillna(0, ["before"]), "pairs"
    )
    follows = F.when(F.col("before") > 0, 1).otherwise(0)
    ends = lambda word, starts, n, as_end: F.struct(
        F.col(word).alias("word"), starts.cast("long").alias("starts"), n.cast("long").alias("n"), as_end.cast("long").alias("ends")
    )
    zero = F.lit(0)
    counted = pairs.select(F.inline(F.array(ends("w1", follows, F.col("before"), zero), ends("w2", zero, zero, follows))))
    counted = counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("starts", "n", "ends")))
    different = pairs.agg(F.sum(follows)).scalar()
    words = stage(counted.select(
        "word", "n", (F.col("ends") / different).alias("prob"), F.try_divide(discount * F.col("starts"), "n").alias("backoff")
    ), "words")

    first = words.select(F.col("word").alias("w1"), "n", F.col("backoff").alias("share"))
    last = words.select(F.col("word").alias("w2"), F.col("prob").alias("p1"))
    own = F.greatest(F.col("before") - discount, F.lit(0.0)) / F.col("n") + F.col("share") * F.col("p1")
    pairs = stage(pairs.join(first, "w1").join(last, "w2").select(
        "w1", "w2", "total", F.when(F.col("n") > 0, own).otherwise(F.col("p1")).alias("prob"), (discount * F.col("after") / F.col("total")).alias("backoff")
    ), "pairs")
    context = pairs.where("total is not null").select("w1", "w2", "total", "backoff")
    shorter = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("prob").alias("p2"))
    joined = trigrams.join(context, ["w1", "w2"]).join(shorter, ["w2", "w3"])
    prob = (F.col("r") - discount) / F.col("total") + F.col("backoff") * F.col("p2")
    return BackoffModel(
        words.select("word", "prob", "backoff"), pairs.select("w1", "w2", "prob", "backoff"),
        joined.select("w1", "w2", "w3", "r", prob.alias("prob"), "p2"),
    )


def prune(model: BackoffModel, min_loss: float = MIN_LOSS) -> BackoffModel:
    """Leave out trigrams whose loss hardly changes the model's predictions.

    A trigram's loss is the relative entropy between its context's distribution with
    and without it (Stolcke 1998), weighted by how often the context occurs. Those with
    less than ``min_loss`` divided by the number of trigrams go, all at once, and their
    contexts get the back-off weight with which they still add up to 1.
    """
    trigrams = stage(model.trigrams, "trigrams")
    sums = lambda kept: (F.sum(F.when(kept, F.col("prob"))).alias("p3s"), F.sum(F.when(kept, F.col("p2"))).alias("p2s"))
    contexts = trigrams.groupBy("w1", "w2").agg(F.sum("r").alias("total"), *sums(F.lit(True)))
    contexts = contexts.join(model.pairs.select("w1", "w2", "backoff"), ["w1", "w2"])
    n, all_r = (trigrams.agg(f("r")).scalar() for f in (F.count, F.sum))
    rest = F.greatest(1 - F.col("p3s"), F.lit(0.0))
    without = (rest + F.col("prob")) / (1 - F.col("p2s") + F.col("p2"))
    loss = F.col("total") / all_r * (
        F.col("prob") * F.log(F.col("prob") / (without * F.col("p2"))) + F.when(rest > 0, rest * F.log(F.col("backoff") / without)).otherwise(0.0)
    )
    judged = stage(trigrams.join(contexts, ["w1", "w2"]).select(*trigrams.columns, (loss >= min_loss / n).alias("kept")), "judged")
    changed = judged.groupBy("w1", "w2").agg(F.count_if(~F.col("kept")).alias("lost"), *sums(F.col("kept"))).where("lost > 0")
    left = F.coalesce((1 - F.col("p3s")) / (1 - F.col("p2s")), F.lit(1.0)).alias("left")
    pairs = model.pairs.join(changed.select("w1", "w2", left), ["w1", "w2"], "left")
    pairs = pairs.select("w1", "w2", "prob", F.coalesce("left", "backoff").alias("backoff"))
    return BackoffModel(model.words, pairs, judged.where("kept").drop("kept"))


def good_turing_classes(trigrams: DataFrame) -> DataFrame:
    """r, n (trigrams with that count) and prob of each, with the summed probability of
    all unseen trigrams as class 0. Without trigrams there are no classes.

    There is one class for each different count, fewer than the square root of twice
    their sum, so their neighbours are looked up in one task.
    """
    classes = stage(trigrams.groupBy("r").agg(F.count("*").alias("n")), "classes")
    in_order = Window.orderBy("r")
    before = F.coalesce(F.lag("r").over(in_order), F.lit(0))
    after = F.coalesce(F.lead("r").over(in_order), 2 * F.col("r") - before)
    next_n = F.when(F.lead("r").over(in_order) == F.col("r") + 1, F.lead("n").over(in_order))
    placed = stage(classes.select("r", "n", next_n.alias("next"), F.log(2 * F.col("n") / (after - before)).alias("z")), "classes")
    slope = F.coalesce(placed.agg(F.regr_slope("z", F.log("r"))).scalar(), F.lit(-1.0))
    r, n, following = F.col("r"), F.col("n"), F.col("next")
    smooth = r * F.pow(1 + 1 / r, slope + 1)
    turing = (r + 1) * following / n
    differs = F.abs(turing - smooth) > 1.96 * (r + 1) * F.sqrt(following * (1 + following / n)) / n
    judged = stage(placed.select("r", "n", smooth.alias("smooth"), turing.alias("turing"), F.coalesce(differs, F.lit(False)).alias("differs")), "classes")
    switch = judged.where(~F.col("differs")).agg(F.min("r")).scalar()
    corrected = judged.select("r", "n", F.when(switch.isNull() | (r < switch), F.col("turing")).otherwise(F.col("smooth")).alias("count"))
    corrected = stage(corrected, "classes")
    mass = corrected.agg(F.sum(n * F.col("count"))).scalar()
    unseen = corrected.agg(F.sum(F.when(r == 1, n).otherwise(0)) / F.sum(r * n)).scalar()
    zero = corrected.agg(F.lit(0).cast("long").alias("r"), F.lit(0).cast("long").alias("n"), F.max("r").alias("any")).where("any is not null")
    return corrected.select("r", "n", ((1 - unseen) * F.col("count") / mass).alias("prob")).union(zero.select("r", "n", unseen))
