"""The smoothed predictor: interpolation weights fitted on held-out text, and
bulk prediction of the request log with the fitted model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators import evaluation, interpolation, prediction
from ngramkb.operators.deleted import DeletedModel
from ngramkb.operators.prediction import of_contexts
from ngramkb.plans.prediction import PREDICT_K, corpus_trigrams
from ngramkb.session import stage
from ngramkb.sources import tables


def _fit(spark: SparkSession, tables_dir: str, trigrams: DataFrame) -> DataFrame:
    tests = evaluation.test_trigrams(tables.heldout_lines(spark, tables_dir))
    components = interpolation.component_table(interpolation.components(tests, trigrams))
    return interpolation.fit_weights(stage(components, "interpolation-components"))


def fit_interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights l1, l2, l3 of unigram, bigram and trigram estimates that best
    predict the held-out lines, with the mean log-likelihood they reach."""
    trigrams = stage(corpus_trigrams(tables.ngram_lines(spark, tables_dir)), "corpus-trigrams")
    return _fit(spark, tables_dir, trigrams)


def predict_interpolated(spark: SparkSession, tables_dir: str, k: int = PREDICT_K) -> DataFrame:
    """The k likeliest next words of every request under the interpolated
    model fitted on the held-out lines: request_id, rank, w3, prob.

    Unlike the unsmoothed predictor it answers every request with both words
    present, backing off to bigram and unigram evidence for unknown pairs.
    """
    trigrams = stage(corpus_trigrams(tables.ngram_lines(spark, tables_dir)), "corpus-trigrams")
    weights = stage(_fit(spark, tables_dir, trigrams), "interpolation-weights")
    asked = prediction.cleaned_requests(tables.context_requests(spark, tables_dir)).where(
        F.col("w1").isNotNull() & F.col("w2").isNotNull()
    )
    contexts = asked.select("w1", "w2").distinct()
    best = interpolation.predict(contexts, trigrams, weights, k)
    return asked.select("request_id", "w1", "w2").join(best, ["w1", "w2"]).select(
        "request_id", F.col("rank").cast("int"), "w3", "prob"
    )


def _perplexity(p: Column, weight: Column) -> Column:
    """exp of the weighted mean of -ln p; infinite if some p is 0, null without rows."""
    mean = F.try_divide(F.sum(F.when(p > 0, weight * F.log(p))), F.sum(weight).cast("double"))
    impossible = F.count_if((weight > 0) & ~(p > 0)) > 0
    return F.when(impossible, float("inf")).otherwise(F.exp(-mean))


def held_out_probabilities(tests: DataFrame, model: DeletedModel) -> DataFrame:
    """Add ``deleted`` to tests (w1, w2, w3, ...): the held-out estimate of w3 given the
    word pair, over all words of the vocabulary.

    No word is listed for that: the words seen after a pair have their summed
    probability, and each of the others has that of an unseen trigram.
    """
    scored = of_contexts(model.scored(), tests)
    seen = scored.groupBy("w1", "w2").agg(F.sum("prob").alias("mass"), F.count("*").alias("words"))
    unseen = 2 * model.p_unseen().scalar()
    vocabulary = model.stats.select("words").scalar()
    joined = tests.join(scored.select("w1", "w2", "w3", "prob"), ["w1", "w2", "w3"], "left").join(seen, ["w1", "w2"], "left")
    everything = F.coalesce("mass", F.lit(0.0)) + (vocabulary - F.coalesce("words", F.lit(0))) * unseen
    share = F.coalesce(F.try_divide(F.coalesce("prob", unseen), everything), F.lit(0.0))
    return joined.select(*tests.columns, share.alias("deleted"))


def interpolated_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of the interpolated model on held-out trigrams, beside those of the
    unsmoothed and the held-out estimates on the same records."""
    trigrams = stage(corpus_trigrams(tables.ngram_lines(spark, tables_dir), folds=True), "corpus-trigrams")
    tests = evaluation.test_trigrams(tables.heldout_lines(spark, tables_dir))
    tests = stage(interpolation.components(tests, trigrams.drop("c0", "c1")), "test-components")
    fitted = interpolation.fit_weights(stage(interpolation.component_table(tests), "interpolation-components")).first()
    scored = held_out_probabilities(tests, DeletedModel(trigrams))
    mixed = sum(F.col(f"p{i}") * fitted[f"l{i}"] for i in (1, 2, 3))
    weight, known = F.col("weight"), F.when(F.col("p3") > 0, F.col("weight"))
    return scored.agg(
        *(F.lit(fitted[name]).alias(name) for name in ("l1", "l2", "l3")),
        F.coalesce(F.sum(weight), F.lit(0)).alias("n_used"),
        _perplexity(mixed, weight).alias("interpolated"),
        _perplexity(F.col("deleted"), weight).alias("deleted"),
        F.coalesce(F.sum(known), F.lit(0)).alias("n_known"),
        _perplexity(mixed, known).alias("interpolated_known"),
        _perplexity(F.col("deleted"), known).alias("deleted_known"),
        _perplexity(F.col("p3"), known).alias("unsmoothed_known"),
    )
