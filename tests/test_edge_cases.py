"""Errors, limits and ordering ties of the knowledge-base job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import make_lines
from ngramkb.operators import counting, prediction, records
from ngramkb.plans.knowledge_base import InvalidCorpusRow, KnowledgeBaseJob, knowledge_base
from ngramkb.plans.prediction import corpus_trigrams
from ngramkb.sources import fs


def test_strict_mode_fails_before_writing(spark, out_dir):
    # Made-up lines: key 5 lacks its count field, key 3 has a letter for a count.
    lines = spark.createDataFrame(
        [(1, "a b c\t2000\t1"), (5, "a b c\t2000"), (3, "d e f\t2000\tx")], "key bigint, line string"
    )
    target = f"{out_dir}/strict"
    with pytest.raises(InvalidCorpusRow, match="key=3"):
        KnowledgeBaseJob(spark, "in", target, strict=True, source="lines", lines=lines).run()
    assert not fs.exists(spark, target)


def test_strict_mode_equals_lenient_on_valid_rows(spark, out_dir):
    lines = make_lines(spark, [(1, "a b c", 2000, 2), (2, "a b d", 2000, 1), (3, "x y z", 2001, 5)])
    strict = KnowledgeBaseJob(spark, "in", f"{out_dir}/s", strict=True, source="lines", lines=lines).run()
    lenient = KnowledgeBaseJob(spark, "in", f"{out_dir}/l", source="lines", lines=lines).run()
    assert sorted(strict.collect()) == sorted(lenient.collect())


def test_sums_do_not_wrap_at_32_bits(spark):
    lines = make_lines(spark, [(1, "a b c", 2000, 2_000_000_000), (2, "a b c", 2001, 2_000_000_000)])
    kb = knowledge_base(records.cleaned_records(lines)).collect()
    assert len(kb) == 1
    assert kb[0]["r"] == 4_000_000_000
    assert kb[0]["prob"] == 0.5


def test_empty_and_zero_corpus_give_no_rows(spark):
    empty = spark.createDataFrame([], "key bigint, line string")
    assert knowledge_base(records.cleaned_records(empty)).count() == 0
    zeros = make_lines(spark, [(1, "a b c", 2000, 0), (2, "d e f", 2000, 0)])
    assert knowledge_base(records.cleaned_records(zeros)).count() == 0


def test_unmatched_classes_drop_rows(spark):
    lines = make_lines(spark, [(0, "a b c", 2000, 3), (1, "a b d", 2000, 1), (2, "x y z", 2000, 2), (3, "x y z", 2001, 1)])
    counts = counting.fold_counts(records.cleaned_records(lines))
    classes = spark.createDataFrame([(3, 0.1), (99, 0.2)], "r bigint, prob double")
    got = sorted(r["ngram"] for r in counting.attach_probabilities(counts, classes, True).collect())
    assert got == ["a b c", "x y z"]


def test_large_probability_class_is_joined(spark):
    counts = spark.createDataFrame([("a b c", 1, 0, 1)], "ngram string, c0 bigint, c1 bigint, r bigint")
    classes = spark.createDataFrame([(1, 1.5)], "r bigint, prob double")
    assert counting.attach_probabilities(counts, classes, True).first()["prob"] == 1.5


def test_ties_order_by_ngram_and_high_probabilities_first(spark):
    lines = make_lines(spark, [(0, "a b y", 2000, 1), (1, "a b x", 2000, 1), (2, "c d e", 2000, 1999), (3, "c d f", 2000, 1)])
    kb = {r["ngram"]: r["rank"] for r in knowledge_base(records.cleaned_records(lines)).collect()}
    assert kb["a b x"] == 1 and kb["a b y"] == 2
    assert kb["c d e"] == 1 and kb["c d f"] == 2


def test_probability_laws_hold_under_any_split(spark):
    a, b, c = "abcde", "fgh", "ijklmno"
    rows = [(k, f"{a[k % 5]} {b[k % 3]} {c[k % 7]}", 2000, 1 + k % 4) for k in range(200)]
    lines = make_lines(spark, rows)
    for parts in (1, 5):
        kb = knowledge_base(records.cleaned_records(lines.repartition(parts)))
        assert kb.agg(F.sum("prob")).first()[0] == pytest.approx(0.5, rel=1e-12)
    model = prediction.next_word_model(corpus_trigrams(lines))
    sums = model.groupBy("w1", "w2").agg(F.sum("cond_prob").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)


HEBREW = [
    (6, "קפה נמס עלית"),
    (4, "קפה נמס מגורען"),
    (6, "קפה שחור חזק"),
    (3, "קפה שחור טעים"),
    (1, "קפה שחור חם"),
    (7, "שולחן עבודה ירוק"),
    (3, "שולחן עבודה מעץ"),
]


def test_hebrew_example_probabilities(spark):
    rows = [(i, g, 2000, c) for i, (c, g) in enumerate(reversed(HEBREW))]
    model = prediction.next_word_model(corpus_trigrams(make_lines(spark, rows).repartition(3)))
    got = {" ".join((r["w1"], r["w2"], r["w3"])): round(r["cond_prob"], 12) for r in model.collect()}
    assert got == {
        "קפה נמס עלית": 0.6,
        "קפה נמס מגורען": 0.4,
        "קפה שחור חזק": 0.6,
        "קפה שחור טעים": 0.3,
        "קפה שחור חם": 0.1,
        "שולחן עבודה ירוק": 0.7,
        "שולחן עבודה מעץ": 0.3,
    }


def test_parse_can_fail_fast(spark):
    # Made-up lines; key 2 is damaged on purpose.
    lines = spark.createDataFrame([(1, "a b c\t2000\t1"), (2, "a b c\t2000\tx")], "key bigint, line string")
    with pytest.raises(Exception, match="key=2"):
        records.parse_ngram_records(lines, on_error="fail").collect()
    assert records.parse_ngram_records(lines.where("key = 1"), on_error="fail").count() == 1


def test_deleted_estimator_option(spark):
    rows = [(0, "a b c", 2000, 3), (1, "a b c", 2000, 1), (2, "a b d", 2000, 2), (3, "x y z", 2000, 1)]
    kb = knowledge_base(records.cleaned_records(make_lines(spark, rows)), estimator="deleted")
    got = {r["ngram"]: (r["r"], r["rank"]) for r in kb.collect()}
    assert got == {"a b c": (4, 1), "a b d": (2, 2), "x y z": (1, 1)}
