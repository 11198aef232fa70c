"""The nine-record golden corpus through every stage of the pooled job."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import make_lines
from ngramkb.operators import counting, deleted, prediction, records
from ngramkb.plans.knowledge_base import KnowledgeBaseJob
from ngramkb.plans.prediction import corpus_trigrams
from ngramkb.sources import fs

GOLDEN = [
    (0, "black coffee strong", 2000, 3),
    (1, "black coffee strong", 2001, 3),
    (2, "black coffee tasty", 2000, 2),
    (3, "black coffee tasty!", 2001, 1),
    (4, "black coffee hot", 2000, 1),
    (5, "work desk green", 2000, 4),
    (6, "work desk green", 2001, 3),
    (7, "work desk wooden", 2000, 1),
    (8, "work desk2 wooden", 2001, 2),
]

# ngram, c0, c1, r, n_r, t_r, prob, rank, in output order
EXPECTED = [
    ("black coffee strong", 3, 3, 6, 2, 6, 0.15, 1),
    ("black coffee tasty", 2, 1, 3, 4, 6, 0.075, 2),
    ("black coffee hot", 1, 0, 1, 2, 1, 0.025, 3),
    ("work desk green", 3, 4, 7, 2, 7, 0.175, 1),
    ("work desk wooden", 2, 1, 3, 4, 6, 0.075, 2),
]


@pytest.fixture(scope="module")
def golden(spark):
    return make_lines(spark, GOLDEN).repartition(3)


def test_fold_counts_and_total(golden):
    counts = counting.fold_counts(records.cleaned_records(golden))
    got = {r["ngram"]: (r["c0"], r["c1"], r["r"]) for r in counts.collect()}
    assert got == {g: (c0, c1, r) for g, c0, c1, r, *_ in EXPECTED}
    assert counting.corpus_total(counts).first()["n"] == 20


def test_class_probabilities(golden):
    counts = counting.fold_counts(records.cleaned_records(golden))
    classes = counting.class_probabilities(counting.frequency_classes(counts), counting.corpus_total(counts))
    got = {r["r"]: (r["n_r"], r["t_r"], r["prob"]) for r in classes.collect()}
    assert got == {r: (n_r, t_r, prob) for _, _, _, r, n_r, t_r, prob, _ in EXPECTED}


def test_job_rows_ranks_and_file(spark, golden, out_dir):
    job = KnowledgeBaseJob(spark, "golden", f"{out_dir}/kb", source="lines", lines=golden)
    kb = job.run()
    got = {r["ngram"]: (r["r"], r["prob"], r["rank"], r["is_trigram"]) for r in kb.collect()}
    assert got == {g: (r, prob, rank, True) for g, _, _, r, _, _, prob, rank in EXPECTED}
    files = fs.data_files(spark, job.text_path())
    assert len(files) == 1
    with open(files[0].replace("file:", ""), "rb") as fh:
        data = fh.read()
    lines = data.decode("utf-8").split("\n")
    assert lines[-1] == ""
    assert lines[0] == "black coffee strong \t0.15000000000000000000"
    assert [ln.split(" \t")[0] for ln in lines[:-1]] == [e[0] for e in EXPECTED]
    assert data.startswith("black coffee strong \t0.15000000000000000000\n".encode())


def test_partial_stage_folder_is_ignored(spark, golden, out_dir):
    path = f"{out_dir}/kb"
    KnowledgeBaseJob(spark, "golden", path, source="lines", lines=golden).run(until="fold_counts")
    # A run folder without a commit marker, as a stopped attempt leaves it.
    fs.write_text(spark, f"{path}/classes/run-0-partial/class_probs/part-0.parquet", "not parquet")
    kb = KnowledgeBaseJob(spark, "golden", path, source="lines", lines=golden).run()
    assert kb.count() == len(EXPECTED)


def test_refuses_foreign_output_location(spark, golden, out_dir):
    fs.write_text(spark, f"{out_dir}/taken/data.txt", "someone else's file")
    with pytest.raises(FileExistsError):
        KnowledgeBaseJob(spark, "golden", f"{out_dir}/taken", source="lines", lines=golden).run()


def test_next_word_probabilities(golden):
    model = prediction.next_word_model(corpus_trigrams(golden))
    got = {(r["w1"], r["w2"], r["w3"]): (round(r["cond_prob"], 12), r["rank"]) for r in model.collect()}
    assert got == {
        ("black", "coffee", "strong"): (0.6, 1),
        ("black", "coffee", "tasty"): (0.3, 2),
        ("black", "coffee", "hot"): (0.1, 3),
        ("work", "desk", "green"): (0.7, 1),
        ("work", "desk", "wooden"): (0.3, 2),
    }


def test_deleted_estimation(golden):
    model = deleted.DeletedModel(corpus_trigrams(golden, folds=True))
    classes = {r["k"]: (r["n_k"], r["t_k"], r["p_del"]) for r in model.classes.collect()}
    expected = {
        0: (1449, 1, Fraction(1, 28980)),
        1: (3, 4, Fraction(1, 15)),
        2: (2, 2, Fraction(1, 20)),
        3: (3, 10, Fraction(1, 6)),
        4: (1, 3, Fraction(3, 20)),
    }
    assert set(classes) == set(expected)
    for k, (n_k, t_k, p) in expected.items():
        assert classes[k][0] == n_k and classes[k][1] == t_k
        assert classes[k][2] == pytest.approx(float(p), rel=1e-12)
    probs = {r["w3"]: r["prob"] for r in model.scored().collect()}
    assert probs["strong"] == pytest.approx(1 / 3, rel=1e-12)
    assert probs["tasty"] == pytest.approx(7 / 60, rel=1e-12)
    assert probs["hot"] == pytest.approx(1933 / 28980, rel=1e-12)
    assert probs["green"] == pytest.approx(19 / 60, rel=1e-12)
    stats = model.stats.first()
    unseen = 2 * float(expected[0][2]) * (stats["universe"] - stats["trigrams"])
    assert sum(probs.values()) + unseen == pytest.approx(1.0, rel=1e-12)


def test_partitioning_changes_nothing(spark, golden):
    one = counting.fold_counts(records.cleaned_records(golden.coalesce(1)))
    many = counting.fold_counts(records.cleaned_records(golden.repartition(7, F.col("key"))))
    assert sorted(one.collect()) == sorted(many.collect())


def test_parallel_part_files_keep_global_order(spark, out_dir):
    from ngramkb.plans.knowledge_base import knowledge_base_rows, score_pooled, write_knowledge_base

    a, b, c = "abcdefghijk", "lmnopqr", "stuvwxyzbcdef"
    rows = [(k, f"{a[k % 11]}x {b[k % 7]}y {c[k % 13]}z", 2000, 1 + k % 5) for k in range(600)]
    counts = counting.fold_counts(records.cleaned_records(make_lines(spark, rows)))
    kb = knowledge_base_rows(score_pooled(counts))
    # Keep the small input in several range partitions, as a large one is.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_knowledge_base(kb, f"{out_dir}/parts", single_file=False)
    finally:
        spark.conf.set(key, before)
    files = sorted(f for f in fs.data_files(spark, f"{out_dir}/parts") if f.endswith(".txt"))
    assert len(files) > 1
    lines = []
    for f in files:
        with open(f.replace("file:", ""), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    got = [ln.split(" \t")[0] for ln in lines]
    want = [r["ngram"] for r in kb.orderBy("w1", "w2", F.desc("prob"), "ngram").collect()]
    assert got == want
