from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES:
        out = step(spark, docs, folder)
        assert set(docs.columns) <= set(out.columns), name
        assert (out.columns == docs.columns) == (name != "sharding")
        assert step(spark, docs.limit(0), folder).count() == 0
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.select("doc_id").distinct().count() < docs.count()


def test_planted_documents_go_and_clean_ones_stay(spark, data_dir, tmp_path):
    given, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(150))
    item = max((r.text for r in spark.read.parquet(f"{given}/benchmark.parquet").collect()), key=lambda t: len(t or ""))
    clean, copied = [prose() for _ in range(20)], prose()
    texts = {i: text for i, text in enumerate(clean)} | {100: copied, 101: copied, 102: copied.replace(copied[:6], "other"), 103: f"{prose()} {item} {prose()}"}
    rows = [(i, text, "a", 1) for i, text in [*texts.items(), (0, clean[0])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    stages = dict(corpus_pipeline.STAGES)
    once = stages["n-gram Jaccard join"](spark, docs, folder)
    assert sorted(r.doc_id for r in once.collect()) == [*range(20), 100, 103]
    unleaked = stages["benchmark decontamination"](spark, once, folder)
    assert sorted(r.doc_id for r in unleaked.collect()) == [*range(20), 100]
    dealt = stages["sharding"](spark, unleaked, folder)
    assert {r.document_slot for r in dealt.collect()} == {1} and dealt.count() == 21


def test_most_bad_documents_go_and_good_ones_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = dict(corpus_pipeline.STAGES)["quality classifier"](spark, docs, folder).select("doc_id", F.lit(1).alias("kept"))
    judged = labels.join(docs.select("doc_id"), "doc_id").join(kept, "doc_id", "left").fillna(0, ["kept"])
    share = {(r.quality, r.toxic): r.share for r in judged.groupBy("quality", "toxic").agg(F.avg("kept").alias("share")).collect()}
    assert share[1, 1] < 0.15 and share[0, 0] < 0.15 and share[1, 0] > 0.98
