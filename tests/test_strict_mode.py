"""Strict runs check the corpus whatever ran before, and a job refuses counts of
other input files."""

from __future__ import annotations

import pytest

from ngramkb.plans.knowledge_base import InvalidCorpusRow, KnowledgeBaseJob, OutputLocationInUse


def test_strict_run_after_a_lenient_one_raises(spark, out_dir):
    # Corpus lines made up for the test, one damaged.
    lines = spark.createDataFrame([(0, "a b c\t2000\t3"), (1, "damaged")], "key bigint, line string")
    lines.write.parquet(f"{out_dir}/in")
    assert KnowledgeBaseJob(spark, f"{out_dir}/in", f"{out_dir}/out").run().count() == 1
    with pytest.raises(InvalidCorpusRow):
        KnowledgeBaseJob(spark, f"{out_dir}/in", f"{out_dir}/out", strict=True).run()
    lines.write.mode("append").parquet(f"{out_dir}/in")
    with pytest.raises(OutputLocationInUse):
        KnowledgeBaseJob(spark, f"{out_dir}/in", f"{out_dir}/out").run()
