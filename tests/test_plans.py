"""Physical plans: pruning and pushdown reach the scan, the class join is a
broadcast, N is a scalar subquery, top-k limits before the shuffle, and no
plan calls back into Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ngramkb.operators import counting, prediction, records
from ngramkb.plans.knowledge_base import knowledge_base_rows, score_pooled
from ngramkb.plans.prediction import corpus_trigrams

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def corpus_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "ngram_lines.parquet")
    t0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    rows = [
        (k, f"w{k % 7} w{k % 5} w{k % 3}\t{1990 + k % 20}\t{1 + k % 4}\t1\t1", f"s{k // 50}", t0 + dt.timedelta(hours=k // 50))
        for k in range(400)
    ]
    spark.createDataFrame(rows, "key bigint, line string, shard string, loaded_at timestamp").write.parquet(path)
    return path


def test_scan_reads_only_needed_columns(spark, corpus_path):
    lines = spark.read.parquet(corpus_path)
    plan = plan_of(counting.fold_counts(records.cleaned_records(lines)))
    schema_lines = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schema_lines and all("shard" not in ln and "loaded_at" not in ln for ln in schema_lines)


def test_batch_filter_reaches_the_scan(spark, corpus_path):
    lines = spark.read.parquet(corpus_path)
    cut = F.timestamp_micros(F.lit(int(dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc).timestamp() * 1e6)))
    plan = plan_of(records.cleaned_records(lines.where(F.col("loaded_at") < cut)))
    pushed = [ln for ln in plan.splitlines() if "PushedFilters" in ln]
    assert any("loaded_at" in ln for ln in pushed)


def test_lines_are_not_split_to_find_a_field(spark, corpus_path):
    lines = spark.read.parquet(corpus_path)
    for parsed in (records.parse_ngram_records(lines), records.quarantine(lines)):
        assert "split(line" not in plan_of(parsed)


def test_pooled_scoring_plan(spark, corpus_path):
    counts = counting.fold_counts(records.cleaned_records(spark.read.parquet(corpus_path)))
    plan = plan_of(knowledge_base_rows(score_pooled(counts)))
    assert "BroadcastHashJoin" in plan
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_limits_before_the_shuffle(spark, corpus_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(prediction.top_k(corpus_trigrams(spark.read.parquet(corpus_path)), 3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The tree lists parents first: the final limit, the shuffle, the partial limit.
    tree = [line.split("(")[0].strip(" +-:*") for line in plan.split("\n\n")[0].splitlines()]
    limits = [i for i, node in enumerate(tree) if "WindowGroupLimit" in node]
    assert len(limits) == 2
    assert any("Exchange" in node for node in tree[limits[0] : limits[1]])
    assert not any(node in plan for node in PYTHON_NODES)


def test_context_totals_aggregate_partially(spark, corpus_path):
    trigrams = corpus_trigrams(spark.read.parquet(corpus_path))
    plan = plan_of(prediction.context_totals(trigrams))
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "summed",
    [
        corpus_trigrams,
        lambda lines: corpus_trigrams(lines).where("w1 <> 'w1'"),
        lambda lines: counting.cleaned_fold_counts(records.parse_ngram_records(lines)),
    ],
)
def test_lines_are_summed_before_their_ngram_is_cleaned(spark, corpus_path, summed):
    """An n-gram has a line for each year, so it would be cleaned many times over."""
    nodes = [node for node in plan_of(summed(spark.read.parquet(corpus_path))).split("\n\n") if node.strip().startswith("(")]
    first = lambda word: next(i for i, node in enumerate(nodes) if word in node)
    assert first("Exchange") < first("regexp_replace")
