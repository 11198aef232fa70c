"""Skew-safe ranking against a brute-force window, with one hot group."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from ngramkb.operators.ranking import rank_within, top_k_within
from ngramkb.plans.knowledge_base import write_knowledge_base


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # About a third of all rows share one hot group.
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(200)}"
        rows.append((g, "x" if i % 5 else "", rnd.randrange(10), f"item{i:05d}"))
    return spark.createDataFrame(rows, "w1 string, w2 string, score int, name string").repartition(6)


def test_rank_matches_brute_force(spark):
    df = _data(spark)
    order = [F.desc("score"), F.col("name")]
    got = {(r["name"]): r["rank"] for r in rank_within(df, ["w1", "w2"], order).collect()}
    w = Window.partitionBy("w1", "w2").orderBy(*order)
    want = {r["name"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_top_k_matches_brute_force(spark):
    df = _data(spark)
    order = [F.desc("score"), F.col("name")]
    got = sorted((r["name"], r["rank"]) for r in top_k_within(df, ["w1", "w2"], order, 3).collect())
    w = Window.partitionBy("w1", "w2").orderBy(*order)
    want = sorted(
        (r["name"], r["rank"])
        for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 3").collect()
    )
    assert got == want


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "a", "b", ""]), st.integers(0, 3)), min_size=1, max_size=300),
    st.integers(1, 9),
)
def test_rank_property(spark, rows, parts):
    data = [(g, s, f"n{i:04d}") for i, (g, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "w1 string, score int, name string").repartition(parts)
    order = [F.desc("score"), F.col("name")]
    got = {r["name"]: r["rank"] for r in rank_within(df, ["w1"], order).collect()}
    want = {}
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (-d[1], d[2]))
        want.update({d[2]: i for i, d in enumerate(members, 1)})
    assert got == want


def test_only_last_groups_of_partitions_are_counted(spark, capsys):
    rank_within(_data(spark), ["w1", "w2"], [F.desc("score"), F.col("name")]).explain()
    plan = capsys.readouterr().out
    assert "windowspecdefinition(_pid" in plan and "windowspecdefinition(w1" not in plan


def test_sorted_stage_holds_no_whole_lines(spark, out_dir):
    scored = spark.createDataFrame([("b c d", 0.25), ("a b c", 0.25)], "ngram string, prob double")
    write_knowledge_base(scored, f"{out_dir}/text")
    assert "_line" not in spark.read.parquet(f"{out_dir}/text-sorted").columns
    assert [r.value for r in spark.read.text(f"{out_dir}/text").collect()] == [f"{g} \t0.25" + "0" * 18 for g in ("a b c", "b c d")]
