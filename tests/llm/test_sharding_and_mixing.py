from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ngramkb.llm import mixing, sharding

DOCS = "doc_id long, source string, text string"


def test_shards_are_weighted_and_move_only_into_a_new_one(spark):
    shard = lambda weights: sharding.rendezvous_shard(F.col("id"), weights)
    rows = spark.range(20000).select(shard([1, 1, 2]).alias("old"), shard([1, 1, 2, 1]).alias("new")).collect()
    sizes = Counter(r.old for r in rows)
    assert abs(sizes[2] / 20000 - 0.5) < 0.02
    assert all(r.new in (r.old, 3) for r in rows)
    assert abs(sum(r.new == 3 for r in rows) / 20000 - 0.2) < 0.02


def test_slots_have_no_gaps_with_nulls_and_repeats(spark):
    rows = [(i % 40 if i % 7 else None, i % 3) for i in range(300)]
    got = sharding.number_slots(spark.createDataFrame(rows, "id long, shard int"), "shard", "id").collect()
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    empty = sharding.number_slots(spark.createDataFrame([], "id long, shard int"), "shard", "id")
    assert empty.count() == 0


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 900, 1.0), ("b", 10, 2.0), ("c", 90, 3.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert got == {"b": 30.0, "c": 270.0, "a": 700.0}


def test_pivot_keeps_the_weighted_sum_but_for_one(spark):
    sizes, parts = [3, 10, 1, 7, 5] * 20, [0.3] * 100
    draws = [(i * 37 % 101) / 101 for i in range(100)]
    out = mixing.pivot(parts, sizes, draws, last=False)
    assert sum(0 < p < 1 for p in out) <= 1
    assert abs(sum(p * s for p, s in zip(out, sizes)) - 0.3 * sum(sizes)) < 1e-6


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rows = [(i, "ab"[i % 9 == 0] if i % 50 else None, "w " * (i % 13)) for i in range(3000)] + [(None, "a", None), (5, "a", "x y")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs)
    rows = sorted(map(str, got.collect()))
    assert len(rows) == 3002 and rows == sorted(map(str, mixing.mix(docs).collect()))
    for r in got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 13 and r.most <= mixing.MAX_COPIES
    assert mixing.mix(docs.limit(0)).count() == 0


def test_long_documents_keep_their_expected_copies(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)  # 21 documents are rounded in two levels
    row = "id as doc_id", "cast(id div 21 as string) as source", "if(id % 21 = 0, 1000L, 1L) as size", "21L as source_rows"
    for seed, copies in enumerate((0.9, 1.3)):
        rows = spark.range(21 * 1000).selectExpr(*row, f"{copies}D as copies")
        got = mixing.round_copies(rows, 21, seed).groupBy("size").agg(F.avg("copies").alias("copies")).collect()
        assert all(abs(r.copies - copies) < 0.05 for r in got)
