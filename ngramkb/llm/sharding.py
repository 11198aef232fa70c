"""Deal records into weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score from the record's key, and the best
score wins. A record's shard so depends on nothing but its key and the shards'
weights, and a further shard takes records only into itself: all others stay.
Scores are column expressions; nothing is shuffled to place a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramkb.sources.tables import documents

SHARDS = 8
# Slots are numbered in this many parts of each shard at once.
SLOT_PARTS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of ``key``; shard i gets weights[i] / sum(weights) of the keys.

    -ln(u) / weight is exponentially distributed with the weight as its rate, so
    the smallest is shard i's with that probability. Null is a key like others.
    """
    def score(i: int, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(u) / F.lit(float(weight))).alias("score"), F.lit(i).alias("shard"))

    return F.array_min(F.array(*(score(i, w) for i, w in enumerate(weights) if w > 0)))["shard"]


def number_slots(df: DataFrame, shard: str, key: str, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``slot``: positions without gaps, from 0, of the rows of each shard.

    Rows of a shard are ranked in SLOT_PARTS parts by the key's hash, and each
    part begins where those before it end, so no task holds a whole shard. The
    table of offsets has at most SLOT_PARTS rows a shard and is broadcast.
    ``ties`` order rows with equal keys; rows equal in them too are alike.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_PARTS)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    offsets = offsets.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key, *ties))
    numbered = df.withColumn("slot", place - 1).join(F.broadcast(offsets), [shard, "_part"])
    return numbered.withColumn("slot", F.col("slot") + F.col("_offset")).drop("_part", "_offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more.

    size is the text's UTF-8 bytes and 1; a null text counts as empty. An empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = number_slots(rows, "shard", "doc_id", ["text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
