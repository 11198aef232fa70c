"""From raw documents to shards of training data, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of the other tables, and returns documents. :func:`run` writes each stage's
result to the shared work folder and goes on from there, so a lost executor costs
at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramkb.llm.decontamination import contaminated
from ngramkb.llm.mixing import mix
from ngramkb.llm.near_duplicates import near_duplicates
from ngramkb.llm.quality import resample
from ngramkb.llm.sharding import SHARDS, number_slots, rendezvous_shard
from ngramkb.session import stage
from ngramkb.sources.tables import documents, read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike those labelled good; documents without words go too."""
    kept = resample(docs, read_table(spark, folder, "labels")).select(F.col("doc_id").alias("_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and
    one row of a document delivered twice. Documents without an id stay."""
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_id"))
    kept = docs.join(copies, F.col("doc_id") == F.col("_id"), "left_anti")
    same = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.xxhash64(*docs.columns)))
    return kept.withColumn("_same", same).where("_same = 1 or doc_id is null").drop("_same")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contaminated(docs, read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("_id"))
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def take_target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources give their target shares of
    words: a document that is taken twice stands there twice. Null sources are one
    source, null texts have no words, and an empty table stays empty."""
    copies = mix(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its place in the shard. Columns of the documents
    that have these names are kept as ``document_shard`` and ``document_slot``."""
    docs = docs.withColumnsRenamed({"shard": "document_shard", "slot": "document_slot"})
    return number_slots(docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1] * SHARDS)), "shard", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", take_target_shares),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
