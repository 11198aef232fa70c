"""Readers for the corpus tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers select
only the columns a job needs, so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NGRAM_LINES = "ngram_lines"
HELDOUT_LINES = "heldout_lines"
CONTEXT_REQUESTS = "context_requests"
DOCUMENTS = "documents"

NGRAM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

HELDOUT_LINES_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("line", T.StringType())]
)

CONTEXT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("next_word", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan over all cores when it has fewer splits than cores.

    Large inputs arrive in many splits and are left alone; a small table held
    in one or two row groups would otherwise be parsed by one or two tasks.
    Hash partitioning on the key is deterministic, so a retried task sees the
    same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def ngram_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw 3-gram corpus: key, line, shard, loaded_at."""
    return spread(read_table(spark, folder, NGRAM_LINES), "key")


def heldout_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out corpus lines in the same format: key, line."""
    return spread(read_table(spark, folder, HELDOUT_LINES).select("key", "line"), "key")


def context_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction request log."""
    return spread(read_table(spark, folder, CONTEXT_REQUESTS), "request_id")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prose documents: doc_id, text, ..."""
    return read_table(spark, folder, DOCUMENTS)
