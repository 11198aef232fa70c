"""Ranking rows within groups without holding a whole group in one task.

A window ``row_number() OVER (PARTITION BY w1, w2 ...)`` sends every row of a
word pair to one task; one hot pair can hold a large share of the corpus.
Instead the rows are sorted globally with range partitioning, which splits a
hot group across many partitions, and ranks are derived from positions:

* ``_pos = monotonically_increasing_id()`` right after the sort encodes the
  partition id (high bits) and the row's index inside that partition; the
  sorted rows are written as a Parquet stage, so positions are data and stay
  fixed if a task is re-run after an executor loss;
* inside a partition a group is one contiguous run: a window partitioned by
  the partition id (balanced, as range partitions are) finds where each run
  starts;
* only the first run of a partition can continue a group from earlier
  partitions, where that group comes last; the sizes of their last runs give
  the offset, carried by a table of one row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramkb.session import work_path
from ngramkb.sources import fs

POSITION = "_pos"
_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _pid() -> Column:
    return F.shiftright(F.col(POSITION), _INDEX_BITS)


def _idx() -> Column:
    return F.col(POSITION).bitwiseAND(F.lit(_INDEX_MASK))


def sort_and_position(df: DataFrame, order: list[Column], path: str | None = None) -> DataFrame:
    """Globally sort by ``order``, add ``_pos`` and write the rows as Parquet
    at ``path`` (a fresh work folder by default); returns them read back."""
    return write_positioned(df.orderBy(*order), path or work_path(df.sparkSession, "positioned"))


def write_positioned(ordered: DataFrame, path: str) -> DataFrame:
    """Add ``_pos`` to rows that are in order within and across their partitions, and
    write them as Parquet at ``path``; returns them read back.

    Each range partition becomes one part file, named in partition order, so
    :func:`read_in_order` can stream the rows back in the global order.
    """
    ordered.withColumn(POSITION, F.monotonically_increasing_id()).write.parquet(path)
    return ordered.sparkSession.read.parquet(path)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a :func:`sort_and_position` folder as partitions in file order."""
    files = sorted(f for f in fs.data_files(spark, path) if f.endswith(".parquet"))
    frames = [spark.read.parquet(f) for f in files]
    # Pairwise unions keep the plan about log2(files) deep however many range
    # partitions there are; a union lists its children's partitions in order.
    while len(frames) > 1:
        frames = [frames[i].union(frames[i + 1]) if i + 1 < len(frames) else frames[i] for i in range(0, len(frames), 2)]
    return frames[0]


def rank_positioned(positioned: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """Rank rows of a frame from :func:`sort_and_position` within equal ``keys``.

    ``keys`` must be the leading columns of the sort order and never null.
    """
    rows = positioned.withColumn("_pid", _pid()).withColumn("_idx", _idx())
    in_part = Window.partitionBy("_pid").orderBy("_idx")
    same = reduce(lambda a, b: a & b, [F.lag(k).over(in_part) == F.col(k) for k in keys])
    rows = rows.withColumn("_start", ~F.coalesce(same, F.lit(False)))
    upto = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_run", F.max(F.when(F.col("_start"), F.col("_idx"))).over(upto))

    # A group that goes on in a partition is the last one of each partition before it that
    # holds it. So only each partition's last group is counted: one row per partition.
    last = positioned.groupBy(_pid().alias("_pid")).agg(F.max(POSITION).alias(POSITION))
    last = positioned.join(F.broadcast(last), POSITION).select("_pid", *keys)
    tails = positioned.select(_pid().alias("_pid"), *keys).join(F.broadcast(last), ["_pid", *keys])
    tails = tails.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed("_pid", "_earlier")
    firsts = positioned.where(_idx() == 0).select(_pid().alias("_pid"), *keys)
    carried = firsts.join(F.broadcast(tails), keys).where("_earlier < _pid").groupBy("_pid").agg(F.sum("_n").alias("_before"))

    ranked = rows.join(F.broadcast(carried), "_pid", "left").withColumn(
        name,
        (
            F.col("_idx")
            - F.col("_run")
            + 1
            + F.when(F.col("_run") == 0, F.coalesce(F.col("_before"), F.lit(0))).otherwise(F.lit(0))
        ).cast("int"),
    )
    return ranked.drop("_pid", "_idx", "_start", "_run", "_before", POSITION)


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Row number, from 1, of each row within equal ``keys`` in ``order``.

    ``order`` must make the order total (end with a unique column), so ranks
    are deterministic.
    """
    positioned = sort_and_position(df, [F.col(k) for k in keys] + order)
    return rank_positioned(positioned, keys, name)


def top_k_within(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank.

    ``row_number() <= k`` is planned as a partial WindowGroupLimit before the
    shuffle, so each task forwards at most k rows per group; hot groups shrink
    before they are moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def number_rows(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Number rows from 1 in partition order, as a file is read.

    Each row gets its partition's offset (the row counts of all earlier
    partitions, a table with one row per partition, broadcast) plus its index
    inside the partition. The input must be deterministic, such as a file scan.
    """
    pid = F.shiftright(F.col(POSITION), _INDEX_BITS)
    idx = F.col(POSITION).bitwiseAND(F.lit(_INDEX_MASK))
    rows = df.withColumn(POSITION, F.monotonically_increasing_id()).withColumn("_pid", pid).withColumn("_idx", idx)
    counts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = rows.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_idx", "_offset", POSITION)
