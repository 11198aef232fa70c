"""Mix sources to target weights by dependent rounding of copy counts.

A source that is to give 1.4 times its words takes every document once and some
of them twice. Which ones is decided by pivotal rounding: the fractions of two
documents are paired, and a random transfer between them, which keeps the words
they give together, makes one of the two whole. Rounding a group leaves one
fraction; those of many groups are rounded together in the next level of a
tree, until a source has one left. So a source misses its target by less than
one document, while every document keeps its expected number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.operators.ranking import rank_within
from ngramkb.session import stage
from ngramkb.sources.tables import documents

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# Documents, and then groups, whose fractions are rounded together.
FAN_IN = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh sources by their place in code point order, null last: 1, 2, 3, 1, ..."""
    ranked = rank_within(sources.withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc_nulls_last()], "_rank")
    choice = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") - 1) % len(weights) + 1)
    return ranked.withColumn("weight", choice.cast("double")).drop("_all", "_rank")


def targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words of ``sources`` (source_size, weight) by weight.

    A target stops at ``max_copies`` times its source's size, and what is over
    is shared among the others by weight. All targets so are the smaller of
    their limit and weight x level, with one level for all; each pass sums the
    sources that the last level fills, which raises it, until none is added.
    """
    limit = F.col("source_size") * max_copies
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weight or 1), -1.0
    while level > before:
        full = limit <= F.col("weight") * level
        taken, rest = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (taken or 0)) / rest if rest else level
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def pivot(parts: Iterable[float], sizes: Iterable[int], draws: Iterable[float], last: bool) -> list[float]:
    """Round fractions in order, keeping sum(part x size) but for one fraction left.

    With ``last``, that one is rounded too, up with its own probability, by one
    more draw at the end of ``draws``.
    """
    out: list[float] = []
    sizes, draws = list(sizes), list(draws)
    held = -1
    for i, p in enumerate(parts):
        out.append(p)
        if not 0 < p < 1:
            continue
        if held < 0:
            held = i
            continue
        q, a, b = out[held], sizes[held], sizes[i]
        up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        if draws[i] * (up + down) < down:
            out[held], out[i] = (1.0, p - up / b) if up == (1 - q) * a else (q + up / a, 0.0)
        else:
            out[held], out[i] = (0.0, p + down / b) if down == q * a else (q - down / a, 1.0)
        for k in (held, i):
            out[k] = 0.0 if out[k] < 1e-12 else 1.0 if out[k] > 1 - 1e-12 else out[k]
        held = next((k for k in (held, i) if 0 < out[k] < 1), -1)
    if last and held >= 0:
        out[held] = float(draws[len(out)] < out[held])
    return out


def _settler(last: bool, seed: int, level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rounds a group in the order of ``draw``. The transfers have draws of their own:
    were they tied to the order, long documents would miss their expected copies."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "doc_id"], ignore_index=True)
        source, bucket = group.loc[0, ["source", "bucket"]]
        random = np.random.default_rng([seed % 2**64, level, int(bucket), crc32(str(source).encode())])
        group["part"] = pivot(group["part"], group["size"], random.random(len(group) + 1), last)
        return group

    return settle


def round_copies(rows: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """Turn the expected ``copies`` (double) of rows into whole numbers.

    ``rows`` has doc_id, source, size, source_rows and copies; ``most`` is the
    largest source_rows. A row of size 0 and a whole count keep the whole part.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) * F.lit(2.0**-53)
    rows = rows.withColumns({"whole": F.floor("copies"), "part": F.col("copies") - F.floor("copies"), "draw": draw})
    loose = (F.col("part") > 0) & (F.col("part") < 1) & (F.col("size") > 0)
    settled = [rows.where(~loose).withColumn("part", F.lit(0.0))]
    open_rows = rows.where(loose).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + 1)), F.ceil(F.col("source_rows") / FAN_IN)))
    left, level = -(-most // FAN_IN), 0
    while True:
        last = left <= 1
        groups = open_rows.groupBy("source", "bucket")
        rounded = stage(groups.applyInPandas(_settler(last, seed, level), open_rows.schema), "rounded")
        settled.append(rounded.where("part in (0, 1)").drop("bucket"))
        if last:
            break
        open_rows = rounded.where("part > 0 and part < 1").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        left, level = -(-left // FAN_IN), level + 1
    done = reduce(DataFrame.unionByName, settled)
    return done.withColumn("copies", (F.col("whole") + F.col("part")).cast("long")).drop("whole", "part", "draw")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document of ``docs`` (doc_id, source, text) is taken.

    Returns doc_id, source, size, source_size, target, copies, one row for each
    input row. Null sources are one source; texts without words have size 0,
    and as they give no words they are taken as often as their source's target
    holds whole copies. Repeated rows are rounded one by one.
    """
    rows = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = targets(stage(cyclic_weights(sources), "sources"))
    most = sources.agg(F.max("source_rows")).first()[0] or 0
    sources = sources.withColumnRenamed("source", "_source")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return round_copies(rows.withColumn("copies", expected), most, seed).drop("source_rows")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix of all documents takes from each."""
    taken = mix(documents(spark, folder)).withColumn("taken", F.col("copies") * F.col("size"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
