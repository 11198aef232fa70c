"""Connected components of a distributed edge table, and splitting large groups
into bounded blocks for pairwise work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.session import stage


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (columns a, b) the smallest node it reaches.

    Alternates the large-star and small-star steps: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows, until each
    component is a star. A step is an aggregation and a join, so a node with
    very many edges is pre-aggregated and its join can be split. Each round is
    written to the shared work folder. Null ends and loops are ignored.

    Returns node, component; nodes without an edge don't appear.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage(edges.where("a <> b").distinct(), "edges")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.a", "e.b").where("a <> b").distinct()
        edges = stage(small, "edges")
        before, seen = seen, _fingerprint(edges)
        if seen == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def pair_blocks(members: DataFrame, group: str, node: str, rows: int = 1024, per_task: int = 4096) -> DataFrame:
    """Deal each group's members out so that every pair of them meets in one
    block, and no block holds an unbounded group.

    A group of n members is cut into m = ceil(n / rows) parts by the hash of
    ``node``; a member of part i is sent to the m blocks (i, j). Adds ``left``
    and ``right`` (the parts that meet in the block), ``part`` (the row's own)
    and ``task``, which gathers many small blocks for one call. Groups of one
    member are left out, as they hold no pair.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    total = sizes.agg(F.sum(F.col("_n") * F.ceil(F.col("_n") / rows))).first()[0] or 0
    tasks = max(1, -(-total // per_task))
    part = F.pmod(F.xxhash64(node, F.lit(1)), F.col("_m")).cast("int")
    dealt = members.join(sizes.withColumn("_m", F.ceil(F.col("_n") / rows)), group).withColumn("part", part)
    dealt = dealt.withColumn("_o", F.explode(F.sequence(F.lit(0), (F.col("_m") - 1).cast("int"))))
    dealt = dealt.withColumns({"left": F.least("part", "_o"), "right": F.greatest("part", "_o")})
    return dealt.withColumn("task", F.pmod(F.xxhash64(group, "left", "right"), F.lit(tasks))).drop("_n", "_m", "_o")


def compare_members(
    members: DataFrame, group: str, payload: str, similar: Callable[[list, list], np.ndarray], rows: int = 1024
) -> DataFrame:
    """Compare all pairs of members within each group, block by block.

    ``members`` has ``group``, node (long), weight (how many rows the node stands
    for) and ``payload``. ``similar`` takes two lists of payloads and returns the
    matrix of those that are linked (the same list twice within a part). No pair becomes a row: each block returns for
    each of its nodes the weight of the nodes linked with it, and the smallest node
    it reaches within the block.

    Returns node, links and root; a node has a row for each block it was in.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, left, right), own in block.groupby([group, "left", "right"], sort=False):
            own = own.drop_duplicates("node").sort_values("node")
            node, weight = own["node"].to_numpy(), own["weight"].to_numpy()
            first = own["part"].to_numpy() == left
            linked = np.zeros((len(own), len(own)), bool)
            these = list(own[payload][first])
            found = similar(these, these if left == right else list(own[payload][~first]))
            if left == right:
                linked[:] = found
                np.fill_diagonal(linked, False)
            else:
                linked[np.ix_(first, ~first)] = found
                linked |= linked.T
            root, before = np.arange(len(own)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root, len(own)).min(1))
                root = root[root]
            out.append(pd.DataFrame({"node": node, "links": linked @ weight, "root": node[root]}))
        return pd.concat(out)

    dealt = pair_blocks(members, group, "node", rows)
    return dealt.groupBy("task").applyInPandas(compare, "node long, links long, root long")


def same_key_edges(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``keys`` (node, key) whose key several nodes share, and edges from
    each such node to the smallest of them."""
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("_most")).where("b < _most")
    rows = keys.join(shared.select("key", "b"), "key")
    return rows.select("node", "key"), rows.select(F.col("node").alias("a"), "b")
