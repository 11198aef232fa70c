"""Find near-duplicate embeddings with Euclidean p-stable hashing.

Vectors are normalised, so a cosine bounds their Euclidean distance. A hash
function projects a vector on a random Gaussian direction, shifts it and cuts the
line into steps of a fixed width; near vectors mostly fall into the same step. A
table's bucket is the tuple of several such steps, and several tables make up for
pairs that one of them parts. Vectors of a bucket are compared exactly, which
gives the links that hold components together; then all vectors of a component
are compared exactly, which counts each vector's links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm.components import compare_members, connected_components, same_key_edges
from ngramkb.llm.hashing import mix
from ngramkb.session import stage
from ngramkb.sources.tables import read_table

MIN_COSINE = 0.95
RECALL = 0.99
# Width of a step, in units of the distance between unit vectors.
WIDTH = 2.0
# Distance at which unrelated unit vectors lie apart, at least mostly.
FAR = 1.2


def same_step(distance: float, width: float = WIDTH) -> float:
    """The probability that two points so far apart fall into the same step."""
    x = width / distance
    tail = math.erfc(x / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def choose_tables(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Tables, and steps a table: so many steps that a vector meets about one
    unrelated vector in ten tables, and tables for ``recall`` of the pairs that
    just reach ``min_cosine``."""
    near = same_step(max(1e-3, math.sqrt(2 - 2 * min_cosine)))
    steps = max(1, math.ceil(math.log(max(2, rows) * 10) / -math.log(same_step(FAR))))
    return math.ceil(math.log(1 - recall) / math.log(1 - near**steps)), steps


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hasher(tables: int, steps: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for size, own in frame.groupby(frame["embedding"].map(len)):
                rng = np.random.default_rng([11, size])
                at = np.floor((_unit(list(own["embedding"])) @ rng.standard_normal((size, tables * steps)) + rng.random(tables * steps) * WIDTH) / WIDTH)
                at = at.astype(np.int64).view(np.uint64).reshape(len(own), tables, steps)
                keys = np.zeros((len(own), tables), np.uint64) + np.arange(tables, dtype=np.uint64) + np.uint64(size << 32)
                for i in range(steps):
                    keys = mix(keys * np.uint64(31) + at[:, :, i])
                yield pa.RecordBatch.from_pydict({"node": own["node"].to_numpy(), "keys": list(keys.view(np.int64))})

    return hashes


def cosine_at_least(least: float) -> Callable[[list, list], np.ndarray]:
    """Compares lists of vectors in double precision; other lengths aren't alike."""

    def similar(left: list, right: list) -> np.ndarray:
        found = np.zeros((len(left), len(right)), bool)
        of = [np.array([len(x) for x in side]) for side in (left, right)]
        for size in set(of[0]) & set(of[1]):
            a, b = (np.flatnonzero(x == size) for x in of)
            found[np.ix_(a, b)] = _unit([left[i] for i in a]) @ _unit([right[i] for i in b]).T >= least
        return found

    return similar


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``min_cosine``.

    Returns for each row vec_id, n_links (other vectors linked with it), component_id
    (the smallest id that links reach) and kept (whether that is its own).

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, nor do rows without an id. Equal vectors are compared once
    and linked; rows that repeat an id count as further vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    sound = F.coalesce(F.col("vec_id").isNotNull() & finite & some, F.lit(False))
    rows = stage(vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("node")), "vectors")
    known = rows.where("node is not null")
    nodes = stage(
        known.groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.any_value("embedding").alias("embedding")),
        "nodes",
    )
    tables, steps = choose_tables(nodes.count(), min_cosine, recall)
    keys = nodes.select("node", "embedding").mapInArrow(_hasher(tables, steps), "node long, keys array<long>")
    shared, _ = same_key_edges(stage(keys.select("node", F.explode("keys").alias("key")), "keys"))
    similar = cosine_at_least(min_cosine)
    found = compare_members(shared.join(nodes, "node"), "key", "embedding", similar)
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    reached = stage(reached, "reached")
    compared = compare_members(reached.join(nodes, "node"), "component", "embedding", similar)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    nodes = nodes.drop("embedding").join(reached, "node", "left").join(links, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = nodes.join(least, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    joined = rows.select("vec_id", "node").join(answers, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector, whatever its label."""
    return near_vectors(read_table(spark, folder, "embeddings"))
