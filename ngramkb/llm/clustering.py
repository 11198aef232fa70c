"""Group vectors around centroids, comparing each block of vectors with few of them.

Vectors are sorted along a Hilbert curve, which keeps neighbours together, and cut
into blocks with the least and greatest value of each component. From such a box
follow the least and greatest distance that any of its vectors can have to a
centroid. Centroids that are farther from the whole box than another one is from its
farthest corner are ruled out; the rest are compared exactly.

Everything is computed in whole numbers, so results don't depend on how the rows
are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.session import stage
from ngramkb.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
# Scaled components are held within this, so that 64 squared differences fit in 64 bits.
LIMIT = 2**27
BLOCK = 256
CURVE_BITS = 2


def scaled_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and ``whole``, each component times ``scale`` rounded down, of the
    ``vectors`` (vec_id, embedding) that have that many finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return vectors.where((F.size("embedding") == components) & finite).select("vec_id", whole.alias("whole"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of cells along a Hilbert curve, as rows of bytes that sort like them.

    ``cells`` (vectors, components) holds whole numbers under 2**bits. The axes are
    turned and flipped from the coarsest bit on, as Skilling (2004) describes, for
    all vectors at once.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = [(x >> bit & 1).T for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.hstack(planes).astype(np.uint8), axis=1)


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)


def _keyed(components: int, reach: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["whole"], components).astype(np.int64)
            keys = hilbert_keys(((whole + reach) << CURVE_BITS) // (2 * reach + 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["whole"], pa.array([k.tobytes() for k in keys], pa.binary())], ["vec_id", "whole", "place"])

    return add_keys


def _blocks(components: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            ids, whole = rows["vec_id"].chunk(0), rows["whole"].chunk(0).flatten()
            matrix = whole.to_numpy(zero_copy_only=False).reshape(-1, components)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, whole, pa.array(matrix.min(0)), pa.array(matrix.max(0)))]
            return pa.RecordBatch.from_arrays(lists, ["vec_ids", "whole", "least", "greatest"])

        rest = None
        for batch in batches:
            own = pa.Table.from_batches([batch.select(["vec_id", "whole"])])
            rest = own if rest is None else pa.concat_tables([rest, own])
            while rest.num_rows >= BLOCK:
                yield block(rest.slice(0, BLOCK))
                rest = rest.slice(BLOCK)
        if rest is not None and rest.num_rows:
            yield block(rest)

    return cut


def zone_map(scaled: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Blocks of neighbouring vectors: vec_ids, whole (their components one after the
    other), and each component's least and greatest value. Repeated vectors are
    dealt to many tasks, as their ids take part in the order."""
    scaled = stage(scaled, "vectors")
    reach = scaled.agg(F.max(F.greatest(F.abs(F.array_max("whole")), F.abs(F.array_min("whole"))))).first()[0] or 1
    kind = scaled.schema["vec_id"].dataType.simpleString()
    keyed = scaled.mapInArrow(_keyed(components, reach), f"vec_id {kind}, whole array<int>, place binary")
    keyed = stage(keyed, "curve").repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return stage(keyed.mapInArrow(_blocks(components), f"vec_ids array<{kind}>, whole array<int>, least array<int>, greatest array<int>"), "blocks")


def candidates(least: np.ndarray, greatest: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids, in order, that may be nearest to a vector within the box."""
    low, high = least - centroids, centroids - greatest
    nearest = (np.maximum(np.maximum(low, high), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Each block's ids, vectors, clusters and squared distances."""
    for batch in batches:
        for i in range(batch.num_rows):
            least, greatest, whole = (batch[c][i].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in ("least", "greatest", "whole"))
            whole = whole.reshape(-1, centroids.shape[1])
            near = candidates(least, greatest, centroids)
            distances = np.stack([((whole - c) ** 2).sum(1) for c in centroids[near]], 1)
            best = distances.argmin(1)
            yield batch["vec_ids"][i].values, whole, near[best], distances[np.arange(len(best)), best]


def _summed(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, whole, clusters, _ in _assigned(batches, centroids):
            counts += np.bincount(clusters, minlength=len(centroids))
            np.add.at(sums, clusters, whole)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return add_up


def _listed(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, clusters, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(clusters, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"])

    return assign


def first_centroids(scaled: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = scaled.orderBy(order, "whole").limit(clusters).select("whole").collect()
    return np.array([r.whole for r in rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the ``vectors`` (vec_id, embedding) by Lloyd's rounds.

    Returns vec_id, cluster and distance (squared) of each vector, and the centroids.
    Vectors that are null, have another number of components, or hold a null or
    non-finite one are left out. Of equally near centroids the first is taken; one
    that loses all its vectors stays where it is. Components are whole numbers:
    ``scale`` times the given ones, rounded down and held within LIMIT. With fewer
    vectors than ``clusters`` each is a centroid; an empty table has none. Other
    columns are ignored, and repeated rows count as often as they stand there.
    """
    scaled = scaled_vectors(vectors, components, scale)
    centroids = first_centroids(scaled, clusters)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        none = vectors.where("false").select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none, centroids
    blocks = zone_map(scaled, components)
    for _ in range(rounds):
        parts = blocks.mapInArrow(_summed(centroids), "cluster long, n long, sums array<long>")
        sums = (F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(components))
        moved = centroids.copy()
        for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():
            moved[cluster] = [x // n for x in total]
        centroids = moved
    assigned = blocks.mapInArrow(_listed(centroids), f"vec_id {kind}, cluster int, distance long")
    return stage(assigned, "clusters"), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with how tight the cluster and all of them are."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = [(c, own, sum(inertia.values()), digest(centroids[c])) for c, own in inertia.items()]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
