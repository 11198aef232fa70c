from __future__ import annotations

import hashlib
import math
import os

import numpy as np

from ngramkb.llm import clustering


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for components, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.indices((1 << bits,) * components).reshape(components, -1).T
        keys = [k.tobytes() for k in clustering.hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[np.argsort(np.array(keys, object))]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_no_nearest_centroid_is_ruled_out():
    rng = np.random.default_rng(3)
    kept = 0
    for _ in range(200):
        points = rng.integers(-9, 9, (20, 4)) + rng.integers(-40, 40, 4)
        centroids = rng.integers(-50, 50, (16, 4))
        near = set(clustering.candidates(points.min(0), points.max(0), centroids))
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert set(np.argwhere(distances == distances.min(1, keepdims=True))[:, 1]) <= near
        kept += len(near)
    assert kept < 200 * 8


def brute_force(rows: list[tuple]) -> dict[int, tuple]:
    """The query's columns by comparing every vector with every centroid."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        own = [[] for _ in centroids]
        for _, v in whole:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    found = {i: nearest(v) for i, v in whole}
    inertia = [sum(d for d, k in found.values() if k == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, d, inertia[k], sum(inertia), digest[k]) for i, (d, k) in found.items()}


def test_clusters_equal_brute_force(spark, data_dir, tmp_path):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "embeddings.parquet"))
    given = [(r.vec_id, r.embedding) for r in table.collect()]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 63), (9004, [0.1] * 63 + [None]), (9005, [float("nan")] * 64), (9006, [float("-inf")] * 64),
           (9007, [0.0] * 64), *((9100 + i, given[0][1]) for i in range(400))]
    rows = given + odd
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r[0]: tuple(r[1:]) for r in clustering.clustered_embeddings(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows)


def test_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema))[0].count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [-1e300] * 64)], schema)
    assigned, centroids = clustering.cluster_vectors(few)
    assert {r.vec_id: r.distance for r in assigned.collect()} == {1: 0, 2: 0}
    assert len(centroids) == 2 and centroids.min() == -clustering.LIMIT
