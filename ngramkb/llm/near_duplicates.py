"""Join documents whose sets of word n-grams are alike, by MinHash banding.

A document's signature holds, for each of many hash functions, the smallest hash
of its n-grams. Two signatures agree in a place with the Jaccard similarity as
probability. Signatures are cut into bands, and documents that share a whole band
are candidates. Candidates that reach each other form groups, which are compared
in bounded blocks on their full n-gram sets.

Documents with equal words are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm.components import compare_members, connected_components, same_key_edges
from ngramkb.llm.hashing import hash_windows, hash_words, mix, sequence_hashes, slices
from ngramkb.session import stage
from ngramkb.sources.tables import documents

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
# Bound on the hash functions of a signature.
MAX_HASHES = 160


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the most selective bands with which a pair of just
    ``similarity`` shares one with probability ``recall``."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def _sketcher(bands: int, rows: int, ngram: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = np.random.default_rng(3).integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = hash_words(piece["text"])
            grams = hash_windows(words, ngram)
            some = np.diff(grams.first) > 0
            keys = np.zeros((some.sum(), bands), np.uint64)
            if some.any():
                begin = grams.first[:-1][some]
                for i, factor in enumerate(factors):
                    keys[:, i // rows] = mix(keys[:, i // rows] + np.minimum.reduceat(grams.hashes * factor, begin))
                keys += np.arange(bands, dtype=np.uint64)
            ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece["doc_id"],
                    pa.array(sequence_hashes(words).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["doc_id", "node", "keys"],
            )

    return sketch


def _gram_sets(ngram: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gram_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = hash_words(piece["text"])
            grams = hash_windows(words, ngram)
            same = sequence_hashes(words).view(np.int64) == piece["node"].to_numpy()
            sets = [np.unique(grams.hashes[a:b]).tobytes() for a, b in zip(grams.first, grams.first[1:])]
            out = pa.RecordBatch.from_arrays(
                [piece["node"], piece["group"], piece["weight"], pa.array(sets, pa.binary())],
                names=["node", "group", "weight", "grams"],
            )
            yield out.filter(pa.array(same))

    return gram_sets


def jaccard_at_least(threshold: float) -> Callable[[list[bytes], list[bytes]], np.ndarray]:
    """Compares lists of n-gram sets, each the bytes of sorted 64-bit hashes."""

    def similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
        alone = left is right
        sets = [np.frombuffer(x, np.uint64) for x in (left if alone else [*left, *right])]
        sizes = np.array([len(x) for x in sets])
        gram, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = times > 1
        place = np.cumsum(shared) - 1
        keep = shared[column]
        row, column = row[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        others = slice(0 if alone else len(left), None)
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part[: len(left)] @ part[others].T
        union = sizes[: len(left), None] + sizes[None, others] - common
        return common >= threshold * union - 1e-6

    return similar


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM, recall: float = RECALL) -> DataFrame:
    """Link documents (doc_id, text) with a Jaccard similarity of at least ``similarity``.

    Returns for each row doc_id, class_id (the smallest id that links reach),
    n_links (documents linked with it directly, copies included) and kept
    (whether the row stands for its class).

    Words are runs of anything but ASCII white space. Texts with the same words
    are linked; so one shorter than ``ngram`` words only links with its copies.
    Null texts and texts without words link with nothing, nor do rows without an
    id, whose class is null. Rows that repeat an id and text count as copies and
    get the same answer.
    """
    bands, rows = choose_bands(similarity, recall)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = stage(
        docs.select("doc_id", "text").mapInArrow(_sketcher(bands, rows, ngram), f"doc_id {kind}, node long, keys array<long>"),
        "sketches",
    )
    known = sketches.where("doc_id is not null and node <> 0")
    nodes = stage(known.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("weight")), "nodes")

    keys = known.join(nodes.select("node", F.col("first_id").alias("doc_id")), ["node", "doc_id"])
    _, edges = same_key_edges(keys.select("node", F.explode("keys").alias("key")))
    groups = connected_components(edges).withColumnRenamed("component", "group")

    members = groups.join(nodes, "node").withColumnRenamed("first_id", "doc_id")
    sets = docs.select("doc_id", "text").join(members, "doc_id").select("node", "group", "weight", "text")
    sets = sets.mapInArrow(_gram_sets(ngram), "node long, group long, weight long, grams binary")
    compared = stage(compare_members(stage(sets, "sets"), "group", "grams", jaccard_at_least(similarity)), "links")

    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(classes, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    answers = nodes.join(least, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    linked = F.col("doc_id").isNotNull() & (F.col("node") != 0)
    joined = sketches.select("doc_id", F.when(linked, F.col("node")).alias("node")).join(answers, "node", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return joined.select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(class_id == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(documents(spark, folder))
