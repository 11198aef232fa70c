"""Keep the documents that resemble a target set, by importance resampling.

Two generative models over hashed words and word pairs are estimated: one from
documents labelled good and not toxic, one from all documents. An n-gram weighs the log of
the ratio of its rates in the two, and a document the sum over its n-grams: the
log of how much likelier the target is to bring it forth than the raw text. The
documents are then sampled without replacement, with chances by weight, by
adding Gumbel noise to each weight and keeping the k highest sums.

An n-gram counts once for each document that holds it, so no long or repetitive
document sets a rate alone. Ratios that could be chance, or are under e**2, count
as 1; otherwise thousands of common words would drown the few that matter. Beside
the words of a text, two n-grams stand for its make-up: the shares of
repeated words and of symbols among its characters, each in eleven steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm.hashing import hash_windows, hash_words, slices, text_bytes
from ngramkb.session import stage
from ngramkb.sources.tables import documents, read_table

BUCKET_BITS = 22
# Labelled rows used to fit the model, taken by the hash of their id.
LABELLED_ROWS = 100_000
# Chances go by weight ** SHARPNESS; higher keeps more strictly to the order.
SHARPNESS = 4.0
MIN_LOG_RATIO = 2.0
MIN_DEVIATIONS = 4.0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
# Buckets of the make-up steps; words are kept out of the first 32. Pairs have the
# upper half of all buckets, so that their large number can't blur the words.
_REPEATS, _SYMBOLS = 0, 16
_PAIRS = 1 << (BUCKET_BITS - 1)


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, bucket) of the texts' n-grams, each pair once; no words, no pair."""
    words, (data, at) = hash_words(texts), text_bytes(texts)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    bucket = np.maximum((words.hashes >> np.uint64(65 - BUCKET_BITS)).astype(np.int64), 32)
    pairs = hash_windows(words, 2)
    pair_row = np.repeat(np.arange(len(counts)), np.diff(pairs.first))
    pair_bucket = (pairs.hashes >> np.uint64(65 - BUCKET_BITS)).astype(np.int64) + _PAIRS
    repeated = np.zeros(len(row), bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])[at]
    some = np.flatnonzero(counts)
    steps = [
        _REPEATS + np.bincount(row[repeated], minlength=len(counts))[some] * 10 // counts[some],
        _SYMBOLS + np.minimum(np.diff(symbols)[some] * 20 // np.diff(at)[some], 10),
    ]
    held = np.concatenate([row, pair_row, some, some]) << BUCKET_BITS | np.concatenate([bucket, pair_bucket, *steps])
    held = np.unique(held)
    return held >> BUCKET_BITS, held & ((1 << BUCKET_BITS) - 1)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for piece in slices(batches):
        row, bucket = document_features(piece["text"])
        good = piece["target"].to_numpy(zero_copy_only=False).astype(bool)
        raw += np.bincount(bucket, minlength=len(raw))
        target += np.bincount(bucket[good[row]], minlength=len(raw))
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> dict[int, float]:
    """The n-grams whose rates differ between target and all documents.

    Counts cover all ``docs``. At most 2**BUCKET_BITS entries reach the driver.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target_ids.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left"
    ).select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = stage(
        marked.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")),
        "rates",
    )
    # Every document has one step of repeated words, so these steps count documents.
    total, good = counts.where(F.col("bucket") < _SYMBOLS).agg(F.sum("raw"), F.sum("target")).first()
    if not good:
        return {}
    expected, others = F.col("raw") * F.lit(good / total), F.col("raw") - F.col("target")
    ratio = F.log((F.col("target") + 0.5) / (expected + 0.5))
    # Twice the log of how much likelier the counts are with a rate of their own; unlike
    # a variance it also holds for an n-gram in a few dozen documents.
    excess = lambda seen, usual: F.when(seen > 0, seen * F.log(seen / usual)).otherwise(0.0)
    surprise = 2 * (excess(F.col("target"), expected) + excess(others, F.col("raw") - expected))
    telling = counts.where((surprise >= MIN_DEVIATIONS**2) & (F.abs(ratio) >= MIN_LOG_RATIO)).select("bucket", ratio.alias("ratio"))
    return {int(bucket): float(value) for bucket, value in telling.collect()}


def _scorer(ratios: dict[int, float]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    buckets, values = np.array(list(ratios), np.int64), np.array(list(ratios.values()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS)
        table[buckets] = values
        for piece in slices(batches):
            row, bucket = document_features(piece["text"])
            has_words = np.bincount(row, minlength=piece.num_rows) > 0
            weight = np.bincount(row, table[bucket], minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(weight, mask=~has_words)], names=["doc_id", "log_weight"]
            )

    return score


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a finite double column, found by counting in
    ever narrower ranges; only the counts reach the driver."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = df.where(F.col(column).between(low, high)).groupBy(at.alias("at")).agg(
            F.count("*"), F.min(column), F.max(column)
        )
        for _, n, least, most in sorted(counts.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        if (least, most) == (low, high):
            break
        low, high = least, most
    return low


def _cut(scored: DataFrame, labelled: DataFrame) -> float:
    """The log weight that best parts labelled good documents from the others."""
    known = scored.where("log_weight is not null").join(F.broadcast(labelled), "doc_id")
    steps = known.groupBy(F.floor("log_weight").alias("step")).agg(
        F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("n")
    ).where("step >= -50").orderBy("step").collect()
    good, bad = sum(s.good for s in steps) or 1, sum(s.n - s.good for s in steps) or 1
    best, cut, lost, caught = 0.0, float("-inf"), 0, 0
    for s in steps:
        lost, caught = lost + s.good, caught + s.n - s.good
        if caught / bad - 3 * lost / good > best:
            best, cut = caught / bad - 3 * lost / good, s.step + 1.0
    return cut


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Sample the documents that resemble those labelled good.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic (0 or 1).
    As many documents are kept as weigh more than the cut that best parts good
    labelled documents from the others, a good one lost counting three times.

    Returns doc_id, log_weight and sample_key of the kept documents. Texts that
    are null or without words are never kept. Without a good label all weights
    are 0 and all other documents are kept. Repeated rows are sampled one by
    one but share their fate, as the noise comes from the id.
    """
    labelled = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")
    ).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)
    labelled = stage(labelled, "labelled")
    ratios = log_ratios(docs, labelled.where("good"))
    scored = docs.select("doc_id", "text").mapInArrow(_scorer(ratios), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double")
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    scored = stage(scored.where("log_weight is not null").withColumn("sample_key", F.col("log_weight") * SHARPNESS - F.log(-F.log(u))), "weights")
    k = scored.where(F.col("log_weight") >= _cut(scored, labelled)).count()
    return scored.where(F.col("sample_key") >= (kth_largest(scored, "sample_key", k) if k else float("inf")))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents kept by :func:`resample`, with their weights."""
    return resample(documents(spark, folder), read_table(spark, folder, "labels"))
