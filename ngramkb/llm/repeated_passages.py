"""Remove passages of words that stand more than once in a corpus.

A window of words is repeated if its word sequence starts anywhere else. To look
for it in one place, the corpus is dealt by content: each window belongs to its
smallest hashed n-gram, and neighbouring windows with the same one form a segment.
Equal windows have equal keys. So a key with one segment has no repeat, and
segments that occur twice as a whole are repeated throughout. What is left, the
different segments of one key, is put into compressed full-text indexes, one per
shard of keys, in which a backward search for each window tells whether it
occurs again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm.fm_index import FMIndex
from ngramkb.llm.hashing import Words, hash_spans, hash_windows, hash_words, slices
from ngramkb.session import stage
from ngramkb.sources.tables import documents

WINDOW = 35
NGRAM = 8
# Words of an index, about.
SHARD_WORDS = 1_000_000
# Segments of one key above which its windows are counted by their hashes instead,
# so that no index grows with one passage that very many documents share.
MAX_SEGMENTS = 10_000
# Segments whose words are looked up by broadcast; more are joined by a shuffle.
MAX_BROADCAST_SEGMENTS = 1_000_000


def segments(words: Words, window: int, ngram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest n-gram, leftmost in each: text, first
    word, windows, key. Of two equal windows each is in a segment of its own."""
    grams, span = hash_windows(words, ngram), window - ngram + 1
    least, place, width = grams.hashes, np.arange(len(grams.hashes)), 1
    while width < span and len(least):
        step = min(width, span - width)
        a, b = least[: max(len(least) - step, 0)], least[step:]
        place = np.where(b < a, place[step:], place[: len(a)])
        least, width = np.minimum(a, b), width + step
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return (text,) * 3 + (np.empty(0, np.uint64),)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    gram = place[grams.first[text] + at]
    new = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
    return text[new], at[new], np.diff(np.append(new, len(text))), grams.hashes[gram[new]]


def _segmenter(window: int, ngram: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = hash_words(piece["text"])
            text, at, n, key = segments(words, window, ngram)
            begin = words.first[text] + at
            whole = hash_spans(words, begin, begin + n + window - 1)
            yield pa.RecordBatch.from_pydict({
                "row": piece["row"].to_numpy()[text], "at": at, "n": n,
                "key": key.view(np.int64), "segment": whole.view(np.int64),
            })

    return cut


def _words_of_segments(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = hash_words(piece["text"])
            out = []
            for first, wanted in zip(words.first, piece["wanted"].to_pylist()):
                out += [(w["key"], w["segment"], w["n"], words.hashes[first + w["at"] : first + w["at"] + w["n"] + window - 1].tobytes()) for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["key", "segment", "n", "words"]
            )

    return fetch


def _runs(flags: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The words that flagged windows cover, as (first, end) of each run of windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b) + window - 1) for a, b in zip(edges[::2], edges[1::2])]


def _searcher(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(x, np.uint64) for x in shard["words"]]
        sizes = np.array([len(x) for x in texts])
        values, numbers = np.unique(np.concatenate(texts), return_inverse=True)
        last = np.cumsum(sizes + 1) - 1
        symbols = np.zeros(last[-1] + 1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[last] = False
        symbols[inside] = numbers + 1
        n = shard["n"].to_numpy()
        owner = np.repeat(np.arange(len(n)), n)
        ends = (last - sizes)[owner] + window + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        found = FMIndex(symbols, len(values)).repeated(symbols, ends, window)
        rows = [
            (key, segment, first, end)
            for key, segment, flags in zip(shard["key"], shard["segment"], np.split(found, np.cumsum(n)[:-1])) if flags.any()
            for first, end in _runs(flags, window)
        ]
        return pd.DataFrame(rows, columns=["key", "segment", "first", "end"])

    return search


def _counted_windows(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, segment, n, words in zip(*(batch[c].to_pylist() for c in ("key", "segment", "n", "words"))):
                own = np.frombuffer(words, np.uint64)
                of = hash_windows(Words(own, np.array([0, len(own)])), window).hashes.view(np.int64)
                yield pa.RecordBatch.from_pydict({"key": np.full(n, key), "segment": np.full(n, segment), "first": np.arange(n), "window": of})

    return hashes


def repeated_spans(docs: DataFrame, window: int = WINDOW, ngram: int = NGRAM) -> DataFrame:
    """The words of ``docs`` (row, text) in repeated windows: row, first, end.

    Spans may overlap. ``row`` tells documents apart; rows that share it and their
    text repeat each other.
    """
    cut = "row long, at long, n long, key long, segment long"
    found = stage(docs.mapInArrow(_segmenter(window, ngram), cut), "segments")
    shared = found.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    found = stage(found.join(shared, "key"), "shared-segments")
    kinds = found.groupBy("key", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at", "n")).alias("one"))
    kinds = stage(kinds, "kinds")

    several = kinds.groupBy("key").agg(F.count("*").alias("segments"), F.sum(F.col("one.n") + window).alias("size")).where("segments > 1")
    several = stage(several, "keys")
    shards = -(-(several.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS) or 1
    wanted = kinds.join(several, "key").select("one.row", F.struct("key", "segment", "one.at", "one.n").alias("wanted"))
    wanted = stage(wanted.groupBy("row").agg(F.collect_list("wanted").alias("wanted")), "wanted")
    looked_up = wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0
    side = F.broadcast(wanted) if looked_up <= MAX_BROADCAST_SEGMENTS else wanted
    words = docs.join(side, "row").select("text", "wanted").mapInArrow(_words_of_segments(window), "key long, segment long, n long, words binary")
    words = stage(words.join(several.select("key", "segments"), "key"), "index-words")

    shard = F.pmod(F.xxhash64("key"), F.lit(shards))
    spans = "key long, segment long, first long, end long"
    indexed = words.where(F.col("segments") <= MAX_SEGMENTS).dropDuplicates(["key", "segment"])
    searched = indexed.groupBy(shard.alias("shard")).applyInPandas(_searcher(window), spans)
    windows = words.where(F.col("segments") > MAX_SEGMENTS).drop("segments").mapInArrow(
        _counted_windows(window), "key long, segment long, first long, window long").distinct()
    again = windows.groupBy("window").agg(F.count("*").alias("_n")).where("_n > 1")
    counted = windows.join(again, "window").select("key", "segment", "first", (F.col("first") + window).alias("end"))
    parts = searched.union(counted).union(kinds.where("copies > 1").select("key", "segment", F.lit(0).cast("long"), F.col("one.n") + window - 1))
    return found.join(stage(parts, "repeated"), ["key", "segment"]).select("row", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("end")).alias("end"))


def _cleaner() -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            out = []
            for text, spans in zip(piece["text"], piece["spans"].to_pylist()):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if spans:
                    keep = np.ones(total, bool)
                    for first, end in ((s["first"], s["end"]) for s in spans):
                        keep[first:end] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                out.append((total, total - len(words), b" ".join(words).decode()))
            n_words, n_removed, kept = zip(*out)
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": kept})

    return clean


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) without the words of repeated windows.

    Returns doc_id, n_words, n_removed and text: the kept words, joined by a space.
    Words are runs of anything but ASCII white space, compared as they are. All
    occurrences go, the first too. Null texts have no words. Rows that repeat an id
    and text repeat each other.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(rows.where("text is not null").select("row", "text"), window)
    spans = stage(spans.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("spans")), "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cleaner(), f"doc_id {kind}, n_words long, n_removed long, text string"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are repeated, and a digest of the others."""
    kept = drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
