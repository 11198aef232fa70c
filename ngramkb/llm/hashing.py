"""Vectorised word hashing over Arrow text columns.

Words are runs of bytes other than ASCII white space (space, TAB, LF, VT, FF,
CR). Everything works on whole Arrow buffers with numpy, so no Python string is
made for a word. Hashes are 64 bits and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_NEXT = np.uint64(0xD6E8FEB86659FD93)

# Texts are worked on in slices of about this many bytes, which bounds memory
# whatever the size of the Arrow batches.
SLICE_BYTES = 4 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them, kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _NEXT
    x = (x ^ (x >> np.uint64(32))) * _NEXT
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """Words of a text column: ``hashes[first[i]:first[i + 1]]`` are text i's."""

    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(at), np.int64))
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = at[:-1][at[:-1] < len(data)]
    begins[starts] = inside[starts]
    begin = np.flatnonzero(begins)
    first = np.searchsorted(begin, at)
    if not len(begin):
        return Words(np.empty(0, np.uint64), first)
    sums = np.add.reduceat(_BYTE[data] * _power_table(_BASE, len(data))[: len(data)], begin)
    return Words(mix(sums * _power_table(_INVERSE, len(data))[begin]), first)


def hash_windows(words: Words, size: int) -> Words:
    """A hash for each window of ``size`` consecutive words of one text."""
    n = len(words.hashes) - size + 1
    lengths = np.maximum(np.diff(words.first) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(lengths)])
    if n <= 0 or not first[-1]:
        return Words(np.empty(0, np.uint64), np.zeros(len(words.first), np.int64))
    total = words.hashes[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words.hashes[i : i + n]
    keep = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], lengths)
    return Words(mix(total[keep]), first)


def hash_spans(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for the words from each ``begin`` to before its ``end``."""
    n = len(words.hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * _power_table(_BASE, n)[:n], dtype=np.uint64)])
    return mix((sums[end] - sums[begin]) * _power_table(_INVERSE, n + 1)[begin] + (end - begin).astype(np.uint64))


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash for each text's whole word sequence; 0 for a text without words."""
    begin, end = words.first[:-1], words.first[1:]
    return np.where(end > begin, hash_spans(words, begin, end), np.uint64(0))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about SLICE_BYTES of text, one row at least."""
    for batch in batches:
        at = text_bytes(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
