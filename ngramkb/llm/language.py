"""Tell the language of texts with a small recurrent network over bytes.

A gated recurrent network reads a text's UTF-8 bytes forwards, a second one
backwards; from both states every position gets a probability for each
language, and the document's are their mean. The network is trained on the
driver in numpy, by backpropagation through time, on a bounded sample of
labelled texts, and labels whole texts inside tasks.

Gates are piecewise linear (clipped), which needs no exponentials. Long texts are
read in pieces of STEPS bytes side by side, so each has a start-up loss of a few
bytes, but memory is bounded and one matrix product serves thousands of pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ngramkb.llm.hashing import slices, text_bytes
from ngramkb.sources.tables import documents

UNDETERMINED = "und"
STEPS = 128
PIECES = 2048
STATE = 8
# Labelled texts that the network learns from: so many of each language, and of
# each text one excerpt of so many characters.
SAMPLE_TEXTS = 400
EXCERPT = 400


class Network(NamedTuple):
    """For each direction the table of byte inputs (256, 3 x state), the state's
    weights (state, 3 x state) and the output weights; and the output bias."""

    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def _step(x: np.ndarray, h: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step: r and z are the reset and update gates, c the candidate state."""
    n = h.shape[1]
    g = h @ states
    gates = x[:, : 2 * n] + g[:, : 2 * n]
    gates *= 0.25
    gates += 0.5
    np.clip(gates, 0, 1, out=gates)
    r, z = gates[:, :n], gates[:, n:]
    c = x[:, 2 * n :] + r * g[:, 2 * n :]
    np.clip(c, -1, 1, out=c)
    return c + z * (h - c), g, r, z, c


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def position_probabilities(net: Network, data: np.ndarray) -> np.ndarray:
    """(steps, pieces) bytes to (steps, pieces, languages) probabilities."""
    logits = np.empty((*data.shape, len(net.bias)), np.float32)
    logits[:] = net.bias
    for way, order in enumerate((range(len(data)), range(len(data) - 1, -1, -1))):
        h = np.zeros((data.shape[1], net.states.shape[1]), np.float32)
        for t in order:
            h = _step(net.inputs[way][data[t]], h, net.states[way])[0]
            logits[t] += h @ net.outputs[way]
    return _softmax(logits)


def gradients(net: Network, data: np.ndarray, labels: np.ndarray) -> tuple[float, Network]:
    """The mean loss over all positions and its gradient, by going back through time."""
    steps, pieces = data.shape
    n = net.states.shape[1]
    logits = np.tile(net.bias, (steps, pieces, 1))
    kept = []
    for way in (0, 1):
        h, seen = np.zeros((pieces, n), np.float32), []
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            new, *parts = _step(net.inputs[way][data[t]], h, net.states[way])
            logits[t] += new @ net.outputs[way]
            seen.append((t, h, new, *parts))
            h = new
        kept.append(seen)
    p = _softmax(logits)
    loss = -np.log(p[:, np.arange(pieces), labels] + 1e-9).mean()
    p[:, np.arange(pieces), labels] -= 1
    error = p / (steps * pieces)
    grad = Network(*(np.zeros_like(x) for x in net[:3]), error.sum((0, 1)))
    for way in (0, 1):
        dh = np.zeros((pieces, n), np.float32)
        for t, h, new, g, r, z, c in reversed(kept[way]):
            grad.outputs[way] += new.T @ error[t]
            dh = dh + error[t] @ net.outputs[way].T
            dc = dh * (1 - z) * (np.abs(c) < 1)
            dr = dc * g[:, 2 * n :] * 0.25 * ((r > 0) & (r < 1))
            dz = dh * (h - c) * 0.25 * ((z > 0) & (z < 1))
            np.add.at(grad.inputs[way], data[t], np.hstack([dr, dz, dc]))
            dg = np.hstack([dr, dz, dc * r])
            grad.states[way] += h.T @ dg
            dh = dh * z + dg @ net.states[way].T
    return float(loss), grad


def train(texts: list[bytes], labels: list[int], languages: int, rounds: int = 400, batch: int = 128, steps: int = 64, seed: int = 5) -> Network:
    """Fit a network to labelled texts with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    shape = lambda *x: (rng.standard_normal(x) * 0.3).astype(np.float32)
    net = Network(shape(2, 256, 3 * STATE), shape(2, STATE, 3 * STATE), shape(2, STATE, languages), np.zeros(languages, np.float32))
    first, second = ([np.zeros_like(x) for x in net] for _ in range(2))
    of = [[i for i, label in enumerate(labels) if label == k and texts[i]] for k in range(languages)]
    of = [(k, x) for k, x in enumerate(of) if x]
    for i in range(1, rounds + 1):
        data, wanted = np.full((steps, batch), 32, np.uint8), np.empty(batch, np.int64)
        for j in range(batch):
            wanted[j], own = of[rng.integers(len(of))]
            text = texts[own[rng.integers(len(own))]]
            at = rng.integers(max(1, len(text) - steps + 1))
            piece = np.frombuffer(text[at : at + steps], np.uint8)
            data[: len(piece), j] = piece
        for x, g, m, v in zip(net, gradients(net, data, wanted)[1], first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= 0.02 * min(1, 2 - 2 * i / rounds) * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return net


def text_probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """The mean of each text's position probabilities; zeros for an empty text."""
    data, at = text_bytes(texts)
    lengths = np.diff(at)
    pieces = -(-lengths // STEPS)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    start = at[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STEPS
    size = np.minimum(STEPS, at[1:][owner] - start)
    sums = np.zeros((len(lengths), len(net.bias)))
    for order in np.array_split(np.argsort(-size, kind="stable"), max(1, -(-len(owner) // PIECES))) if len(owner) else []:
        step = np.arange(size[order[0]])[:, None]
        inside = step < size[order]
        block = np.where(inside, data[np.minimum(start[order] + step, len(data) - 1)], 32)
        np.add.at(sums, owner[order], (position_probabilities(net, block) * inside[..., None]).sum(0))
    return sums / np.maximum(lengths, 1)[:, None]


def _labeller(net: Network | None, languages: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            best, score = np.full(piece.num_rows, len(languages)), np.zeros(piece.num_rows)
            letters = piece["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
            if net is not None and letters.any():
                p = text_probabilities(net, piece["text"].filter(pa.array(letters)))
                best[letters], score[letters] = p.argmax(1), np.clip(p.max(1), 0, 1)
            names = pa.array([*languages, UNDETERMINED]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], names, pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return label


def learn_languages(labelled: DataFrame) -> tuple[Network | None, list[str]]:
    """Train on excerpts of at most SAMPLE_TEXTS texts of each language in ``lang``,
    chosen by the hash of their text. Without any there is no network."""
    at = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", F.xxhash64("text", F.lit(1)).alias("order"), F.substr("text", at, F.lit(EXCERPT)).alias("excerpt")
    ).withColumn("place", place).where(F.col("place") <= SAMPLE_TEXTS).orderBy("lang", "place").collect()
    languages = sorted({r.lang for r in rows})
    if not rows:
        return None, []
    return train([r.excerpt.encode() for r in rows], [languages.index(r.lang) for r in rows], len(languages)), languages


def label_languages(docs: DataFrame, net: Network | None, languages: list[str]) -> DataFrame:
    """doc_id, lang_pred and score (the mean probability) of each row's whole text.

    Texts that are null or have no letter are ``und`` with score 0; so are all
    texts if there is no network. One row for each input row.
    """
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letter.alias("has_letter")).mapInArrow(
        _labeller(net, languages), f"doc_id {kind}, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that is kept from training, for tests of accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = documents(spark, folder)
    net, languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    labelled = label_languages(docs, net, languages)
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
