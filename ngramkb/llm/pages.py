"""Extract the article from web pages with a small recurrent network.

A page is read as the sequence of its blocks: runs of text that no block-level tag
parts. Each block has a vector for the tags and class names around it, one for its
hashed words, and a few figures. A long short-term memory network reads the blocks
forwards, a second one backwards, so each block is judged in the light of the whole
page. The network is trained in numpy, by backpropagation through time, on the
made-up pages of :mod:`ngramkb.llm.page_layouts`, once in each process and always
with the same outcome.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.llm.hashing import hash_words, slices
from ngramkb.llm.page_layouts import ARTICLE, page
from ngramkb.sources.tables import read_table

BUCKETS = 4096
VECTOR = 12
STATE = 16
FIGURES = 6
TRAINING_PAGES = 3000
# Blocks, padding included, that the network reads at once.
CELLS = 200_000

# Tags that neither begin nor end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("iframe math noembed noframes noscript object script select style svg template textarea title".split())
# An element of these is closed by the next one of its group.
_CLOSED_BY = {tag: frozenset(group.split()) for group in ("li", "dt dd", "tr", "td th", "option") for tag in group.split()}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*+>""", re.S
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """text: with single spaces. path: hashes of the tags and names around it.
    linked: how many of its characters stand in links."""

    text: str
    path: tuple[int, ...]
    linked: int


@functools.lru_cache(4096)
def _names(tag: str, attributes: str) -> tuple[int, ...]:
    """Hashes of an element's tag and the parts of its class, id and role; those of
    the whole page and of parts of a line say nothing about a block."""
    if tag in ("html", "body") or tag in INLINE:
        return ()
    parts = [tag.encode()]
    for values in _NAMED.findall(attributes):
        parts += [b"." + part.lower().encode() for part in _NAME_PART.findall("".join(values))]
    return tuple(zlib.crc32(part) % BUCKETS for part in parts)


def _close(stack: list, tags: frozenset | set, across: frozenset | None = None) -> None:
    """Close the innermost open element of ``tags`` and what it holds, unless an
    element that isn't in ``across`` lies between."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i][0] in tags:
            del stack[i:]
            return
        if across is not None and stack[i][0] not in across:
            return


def page_blocks(source: str) -> list[Block]:
    """The blocks of a page in order; broken markup is read as browsers do, roughly."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[int, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(name for _, names in stack for name in names), linked))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(html.unescape(raw))
            if any(tag == "a" for tag, _ in stack):
                linked += len(parts[-1])

    while found := _TAG.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if found[1]:
            _close(stack, {tag}, INLINE if tag in INLINE else None)
        elif tag in HIDDEN:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID:
            if tag not in INLINE:
                _close(stack, {"p"}, INLINE)
            if tag in _CLOSED_BY:
                _close(stack, _CLOSED_BY[tag], INLINE | {"p"})
            stack.append((tag, _names(tag, found[3])))
    add(source[at:])
    end_block()
    return blocks


class Inputs(NamedTuple):
    """What the network knows of blocks: the hashes around and in them, one after the
    other with the block each belongs to, and FIGURES numbers for each."""

    path: np.ndarray
    path_of: np.ndarray
    words: np.ndarray
    words_of: np.ndarray
    figures: np.ndarray


def describe(blocks: list[Block]) -> Inputs:
    words = hash_words(pa.array([b.text for b in blocks], pa.large_string()))
    n_words = np.diff(words.first)
    n_path = np.array([len(b.path) for b in blocks])
    length = np.array([len(b.text) for b in blocks])
    figures = np.stack([
        np.log1p(length) / 4, np.log1p(n_words) / 3, np.array([b.linked for b in blocks]) / np.maximum(length, 1),
        np.array([b.text[-1] in ".!?:" for b in blocks]), np.array(["©" in b.text for b in blocks]), np.ones(len(blocks)),
    ], 1).astype(np.float32)
    return Inputs(
        np.array([name for b in blocks for name in b.path], np.int64), np.repeat(np.arange(len(blocks)), n_path),
        (words.hashes % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(blocks)), n_words), figures,
    )


class Network(NamedTuple):
    """Vectors of path and word hashes; for each direction the weights of the inputs,
    of the state and of the output."""

    path: np.ndarray
    words: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray


def _sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``values``' rows for each of n blocks; ``of`` ascends."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, 0, dtype=np.float64)])
    return np.diff(total[np.searchsorted(of, np.arange(n + 1))], axis=0).astype(np.float32)


def block_vectors(net: Network, known: Inputs) -> np.ndarray:
    n = len(known.figures)
    share = 1 / np.maximum(np.bincount(known.words_of, minlength=n), 1)[:, None].astype(np.float32)
    return np.hstack([_sums(known.path_of, net.path[known.path], n), _sums(known.words_of, net.words[known.words], n) * share, known.figures])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(x: np.ndarray, there: np.ndarray, net: Network, way: int) -> tuple[np.ndarray, list]:
    """States after each step of one direction; x is (steps, pages, vector). Where no
    block is ``there``, the state stays empty."""
    steps, pages = there.shape
    h = c = np.zeros((pages, STATE), np.float32)
    states, kept = np.zeros((steps, pages, STATE), np.float32), []
    given = x @ net.inputs[way]
    for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
        gates = given[t] + h @ net.states[way]
        opened = _sigmoid(gates[:, : 3 * STATE])
        new = np.tanh(gates[:, 3 * STATE :])
        keep, take, show = opened[:, :STATE], opened[:, STATE : 2 * STATE], opened[:, 2 * STATE :]
        held = (keep * c + take * new) * there[t][:, None]
        seen = np.tanh(held)
        kept.append((t, h, c, opened, new, seen))
        c, h = held, show * seen
        states[t] = h
    return states, kept


def scores(net: Network, x: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Above 0 for blocks of the article."""
    return sum(_read(x, there, net, way)[0] @ net.outputs[way] for way in (0, 1))


def _by_bucket(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(buckets, column, BUCKETS) for column in values.T], 1)


def gradients(net: Network, known: Inputs, cells: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> tuple[float, Network]:
    """The mean loss over all blocks and its gradient. ``cells`` (steps, pages) says
    which block stands where."""
    vectors = block_vectors(net, known)
    x = vectors[cells] * there[..., None]
    read = [_read(x, there, net, way) for way in (0, 1)]
    score = sum(states @ net.outputs[way] for way, (states, _) in enumerate(read))
    target = wanted[cells]
    loss = (np.logaddexp(0, np.where(target, -score, score)) * there).sum() / there.sum()
    error = ((_sigmoid(score) - target) * there / there.sum()).astype(np.float32)
    grad = Network(*(np.zeros_like(part) for part in net))
    dx = np.zeros_like(x)
    for way, (states, kept) in enumerate(read):
        grad.outputs[way] += np.einsum("tps,tp->s", states, error)
        dh = dc = np.zeros((there.shape[1], STATE), np.float32)
        slopes = np.zeros((*there.shape, 4 * STATE), np.float32)
        for t, h, c, opened, new, seen in reversed(kept):
            keep, take, show = opened[:, :STATE], opened[:, STATE : 2 * STATE], opened[:, 2 * STATE :]
            dh = dh + error[t][:, None] * net.outputs[way]
            dc = (dc + dh * show * (1 - seen * seen)) * there[t][:, None]
            slope = np.hstack([np.hstack([dc * c, dc * new, dh * seen]) * opened * (1 - opened), dc * take * (1 - new * new)])
            grad.states[way] += h.T @ slope
            dh, dc = slope @ net.states[way].T, dc * keep
            slopes[t] = slope
        grad.inputs[way] += np.einsum("tpx,tpg->xg", x, slopes, optimize=True)
        dx += slopes @ net.inputs[way].T
    own = np.zeros_like(vectors)
    own[cells[there]] = dx[there]
    grad.path[:] = _by_bucket(known.path, own[known.path_of, :VECTOR])
    share = 1 / np.maximum(np.bincount(known.words_of, minlength=len(own)), 1)[:, None]
    grad.words[:] = _by_bucket(known.words, (own[:, VECTOR : 2 * VECTOR] * share)[known.words_of])
    return float(loss), grad


def lay_out(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of pages with so many blocks each stand: (steps, pages)."""
    step = np.arange(sizes.max())[:, None]
    there = step < sizes
    return np.where(there, np.cumsum(sizes) - sizes + step, 0), there


def new_network(rng: np.random.Generator) -> Network:
    """Names and words never seen in training keep vectors of zeros, which say nothing."""
    shape = lambda *x: (rng.standard_normal(x) * 0.2).astype(np.float32)
    none = lambda: np.zeros((BUCKETS, VECTOR), np.float32)
    return Network(none(), none(), shape(2, 2 * VECTOR + FIGURES, 4 * STATE), shape(2, STATE, 4 * STATE), shape(2, STATE))


def labelled_pages(n: int, seed: int) -> list[tuple[list[Block], np.ndarray]]:
    """Blocks of made-up pages, and which of them are the article's."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        blocks = page_blocks(page(rng))
        out.append(([b._replace(text=b.text[1:].strip() or "-") for b in blocks], np.array([b.text[0] == ARTICLE for b in blocks])))
    return out


@functools.cache
def trained_network(pages: int = TRAINING_PAGES, rounds: int = 400, batch: int = 48) -> Network:
    """Fit a network to made-up pages with Adam."""
    rng = np.random.default_rng(11)
    net, samples = new_network(rng), labelled_pages(pages, 11)
    first, second = ([np.zeros_like(part) for part in net] for _ in range(2))
    for i in range(1, rounds + 1):
        chosen = [samples[j] for j in rng.integers(len(samples), size=batch)]
        known = describe([block for blocks, _ in chosen for block in blocks])
        cells, there = lay_out(np.array([len(blocks) for blocks, _ in chosen]))
        grad = gradients(net, known, cells, there, np.concatenate([wanted for _, wanted in chosen]))[1]
        for part, g, m, v in zip(net, grad, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            part -= 0.02 * min(1, 2 - 2 * i / rounds) * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return net


def article_blocks(net: Network, pages: list[list[Block]]) -> list[np.ndarray]:
    """Which blocks of each page are its article's. Pages of like length are read
    together, and so few at a time that memory stays bounded."""
    out = [np.zeros(0, bool)] * len(pages)
    order = [i for i in sorted(range(len(pages)), key=lambda i: -len(pages[i])) if pages[i]]
    while order:
        fit = max(1, CELLS // len(pages[order[0]]))
        now, order = order[:fit], order[fit:]
        sizes = np.array([len(pages[i]) for i in now])
        cells, there = lay_out(sizes)
        vectors = block_vectors(net, describe([block for i in now for block in pages[i]]))
        found = (scores(net, vectors[cells] * there[..., None], there) > 0).T[there.T]
        for i, own in zip(now, np.split(found, np.cumsum(sizes)[:-1]), strict=True):
            out[i] = own
    return out


def _extractor(net: Network, columns: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "html"):
            pages = [page_blocks(source or "") for source in piece["html"].to_pylist()]
            texts = ["\n\n".join(b.text for b, own in zip(blocks, found) if own) for blocks, found in zip(pages, article_blocks(net, pages))]
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    return extract


def extract_articles(pages: DataFrame, net: Network | None = None) -> DataFrame:
    """page_id, url and ``text`` of each row of ``pages`` (page_id, url, html): the
    blocks of the article, parted by an empty line.

    Character references are decoded and white space within a block becomes one
    space. Pages that are null, empty or without an article have an empty text.
    Repeated rows are kept; other columns are ignored.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    schema = ", ".join(f"{c} {kind}" for c, kind in kinds.items())
    return pages.select(*kinds, "html").mapInArrow(_extractor(net or trained_network(), list(kinds)), f"{schema}, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page and its length in characters."""
    return extract_articles(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
