from __future__ import annotations

import random

import numpy as np

from ngramkb.llm import embeddings, near_duplicates, repeated_passages
from ngramkb.llm.components import connected_components


def _components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _texts(seed=1, n=120):
    """Made-up texts: originals, copies with a few changed words, exact copies."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 80, 200]))) for _ in range(n // 2)]
    while len(texts) < n:
        own = rng.choice(texts).split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    return texts


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _components({x for e in links for x in e}, links)
    assert got == want


def test_near_duplicates_match_all_pairs(spark):
    texts = [*_texts(), None, None, "", " \n", "one", "one"]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in ((t or "").split() for t in texts)]
    alike = lambda i, j: bool((texts[i] or "").split()) and (texts[i].split() == (texts[j] or "").split() or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if alike(i, j)]
    root = _components(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, kept int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        assert (got[i].class_id, got[i].n_links, got[i].kept) == (root[i], sum(i in e for e in links), root[i] == i)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b")], "doc_id int, text string")).first().kept


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((30, 16))
    x = np.vstack([base, base[rng.integers(0, 30, 90)] + rng.standard_normal((90, 16)) * 0.15, base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = [(i, j) for i in range(len(x)) for j in range(i) if near[i, j]]
    root = _components(range(len(x)), links)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    right = sum(got[i].n_links == near[i].sum() - 1 and got[i].component_id == root[i] for i in range(len(x)))
    assert right >= 0.95 * len(x)
    assert all(got[len(x) + i].n_links == 0 and got[len(x) + i].kept for i in range(len(odd)))


def test_repeated_passages_match_a_plain_count(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [*_texts(3), f"a b {passage} c", f"{passage} {passage}", "x " * 200, None, "", " ".join(["é"] * 34)]
    words = [(t or "").encode().split() for t in texts]
    count = {}
    for w in words:
        for i in range(len(w) - 34):
            count[tuple(w[i : i + 35])] = count.get(tuple(w[i : i + 35]), 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for most in (repeated_passages.MAX_SEGMENTS, 1):  # by the indexes, then by counted windows
        monkeypatch.setattr(repeated_passages, "MAX_SEGMENTS", most)
        got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
        for i, w in enumerate(words):
            gone = {k for j in range(len(w) - 34) if count[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
            kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
            assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), kept)


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
