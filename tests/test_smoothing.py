"""Laws of the smoothed models, on small corpora and by brute force."""

from __future__ import annotations

import glob
import math
import random
from collections import defaultdict

import pytest

from ngramkb.operators import smoothing
from ngramkb.sources.arpa import MARKS, write_arpa

SCHEMA = "w1 string, w2 string, w3 string, r long"


@pytest.fixture(scope="module")
def trigrams(spark):
    rng = random.Random(2)
    words = "abcdefgh"
    counts = defaultdict(int)
    for _ in range(600):
        counts[rng.choice(words), rng.choice(words[:3]), words[min(7, int(rng.expovariate(0.5)))]] += rng.choice((1, 1, 2, 9))
    return spark.createDataFrame([(*k, r) for k, r in counts.items()], SCHEMA)


def by_words(model: smoothing.BackoffModel) -> dict[str, tuple]:
    return {r.ngram: (r.prob, r.backoff) for r in model.rows().collect()}


def scored(model: dict[str, tuple], *words: str) -> float:
    """A word's probability after the others, as tools that load the model find it."""
    if (own := model.get(" ".join(words))) is not None:
        return own[0]
    backoff = model.get(" ".join(words[:-1]), (0, None))[1]
    return (1 if backoff is None else backoff) * scored(model, *words[1:])


def test_probabilities_add_up_with_unseen_words(trigrams):
    model = smoothing.kneser_ney(trigrams)
    small = smoothing.prune(model, min_loss=0.5)
    assert 0 < small.trigrams.count() < model.trigrams.count()
    entropy = []
    for rows in (by_words(model), by_words(small)):
        words = [w for w in rows if len(w) == 1]
        assert len(words) == 8
        for a in words:
            assert math.isclose(sum(scored(rows, a, c) for c in words), 1)
            for b in words:
                assert math.isclose(sum(scored(rows, a, b, c) for c in words), 1)
        entropy.append(-sum(t.r * math.log(scored(rows, t.w1, t.w2, t.w3)) for t in trigrams.collect()))
    total = sum(t.r for t in trigrams.collect())
    assert 0 <= (entropy[1] - entropy[0]) / total < 0.5


def test_arpa_file(trigrams, out_dir):
    model = smoothing.kneser_ney(trigrams)
    write_arpa(model.rows(), f"{out_dir}/arpa")
    (file,) = glob.glob(f"{out_dir}/arpa/part-*")
    head, *parts, end = open(file, encoding="utf-8").read().split("\n\n")
    assert end == "\\end\\\n" and head.startswith("\\data\\")
    read = {}
    for n, part in enumerate(parts, 1):
        title, *lines = part.split("\n")
        assert title == f"\\{n}-grams:" and f"ngram {n}={len(lines)}" in head.split("\n")
        for prob, words, *backoff in (line.split("\t") for line in lines):
            read[words] = (10 ** float(prob), 10 ** float(backoff[0]) if backoff else None)
    assert all(read.pop(mark)[0] < 1e-98 for mark in MARKS)
    rows = by_words(model)
    assert read.keys() == rows.keys()
    for words, values in rows.items():
        assert all(a is b is None or math.isclose(a, b, abs_tol=1e-8, rel_tol=1e-6) for a, b in zip(read[words], values))


def test_good_turing_leaves_room_for_unseen_trigrams(trigrams):
    classes = {c.r: c for c in smoothing.good_turing_classes(trigrams).collect()}
    seen = sum(c.n * c.prob for c in classes.values())
    once = trigrams.where("r = 1").count() / sum(t.r for t in trigrams.collect())
    assert math.isclose(classes[0].prob, once) and math.isclose(seen, 1 - once)


def test_empty_and_single(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert smoothing.prune(smoothing.kneser_ney(none)).rows().count() == 0
    assert smoothing.good_turing_classes(none).count() == 0
    one = smoothing.evidence(spark.createDataFrame([("a", "b", "c", 4), ("a", "b", "d", 0), ("x", "y", "z", 2), ("x", "y", "w", -2)], SCHEMA))
    assert [t.r for t in one.collect()] == [4]
    assert {c.r: c.prob for c in smoothing.good_turing_classes(one).collect()} == {0: 0.0, 4: 1.0}
    assert by_words(smoothing.kneser_ney(one))["a b c"][0] == 1.0
