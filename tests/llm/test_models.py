from __future__ import annotations

import random

import numpy as np

from ngramkb.llm import decontamination, language, quality


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shape = lambda *x: rng.standard_normal(x) * 0.2
    net = language.Network(shape(2, 256, 9), shape(2, 3, 9), shape(2, 3, 2), np.zeros(2))
    data, labels = rng.integers(97, 101, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    grad = language.gradients(net, data, labels)[1]
    for part, own in zip(net, grad):
        at = np.unravel_index(np.abs(own).argmax(), own.shape)
        old, losses = part[at], []
        for step in (1e-3, -1e-3):
            part[at] = old + step
            losses.append(language.gradients(net, data, labels)[0])
        part[at] = old
        assert abs((losses[0] - losses[1]) / 2e-3 - own[at]) < 0.05 * abs(own[at]) + 1e-4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"]}
    text = lambda k: " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(rng.choice([3, 30, 900])))
    rows = [(i, text(k := "ab"[i % 2] * 2), k) for i in range(200)] + [(900, None, "aa"), (901, "12 !", "bb"), (None, "kalomi", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net, names = language.learn_languages(docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in language.label_languages(docs, net, names).collect()}
    assert names == ["aa", "bb"] and len(got) == 203
    assert np.mean([got[i].lang_pred == k for i, _, k in rows[100:200]]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[None].lang_pred == "aa"
    assert language.learn_languages(docs.limit(0)) == (None, [])


def test_resampling_keeps_good_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    good = lambda i: i % 4 > 0
    text = lambda i: " ".join([*rng.choices(words, k=40), *([] if good(i) else ["vile"])])
    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + [(900, None), (901, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good(i)), None) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert np.mean([(i in kept) == good(i) for i in range(800)]) > 0.98 and not kept & {900, 901}
    assert quality.resample(docs, labels.limit(0)).count() == 800


def test_resampling_tells_documents_by_their_word_pairs(spark):
    rng = random.Random(8)
    good = lambda i: i % 4 > 0
    apart = lambda i: ["cold", "w0", "fish"] if good(i) else ["w0", "cold", "fish"]
    text = lambda i: " ".join([*(f"w{rng.randrange(1, 30)}" for _ in range(20)), *apart(i)])
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good(i)), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert np.mean([(i in kept) == good(i) for i in range(600)]) > 0.98


def test_kth_largest(spark):
    values = [float(i * 7919 % 1000) for i in range(500)] + [3.0] * 50
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 300, 550):
        assert quality.kth_largest(rows, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]


def test_leaks_are_found_also_with_other_numbers(spark):
    item = "a train leaves at 5 and drives 120 km then rests for 5 minutes before it drives on to the town of lights"
    changed = item.replace("5", "9").replace("120", "300")
    mixed = item.replace("at 5", "at 7").replace("for 5", "for 8").replace("120", "7")
    texts = ["nothing " * 30, f"so {item.upper()}. end", f"{changed}!", mixed, None, "", item[:60]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.kind for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(1, 1): "copy", (2, 1): "reworded"}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_partial_and_edited_copies_of_benchmark_items_are_found(spark):
    letters = lambda rng, n: " ".join("".join(rng.choices("bcdfghklmnprst", k=6)) for _ in range(n))
    rng = random.Random(4)
    a, b, c, d = (letters(rng, 14) for _ in range(4))
    item = f"{a} 5 {b} 7 {c} 5 {d}"  # made up for the test
    half = item.split()[:40]
    rows = [
        (1, " ".join(half) + f" {letters(rng, 5)} 9 {letters(rng, 4)} 9 {letters(rng, 1)} 9 8 {letters(rng, 9)}"),
        (2, item.replace(b, b[:48] + " inserted" + b[48:])),
        (3, item.replace("5", "6").replace(b, b[:48] + " inserted" + b[48:])),
        (4, f"{a} 5 {b} 7 {c} 8 {d}"),  # one value became two
        (5, f"{item} {item.replace('5', '6')}"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = {r.doc_id: (r.kind, round(r.coverage, 2)) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[2][0] == got[5][0] == "copy" and got[3][0] == "reworded" and got[2][1] > 0.8


def test_two_values_may_become_equal_in_a_leak(spark):
    item = "a farmer has 5 red apples and 7 green pears in a basket and sells them all on the market"
    docs = spark.createDataFrame([(1, item.replace("5", "6").replace("7", "6"), 0)], "doc_id int, text string, text_hash int")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).first()
    assert (found.doc_id, found.kind) == (1, "reworded")
