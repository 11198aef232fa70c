"""Misprints and changes of usage, by brute force."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import defaultdict

import duckdb
import pytest

from ngramkb.operators.change_points import change_points
from ngramkb.operators.misprints import find_misprints, replace_misprints, word_rests
from ngramkb.plans import wording


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_misprints_by_all_pairs(spark):
    rng = random.Random(5)
    totals = {"".join(rng.choices("אבג", k=rng.choice((3, 4, 5, 6)))): 10 ** rng.randrange(7) for _ in range(500)}
    totals |= {"x" * 3000: 500, "x" * 2999: 3}
    got = dict(find_misprints(spark.createDataFrame(list(totals.items()), "word string, total long")).collect())
    long = [w for w in totals if len(w) >= 4]
    near = {w: [v for v in long if totals[v] >= 100 * totals[w] and one_edit(w, v)] for w in long}
    meant = {w: min(vs, key=lambda v: (-totals[v], v)) for w, vs in near.items() if vs}
    last = lambda w: last(meant[w]) if w in meant else w
    assert got == {w: last(w) for w in meant} and any(meant[w] != last(w) for w in meant)


def test_rests_hold_no_text(spark):
    # A made-up word as long as the runs of letters in scans.
    rests = word_rests(spark.createDataFrame([(0, "x" * 3000), (1, "word")], "place long, word string"))
    assert rests.count() == 3004 and all(kind in ("int", "bigint") for _, kind in rests.dtypes)


def test_replacing_keeps_the_counts(spark):
    rows = spark.createDataFrame([("a", "word", "c", 5), ("a", "wrd", "c", 2), ("wrd", "wrd", "wrd", 1)], "w1 string, w2 string, w3 string, r long")
    got = replace_misprints(rows, spark.createDataFrame([("wrd", "word")], "word string, meant string")).collect()
    assert {tuple(r) for r in got} == {("a", "word", "c", 7), ("word", "word", "word", 1)}
    assert replace_misprints(rows, find_misprints(spark.createDataFrame([], "word string, total long"))).count() == 3


def test_repaired_model_equals_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ngram_lines AS SELECT * FROM '{folder}/ngram_lines.parquet'")
    want = con.execute(wording.REPAIRED_MODEL_SQL).fetchall()
    got = wording.repair_misprints(spark, folder).collect()
    key = lambda rows: {tuple(r[:4]) + (r[5], round(r[4], 12)) for r in rows}
    assert len(got) == len(want) and key(got) == key(want)


def cost(counts, totals, cuts):
    ends = [0, *cuts, len(totals)]
    parts = [(sum(counts[a:b]), sum(totals[a:b])) for a, b in itertools.pairwise(ends)]
    return sum(-x * math.log(x / e) for x, e in parts if x) + len(cuts) * (10 + sum(counts) / 10)


def test_changes_are_the_cheapest_of_all(spark):
    rng = random.Random(6)
    years = [1900, 1903, 1904, 1910, 1911, 1950, 1951, 1999]
    series = {f"n{i}": [rng.choice((0, 0, 1, 9, 60)) * rng.choice((1, 1, 5)) for _ in years] for i in range(40)}
    series["even"] = [2000] * len(years)
    rows = [(n, y, c) for n, counts in series.items() for y, c in zip(years, counts) if c]
    got = defaultdict(list)
    for r in change_points(spark.createDataFrame(rows, "ngram string, year int, occurrences long")).orderBy("year").collect():
        got[r.ngram].append(r)
    totals = [sum(s[i] for s in series.values()) for i in range(len(years))]
    every = [c for k in range(len(years)) for c in itertools.combinations(range(1, len(years)), k)]
    assert len(got) > 10 and "even" not in got
    for name, counts in series.items():
        best = min(every, key=lambda cuts: (round(cost(counts, totals, cuts), 7), len(cuts), cuts))
        assert [years[i] for i in best] == [r.year for r in got[name]]
        ends = [0, *best, len(years)]
        shares = [sum(counts[a:b]) / sum(totals[a:b]) for a, b in itertools.pairwise(ends)]
        assert [r.share_before for r in got[name]] == pytest.approx(shares[:-1])
        assert [r.share_after for r in got[name]] == pytest.approx(shares[1:])
    assert change_points(spark.createDataFrame([], "ngram string, year int, occurrences long")).count() == 0
