"""Queries on the smallest test tables, against their reference SQL (DuckDB)
or, where no SQL states the result, against brute force in pandas."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from ngramkb.plans import (
    approx,
    deleted,
    feedback,
    knowledge_base,
    prediction,
    releases,
)

TABLES = ["ngram_lines", "heldout_lines", "context_requests", "documents"]


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(small):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    return c


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).value
    return v


def _rows(df: pd.DataFrame):
    return sorted((tuple(_norm(x) for x in rec) for rec in df.itertuples(index=False)), key=repr)


def _model(con):
    return con.execute(prediction.NEXT_WORD_PROBABILITIES_SQL).fetchdf()


def test_probability_mass(spark, small):
    rows = {r["estimator"]: r for r in deleted.probability_mass_audit(spark, small).collect()}
    assert rows["pooled"]["total_mass"] == pytest.approx(0.5, rel=1e-9)
    assert rows["deleted"]["total_mass"] == pytest.approx(1.0, rel=1e-9)


def test_strict_job_names_the_first_invalid_row(spark, small):
    with pytest.raises(knowledge_base.InvalidCorpusRow, match="key="):
        knowledge_base.build_knowledge_base_strict(spark, small)


def test_sketch_estimates_within_allowed_error(spark, small, con):
    est = approx.approx_distinct_ngrams(spark, small).first()
    kb = con.execute(knowledge_base.KNOWLEDGE_BASE_SQL).fetchdf()
    tri = kb[kb.is_trigram]
    exact = {
        "ngrams": len(kb),
        "trigrams": len(tri[["w1", "w2", "w3"]].drop_duplicates()),
        "contexts": len(tri[["w1", "w2"]].drop_duplicates()),
        "words": len(pd.unique(pd.concat([tri.w1, tri.w2, tri.w3]))),
    }
    for key, value in exact.items():
        assert abs(est[key] - value) <= 0.02 * value, key
    assert abs(est["universe"] - exact["words"] ** 3) <= 0.061 * exact["words"] ** 3


def test_heavy_hitters(spark, small, con):
    m = _model(con)
    share = m.groupby(["w1", "w2"]).r.sum() / m.r.sum()
    got = {(r["w1"], r["w2"]): r["share_estimate"] for r in approx.approx_context_heavy_hitters(spark, small).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    for key, est in got.items():
        assert share[key] >= 0.009 and abs(share[key] - est) <= 0.001


def test_sample_is_repeatable_and_complete(spark, small, con):
    a = sorted(prediction.sample_contexts_for_review(spark, small, fraction=0.2).collect())
    b = sorted(prediction.sample_contexts_for_review(spark, small, fraction=0.2).collect())
    assert a == b and a
    m = _model(con)
    top = m[m["rank"] <= 5]
    kept = {(r["w1"], r["w2"]) for r in a}
    want = sorted(
        (r.w1, r.w2, r.rank, r.w3, r.cond_prob) for r in top.itertuples() if (r.w1, r.w2) in kept
    )
    got = [(r["w1"], r["w2"], r["rank"], r["w3"], r["cond_prob"]) for r in a]
    assert [(x[:4], round(x[4], 12)) for x in got] == [(x[:4], round(x[4], 12)) for x in want]
    n_ctx = len(m[["w1", "w2"]].drop_duplicates())
    assert abs(len(kept) - 0.2 * n_ctx) <= 4 * math.sqrt(n_ctx * 0.2 * 0.8)


def test_complete_phrases_brute_force(spark, small, con):
    m = _model(con)
    best = {(r.w1, r.w2): r.w3 for r in m[m["rank"] == 1].itertuples()}
    req = con.execute(prediction.REQUESTS_SQL).fetchdf()
    req = req[req.w1.notna() & req.w2.notna()]
    want = {}
    for r in req.itertuples():
        a, b, words = r.w1, r.w2, []
        for _ in range(5):
            c = best.get((a, b))
            if c is None:
                break
            words.append(c)
            a, b = b, c
        want[r.request_id] = words
    got = {r["request_id"]: list(r["words"]) for r in prediction.complete_phrases(spark, small).collect()}
    assert got == want


def test_top_phrase_continuations_brute_force(spark, small, con):
    m = _model(con)
    p = {(r.w1, r.w2, r.w3): r.cond_prob for r in m.itertuples()}
    nxt = {}
    for (a, b, c), v in p.items():
        nxt.setdefault((a, b), []).append((c, v))
    ctx = m.groupby(["w1", "w2"]).r.sum().reset_index().sort_values(["r", "w1", "w2"], ascending=[False, True, True])
    want = []
    for a, b in ctx[["w1", "w2"]].head(1000).itertuples(index=False):
        paths = []
        for c, p1 in nxt.get((a, b), []):
            for d, p2 in nxt.get((b, c), []):
                for e, p3 in nxt.get((c, d), []):
                    paths.append((-(p1 * p2 * p3), c, d, e))
        for pos, (s, c, d, e) in enumerate(sorted(paths)[:3], 1):
            want.append((a, b, pos, c, d, e, round(-s, 12)))
    got = [
        (r["w1"], r["w2"], r["position"], r["c"], r["d"], r["e"], round(r["score"], 12))
        for r in prediction.top_phrase_continuations(spark, small).collect()
    ]
    assert sorted(got) == sorted(want)


def test_feedback_weight_brute_force(spark, small, con):
    got = {r["mix_weight"]: (r["accuracy_at_1"], r["chosen"]) for r in feedback.tune_feedback_weight(spark, small).collect()}
    m = _model(con)
    req = con.execute(prediction.REQUESTS_SQL).fetchdf()
    req = req[req.w1.notna() & req.w2.notna() & req.next_word.notna()]
    cut = pd.Timestamp("2026-12-22", tz="UTC")
    sent = pd.to_datetime(req.sent_at, utc=True)
    fb = req[(sent < cut) & req.w1.ne("") & req.w2.ne("") & req.next_word.ne("")]
    fb = fb[~(fb.w1 + fb.w2 + fb.next_word).str.contains(r"[ \t\n\x0b\f\r]")]
    fc = fb.groupby(["w1", "w2", "next_word"]).size().rename("n").reset_index()
    fc["pf"] = fc.n / fc.groupby(["w1", "w2"]).n.transform("sum")
    pc = {(r.w1, r.w2, r.w3): r.cond_prob for r in m.itertuples()}
    pf = {(r.w1, r.w2, r.next_word): r.pf for r in fc.itertuples()}
    cands = {}
    for (a, b, c) in set(pc) | set(pf):
        cands.setdefault((a, b), []).append(c)
    tests = req[sent >= cut]
    accs = {}
    for lam in [i / 10 for i in range(11)]:
        hits = 0
        for r in tests.itertuples():
            scored = [((1 - lam) * pc.get((r.w1, r.w2, c), 0) + lam * pf.get((r.w1, r.w2, c), 0), c)
                      for c in cands.get((r.w1, r.w2), [])]
            scored = [(-s, c) for s, c in scored if s > 0]
            if scored and min(scored)[1] == r.next_word:
                hits += 1
        accs[lam] = hits / len(tests)
    for lam, acc in accs.items():
        assert got[lam][0] == pytest.approx(acc)
    best = min(accs, key=lambda x: (-accs[x], x))
    assert [lam for lam, (_, ch) in got.items() if ch] == [best]


def test_a_worse_version_leaves_the_released_one(spark, out_dir):
    served = releases.ServingReleases(spark, out_dir)
    table = lambda word: spark.createDataFrame([(word,)], "w1 string")
    assert served.current() is None
    offers = [("a", 0.5, True), ("b", 0.4, False), ("c", None, False), ("d", 0.5, True)]
    for word, score, released in offers:
        assert served.offer(table(word), word, score) == released
        assert served.current().first()[0] == ("a" if word != "d" else "d")
