"""Cleaning, splitting and line validation on hand-made rows, odd ones included."""

from __future__ import annotations

import pytest

from ngramkb.functions import text
from ngramkb.operators import records
from ngramkb.operators.context import split_context

# input, cleaned, (w1, w2, w3), is_trigram
CLEANING = [
    ("a, b! c?", "a b c", ("a", "b", "c"), True),
    ("R&D e.g. co-op", "R&D e.g. co-op", ("R&D", "e.g.", "co-op"), True),
    ("It's A_b C", "Its Ab C", ("Its", "Ab", "C"), True),
    ("v0.5 b c", "v. b c", ("v.", "b", "c"), True),
    ("x\xb2 \N{ARABIC-INDIC DIGIT THREE} z", "x\xb2 \N{ARABIC-INDIC DIGIT THREE} z",
     ("x\xb2", "\N{ARABIC-INDIC DIGIT THREE}", "z"), True),
    ("e\N{COMBINING ACUTE ACCENT} \xe9 z", "e \xe9 z", ("e", "\xe9", "z"), True),
    ("a\N{HEBREW POINT QAMATS} b\N{HEBREW PUNCTUATION MAQAF}c d", "a bc d", ("a", "bc", "d"), True),
    ("a\xa0b c d", "a\xa0b c d", ("a\xa0b", "c", "d"), True),
    ("a 1984 c", "a  c", ("a", "c", ""), False),
    ("? b c", " b c", ("", "b", "c"), False),
    ("a b ?", "a b ", ("a", "b", ""), False),
    ("a 1 2", "a  ", ("a", "", ""), False),
    ("1 2 3", "  ", ("", "", ""), False),
    ("!!!", "", ("", "", ""), False),
    ("קפה\N{HEBREW PUNCTUATION GERSHAYIM} שחור חזק", "קפה שחור חזק", ("קפה", "שחור", "חזק"), True),
]


def test_cleaning_and_context(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING], "raw string")
    cleaned = df.select("raw", text.clean("raw").alias("ngram"))
    rows = {r["raw"]: r for r in split_context(cleaned).collect()}
    for raw, clean, words, tri in CLEANING:
        r = rows[raw]
        assert r["ngram"] == clean, raw
        assert (r["w1"], r["w2"], r["w3"]) == words, raw
        assert r["is_trigram"] is tri, raw


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING], "raw string")
    once = df.select(text.clean("raw").alias("c"))
    twice = once.select("c", text.clean("c").alias("cc"))
    assert all(r["c"] == r["cc"] for r in twice.collect())


def test_split_parts(spark):
    cases = [("a\tb  c", 3), ("a b c d", 4), ("", 0), (" \t ", 0), (" a", 2), ("a\x0bb\x0cc\rd", 4)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ngram string")
    got = {r["ngram"]: r["n_parts"] for r in split_context(df).collect()}
    assert got == dict(cases)


# line, reason (None = valid), occurrences. Made-up damaged lines.
LINES = [
    ("a b c\t2000\t5\t1\t1", None, 5),
    ("a b c\t2000", "too_few_fields", None),
    ("", "too_few_fields", None),
    ("a b c\t2000\tx", "bad_count", None),
    ("a b c\t2000\t 5", "bad_count", None),
    ("a b c\t2000\t5\r", "bad_count", None),
    ("a b c\t2000\t5.0\t1\t1", "bad_count", None),
    ("a b c\t2000\t99999999999999999999", "bad_count", None),
    ("a b c\t2000\t\t1", "bad_count", None),
    ("a b c\tjunk\t5\t1\t1", None, 5),
    ("a b c\t2000\t+007", None, 7),
    ("a b c\t2000\t-3", None, -3),
    ("a b c\t2000\t9223372036854775807", None, 9223372036854775807),
    ("a b c\t20x0\t4\textra\tfields\tmore", None, 4),
]


def test_line_validation(spark):
    df = spark.createDataFrame([(i, ln) for i, (ln, _, _) in enumerate(LINES)], "key bigint, line string")
    parsed = {r["key"]: r for r in records.with_parsed_fields(df).collect()}
    for i, (line, reason, occ) in enumerate(LINES):
        assert parsed[i]["reason"] == reason, line
        if reason is None:
            assert parsed[i]["occurrences"] == occ, line


def test_fields_of_a_line(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in [*LINES, ("\t\t\t", None, None), ("\ta", None, None)]], "line string")
    for row in df.select("line", *(text.line_field("line", i).alias(f"f{i}") for i in range(4))).collect():
        fields = row["line"].split("\t")
        assert [row[f"f{i}"] for i in range(4)] == [*fields, None, None, None][:4]


def test_year_is_four_digits_or_null(spark):
    df = spark.createDataFrame(
        [(1, "a b c\t1999\t1"), (2, "a b c\t99\t1"), (3, "a b c\t2k01\t1")], "key bigint, line string"
    )
    years = {r["key"]: r["year"] for r in records.parse_ngram_records(df).collect()}
    assert years == {1: 1999, 2: None, 3: None}


def test_quarantine_keeps_one_row_per_key(spark):
    rows = [(1, "bad", "s1", None), (1, "bad", "s1", None), (2, "a b c\t2000\t1", "s1", None), (3, "x\t1\ty", "s2", None)]
    df = spark.createDataFrame(rows, "key bigint, line string, shard string, loaded_at timestamp")
    got = sorted((r["key"], r["reason"]) for r in records.quarantine(df).collect())
    assert got == [(1, "too_few_fields"), (3, "bad_count")]


@pytest.mark.parametrize("value", ["0", "-0", "+1", "0007"])
def test_count_forms_accepted(spark, value):
    df = spark.createDataFrame([(1, f"a b c\t2000\t{value}")], "key bigint, line string")
    assert records.parse_ngram_records(df).count() == 1
