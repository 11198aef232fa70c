from __future__ import annotations

import re

from ngramkb.llm.personal_data import find_personal_data

# All addresses and numbers here are made up for the test.
TEXTS = [
    None, "", "no data", "é mail to a.b@c.example.org_x@y.zz or +1 (555) 010-2030.",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "at 10.0.0.255 but not 10.0.0.256.1.2.3.4",
    "GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "x@" * 3000 + "y.zz", "1 2 " * 20000, "a" * 100000,
    " ".join(f"u{i}@h.example" for i in range(700)),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def _brute(text: str) -> list[tuple]:
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        # A run of one character class costs a plain search its length squared.
        for m in re.finditer(pattern, text) if len(set(text)) > 1 else ():
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                out.append((m.start(), order, kind, m.end()))
    return sorted(out)


def test_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = {r.doc_id: r.personal_data for r in find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [(s.start, s.order, s.kind, s.end) for s in got[i] if s.kind != "iban"] == _brute(text or ""), i
        assert all(s.match == text[s.start : s.end] for s in got[i])
    assert [s.start for s in got[6] if s.kind == "iban"] == [0]
    assert got[4][0].score > 0.8


def test_account_numbers_end_by_country_and_own_columns_stay(spark):
    text = "BE68 5390 0754 7034 BANK, BE68539007547034X, NO93 8601 1117 947 AND MT84 MALT 0110 0001 2345 MTLC AST0 01S"
    found = find_personal_data(spark.createDataFrame([(text, 5)], "text string, _email int")).first()
    assert found._email == 5
    assert [s.match for s in found.personal_data if s.kind == "iban"] == ["BE68 5390 0754 7034", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0
