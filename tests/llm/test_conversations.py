from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from ngramkb.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
BEGINS_SOUND = re.compile(r"s?(ua)*u?")
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Cost, edits and repaired lines by trying every edit of every turn."""

    @functools.cache
    def rest(i: int, roles: str, inserts: int) -> list[tuple[int, str, tuple]]:
        if not BEGINS_SOUND.fullmatch(roles):
            return []
        out = [(0, "", ())] if i == len(turns) and SOUND.fullmatch(roles) else []
        if inserts < 2:
            out += [(c + 5, "I" + e, ((name, ""), *t)) for name in ("user", "assistant") for c, e, t in rest(i, roles + name[0], inserts + 1)]
        if i < len(turns):
            role, text, fault = turns[i]
            out += [(c + 2, "D" + e, t) for c, e, t in rest(i + 1, roles, 0)]
            if fault not in ("blank", "duplicate"):
                for cost, edit, name in ((0, "K", role), (1, "R", "user"), (1, "R", "assistant")):
                    cost += 5 * (fault == "truncated")
                    out += [(c + cost, edit + e, ((name, text), *t)) for c, e, t in rest(i + 1, roles + name[0], 0)]
        return [min(out, key=lambda x: x[:2])] if out else []

    cost, edits, lines = rest(0, "", 0)[0]
    return cost, edits, "\n".join(f"{role}:{text}" for role, text in lines)


def expected(rows: list[tuple]) -> tuple:
    """The summary of one conversation's rows, by brute force."""
    rows = sorted(((t is not None, t or 0, r or " ", x or " ") for _, t, r, x in rows))
    seen, turns = set(), []
    for *_, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else None if marks[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for known, t, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = "".join(role[0] for role, *_ in turns)
    illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    cost, edits, lines = cheapest(turns)
    faults = [sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, edits, hashlib.sha256(lines.encode()).hexdigest()


@pytest.mark.parametrize("held", [20_000, 3])
def test_repairs_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(conversations, "HELD_TURNS", held)
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "cut off", "", None, "One.\n", "Two? ", " \t", "é"]  # made up for the test
    rows = [
        (i if i else None, rng.choice([None, *range(-2, 9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
        for i in range(150) for _ in range(rng.randrange(1, 8))
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], f"{SCHEMA}, audit string")
    ids = table.select("conv_id").union(spark.range(900, 901))
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_summaries(table, ids).collect()}
    assert got.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {i: expected([r for r in rows if r[0] == i]) for i in {r[0] for r in rows}}


def test_edits_hold_the_repaired_conversation(spark):
    rows = [(1, 1, "user", "Hello."), (1, 2, "user", "Anyone?"), (1, 3, "assistant", "x" * 100_000 + "."), (1, 4, "assistant", " ")]
    edits = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert "".join(e.edit for e in edits) == "DKKD"
    assert [(e.role, len(e.text)) for e in edits if e.edit != "D"] == [("user", 7), ("assistant", 100_001)]
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_conversations(empty).count() == 0
    assert conversations.repair_summaries(empty, empty).count() == 0
