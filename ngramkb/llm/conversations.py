"""Repair the structure of conversations with the fewest changes.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Turns are dealt to tasks by conversation and
sorted within them, so a task reads each conversation as a stream. It carries the
cheapest repair for each role that the kept turns may end in from one Arrow batch to
the next, and keeps four bytes for each turn to trace the best repair back. Turns and
traces of a giant conversation go to an unnamed scratch file of the task, which a
retried task makes anew, so that memory doesn't grow with a conversation.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Added for each turn that stays though its text is cut off.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

# What the kept turns end in, and what may follow: nothing yet, system, user, assistant.
_NOTHING, _SYSTEM, _USER, _REPLY = range(4)
_FOLLOWS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _REPLY}, {"u": _USER})
_EDITS = ("D", "K", "R", "IK", "IR")
# Turns and characters of a conversation that are held in memory before they are written out.
HELD_TURNS = 20_000
HELD_CHARS = 8_000_000

EDIT_COLUMNS = "conv_key string, step long, edit string, fault string, turn string, old_role string, role string, text string"
SUMMARY_COLUMNS = (
    "conv_key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """The ways to treat a turn: (state before, state after, cost, place in _EDITS)."""
    moves = [(state, state, COST[DELETE], 0) for state in range(4)]
    if fault in ("blank", "duplicate"):
        return moves
    more = TRUNCATED_COST if fault == "truncated" else 0
    for state, follows in enumerate(_FOLLOWS):
        for edit, role in ((1, initial), (2, "u"), (2, "a")):
            cost = COST[_EDITS[edit]] + more
            if role in follows:
                moves.append((state, follows[role], cost, edit))
            for added in ROLES:
                if added in follows and role in _FOLLOWS[follows[added]]:
                    moves.append((state, _FOLLOWS[follows[added]][role], cost + COST[INSERT], edit + 2))
    return moves


class _Conversation:
    """The turns read so far, and the cheapest repair that leads to each state.

    Of equally cheap repairs the one whose edits spell the least string wins. As each
    turn ends in a letter other than I, no repair's string begins another's, so their
    order (``rank``) is settled turn by turn.
    """

    def __init__(self, key: str | None) -> None:
        self.key, self.best = key, {_NOTHING: (0, 0)}
        self.turns: list[tuple] = []
        self.trace = bytearray()
        self.chars, self.files = 0, None
        self.parts: list[int] = []

    def add(self, turn: tuple, moves: list[tuple[int, int, int, int]]) -> None:
        found: dict[int, tuple] = {}
        for before, after, cost, edit in moves:
            if before in self.best:
                total, rank = self.best[before]
                way = (total + cost, rank, _EDITS[edit], before, edit)
                if after not in found or way < found[after]:
                    found[after] = way
        order = sorted(found, key=lambda state: found[state][1:3])
        self.best = {state: (found[state][0], rank) for rank, state in enumerate(order)}
        self.trace += bytes(found[s][3] * 8 + found[s][4] if s in found else 0 for s in range(4))
        self.turns.append(turn)
        self.chars += len(turn[-1])
        if len(self.turns) >= HELD_TURNS or self.chars >= HELD_CHARS:
            self._spill()

    def _spill(self) -> None:
        if self.files is None:
            self.files = tempfile.TemporaryFile(), tempfile.TemporaryFile()
        pickle.dump(self.turns, self.files[0], pickle.HIGHEST_PROTOCOL)
        self.files[1].write(self.trace)
        self.parts.append(len(self.turns))
        self.turns, self.trace, self.chars = [], bytearray(), 0

    def _traced(self, state: int) -> Iterator[tuple[list[tuple], bytes]]:
        """The turns with the place in _EDITS of each one's edit, part by part. Going
        back, the edits take the place of the trace's first quarter."""

        def back(trace: bytes) -> bytes:
            nonlocal state
            edits = bytearray(len(trace) // 4)
            for i in range(len(edits) - 1, -1, -1):
                state, edits[i] = divmod(trace[4 * i + state], 8)
            return bytes(edits)

        last = self.turns, back(self.trace)
        if self.files is not None:
            turns, traces = self.files
            end = traces.tell()
            for part in reversed(self.parts):
                end -= 4 * part
                traces.seek(end)
                edits = back(traces.read(4 * part))
                traces.seek(end)
                traces.write(edits)
            turns.seek(0)
            for part in self.parts:
                traces.seek(end)
                yield pickle.load(turns), traces.read(part)
                end += 4 * part
            turns.close()
            traces.close()
        yield last

    def edits(self) -> Iterator[tuple]:
        """Rows of EDIT_COLUMNS."""
        ends = {_NOTHING: 0, _REPLY: 0, _USER: 1, _SYSTEM: 2}
        state = min(self.best, key=lambda s: (self.best[s][0] + COST[INSERT] * ends[s], self.best[s][1]))
        step, kept = 0, None
        after = lambda role: "a" if role == "u" else "u"
        for turns, edits in self._traced(state):
            for (fault, turn, role, text), edit in zip(turns, edits, strict=True):
                for letter in _EDITS[edit]:
                    if letter == INSERT:
                        kept = after(kept)
                        yield self.key, step, INSERT, None, None, None, ROLES[kept], ""
                    elif letter == DELETE:
                        yield self.key, step, DELETE, fault, turn, role, None, None
                    else:
                        kept = role[:1] if letter == KEEP else after(kept)
                        yield self.key, step, letter, fault, turn, role, role if letter == KEEP else ROLES[kept], text
                    step += 1
        for _ in range(ends[state]):
            kept = after(kept)
            yield self.key, step, INSERT, None, None, None, ROLES[kept], ""
            step += 1


def _frames(rows: Iterable[tuple], columns: str) -> Iterator[pd.DataFrame]:
    """Rows gathered into frames of a bounded size."""
    names = [column.split()[0] for column in columns.split(", ")]
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= HELD_TURNS or chars >= HELD_CHARS:
            yield pd.DataFrame(held, columns=names)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def _edit_scripts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        moves, current = {}, None
        for batch in batches:
            for key, *turn in batch.itertuples(index=False, name=None):
                if current is None or key != current.key:
                    if current is not None:
                        yield from current.edits()
                    current = _Conversation(key)
                kind = turn[2][:1], turn[0]
                if kind not in moves:
                    moves[kind] = _moves(*kind)
                current.add(tuple(turn), moves[kind])
        if current is not None:
            yield from current.edits()

    return _frames(rows(), EDIT_COLUMNS)


class _Summary:
    """Counts and hashes of one conversation's edits, fed row by row."""

    def __init__(self, key: str | None) -> None:
        self.key, self.first, self.last, self.turns = key, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.before, self.audit = None, bytearray()
        self.repaired, self.empty = hashlib.sha256(), True

    def add(self, edit: str, fault: str | None, turn: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if turn is not None and int(turn) != self.last:
            self.last = int(turn)
            self.first = self.last if self.first is None else self.first
            self.turns += 1
        if old_role is not None:
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
        if role is not None:
            self.repaired.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest()


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        current = None
        for batch in batches:
            for key, _, *edit in batch.itertuples(index=False, name=None):
                if current is None or key != current.key:
                    if current is not None:
                        yield current.row()
                    current = _Summary(key)
                current.add(*edit)
        if current is not None:
            yield current.row()

    return _frames(rows(), SUMMARY_COLUMNS)


def _last_mark(text: Column) -> Column:
    """The last character that isn't ASCII white space; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))


def faulty_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, dealt by conversation, with each
    one's first ``fault``: ``blank``, ``duplicate`` (role and text stand earlier),
    ``truncated`` (doesn't end in a full stop, exclamation or question mark) or null.

    Null roles and texts become one space. Null turns come first; turns with equal
    numbers are ordered by role and text.
    """
    filled = turns.select(
        F.col("conv_id").cast("string").alias("conv_key"), "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_key")
    in_order = F.col("turn").asc_nulls_first()
    copy = F.row_number().over(Window.partitionBy("conv_key", "role", "text").orderBy(in_order))
    mark = _last_mark(F.col("text"))
    fault = F.when(mark == "", "blank").when(F.col("copy") > 1, "duplicate").when(~mark.isin(".", "!", "?"), "truncated")
    sorted_turns = filled.withColumn("copy", copy).sortWithinPartitions("conv_key", in_order, "role", "text", "copy")
    return sorted_turns.select("conv_key", fault.alias("fault"), F.col("turn").cast("string").alias("turn"), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role,
    text) sound, in order: conv_key (conv_id as a string), step, edit, fault, turn and
    old_role (null for an insertion), role and text (null for a deletion).

    Edits are K (keep), R (give the role user or assistant), D (delete; required for
    blank and duplicate turns) and I (insert a turn without text). Their costs are in
    COST, and truncated turns that stay cost TRUNCATED_COST more. Of equally cheap
    repairs the one whose letters sort first is taken. The rows without deletions are
    the repaired conversation. An empty table has no edits; a null id is one
    conversation. Other columns of ``turns`` are ignored.
    """
    return faulty_turns(turns).mapInPandas(_edit_scripts, EDIT_COLUMNS)


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id in ``conversations`` (conv_id): the faults of its ``turns``
    and a digest of its repair.

    gaps counts turn numbers that are missing between the first and the last; illegal
    counts neighbours whose roles can't follow each other; audit holds the edits'
    letters; repaired_sha256 is the hash of the repaired ``role:text`` lines. An id
    without turns has zeros, an empty audit and the hash of nothing.
    """
    # The edits leave each task in order, so they are summed up as they come.
    found = repair_conversations(turns).mapInPandas(_summaries, SUMMARY_COLUMNS)
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(found, F.col("conv_id").cast("string").eqNullSafe(F.col("conv_key")), "left").drop("conv_key")
    counts = [c for c, kind in joined.dtypes if kind == "bigint" and c != "conv_id"]
    return joined.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
