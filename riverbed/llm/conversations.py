"""Repair of the turn structure of conversations by the cheapest edits.

A conversation is sound if it is empty or an optional system turn followed by pairs of a user's and an
assistant's turn.  Turns go by the first letter of their role: s, u or a.  Each turn is kept (K), given
the role that its place asks for (R) or deleted (D), and an empty turn can be inserted (I) anywhere.  Blank
turns and those that repeat an earlier turn of their conversation must go, and a truncated turn that
stays has a price.  Of the cheapest edits, the ones whose letters come first in ASCII order are taken.

The turns of a conversation stream through a Viterbi search, whose states say what the last turn of the
repaired conversation is.  Its backpointers form a tree in which every step counts those that refer to
it.  As soon as all survivors share an ancestor the edits up to it are settled, leave the search and free
their turns.  So a task holds the turns whose edits are still open and not whole conversations.  Equally
cheap survivors are compared by all their open edits.  A rank stands for those of earlier turns, which
is exact, as the edits up to one turn are never the beginning of other edits up to it.

Turns are taken by their number, those without one first; turns that share a number go by role and text.  A
null text is blank, and a null role has no letter.  Turns without a conversation id make up one conversation.
An empty table has no edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5

# A survivor that costs more than another by this much can't win: two insertions and a deletion turn the best end of
# one into an end of any other.
HOPELESS = 2 * COSTS["I"] + COSTS["D"]

# The state is the role letter of the last repaired turn, "" at the beginning. Each may be followed by these.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def fault_of(text: str | None, repeated: bool) -> str:
    """The first fault of a turn: blank, duplicate, truncated or none ("")."""
    words = (text or "").rstrip(SPACES)
    return "blank" if not words else "duplicate" if repeated else "" if words.endswith(ENDINGS) else "truncated"


def place(state: str) -> str:
    """The role letter that an inserted turn, or one with a new role, takes after ``state``."""
    return FOLLOWING[state][-1]


@lru_cache(None)
def moves(letter: str, fault: str) -> tuple[tuple[str, str, int, str], ...]:
    """The best edits of a turn, insertions before it included, for each pair of states: from, to, cost, letters."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for state, inserted, edit in product(FOLLOWING, range(3), "DKR"):
        reached = state
        for _ in range(inserted):
            reached = place(reached)
        cost = inserted * COSTS["I"] + COSTS[edit]
        if edit != "D":
            role = letter if edit == "K" else place(reached)
            if fault in ("blank", "duplicate") or not role or role not in FOLLOWING[reached]:
                continue
            reached, cost = role, cost + TRUNCATED_COST * (fault == "truncated")
        best[state, reached] = min(best.get((state, reached), (cost, "~")), (cost, "I" * inserted + edit))
    return tuple((*ends, *edits) for ends, edits in best.items())


class Step:
    """One turn's edits on the way of a survivor; ``later`` holds the steps that refer to it."""

    __slots__ = ("before", "later", "edits", "turn")

    def __init__(self, before: Step | None = None, edits: str = "", turn: tuple = ()):
        self.before, self.edits, self.turn, self.later = before, edits, turn, set()
        if before is not None:
            before.later.add(self)


class Repair:
    """The search over one conversation, turn by turn; edits come out in order as soon as they are settled."""

    def __init__(self):
        self.settled = Step()
        self.survivors = {"": (0, 0, self.settled)}

    def add(self, turn: tuple, letter: str, fault: str) -> Iterator[tuple[str, tuple]]:
        """Take in the next turn, and give the edits that it settles with their turns."""
        found: dict[str, tuple] = {}
        for state, to, cost, edits in moves(letter, fault):
            if state in self.survivors:
                spent, rank, step = self.survivors[state]
                way = (spent + cost, rank, edits, step)
                if to not in found or way[:3] < found[to][:3]:
                    found[to] = way
        limit = min(way[0] for way in found.values()) + HOPELESS
        found = {state: way for state, way in found.items() if way[0] <= limit}
        ranks = {order: n for n, order in enumerate(sorted({way[1:3] for way in found.values()}))}
        left = [step for _, _, step in self.survivors.values()]
        self.survivors = {state: (cost, ranks[rank, edits], Step(step, edits, turn))
                          for state, (cost, rank, edits, step) in found.items()}
        for step in left:
            self._release(step)
        return self._settle()

    @staticmethod
    def _release(step: Step) -> None:
        """Take a step that nothing refers to out of the tree, and those before it that only led there."""
        while not step.later and step.before is not None:
            step.before.later.discard(step)
            step = step.before

    def _settle(self) -> Iterator[tuple[str, tuple]]:
        while len(self.settled.later) == 1:
            self.settled, = self.settled.later
            self.settled.before = None
            yield self.settled.edits, self.settled.turn

    def finish(self) -> Iterator[tuple[str, tuple]]:
        """Settle the rest: the cheapest survivor with the insertions that a sound end still needs."""
        ends = []
        for state, (cost, rank, step) in self.survivors.items():
            added = 0
            while state not in SOUND_ENDS:
                state, added = place(state), added + 1
            ends.append((cost + added * COSTS["I"], rank, added, step))
        _, _, added, last = min(ends, key=lambda end: end[:3])
        for _, _, _, step in ends:
            if step is not last:
                self._release(step)
        yield from self._settle()
        yield "I" * added, ()


class Repaired:
    """Turns settled edits into rows: edit, turn, fault, the role before, and role and text after the edit."""

    def __init__(self):
        self.state = ""

    def rows(self, settled: Iterable[tuple[str, tuple]]) -> Iterator[tuple]:
        for edits, row in settled:
            for edit in edits:
                if edit == "D":
                    yield edit, *row[:3], None, None
                    continue
                kept = edit == "K"
                self.state = row[2][0] if kept else place(self.state)
                role = row[2] if kept else ROLES[self.state]
                yield (edit, None, None, None, role, "") if edit == "I" else (edit, *row[:3], role, row[3])


def repair_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of edits for conversations whose turns follow each other in order, about as many at a time as came in."""
    current, repair, repaired, rows = None, None, None, []
    for batch in batches:
        for conversation, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conversation != current:
                if repair is not None:
                    rows += ((current, *row) for row in repaired.rows(repair.finish()))
                current, repair, repaired = conversation, Repair(), Repaired()
            fault = fault_of(text, repeated)
            settled = repair.add((turn, fault, role, text), (role or "")[:1], fault)
            rows += ((current, *row) for row in repaired.rows(settled))
        yield rows
        rows = []
    if repair is not None:
        yield [(current, *row) for row in repaired.rows(repair.finish())]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), one row per edit.

    ``edit`` is K, R, D or I.  ``turn``, ``fault`` and ``was`` (the role) describe the turn as it was, ``role`` and
    ``text`` as it is now; they are null where there is no such turn.  The rows of a conversation lie in order within
    one partition.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = (turns.select("conv_id", "turn", "role", "text", (F.row_number().over(same) > 1).alias("repeated"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    schema = T.StructType([
        T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("edit", T.StringType()),
        T.StructField("turn", turns.schema["turn"].dataType), *[T.StructField(name, T.StringType())
                                                              for name in ("fault", "was", "role", "text")]])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        for rows in repair_in_order(batches):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
                    zip(*rows), to_arrow_schema(schema))], schema.names)

    return ordered.mapInArrow(edits, schema)


class Summary:
    """What one conversation was like and what its repair did, gathered edit by edit."""

    def __init__(self):
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit, self.hash, self.empty = [], hashlib.sha256(), True

    def add(self, edit: str, turn: int | None, fault: str | None, was: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "I":
            letter = (was or "")[:1]
            self.illegal += self.before is not None and self.before + letter not in ("su", "ua", "au")
            self.before = letter
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if edit != "D":
            self.hash.update(("" if self.empty else "\n").encode() + f"{role}:{text or ''}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


SUMMARY = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
           "audit": "string", "repaired_sha256": "string"}


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the edits' cost and letters, and a digest.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles can't follow each other.  The
    digest is that of all repaired turns as ``role:text`` lines.  Edits are summed up as they stream by.
    """
    conv_type = edits.schema["conv_id"].dataType.simpleString()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            done = []
            for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conversation != current:
                    if summary is not None:
                        done.append((current, *summary.row()))
                    current, summary = conversation, Summary()
                summary.add(*edit)
            if done:
                yield as_batch(done, batch.schema.types[0])
        if summary is not None:
            yield as_batch([(current, *summary.row())], batch.schema.types[0])

    def as_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        types = [conv_type, *[pa.int64() if kind == "long" else pa.string() for kind in SUMMARY.values()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", *SUMMARY])

    return edits.mapInArrow(summaries, ", ".join([f"conv_id {conv_type}", *[f"{n} {t}" for n, t in SUMMARY.items()]]))


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``summarise_repairs`` for every conv_id of ``conversations``; one without turns needs no repair."""
    found = summarise_repairs(repair_conversations(turns)).withColumnRenamed("conv_id", "repaired_id")
    every = conversations.select("conv_id").distinct()
    nothing = {name: F.lit(0) if kind == "long" else F.lit("") for name, kind in SUMMARY.items()}
    nothing["repaired_sha256"] = F.sha2(F.lit(b""), 256)
    return (every.join(found, every["conv_id"].eqNullSafe(found["repaired_id"]), "left")
            .select("conv_id", *[F.coalesce(name, nothing[name]).alias(name) for name in SUMMARY]))
