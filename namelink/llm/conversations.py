"""Repair of conversations whose turns are damaged, by generalised LR parsing.

A sound conversation has an optional system turn, then pairs of a user and an assistant turn, or no
turns at all.  A parser for this grammar reads each conversation and may keep, delete or rerole a
turn and insert an empty one, each at a cost.  Where several edits are possible it follows all of
them: its stacks share their lower parts, and stacks that have become equal merge into the one with
the least cost and, among equals, the first audit in ASCII order.

Repeated turns are marked first, by a sort that can spill.  Then conversations stream through the tasks
in order.  As soon as all stacks agree on the first edits, those are final and their turns are released,
so that even a very long conversation needs little memory: only its open turns and its edits are held.
One task reads a whole conversation, as its hash covers all of its text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
ENDINGS = ".!?"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn costs nothing
#: With any turns to come, no stack ends cheaper than another one by more: at worst that one needs an
#: inserted turn, and a deletion of a system turn that this one could keep, or two inserted turns.
CATCH_UP = max(DELETE, INSERT) + INSERT
OPEN_TURNS = 64  # turns held before edits that all stacks share are released

# The grammar, over the first letters of the roles:
#   Chat -> (nothing) | Lead Turns     Lead -> (nothing) | s     Turns -> Pair | Turns Pair     Pair -> u a
SHIFT = {(0, "s"): 1, (2, "u"): 3, (3, "a"): 4, (5, "u"): 3}
REDUCE = {1: ("Lead", 1), 4: ("Pair", 2), 6: ("Turns", 1), 7: ("Turns", 2)}  # state: rule's symbol and length
GOTO = {(0, "Lead"): 2, (2, "Pair"): 6, (2, "Turns"): 5, (5, "Pair"): 7}
EMPTY = (0, None)  # a stack is its top state and the stack below

REPAIRED = "position long, edit string, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=None)
def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after one more turn; None where the grammar does not allow it."""
    if stack == EMPTY and role == "u":
        stack = (GOTO[0, "Lead"], stack)
    if (stack[0], role) not in SHIFT:
        return None
    stack = (SHIFT[stack[0], role], stack)
    while stack[0] in REDUCE:
        symbol, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


def complete(stack: tuple) -> bool:
    return stack == EMPTY or stack[0] == GOTO[2, "Turns"]


class Repair:
    """One conversation, turn by turn."""

    def __init__(self):
        self.tops = with_inserts({EMPTY: (0, "")})  # per stack: cost, and edits not yet released
        self.open, self.audit, self.last, self.position = deque(), [], "", 0
        self.digest = sha256()
        self.turns, self.before = [None, None, 0], None  # first, last and number of different ones
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        """Read a turn; yields repaired turns that are final."""
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.before = role[:1]
        fault = fault_of(text, repeated)
        if fault:
            self.faults[fault] += 1
        self.open.append((role, text))
        tops, extra = {}, TRUNCATED if fault == "truncated" else 0
        for stack, (cost, audit) in self.tops.items():
            better(tops, stack, cost + DELETE, audit + "D")
            if fault not in ("blank", "duplicate"):
                better(tops, shifted(stack, role[:1]), cost + extra, audit + "K")
                for other in "ua":
                    better(tops, shifted(stack, other), cost + extra + REROLE, audit + "R")
        self.tops = with_inserts(tops)
        if len(self.open) >= OPEN_TURNS:
            hopeless = min(self.tops.values())[0] + CATCH_UP
            self.tops = {stack: top for stack, top in self.tops.items() if top[0] <= hopeless}
            agreed = commonprefix([audit for _, audit in self.tops.values()])
            self.tops = {stack: (cost, audit[len(agreed):]) for stack, (cost, audit) in self.tops.items()}
            yield from self.release(agreed)

    def release(self, edits: str) -> Iterator[tuple]:
        """Carry out ``edits``.  They fix the new roles: only a kept first turn can be the system's."""
        self.audit.append(edits)
        for edit in edits:
            role, text = self.open.popleft() if edit != "I" else ("", "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if self.last == "u" else "user"
            self.digest.update(f"{chr(10) if self.position else ''}{role}:{text}".encode())
            yield self.position, edit, role, text
            self.last, self.position = role[:1], self.position + 1

    def finish(self) -> Iterator[tuple]:
        """The last repaired turns."""
        self.cost, edits = min(top for stack, top in self.tops.items() if complete(stack))
        yield from self.release(edits)

    def report(self) -> tuple:
        first, last, different = self.turns
        gaps = 0 if first is None else last - first + 1 - different
        return gaps, *self.faults.values(), self.cost, "".join(self.audit), self.digest.hexdigest()


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn."""
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    return "duplicate" if repeated else None if said[-1] in ENDINGS else "truncated"


def better(tops: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    """Merge a stack into ``tops``; equal stacks keep the least (cost, audit)."""
    if stack is None or stack in tops and tops[stack] <= (cost, audit):
        return False
    tops[stack] = cost, audit
    return True


def with_inserts(tops: dict) -> dict:
    """``tops`` and all stacks that inserted turns lead to."""
    changed = list(tops)
    while changed:
        stack = changed.pop()
        cost, audit = tops[stack]
        changed += [new for role in "ua" if better(tops, new := shifted(stack, role), cost + INSERT, audit + "I")]
    return tops


def _repaired(names: list[str], turns: bool):
    """Repairs sorted conversations; returns their turns, or one report for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, repair, kind = None, None, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names=names)

        for batch in batches:
            kind, out = batch.column(0).type, []
            for now, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or now != key:
                    if repair:
                        out += ended(key, repair, turns)
                    key, repair = now, Repair()
                final = [(key, *row) for row in repair.add(*row)]
                out += final if turns else []
            if out:
                yield batch_of(out)
        if repair and (out := ended(key, repair, turns)):
            yield batch_of(out)
    return run


def ended(key, repair: Repair, turns: bool) -> list[tuple]:
    last = [(key, *row) for row in repair.finish()]
    return last if turns else [(key, *repair.report())]


def _run(conversations: DataFrame, turns: bool, key: str, turn: str, role: str, text: str) -> DataFrame:
    rows = conversations.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                                *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name)
                                  for c, name in ((role, "role"), (text, "text"))])
    same = Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    columns = f"{key} {rows.schema['key'].dataType.simpleString()}, {REPAIRED if turns else REPORT}"
    names = [c.split()[0] for c in columns.split(", ")]
    return (rows.repartition("key").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
            .mapInArrow(_repaired(names, turns), columns))


def repair(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired conversations, one row for each turn that is left or new: the conversation's key,
    ``position`` from 0, the ``edit`` that made it (K kept, R another role, I inserted), ``role``
    and ``text``.

    Turns are read in the order of ``turn``, nulls first, then role and text.  Blank turns and
    repeats of an earlier turn are always deleted.  A null role or text counts as one space, which
    makes the turn a blank one or one without a valid role.  Rows with a null key form one
    conversation.  A conversation may lose all its turns and then has no rows.  Other columns are
    ignored.
    """
    return _run(conversations, True, key, turn, role, text)


def report(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row for each conversation: turn numbers missing between the first and the last (``gaps``),
    turns by their first fault (``blank``, ``duplicate``, ``truncated``: no closing mark),
    neighbours whose roles cannot follow one another (``illegal``), and the repair: its ``cost``,
    its edits in order (``audit``: D, I, K, R) and ``repaired_sha256``, the hash of the lines
    ``role:text``.  Odd rows are treated as in :func:`repair`.
    """
    return _run(conversations, False, key, turn, role, text)
