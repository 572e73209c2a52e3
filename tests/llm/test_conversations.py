"""All turns here are made up for the tests."""

import functools
import hashlib
import itertools
import random
import re

import pytest

from namelink.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, edit string, position int"


@functools.cache
def additions(slots, most):
    """All ways to put up to ``most`` new turns into ``slots`` places."""
    if not slots:
        return [()]
    return [(new, *rest) for n in range(most + 1) for new in itertools.product(("user", "assistant"), repeat=n)
            for rest in additions(slots - 1, most - n)]


def cheapest(rows, most_inserts=3):
    """Brute force: all edits of ``rows``, each (role, text, fault); the least (cost, audit) and its turns."""
    best = None
    choices = [[("D", 3, None)] + ([] if fault in ("blank", "duplicate") else
               [("K", fault == "truncated", (role, text))] +
               [("R", 2 + (fault == "truncated"), (new, text)) for new in ("user", "assistant")])
               for role, text, fault in rows]
    for edits in itertools.product(*choices):
        for added in additions(len(rows) + 1, most_inserts):
            out, audit, cost = [], "", 0
            for i, new in enumerate(added):
                out += [(role, "") for role in new]
                audit, cost = audit + "I" * len(new), cost + 2 * len(new)
                if i < len(edits):
                    audit, cost = audit + edits[i][0], cost + edits[i][1]
                    out += [edits[i][2]] if edits[i][2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        role, text = role or " ", " " if text is None else text
        said = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen else
                 None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(1)
    chats = {0: [("system", "Be kind."), ("user", "Hi."), ("tool", "x")]}
    for i in range(1, 90):
        chats[i] = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                     rng.choice(["Yes.", "No!", "Why", " ", None, "a b?", "so\n", "Well.\t"])) for _ in range(rng.randrange(1, 4))]
    df = spark.createDataFrame([(c, t, *row, "x", 1) for c, rows in chats.items() for t, row in enumerate(rows)], SCHEMA)
    turns = {}
    for r in cv.repair(df).orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    reports = cv.report(df).collect()
    assert len(reports) == len(chats)
    for r in reports:
        rows = faults(chats[r.conv_id])
        cost, audit, out = cheapest(rows)
        assert (r.cost, r.audit, turns.get(r.conv_id, [])) == (cost, audit, out), chats[r.conv_id]
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [sum(x[2] == f for x in rows) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_long_conversations_release_their_turns():
    repair, rng = cv.Repair(), random.Random(2)
    rows = [("system", "Go.")] + [(rng.choice(["user", "assistant"]), f"{i}.") for i in range(5000)]
    out, most = [], 0
    for i, row in enumerate(rows):
        out += repair.add(i, *row, False)
        most = max(most, len(repair.open))
    out += repair.finish()
    assert most <= 2 * cv.OPEN_TURNS
    assert re.fullmatch("s(ua)+", "".join(role[0] for _, _, role, _ in out))
    # Held to the end, the edits are the same.
    late, cv.OPEN_TURNS = cv.OPEN_TURNS, 10_000
    try:
        whole = cv.Repair()
        assert not [x for i, row in enumerate(rows) for x in whole.add(i, *row, False)]
        assert list(whole.finish()) == out and whole.report() == repair.report()
    finally:
        cv.OPEN_TURNS = late


@pytest.mark.parametrize("turns, gaps", [([None, None], 0), ([3, 3, 7], 3), ([None, 5], 0), ([9, 1], 7)])
def test_gaps(spark, turns, gaps):
    df = spark.createDataFrame([(None, t, "user", f"{i}.", "x", 1) for i, t in enumerate(turns)], SCHEMA)
    assert [(r.conv_id, r.gaps) for r in cv.report(df).collect()] == [(None, gaps)]


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert cv.report(df).count() == cv.repair(df).count() == 0
