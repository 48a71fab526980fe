"""Conversation repair against a search through all edits. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from finpanel.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost double"


def sound(roles: str) -> bool:
    roles = roles.removeprefix("s") if len(roles) > 1 else roles
    return roles == "ua" * (len(roles) // 2)


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """By trying every edit of every row (role, text), with up to two insertions before each and at the end."""
    faults, seen = [], set()
    for row in rows:
        last = row[1].rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append(3 if not last or row in seen else int(last not in ".!?"))
        seen.add(row)
    best = None
    own = [[("D", 3, None)] + ([] if f == 3 else [("K", f, row), *(("R", 2 + f, (r, row[1])) for r in ("user", "assistant"))])
           for row, f in zip(rows, faults)]
    inserts = [[], *([(r, "")] for r in ("user", "assistant")), [("user", ""), ("assistant", "")], [("assistant", ""), ("user", "")]]
    for edits in itertools.product(*own):
        base = sum(e[1] for e in edits)
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost = base + 2 * sum(map(len, added))
            if best and cost > best[0]:
                continue
            audit = "".join("I" * len(x) + e[0] for x, e in zip(added, edits)) + "I" * len(added[-1])
            out = [r for x, e in zip(added, [*edits, ("", 0, None)]) for r in (*x, *([e[2]] if e[2] else []))]
            if sound("".join(r[0][:1] for r in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


@pytest.mark.parametrize("bits", [0, 1, 10])
def test_repairs_equal_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "STRETCH_BITS", bits)
    rng = random.Random(4)
    conversations = {}
    for i in range(60):
        conversations[i if i else None] = [
            (rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice([f"Text {t}.", f"Text {t}!", f"cut off {t}", " ", "Again."]))
            for t in range(rng.randint(1, 4))
        ]
    rows = [(i, t, *row, 0.5) for i, found in conversations.items() for t, row in enumerate(found)]
    rng.shuffle(rows)
    found = repair.Repair(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: (r.cost, r.audit) for r in found.report().collect()}
    digests = {r.conv_id: r.sha256 for r in repair.digests(found.repaired()).collect()}
    for i, own in conversations.items():
        cost, audit, out = cheapest(own)
        assert report[i] == (cost, audit), own
        assert digests.get(i) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)


def test_faults_are_counted(spark):
    rows = [
        (1, None, "user", "Hello.", 0.0), (1, 2, "user", "Hello.", 0.0), (1, 5, "assistant", None, 0.0), (1, 5, None, "cut", 0.0),
        (2, None, None, None, None),
    ]
    got = {r.conv_id: tuple(r)[1:6] for r in repair.Repair(spark.createDataFrame(rows, SCHEMA)).report().collect()}
    assert got == {1: (2, 1, 1, 1, 3), 2: (0, 1, 0, 0, 0)}


def test_long_conversations_span_stretches(spark, monkeypatch):
    monkeypatch.setattr(repair, "STRETCH_BITS", 4)
    rows = [(7, t, "user" if t % 2 == 0 or t == 501 else "assistant", f"Turn {t}.", 0.0) for t in range(1000)]
    found = repair.Repair(spark.createDataFrame(rows, SCHEMA))
    report = found.report().first()
    assert (report.cost, report.audit) == (2, "K" * 501 + "R" + "K" * 498)
    assert [r.role for r in found.repaired().orderBy("uid", "step").collect()] == ["user", "assistant"] * 500


def test_no_conversations(spark):
    found = repair.Repair(spark.createDataFrame([], SCHEMA))
    assert found.report().isEmpty() and repair.digests(found.repaired()).isEmpty()
