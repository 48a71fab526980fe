"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty or has user and assistant in turn, perhaps after one system
row, and no blank, repeated or cut-off texts. Each row can be kept, given another role or
deleted, and rows with an empty text can be inserted. What this costs is a path through a
lattice of rows and roles. Two Dijkstra searches, one from either end, meet in the middle,
and among the paths that cost least the one with the smallest audit is taken.

Rows are sorted once over the whole table and cut into stretches of bounded length. Each
stretch is searched on its own, from every role state it can begin with to every state it can
end with, and the stretches of a conversation are then joined like links of a chain. So a
conversation of any length is searched by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window as W, functions as F

from finpanel.llm.scratch import written
from finpanel.operators.joins import null_safe_join

RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Rows of a stretch, as a power of two.
STRETCH_BITS = 10

#: States of a conversation so far: nothing, after a system row, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
_NEXT = {
    START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER},
}
_TURN = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_ROLES = {"u": "user", "a": "assistant"}

#: Faults of a row as they appear in a stretch's code, behind the role's first letter.
SOUND, TRUNCATED, DUPLICATE, BLANK = "0123"


def _edits(code: str, i: int, state: int) -> list[tuple[int, int, int, str]]:
    """(row, state, cost, letter) of every edit possible at row ``i`` in ``state``."""
    turn = _NEXT[state][_TURN[state]]
    out = [(i, turn, INSERT, "I")]
    if 2 * i < len(code):
        initial, fault = code[2 * i], code[2 * i + 1]
        out.append((i + 1, state, DELETE, "D"))
        if fault in (SOUND, TRUNCATED):
            cost = CUT_OFF * (fault == TRUNCATED)
            out.append((i + 1, turn, RETYPE + cost, "R"))
            if initial in _NEXT[state]:
                out.append((i + 1, _NEXT[state][initial], cost, "K"))
    return out


def cheapest(code: str, entry: int, exits: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and least audit of the cheapest edits from state ``entry`` to one of ``exits``.

    ``code`` has two characters for each row: the role's first letter and the fault. None if
    no edits lead there. Labels are settled in order of cost, then row, so a free step never
    leads back to a settled one.
    """
    n = len(code) // 2
    ahead: dict[tuple[int, int], tuple[int, str]] = {}
    behind: dict[tuple[int, int], tuple[int, str]] = {}
    forward, reverse = [(0, 0, "", entry)], [(0, -n, "", state) for state in exits]
    into: dict[tuple[int, int], list[tuple[int, int, int, str]]] = {}
    read: set[int] = set()
    best = None

    def sources(i: int, state: int) -> list[tuple[int, int, int, str]]:
        """Edits that lead to ``state`` before row ``i``."""
        for row in (i - 1, i):
            if row >= 0 and row not in read:
                read.add(row)
                for start in _NEXT:
                    for to, after, cost, letter in _edits(code, row, start):
                        into.setdefault((to, after), []).append((row, start, cost, letter))
        return into.get((i, state), [])

    def crossing(cost: int) -> None:
        nonlocal best
        best = cost if best is None else min(best, cost)

    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best):
        if len(behind) < len(exits):
            side = reverse
        else:
            side = forward if not ahead or forward[0][0] <= reverse[0][0] else reverse
        cost, i, audit, state = heappop(side)
        if side is forward:
            if (i, state) in ahead:
                continue
            ahead[i, state] = cost, audit
            if (i, state) in behind:
                crossing(cost + behind[i, state][0])
            for to, after, more, letter in _edits(code, i, state):
                if (to, after) in behind:
                    crossing(cost + more + behind[to, after][0])
                if (to, after) not in ahead:
                    heappush(forward, (cost + more, to, audit + letter, after))
        else:
            i = -i
            if (i, state) in behind:
                continue
            behind[i, state] = cost, audit
            if (i, state) in ahead:
                crossing(cost + ahead[i, state][0])
            for row, start, more, letter in sources(i, state):
                if (row, start) in ahead:
                    crossing(cost + more + ahead[row, start][0])
                if (row, start) not in behind:
                    heappush(reverse, (cost + more, -row, letter + audit, start))
    if best is None:
        return None
    audits = []
    for (i, state), (cost, audit) in ahead.items():
        if (i, state) in behind and cost + behind[i, state][0] == best:
            audits.append(audit + behind[i, state][1])
        for to, after, more, letter in _edits(code, i, state):
            if (to, after) in behind and cost + more + behind[to, after][0] == best:
                audits.append(audit + letter + behind[to, after][1])
    return best, min(audits)


#: Ways through the stretches seen last in a task; short conversations are often alike.
_known: dict[tuple[str, bool, bool], list[tuple[int, int, int, str]]] = {}


def _links(code: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """(entry, exit, cost, audit) for every way through a stretch."""
    if (code, first, last) in _known:
        return _known[code, first, last]
    if len(_known) > 50_000:
        _known.clear()
    _known[code, first, last] = out = []
    for entry in (START,) if first else _NEXT:
        for exits in (ENDS,) if last else [(state,) for state in _NEXT]:
            if found := cheapest(code, entry, exits):
                out.append((entry, exits[0], *found))
    return out


def _chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the stretches of each conversation, which arrive in order, into its cheapest repair."""
    ways: dict[int, tuple[int, str, tuple | None]] = {}
    for batch in batches:
        out = []
        for stretch, first, last, links in zip(batch["stretch"], batch["first"], batch["last"], batch["links"]):
            before = {START: (0, "", None)} if first else ways
            ways = {}
            for link in links:
                entry, to, cost, audit = link["entry"], link["exit"], link["cost"], link["audit"]
                if entry in before:
                    spent, so_far, chain = before[entry]
                    way = spent + cost, so_far + audit, (chain, stretch, entry, cost, audit)
                    if to not in ways or way[:2] < ways[to][:2]:
                        ways[to] = way
            if last:
                chain = min(ways.values(), key=lambda way: way[:2])[2]
                while chain:
                    chain, *row = chain
                    out.append(row)
        yield pd.DataFrame(out, columns=["stretch", "entry", "cost", "audit"])


def _steps(entry: int, audit: str, code: str) -> list[tuple[int, int, str, str | None]]:
    """(row, step, edit, new role) of each edit of a stretch; an insertion belongs to the row it stands before."""
    state, i, out = entry, 0, []
    for step, letter in enumerate(audit):
        role = code[2 * i] if letter == "K" else _TURN[state]
        out.append((min(i, len(code) // 2 - 1), step, letter, None if letter in "KD" else _ROLES[role]))
        state = state if letter == "D" else _NEXT[state][role]
        i += letter != "I"
    return out


class Repair:
    """The repair of every conversation of a table with conv_id, turn, role and text.

    Rows are taken by turn, null first, then by role and text. A null text is blank. A null
    role or one that doesn't begin with s, u or a can't be kept. Rows with a null conv_id
    form one conversation. Other columns are ignored.
    """

    def __init__(self, conversations: DataFrame):
        order = ["conv_id", "turn", "role", "text"]
        rows = conversations.select(*order).withColumn("_row", F.monotonically_increasing_id())
        rows = rows.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
        self.rows = written(rows.withColumn("uid", F.monotonically_increasing_id()))

        end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
        letter = F.substring("role", 1, 1)
        narrow = self.rows.select(
            "uid", "conv_id", "turn", F.xxhash64("role", "text").alias("said"), (end == "").alias("blank"),
            F.substring(end, -1, 1).isin(".", "!", "?").alias("ended"),
            F.when(letter.isin("s", "u", "a"), letter).otherwise("-").alias("initial"),
        )
        first = narrow.groupBy("conv_id", "said").agg(F.min("uid").alias("said_first"))
        fault = (
            F.when(F.col("blank"), BLANK).when(F.col("uid") > F.col("said_first"), DUPLICATE)
            .when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
        )
        coded = null_safe_join(narrow, first, ["conv_id", "said"]).withColumn("fault", fault)
        row = F.struct("uid", "turn", F.concat("initial", "fault").alias("code"))
        stretches = coded.groupBy("conv_id", F.shiftright("uid", STRETCH_BITS).alias("block")).agg(
            F.array_sort(F.collect_list(row)).alias("rows"),
            *(F.count_if(F.col("fault") == x).alias(name) for name, x in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        )
        chain = W.partitionBy("conv_id").orderBy("block")
        self.stretches = written(stretches.select(
            "conv_id", F.col("rows")[0]["uid"].alias("stretch"), "blank", "duplicate", "truncated",
            F.array_join("rows.code", "").alias("code"), F.array_distinct(F.filter("rows.turn", lambda x: x.isNotNull())).alias("turns"),
            F.lag("block").over(chain).isNull().alias("first"), F.lead("block").over(chain).isNull().alias("last"),
        ))
        links = F.udf(_links, "array<struct<entry: int, exit: int, cost: long, audit: string>>", useArrow=False)
        parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        linked = self.stretches.repartition(parts, "stretch").select("conv_id", "stretch", "first", "last", links("code", "first", "last").alias("links"))
        self.audits = written(
            linked.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "stretch").select("stretch", "first", "last", "links")
            .mapInPandas(_chained, "stretch long, entry int, cost long, audit string")
        )

    def report(self) -> DataFrame:
        """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

        ``gaps`` counts the turns missing between the first and the last; ``illegal`` the
        neighbours whose roles can't follow each other. ``audit`` has the first letter of
        each edit in order: Keep, Retype, Delete, Insert.
        """
        chain = W.partitionBy("conv_id").orderBy("stretch")
        # Rows are in order of turn, so a turn can only be repeated by the stretch before.
        turn = F.last(F.try_element_at("turns", F.lit(-1)), ignorenulls=True).over(chain.rowsBetween(W.unboundedPreceding, -1))
        new = F.size("turns") - F.coalesce((F.try_element_at("turns", F.lit(1)) == turn).cast("int"), F.lit(0))
        roles = F.concat(F.coalesce(F.lag(F.substring("code", -2, 1)).over(chain), F.lit("")), F.regexp_replace("code", "[0-9]", ""))
        legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
        parts = self.stretches.withColumns({"new": new, "illegal": F.length(roles) - 1 - legal})
        span = F.max(F.array_max("turns")) - F.min(F.array_min("turns")) + 1 - F.sum("new")
        return parts.join(self.audits, "stretch").groupBy("conv_id").agg(
            F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
            *(F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
            F.array_join(F.array_sort(F.collect_list(F.struct("stretch", "audit")))["audit"], "").alias("audit"),
        )

    def repaired(self) -> DataFrame:
        """The rows after repair: conv_id, uid, step (their order), turn, role, text and edit.

        An inserted row has an empty text and the turn of the row it was inserted at.
        """
        steps = F.udf(_steps, "array<struct<row: int, step: int, edit: string, role: string>>", useArrow=False)
        edits = self.audits.join(self.stretches.select("stretch", "code"), "stretch").select(
            "stretch", F.explode(steps("entry", "audit", "code")).alias("e")
        ).filter("e.edit != 'D'").select(
            (F.col("stretch") + F.col("e.row")).alias("uid"), "e.step", "e.edit", F.col("e.role").alias("new_role"))
        return self.rows.join(edits, "uid").select(
            "conv_id", "uid", "step", "turn", F.coalesce("new_role", "role").alias("role"),
            F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit",
        )


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over each conversation's ``role:text`` rows, joined by newlines.

    Rows are hashed one after another as they stream by, so long conversations need no memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            out = []
            for conv_id, new, line in zip(batch["conv_id"].astype("Int64"), batch["new"], batch["line"]):
                if new:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256(line.encode("utf-8", "replace"))
                else:
                    digest.update(b"\n" + line.encode("utf-8", "replace"))
            yield pd.DataFrame(out, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        if digest:
            yield pd.DataFrame({"conv_id": pd.array([now], "Int64"), "sha256": [digest.hexdigest()]})

    order = W.partitionBy("conv_id").orderBy("uid", "step")
    lines = repaired.withColumn("new", F.row_number().over(order) == 1)
    return lines.select(F.col("conv_id").cast("long").alias("conv_id"), "new", F.concat_ws(":", "role", "text").alias("line")).mapInPandas(
        run, "conv_id long, sha256 string")
