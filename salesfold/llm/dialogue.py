"""Repair of a conversation's structure by the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Each turn is kept, deleted or given another role, and empty turns may be inserted.
The cheapest edits are a lightest derivation: an item says that the turns so far are repaired and which role
came last; from it and an edit of the next turn follows another item.  An agenda pops items by cost, then by
their edits' initials, so each item's first derivation is its lightest, until the goal is popped.

Spark sorts the turns and cuts conversations into segments of bounded size.  Each is repaired from every
role that may come before it, and the segments of a conversation are joined by the same kind of derivation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.sources.store import materialize

#: What came last in a repaired conversation: nothing, or a turn of one of three roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SEGMENT_TURNS = 256
SEGMENT_CHARS = 4 << 20
ORDERLY = {"su", "ua", "au"}


def expected(last: int) -> tuple[str, int]:
    """The role that comes after ``last``, and what has come last then."""
    return ("assistant", ASSISTANT) if last == USER else ("user", USER)


def edits(initial: str, fault: str, last: int) -> Iterator[tuple[int, str, int]]:
    """Ways to deal with a turn after ``last``: cost, initial of the edit, and what comes last then.

    ``initial`` is that of the turn's role; ``fault`` is blank, duplicate, truncated (by initial) or ``-``.
    """
    yield DELETE_COST, "D", last
    if fault in "bd":
        return
    extra = TRUNCATED_COST if fault == "t" else 0
    role, then = expected(last)
    yield extra + RENAME_COST, "R", then
    if initial == role[0]:
        yield extra, "K", then
    elif initial == "s" and last == NOTHING:
        yield extra, "K", SYSTEM


def lightest(start: int, n: int, deduce: Callable[[int, int], Iterable[tuple[int, str, int, int]]],
             goals: tuple[int, ...] = ()) -> tuple[dict[int, tuple[int, str]], dict]:
    """Cost and edits of the lightest derivations over ``n`` steps, by what comes last, and each item's predecessor.

    ``deduce(step, last)`` gives cost, edits, next step and what comes last then.  Edits are compared as
    text where costs tie.  The search ends with the first of ``goals``, else when every end is found.

    Going by cost, then steps, then edits is sound: no deduction makes an item lighter in this order, and of
    two items for one step and role that cost the same, no one's edits begin the other's.
    """
    agenda, final, ends = [(0, 0, "", start, -1, start)], {}, {}
    while agenda:
        cost, step, audit, last, *before = heappop(agenda)
        if (step, last) in final:
            continue
        final[step, last] = tuple(before)
        if step == n:
            ends[last] = (cost, audit)
            if last in goals:
                return {last: ends[last]}, final
        for more, letters, to, then in deduce(step, last):
            if (to, then) not in final:
                heappush(agenda, (cost + more, to, audit + letters, then, step, last))
    return ends, final


def repair_segment(initials: list[str], faults: str, starts: Iterable[int], is_whole: bool) -> list[dict]:
    """The lightest repairs of some turns from each of ``starts``; of a whole conversation, the best one."""

    def deduce(step: int, last: int) -> Iterator[tuple[int, str, int, int]]:
        yield INSERT_COST, "I", step, expected(last)[1]
        if step < len(initials):
            for cost, letter, then in edits(initials[step], faults[step], last):
                yield cost, letter, step + 1, then

    return [{"start": start, "last": last, "cost": cost, "audit": audit} for start in starts
            for last, (cost, audit) in lightest(start, len(initials), deduce, COMPLETE if is_whole else ())[0].items()]


def apply_edits(roles: list[str], texts: list[str], start: int, audit: str) -> list[tuple[str, str]]:
    """The repaired turns, role and text, that ``audit`` makes of some turns after ``start``."""
    out, last, at = [], start, 0
    for letter in audit:
        role, then = expected(last)
        if letter == "I":
            out.append((role, ""))
        elif letter == "R":
            out.append((role, texts[at]))
        elif letter == "K":
            out.append((roles[at], texts[at]))
            then = SYSTEM if roles[at][0] == "s" else then
        last = last if letter == "D" else then
        at += letter != "I"
    return out


def _with_repeats(turns: DataFrame) -> DataFrame:
    """Add ``repeated``: whether an earlier turn number has the same role and text."""
    known = turns.where("not blank").groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first"))
    known = known.where("n > 1").toDF("_conv", "_role", "_digest", "_n", "_first")
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("role").eqNullSafe(F.col("_role"))
            & (F.sha2("text", 256) == F.col("_digest")))
    later = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn") > F.col("_first")
    return turns.join(known, same, "left").select(*turns.columns, F.coalesce(later, F.lit(False)).alias("repeated"))


def cut_segments(turns: DataFrame) -> DataFrame:
    """Conversations in segments of bounded size, with each turn's fault and the ways to repair them.

    ``task`` and ``number`` give the order of segments.  Rows are in the order of turn, nulls first, then role
    and text.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.right(F.btrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = _with_repeats(turns.select("conv_id", F.col("turn").cast("bigint"), "role", text.alias("text"), (last == "").alias("blank"),
                                      ((last != "") & ~last.isin(".", "!", "?")).alias("truncated")))
    # Long texts are no bounds of ranges: their beginnings are.
    rows = (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, done = TaskContext.get().partitionId(), 0, []
        conv, held, chars, before, begins = None, [], 0, None, False

        def close(ends: bool) -> None:
            """End the open segment; ``begins`` and ``ends`` say whether it surely holds the conversation's ends."""
            nonlocal number, held, chars
            roles, faults = [r or "" for r, _, _ in held], "".join(f for _, _, f in held)
            initials = [r[:1] for r in roles]
            done.append((conv, task, number, roles, [t for _, t, _ in held], faults, initials[0], initials[-1],
                         sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:])),
                         repair_segment(initials, faults, [NOTHING] if begins else range(4), begins and ends)))
            number, held, chars = number + 1, [], 0

        for batch in batches:
            numbers = batch["turn"].astype("Int64").fillna(-1 << 63)
            for key, turn, role, text, blank, truncated, repeated in zip(
                    batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), numbers, batch["role"],
                    batch["text"], batch["blank"], batch["truncated"], batch["repeated"]):
                if before is None or key != conv:
                    if held:
                        close(True)
                    conv, begins = key, before is not None
                elif len(held) == SEGMENT_TURNS or chars > SEGMENT_CHARS:
                    close(False)
                    begins = False
                row = (key, turn, role, text)
                fault = "b" if blank else "d" if repeated or row == before else "t" if truncated else "-"
                held.append((role, text, fault))
                chars += len(text)
                before = row
            yield pd.DataFrame(done, columns=names)
            done.clear()
        if held:
            close(False)
            yield pd.DataFrame(done, columns=names)

    names = ["conv_id", "task", "number", "roles", "texts", "faults", "first", "last", "illegal", "ways"]
    key = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"conv_id {key}, task int, number int, roles array<string>, texts array<string>, "
                                 "faults string, first string, last string, illegal bigint, "
                                 "ways array<struct<start:int, last:int, cost:bigint, audit:string>>")


def join_segments(segments: list) -> tuple[int, list[tuple[int, str]]]:
    """The cost of a conversation's lightest repair, and for each segment what came before it and its edits."""
    ways = [{(w["start"], w["last"]): (w["cost"], w["audit"]) for w in s["ways"]} for s in segments]

    def deduce(step: int, last: int) -> Iterator[tuple[int, str, int, int]]:
        if step < len(ways):
            for (start, then), (cost, audit) in ways[step].items():
                if start == last:
                    yield cost, audit, step + 1, then

    ends, before = lightest(NOTHING, len(ways), deduce, COMPLETE)
    (last, (cost, _)), = ends.items()
    parts, step = [], len(ways)
    while step:
        step, start = before[step, last]
        parts.append((start, ways[step][start, last][1]))
        last = start
    return cost, parts[::-1]


class Repair(NamedTuple):
    """What was wrong with each conversation, and the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them.

    ``turns`` has ``conv_id, turn, role, text``, a row per turn.  A turn's first fault counts: *blank*, without
    anything but space; *duplicate*, with the role and text of an earlier one; *truncated*, not ending in one of
    ``.!?``.  Blank and duplicate turns are deleted; keeping a truncated one costs extra.

    ``conversations`` has a row per conv_id: ``gaps`` (turn numbers missing between the first and last),
    ``blank, duplicate, truncated`` (turns with that fault), ``illegal`` (neighbours whose roles do not follow each
    other), ``cost`` and ``audit``, the initials of the edits: Keep, Rename, Delete, Insert.  ``turns`` has
    ``conv_id, turn, role, text`` of what is left, numbered from 0.

    Null roles are no role, null texts are blank, null turns come first, and rows without a conv_id are one
    conversation.  An empty table gives empty ones.
    """
    segments = materialize(cut_segments(turns), "conversations")
    numbers = turns.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1).alias("one"))
    gaps = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, parts in zip(batch["conv_id"], batch["parts"]):
                cost, chosen = join_segments(parts)
                met = sum(a["last"] + b["first"] not in ORDERLY for a, b in zip(parts, parts[1:]))
                before, plan = 0, []
                for part, (start, audit) in zip(parts, chosen):
                    plan.append({"task": part["task"], "number": part["number"], "start": start, "edits": audit,
                                 "before": before})
                    before += len(audit) - audit.count("D")
                rows.append((key, *[sum(p[f] for p in parts) for f in ("blank", "duplicate", "truncated")],
                             met + sum(p["illegal"] for p in parts), cost, "".join(a for _, a in chosen), plan))
            yield pd.DataFrame(rows, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                                              "plan"])

    counts = [F.regexp_count("faults", F.lit(letter)).alias(name)
              for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    key = turns.schema["conv_id"].dataType.simpleString()
    parts = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("task", "number", "first", "last", "illegal", *counts, "ways"))).alias("parts"))
    chosen = materialize(parts.mapInPandas(choose, (
        f"conv_id {key}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
        "plan array<struct<task:int, number:int, start:int, edits:string, before:bigint>>")), "repairs")

    @F.pandas_udf("array<struct<role:string, text:string>>")
    def repaired(roles: pd.Series, texts: pd.Series, start: pd.Series, audit: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in apply_edits(*x)] for x in zip(roles, texts, start, audit)],
                         dtype=object)

    plans = chosen.select(F.inline("plan"))
    left = (segments.join(plans, ["task", "number"])
            .select("conv_id", "before", F.posexplode(repaired("roles", "texts", "start", "edits")).alias("nth", "t"))
            .select("conv_id", (F.col("before") + F.col("nth")).alias("turn"), "t.role", "t.text"))
    found = chosen.alias("c").join(gaps.alias("g"), F.col("c.conv_id").eqNullSafe(F.col("g.conv_id")), "left")
    return Repair(found.select("c.conv_id", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), "blank",
                               "duplicate", "truncated", "illegal", "cost", "audit"), left)
