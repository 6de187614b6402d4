"""Repair of conversations against a plain search over all edits, on made-up turns."""

import random
from collections import defaultdict

import pytest

from salesfold.llm import dialogue

COLUMNS = "conv_id bigint, turn bigint, role string, text string, cost string"


def conversation(rng, conv_id, n):
    """Made-up turns in order, some of them repeated, empty, cut short or of a wrong role."""
    rows = []
    for turn in range(n):
        role = "system" if turn == 0 and rng.random() < 0.3 else rng.choice(["user", "assistant"])
        if rng.random() < 0.7 and rows:
            role = "user" if rows[-1][2] != "user" else "assistant"
        text = rng.choice(["Yes.", "No!", "", " \n", "cut", "Why? ", "one", f"Text {turn}."])
        rows.append((conv_id, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), rng.choice([role] * 15 + [None]), text, "x"))
    return rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or ""))


def plain_repair(rows):
    """Faults, and the cheapest edits by comparing all, turn after turn."""
    faults, seen = [], set()
    for _, _, role, text, _ in rows:
        last = (text or "").strip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not last else "d" if (role, text) in seen else "t" if last not in ".!?" else "-")
        seen.add((role, text))
    best = {"": (0, "", ())}  # by the state: nothing, or the last role's initial

    def insert(best):
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                role = "assistant" if state == "u" else "user"
                new = (cost + 3, audit + "I", (*out, (role, "")))
                best[role[0]] = min(best.get(role[0], new), new)
        return best

    insert(best)
    for (_, _, role, text, _), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in best.items():
            options = [(state, cost + 4, "D", out)]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                wanted = "assistant" if state == "u" else "user"
                options.append((wanted[0], cost + 3 + extra, "R", (*out, (wanted, text))))
                if (role or "")[:1] == wanted[0] or role == "system" and not state:
                    options.append((role[0], cost + extra, "K", (*out, (role, text))))
            for then, total, letter, turns in options:
                new = (total, audit + letter, turns)
                after[then] = min(after.get(then, new), new)
        best = insert(after)
    return faults, min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("segment", [1, 3, 256])
def test_repairs_equal_a_plain_search(spark, monkeypatch, segment):
    """Conversations cut into segments of any size, and over several tasks, are repaired as a whole."""
    monkeypatch.setattr(dialogue, "SEGMENT_TURNS", segment)
    rng = random.Random(segment)
    rows = [r for i in range(120) for r in conversation(rng, i if i else None, rng.randint(1, 12))]
    rows += conversation(rng, 500, 300) + [(501, 0, "user", "Made up.", "x")] * 3
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = dialogue.repair_conversations(turns)
    by_conv, repaired = defaultdict(list), defaultdict(list)
    for r in rows:
        by_conv[r[0]].append(r)
    for r in found.turns.orderBy("conv_id", "turn").collect():
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    got = {r.conv_id: r for r in found.conversations.collect()}
    assert got.keys() == by_conv.keys()
    for conv_id, group in by_conv.items():
        group, r = in_order(group), got[conv_id]
        faults, (cost, audit, out) = plain_repair(group)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        assert (r.cost, r.audit, tuple(repaired[conv_id])) == (cost, audit, out)
        initials = [(role or "")[:1] for _, _, role, _, _ in group]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for _, t, _, _, _ in group if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_null_text_is_blank_and_an_empty_table_is_repaired(spark, tmp_path):
    rows = [(1, 0, "user", None, None), (1, None, None, "Made up.", None)]
    found = dialogue.repair_conversations(spark.createDataFrame(rows, COLUMNS)).conversations.first()
    assert (found.blank, found.audit, found.cost) == (1, "DD", 8)
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "none"))
    found = dialogue.repair_conversations(spark.read.parquet(str(tmp_path / "none")))
    assert (found.conversations.count(), found.turns.count()) == (0, 0)
