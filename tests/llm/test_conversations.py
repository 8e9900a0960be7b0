"""Conversation repair against a plain search over all edits. All chat turns
are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from cellpulse.llm import conversations
from cellpulse.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, last string"


def plain(rows: list[tuple]) -> tuple:
    """The report of one conversation, rows as (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        bare = text.rstrip(" \t\n\x0b\f\r")
        seen = any(r[1:] == (role, text) for r in rows[:i])
        faults.append("blank" if not bare else "duplicate" if seen else "" if bare[-1] in ".!?" else "truncated")

    @cache
    def best(i: int, said: str, inserted: int) -> tuple:
        """(cost, audit, repaired lines) for what follows after these initials."""
        ways = [(float("inf"), "", ())]
        state = said
        if i == len(rows) and state in ("", "a"):
            ways.append((0, "", ()))
        need = "assistant" if state == "u" else "user"
        if inserted < 2:
            cost, audit, lines = best(i, need[0], inserted + 1)
            ways.append((cost + 5, "I" + audit, (need + ":",) + lines))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, said, 0)
            ways.append((cost + 2, "D" + audit, lines))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                if (state, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                    cost, audit, lines = best(i + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}",) + lines))
                cost, audit, lines = best(i + 1, need[0], 0)
                ways.append((cost + extra + 1, "R" + audit, (f"{need}:{text}",) + lines))
        return min(ways)

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(conversations: int, turns: int) -> list[tuple]:
    rng = random.Random(turns)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "And then", " ", "", None, "Why?\n", "Ünd? ", "a.b"]
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, turns)):
            number = rng.choice([turn, turn, turn, turn + 3, None])
            text = rng.choice(texts + [f"Text {rng.random()}."] * 9)
            rows.append((conv, number, rng.choice(roles), text, 1, "clash"))
    return rows + rows[:9]


def grouped(rows: list[tuple]) -> dict:
    groups = {}
    for conv, *row, _, _ in rows:
        groups.setdefault(conv, []).append(tuple(row))
    return groups


@pytest.mark.parametrize("bytes_of_segment", [1 << 20, 40])
def test_report_equals_plain_search(spark, monkeypatch, bytes_of_segment):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", bytes_of_segment)
    rows = made_up(80, 12) + [(None, 1, "user", "Who?", 1, ""), (None, None, "assistant", "x" * 99_999, 1, "")]
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    want = {conv: plain(group) for conv, group in grouped(rows).items()}
    assert got == want


def test_long_conversation_in_many_segments(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 500)
    rows = made_up(1, 1) + [(5, *r[1:]) for r in made_up(40, 12)]
    rows = [(conv, i // 2, *r) for i, (conv, _, *r) in enumerate(rows)]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 5").first()
    assert tuple(report)[1:] == plain(grouped(rows)[5])


def test_repaired_turns_make_good_conversations(spark):
    rows = spark.createDataFrame(made_up(60, 9), SCHEMA)
    turns = repaired_turns(rows)
    lines = F.array_sort(F.collect_list(F.struct("place", "role", "text")))
    got = turns.groupBy("conv_id").agg(lines.alias("lines")).collect()
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_report(rows).collect()}
    for conv, found in got:
        assert [r["place"] for r in found] == list(range(len(found)))
        text = "\n".join(f"{r['role']}:{r['text']}" for r in found)
        assert hashlib.sha256(text.encode()).hexdigest() == digests[conv]
    # a repaired conversation needs no further repair but for empty turns
    again = repair_report(turns.where("edit <> 'I'").withColumnRenamed("place", "turn"))
    assert again.where("illegal > 0 AND cost = 0").count() == 0


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(nothing).count() == 0 and repaired_turns(nothing).count() == 0
