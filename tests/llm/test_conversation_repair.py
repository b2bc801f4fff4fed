"""Conversation repair against a search over all edits.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from tillroll.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def faults(rows):
    found, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        found.append(fault)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Uniform-cost search over whole edit strings, ties in text order."""
    marks = faults(rows)
    waiting = [(0, "", 0, "", ())]
    while waiting:
        cost, audit, done, initials, kept = heapq.heappop(waiting)
        if done == len(rows) and re.fullmatch(r"(s?(ua)+)?", initials):
            return cost, audit, kept
        options = [("I", role, "", done) for role in ("user", "assistant")]
        if done < len(rows):
            _, role, text = rows[done]
            options.append(("D", None, None, done + 1))
            if marks[done] not in ("blank", "duplicate"):
                options += [("K", role, text, done + 1), ("R", "user", text, done + 1), ("R", "assistant", text, done + 1)]
        for edit, role, text, now in options:
            after = initials if role is None else initials + (role[:1] or "?")
            if not re.fullmatch(r"s?(ua)*u?", after):
                continue
            extra = 5 if edit in "KR" and marks[done] == "truncated" else 0
            more = kept if role is None else (*kept, f"{role}:{text}")
            heapq.heappush(waiting, (cost + COSTS[edit] + extra, audit + edit, now, after, more))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks = faults(rows)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = cheapest(rows)
    counts = [marks.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_random_conversations(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why? \n", "Fine."]
    table = {
        conv: [
            (rng.choice([None, *range(7)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts))
            for _ in range(rng.randint(1, 6))
        ]
        for conv in range(150)
    }
    rows = [(conv, *row) for conv, turns in table.items() for row in turns]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {conv: expected(turns) for conv, turns in table.items()}


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes.")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.turn, r.edit, r.role) for r in found] == [(0, "D", None), (2, "K", "user"), (3, "K", "assistant"), (3, "D", None)]


def test_giant_conversation_and_rows_without_id(spark):
    half = 20_000
    giant = spark.range(2 * half).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    nameless = spark.createDataFrame([(None, 0, None, None), (None, 0, "user", "Hi."), (None, 0, "user", "Hi.")], SCHEMA)
    found = repair_report(giant.union(nameless)).collect()
    assert [r.audit for r in found if r.conv_id == 7] == ["K" * 2 * half]
    assert sorted(r.audit for r in found if r.conv_id is None) == ["D", "D", "D"]


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
