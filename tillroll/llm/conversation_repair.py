"""Repair of damaged conversations at the lowest cost.

A usable conversation has an optional system turn and then pairs of a user and
an assistant turn.  Rows may be kept, given another role or deleted, and empty
turns may be put in.  The cheapest edits are found by dynamic programming over
four states: what the conversation has so far.

The rows of a conversation stream through one task in order, batch by batch.
A first pass runs from the last row to the first and notes at each row the
cheapest edit from every state, in one byte.  Spark sorts the rows back, on
disk where a conversation does not fit in memory, and a second pass follows the
notes.  Memory does not grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5

# What stands so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_STATE = {
    NOTHING: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
# The role that a new or changed turn gets in each state.
WANTED_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# In text order, so that a lower number wins a tie.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# Stands for a missing turn number between the passes; it sorts first.
NO_TURN = -(2**63)


@lru_cache(maxsize=100_000)
def cheapest_edits(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """Costs from each state with one more row in front of what follows.

    ``after`` has the costs from each state once the row is past.  Returns the
    new costs less their minimum, and the edit to start with in each state, in
    two bits.
    """
    best = []
    for state in range(4):
        options = [(DELETE_COST + after[state], DELETE)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            if initial in NEXT_STATE[state]:
                options.append((KEEP_COST + extra + after[NEXT_STATE[state][initial]], KEEP))
            changed = NEXT_STATE[state][WANTED_ROLE[state][0]]
            options.append((REROLE_COST + extra + after[changed], REROLE))
        best.append(min(options))
    # An inserted turn leads to another state at the same row; no more than two in a row can pay.
    for _ in range(3):
        best = [min(best[s], (INSERT_COST + best[NEXT_STATE[s][WANTED_ROLE[s][0]]][0], INSERT)) for s in range(4)]
    low = min(cost for cost, _ in best)
    return tuple(cost - low for cost, _ in best), sum(edit << 2 * s for s, (_, edit) in enumerate(best))


def _starts(batch: pd.DataFrame, last: int | None) -> np.ndarray:
    """Whether each row belongs to another conversation than the row before, the first one than ``last``."""
    ids = batch["conv_id"].to_numpy()
    before = np.append(~ids[0] if last is None else last, ids[:-1])
    return (ids != before) | (batch["spread"].to_numpy() != 0)


def _note_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the last row of each conversation to the first: add the cheapest edits."""
    costs, last = AT_END, None
    for batch in batches:
        if batch.empty:
            continue
        starts, last = _starts(batch, last), batch["conv_id"].iloc[-1]
        notes = []
        for start, role, fault in zip(starts, batch["role"], batch["fault"]):
            costs, note = cheapest_edits(AT_END if start else costs, role[:1], fault)
            notes.append(note)
        yield batch.assign(edits=notes)


def _apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the first row of each conversation to the last: follow the cheapest edits."""
    state, place, last, open_id = NOTHING, 0, None, None
    columns = ["conv_id", "spread", "place", "turn", "edit", "fault", "old_role", "role", "text"]

    def inserted(conv_id, spread):
        nonlocal state, place
        role = WANTED_ROLE[state]
        state, place = NEXT_STATE[state][role[0]], place + 1
        return conv_id, spread, place, NO_TURN, "I", "", None, role, ""

    def finished():
        while state in (SYSTEM, USER):
            yield inserted(*open_id)

    for batch in batches:
        if batch.empty:
            continue
        starts, last = _starts(batch, last), batch["conv_id"].iloc[-1]
        rows = []
        names = ("conv_id", "spread", "turn", "role", "text", "fault", "edits")
        for start, conv_id, spread, turn, role, text, fault, edits in zip(starts, *(batch[n] for n in names)):
            if start:
                rows.extend(finished())
                state, place, open_id = NOTHING, 0, (conv_id, spread)
            while (edit := edits >> 2 * state & 3) == INSERT:
                rows.append(inserted(conv_id, spread))
            new_role = None if edit == DELETE else role if edit == KEEP else WANTED_ROLE[state]
            if new_role is not None:
                state = NEXT_STATE[state][new_role[0]]
            place += 1
            rows.append((conv_id, spread, place, turn, EDITS[edit], fault, role, new_role, text))
        yield pd.DataFrame(rows, columns=columns)
    yield pd.DataFrame(list(finished()), columns=columns)


def _edited(conversations: DataFrame) -> DataFrame:
    """Every row with its edit, and the rows put in; each conversation in order within one partition."""
    by_conversation = ["conv_id", "spread"]
    order = ["turn", "role", "text"]
    rows = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        # Rows without an id are conversations of their own and need not meet in one task.
        F.when(F.col("conv_id").isNull(), F.xxhash64(*order).bitwiseOR(F.lit(1))).otherwise(0).alias("spread"),
    )
    rows = rows.repartition(*by_conversation)
    seen = F.row_number().over(Window.partitionBy(*by_conversation, "role", "text").orderBy("turn")) > 1
    last_mark = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = rows.withColumn("seen", seen & (F.col("spread") == 0)).withColumn(
        "fault",
        F.when(last_mark == "", "blank").when(F.col("seen"), "duplicate").when(~last_mark.isin(".", "!", "?"), "truncated").otherwise(""),
    )
    # Equal rows of one turn stand together; the first of them is the one that is not a copy.
    down = [F.col(c).desc() for c in (*by_conversation, *order, "seen")]
    noted = rows.sortWithinPartitions(*down).mapInPandas(
        _note_edits, "conv_id long, turn long, role string, text string, spread long, seen boolean, fault string, edits int"
    )
    return noted.sortWithinPartitions(*by_conversation, *order, "seen").mapInPandas(
        _apply_edits,
        "conv_id long, spread long, place long, turn long, edit string, fault string, old_role string, role string, text string",
    )


def _named(rows: DataFrame) -> DataFrame:
    """Give rows without a conversation id their null back."""
    return rows.withColumn("conv_id", F.when(F.col("spread") == 0, F.col("conv_id"))).drop("spread")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair (conv_id, turn, role, text) rows so that each conversation is usable.

    Returns one row per edit: conv_id, place (its order in the conversation),
    turn, edit (K kept, R role changed, D deleted, I put in), fault (blank,
    duplicate, truncated or ''), old_role, role and text.  The repaired
    conversation is the rows whose role is not null.

    Rows are taken by turn, nulls first; rows of one turn by role and text.
    Keeping a row costs 0, another role 1, deleting 2, an empty new turn 5, and
    a truncated text that stays 5 more.  Blank rows and rows that repeat an
    earlier role and text must go.  Of equally cheap edits the first in text
    order win.  A null role or text counts as empty.  Each row without a
    conv_id is a conversation of its own.  An empty table gives an empty
    table, and other columns are ignored.
    """
    turn = F.when(F.col("turn") != NO_TURN, F.col("turn"))
    return _named(_edited(conversations)).withColumn("turn", turn)


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation, from its edits in order."""
    counters = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    costs = {"K": KEEP_COST, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}
    current = None

    def closed():
        if current is not None:
            turns = current["last_turn"] - current["first_turn"] + 1 if current["distinct"] else 0
            counts = {name: current[name] for name in counters[1:]}
            yield {
                "conv_id": current["conv_id"],
                "spread": current["spread"],
                "gaps": turns - current["distinct"],
                **counts,
                "audit": "".join(current["audit"]),
                "repaired_sha256": current["digest"].hexdigest(),
            }

    def frame(rows):
        return pd.DataFrame(rows, columns=["conv_id", "spread", *counters, "audit", "repaired_sha256"])

    for batch in batches:
        rows = []
        names = ("conv_id", "spread", "place", "turn", "edit", "fault", "old_role", "role", "text")
        for conv_id, spread, place, turn, edit, fault, old_role, role, text in zip(*(batch[n] for n in names)):
            if place == 1:
                rows.extend(closed())
                current = dict.fromkeys(counters, 0) | {
                    "conv_id": conv_id, "spread": spread, "distinct": 0, "first_turn": None, "last_turn": None,
                    "before": None, "audit": [], "digest": hashlib.sha256(), "any": False,
                }
            current["audit"].append(edit)
            current["cost"] += costs[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if fault:
                    current[fault] += 1
                if turn != NO_TURN and turn != current["last_turn"]:
                    current["distinct"] += 1
                    current["last_turn"] = turn
                    if current["first_turn"] is None:
                        current["first_turn"] = turn
                if current["before"] is not None and current["before"] + old_role[:1] not in ("su", "ua", "au"):
                    current["illegal"] += 1
                current["before"] = old_role[:1]
            if edit != "D":
                current["digest"].update((("\n" if current["any"] else "") + f"{role}:{text}").encode())
                current["any"] = True
        yield frame(rows)
    yield frame(list(closed()))


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation on what :func:`repair_conversations` finds and does.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (rows by their first fault), illegal
    (neighbours that do not follow each other in a usable conversation), cost,
    audit (the edits in order) and repaired_sha256 (of the repaired ``role:text``
    lines).
    """
    report = _edited(conversations).mapInPandas(
        _summarise,
        "conv_id long, spread long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
    return _named(report)
