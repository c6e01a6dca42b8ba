"""Repairs the turn structure of conversations at the least cost.

A sound conversation has no turns, or an optional system turn followed by user
and assistant turns in pairs. The cheapest way there is found as a lightest
derivation: an item says how many rows are used up and which role stands last,
an edit derives the next item from it, and an agenda pops items by (cost, audit)
until the goal item comes up. Both parts of that weight only grow along a
derivation, so the first time an item is popped its weight is final.

A conversation is worked on as a whole by one task, so it must fit into memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What an edit costs; a truncated turn that stays costs more.
RELABEL, DELETE, INSERT, STAYS_TRUNCATED = 1, 2, 5, 5

# The role that may follow each last role; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
FULL_NAMES = {"u": "user", "a": "assistant"}

REPAIRED = (
    "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, turns array<struct<role:string,text:string>>"
)


def faults_of(rows: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier row, truncated, or none."""
    seen: set[tuple[str, str]] = set()
    faults: list[str | None] = []
    for row in rows:
        said = row[1].rstrip(WHITE_SPACE)
        if not said:
            faults.append(BLANK)
        elif row in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(None if said.endswith(SENTENCE_ENDS) else TRUNCATED)
        seen.add(row)
    return faults


def lightest_repair(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """The least cost and, of the edits that reach it, the first in byte order.

    One letter stands for each edit: K keeps a row, R makes it a user's or
    assistant's, D deletes it, I inserts an empty turn.
    """
    agenda: list[tuple[int, str, int, str]] = [(0, "", 0, "")]
    final: set[tuple[int, str]] = set()
    while True:
        cost, audit, used, last = heapq.heappop(agenda)
        if used > len(initials):
            return cost, audit
        if (used, last) in final:
            continue
        final.add((used, last))
        new = [role for role in FOLLOWS[last] if role in FULL_NAMES]
        for role in new:
            heapq.heappush(agenda, (cost + INSERT, audit + "I", used, role))
        if used == len(initials):
            if last in COMPLETE:
                heapq.heappush(agenda, (cost, audit, used + 1, last))
            continue
        heapq.heappush(agenda, (cost + DELETE, audit + "D", used + 1, last))
        if faults[used] in (BLANK, DUPLICATE):
            continue
        stays = cost + (STAYS_TRUNCATED if faults[used] == TRUNCATED else 0)
        if initials[used] and initials[used] in FOLLOWS[last]:
            heapq.heappush(agenda, (stays, audit + "K", used + 1, initials[used]))
        for role in new:
            heapq.heappush(agenda, (stays + RELABEL, audit + "R", used + 1, role))


def edited(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after its edits. Where the audit leaves the role open, its place decides it."""
    left, turns = iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if turns and turns[-1][0].startswith("u") else "user"
        turns.append((role, text))
    return turns


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for conv_id, rows in zip(frame["conv_id"], frame["rows"]):
            numbers = {r["turn"] for r in rows if r["turn"] is not None}
            said = [(r["role"], r["text"]) for r in rows]
            faults, initials = faults_of(said), [role[:1] for role, _ in said]
            cost, audit = lightest_repair(initials, faults)
            out.append((
                conv_id,
                max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *[faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)],
                sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                cost,
                audit,
                [{"role": role, "text": text} for role, text in edited(said, audit)],
            ))
        names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "turns"]
        yield pd.DataFrame(out, columns=names)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows: its faults, the cheapest repair and its turns.

    Rows stand in order of turn, those without one first; ties are ordered by
    role and text. A null role or text counts as one space. ``gaps`` counts the
    turn numbers missing between the lowest and the highest; ``illegal`` the
    neighbours whose roles may not follow each other. Other columns are ignored.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    row = F.struct(
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return grouped.mapInPandas(_repair, REPAIRED.format(id=kind))
