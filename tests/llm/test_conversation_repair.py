"""Conversation repair against every possible way of editing. All conversations are made up for the test."""

import itertools
import random
import re

from sendwave.llm.conversation_repair import edited, faults_of, lightest_repair, repair


def _all_repairs(initials, faults, inserts=2):
    """(cost, audit) of the best repair, by trying all edits with up to ``inserts`` insertions."""
    best = None
    for k in range(inserts + 1):
        for audit in itertools.product("DIKR", repeat=len(initials) + k):
            if audit.count("I") != k:
                continue
            rows = iter(zip(initials, faults))
            cost, kinds = 0, []
            for edit in audit:
                if edit == "I":
                    cost, kinds = cost + 5, [*kinds, "ua"]
                    continue
                role, fault = next(rows)
                if edit == "D":
                    cost += 2
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += 5 * (fault == "truncated") + (edit == "R")
                kinds.append("ua" if edit == "R" else role)
            else:
                if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*kinds)):
                    best = min(best or (cost, "".join(audit)), (cost, "".join(audit)))
    return best


def test_repair_is_the_best_of_all():
    rng = random.Random(5)
    for _ in range(150):
        n = rng.randrange(5)
        initials = rng.choices("suat ", weights=[2, 4, 4, 1, 1], k=n)
        faults = rng.choices([None, "blank", "duplicate", "truncated"], weights=[6, 1, 1, 2], k=n)
        assert lightest_repair(initials, faults) == _all_repairs(initials, faults)


def test_first_fault_counts():
    rows = [("user", "Hi."), ("user", " \n"), ("user", "Hi."), ("user", " \n"), ("assistant", "Hi."), ("user", "and then"), ("user", "ok? \t")]
    assert faults_of(rows) == [None, "blank", "duplicate", "blank", None, "truncated", None]


def test_edits_give_the_repaired_turns():
    rows = [("system", "Be kind."), ("bot", "Hi."), ("user", ""), ("user", "What?")]
    assert edited(rows, "KRDRI") == [("system", "Be kind."), ("user", "Hi."), ("assistant", "What?"), ("user", "")]


def test_repair_of_a_table(spark):
    rows = [
        (1, 2, "assistant", "Fine."), (1, 0, "user", "How are you?"),
        (2, None, None, None), (2, 3, "user", "Bye."), (2, 3, "user", "Bye."), (2, 6, "assistant", "x" * 100_000),
        (3, None, "user", ""),
    ]
    table = spark.createDataFrame([(*r, 9, 9) for r in rows], "conv_id long, turn long, role string, text string, cost int, rows int")
    got = {r.conv_id: r for r in repair(table).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", "How are you?"), ("assistant", "Fine.")]
    assert got[1][1:8] == (1, 0, 0, 0, 0, 0, "KK")
    # The only whole turn goes too, as a pair would cost more.
    assert got[2][1:8] == (2, 1, 1, 1, 2, 8, "DDDD")
    assert (got[3].gaps, got[3].cost, got[3].audit, got[3].turns) == (0, 2, "D", [])
    assert repair(table.limit(0)).collect() == []
