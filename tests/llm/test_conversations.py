"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from pyspark.sql import functions as F

from thermocost.llm.conversations import cheapest_edits, repair_plans, repair_report, repaired_turns

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SCHEMA = "conv_id long, turn long, role string, text string, audit string, is_turn string"


def best_edits(turns: str) -> tuple[int, str]:
    @cache
    def search(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if 2 * i == len(turns) and last in ("", "a") else []
        steps = [(5, "I", i, AFTER.get((last, r)), inserted + 1) for r in "ua" if inserted < 2]
        if 2 * i < len(turns):
            initial, fault = turns[2 * i : 2 * i + 2]
            more = 5 if fault == "t" else 0
            steps.append((2, "D", i + 1, last, 0))
            if fault != "x":
                steps += [(more, "K", i + 1, AFTER.get((last, initial)), 0), *((1 + more, "R", i + 1, AFTER.get((last, r)), 0) for r in "ua")]
        for cost, letter, j, state, n in steps:
            if state is not None:
                rest, letters = search(j, state, n)
                found.append((cost + rest, letter + letters))
        return min(found, default=(1 << 30, ""))

    return search(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(3000):
        turns = "".join(rng.choice("suaua?") + rng.choice("---xt") for _ in range(rng.randint(0, 10)))
        assert cheapest_edits(turns) == best_edits(turns), turns


def test_long_conversations_have_no_limit():
    assert cheapest_edits("u-a-" * 1500 + "ux") == (2, "K" * 3000 + "D")


def test_report_of_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 5, "assistant", "cut off"),
        (3, None, None, None), (3, 2, "tool", "Yes."), (3, 3, "assistant", " \n"),
        (None, 1, "user", "Alone?"), (None, 2, "assistant", "Yes!"),
        (5, 0, "", "No role."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert set(found) == {1, 2, 3, None, 5, 9}
    assert found[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(b"system:Be brief.\nuser:Hi?\nassistant:Hello.").hexdigest())
    assert found[2][1:8] == (4, 0, 1, 1, 1, 6, "DDD") and found[2][8] == empty
    assert found[3][1:] == (0, 2, 0, 0, 2, 6, "DDD", empty)
    assert found[None].audit == "KK" and found[None].cost == 0
    assert (found[5].audit, found[5].cost) == ("D", 2)
    assert found[9][1:] == (0, 0, 0, 0, 0, 0, "", empty)


def test_repaired_turns_alternate(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "user"]), rng.choice(["Yes.", "No!", "Why?", "cut", "", f"Turn {t}."]), "x", "y") for c in range(40) for t in range(rng.randint(1, 12))]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = repair_plans(turns)
    after = repaired_turns(turns, plans).groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "role"))), lambda s: F.left(s["role"], F.lit(1))), "").alias("roles"))
    assert after.where(~F.col("roles").rlike(r"^s?(ua)+$")).count() == 0 and after.count() > 10


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
