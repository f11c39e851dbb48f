"""Conversation repair against trying every edit, on made-up turns."""

import hashlib
import random
from itertools import product

from tally.llm.conversation_repair import repair_conversations, repair_plan

SCHEMA = "conv_id long, turn long, role string, text string, pos string, conv string"


def every_repair(turns):
    """(cost, audit) of the cheapest edits, found by trying all of them with up to two turns inserted in one place."""
    best = (10**9, "")
    for edits in product("KRD", repeat=len(turns)):
        if any(t == "x" and e != "D" for t, e in zip(turns, edits)):
            continue
        cost = sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (t.isupper() and e != "D") for t, e in zip(turns, edits))
        for gaps in product(range(3), repeat=len(turns) + 1):
            total = cost + 3 * sum(gaps)
            audit = "".join("I" * g + e for g, e in zip(gaps, [*edits, ""]))
            if total > best[0] or (total, audit) >= best:
                continue
            roles, left, last = "", iter(zip(turns, edits)), ""
            for edit in audit:
                turn = None if edit == "I" else next(left)[0]
                if edit != "D":
                    last = turn.lower() if edit == "K" else "a" if last == "u" else "u"
                    roles += last
            pairs = roles.removeprefix("s")
            if roles == "" or (pairs and pairs == "ua" * (len(pairs) // 2)):
                best = (total, audit)
    return best


def test_plans_are_the_cheapest_of_all():
    rng = random.Random(8)
    for n in range(5):
        for _ in range(40):
            turns = "".join(rng.choices("uasxoUASO", k=n))
            assert repair_plan(turns) == every_repair(turns), turns


def test_long_conversations_stay_cheap():
    assert repair_plan("ua" * 3000) == (0, "KK" * 3000)
    assert repair_plan("u" * 501) == (3 * 251, "KI" + "KR" * 250)


def test_faults_edits_and_repaired_turns(spark):
    # Made-up turns: a repeated question, an answer cut off, an empty turn and a missing one.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "assistant", "Becau"),
             (1, 3, "user", " \t"), (1, 5, "user", "And?  "), (2, None, None, None), (None, 4, "assistant", "Yes."), (None, 9, "user", "No. " * 50_000)]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(4)
    reports, repaired = repair_conversations(table)
    assert {tuple(r) for r in reports.collect()} == {
        (1, 1, 1, 1, 1, 2, 14, "KKDKDKI"), (2, 0, 1, 0, 0, 0, 4, "D"), (None, 4, 0, 0, 0, 0, 6, "IKKI")}
    rows = sorted(repaired.collect(), key=lambda r: (str(r.conv), r.place))
    assert [(r.place, r.edit, r.role, r.text) for r in rows if r.conv == 1] == [
        (1, "K", "system", "Be brief."), (2, "K", "user", "Why?"), (3, "K", "assistant", "Becau"), (4, "K", "user", "And?  "), (5, "I", "assistant", "")]
    lines = "\n".join(f"{r.role}:{r.text}" for r in rows if r.conv is None)
    assert [r.sha256 for r in rows if r.conv is None][-1] == hashlib.sha256(lines.encode()).hexdigest()
    reports, repaired = repair_conversations(table.limit(0))
    assert reports.collect() == repaired.collect() == []
