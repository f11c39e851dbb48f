"""Mend conversations whose turns are missing, repeated, empty, cut off or out of order, at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.common import BLANKS, stored

#: What an edit costs. A turn that was cut off and stays costs CUT_OFF on top.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Which role may follow: a conversation is empty, or a system turn at most, then pairs of user and assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: How many turns are missing between a last role and the one wanted.
INSERTS_TO = {"u": {"": 1, "s": 1, "u": 0, "a": 1}, "a": {"": 2, "s": 2, "u": 1, "a": 0}}
#: Longer conversations are searched in pieces of this many turns.
PIECE = 24


def least_costs(turns: str) -> list[int]:
    """For each turn, a lower bound of what all turns from there on cost.

    Each turn costs at least its cheapest edit. Two kept neighbours whose
    roles can't follow each other need one edit more, which is counted for
    pairs that share no turn.
    """
    cheapest = {"x": DELETE, "o": REROLE, "O": min(DELETE, REROLE + CUT_OFF)}
    plain, extra, after = [0] * (len(turns) + 1), [0] * (len(turns) + 2), None
    for i in reversed(range(len(turns))):
        turn = turns[i]
        plain[i] = plain[i + 1] + cheapest.get(turn, CUT_OFF if turn.isupper() else 0)
        extra[i] = extra[i + 1]
        if turn == "x":
            continue
        if after is not None and turn not in "oO" and turns[after] not in "oO" and turns[after].lower() not in FOLLOWS[turn.lower()]:
            cut_off = turn.isupper() or turns[after].isupper()
            extra[i] = max(extra[i], extra[after + 1] + (min(INSERT, DELETE - CUT_OFF) if cut_off else min(INSERT, REROLE, DELETE)))
        after = i
    return [p + e for p, e in zip(plain, extra)]


def cheapest_edits(turns: str, role: str, end: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits that lead from the last role `role` to `end`, which is u or a.

    Depth first, most promising branch first, with an explicit stack. A branch
    ends when its cost and the least cost of the turns left exceed the best
    result so far, or when the same place was reached with the same last role
    by a cheaper (or as cheap and alphabetically earlier) way. The search is
    over when no branch is left, so the result is the best there is.
    """
    ahead, missing = least_costs(turns), INSERTS_TO[end][role]
    best = (DELETE * len(turns) + INSERT * missing, "D" * len(turns) + "I" * missing)
    reached, stack = {(0, role): (0, "")}, [(0, "", 0, role)]
    while stack:
        cost, audit, i, last = stack.pop()
        bound = cost + ahead[i]
        if reached[i, last] != (cost, audit) or bound > best[0] or (bound == best[0] and audit > best[1][:len(audit)]):
            continue
        if i == len(turns) and last == end:
            best = min(best, (cost, audit))
        steps = [(INSERT, "I", i, to) for to in FOLLOWS[last] if to != "s"]
        if i < len(turns):
            steps.append((DELETE, "D", i + 1, last))
            if turns[i] != "x":
                more = CUT_OFF if turns[i].isupper() else 0
                steps += [(REROLE + more, "R", i + 1, to) for to in FOLLOWS[last] if to != "s"]
                if turns[i].lower() in FOLLOWS[last]:
                    steps.append((more, "K", i + 1, turns[i].lower()))
        branches = []
        for extra, edit, to, next_role in steps:
            way = (cost + extra, audit + edit)
            if (to, next_role) not in reached or way < reached[to, next_role]:
                reached[to, next_role] = way
                branches.append((*way, to, next_role))
        stack += sorted(branches, key=lambda b: (b[0] + ahead[b[2]], b[1]), reverse=True)
    return best


def ways_through(turns: str, role: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits from the last role `role` to every role that can be the last after `turns`."""
    n, ways = len(turns), {end: cheapest_edits(turns, role, end) for end in "ua"}
    if role in ("", "s"):
        ways[role] = (DELETE * n, "D" * n)
    system = [(DELETE * (n - 1) + CUT_OFF * turn.isupper(), "D" * i + "K" + "D" * (n - 1 - i))
              for i, turn in enumerate(turns) if turn in "sS"]
    if role == "" and system:
        ways["s"] = min(system)
    return ways


def repair_plan(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; equally cheap ones go by the alphabet.

    `turns` has a letter for each turn: x if it must go, else the first letter
    of its role (o: none of s, u and a), as a capital if it was cut off. The
    edits are Keep, Rerole, Delete and Insert.
    """
    ways = {"": (0, "")}
    for start in range(0, len(turns), PIECE):
        longer: dict[str, tuple[int, str]] = {}
        for role, (cost, audit) in ways.items():
            for end, (more, edits) in ways_through(turns[start:start + PIECE], role).items():
                longer[end] = min(longer.get(end, (cost + more, audit + edits)), (cost + more, audit + edits))
        ways = longer
    return min(ways[end] for end in COMPLETE if end in ways)


@F.pandas_udf(StructType().add("cost", "long").add("audit", "string"))
def repair_plans(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair_plan(t) for t in turns], columns=["cost", "audit"])


def examined_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with its place in the conversation, its first fault and its letter for repair_plan."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    order, whole = ["turn", "role", "text"], Window.partitionBy("conv")
    initial, text = F.substring("role", 1, 1), F.rtrim("text", F.lit(BLANKS))
    pair = F.concat(F.lag(initial).over(whole.orderBy(*order)), initial)
    repeats = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    fault = (F.when(text == "", "blank").when(repeats > 1, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    legal = [a + b for a, following in FOLLOWS.items() if a for b in following]
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.select("*", F.row_number().over(whole.orderBy(*order)).alias("pos"), fault.alias("fault"),
                       (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(whole.orderBy(*order)))).alias("new_number"),
                       F.coalesce(~pair.isin(*legal), F.lit(False)).alias("illegal")).withColumn(
        "letter", F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNull(), letter).otherwise("x"))


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns that come in order, conversation by conversation, each after a row with its audit."""
    edits, left, last, place, digest = iter(""), 0, "", 0, hashlib.sha256()
    for batch in batches:
        found: dict[str, list] = {name: [] for name in ("place", "edit", "role", "text", "sha256")}
        source: list[int] = []

        def say(at: int, edit: str, role: str | None, text: str) -> None:
            nonlocal last, place
            role = role or ("assistant" if last == "u" else "user")
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            last, place = role[0], place + 1
            source.append(at)
            for name, value in zip(found, (place, edit, role, text, digest.hexdigest())):
                found[name].append(value)

        for at, (pos, audit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("pos", "audit", "role", "text")))):
            if pos == 0:
                edits, left, last, place, digest = iter(audit), len(audit.replace("I", "")), "", 0, hashlib.sha256()
                continue
            left -= 1
            for edit in edits:
                if edit == "I":
                    say(at, edit, None, "")
                    continue
                if edit != "D":
                    say(at, edit, role if edit == "K" else None, text)
                if left:
                    break
        conv = batch.column("conv").take(pa.array(source, pa.int64()))
        yield pa.RecordBatch.from_arrays([conv, pa.array(found["place"], pa.int64()), *[
            pa.array(found[c], pa.string()) for c in ("edit", "role", "text", "sha256")]], ["conv", *found])


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(reports, repaired): one row per conversation on its faults and edits, and the turns after the repair.

    A repaired conversation is empty or has at most one system turn, then
    pairs of user and assistant turns; only first letters of roles count.
    Empty and repeated turns go. The edits cost least in total (see
    REROLE, DELETE, INSERT and CUT_OFF); equally cheap ones go by the alphabet.

    Reports have conv, gaps (missing turn numbers), blank, duplicate and
    truncated (turns by first fault), illegal (neighbours whose roles can't
    follow each other), cost and audit (an initial for each edit, in order).
    Repaired turns have conv, place (from 1), edit, role, text and sha256, the
    digest of the conversation up to there as `role:text` lines.

    Turns go by number (null first), then role, then text. A null role or text
    counts as one space, and rows without a conversation are one conversation.
    A conversation may have any number of turns and length of text: its texts
    pass through one task in order, and only a letter per turn is held at once.
    An empty table gives no rows.
    """
    rows = stored(examined_turns(turns, conv_col, turn_col, role_col, text_col), "conversation-turns")
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    letters = F.array_join(F.sort_array(F.collect_list(F.struct("pos", "letter")))["letter"], "")
    reports = stored(rows.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0)).cast("long").alias("gaps"),
        *faults, F.count_if("illegal").alias("illegal"), repair_plans(letters).alias("plan"),
    ).select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.*"), "conversation-reports")
    ordered = rows.select("conv", "pos", F.lit(None).cast("string").alias("audit"), "role", "text").union(
        reports.select("conv", F.lit(0), "audit", F.lit(None), F.lit(None))).repartition("conv").sortWithinPartitions("conv", "pos")
    conv = rows.schema["conv"].dataType.simpleString()
    return reports, ordered.mapInArrow(edited_turns, f"conv {conv}, place long, edit string, role string, text string, sha256 string")
