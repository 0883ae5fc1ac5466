"""Repair the order of roles in conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn;
none at all is sound too. Turns may be kept, given the role user or assistant, deleted, or
inserted without text. The cheapest edits are found by depth-first branch and bound:

* a node is a number of turns dealt with and the role of the last turn kept; its moves are tried in
  the order of their letters (D, I, K, R), so of equally cheap repairs the first in ASCII order wins;
* a suffix bound says what the remaining turns cost at least, as if a system turn might stand
  anywhere and a conversation end after any turn;
* the incumbent is the best complete repair so far, at first that of following the bounds greedily;
* a table keeps the least cost with which each node was reached; a prefix that arrives no cheaper
  is dropped.

The search sees one letter per turn, never a text. Its edits are joined back to the turns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.sources.storage import cut_lineage

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
VISIBLE = r"[^\x20\x09-\x0D]"
# What stands last: nothing, a system, a user or an assistant turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
# Letters of turns by what they may become; ``x`` must be deleted and capitals are cut off.
_BECOMES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
EDITS = "struct<cost: long, edits: array<struct<edit: string, place: int, role: string>>>"


def suffix_bounds(turns: str) -> list[list[int]]:
    """``bounds[i][k]``: least cost of ``turns[i:]`` if a user (k = 0) or an assistant turn (1)
    is to follow."""
    bounds = [[0, 0]]
    for letter in reversed(turns):
        user, assistant = after = bounds[-1]
        if letter == "x":
            now = [DELETE + user, DELETE + assistant]
        else:
            extra, kind = CUT_OFF * letter.isupper(), letter.lower()
            now = [
                min(DELETE + user, extra + assistant + RELABEL * (kind != "u")),
                min(DELETE + assistant, extra + user + RELABEL * (kind != "a")),
            ]
            if kind == "s":
                now = [min(x, extra + y) for x, y in zip(now, after, strict=True)]
        bounds.append([min(now[0], INSERT + now[1]), min(now[1], INSERT + now[0])])
    return bounds[::-1]


def _moves(turns: str, at: int, last: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, turns dealt with, last) of each edit, in the order of the letters."""
    follows = ASSISTANT if last == USER else USER
    moves = [("I", INSERT, at, follows)]
    if at == len(turns):
        return moves
    moves.insert(0, ("D", DELETE, at + 1, last))
    letter = turns[at]
    if letter != "x":
        extra, own = CUT_OFF * letter.isupper(), _BECOMES.get(letter.lower())
        if own == follows or (own == SYSTEM and last == NONE):
            moves.append(("K", extra, at + 1, own))
        if own != follows:
            moves.append(("R", RELABEL + extra, at + 1, follows))
    return moves


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, letters of the edits): the cheapest repair, the first in ASCII order among equals.

    ``turns`` has a letter per turn: ``s``, ``u`` or ``a`` for its role, ``o`` for any other, a
    capital if its text is cut off, ``x`` if it has to go.
    """
    n, bounds = len(turns), suffix_bounds(turns)

    def least(at: int, last: int) -> int:
        return bounds[at][last == USER]

    def done(at: int, last: int) -> bool:
        return at == n and last in (NONE, ASSISTANT)

    best, letters, at, last = 0, [], 0, NONE
    while not done(at, last):
        letter, cost, at, last = min(_moves(turns, at, last), key=lambda m: m[1] + least(m[2], m[3]))
        best += cost
        letters.append(letter)
    found, in_order = "".join(letters), False

    reached = np.full((n + 1) * 4, np.iinfo(np.int64).max).tolist()
    path: list[str] = []
    stack = [(0, "", 0, 0, NONE)]
    while stack:
        depth, letter, cost, at, last = stack.pop()
        floor = cost + least(at, last)
        # an equal repair found in order comes before all that follow
        if floor > best or (floor == best and in_order) or cost >= reached[4 * at + last]:
            continue
        reached[4 * at + last] = cost
        del path[max(0, depth - 1) :]
        path.append(letter)
        if done(at, last):
            best, found, in_order = cost, "".join(path), True
            continue
        stack.extend((depth + 1, m[0], cost + m[1], m[2], m[3]) for m in reversed(_moves(turns, at, last)))
    return best, found


def _edit_rows(turns: str, letters: str) -> list[dict]:
    """The edits with the turn that each is about and the role that it gives."""
    rows, at, last = [], 0, NONE
    for letter in letters:
        move = next(m for m in _moves(turns, at, last) if m[0] == letter)
        role = {USER: "user", ASSISTANT: "assistant"}[move[3]] if letter in "IR" else None
        rows.append({"edit": letter, "place": None if letter == "I" else at + 1, "role": role})
        at, last = move[2], move[3]
    return rows


def _repairs(turns: pd.Series) -> pd.DataFrame:
    known: dict[str, tuple] = {}
    for t in turns:
        if t not in known:
            cost, letters = cheapest_edits(t)
            known[t] = cost, _edit_rows(t, letters)
    return pd.DataFrame([known[t] for t in turns], columns=["cost", "edits"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place from 1: by number, those without one first, ties by role and text."""
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))


def _faults(numbered: DataFrame) -> DataFrame:
    """``numbered`` with each turn's first fault, if any, in place of its role and text."""
    seen = Window.partitionBy("conv_id", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).orderBy("place")
    text = F.col("text")
    return numbered.select(
        "conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
        F.when(~text.rlike(VISIBLE), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")).rlike(r"[.!?]\z"), "truncated")
        .alias("fault"),
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``),
    and its cheapest repair.

    ``gaps`` counts the numbers missing between the first and the last ``turn``. A turn's first
    fault counts: ``blank`` (nothing visible), ``duplicate`` (role and text stood earlier) or
    ``truncated`` (its last visible character ends no sentence). ``illegal`` counts neighbours
    whose roles do not follow each other. ``cost`` is that of ``edits``, in order: ``edit`` (D, I,
    K or R), ``place`` (the turn's, from 1; inserted: NULL) and ``role`` (where it is new).

    Turns without a number come first, ties go by role and text. A NULL role or text is empty.
    Rows without ``conv_id`` belong to no conversation and are left out. One task holds a few bytes
    per turn of a conversation.
    """
    initial, fault = F.col("initial"), F.col("fault")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    letter = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter)).otherwise(letter)
    gathered = _faults(_numbered(turns)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(fault == k, F.lit(False))).alias(k) for k in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"), "initial"))).alias("t"),
    )
    follow = F.zip_with(
        F.slice("t", F.lit(1), F.size("t") - 1), F.slice("t", F.lit(2), F.size("t")), lambda a, b: F.concat(a["initial"], b["initial"])
    )
    found = gathered.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(follow, lambda x: ~x.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.pandas_udf(_repairs, EDITS)(F.array_join("t.letter", "")).alias("r"),
    )
    return found.select("*", "r.cost", "r.edits").drop("r")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (``conv_id``, ``place``, ``role``, ``text``, ``edit``, ``turn``).

    ``plans`` is what ``plan_repairs`` returned for the same ``turns``. Inserted turns have an
    empty text and no ``turn``.
    """
    edits = plans.select("conv_id", F.posexplode("edits").alias("place", "e")).filter("e.edit != 'D'")
    edits = edits.select("conv_id", F.col("place").alias("nth"), "e.*")
    kept = edits.filter("edit != 'I'").join(_numbered(turns).withColumnRenamed("role", "old"), ["conv_id", "place"])
    kept = kept.select("conv_id", "nth", F.coalesce("role", "old").alias("role"), "text", "edit", "turn")
    new = edits.filter("edit = 'I'").select(
        "conv_id", "nth", "role", F.lit("").alias("text"), "edit", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn")
    )
    return kept.unionByName(new).withColumnRenamed("nth", "place")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plans, repaired turns) of ``turns``; the plans are stored, so the search runs once."""
    plans = cut_lineage(plan_repairs(turns))
    return plans, apply_repairs(turns, plans)
