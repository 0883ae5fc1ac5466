"""Cheapest repairs against a search over all edits."""

from __future__ import annotations

import heapq
import hashlib
import itertools
import random
import re

from touchpay.llm.queries import conversation_repairs
from touchpay.llm.repair import apply_repairs, cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, cost string"
SOUND = re.compile(r"(s?(ua)+)?")


def brute(turns):
    """(cost, letters) by trying whole sequences of edits, cheapest first, without any state but them."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        if len(roles) > len(turns) + 2 or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        for r in "ua":
            heapq.heappush(heap, (cost + 5, letters + "I", at, roles + r))
        if at < len(turns):
            t, extra = turns[at], 5 * turns[at].isupper()
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, roles))
            if t != "x":
                if t in "suaSUA":
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, roles + t.lower()))
                for r in "ua":
                    heapq.heappush(heap, (cost + extra + 1, letters + "R", at + 1, roles + r))
    raise AssertionError


def test_every_short_conversation():
    for n in range(5):
        for turns in itertools.product("suaxoSUAO" if n < 4 else "suaxU", repeat=n):
            assert cheapest_edits("".join(turns)) == brute("".join(turns)), turns


def test_longer_conversations():
    rng = random.Random(2)
    for _ in range(60):
        turns = "".join(rng.choices("suaxoSUAO", [1, 6, 6, 2, 1, 1, 1, 1, 1], k=8))
        assert cheapest_edits(turns) == brute(turns), turns


def test_very_long_conversation():
    rng = random.Random(3)
    cost, letters = cheapest_edits("".join(rng.choices("suaxUA", [1, 40, 40, 10, 4, 4], k=20_000)))
    assert cost > 0 and len(letters) >= 20_000


def repaired_text(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    # made up: damaged chats
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello! \n"), (1, 4, "user", "Bye"), (1, 4, "user", "Bye"), (1, 6, "assistant", " \t"),
        (2, 3, "assistant", "Yes."), (2, 4, "assistant", "No."),
        (3, None, None, None), (3, 7, "tool", "x."),
        (4, None, "user", "a."), (None, 1, "user", "a."),
    ]
    turns = spark.createDataFrame([(*r, "p", "c") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(turns, ids).collect()}
    assert got == {
        1: (3, 1, 1, 1, 1, 6, "KKDDD", repaired_text(["user:Hi.", "assistant:Hello! \n"])),
        2: (0, 0, 0, 0, 1, 1, "RK", repaired_text(["user:Yes.", "assistant:No."])),
        3: (0, 1, 0, 0, 1, 4, "DD", repaired_text([])),
        4: (0, 0, 0, 0, 0, 2, "D", repaired_text([])),
        5: (0, 0, 0, 0, 0, 0, "", repaired_text([])),
    }
    plans, repaired = repair_conversations(turns)
    assert sorted((r.conv_id, r.place, r.edit, r.turn) for r in repaired.collect()) == [(1, 0, "K", 0), (1, 1, "K", 1), (2, 0, "R", 3), (2, 1, "K", 4)]
    assert conversation_repairs(turns.limit(0), ids.limit(0)).count() == 0


def test_inserted_turns(spark):
    # made up: an answer without a question
    turns = spark.createDataFrame([(1, 5, "assistant", "a."), (1, 6, "tool", "b.")], "conv_id bigint, turn int, role string, text string")
    edits = [("I", None, "user"), ("K", 1, None), ("D", 2, None)]
    plans = spark.createDataFrame([(1, edits)], "conv_id bigint, edits array<struct<edit: string, place: int, role: string>>")
    got = sorted(map(tuple, apply_repairs(turns, plans).collect()))
    assert got == [(1, 0, "user", "", "I", None), (1, 1, "assistant", "a.", "K", 5)]
