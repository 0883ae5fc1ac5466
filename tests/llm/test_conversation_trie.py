"""The trie of conversations against prefixes listed in Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from touchpay.llm import prefixes
from touchpay.llm.prefixes import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def table(spark, conversations):
    """conversations: {conv_id: [(role, text), ...]}; made up for the test."""
    rows = [(c, i, *t, "clash") for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def brute(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        kids = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        out.append((min(members), len(path), parent, len(members), len(kids), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(n, seed=3):
    rng = random.Random(seed)
    said = [("user", "a b"), ("assistant", "c"), ("user", ""), ("system", "d e f"), ("us", "era b")]
    return {c: [rng.choice(said) for _ in range(rng.randint(0, 5))] for c in range(n)}


@pytest.mark.parametrize("skeleton", [prefixes.SKELETON, 40])
def test_matches_listed_prefixes(spark, monkeypatch, skeleton):
    monkeypatch.setattr(prefixes, "SKELETON", skeleton)
    monkeypatch.setattr(prefixes, "IDS", 3)
    conversations = made_up(300)
    conversations |= {1000 + c: [("user", "a b"), ("assistant", "c"), ("user", "again")] for c in range(200)}
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations]], "conv_id bigint")
    got = conversation_trie(table(spark, conversations), ids).collect()
    assert sorted(map(tuple, got), key=repr) == brute(conversations)


def test_ranges_share_nodes(spark):
    """More than one range, so that the skeleton is not just the root."""
    paths = prefixes._paths(table(spark, made_up(500)), None)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows, skeleton = prefixes._sorted_ranges(paths)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows.rdd.getNumPartitions() > 1 and len(skeleton.parents) > 1


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"), (2, None, "", ""), (3, 1, "user", "b " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    want = brute({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")], 3: [("user", "b " * 50_000)]})
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=repr) == want
    assert conversation_trie(turns.limit(0)).count() == 0
    alone = conversation_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [tuple(r)[:7] for r in alone] == [(1, 0, None, 3, 0, 1, 0)]
