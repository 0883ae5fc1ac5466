"""Channel credit against a hand-computed case and plain simulation; sequences against counting."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from touchpay.operators.journeys import channel_credit, frequent_sequences, lead_to_orders, removal_effects

NOON = dt.datetime(2025, 11, 1, 12)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def test_three_channels_by_hand():
    """start -> a (2 of 3) or b; a -> b (1/2), order (1/2); b -> c (1/2), order (1/2); c -> lost.

    An order follows with 2/3 * (1/2 + 1/2 * 1/2) + 1/3 * 1/2 = 2/3. Without a: 1/6. Without
    b: 1/3. Without c nothing changes.
    """
    effects = removal_effects({("a", "b"): 1, ("b", "c"): 1}, {"c": 1}, {"a": 1, "b": 1})
    assert effects == pytest.approx({"a": 1 - (1 / 6) / (2 / 3), "b": 1 - (1 / 3) / (2 / 3), "c": 0.0})
    assert removal_effects({}, {None: 4}, {}) == {None: 0.0}


def chance(journeys, without=()):
    """Chance of an order from the start, by following the chain step by step."""
    steps = defaultdict(Counter)
    for channels, won in journeys:
        for a, b in itertools.pairwise(["start", *channels, "won" if won else "lost"]):
            steps[a][b] += 1
    here, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        there = defaultdict(float)
        for a, p in here.items():
            for b, n in steps[a].items():
                if b == "won":
                    won += p * n / steps[a].total()
                elif b != "lost" and b not in without:
                    there[b] += p * n / steps[a].total()
        here = there
    return won


def made_up(seed=4, users=12):
    """Touches, orders, and the journeys they make."""
    rng = random.Random(seed)
    touches, orders = [], []
    for u in range(users):
        orders += [(u, 10 * u + k, at(rng.randrange(0, 400, 20))) for k in range(rng.randrange(4))]
        touches += [(1000 * u + i, u, at(rng.randrange(0, 420, 5)), rng.choice("xyz"), rng.choice(["s", "v", None])) for i in range(25)]
    journeys = defaultdict(list)
    for t in sorted(touches, key=lambda t: (t[2], t[0])):
        ahead = [(o[2], o[1]) for o in orders if o[0] == t[1] and o[2] >= t[2]]
        journeys[t[1], min(ahead)[1] if ahead else None].append(t)
    return touches, orders, journeys


@pytest.fixture(scope="module")
def tables(spark):
    touches, orders, journeys = made_up()
    t = spark.createDataFrame(touches, "root_session_id long, user_id long, created_at_pt timestamp_ntz, ad_attribution_id string, ad_channel string")
    o = spark.createDataFrame(orders, "user_id long, order_id long, ordered_at timestamp_ntz")
    return lead_to_orders(t, o), journeys


def test_channel_credit(tables):
    touches, journeys = tables
    lists = [([t[4] for t in ts], order is not None) for (_, order), ts in journeys.items()]
    whole, won = chance(lists), sum(w for _, w in lists)
    effects = {c: 1 - chance(lists, [c]) / whole for c in ("s", "v", None)}
    got = {r.ad_channel: (r.journeys, r.removal_effect, r.attributed_orders) for r in channel_credit(touches).collect()}
    for c, effect in effects.items():
        assert got[c] == pytest.approx((sum(c in channels for channels, _ in lists), effect, won * effect / sum(effects.values())))
    assert channel_credit(touches.limit(0)).count() == 0


def test_frequent_sequences(tables):
    touches, journeys = tables
    won, lost = Counter(), Counter()
    for (_, order), ts in journeys.items():
        ads = [k for k, _ in itertools.groupby(t[3] for t in ts)]
        held = {()}
        for ad in ads:
            held |= {(*s, ad) for s in held}
        (lost if order is None else won).update(held - {()})
    need = max(2, -(-sum(order is not None for _, order in journeys) // 3))
    got = {tuple(r.ad_sequence): (r.orders, r.lost) for r in frequent_sequences(touches, one_in=3).collect()}
    assert got == {s: (n, lost[s]) for s, n in won.items() if n >= need} and max(map(len, got)) > 2
