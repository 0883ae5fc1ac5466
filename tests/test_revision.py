"""First and final answers against a recomputation per payment in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from touchpay.operators.revision import attribution_revisions

DAY = dt.datetime(2025, 11, 30)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def answer(sessions, payment, late):
    """(session, key) of the run start in force, over the sessions that had arrived or all."""
    seen = sorted((s[2], s[0], s[3]) for s in sessions if s[1] == payment[0] and s[2] <= payment[3] and (late or s[4] <= payment[4]))
    for i in range(len(seen) - 1, -1, -1):
        if i == 0 or seen[i - 1][2] != seen[i][2]:
            return seen[i][1], seen[i][2]
    return None, None


def made_up(seed, keys, late):
    rng = random.Random(seed)
    sessions = []
    for i in range(400):
        t = rng.randrange(3000)
        delay = rng.randrange(2000) if rng.random() < late else rng.randrange(5)
        sessions.append((i, rng.choice([1, 1, 1, 2, 3]), at(t), rng.choice(keys), at(t + delay)))
    payments = []
    for i in range(120):
        t = rng.randrange(3100)
        payments.append((rng.choice([1, 2, 3, 4]), None if i % 9 == 0 else "a@b.cd", i, at(t), at(t + rng.randrange(60))))
    return sessions, payments


@pytest.mark.parametrize("keys,late", [(("x", "X", ""), 0.3), (("x",) * 30 + ("y",), 0.5), (("x",), 0.9)])
def test_matches_recomputation(spark, keys, late):
    sessions, payments = made_up(len(keys), keys, late)
    s = spark.createDataFrame(sessions, "root_session_id long, user_id long, created_at_pt timestamp_ntz, ad_attribution_id string, synced_at timestamp_ntz")
    p = spark.createDataFrame(payments, "user_id long, email string, order_id long, payment_date timestamp_ntz, arrived_at timestamp_ntz")
    got = {r.order_id: tuple(r)[5:] for r in attribution_revisions(p, s, size=4).collect()}
    want = {}
    for q in payments:
        first, last = answer(sessions, q, False), answer(sessions, q, True)
        kind = "unchanged" if first[0] == last[0] else "added" if first[0] is None else "moved" if first[1] == last[1] else "rekeyed"
        want[q[2]] = (*first, *last, kind)
    assert got == want
    assert len({w[4] for w in want.values()}) > 1
