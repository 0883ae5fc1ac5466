"""Customer journeys: the ad touches that led to an order, or to none.

A touch leads to its user's first order at or after it. Touches leading to one order form a
converting journey, and a user's touches after the last order form a lost one.

``channel_credit`` sees journeys as a Markov chain over ad channels and credits each channel with
the conversions that would be lost without it. ``frequent_sequences`` finds the sequences of ads
that many converting journeys contain.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.functions.campaign import campaign_field
from touchpay.functions.times import ntz, to_datetime
from touchpay.operators.attribution import DEFAULT_PLATFORM, eligible_payments, identified_sessions
from touchpay.operators.merge import keep_latest
from touchpay.operators.ordered import asof_next, next_in_order, previous_in_order
from touchpay.sources.storage import cut_lineage

IN_TIME = ("created_at_pt", "root_session_id")
# Sequences that are sent to every task at once.
SEQUENCES = 50_000


def paid_orders(payments: DataFrame, as_of, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """(user_id, order_id, ordered_at): known users' orders at their first eligible payment."""
    before = F.col("payment_created_at_pt") < ntz(to_datetime(as_of))
    paid = eligible_payments(payments, platform).filter(before & F.col("user_id").isNotNull())
    return paid.groupBy("user_id", "order_id").agg(F.min("payment_created_at_pt").alias("ordered_at"))


def ad_touches(session_starts: DataFrame, interaction_logs: DataFrame, as_of) -> DataFrame:
    """Identified sessions with a landing log before ``as_of``, repeated rows once."""
    sessions = session_starts.filter(F.col("created_at_pt") < ntz(to_datetime(as_of)))
    return identified_sessions(sessions, interaction_logs).drop("guest_id").distinct()


def with_channel(touches: DataFrame, interaction_logs: DataFrame) -> DataFrame:
    """``touches`` with the ``ad_channel`` of the newest copy of their landing log."""
    logs = interaction_logs.select(F.col("id").alias("root_session_id"), "query_parameters", "synced_at")
    newest = keep_latest(logs.join(touches.select("root_session_id"), "root_session_id", "left_semi"), ["root_session_id"], "synced_at")
    joined = touches.join(newest.drop("synced_at"), "root_session_id")
    return joined.withColumn("ad_channel", campaign_field(F.col("query_parameters"), "ad_channel")).drop("query_parameters")


def lead_to_orders(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """``touches`` with ``order_id``, the order that each leads to, or NULL."""
    found = asof_next(touches, orders, "user_id", IN_TIME[0], ["ordered_at", "order_id"], ["order_id"], out="order", how="left")
    return found.select(*touches.columns, F.col("order.order_id").alias("order_id"))


def removal_effects(moves: dict[tuple, int], lost: dict, won: dict) -> dict:
    """Share of all conversions that end if a channel leads nowhere any more, by channel.

    ``moves[a, b]`` counts steps from channel a to channel b; ``lost`` and ``won`` count the
    journeys that end at a channel without and with an order.
    """
    channels = sorted({*lost, *won, *(c for pair in moves for c in pair)}, key=lambda c: (c is not None, c))
    at = {c: i for i, c in enumerate(channels)}
    step = np.zeros((len(channels), len(channels)))
    for (a, b), n in moves.items():
        step[at[a], at[b]] = n
    ends = np.array([[lost.get(c, 0), won.get(c, 0)] for c in channels], float).reshape(-1, 2)
    touches = step.sum(axis=1) + ends.sum(axis=1)
    starts = (touches - step.sum(axis=0)) / max(1, ends.sum())
    if not ends[:, 1].any():
        return dict.fromkeys(channels, 0.0)
    # expected visits to each channel from each other one
    visits = np.linalg.inv(np.eye(len(channels)) - step / touches[:, None])
    converts = visits @ (ends[:, 1] / touches)
    reached = starts @ visits / np.diag(visits)
    # without a channel, all journeys that would have reached it are lost
    return dict(zip(channels, (reached * converts / (starts @ converts)).tolist(), strict=True))


def channel_credit(touches: DataFrame) -> DataFrame:
    """(ad_channel, journeys, removal_effect, attributed_orders) for touches with ``ad_channel`` and
    ``order_id``.

    One row per pair of channels that follow each other goes to the driver. No channel is a
    channel too (NULL). Attributed orders share out all converting journeys.
    """
    spark = touches.sparkSession
    here = touches.withColumn("here", F.struct("order_id", "ad_channel"))
    ahead = next_in_order(here, "user_id", list(IN_TIME), "here", "ahead").withColumn("ahead", F.col("ahead.v"))
    goes_on = F.col("ahead").isNotNull() & F.col("ahead.order_id").eqNullSafe(F.col("order_id"))
    steps = ahead.groupBy(
        "ad_channel", goes_on.alias("goes_on"), F.when(goes_on, F.col("ahead.ad_channel")).alias("next"), F.col("order_id").isNotNull().alias("won")
    ).count().collect()
    moves, lost, won = Counter(), Counter(), Counter()
    for r in steps:
        if r["goes_on"]:
            moves[r["ad_channel"], r["next"]] += r["count"]
        else:
            (won if r["won"] else lost)[r["ad_channel"]] += r["count"]
    effects = removal_effects(moves, lost, won)
    share = sum(won.values()) / (sum(effects.values()) or 1.0)
    credit = spark.createDataFrame(
        [(c, x, x * share) for c, x in effects.items()], "channel string, removal_effect double, attributed_orders double"
    )
    journeys = touches.select("ad_channel", "user_id", "order_id").distinct().groupBy("ad_channel").agg(F.count(F.lit(1)).alias("journeys"))
    return journeys.join(F.broadcast(credit), F.col("ad_channel").eqNullSafe(F.col("channel"))).drop("channel")


def _contained(journeys: Iterator[pd.DataFrame], sequences: list[tuple[int, list[str]]]) -> Iterator[pd.DataFrame]:
    """How many journeys contain each numbered sequence: one walk down the sequences' trie each."""
    trie: dict = {}
    for number, sequence in sequences:
        node = trie
        for ad in sequence:
            node = node.setdefault(ad, {})
        node[None] = number
    counts: Counter = Counter()
    for frame in journeys:
        for ads in frame["ads"]:
            places: dict[str, list[int]] = {}
            for i, ad in enumerate(ads):
                places.setdefault(ad, []).append(i)
            open_nodes = [(trie, -1)]
            while open_nodes:
                node, at = open_nodes.pop()
                if None in node:
                    counts[node[None]] += 1
                # the first place after the last one found leaves most room for the rest
                for ad in places.keys() & node.keys():
                    k = bisect_right(places[ad], at)
                    if k < len(places[ad]):
                        open_nodes.append((node[ad], places[ad][k]))
    yield pd.DataFrame({"number": list(counts), "lost": list(counts.values())}, dtype="int64")


def frequent_sequences(touches: DataFrame, least: int = 2, one_in: int = 200) -> DataFrame:
    """(ad_sequence, orders, lost): sequences of ads that converting journeys contain, in their order
    but not necessarily side by side, for touches with ``ad_attribution_id`` and ``order_id``.

    A sequence counts if at least ``least`` and at least one in ``one_in`` of the converting
    journeys contain it. ``lost`` counts the lost journeys that do. Repeats of an ad side by
    side are one touch. Each journey is gathered into one row, without the ads that are too
    rare to count.
    """
    here = touches.withColumn("here", F.struct("order_id", "ad_attribution_id"))
    before = previous_in_order(here, "user_id", list(IN_TIME), "here", "before")
    apart = before.filter(~F.col("before.v").eqNullSafe(F.col("here")))
    merged = cut_lineage(apart.select("user_id", "order_id", *IN_TIME, "ad_attribution_id"))
    won = merged.filter("order_id IS NOT NULL")
    total = won.select("user_id", "order_id").distinct().count()
    need = max(least, -(-total // one_in))
    common = won.select("user_id", "order_id", "ad_attribution_id").distinct().groupBy("ad_attribution_id").count().filter(F.col("count") >= need)
    rows = merged.join(common.select("ad_attribution_id"), "ad_attribution_id", "left_semi")
    in_order = F.sort_array(F.collect_list(F.struct(*IN_TIME, "ad_attribution_id")))["ad_attribution_id"]
    journeys = cut_lineage(rows.groupBy("user_id", "order_id").agg(in_order.alias("ads")))
    sequences = journeys.filter("order_id IS NOT NULL").select(F.transform("ads", lambda a: F.array(a)).alias("sequence"))
    # half below the wanted count, so that rounding can't raise it
    span = PrefixSpan(minSupport=min(1.0, (need - 0.5) / max(1, sequences.count())), maxPatternLength=(1 << 31) - 1)
    found = span.findFrequentSequentialPatterns(sequences)
    numbered = cut_lineage(found.select(F.monotonically_increasing_id().alias("number"), F.flatten("sequence").alias("ad_sequence"), F.col("freq").alias("orders")))
    blocks = max(1, -(-numbered.count() // SEQUENCES))
    lost = journeys.filter("order_id IS NULL").select("ads")
    counts = None
    for block in range(blocks):
        part = [(r["number"], r["ad_sequence"]) for r in numbered.filter(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).collect()]
        shared = touches.sparkSession.sparkContext.broadcast(part)
        hits = lost.mapInPandas(lambda frames, shared=shared: _contained(frames, shared.value), "number long, lost long")
        counts = hits if counts is None else counts.unionByName(hits)
    summed = counts.groupBy("number").agg(F.sum("lost").alias("lost"))
    return numbered.join(summed, "number", "left").select("ad_sequence", "orders", F.coalesce("lost", F.lit(0)).alias("lost"))
