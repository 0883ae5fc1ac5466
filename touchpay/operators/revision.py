"""Attribution as it stood when a payment arrived: an as-of search on two time axes.

A session happens at one time and reaches the warehouse at another. The first answer for a payment
may only use sessions that had arrived by then, and runs of one ad are collapsed among those
alone, so a session that arrives late can start, split or extend a run.

Each user's sessions are numbered in time and cut into chunks of bounded size, one array each; all
but the busiest users have a single chunk. A payment looks into the chunk before it: the last
session that had arrived names the ad, the last one of another ad ends the search, and the
run starts after that. Payments whose run reaches back further go on to an earlier chunk, past any
stretch that holds this one ad only. No user's history is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.operators.attribution import (
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_PLATFORM,
    attribute_payments,
    cohort_users,
    collapse_touch_runs,
    eligible_payments,
    payment_lookback,
)
from touchpay.operators.batching import rank_in_order
from touchpay.operators.ordered import asof_last
from touchpay.sources.storage import cut_lineage

# Sessions per chunk.
CHUNK = 256


def arrived_payments(
    payments: DataFrame, guest_payments: DataFrame, as_of, platform: str = DEFAULT_PLATFORM,
    days: int = DEFAULT_LOOKBACK_DAYS, min_orders: int = 2,
) -> DataFrame:
    """Recent eligible payments of repeat buyers, one row per (user, email, order, time), with the
    time ``arrived_at`` at which the first of their rows was loaded."""
    recent = payment_lookback(eligible_payments(payments, platform), as_of, days).filter(F.col("user_id").isNotNull())
    once = recent.groupBy("user_id", "email", "order_id", F.col("payment_created_at_pt").alias("payment_date"))
    return once.agg(F.min("loaded_at").alias("arrived_at")).join(cohort_users(guest_payments, min_orders), "user_id", "left_semi")


def arrived_sessions(session_starts: DataFrame, interaction_logs: DataFrame) -> DataFrame:
    """Identified sessions, repeated rows once, with the time ``synced_at`` at which the first
    copy of their landing log arrived. Sessions without a log are no touches."""
    first = interaction_logs.groupBy(F.col("id").alias("root_session_id")).agg(F.min("synced_at").alias("synced_at"))
    known = session_starts.filter(F.col("user_id").isNotNull() & F.col("ad_attribution_id").isNotNull())
    return known.select("root_session_id", "user_id", "created_at_pt", "ad_attribution_id").distinct().join(first, "root_session_id")


def _chunks(sessions: DataFrame, size: int) -> DataFrame:
    """(user_id, chunk, starts_at, touches, skip_to, skip_from): sessions in time order, by chunk.

    The chunks from ``skip_to`` up to this one hold one ad only, the same; the first of
    them has a session that arrived by ``skip_from``.
    """
    hour = F.unix_date(F.to_date("created_at_pt")).cast("long") * 24 + F.hour("created_at_pt")
    ranked = rank_in_order(sessions, ["created_at_pt", "root_session_id"], ["user_id"], out="nth", bucket=hour)
    touch = F.struct("nth", "created_at_pt", "root_session_id", "ad_attribution_id", "synced_at")
    chunks = ranked.groupBy("user_id", F.floor((F.col("nth") - 1) / size).alias("chunk")).agg(
        F.min("created_at_pt").alias("starts_at"),
        F.sort_array(F.collect_list(touch)).alias("touches"),
        F.min("synced_at").alias("first_synced"),
        F.when(F.min("ad_attribution_id") == F.max("ad_attribution_id"), F.min("ad_attribution_id")).alias("only"),
    )
    # one row per chunk from here on
    by_user = Window.partitionBy("user_id").orderBy("chunk")
    goes_on = F.coalesce(F.col("only") == F.lag("only").over(by_user), F.lit(False))
    marked = chunks.withColumn("head", F.when(~goes_on, F.struct("chunk", "first_synced")))
    head = F.last("head", ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.withColumn("head", head).select(
        "user_id", "chunk", "starts_at", "touches", F.col("head.chunk").alias("skip_to"), F.col("head.first_synced").alias("skip_from")
    )


def _look(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """One step of the search: the ad in force and the earliest session of its ``run`` so far, after
    looking into chunk ``at``; ``at`` becomes the chunk to look into next, NULL at the end."""
    found = rows.join(chunks.select("user_id", F.col("chunk").alias("at"), "touches", "skip_to", "skip_from"), ["user_id", "at"])

    def there(t: Column) -> Column:
        return (t["created_at_pt"] <= F.col("payment_date")) & (t["synced_at"] <= F.col("arrived_at"))

    found = found.withColumn("touches", F.filter("touches", there))
    found = found.withColumn("ad", F.coalesce("ad", F.try_element_at("touches", F.lit(-1))["ad_attribution_id"]))
    other = F.try_element_at(F.filter("touches", lambda t: t["ad_attribution_id"] != F.col("ad")), F.lit(-1))
    found = found.withColumn("other", other["nth"])
    start = F.get(F.filter("touches", lambda t: t["nth"] > F.coalesce("other", F.lit(0))), 0)
    found = found.withColumn("run", F.coalesce(start["root_session_id"], "run"))
    # the rest of this chunk's stretch holds the same ad, so only its first chunk can matter
    skip = (F.col("skip_to") < F.col("at")) & (F.col("skip_from") <= F.col("arrived_at"))
    earlier = F.when(F.col("other").isNull() & (F.col("at") > 0), F.when(skip, F.col("skip_to")).otherwise(F.col("at") - 1))
    return found.withColumn("at", earlier).select(rows.columns)


def attribute_on_arrival(payments: DataFrame, sessions: DataFrame, size: int = CHUNK) -> DataFrame:
    """``payments`` with ``initial_session_id`` and ``initial_key``: the run start in force at
    ``payment_date`` among the sessions that had arrived by ``arrived_at``, else NULL.

    ``sessions`` are those of ``arrived_sessions``. Every payment stays.
    """
    chunks = cut_lineage(_chunks(sessions.join(payments.select("user_id").distinct(), "user_id", "left_semi"), size))
    first = asof_last(payments, chunks, "user_id", "payment_date", ["starts_at", "chunk"], ["chunk"], out="first", how="left")
    text, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    rows = cut_lineage(first.select(*payments.columns, F.col("first.chunk").alias("at"), text.alias("ad"), number.alias("run")))
    done = rows.filter("at IS NULL")
    while True:
        rows = rows.filter("at IS NOT NULL")
        if rows.isEmpty():
            break
        rows = cut_lineage(_look(rows, chunks))
        done = done.unionByName(rows.filter("at IS NULL"))
    return done.select(*payments.columns, F.col("run").alias("initial_session_id"), F.when(F.col("run").isNotNull(), F.col("ad")).alias("initial_key"))


def attribution_revisions(payments: DataFrame, sessions: DataFrame, size: int = CHUNK) -> DataFrame:
    """The first and the final answer for each payment, and how they differ.

    ``revision`` is ``unchanged`` (the same session, or none), ``added`` (none at first), ``moved``
    (another session of the same ad) or ``rekeyed`` (another ad).
    """
    touches = sessions.join(payments.select("user_id").distinct(), "user_id", "left_semi").drop("synced_at")
    final = attribute_payments(payments, collapse_touch_runs(touches), how="left").select(
        *payments.columns, F.col("root_session_id").alias("final_session_id"), F.col("ad_attribution_id").alias("final_key")
    )
    both = attribute_on_arrival(final, sessions, size)
    revision = (
        F.when(F.col("initial_session_id").eqNullSafe(F.col("final_session_id")), "unchanged")
        .when(F.col("initial_session_id").isNull(), "added")
        .when(F.col("initial_key") == F.col("final_key"), "moved")
        .otherwise("rekeyed")
    )
    return both.select(*payments.columns, "initial_session_id", "initial_key", "final_session_id", "final_key", revision.alias("revision"))
