"""Customer timeline: every customer's visits and payments as one ordered history.

The stored table only grows. A merge adds the arrivals it does not hold yet, each day's in a
partition of its own, and rewrites nothing, so the order of the merges does not matter and a
repeated one adds nothing. Positions depend on what arrives later and are counted when reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.functions.times import ntz
from touchpay.operators.attribution import DEFAULT_PLATFORM, eligible_payments
from touchpay.operators.batching import rank_in_order
from touchpay.sources.storage import folder_has_data

SCHEMA = "user_id bigint, kind string, event_id bigint, happened_at timestamp_ntz, ad_attribution_id string, arrived_on date"
KEY = ["kind", "event_id"]


def arrivals(
    session_starts: DataFrame, interaction_logs: DataFrame, payments: DataFrame,
    days: Sequence[str] | None = None, platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Known users' visits and eligible payments with the day they arrived on.

    A visit arrives with the first copy of its landing log, and never without one. ``days`` keeps
    the arrivals of some days.
    """
    logged = interaction_logs.groupBy(F.col("id").alias("root_session_id")).agg(F.to_date(F.min("synced_at")).alias("arrived_on"))
    sessions = session_starts.filter(F.col("user_id").isNotNull())
    visits = sessions.select("user_id", "root_session_id", "created_at_pt", "ad_attribution_id").distinct().join(logged, "root_session_id")
    paid = eligible_payments(payments, platform).filter(F.col("user_id").isNotNull())
    found = visits.select(
        "user_id", F.lit("visit").alias("kind"), F.col("root_session_id").alias("event_id"),
        F.col("created_at_pt").alias("happened_at"), "ad_attribution_id", "arrived_on",
    ).unionByName(paid.select(
        "user_id", F.lit("payment").alias("kind"), F.col("payment_id").alias("event_id"),
        F.col("payment_created_at_pt").alias("happened_at"), F.lit(None).cast("string").alias("ad_attribution_id"),
        F.to_date("loaded_at").alias("arrived_on"),
    ))
    return found if days is None else found.filter(F.col("arrived_on").isin([F.to_date(ntz(f"{d} 00:00:00")) for d in days]))


def merge_arrivals(spark: SparkSession, path: str, events: DataFrame) -> None:
    """Add those ``events`` to the table at ``path`` that it does not hold. One merge at a time."""
    if folder_has_data(spark, path):
        # the arrivals are the small side: the history is looked through where it lies
        held = spark.read.schema(SCHEMA).parquet(path).select(*KEY).join(events.select(*KEY), KEY, "left_semi")
        events = events.join(held, KEY, "left_anti")
    events.repartition("arrived_on", F.pmod(F.xxhash64("user_id", "event_id"), F.lit(8))).write.mode("append").partitionBy("arrived_on").parquet(path)


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with ``position``, each event's place in its user's history from 1:
    by time, visits before payments of the same instant, then by id."""
    hour = F.unix_date(F.to_date("happened_at")).cast("long") * 24 + F.hour("happened_at")
    ordered = rank_in_order(
        spark.read.schema(SCHEMA).parquet(path), [F.col("happened_at"), F.desc("kind"), F.col("event_id")], ["user_id"], "position", bucket=hour
    )
    return ordered.select("user_id", F.col("position").cast("int").alias("position"), *KEY, "happened_at", "ad_attribution_id")
