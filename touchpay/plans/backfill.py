"""Deliver paid orders that the purchase export left undelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpay.operators.backfill import conversion_events
from touchpay.operators.delivery import AcceptingTransport, Transport
from touchpay.plans.defaults import OFFLINE_DATASET
from touchpay.plans.quality import undelivered_paid_orders
from touchpay.plans.replay import ReplayRun, deliver_events
from touchpay.sources.storage import new_folder
from touchpay.sources.tables import read_table


def backfill_run(
    spark: SparkSession, root: str, transport: Transport | None = None, dataset: str = OFFLINE_DATASET, folder: str | None = None, **kw
) -> ReplayRun:
    """Post one offline event per undelivered paid order. ``kw`` are those of ``deliver_events``."""
    folder = folder or new_folder(spark, "backfill")
    tables = [read_table(spark, root, name) for name in ("app_users", "user_geolocation")]
    events = conversion_events(read_table(spark, root, "payments"), undelivered_paid_orders(spark, root), *tables, dataset)
    run_id = folder.rstrip("/").rsplit("/", 1)[-1]
    return deliver_events(spark, events, folder, run_id, "offline62d", dataset, transport or AcceptingTransport(), test=False, **kw)


def backfill_missing_conversions(spark: SparkSession, root: str, **kw) -> DataFrame:
    """The events delivered for paid orders that the purchase export left out."""
    return backfill_run(spark, root, **kw).events.select(
        "order_id", "batch_no", "event_name", "event_time", "value", "currency", "em", "ph", "zp", "event_id", "action_source"
    )
