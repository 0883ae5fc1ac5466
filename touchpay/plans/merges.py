"""Merged tables: the newest copy of each landing log, and daily extracts merged by key."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from touchpay.functions.times import to_datetime
from touchpay.operators import attribution as A
from touchpay.operators.merge import merge_into
from touchpay.plans.defaults import AS_OF, LOOKBACK_DAYS, PLATFORM
from touchpay.sources.storage import new_folder
from touchpay.sources.tables import attribution_tables, read_table

LOG_KEY = ("id",)
EXTRACT_KEY = ("user_id", "order_id", "payment_date", "email", "zipcode")


def interaction_log_latest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the landing logs into a table keyed by id; the newest ``synced_at`` wins."""
    target = target or new_folder(spark, "interaction_log_latest")
    logs = read_table(spark, root, "interaction_logs")
    return merge_into(spark, target, logs, LOG_KEY, "synced_at")


def daily_runs(end=AS_OF, days: int = 7) -> list[_dt.datetime]:
    last = to_datetime(end)
    return [last - _dt.timedelta(days=days - 1 - i) for i in range(days)]


def attributed_orders_merge(
    spark: SparkSession,
    root: str,
    as_of_values=None,
    platform: str = PLATFORM,
    lookback: int = LOOKBACK_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Merge successive daily extracts into one table keyed by payment and postal code;
    each key keeps the values of the latest run holding it.

    All runs are computed in one plan (touches are shared) and staged once, then merged in
    a single keyed merge with ``last_run_as_of`` as the version: per key the newest run wins,
    exactly as merging the runs one by one in ``as_of`` order would give, with one rewrite
    of the target instead of one per run. Re-running any run, or all, changes nothing.
    """
    runs = sorted(to_datetime(a) for a in (as_of_values or daily_runs()))
    t = attribution_tables(spark, root)
    staged_path = new_folder(spark, "extract_runs")
    A.attribution_runs(t, runs, platform, lookback).write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path).withColumnRenamed("run_as_of", "last_run_as_of")
    target = target or new_folder(spark, "attributed_orders")
    current = merge_into(spark, target, staged, EXTRACT_KEY, "last_run_as_of")
    cols = [c for c in A.EXTRACT_COLUMNS] + ["last_run_as_of"]
    return current.select(*cols)
