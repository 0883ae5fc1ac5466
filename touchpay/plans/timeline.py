"""The customer timeline, merged from daily arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchpay.operators.timeline import arrivals, merge_arrivals, read_timeline
from touchpay.plans.defaults import PLATFORM
from touchpay.sources.storage import new_folder
from touchpay.sources.tables import read_table


def customer_timeline(
    spark: SparkSession, root: str, target: str | None = None, days: Sequence[str] | None = None, platform: str = PLATFORM
) -> DataFrame:
    """Every customer's visits and payments in order, after merging the arrivals of ``days`` (by
    default of all days) into the table at ``target``."""
    target = target or new_folder(spark, "customer_timeline")
    tables = [read_table(spark, root, name) for name in ("session_starts", "interaction_logs", "payments")]
    merge_arrivals(spark, target, arrivals(*tables, days, platform))
    return read_timeline(spark, target)
