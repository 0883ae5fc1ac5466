"""Bind the warehouse tables the jobs read.

A table is a Parquet dataset named ``<root>/<name>.parquet``. Readers project and filter
lazily, so Catalyst prunes columns and pushes predicates into the scan.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchpay.sources.storage import new_folder

# Tables of the attribution extract, by their role: payments, the order-session map,
# session starts, landing logs, order lines, the user dimension and postal codes.
ATTRIBUTION_TABLES = (
    "payments",
    "guest_payments",
    "session_starts",
    "interaction_logs",
    "order_lines",
    "app_users",
    "user_geolocation",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class AttributionTables:
    """The seven relations of the attribution extract."""

    payments: DataFrame
    guest_payments: DataFrame
    session_starts: DataFrame
    interaction_logs: DataFrame
    order_lines: DataFrame
    users: DataFrame
    geolocation: DataFrame


def attribution_tables(spark: SparkSession, root: str) -> AttributionTables:
    """Bind payments, guest payments, sessions, logs, order lines, users and postal codes."""
    def r(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return AttributionTables(
        payments=r("payments"),
        guest_payments=r("guest_payments"),
        session_starts=r("session_starts"),
        interaction_logs=r("interaction_logs"),
        order_lines=r("order_lines"),
        users=r("app_users"),
        geolocation=r("user_geolocation"),
    )


def colocated(spark: SparkSession, tables: dict[str, DataFrame], key: str, buckets: int) -> dict[str, DataFrame]:
    """Copies of ``tables`` stored in the same ``buckets`` buckets of ``key``.

    Joins and groupings on ``key`` then read matching buckets side by side, without a shuffle.
    Store tables so that several jobs join on one key, and leave out those in which one key
    holds a large share of the rows: a key's rows stay in one bucket.
    """
    found = {}
    for name, df in tables.items():
        stored = f"{name}_by_{key}_{uuid.uuid4().hex}"
        # one file a bucket
        spread = df.repartition(buckets, key)
        spread.write.bucketBy(buckets, key).sortBy(key).option("path", new_folder(spark, stored)).saveAsTable(stored)
        found[name] = spark.table(stored)
    return found
