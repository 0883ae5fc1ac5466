"""Erasure of customers: every row that the tables hold about them goes, all others stay.

A request names a user. Everything else that identifies the user is looked up first and stored
beside the request: orders, sessions and the customer identifier. Each table is then written anew
without the rows that match. Only keys of the requesters are joined to the large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.functions.text import trimmed_or_empty
from touchpay.sources.tables import read_table, table_path

# Columns of each table that tell whose a row is, with the kind of key that they hold.
OWNED_BY = {
    "app_users": {"user_id": "user"},
    "payments": {"user_id": "user", "order_id": "order"},
    "guest_payments": {"user_id": "user", "order_id": "order"},
    "order_lines": {"user_id": "user", "order_id": "order"},
    "session_starts": {"root_session_id": "session"},
    "interaction_logs": {"id": "session"},
    "user_geolocation": {"customer_identifier": "customer"},
    "purchase_rows": {"order_id": "order"},
}
# Where the keys of a user stand beside the user's id.
FOUND_IN = {
    "order": (("payments", "order_id"), ("guest_payments", "order_id"), ("order_lines", "order_id")),
    "session": (("session_starts", "root_session_id"),),
    "customer": (("app_users", "customer_identifier"),),
}


def personal_keys(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """(kind, value): all keys, as text, of the users whose ``user_id`` is in ``requests``."""
    users = requests.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    found = users.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("value"))
    for kind, places in FOUND_IN.items():
        for name, column in places:
            theirs = tables[name].join(users, "user_id", "left_semi").filter(F.col(column).isNotNull())
            found = found.unionByName(theirs.select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value")))
    return found.distinct()


def _key(name: str, table: DataFrame, column: str) -> Column:
    """A row's key as text; export rows may name their order in either of two columns, padded."""
    if name == "purchase_rows":
        return trimmed_or_empty(F.coalesce("order_id", "id"))
    return table[column].cast("string")


def without_keys(name: str, table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` that none of ``keys`` matches, unchanged."""
    for column, kind in OWNED_BY[name].items():
        gone = keys.filter(F.col("kind") == kind).select(F.col("value").alias("__gone"))
        table = table.join(gone, _key(name, table, column) == F.col("__gone"), "left_anti")
    return table


def erase(spark: SparkSession, root: str, requests: DataFrame, target: str) -> DataFrame:
    """Write the tables under ``root`` to the new folder ``target`` without the requesters' rows, and
    report per table how many rows there were, went and are left.

    The keys erased lie in ``target/erased_keys``. ``root`` is not changed: point readers to
    ``target``, then drop the old tables. The same requests on ``target`` delete nothing.
    """
    tables = {name: read_table(spark, root, name) for name in OWNED_BY}
    personal_keys(tables, requests).write.parquet(f"{target}/erased_keys")
    keys = spark.read.parquet(f"{target}/erased_keys")
    report = []
    for name, table in tables.items():
        without_keys(name, table, keys).write.parquet(table_path(target, name))
        before, left = table.count(), read_table(spark, target, name).count()
        report.append((name, before, before - left, left))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_deleted bigint, rows_left bigint")
