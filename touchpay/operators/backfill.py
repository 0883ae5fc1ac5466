"""Conversion events built from payments, for paid orders that no purchase export row delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.functions.times import epoch_in_zone
from touchpay.operators.attribution import DEFAULT_PLATFORM, eligible_payments, platform_scope
from touchpay.operators.events import offline_event_rows
from touchpay.operators.purchases import cleaned_fields, evaluate_once, resolve_aliases

SHOP_ZONE = "America/Los_Angeles"
# What differs between the copies of a payment that was loaded twice.
LOAD_COLUMNS = ("payment_id", "loaded_at")


def paid_totals(payments: DataFrame, orders: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Per order of ``orders`` the sum ``value`` of its eligible payments, copies counted once, and
    its earliest payment ``first``. Orders without a sum above zero drop out."""
    eligible = eligible_payments(payments, platform).join(orders.select("order_id"), "order_id", "left_semi")
    once = eligible.groupBy(*[c for c in payments.columns if c not in LOAD_COLUMNS]).agg(F.min("payment_id").alias("payment_id"))
    first = F.struct("payment_created_at_pt", "payment_id", "user_id", "email", "currency")
    totals = once.groupBy("order_id").agg(F.sum("payment_amount").alias("value"), F.min(first).alias("first"))
    return totals.filter((F.col("value") > 0) & ~F.isnan("value")).select("order_id", "value", "first.*")


def newest_postal_codes(geolocation: DataFrame) -> DataFrame:
    """One ``zip`` per customer identifier: the newest, of several as new the smallest."""
    known = geolocation.filter(F.col("final_postal_code").isNotNull() & F.col("customer_identifier").isNotNull())
    by_time = known.groupBy("customer_identifier", "updated_at").agg(F.min("final_postal_code").alias("zip"))
    return by_time.groupBy("customer_identifier").agg(F.max_by("zip", "updated_at").alias("zip"))


def conversion_events(
    payments: DataFrame, orders: DataFrame, users: DataFrame, geolocation: DataFrame, dataset: str, platform: str = DEFAULT_PLATFORM
) -> DataFrame:
    """One flat offline event per order of ``orders`` that was paid for, with the order id as
    ``line_no``.

    Payments take the shape of purchase rows first, so that cleaning, hashing and event ids are
    those of the replay, and a receiver can tell a later replay of the order as a repeat.
    """
    paid = paid_totals(payments, orders, platform)
    buyers = platform_scope(users, platform).join(paid.select("user_id"), "user_id", "left_semi")
    contacts = buyers.join(newest_postal_codes(geolocation), "customer_identifier", "left").select("user_id", "phone", "zip")
    rows = paid.join(contacts, "user_id", "left").select(
        F.col("order_id").alias("line_no"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("value").cast("string").alias("value"),
        epoch_in_zone(F.col("payment_created_at_pt"), SHOP_ZONE).cast("string").alias("event_time"),
        "currency", "email", "phone", "zip",
    )
    kept = F.lit(None).cast("string").alias("offline_reason")
    return offline_event_rows(evaluate_once(cleaned_fields(resolve_aliases(rows))).select("*", kept), dataset)
