"""Customer retention: how many customers buy again in each week after their first payment.

A customer is won at their first eligible payment, by the ad channel of the touch in force then.
Weeks run from that moment, and a week counts once it has ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpay.functions.times import ntz, seconds_between, to_datetime
from touchpay.operators.attribution import DEFAULT_PLATFORM, attribute_payments, eligible_payments
from touchpay.operators.journeys import with_channel
from touchpay.sources.storage import cut_lineage

WEEK = 7 * 24 * 3600


def _weeks(later: Column, earlier: Column) -> Column:
    return F.floor(seconds_between(later, earlier) / WEEK).cast("int")


def won_customers(payments: DataFrame) -> DataFrame:
    """(user_id, payment_date): each customer's first payment."""
    return payments.groupBy("user_id").agg(F.min("payment_created_at_pt").alias("payment_date"))


def customer_channels(customers: DataFrame, collapsed: DataFrame, interaction_logs: DataFrame) -> DataFrame:
    """``customers`` with the ``ad_channel`` of the touch in force at ``payment_date``, or NULL."""
    # read twice by the next step
    won = cut_lineage(attribute_payments(customers, collapsed).select("user_id", "root_session_id"))
    channels = with_channel(won, interaction_logs).select("user_id", "ad_channel")
    return customers.join(channels, "user_id", "left")


def weekly_retention(
    payments: DataFrame, collapsed: DataFrame, interaction_logs: DataFrame, as_of, platform: str = DEFAULT_PLATFORM
) -> DataFrame:
    """Per ``ad_channel`` and ``week``: customers whose week has ended by ``as_of``, those of them
    who paid in it, and the orders they paid.

    ``collapsed`` holds each user's run starts. A week in which nobody paid has a row too.
    """
    end = ntz(to_datetime(as_of))
    paid = (
        eligible_payments(payments, platform)
        .filter(F.col("user_id").isNotNull() & (F.col("payment_created_at_pt") < end))
        .select("user_id", "order_id", "payment_created_at_pt")
    )
    customers = customer_channels(won_customers(paid), collapsed, interaction_logs)
    # read twice below
    customers = cut_lineage(customers.withColumn("weeks", _weeks(end, F.col("payment_date"))).filter("weeks > 0"))
    # customers are counted before their weeks are listed, so the list stays as short as the result
    sizes = (
        customers.groupBy("ad_channel", "weeks")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("ad_channel", "n", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"))
        .groupBy("ad_channel", "week")
        .agg(F.sum("n").alias("customers"))
    )
    bought = (
        paid.join(customers, "user_id")
        .withColumn("week", _weeks(F.col("payment_created_at_pt"), F.col("payment_date")))
        .filter("week < weeks")
        .groupBy("ad_channel", "week")
        .agg(F.count_distinct("user_id").alias("buyers"), F.count_distinct("user_id", "order_id").alias("orders"))
        .select(F.col("ad_channel").alias("bought_by"), F.col("week").alias("bought_in"), "buyers", "orders")
    )
    same = F.col("ad_channel").eqNullSafe(F.col("bought_by")) & (F.col("week") == F.col("bought_in"))
    none = F.lit(0).cast("bigint")
    return sizes.join(bought, same, "left").select(
        "ad_channel", "week", "customers", F.coalesce("buyers", none).alias("buyers"), F.coalesce("orders", none).alias("orders")
    )
