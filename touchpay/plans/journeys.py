"""Journey jobs: whole customer journeys instead of one touch per payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpay.operators import journeys as J
from touchpay.operators.attribution import collapsed_touches
from touchpay.operators.retention import weekly_retention
from touchpay.plans.defaults import AS_OF, PLATFORM
from touchpay.sources.storage import cut_lineage
from touchpay.sources.tables import read_table


def _journeys(spark: SparkSession, root: str, as_of, platform: str, channels: bool) -> DataFrame:
    logs = read_table(spark, root, "interaction_logs")
    touches = J.ad_touches(read_table(spark, root, "session_starts"), logs, as_of)
    if channels:
        touches = J.with_channel(touches, logs)
    return J.lead_to_orders(touches, J.paid_orders(read_table(spark, root, "payments"), as_of, platform))


def markov_channel_attribution(spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM) -> DataFrame:
    """Orders credited to ad channels by what would be lost without each, over whole journeys."""
    return J.channel_credit(cut_lineage(_journeys(spark, root, as_of, platform, channels=True)))


def ad_sequences_before_purchase(spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM) -> DataFrame:
    """Sequences of ads that often precede an order, and how often the same lead to none."""
    return J.frequent_sequences(_journeys(spark, root, as_of, platform, channels=False))


def customer_retention_by_channel(spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM) -> DataFrame:
    """How many of the customers won by each ad channel buy again in each week after they were won."""
    logs = read_table(spark, root, "interaction_logs")
    touches = collapsed_touches(read_table(spark, root, "session_starts"), logs)
    return weekly_retention(read_table(spark, root, "payments"), touches, logs, as_of, platform)
