"""Audience jobs: customer lists to upload to an ad platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpay.operators.attribution import cohort_users
from touchpay.operators.audience import hashed_audience
from touchpay.plans.defaults import PLATFORM
from touchpay.sources.tables import attribution_tables


def repeat_buyer_audience(spark: SparkSession, root: str, platform: str = PLATFORM) -> DataFrame:
    """All repeat buyers with the hashed emails, phone and postal codes known of them."""
    t = attribution_tables(spark, root)
    return hashed_audience(cohort_users(t.guest_payments), t.payments, t.users, t.geolocation, platform)
