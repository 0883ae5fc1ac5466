"""Identity jobs over session starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpay.operators.identity import stitched_accounts
from touchpay.sources.tables import read_table


def guest_user_stitching(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked through shared browser ids, with each group's size."""
    return stitched_accounts(read_table(spark, root, "session_starts"))
