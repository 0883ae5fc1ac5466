"""Identity stitching: accounts linked through shared browser ids.

Each browser id links its users to the smallest of them, and the connected components of those
links are the groups of accounts. Chains through any number of users and browsers are followed
to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.operators.components import connected_components


def account_edges(session_starts: DataFrame) -> DataFrame:
    """Distinct (user_id, guest_id) pairs of sessions that carry both."""
    return (
        session_starts.filter(F.col("user_id").isNotNull() & F.col("guest_id").isNotNull())
        .select("user_id", "guest_id")
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """(user_id, component_id): the smallest user id reachable through shared guests."""
    first = edges.groupBy("guest_id").agg(F.min("user_id").alias("first"))
    links = edges.join(first, "guest_id").select("user_id", "first")
    return connected_components(links).toDF("user_id", "component_id")


def stitched_accounts(session_starts: DataFrame) -> DataFrame:
    """Per user with a shared-id edge: its component, and the component's user and guest
    counts."""
    edges = account_edges(session_starts)
    labels = component_labels(edges)
    users = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("users"))
    guests = (
        edges.join(labels, "user_id")
        .groupBy("component_id")
        .agg(F.count_distinct("guest_id").alias("guests"))
    )
    return labels.join(users, "component_id").join(guests, "component_id").select(
        "user_id", "component_id", "users", "guests"
    )
