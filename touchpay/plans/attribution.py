"""Attribution jobs: the extract and each of its stages as a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.functions.campaign import CAMPAIGN_FIELDS, parse_params, with_campaign_fields
from touchpay.functions.hashing import order_key
from touchpay.operators import attribution as A
from touchpay.operators import revision as R
from touchpay.plans.defaults import AS_OF, LOOKBACK_DAYS, PLATFORM
from touchpay.sources.storage import new_folder
from touchpay.sources.tables import attribution_tables, read_table


def repeat_buyer_cohort(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """User and root-session pairs in which ``min_orders`` or more distinct orders were paid."""
    return A.repeat_buyers(read_table(spark, root, "guest_payments"), min_orders)


def cohort_recent_payments(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recent eligible payments of repeat buyers, deduplicated, with the user-order key."""
    t = attribution_tables(spark, root)
    return A.cohort_payments(t.payments, t.guest_payments, as_of, platform, days)


def order_keys(spark: SparkSession, root: str) -> DataFrame:
    """The user-order key of every payment (not unique)."""
    p = read_table(spark, root, "payments")
    return p.select(
        "payment_id", "user_id", "order_id",
        order_key(F.col("user_id"), F.col("order_id")).alias("pk_user_orders"),
    )


def campaign_params(spark: SparkSession, root: str) -> DataFrame:
    """Campaign tags and attribution key of every landing log."""
    logs = read_table(spark, root, "interaction_logs").select("id", "synced_at", "query_parameters")
    parsed = logs.withColumn("parsed", parse_params(F.col("query_parameters")).isNotNull())
    return with_campaign_fields(parsed, key_name="attribution_key").drop("query_parameters")


def session_touch_context(spark: SparkSession, root: str) -> DataFrame:
    """Identified sessions joined to their landing logs, with parsed campaign tags."""
    t = attribution_tables(spark, root)
    ctx = A.session_context(t.session_starts, t.interaction_logs)
    return ctx.select(
        "root_session_id", "guest_id", "user_id", "created_at_pt", "ad_attribution_id",
        "ip_address", "server_name", "url", *CAMPAIGN_FIELDS, "derived_key",
    )


def collapsed_touches(spark: SparkSession, root: str) -> DataFrame:
    """Run starts of each user's attribution key, with their landing's log fields."""
    t = attribution_tables(spark, root)
    collapsed = A.collapsed_touches(t.session_starts, t.interaction_logs)
    return A.attach_log_fields(collapsed, t.interaction_logs, ["user_id", "root_session_id"]).select(
        "user_id", "root_session_id", "created_at_pt", "ad_attribution_id",
        "ip_address", "server_name", "url", *CAMPAIGN_FIELDS,
    )


def touch_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Half-open validity intervals of each user's run starts."""
    t = attribution_tables(spark, root)
    collapsed = A.collapsed_touches(t.session_starts, t.interaction_logs)
    return A.touch_intervals(collapsed).select(
        "user_id", "root_session_id", "ad_attribution_id", "valid_from", "valid_to"
    )


def _attributed(spark, root, as_of, platform, days, how="inner"):
    t = attribution_tables(spark, root)
    pays = A.cohort_payments(t.payments, t.guest_payments, as_of, platform, days)
    sessions = A.identified_sessions(t.session_starts, t.interaction_logs).join(
        pays.select("user_id").distinct(), "user_id", "left_semi"
    )
    collapsed = A.collapse_touch_runs(sessions)
    return A.attribute_payments(pays, collapsed, how=how), collapsed


def payment_touch_attribution(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each recent repeat-buyer payment with the run start in force at its time."""
    attributed, _ = _attributed(spark, root, as_of, platform, days)
    return attributed.select(
        "user_id", "email", "order_id", "payment_date",
        "root_session_id", "ad_attribution_id", "first_interaction_at_pt",
    )


def buyer_order_items(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Nested line items of every order of a user with a recent repeat-buyer payment."""
    t = attribution_tables(spark, root)
    buyers = A.cohort_payments(t.payments, t.guest_payments, as_of, platform, days).select(
        "user_id").distinct()
    lines = A.buyer_order_lines(t.order_lines, buyers, platform)
    return A.nest_order_items(lines).select(
        "order_id", F.col("order_items").cast(A.ITEM_TYPE).alias("order_items"))


def buyer_contacts(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Phone and postal codes of users with recent repeat-buyer payments."""
    t = attribution_tables(spark, root)
    buyers = A.cohort_payments(t.payments, t.guest_payments, as_of, platform, days).select(
        "user_id").distinct()
    return A.buyer_contacts(buyers, t.users, t.geolocation, platform).select(
        "user_id", "phone", "customer_identifier", "zipcode")


def attribution_extract(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    platform: str = PLATFORM,
    days: int = LOOKBACK_DAYS,
    channel: str | None = None,
    output: str | None = None,
    unit: str = A.DEFAULT_BUCKET,
) -> DataFrame:
    """The attribution extract, written as a table and read back in (payment_date, order_id)
    order. ``output`` names a new table folder (an existing one is refused, never
    replaced); by default a fresh folder under the shared checkpoint folder."""
    t = attribution_tables(spark, root)
    extract = A.attribution_extract(t, as_of, platform, days, channel=channel, unit=unit)
    path = output or new_folder(spark, "attribution_extract")
    extract.write.mode("errorifexists").parquet(path)
    return A.ordered_extract(spark.read.parquet(path))


def attribution_extract_by_channel(
    spark: SparkSession, root: str, channel: str = "social", **kwargs
) -> DataFrame:
    """The attribution extract restricted to one ad channel after attribution."""
    return attribution_extract(spark, root, channel=channel, **kwargs)


def attribution_revision_after_late_sessions(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each recent repeat-buyer payment's touch as first answered when the payment arrived, beside
    the touch recomputed after late sessions arrived."""
    t = attribution_tables(spark, root)
    payments = R.arrived_payments(t.payments, t.guest_payments, as_of, platform, days)
    return R.attribution_revisions(payments, R.arrived_sessions(t.session_starts, t.interaction_logs))
