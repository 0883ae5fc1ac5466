"""Attribution reports: revenue by key, channel-day conversions, latency, strategy
comparisons, top keys and payments the extract cannot attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpay.functions.text import clean_currency
from touchpay.functions.times import seconds_between
from touchpay.operators import attribution as A
from touchpay.plans.attribution import attribution_extract
from touchpay.plans.defaults import AS_OF, LOOKBACK_DAYS, PLATFORM
from touchpay.sources.tables import attribution_tables

# Accuracy of the approximate quantiles: rank error about 1/QUANTILE_ACCURACY of a group.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-user sketch.
DISTINCT_RSD = 0.01


def _context(spark, root, as_of, platform, days):
    t = attribution_tables(spark, root)
    pays = A.cohort_payments(t.payments, t.guest_payments, as_of, platform, days)
    sessions = A.identified_sessions(t.session_starts, t.interaction_logs).join(
        pays.select("user_id").distinct(), "user_id", "left_semi"
    )
    return t, pays, sessions


def ad_attributed_revenue(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Payments, buyers and revenue of the lookback per attribution key and currency, over
    every eligible payment (no cohort filter, no deduplication)."""
    t = attribution_tables(spark, root)
    pays = A.payment_lookback(
        A.eligible_payments(t.payments, platform).filter(F.col("user_id").isNotNull()), as_of, days
    ).select(
        "payment_id", "user_id", "payment_amount",
        clean_currency(F.col("currency")).alias("currency"),
        F.col("payment_created_at_pt").alias("payment_date"),
    )
    sessions = A.identified_sessions(t.session_starts, t.interaction_logs).join(
        pays.select("user_id").distinct(), "user_id", "left_semi"
    )
    attributed = A.attribute_payments(pays, A.collapse_touch_runs(sessions))
    return attributed.groupBy("ad_attribution_id", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("payment_amount").alias("revenue"),
    )


def conversions_by_channel_day(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Attributed repeat-buyer orders per ad channel and payment day."""
    ex = attribution_extract(spark, root, **kw)
    return ex.groupBy(F.to_date("payment_date").alias("payment_day"), "ad_channel").agg(
        F.count_distinct("user_id", "order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("extract_rows"),
    )


def touch_to_payment_latency(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Seconds from the attributed run start to each recent repeat-buyer payment."""
    t, pays, sessions = _context(spark, root, as_of, platform, days)
    attributed = A.attribute_payments(pays, A.collapse_touch_runs(sessions))
    with_logs = A.attach_log_fields(
        attributed, t.interaction_logs, ["user_id", "email", "order_id", "payment_date"]
    )
    return with_logs.select(
        "user_id", "email", "order_id", "payment_date", "root_session_id", "ad_channel",
        seconds_between(F.col("payment_date"), F.col("first_interaction_at_pt")).alias("latency_seconds"),
    )


def latency_quantiles_by_channel(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Approximate median and 90th percentile of touch-to-payment latency per channel."""
    lat = touch_to_payment_latency(spark, root, **kw)
    q = F.percentile_approx("latency_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return lat.groupBy("ad_channel").agg(F.count(F.lit(1)).alias("payments"), q.alias("__q")).select(
        "ad_channel", "payments", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def approx_distinct_buyers_by_ad(spark: SparkSession, root: str) -> DataFrame:
    """Run starts and an approximate count of distinct users per attribution key."""
    t = attribution_tables(spark, root)
    collapsed = A.collapsed_touches(t.session_starts, t.interaction_logs)
    return collapsed.groupBy("ad_attribution_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"),
    )


def _attributed(spark, root, as_of, platform, days):
    _, pays, sessions = _context(spark, root, as_of, platform, days)
    return A.attribute_payments(pays, A.collapse_touch_runs(sessions))


def top_ads_by_attributed_payments(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS,
    top: int = 10,
) -> DataFrame:
    """The keys credited with the most recent repeat-buyer payments (top ``top``)."""
    per_key = _attributed(spark, root, as_of, platform, days).groupBy("ad_attribution_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("buyers")
    )
    best = per_key.orderBy(F.col("payments").desc(), F.col("ad_attribution_id").asc_nulls_last()).limit(top)
    rank = F.row_number().over(
        Window.orderBy(F.col("payments").desc(), F.col("ad_attribution_id").asc_nulls_last())
    )
    return best.select(rank.cast("int").alias("rank"), "ad_attribution_id", "payments", "buyers")


def last_touch_attribution(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each recent repeat-buyer payment with the latest identified touch before it."""
    _, pays, sessions = _context(spark, root, as_of, platform, days)
    return A.attribute_last_touch(pays, sessions).select(
        "user_id", "email", "order_id", "payment_date", "root_session_id", "ad_attribution_id", "touch_at"
    )


def first_touch_attribution(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each recent repeat-buyer payment with the user's earliest identified touch."""
    _, pays, sessions = _context(spark, root, as_of, platform, days)
    return A.attribute_first_touch(pays, sessions).select(
        "user_id", "email", "order_id", "payment_date", "root_session_id", "ad_attribution_id", "touch_at"
    )


def attribution_strategy_comparison(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per recent repeat-buyer payment: run start, last touch and first touch side by side."""
    _, pays, sessions = _context(spark, root, as_of, platform, days)
    key = ["user_id", "email", "order_id", "payment_date"]
    base = pays.select(*key)
    run = A.attribute_payments(base, A.collapse_touch_runs(sessions)).select(
        *key, F.col("ad_attribution_id").alias("run_key"),
        F.col("first_interaction_at_pt").alias("run_started_at"))
    last = A.attribute_last_touch(base, sessions).select(*key, F.col("touch_at").alias("last_touch_at"))
    first = A.attribute_first_touch(base, sessions).select(
        *key, F.col("ad_attribution_id").alias("first_key"), F.col("touch_at").alias("first_touch_at"))
    out = base
    for part in (run, last, first):
        p = part.select(
            *[F.col(k).alias(f"__{k}") for k in key], *[c for c in part.columns if c not in key]
        )
        cond = [out[k].eqNullSafe(p[f"__{k}"]) for k in key]
        out = out.join(p, cond, "left").drop(*[f"__{k}" for k in key])
    return out.select(*key, "run_key", "run_started_at", "last_touch_at", "first_key", "first_touch_at")


def unattributed_recent_payments(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recent repeat-buyer payments with no run start at or before them, and why."""
    _, pays, sessions = _context(spark, root, as_of, platform, days)
    collapsed = A.collapse_touch_runs(sessions)
    matched = A.attribute_payments(pays, collapsed, how="left")
    missing = matched.filter(F.col("root_session_id").isNull()).select(*pays.columns)
    touched_users = collapsed.select("user_id").distinct().withColumn("__has", F.lit(True))
    out = missing.join(touched_users, "user_id", "left")
    return out.select(
        "pk_user_orders", "user_id", "email", "order_id", "payment_date",
        F.when(F.col("__has"), F.lit("before_first_touch")).otherwise(F.lit("no_touch")).alias("reason"),
    )


def attribution_coverage_by_day(
    spark: SparkSession, root: str, as_of=AS_OF, platform: str = PLATFORM, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per payment day: recent repeat-buyer payments, how many the extract attributes, and
    why the rest drop (no touch at all, or only touches after the payment)."""
    _, pays, sessions = _context(spark, root, as_of, platform, days)
    collapsed = A.collapse_touch_runs(sessions)
    matched = A.attribute_payments(pays, collapsed, how="left")
    touched_users = collapsed.select("user_id").distinct().withColumn("__has", F.lit(True))
    marked = matched.join(touched_users, "user_id", "left")
    attributed = F.col("root_session_id").isNotNull()
    out = marked.groupBy(F.to_date("payment_date").alias("payment_day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(attributed).alias("attributed"),
        F.count_if(~attributed & F.col("__has").isNull()).alias("no_touch"),
        F.count_if(~attributed & F.col("__has").isNotNull()).alias("before_first_touch"),
    )
    return out.withColumn("coverage", F.col("attributed") / F.col("payments"))
