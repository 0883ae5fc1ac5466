"""Data-quality reports on the raw tables: late or repeated payments, orphaned sessions
and logs, postal-code conflicts, key collisions and campaign-tag quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.functions.campaign import KEY_FIELDS, field, parse_params
from touchpay.functions.hashing import order_key
from touchpay.functions.times import hours_between
from touchpay.operators.attribution import eligible_payments, lookback_bounds, ntz
from touchpay.operators.purchases import classify_purchases
from touchpay.plans.defaults import AS_OF, AS_OF_EPOCH, PLATFORM
from touchpay.sources.tables import read_table


def late_payment_arrivals(spark: SparkSession, root: str, hours: float = 24.0) -> DataFrame:
    """Payments loaded more than ``hours`` after they were made."""
    p = read_table(spark, root, "payments")
    delay = hours_between(F.col("loaded_at"), F.col("payment_created_at_pt"))
    return p.select(
        "payment_id", "order_id", "payment_created_at_pt", "loaded_at", delay.alias("delay_hours")
    ).filter(F.col("delay_hours") > hours)


def undelivered_paid_orders(
    spark: SparkSession, root: str, as_of=AS_OF, as_of_epoch: int = AS_OF_EPOCH, days: int = 62
) -> DataFrame:
    """Orders first paid in the last ``days`` days for which the offline replay has no event:
    they were never exported, or every exported row was skipped, with the reasons."""
    first, last = lookback_bounds(as_of, days)
    paid = (
        eligible_payments(read_table(spark, root, "payments"), PLATFORM)
        .groupBy("order_id")
        .agg(F.min("payment_created_at_pt").alias("paid_at"))
        .filter(F.col("paid_at").between(ntz(first), ntz(last)))
    )
    exported = (
        classify_purchases(read_table(spark, root, "purchase_rows"), as_of_epoch)
        .groupBy("oid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("offline_reason").isNull()).alias("kept"),
            F.sort_array(F.collect_set("offline_reason")).alias("why"),
        )
    )
    found = paid.join(exported, F.col("order_id").cast("string") == F.col("oid"), "left")
    return found.filter(F.coalesce("kept", F.lit(0)) == 0).select(
        "order_id",
        "paid_at",
        F.coalesce("rows", F.lit(0)).alias("export_rows"),
        F.when(F.col("rows").isNull(), "not_exported").otherwise("skipped").alias("status"),
        F.coalesce("why", F.array().cast("array<string>")).alias("reasons"),
    )


# The columns two copies of one payment share; payment_id and loaded_at differ.
PAYMENT_CONTENT = (
    "user_id", "order_id", "email", "payment_created_at_pt", "payment_amount", "currency",
    "is_test_flag", "payment_status_inclusion_flag", "platform",
)


def repeated_payments(spark: SparkSession, root: str) -> DataFrame:
    """Groups of payments equal in content but loaded under different payment ids."""
    p = read_table(spark, root, "payments")
    g = p.groupBy(*PAYMENT_CONTENT).agg(
        F.min("payment_id").alias("first_payment_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("payment_id")).alias("payment_ids"),
    )
    return g.filter(F.col("copies") >= 2).select(
        "first_payment_id", "order_id", "user_id", "payment_created_at_pt", "copies", "payment_ids"
    )


def session_log_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Sessions without a landing log, and logs without a root session."""
    # bare ids take few bytes, so Spark would put very many into one task, unless told their number
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = read_table(spark, root, "session_starts").select(F.col("root_session_id").alias("id")).repartition(parts, "id")
    logs = read_table(spark, root, "interaction_logs").select("id").repartition(parts, "id")
    no_log = s.join(logs, "id", "left_anti").distinct().select(F.lit("session_without_log").alias("kind"), "id")
    no_session = logs.join(s, "id", "left_anti").distinct().select(F.lit("log_without_session").alias("kind"), "id")
    return no_log.unionByName(no_session)


def geolocation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer identifiers with more than one distinct postal code."""
    g = read_table(spark, root, "user_geolocation")
    users = read_table(spark, root, "app_users").select("customer_identifier").distinct()
    per_id = g.groupBy("customer_identifier").agg(
        F.count_distinct("final_postal_code").alias("codes"),
        F.sort_array(F.collect_set("final_postal_code")).alias("postal_codes"),
    ).filter(F.col("codes") >= 2)
    matched = users.withColumn("matched_user", F.lit(True))
    return per_id.join(matched, "customer_identifier", "left").select(
        "customer_identifier", "codes", "postal_codes",
        F.coalesce("matched_user", F.lit(False)).alias("matched_user"),
    )


def order_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """User-order keys carried by more than one distinct (user, order) pair."""
    p = read_table(spark, root, "payments").filter(F.col("user_id").isNotNull())
    keyed = p.select("user_id", "order_id", order_key(F.col("user_id"), F.col("order_id")).alias("pk_user_orders"))
    return keyed.groupBy("pk_user_orders").agg(
        F.count_distinct("user_id", "order_id").alias("pairs"),
        F.count(F.lit(1)).alias("payments"),
    ).filter(F.col("pairs") >= 2)


def param_quality_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Per landing server: logs, missing, unparseable and unkeyed campaign tags."""
    logs = read_table(spark, root, "interaction_logs").select("server_name", "query_parameters")
    parsed = logs.withColumn("__qp", parse_params(F.col("query_parameters")))
    key = F.coalesce(*[field(F.col("__qp"), k) for k in KEY_FIELDS])
    return parsed.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("query_parameters").isNull()).alias("missing"),
        F.count_if(F.col("query_parameters").isNotNull() & F.col("__qp").isNull()).alias("invalid"),
        F.count_if(F.col("__qp").isNotNull() & key.isNull()).alias("unkeyed"),
    )
