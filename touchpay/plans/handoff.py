"""Hand the attribution extract to the replay, and replay rows from other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.functions.times import epoch_of, to_datetime
from touchpay.operators import attribution as A
from touchpay.operators.batching import rank_in_order
from touchpay.operators.delivery import AcceptingTransport, Transport
from touchpay.plans.defaults import AS_OF, LOOKBACK_DAYS, OFFLINE_DATASET, PLATFORM, WEB_DESTINATION
from touchpay.plans.replay import replay
from touchpay.sources.query import query_source
from touchpay.sources.storage import new_folder
from touchpay.sources.tables import attribution_tables, read_table

# The zone of the shop's wall clock (the ``_pt`` columns).
SHOP_ZONE = "America/Los_Angeles"


def _utc_epoch(col, zone: str):
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), col)
    return (
        F.unix_date(F.to_date(utc_wall)).cast("bigint") * 86400
        + F.hour(utc_wall) * 3600 + F.minute(utc_wall) * 60 + F.floor(F.second(utc_wall))
    )


def extract_purchase_rows(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    platform: str = PLATFORM,
    days: int = LOOKBACK_DAYS,
    zone: str = SHOP_ZONE,
    value_column: str = "payment_amount",
) -> DataFrame:
    """Extract rows in the replay's purchase-row shape.

    The extract has no value or event time: the value is read from the payment's
    ``value_column`` (the payment itself, never the line items) and the event time is the
    payment time read on the ``zone`` wall clock, as epoch seconds.
    """
    t = attribution_tables(spark, root)
    extract = A.attribution_extract(t, as_of, platform, days)
    amounts = (
        A.eligible_payments(t.payments, platform)
        .select(
            "user_id", "order_id", "email",
            F.col("payment_created_at_pt").alias("payment_date"),
            F.col(value_column).alias("__value"), "currency",
        )
        .dropDuplicates()
    )
    key = ["user_id", "order_id", "payment_date"]
    joined = extract.alias("x").join(
        amounts.alias("p"),
        [F.col(f"x.{k}") == F.col(f"p.{k}") for k in key] + [F.col("x.email").eqNullSafe(F.col("p.email"))],
        "left",
    )
    return joined.select(
        F.col("x.order_id").cast("string").alias("order_id"),
        F.col("p.__value").cast("string").alias("value"),
        _utc_epoch(F.col("x.payment_date"), zone).cast("string").alias("event_time"),
        F.col("x.email").alias("email"),
        F.col("x.phone").alias("phone"),
        F.col("x.zipcode").alias("zip"),
        F.col("p.currency").alias("currency"),
        F.col("x.ip_address").alias("ip"),
        F.col("x.event_source_url").alias("event_source_url"),
        F.col("x.fbclid").alias("fbclid"),
        F.col("x.utm_source").alias("utm_source"),
        F.col("x.payment_date").alias("__t"),
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Stage the rows once, then number them in payment-time order (day ranges numbered
    independently), so the extract is not recomputed by the numbering."""
    spark = rows.sparkSession
    staged = new_folder(spark, "extract_purchase_rows")
    rows.write.mode("errorifexists").parquet(staged)
    numbered = rank_in_order(
        spark.read.parquet(staged), ["__t", "order_id", "email", "zip", "phone"], out="line_no",
        bucket=F.unix_date(F.to_date("__t")),
    )
    return numbered.drop("__t")


def _as_of_epoch(as_of, zone):
    import zoneinfo

    return epoch_of(to_datetime(as_of).replace(tzinfo=zoneinfo.ZoneInfo(zone)))


def extract_to_offline_events(spark: SparkSession, root: str, as_of=AS_OF, zone: str = SHOP_ZONE,
    transport: Transport | None = None, **options,
) -> DataFrame:
    """Offline replay of the attribution extract's payments. ``options`` (``senders``, ``pause`` and so
    on) are those of ``replay``."""
    rows = _numbered(extract_purchase_rows(spark, root, as_of, zone=zone))
    run = replay(spark, rows, "offline62d", OFFLINE_DATASET, transport or AcceptingTransport(),
                 as_of_epoch=_as_of_epoch(as_of, zone), test=False, **options)
    return run.events


def extract_to_web_events(spark: SparkSession, root: str, as_of=AS_OF, zone: str = SHOP_ZONE,
    transport: Transport | None = None, **options,
) -> DataFrame:
    """Web replay of the attribution extract's payments, with their click ids and landing
    URLs opening the attribution gate."""
    rows = _numbered(extract_purchase_rows(spark, root, as_of, zone=zone))
    run = replay(spark, rows, "web7d", WEB_DESTINATION, transport or AcceptingTransport(),
                 as_of_epoch=_as_of_epoch(as_of, zone), **options)
    return run.events


def replay_from_query(
    spark: SparkSession,
    root: str,
    sql: str = "SELECT * FROM purchase_rows",
    mode: str = "web7d",
    url: str | None = None,
    properties: dict[str, str] | None = None,
    transport: Transport | None = None, **options,
) -> DataFrame:
    """Replay the rows of the caller's SQL. Without ``url`` the statement runs on Spark's
    catalog, where the shop's tables under ``root`` are registered as views."""
    if url is None:
        for name in ("purchase_rows", "payments"):
            read_table(spark, root, name).createOrReplaceTempView(name)
    rows = query_source(spark, sql, url, properties)
    dest = WEB_DESTINATION if mode == "web7d" else OFFLINE_DATASET
    return replay(spark, rows, mode, dest, transport or AcceptingTransport(), test=(mode == "web7d"), **options).events


def deliver_batches(spark: SparkSession, root: str, **options) -> DataFrame:
    """Build the web requests of the purchase rows, post them to an accepting endpoint at
    the rate limit, and return one classified receipt per batch."""
    from touchpay.operators.delivery import classify_responses
    from touchpay.plans.replay import replay_web_run

    return classify_responses(replay_web_run(spark, root, **options).receipts)
