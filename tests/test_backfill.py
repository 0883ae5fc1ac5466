"""Events built from payments for orders that the purchase export left out."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from touchpay.operators.backfill import conversion_events
from touchpay.plans.backfill import backfill_run
from touchpay.plans.quality import undelivered_paid_orders


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversion_events(spark):
    # made up for the test
    first, later = dt.datetime(2025, 11, 2, 1, 30, 0, 900_000), dt.datetime(2025, 11, 3)
    payments = [
        (2, 7, 10, " A@b.com ", first, 12_000_000.5, "eur", 1, "storefront", later),
        (1, 7, 10, "late@b.com", later, None, "usd", 1, "storefront", later),
        # the first one, loaded again
        (3, 7, 10, " A@b.com ", first, 12_000_000.5, "eur", 1, "storefront", dt.datetime(2025, 11, 9)),
        (4, 7, 10, " A@b.com ", first, 5.0, "eur", 1, "pos", later),
        (5, None, 11, "nope", later, 3.0, None, 1, "storefront", later),
        (6, 7, 12, None, later, None, None, 1, "storefront", later),
    ]
    schema = (
        "payment_id long, user_id long, order_id long, email string, payment_created_at_pt timestamp_ntz, payment_amount double, "
        "currency string, payment_status_inclusion_flag int, platform string, loaded_at timestamp_ntz"
    )
    p = spark.createDataFrame(payments, schema).withColumn("is_test_flag", F.lit(0))
    users = spark.createDataFrame([(7, "+1 (415) 555-0142", "c", "storefront")], "user_id long, phone string, customer_identifier string, platform string")
    codes = [("c", "94110", first), ("c", "94112", later), ("c", "94111", later), ("c", None, dt.datetime(2026, 1, 1))]
    geo = spark.createDataFrame(codes, "customer_identifier string, final_postal_code string, updated_at timestamp_ntz")
    got = {r.order_id: r for r in conversion_events(p, p.select("order_id").distinct(), users, geo, "9").collect()}
    assert set(got) == {"10", "11"}
    a, b = got["10"], got["11"]
    # 01:30 comes twice that night; the first is summer time, seven hours behind UTC
    assert a.event_time == int(dt.datetime(2025, 11, 2, 8, 30, tzinfo=dt.timezone.utc).timestamp())
    assert (a.value, a.currency, a.em, a.ph, a.zp) == (12_000_000.5, "EUR", sha("a@b.com"), sha("+14155550142"), sha("94111"))
    assert (b.value, b.currency, b.em, b.ph, b.zp, b.event_id) == (3.0, "USD", None, None, None, sha("9|Purchase|11"))


def test_backfill_delivers_each_open_order_once(spark, sf0001):
    run = backfill_run(spark, sf0001, pause=0, batch_size=10)
    events = run.events
    missing = undelivered_paid_orders(spark, sf0001).select(F.col("order_id").cast("string"))
    assert 0 < events.count() == events.select("order_id").distinct().count() <= missing.count()
    assert events.select("order_id").exceptAll(missing).isEmpty()
    summary = run.summary.first()
    assert (summary.kept, summary.sent, summary.failed) == (events.count(), events.count(), 0)
    assert run.receipts.count() == -(-events.count() // 10)
