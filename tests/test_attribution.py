"""Attribution semantics on a hand-made timeline, and strategy agreement on real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchpay.operators import attribution as A
from touchpay.sources.tables import AttributionTables, attribution_tables

AS_OF = "2024-01-31 00:00:00"


def ts(h, m=0, day=30):
    return dt.datetime(2024, 1, day, h, m)


def tables(spark, sessions, payments, guest, lines=None, users=None, geo=None):
    logs = spark.createDataFrame(
        [(s[0], "10.0.0.1", "web-1", f"https://shop.example/{s[0]}", '{"ad_id":"%s","ad_channel":"social"}' % s[4], dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) for s in sessions],
        "id bigint, ip_address string, server_name string, url string, query_parameters string, logged_at timestamp_ntz, synced_at timestamp_ntz",
    )
    return AttributionTables(
        payments=spark.createDataFrame(
            payments,
            "user_id bigint, order_id bigint, email string, payment_created_at_pt timestamp_ntz, "
            "is_test_flag int, payment_status_inclusion_flag int, platform string",
        ),
        guest_payments=spark.createDataFrame(guest, "user_id bigint, root_session_id bigint, order_id bigint"),
        session_starts=spark.createDataFrame(
            sessions, "root_session_id bigint, guest_id bigint, user_id bigint, created_at_pt timestamp_ntz, ad_attribution_id string"),
        interaction_logs=logs,
        order_lines=spark.createDataFrame(lines or [], "order_id bigint, user_id bigint, order_item_sku string, order_item_name string, order_line_quantity double, order_line_amount double, platform string"),
        users=spark.createDataFrame(users or [], "user_id bigint, phone string, customer_identifier string, platform string"),
        geolocation=spark.createDataFrame(geo or [], "customer_identifier string, final_postal_code string"),
    )


SESSIONS = [
    (1, 9, 1, ts(9), "A"),
    (2, 9, 1, ts(9, 30), None),
    (3, 9, 1, ts(10), "A"),
    (4, 9, 1, ts(11), "B"),
    (5, 9, 1, ts(12), "A"),
    (5, 9, 1, ts(12), "A"),  # an exact repeated row
]
GUEST = [(1, 100, 10), (1, 100, 11), (1, 100, 11)]


def pay(order, when):
    return (1, order, "a@example.com", when, 0, 1, "storefront")


def run(spark, payments, sessions=SESSIONS, guest=GUEST, unit="hour", **kw):
    t = tables(spark, sessions, payments, guest, **kw)
    return A.attribution_extract(t, AS_OF, unit=unit)


def test_timeline(spark):
    for unit in ("hour", "minute", "day"):
        payments = [pay(1, ts(8)), pay(2, ts(10, 30)), pay(3, ts(11)), pay(4, ts(13)),
                    pay(5, dt.datetime(2024, 1, 31))]
        got = {r.order_id: (r.first_interaction_at_pt, r.ad_id) for r in run(spark, payments, unit=unit).collect()}
        assert got == {2: (ts(9), "A"), 3: (ts(11), "B"), 4: (ts(12), "A")}, unit


def test_same_instant_higher_session_wins(spark):
    sessions = [(7, 9, 1, ts(9), "A"), (8, 9, 1, ts(9), "B")]
    got = run(spark, [pay(1, ts(9, 5))], sessions=sessions).collect()
    assert [(r.ad_id, r.first_interaction_at_pt) for r in got] == [("B", ts(9))]


def test_cohort_needs_two_orders_in_one_session(spark):
    guest = [(1, 100, 10), (1, 101, 11)]
    assert run(spark, [pay(2, ts(10, 30))], guest=guest).count() == 0


def test_payment_kept_without_lines_or_user_and_geo_fans_out(spark):
    got = run(spark, [pay(2, ts(10, 30))]).collect()
    assert len(got) == 1 and got[0].order_items is None and got[0].phone is None and got[0].zipcode is None
    users = [(1, "555", "c1", "storefront")]
    geo = [("c1", "94107"), ("c1", "94107-1234")]
    lines = [(2, 1, "S2", "b", 1.0, 2.0, "storefront"), (2, 1, None, "a", 1.0, 1.0, "storefront"),
             (2, 1, "S1", None, 2.0, 3.0, "storefront")]
    got = run(spark, [pay(2, ts(10, 30))], users=users, geo=geo, lines=lines).collect()
    assert sorted(r.zipcode for r in got) == ["94107", "94107-1234"]
    assert [i.order_item_sku for i in got[0].order_items] == ["S1", "S2", None]


def test_as_of_join_matches_interval_join(spark, sf001):
    t = attribution_tables(spark, sf001)
    pays = A.cohort_payments(t.payments, t.guest_payments, "2025-12-01 00:00:00")
    collapsed = A.collapsed_touches(t.session_starts, t.interaction_logs)
    cols = ["user_id", "email", "order_id", "payment_date", "root_session_id", "first_interaction_at_pt"]
    by_sort = A.attribute_payments(pays, collapsed, unit="minute").select(*cols)
    by_range = A.attribute_by_interval(pays, A.touch_intervals(collapsed)).select(*cols)
    assert by_sort.count() > 0
    assert by_sort.exceptAll(by_range).count() == 0 and by_range.exceptAll(by_sort).count() == 0


def test_bucket_width_does_not_change_collapse(spark, sf001):
    t = attribution_tables(spark, sf001)
    hourly = A.collapsed_touches(t.session_starts, t.interaction_logs, unit="hour")
    daily = A.collapsed_touches(t.session_starts, t.interaction_logs, unit="day")
    minute = A.collapsed_touches(t.session_starts, t.interaction_logs, unit="minute")
    keys = ["user_id", "root_session_id"]
    a, b, c = (x.select(*keys) for x in (hourly, daily, minute))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_derived_key_when_no_stored_key(spark):
    """Without a stored key column, the key comes from the landing's tags (ad_id here)."""
    sessions = [(1, 9, 1, ts(9), "X"), (3, 9, 1, ts(10), "Y"), (4, 9, 1, ts(11), "Z")]
    t = tables(spark, sessions, [pay(2, ts(10, 30))], GUEST)
    stored = A.attribution_extract(t, AS_OF).collect()
    derived = A.attribution_extract(t, AS_OF, key="derived").collect()
    no_column = A.AttributionTables(**{**t.__dict__, "session_starts": t.session_starts.drop("ad_attribution_id")})
    dropped = A.attribution_extract(no_column, AS_OF).collect()
    # stored keys X, Y differ, so the run starts at 10:00; derived keys from ad_id are the
    # same made-up values as stored here, so all three agree
    assert [r.first_interaction_at_pt for r in stored] == [ts(10)]
    assert [r.first_interaction_at_pt for r in derived] == [ts(10)]
    assert [r.first_interaction_at_pt for r in dropped] == [ts(10)]
