"""Purchase-row cleansing and skip reasons on hand-made rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from touchpay.functions.campaign import with_campaign_fields
from touchpay.functions.hashing import event_id, event_test_code, hash_identifier
from touchpay.operators.purchases import classify_purchases, resolve_aliases

AS_OF = 1706659200  # 2024-01-31 00:00:00 UTC

COLUMNS = [
    "line_no", "order_id", "id", "value", "amount", "event_time", "created_at", "email", "phone",
    "zip", "zipcode", "currency", "ip", "ip_address", "user_agent", "event_source_url",
    "source_url", "fbc", "fbp", "fbclid", "utm_source",
]

BASE = {
    "order_id": "A1", "value": "10.5", "event_time": str(AS_OF - 3600),
    "email": "a@example.com", "fbc": "fb.1.1.abc", "currency": "usd",
}


def rows_frame(spark, changes):
    """Each entry of ``changes`` is one row: a valid row with some fields changed."""
    data = []
    for i, change in enumerate(changes, start=1):
        row = dict(BASE)
        row.update(change)
        data.append(tuple([i] + [row.get(c) for c in COLUMNS[1:]]))
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in COLUMNS[1:])
    return spark.createDataFrame(data, schema)


def classify(spark, changes):
    out = classify_purchases(rows_frame(spark, changes), AS_OF).orderBy("line_no").collect()
    return out


def test_alias_fallback_only_on_null(spark):
    r = classify(spark, [{"order_id": "", "id": "7"}, {"order_id": None, "id": "7"}])
    assert r[0].web_reason == "required"
    assert r[1].web_reason is None and r[1].oid == "7"


def test_order_id_zero_is_blank_but_double_zero_is_not(spark):
    r = classify(spark, [{"order_id": "0"}, {"order_id": "00"}])
    assert r[0].offline_reason == "required"
    assert r[1].offline_reason is None and r[1].oid == "00"


@pytest.mark.parametrize("value", ["0", "-5", "NaN", "1d", "1,000", "Infinity", "1e400", "", "0x1A"])
def test_bad_values_are_required_failures(spark, value):
    r = classify(spark, [{"value": value}])
    assert r[0].amount is None and r[0].web_reason == "required"


def test_numeric_grammar(spark):
    r = classify(spark, [{"value": "1e3"}, {"value": " 12.5 "}, {"value": ".5"}, {"value": "+2"}])
    assert [x.amount for x in r] == [1000.0, 12.5, 0.5, 2.0]


def test_currency(spark):
    r = classify(spark, [{"currency": None}, {"currency": ""}, {"currency": " eur "}])
    assert [x.currency_c for x in r] == ["USD", "", "EUR"]


def test_window_edges(spark):
    r = classify(
        spark,
        [
            {"event_time": str(AS_OF)},
            {"event_time": str(AS_OF - 7 * 86400)},
            {"event_time": str(AS_OF - 7 * 86400 - 1)},
            {"event_time": str(AS_OF + 1)},
            {"event_time": str(AS_OF - 62 * 86400 - 1)},
            {"event_time": "20240130"},
            {"event_time": str(AS_OF * 1000)},
        ],
    )
    assert [(x.web_reason, x.offline_reason) for x in r] == [
        (None, None),
        (None, None),
        ("window", None),
        ("window", "window"),
        ("window", "window"),
        ("window", "window"),
        ("window", "window"),
    ]


@pytest.mark.parametrize(
    "text,epoch",
    [
        ("2024-01-30T12:00:00-08:00", 1706644800),
        ("2024-01-30 12:00:00", 1706616000),
        ("2024-01-30T12:00:00Z", 1706616000),
        ("2024-01-30T12:00:00.123456+01:30", 1706610600),
        ("2024-01-30", 1706572800),
        ("2024-01-30T12:00", 1706616000),
        (" 2024-01-30 12:00:00 ", 1706616000),
        ("1706616000.9", 1706616000),
        ("-1.5", -1),
        ("2024-02-30", None),
        ("2024-01-30T24:00:00", None),
        ("Nov 28, 2025 13:45", None),
        ("0", None),
        ("", None),
        ("1e400", None),
        ("99999999999999999999", None),
    ],
)
def test_event_time_parsing(spark, text, epoch):
    r = classify(spark, [{"event_time": text}])
    assert r[0].etime == epoch


def test_emails(spark):
    r = classify(spark, [{"email": " A@Example.com "}, {"email": "nope"}, {"email": "a@@b.example"},
                         {"email": "josé@example.com"}, {"email": "a@example.com\n"}, {"email": "a@b"}])
    assert r[0].email_clean == "A@Example.com"
    assert r[0].em == hashlib.sha256(b"a@example.com").hexdigest()
    assert [x.email_clean for x in r[1:]] == [None, None, None, "a@example.com", None]
    assert r[1].web_reason is None


def test_phones(spark):
    r = classify(spark, [{"phone": "1 (415) 555-0100"}, {"phone": "415-555-0100"}, {"phone": "555-0100"},
                         {"phone": "302-555-0119 ext. 18"}, {"phone": "0"}, {"phone": ""}])
    assert [x.phone_norm for x in r] == ["+14155550100", "+4155550100", None, "+302555011918", None, None]


def test_attribution_gate(spark):
    r = classify(spark, [
        {"fbc": " "},
        {"fbc": None, "utm_source": " "},
        {"fbc": None, "fbp": "0"},
        {"fbc": None, "fbclid": "x"},
    ])
    assert [x.web_reason for x in r] == ["attribution", None, "attribution", None]
    assert [x.offline_reason for x in r] == [None, None, None, None]


def test_known_digests(spark):
    df = spark.createDataFrame([("a@example.com", "+14155550100", "94107", "A1")], "e string, p string, z string, o string")
    r = df.select(
        hash_identifier(F.col("e")).alias("e"),
        hash_identifier(F.col("p")).alias("p"),
        hash_identifier(F.col("z")).alias("z"),
        event_id("123456", F.col("o")).alias("eid"),
        event_test_code("123456").alias("code"),
    ).first()
    assert r.e == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    assert r.p == "40d3f4e02db27d66cf4cfdda506c2c945f115a7955cc8491dda98ce5beabcda0"
    assert r.z == "c884a209ebe08750a7d13db63bd02233b375bd79786cbe329ab11586cc35dead"
    assert r.eid == "6084d8f0a4adde2780ca6b81a313531076f2dd0ea3ad35939c6a64790e949beb"
    assert r.code == "TEST_0972d361"


def test_header_case_and_clash(spark):
    df = spark.createDataFrame([("1", "X", "y")], "Order_ID string, EMAIL string, email string")
    r = resolve_aliases(df).first()
    assert r.order_id == "1" and r.email == "y"


def test_long_email_and_large_whole_numbers(spark):
    from touchpay.functions.text import clean_email
    from touchpay.functions.times import with_event_epoch

    long = "a" + ".a" * 4000 + "@" + "b." * 4000 + "com"
    d = spark.createDataFrame([(long, "9007199254740993")], "email string, t string")
    got = with_event_epoch(d.withColumn("clean", clean_email(F.col("email"))), "t", "epoch").first()
    assert got.clean == long and got.epoch == 9007199254740993


def test_time_differences_ignore_the_session_zone(spark):
    from touchpay.functions.times import seconds_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        d = spark.sql("SELECT timestamp_ntz'2025-03-30 02:30:00' AS a, timestamp_ntz'2025-03-30 03:10:00.5' AS b")
        assert d.select(seconds_between(F.col("b"), F.col("a"))).first()[0] == 2400.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_campaign_tags_need_valid_json_and_keep_digits(spark):
    from touchpay.functions.campaign import with_campaign_fields

    texts = ['{"ad_id":1} garbage', '{"ad_id":1.50}', '{"ad_id":1e3}', '{"ad_id":"1.50"}', '{"ad_id":1},{"ad_id":2}', '{"ad_id":null}']
    d = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, query_parameters string")
    got = [r.ad_id for r in with_campaign_fields(d).orderBy("i").collect()]
    assert got == [None, "1.50", "1e3", "1.50", None, None]


def test_undelivered_paid_orders(spark, tmp_path):
    import datetime as dt

    from touchpay.plans.quality import undelivered_paid_orders

    paid = dt.datetime(2024, 1, 30, 12)
    old = dt.datetime(2023, 10, 1)
    # orders: 1 delivered, 2 skipped, 3 never exported (paid twice), 4 exported under another text,
    # 5 first paid too early, 6 a test payment
    payments = [(1, paid, 0), (2, paid, 0), (3, paid, 0), (3, paid, 0), (4, paid, 0), (5, old, 0), (5, paid, 0), (6, paid, 1)]
    spark.createDataFrame(
        [(o, t, test, 1, "storefront") for o, t, test in payments],
        "order_id bigint, payment_created_at_pt timestamp_ntz, is_test_flag int, payment_status_inclusion_flag int, platform string",
    ).write.parquet(f"{tmp_path}/payments.parquet")
    changes = [{"order_id": " 1 "}, {"order_id": "1", "value": "0"}, {"order_id": "2", "value": "0"}, {"order_id": "2", "value": "x"}, {"order_id": "004"}]
    rows_frame(spark, changes).write.parquet(f"{tmp_path}/purchase_rows.parquet")
    found = undelivered_paid_orders(spark, str(tmp_path), "2024-01-31 00:00:00", AS_OF).orderBy("order_id").collect()
    assert [(r.order_id, r.export_rows, r.status, len(r.reasons)) for r in found] == [
        (2, 2, "skipped", 1), (3, 0, "not_exported", 0), (4, 0, "not_exported", 0),
    ]


def test_campaign_numbers_keep_their_digits(spark):
    rows = {
        '{"n":{"ad_id":5.0},"ad_id":"5"}': "5",
        '{"n":{"ad_id":5.0},"ad_id":5}': "5",
        '{"n":[{"ad_id":"}"}, 1], "ad_id": 1e3}': "1e3",
        '{"x":"\\"ad_id\\": {","ad_id":5.00}': "5.00",
        '{"ad_id":true}': "true",
        '{"ad_id":null}': None,
        '{"ad_id":1} x': None,
    }
    df = spark.createDataFrame([(r,) for r in rows], "query_parameters string")
    assert {r[0]: r[1] for r in with_campaign_fields(df).select("query_parameters", "ad_id").collect()} == rows
