"""Hashed customer lists on hand-made rows."""

from __future__ import annotations

import hashlib

from touchpay.operators.audience import hashed_audience


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hashed_audience(spark):
    # made up: customers and their contacts
    members = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id long")
    paid = [(1, "A@Example.com "), (1, "a@example.com"), (1, "b@example.com"), (1, "nope"), (1, None), (3, "c@example.com"), (None, "d@example.com")]
    payments = spark.createDataFrame([(u, e, 0, 1, "storefront") for u, e in paid] + [(1, "t@example.com", 1, 1, "storefront"), (1, "s@example.com", 0, 1, "Storefront")],
                                     "user_id long, email string, is_test_flag int, payment_status_inclusion_flag int, platform string")
    users = spark.createDataFrame([(1, "+1 (415) 555-0142", "c1", "storefront"), (2, "555-0134", None, "storefront")],
                                  "user_id long, phone string, customer_identifier string, platform string")
    places = spark.createDataFrame([("c1", " a1a 1A1"), ("c1", "A1A 1a1"), ("c1", "0"), (None, "94110")], "customer_identifier string, final_postal_code string")
    got = {r.user_id: tuple(r)[1:] for r in hashed_audience(members, payments, users, places).collect()}
    assert got == {1: (sorted([sha("a@example.com"), sha("b@example.com")]), [sha("+14155550142")], [sha("a1a 1a1")]), 2: ([], [], [])}
