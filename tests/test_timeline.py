"""The customer timeline does not depend on how its arrivals are merged."""

from __future__ import annotations

from touchpay.plans import sql_statement
from touchpay.plans.timeline import customer_timeline
from touchpay.sources.storage import new_folder
from tests.oracle import assert_same_rows


def test_days_in_any_order_and_again(spark, sf0001):
    target = new_folder(spark, "timeline_test")
    late = customer_timeline(spark, sf0001, target, days=["2025-11-20", "2025-11-21"])
    files = set(late.inputFiles())
    assert late.count() > 0
    assert set(customer_timeline(spark, sf0001, target, days=["2025-11-21"]).inputFiles()) == files
    whole = customer_timeline(spark, sf0001, target)
    # what was stored stays as it was
    assert files < set(whole.inputFiles())
    assert_same_rows(whole, sf0001, sql_statement("customer_timeline"))
