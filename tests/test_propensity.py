"""Cohort membership dates and the propensity model's held-out ranking quality."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.conftest import data_root
from touchpay.operators import attribution as A
from touchpay.operators import propensity as M
from touchpay.sources.tables import attribution_tables


def test_membership_is_the_second_order_of_a_session(spark):
    gp = spark.createDataFrame(
        [(1, 10, 100), (1, 10, 101), (1, 10, 101), (1, 11, 102), (2, 20, 200), (2, 21, 201), (None, 30, 300), (None, 30, 301)],
        "user_id bigint, root_session_id bigint, order_id bigint")
    pays = spark.createDataFrame(
        [(100, dt.datetime(2025, 1, 1)), (101, dt.datetime(2025, 1, 5)), (101, dt.datetime(2025, 1, 3)),
         (102, dt.datetime(2025, 1, 2)), (200, dt.datetime(2025, 1, 1)), (201, dt.datetime(2025, 1, 2))],
        "order_id bigint, payment_created_at_pt timestamp_ntz")
    got = {r.user_id: r.member_since for r in M.membership_dates(gp, pays).collect()}
    assert got == {1: dt.datetime(2025, 1, 3)}


def test_model_ranks_held_out_buyers_better_than_chance(spark):
    root = os.path.join(data_root(), "sf0.1")
    t = attribution_tables(spark, root)
    sessions = A.identified_sessions(t.session_starts, t.interaction_logs)
    train, _ = M.propensity_frames(t.guest_payments, t.payments, sessions, "2025-12-01 00:00:00", 30)
    fit, held_out = train.randomSplit([0.7, 0.3], seed=7)
    model = M.fit_propensity(fit)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out.fillna(0.0)))
    assert auc > 0.6
