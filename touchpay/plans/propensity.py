"""Repeat-buyer propensity job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpay.operators import attribution as A
from touchpay.operators import propensity as M
from touchpay.plans.defaults import AS_OF
from touchpay.sources.tables import attribution_tables


def repeat_buyer_propensity(spark: SparkSession, root: str, as_of=AS_OF, horizon_days: int = 30) -> DataFrame:
    """Score every buyer not yet in the repeat-buyer cohort by the chance of joining it,
    with a model trained on who joined during the previous ``horizon_days``."""
    t = attribution_tables(spark, root)
    sessions = A.identified_sessions(t.session_starts, t.interaction_logs)
    train, score = M.propensity_frames(t.guest_payments, t.payments, sessions, as_of, horizon_days)
    model = M.fit_propensity(train)
    return M.score_buyers(model, score)
