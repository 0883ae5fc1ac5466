"""Repeat-buyer propensity: how likely a buyer is to join the repeat-buyer cohort.

Cohort membership gets a date: the payment time of the second distinct order paid in one
(user, root session) group. Features are counted from payments and identified sessions
before a cut-off, for two cut-offs in one pass: a training cut-off, whose label is joining
the cohort between it and ``as_of``, and ``as_of`` itself, which is scored. A logistic
regression from Spark ML is fitted on the training rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpay.functions.times import ntz, seconds_between, to_datetime

FEATURES = (
    "payments", "orders", "spend", "days_since_payment", "sessions", "keys", "days_since_session",
)


def membership_dates(guest_payments: DataFrame, payments: DataFrame) -> DataFrame:
    """(user_id, member_since): when each user first had two distinct paid orders in one
    root session. Orders without a payment row cannot be dated and are left out."""
    paid = payments.groupBy("order_id").agg(F.min("payment_created_at_pt").alias("paid_at"))
    orders = (
        guest_payments.filter(F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
        .select("user_id", "root_session_id", "order_id")
        .distinct()
        .join(paid, "order_id")
    )
    w = Window.partitionBy("user_id", "root_session_id").orderBy("paid_at", "order_id")
    second = orders.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 2)
    return second.groupBy("user_id").agg(F.min("paid_at").alias("member_since"))


def _at_cutoffs(df: DataFrame, ts: str, cutoffs) -> DataFrame:
    return df.withColumn("cutoff", F.explode(F.array(*[ntz(c) for c in cutoffs]))).filter(
        F.col(ts) < F.col("cutoff")
    )


def buyer_features(payments: DataFrame, sessions: DataFrame, cutoffs) -> DataFrame:
    """Per (user, cutoff): payment and session counts, spend and recency before the cutoff."""
    p = _at_cutoffs(
        payments.filter(F.col("user_id").isNotNull()).select(
            "user_id", "order_id", "payment_amount", "payment_created_at_pt"),
        "payment_created_at_pt", cutoffs,
    ).groupBy("user_id", "cutoff").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_amount"), F.lit(0.0)).alias("spend"),
        F.max("payment_created_at_pt").alias("__last_pay"),
    )
    s = _at_cutoffs(
        sessions.select("user_id", "ad_attribution_id", "created_at_pt"), "created_at_pt", cutoffs
    ).groupBy("user_id", "cutoff").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("ad_attribution_id").alias("keys"),
        F.max("created_at_pt").alias("__last_session"),
    )
    f = p.join(s, ["user_id", "cutoff"], "left")
    day = 86400.0
    return f.select(
        "user_id", "cutoff", "payments", "orders", "spend",
        (seconds_between(F.col("cutoff"), F.col("__last_pay")) / day).alias("days_since_payment"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("keys", F.lit(0)).alias("keys"),
        F.coalesce(seconds_between(F.col("cutoff"), F.col("__last_session")) / day, F.lit(365.0)).alias(
            "days_since_session"),
    )


def propensity_frames(guest_payments, payments, sessions, as_of, horizon_days: int = 30):
    """(training rows with ``label``, scoring rows) for the cut-offs ``as_of - horizon`` and
    ``as_of``. Users already in the cohort at a cut-off are not rows of it."""
    end = to_datetime(as_of)
    start = end - _dt.timedelta(days=horizon_days)
    feats = buyer_features(payments, sessions, [start, end])
    members = membership_dates(guest_payments, payments)
    rows = feats.join(members, "user_id", "left").filter(
        F.col("member_since").isNull() | (F.col("member_since") >= F.col("cutoff"))
    )
    train = rows.filter(F.col("cutoff") == ntz(start)).withColumn(
        "label", (F.col("member_since") < ntz(end)).cast("double")
    ).fillna({"label": 0.0})
    score = rows.filter(F.col("cutoff") == ntz(end))
    return train, score


def fit_propensity(train: DataFrame):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[assembler, model]).fit(train.fillna(0.0, subset=list(FEATURES)))


def score_buyers(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.fillna(0.0, subset=list(FEATURES)))
    return scored.select(
        "user_id", *FEATURES, vector_to_array("probability")[1].alias("score")
    )
