"""Conversion events: the website and offline record shapes the endpoint accepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.functions.hashing import event_id
from touchpay.functions.text import present

WEB_COLUMNS = (
    "line_no", "event_name", "event_time", "action_source", "event_source_url", "event_id",
    "em", "ph", "zp", "client_ip_address", "client_user_agent", "fbc", "fbp",
    "currency", "value", "order_id",
)

OFFLINE_COLUMNS = (
    "line_no", "event_name", "event_time", "value", "currency", "order_id", "em", "ph", "zp",
    "client_ip_address", "client_user_agent", "event_id", "action_source",
)


def web_event_rows(classified: DataFrame, destination: str) -> DataFrame:
    """Flat website events of the rows kept for web replay.

    Hashes, IP, agent and cookies are NULL when absent; fbclid and utm_source only open
    the attribution gate and are never sent.
    """
    if not destination:
        raise ValueError("web replay needs a destination id")
    kept = classified.filter(F.col("web_reason").isNull())
    return kept.select(
        "line_no",
        F.lit("Purchase").alias("event_name"),
        F.col("etime").alias("event_time"),
        F.lit("website").alias("action_source"),
        present(F.col("event_source_url")).alias("event_source_url"),
        event_id(destination, F.col("oid")).alias("event_id"),
        "em",
        "ph",
        "zp",
        present(F.col("ip")).alias("client_ip_address"),
        present(F.col("user_agent")).alias("client_user_agent"),
        present(F.col("fbc_t")).alias("fbc"),
        present(F.col("fbp_t")).alias("fbp"),
        F.col("currency_c").alias("currency"),
        F.col("amount").alias("value"),
        F.col("oid").alias("order_id"),
    )


def offline_event_rows(classified: DataFrame, dataset: str) -> DataFrame:
    """Flat offline events of the rows kept for offline replay; no cookies, ids or URL."""
    if not dataset:
        raise ValueError("offline replay needs a dataset id")
    kept = classified.filter(F.col("offline_reason").isNull())
    return kept.select(
        "line_no",
        F.lit("Purchase").alias("event_name"),
        F.col("etime").alias("event_time"),
        F.col("amount").alias("value"),
        F.col("currency_c").alias("currency"),
        F.col("oid").alias("order_id"),
        "em",
        "ph",
        "zp",
        present(F.col("ip")).alias("client_ip_address"),
        present(F.col("user_agent")).alias("client_user_agent"),
        event_id(dataset, F.col("oid")).alias("event_id"),
        F.lit("other").alias("action_source"),
    )


def web_event_record(flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nest flat web events: hashes as one-element arrays under ``user_data``, value and
    currency under ``custom_data``. A NULL field is left out of the sent JSON. Columns named in
    ``keep`` stay beside the record."""

    def one(c: str):
        return F.when(F.col(c).isNotNull(), F.array(F.col(c)))

    return flat.select(
        "line_no",
        "event_name",
        "event_time",
        "action_source",
        "event_source_url",
        "event_id",
        F.struct(
            one("em").alias("em"),
            one("ph").alias("ph"),
            one("zp").alias("zp"),
            F.col("client_ip_address"),
            F.col("client_user_agent"),
            F.col("fbc"),
            F.col("fbp"),
        ).alias("user_data"),
        F.struct("currency", "value", "order_id").alias("custom_data"),
        *keep,
    )


def offline_event_record(flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nest flat offline events: scalar hashes, IP and agent under ``match_keys``."""
    return flat.select(
        "line_no",
        "event_name",
        "event_time",
        "value",
        "currency",
        "order_id",
        F.struct("em", "ph", "zp", "client_ip_address", "client_user_agent").alias("match_keys"),
        "event_id",
        "action_source",
        *keep,
    )
