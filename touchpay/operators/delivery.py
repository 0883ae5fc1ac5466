"""Post request batches to the conversion endpoint and account for the responses.

``deliver_batches`` runs the posts inside Spark tasks with ``mapInPandas``: batches are
spread over ``senders`` partitions, each sender posts its batches in order and pauses
after every full batch, so the run as a whole keeps the rate limit of one sender. A
failed post marks its batch failed and the run goes on; nothing is retried.

Delivery is at-least-once: a retried task posts its batches again. Receipts are written
once by the caller (a committed write), and event ids are stable so the receiver can drop
repeats.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT_SCHEMA = (
    "receipt_id bigint, run_id string, mode string, batch_no int, event_count int, "
    "http_status int, body string, transport_error string, sent_at timestamp_ntz"
)

# A transport takes the request path and the JSON body and returns
# (http_status or None, response text or None, transport error text or None). One that also has a
# method ``for_batch(batch_no)`` is asked for the transport of each batch, to log or route by number.
Transport = Callable[[str, str], tuple]


@dataclass(frozen=True)
class AcceptingTransport:
    """An in-process endpoint that accepts every batch. Nothing leaves the process."""

    def __call__(self, path: str, body: str) -> tuple:
        received = len(json.loads(body).get("data", []))
        return 200, json.dumps({"events_received": received}), None


@dataclass(frozen=True)
class HttpTransport:
    """Posts JSON bodies to ``{base_url}/{path}``, adding the access token to the body."""

    base_url: str
    access_token: str
    timeout: float = 30.0

    def __call__(self, path: str, body: str) -> tuple:
        payload = json.loads(body)
        payload["access_token"] = self.access_token
        req = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{path}",
            data=json.dumps(payload).encode("utf-8"),
            headers={"Content-Type": "application/json"},
            method="POST",
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:  # the run goes on; the batch is failed
            return None, None, f"{type(e).__name__}: {e}"


def ship_package() -> None:
    """Pickle this package's functions and classes by value, so Python workers on
    executors without the package installed can still run them."""
    import touchpay
    from pyspark import cloudpickle

    if touchpay.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(touchpay)


def deliver_batches(
    requests: DataFrame,
    transport: Transport,
    run_id: str,
    mode: str,
    destination: str,
    api_version: str = "v20.0",
    batch_size: int = 400,
    senders: int = 1,
    pause: float = 0.25,
) -> DataFrame:
    """Post each request (``batch_no``, ``event_count``, ``body``) and return one receipt
    per batch. Lazy: the posts happen when the result is written."""
    if not destination:
        raise ValueError("delivery needs a destination id")
    if senders < 1:
        raise ValueError("senders must be at least 1")
    path = f"{api_version}/{destination}/events"
    wait = pause * senders
    ship_package()

    def send(batches):
        for pdf in batches:
            rows = []
            for b in pdf.sort_values("batch_no").itertuples(index=False):
                try:
                    post = transport.for_batch(int(b.batch_no)) if hasattr(transport, "for_batch") else transport
                    status, text, error = post(path, b.body)
                except Exception as e:  # a transport bug fails only this batch
                    status, text, error = None, None, f"{type(e).__name__}: {e}"
                rows.append(
                    {
                        "receipt_id": int(b.batch_no),
                        "run_id": run_id,
                        "mode": mode,
                        "batch_no": int(b.batch_no),
                        "event_count": int(b.event_count),
                        "http_status": status,
                        "body": text,
                        "transport_error": error,
                        "sent_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
                    }
                )
                if b.event_count >= batch_size and wait > 0:
                    time.sleep(wait)
            out = pd.DataFrame(rows, columns=[f.split()[0] for f in RECEIPT_SCHEMA.split(", ")])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return (
        requests.select("batch_no", "event_count", "body")
        .repartition(senders, "batch_no")
        .sortWithinPartitions("batch_no")
        .mapInPandas(send, RECEIPT_SCHEMA)
    )


def _document():
    """The body if it is one JSON value and nothing else, or else NULL."""
    inside = F.from_json(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")), "map<string, string>")
    return F.when(F.size(inside) == 1, inside["v"])


def _error():
    """Text of the body's top-level ``error``; NULL if it is JSON null. Of repeated keys the last counts."""
    return F.from_json(_document(), "error string")["error"]


def failed_condition():
    """Transport error, no or non-2xx status, or a JSON ``error`` that is not null."""
    return (
        F.col("transport_error").isNotNull()
        | F.col("http_status").isNull()
        | (F.col("http_status") < 200)
        | (F.col("http_status") > 299)
        | _error().isNotNull()
    )


def _messages():
    return F.try_variant_get(F.try_parse_json(_document()), "$.messages", "array<variant>")


def _is_warning(x):
    return F.coalesce(F.try_variant_get(x, "$.type", "string") == "warning", F.lit(False))


def classify_responses(receipts: DataFrame) -> DataFrame:
    """Outcome of each receipt: 'failed' or 'sent', error details and warning counts."""
    failed = failed_condition()
    details = F.from_json(_error(), "message string, code string")
    return receipts.select(
        "receipt_id",
        "run_id",
        "mode",
        "batch_no",
        "event_count",
        F.when(failed, F.lit("failed")).otherwise(F.lit("sent")).alias("outcome"),
        F.when(failed, details["message"]).alias("error_message"),
        F.when(failed, details["code"]).alias("error_code"),
        F.when(
            ~failed, F.coalesce(F.array_size(F.filter(_messages(), _is_warning)), F.lit(0))
        ).otherwise(F.lit(0)).cast("int").alias("warnings"),
        F.when(failed, F.col("event_count")).otherwise(F.lit(0)).cast("int").alias("failed_events"),
    )


def receipt_warnings(receipts: DataFrame) -> DataFrame:
    """One row per warning message of an accepted batch, with its 1-based position."""
    sent = receipts.filter(~failed_condition())
    exploded = sent.select(
        "receipt_id", "run_id", F.posexplode(_messages()).alias("__pos", "__msg")
    )
    return exploded.filter(_is_warning(F.col("__msg"))).select(
        "receipt_id",
        "run_id",
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.try_variant_get(F.col("__msg"), "$.message", "string").alias("message"),
    )


def outcomes_by_run(receipts: DataFrame) -> DataFrame:
    """Per run: batches, sent and failed events, kept and success, from receipts only."""
    c = classify_responses(receipts)
    sent = F.when(c["outcome"] == "sent", c["event_count"]).otherwise(0)
    failed = F.when(c["outcome"] == "failed", c["event_count"]).otherwise(0)
    agg = c.groupBy("run_id").agg(
        F.max("mode").alias("mode"),
        F.count(F.lit(1)).alias("batches"),
        F.sum(sent).cast("bigint").alias("sent_events"),
        F.sum(failed).cast("bigint").alias("failed_events"),
    )
    return agg.withColumn("kept", F.col("sent_events") + F.col("failed_events")).withColumn(
        "success", F.col("failed_events") == 0
    )


def run_summary(
    classified: DataFrame,
    receipts: DataFrame,
    mode: str,
    test: bool,
    duration: int,
) -> DataFrame:
    """One-row summary: processed = kept + skipped and kept = sent + failed.

    Row counts and receipt sums are unioned into one narrow frame and aggregated once;
    empty input gives zeros and success.
    """
    reason = "web_reason" if mode == "web7d" else "offline_reason"
    rows = classified.select(
        F.lit(1).alias("p"),
        F.col(reason).isNull().cast("int").alias("k"),
        F.lit(0).alias("s"),
        F.lit(0).alias("f"),
    )
    c = classify_responses(receipts)
    sent = F.when(c.outcome == "sent", c.event_count).otherwise(0)
    failed = F.when(c.outcome == "failed", c.event_count).otherwise(0)
    outcomes = c.select(F.lit(0).alias("p"), F.lit(0).alias("k"), sent.alias("s"), failed.alias("f"))
    total = rows.unionByName(outcomes).agg(
        *[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in ("p", "k", "s", "f")]
    )
    return total.select(
        F.lit(mode).alias("mode"),
        F.col("p").alias("processed"),
        F.col("k").alias("kept"),
        F.col("s").alias("sent"),
        (F.col("p") - F.col("k")).alias("skipped"),
        F.col("f").alias("failed"),
        F.lit(bool(test and mode == "web7d")).alias("test"),
        F.lit(int(duration)).cast("bigint").alias("duration"),
        (F.col("f") == 0).alias("success"),
    )
