"""Replay jobs: classify purchase rows, shape events, cut batches, deliver, summarise."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.operators import batching as B
from touchpay.operators import delivery as D
from touchpay.operators import events as E
from touchpay.operators import purchases as P
from touchpay.plans.defaults import AS_OF_EPOCH, BATCH_SIZE, OFFLINE_DATASET, WEB_DESTINATION
from touchpay.sources.storage import (
    folder_has_data,
    list_subfolders,
    new_folder,
    read_committed,
    write_attempt,
    write_table_once,
)
from touchpay.sources.records import number_records
from touchpay.sources.tables import read_table

UPLOAD_TAG = "offline_backfill"
# Groups of batches that a replay is posted in at most, about.
GROUPS = 500


def purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_rows")


def classified_rows(spark: SparkSession, root: str, as_of_epoch: int = AS_OF_EPOCH) -> DataFrame:
    return P.classify_purchases(purchase_rows(spark, root), as_of_epoch)


# ---------------------------------------------------------------- field-level jobs


def resolve_purchase_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase row's fields from primary columns and aliases, as text."""
    return P.resolve_aliases(purchase_rows(spark, root))


def clean_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed order id, zip and cookies, and the normalised currency code."""
    return P.clean_text_fields(purchase_rows(spark, root))


def _cleaned(spark, root):
    return P.cleaned_fields(P.resolve_aliases(purchase_rows(spark, root)))


def clean_emails(spark: SparkSession, root: str) -> DataFrame:
    """Valid, trimmed email addresses; invalid ones become NULL and the row stays."""
    return _cleaned(spark, root).select("line_no", "email_clean")


def clean_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Positive finite amounts from value text; anything else is NULL."""
    return _cleaned(spark, root).select("line_no", "amount")


def clean_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers as '+' and digits when there are at least ten digits."""
    return _cleaned(spark, root).select("line_no", "phone_norm")


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event times as epoch seconds."""
    return _cleaned(spark, root).select("line_no", F.col("etime").alias("event_time"))


def hash_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 match keys of email, phone and postal code."""
    return _cleaned(spark, root).select("line_no", "em", "ph", "zp")


def event_ids(
    spark: SparkSession, root: str, destination: str = WEB_DESTINATION, dataset: str = OFFLINE_DATASET
) -> DataFrame:
    """Stable web and offline event ids of every row."""
    from touchpay.functions.hashing import event_id

    c = _cleaned(spark, root)
    return c.select(
        "line_no",
        event_id(destination, F.col("oid")).alias("web_event_id"),
        event_id(dataset, F.col("oid")).alias("offline_event_id"),
    )


# ---------------------------------------------------------------- classification


def purchase_skip_reasons(
    spark: SparkSession, root: str, as_of_epoch: int = AS_OF_EPOCH, quarantine: str | None = None
) -> DataFrame:
    """First failed check of every row for web and offline replay.

    Skipped rows, with their reasons and raw fields, are written to a quarantine table
    (``quarantine``, or a fresh folder under the shared folder).
    """
    rows = purchase_rows(spark, root)
    classified = P.classify_purchases(rows, as_of_epoch)
    reasons = classified.select("line_no", "web_reason", "offline_reason")
    skipped = rows.join(
        reasons.filter(F.col("web_reason").isNotNull() | F.col("offline_reason").isNotNull()),
        "line_no",
    )
    skipped.write.mode("errorifexists").parquet(quarantine or new_folder(spark, "purchase_quarantine"))
    return reasons


def skip_reason_counts(spark: SparkSession, root: str, as_of_epoch: int = AS_OF_EPOCH) -> DataFrame:
    """Rows kept and skipped per replay mode and first failed check."""
    c = classified_rows(spark, root, as_of_epoch)
    stacked = c.select(
        F.explode(
            F.array(
                F.struct(F.lit("web7d").alias("mode"), F.coalesce("web_reason", F.lit("kept")).alias("reason")),
                F.struct(F.lit("offline62d").alias("mode"), F.coalesce("offline_reason", F.lit("kept")).alias("reason")),
            )
        ).alias("x")
    ).select("x.mode", "x.reason")
    return stacked.groupBy("mode", "reason").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- events and batches


def web_event_table(spark, root, as_of_epoch=AS_OF_EPOCH, destination=WEB_DESTINATION, size=BATCH_SIZE):
    flat = E.web_event_rows(classified_rows(spark, root, as_of_epoch), destination)
    return B.assign_batches(flat, size)


def offline_event_table(spark, root, as_of_epoch=AS_OF_EPOCH, dataset=OFFLINE_DATASET, size=BATCH_SIZE):
    flat = E.offline_event_rows(classified_rows(spark, root, as_of_epoch), dataset)
    return B.assign_batches(flat, size)


def web_events(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Website event records of the rows kept for web replay."""
    return E.web_event_record(web_event_table(spark, root, **kw))


def offline_events(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Offline event records of the rows kept for offline replay."""
    return E.offline_event_record(offline_event_table(spark, root, **kw))


def assign_batches(
    spark: SparkSession, root: str, as_of_epoch: int = AS_OF_EPOCH, size: int = BATCH_SIZE
) -> DataFrame:
    """Batch number and position of each kept row, per replay mode."""
    c = classified_rows(spark, root, as_of_epoch)
    kept = c.select(
        "line_no",
        F.explode(
            F.array(
                F.when(F.col("web_reason").isNull(), F.lit("web7d")),
                F.when(F.col("offline_reason").isNull(), F.lit("offline62d")),
            )
        ).alias("mode"),
    ).filter(F.col("mode").isNotNull())
    return B.assign_batches(kept, size, by=("mode",)).select("mode", "line_no", "batch_no", "position")


def _requests(events: DataFrame, mode: str, destination: str, test: bool, upload_tag: str, by=("batch_no",)) -> DataFrame:
    """One request per batch of ``events``; ``by`` names the columns that make a batch."""
    shape = E.web_event_record if mode == "web7d" else E.offline_event_record
    records = shape(events, keep=by)
    batches = B.batch_requests(records, [c for c in records.columns if c not in ("line_no", *by)], by)
    return B.web_request_bodies(batches, destination, test) if mode == "web7d" else B.offline_request_bodies(batches, upload_tag)


def web_requests(spark: SparkSession, root: str, destination: str = WEB_DESTINATION, test: bool = True) -> DataFrame:
    """One web request per batch: events in line order and the test event code."""
    req = _requests(web_event_table(spark, root, destination=destination), "web7d", destination, test, UPLOAD_TAG)
    return req.select("batch_no", "event_count", "first_line_no", "last_line_no", "event_ids", "test_event_code")


def offline_requests(spark: SparkSession, root: str, upload_tag: str = UPLOAD_TAG) -> DataFrame:
    """One offline upload request per batch: events in line order and the upload tag."""
    req = _requests(offline_event_table(spark, root), "offline62d", OFFLINE_DATASET, False, upload_tag)
    return req.select("batch_no", "event_count", "first_line_no", "last_line_no", "event_ids", "upload_tag")


# ---------------------------------------------------------------- delivery runs


@dataclass(frozen=True)
class ReplayRun:
    """A finished (or resumed) replay: its folder, events, receipts and summary."""

    run_id: str
    folder: str
    events: DataFrame
    receipts: DataFrame
    summary: DataFrame


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number for each row that has none: its place in reading order, from 1."""
    named = P.fold_column_names(rows)
    if "line_no" not in named.columns:
        return number_records(named, "line_no")
    return number_records(named, "__place").withColumn("line_no", F.coalesce(F.col("line_no").cast("bigint"), "__place")).drop("__place")


def _has_gaps(rows: DataFrame) -> bool:
    """Whether some row lacks a ``line_no``; a table that never does is read once only."""
    named = P.fold_column_names(rows)
    return "line_no" not in named.columns or not named.filter(F.col("line_no").cast("bigint").isNull()).isEmpty()


def _deliver(spark: SparkSession, events: DataFrame, folder: str, run_id: str, mode: str, destination: str, transport: D.Transport,
             test: bool, upload_tag: str, batch_size: int, senders: int, pause: float, api_version: str, commit_every: int) -> DataFrame:
    """Post the batches of ``events`` that have no receipt in ``folder/receipts`` yet.

    Requests are written by groups of consecutive batches, and each group is read, posted and
    given its receipts on its own, so a run's work grows with its batches only. Groups hold
    ``commit_every`` batches, or more in a run of over ``GROUPS`` groups.
    """
    receipts_path = f"{folder}/receipts"
    if folder_has_data(spark, receipts_path):
        events = events.join(spark.read.parquet(receipts_path).select("batch_no"), "batch_no", "left_anti")
    last = events.agg(F.max("batch_no")).first()[0]
    size = max(commit_every, -(-((last or 0) + 1) // GROUPS))
    grouped = events.withColumn("batch_group", F.floor(F.col("batch_no") / size).cast("int")).repartition("batch_group")
    path = f"{folder}/requests-{uuid.uuid4().hex}"
    by = ("batch_group", "batch_no")
    requests = _requests(grouped, mode, destination, test, upload_tag, by).select(*by, "event_count", "body")
    requests.write.partitionBy("batch_group").parquet(path)
    groups = sorted(int(name.split("=")[1]) for name in list_subfolders(spark, path) if name.startswith("batch_group="))
    # a run without batches still leaves an (empty) table of receipts
    for group in groups or [None]:
        source = f"{path}/batch_group={group}" if groups else path
        D.deliver_batches(
            spark.read.schema("batch_no int, event_count int, body string").parquet(source),
            transport, run_id, mode, destination, api_version, batch_size, senders, pause,
        ).write.mode("append").parquet(receipts_path)
    return spark.read.parquet(receipts_path)


def replay(
    spark: SparkSession,
    rows: DataFrame,
    mode: str,
    destination: str,
    transport: D.Transport,
    as_of_epoch: int = AS_OF_EPOCH,
    strict: bool = True,
    test: bool = True,
    batch_size: int = BATCH_SIZE,
    upload_tag: str = UPLOAD_TAG,
    folder: str | None = None,
    senders: int = 1,
    pause: float = 0.25,
    api_version: str = "v20.0",
    commit_every: int = 20,
) -> ReplayRun:
    """Replay purchase rows as conversion events and deliver them in batches.

    The kept events and their batch numbers are written to ``folder/events`` first, so
    delivery and the summary read one fixed copy. Each batch gets one receipt in
    ``folder/receipts``, committed for every ``commit_every`` batches. Re-running with the same
    ``folder`` resumes: batches that already have a receipt are not posted again. A run that
    stops between posting and committing posts at most ``commit_every`` batches twice.

    Rows without a ``line_no`` are numbered in the order in which they are read.
    """
    if mode not in P.MODES:
        raise ValueError(f"unknown replay mode {mode!r}")
    if not destination:
        raise ValueError("a destination (web destination or offline dataset id) is required")
    started = time.time()
    folder = folder or new_folder(spark, f"replay_{mode}")
    run_id = folder.rstrip("/").rsplit("/", 1)[-1]

    # every row with its cleaned fields and skip reasons, written once: the summary and
    # the events read this copy, and skipped rows stay inspectable with their reason
    classified = read_committed(spark, f"{folder}/classified")
    if classified is None:
        numbered = _numbered(rows) if _has_gaps(rows) else rows
        classified = write_table_once(spark, P.classify_purchases(numbered, as_of_epoch, strict), f"{folder}/classified")
    flat = (
        E.web_event_rows(classified, destination)
        if mode == "web7d"
        else E.offline_event_rows(classified, destination)
    )
    events = write_table_once(spark, B.assign_batches(flat, batch_size), f"{folder}/events")

    receipts = _deliver(spark, events, folder, run_id, mode, destination, transport, test, upload_tag, batch_size, senders, pause, api_version, commit_every)

    summary = D.run_summary(classified, receipts, mode, test, int(time.time() - started))
    return ReplayRun(run_id, folder, events, receipts, _stored_summary(spark, summary, folder))


def _stored_summary(spark: SparkSession, summary: DataFrame, folder: str) -> DataFrame:
    write_attempt(summary, f"{folder}/summary", "json")
    return read_committed(spark, f"{folder}/summary", "json", summary.schema)


def resend_failed(
    spark: SparkSession, folder: str, mode: str, destination: str, transport: D.Transport, test: bool = True,
    batch_size: int = BATCH_SIZE, upload_tag: str = UPLOAD_TAG, senders: int = 1, pause: float = 0.25,
    api_version: str = "v20.0", commit_every: int = 20,
) -> ReplayRun | None:
    """Post again the events of a finished replay whose batches failed, and only those.

    What is open is read from the stored receipts: those of the newest resend under
    ``folder/resend``, or else of the replay itself. Its failed batches' events are cut into new
    batches in line order and posted as a run of their own, with receipts and a summary, so every
    event is accepted once at most. Returns None, and posts nothing, if nothing failed. A
    resend that stopped half-way is finished first.
    """
    runs = list_subfolders(spark, f"{folder}/resend")
    before = f"{folder}/resend/{runs[-1]}" if runs else folder
    if runs and read_committed(spark, f"{before}/summary", "json") is None:
        target, before = before, f"{folder}/resend/{runs[-2]}" if len(runs) > 1 else folder
    else:
        target = f"{folder}/resend/{len(runs) + 1:06d}"
    failed = D.classify_responses(spark.read.parquet(f"{before}/receipts")).filter("outcome = 'failed'").select("batch_no")
    if failed.isEmpty():
        return None
    open_events = read_committed(spark, f"{before}/events").join(failed, "batch_no", "left_semi").drop("batch_no", "position")
    run_id = "-".join([folder.rstrip("/").rsplit("/", 1)[-1], "resend", target[-6:]])
    return deliver_events(spark, open_events, target, run_id, mode, destination, transport, test, batch_size, upload_tag, senders, pause, api_version, commit_every)


def deliver_events(
    spark: SparkSession, flat: DataFrame, folder: str, run_id: str, mode: str, destination: str, transport: D.Transport,
    test: bool = True, batch_size: int = BATCH_SIZE, upload_tag: str = UPLOAD_TAG, senders: int = 1, pause: float = 0.25,
    api_version: str = "v20.0", commit_every: int = 20,
) -> ReplayRun:
    """Cut finished events into batches in ``line_no`` order and post them, with receipts and a
    summary. Run again on the same ``folder``, it posts only batches without a receipt."""
    started = time.time()
    events = write_table_once(spark, B.assign_batches(flat, batch_size), f"{folder}/events")
    receipts = _deliver(spark, events, folder, run_id, mode, destination, transport, test, upload_tag, batch_size, senders, pause, api_version, commit_every)
    kept = F.lit(None).cast("string")
    rows = events.select(kept.alias("web_reason"), kept.alias("offline_reason"))
    summary = D.run_summary(rows, receipts, mode, test, int(time.time() - started))
    return ReplayRun(run_id, folder, events, receipts, _stored_summary(spark, summary, folder))


def delivery_history(first: ReplayRun, again: ReplayRun | None) -> DataFrame:
    """Per event of ``first``: its batch, whether that was sent, and its batch in the resend ``again``."""
    outcomes = D.classify_responses(first.receipts).select("batch_no", F.col("outcome").alias("first_outcome"))
    events = first.events.select("line_no", "event_id", "batch_no").join(outcomes, "batch_no")
    none = F.lit(None).cast("int").alias("resend_batch_no")
    if again is None:
        return events.select("line_no", "event_id", "batch_no", "first_outcome", none)
    resent = again.events.select("line_no", F.col("batch_no").alias("resend_batch_no"))
    return events.join(resent, "line_no", "left").select("line_no", "event_id", "batch_no", "first_outcome", "resend_batch_no")


def replay_web_run(spark: SparkSession, root: str, transport: D.Transport | None = None, **kw) -> ReplayRun:
    return replay(
        spark, purchase_rows(spark, root), "web7d", kw.pop("destination", WEB_DESTINATION),
        transport or D.AcceptingTransport(), **kw,
    )


def replay_offline_run(spark: SparkSession, root: str, transport: D.Transport | None = None, **kw) -> ReplayRun:
    return replay(
        spark, purchase_rows(spark, root), "offline62d", kw.pop("dataset", OFFLINE_DATASET),
        transport or D.AcceptingTransport(), test=False, **kw,
    )


def replay_web(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Web replay of the last 7 days to an accepting endpoint; the delivered events."""
    return replay_web_run(spark, root, **kw).events.select(*E.WEB_COLUMNS[:1], "batch_no", *E.WEB_COLUMNS[1:])


def replay_offline(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Offline replay of the last 62 days to an accepting endpoint; the delivered events."""
    return replay_offline_run(spark, root, **kw).events.select(
        *E.OFFLINE_COLUMNS[:1], "batch_no", *E.OFFLINE_COLUMNS[1:])


def web_run_summary(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Run summary of the web replay."""
    return replay_web_run(spark, root, **kw).summary


def offline_run_summary(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Run summary of the offline replay."""
    return replay_offline_run(spark, root, **kw).summary


# ---------------------------------------------------------------- reports on replayed events


def _both_modes(spark, root, as_of_epoch=AS_OF_EPOCH):
    c = classified_rows(spark, root, as_of_epoch)
    web = E.web_event_rows(c, WEB_DESTINATION).withColumn("mode", F.lit("web7d"))
    off = E.offline_event_rows(c, OFFLINE_DATASET).withColumn("mode", F.lit("offline62d"))
    cols = ["mode", "line_no", "event_id", "order_id", "value", "em", "ph", "zp",
            "client_ip_address", "client_user_agent"]
    return web.select(*cols).unionByName(off.select(*cols))


def match_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per replay mode: events and how many carry each match key."""
    ev = _both_modes(spark, root)
    keys = ["em", "ph", "zp", "client_ip_address", "client_user_agent"]
    names = ["with_em", "with_ph", "with_zp", "with_ip", "with_ua"]
    none = F.lit(True)
    for k in keys:
        none = none & F.col(k).isNull()
    return ev.groupBy("mode").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.col(k)).alias(n) for k, n in zip(keys, names)],
        F.count_if(none).alias("with_none"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
    )


def duplicate_event_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders replayed more than once under one event id, per mode."""
    ev = _both_modes(spark, root)
    g = ev.groupBy("mode", "event_id").agg(
        F.first("order_id").alias("order_id"),
        F.count(F.lit(1)).alias("events"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return g.filter(F.col("events") >= 2)
