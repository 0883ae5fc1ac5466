"""Cut kept events into consecutive request batches, then build one request per batch.

Batches follow source order: the r-th kept row (by ``line_no``) goes to batch
``(r - 1) div size``. The rank is computed without a global single-task window: rows are
grouped into fixed ranges of ``line_no``, each range is numbered on its own, and a range
learns its starting offset from a running sum over the per-range counts, a table with one
row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpay.functions.hashing import event_test_code

# Width of the line_no ranges numbered independently; bounds one task's share of the rank.
RANK_RANGE = 1 << 20


def rank_in_order(
    df: DataFrame,
    order,
    by: Sequence[str] = (),
    out: str = "rank",
    width: int = RANK_RANGE,
    bucket=None,
) -> DataFrame:
    """1-based position of each row in ``order`` (a column name or list) within ``by``.

    Rows are numbered inside ranges given by ``bucket``, a column that never decreases
    along ``order`` (by default ``floor(order / width)`` of an integral first column);
    each range's offset is a running sum over per-range counts.
    """
    by = list(by)
    order = [order] if isinstance(order, str) else list(order)
    rng = bucket if bucket is not None else F.floor(F.col(order[0]) / F.lit(width))
    d = df.withColumn("__range", rng)
    counts = d.groupBy(*by, "__range").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*by).orderBy("__range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *by, "__range", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy(*by, "__range").orderBy(*order)
    numbered = d.withColumn("__rn", F.row_number().over(within))
    joined = numbered.join(offsets, [*by, "__range"], "inner")
    return joined.withColumn(out, (F.col("__offset") + F.col("__rn")).cast("bigint")).drop(
        "__range", "__rn", "__offset"
    )


def assign_batches(
    events: DataFrame, size: int = 400, by: Sequence[str] = (), order: str = "line_no"
) -> DataFrame:
    """Add ``batch_no`` (from 0) and ``position`` (from 1); every batch but the last of a
    group holds exactly ``size`` rows. Sizes below 1 are refused."""
    if size < 1:
        raise ValueError("batch size must be at least 1")
    ranked = rank_in_order(events, order, by, "__r")
    batch = F.floor((F.col("__r") - 1) / size).cast("int")
    return ranked.withColumn("batch_no", batch).withColumn(
        "position", (F.col("__r") - F.col("batch_no") * size).cast("int")
    ).drop("__r")


def _ordered(values, order: str = "line_no"):
    return F.transform(F.sort_array(F.collect_list(values)), lambda x: x["v"])


def batch_requests(
    records: DataFrame,
    record_cols: Sequence[str],
    by: Sequence[str] = ("batch_no",),
) -> DataFrame:
    """One row per batch: count, first and last line, event ids and records in line order.

    ``records`` holds ``line_no``, ``event_id`` and the nested record columns. Each batch
    holds at most the batch size of rows, so its collected list is bounded.
    """
    record = F.struct(*[F.col(c) for c in record_cols])
    return records.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        _ordered(F.struct(F.col("line_no"), F.col("event_id").alias("v"))).alias("event_ids"),
        _ordered(F.struct(F.col("line_no"), record.alias("v"))).alias("data"),
    )


def web_request_bodies(batches: DataFrame, destination: str, test: bool = True) -> DataFrame:
    """Web requests: ``{data, test_event_code}`` as JSON; the test code only in test mode.

    The access token is added by the transport and never appears in a column.
    """
    code = event_test_code(destination) if test else F.lit(None).cast("string")
    out = batches.withColumn("test_event_code", code)
    return out.withColumn("body", F.to_json(F.struct("data", "test_event_code")))


def offline_request_bodies(batches: DataFrame, upload_tag: str = "offline_backfill") -> DataFrame:
    """Offline uploads: ``{upload_tag, data}`` as JSON; there is no test mode."""
    out = batches.withColumn("upload_tag", F.lit(upload_tag))
    return out.withColumn("body", F.to_json(F.struct("upload_tag", "data")))
