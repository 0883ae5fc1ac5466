"""Per-key ordered scans that survive skewed keys.

Attribution orders each user's sessions in time: ``lag`` finds where a run of one ad
starts, ``lead`` ends each run's interval, and an as-of join finds the run in force at a
payment. A plain window partitioned by user sends all rows of one user to one task, and
one account can hold a large share of all sessions.

These operators partition by ``(key, time bucket)`` instead. Each bucket is scanned on its
own, and the value that crosses a bucket boundary comes from a per-bucket summary (one row
per key and bucket) scanned with a window on the key alone. The summary holds at most one
row per bucket that a key occupies, so even a hot key's summary stays small, while the
detail rows spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket width for the per-key scans: "day", "hour" or "minute". Hours keep one key's bucket small
# while the per-key summary stays at most 24 rows per active day.
DEFAULT_BUCKET = "hour"

_B = "__bucket"


def _bucket(ts: Column, unit: str) -> Column:
    """Integer bucket number of a wall-clock time: days, hours or minutes since 1970.

    Computed from the date and clock fields, so it never decreases along the time order
    whatever the session time zone.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    if unit == "day":
        return day
    hour = day * 24 + F.hour(ts)
    if unit == "hour":
        return hour
    if unit == "minute":
        return hour * 60 + F.minute(ts)
    raise ValueError(f"unknown bucket unit {unit!r}")


def _scan(
    df: DataFrame, key: str, order: Sequence[str], value: str, out: str, unit: str, forward: bool
) -> DataFrame:
    """Shared body of ``previous_in_order`` (``forward=False``) and ``next_in_order``."""
    # dealt out by key and bucket: rows that arrive partitioned by the key alone would else stay
    # there, with all of a hot key in one task
    d = df.withColumn(_B, _bucket(F.col(order[0]), unit)).repartition(key, _B)
    cur = F.struct(F.col(value).alias("v"))
    w = Window.partitionBy(key, _B).orderBy(*order)
    step = F.lead if forward else F.lag
    edge = F.lag if forward else F.lead
    # the neighbour inside the bucket, and whether this row is the bucket's first
    # (scanning forward) or last (scanning backward) row
    d = d.withColumn("__in_bucket", step(cur).over(w)).withColumn(
        "__edge", edge(F.lit(1)).over(w).isNull()
    )
    # a bucket's edge row carries its value across the boundary to the neighbour bucket
    wb = Window.partitionBy(key).orderBy(_B)
    carry = d.filter(F.col("__edge")).select(
        key, _B, step(cur).over(wb).alias("__carry")
    )
    d = d.drop("__edge").join(carry, [key, _B], "inner")
    return d.withColumn(out, F.coalesce("__in_bucket", "__carry")).drop(
        "__in_bucket", "__carry", _B
    )


def previous_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: a struct ``{v}`` holding ``value`` of the previous row of the same ``key``
    in ``order`` (the first column must be a timestamp), or NULL for the key's first row."""
    return _scan(df, key, order, value, out, unit, forward=False)


def next_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: a struct ``{v}`` holding ``value`` of the next row of the same ``key`` in
    ``order``, or NULL for the key's last row."""
    return _scan(df, key, order, value, out, unit, forward=True)


def asof_last(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_order: Sequence[str],
    payload: Sequence[str],
    out: str = "match",
    how: str = "inner",
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Backward as-of join: for each ``left`` row, the last ``right`` row of the same ``key``
    in ``right_order`` whose time (``right_order[0]``) is at or before ``left_ts``.

    Returns the ``left`` columns plus ``out``, a struct of the ``payload`` columns of the
    match. ``how='inner'`` drops unmatched rows; ``how='left'`` keeps them with NULL.
    Implemented as one union and a running ``last`` per (key, bucket), not as a range join,
    so a key with many rows on both sides costs a sort, not a product.
    """
    return _asof(left, right, key, left_ts, right_order, payload, out, how, unit, forward=False)


def asof_next(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_order: Sequence[str],
    payload: Sequence[str],
    out: str = "match",
    how: str = "inner",
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Forward as-of join: like ``asof_last``, with the first ``right`` row in ``right_order``
    whose time is at or after ``left_ts``."""
    return _asof(left, right, key, left_ts, right_order, payload, out, how, unit, forward=True)


def _asof(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_order: Sequence[str],
    payload: Sequence[str], out: str, how: str, unit: str, forward: bool,
) -> DataFrame:
    """Shared body: scanned in time order, or against it to look ahead."""
    rts = right_order[0]
    lcols = left.columns
    l_struct = F.struct(*[F.col(c) for c in lcols])
    r_struct = F.struct(*[F.col(c) for c in payload])
    lt = left.select(l_struct.alias("__l")).schema["__l"].dataType
    rt = right.select(r_struct.alias("__r")).schema["__r"].dataType
    order_types = {c: right.schema[c].dataType for c in right_order[1:]}
    L = left.select(
        F.col(key).alias("__k"),
        F.col(left_ts).alias("__t"),
        F.lit(1).alias("__kind"),
        *[F.lit(None).cast(order_types[c]).alias(f"__o{i}") for i, c in enumerate(right_order[1:])],
        l_struct.alias("__l"),
        F.lit(None).cast(rt).alias("__r"),
    )
    R = right.select(
        F.col(key).alias("__k"),
        F.col(rts).alias("__t"),
        F.lit(0).alias("__kind"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(right_order[1:])],
        F.lit(None).cast(lt).alias("__l"),
        r_struct.alias("__r"),
    ).filter(F.col("__k").isNotNull() & F.col("__t").isNotNull())
    turn = F.desc if forward else F.asc
    order_cols = [turn("__t"), F.col("__kind"), *[turn(f"__o{i}") for i in range(len(right_order) - 1)]]
    u = L.unionByName(R).withColumn(_B, _bucket(F.col("__t"), unit)).repartition("__k", _B)
    w = Window.partitionBy("__k", _B).orderBy(*order_cols)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("__m", F.last("__r", ignorenulls=True).over(running)).withColumn(
        "__edge", F.lead(F.lit(1)).over(w).isNull()
    )
    lefts = u.filter(F.col("__kind") == 1)
    # the running match at a bucket's last row is the bucket's last right row; later
    # buckets start from the last such value among the buckets before them
    before = Window.partitionBy("__k").orderBy(turn(_B)).rowsBetween(Window.unboundedPreceding, -1)
    carry = u.filter(F.col("__edge")).select(
        "__k", _B, F.last("__m", ignorenulls=True).over(before).alias("__carry")
    )
    joined = lefts.join(carry, ["__k", _B], "left")
    res = joined.select("__l", F.coalesce("__m", "__carry").alias(out))
    if how == "inner":
        res = res.filter(F.col(out).isNotNull())
    return res.select(*[F.col("__l")[c].alias(c) for c in lcols], out)
