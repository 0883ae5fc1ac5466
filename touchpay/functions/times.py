"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpay.functions.text import is_numeric, numeric_value, strip

# ISO-8601 subset: a date, optionally followed by 'T' or one space, HH:MM, optional :SS with
# an optional fraction of 1-6 digits, and an optional 'Z' or +-HH:MM offset.
ISO_PATTERN = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    "(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\\z"
)

NTZ_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def to_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ISO text, read as wall-clock time."""
    return F.lit(to_datetime(value).strftime(NTZ_FORMAT)).cast("timestamp_ntz")


def epoch_of(value) -> int:
    """Epoch seconds of a wall-clock time read as UTC (or of an aware datetime)."""
    d = to_datetime(value)
    if d.tzinfo is None:
        d = d.replace(tzinfo=_dt.timezone.utc)
    return int(d.timestamp())


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds included, for ``timestamp_ntz`` columns.

    Taken from the clock fields, so no time zone's missing or repeated hour counts.
    """
    return (_wall_micros(later) - _wall_micros(earlier)).cast("double") / 1e6


def _wall_micros(col: Column) -> Column:
    minutes = (F.unix_date(F.to_date(col)).cast("bigint") * 24 + F.hour(col)) * 60 + F.minute(col)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")


def hours_between(later: Column, earlier: Column) -> Column:
    return seconds_between(later, earlier) / 3600.0


def epoch_in_zone(col: Column, zone: str) -> Column:
    """Whole epoch seconds of a wall-clock time in ``zone``; a repeated hour means its first run."""
    return F.floor(_wall_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), col)) / 1_000_000).cast("bigint")


def hour_start(col: Column) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, without passing through a time zone."""
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def with_event_epoch(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: epoch seconds parsed from the event-time text in ``src``.

    Numeric text is epoch seconds truncated toward zero. Other text must match
    ``ISO_PATTERN`` after trimming; no offset means UTC and any fraction is dropped.
    Invalid dates, non-finite or out-of-range numbers and a result of 0 give NULL.

    The parse runs as staged projections (trimmed text, then the matched parts, then the
    arithmetic) so that each sub-expression is evaluated once per row.
    """
    raw = F.col(src)
    # a whole number keeps all its digits; a double would round those above 2^53
    whole = F.btrim(raw, F.lit(" \t\n\r\x0b\x0c")).try_cast("bigint")
    d = df.withColumn("__t_s", strip(raw)).withColumn(
        "__t_num", F.when(is_numeric(raw), F.coalesce(whole, numeric_value(raw).try_cast("bigint")))
    ).withColumn("__t_isnum", is_numeric(raw))
    s = F.col("__t_s")
    parts = F.when(
        s.rlike(ISO_PATTERN),
        F.split(F.regexp_replace(s, ISO_PATTERN, "$1|$2|$3|$4|$5|$6|$7"), "[|]", -1),
    )
    d = d.withColumn("__t_p", parts)
    p = F.col("__t_p")

    def num(i):
        return F.when(p[i] == "", F.lit(0)).otherwise(p[i].cast("int"))

    d = d.select(
        "*",
        p[0].cast("int").alias("__t_y"),
        p[1].cast("int").alias("__t_mo"),
        p[2].cast("int").alias("__t_d"),
        num(3).alias("__t_hh"),
        num(4).alias("__t_mi"),
        num(5).alias("__t_ss"),
        p[6].alias("__t_off"),
    )
    off = F.col("__t_off")
    off_h = F.substring(off, 2, 2).cast("int")
    off_m = F.substring(off, 5, 2).cast("int")
    utc = (off == "") | (off == "Z")
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh, mi, ss = F.col("__t_hh"), F.col("__t_mi"), F.col("__t_ss")
    wall = F.try_make_timestamp_ntz(
        F.col("__t_y"), F.col("__t_mo"), F.col("__t_d"), hh, mi, ss.cast("decimal(16,6)")
    )
    valid = (
        p.isNotNull() & (hh <= 23) & (mi <= 59) & (ss <= 59)
        & (utc | ((off_h <= 23) & (off_m <= 59)))
        & wall.isNotNull()
    )
    offset_seconds = F.when(utc, F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60))
    iso = (
        F.unix_date(F.to_date(wall)).cast("bigint") * 86400
        + hh * 3600 + mi * 60 + ss - offset_seconds
    )
    d = d.withColumn("__t_iso", F.when(valid, iso))
    parsed = F.when(F.col("__t_isnum"), F.col("__t_num")).otherwise(F.col("__t_iso"))
    d = d.withColumn(out, F.when(parsed != 0, parsed))
    return d.drop(*[c for c in d.columns if c.startswith("__t_")])
