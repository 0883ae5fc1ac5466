"""Purchase rows as the replay reads them: alias resolution, cleansing and skip reasons.

Purchase exports are text. Column names are matched case-insensitively, each field may
come from a primary column or its alias, and every check is a column expression, so a
whole export is classified in one pass with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpay.functions import text as T
from touchpay.functions.hashing import hash_identifier
from touchpay.functions.times import with_event_epoch

# Each field and the alias read when the primary column is NULL ('' does not fall back).
ALIASES = (
    ("order_id", "id"),
    ("value", "amount"),
    ("event_time", "created_at"),
    ("zip", "zipcode"),
    ("ip", "ip_address"),
    ("event_source_url", "source_url"),
)

# Fields read under one name only.
SINGLE_FIELDS = ("email", "phone", "currency", "user_agent", "fbc", "fbp", "fbclid", "utm_source")

RESOLVED_COLUMNS = (
    "line_no",
    "order_id",
    "value",
    "event_time",
    "email",
    "phone",
    "zip",
    "currency",
    "ip",
    "user_agent",
    "event_source_url",
    "fbc",
    "fbp",
    "fbclid",
    "utm_source",
)

WEB_WINDOW_SECONDS = 7 * 86400
OFFLINE_WINDOW_SECONDS = 62 * 86400

MODES = {"web7d": WEB_WINDOW_SECONDS, "offline62d": OFFLINE_WINDOW_SECONDS}


def fold_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; when two names fold together the later column wins."""
    last: dict[str, int] = {}
    for i, name in enumerate(df.columns):
        last[name.lower()] = i
    keep = sorted(last.values())
    positional = df.toDF(*[f"__c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"__c{i}").alias(df.columns[i].lower()) for i in keep])


def _text(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def resolve_aliases(df: DataFrame) -> DataFrame:
    """One text column per field: the first non-NULL of primary and alias column.

    Missing columns read as NULL. ``line_no`` is kept as a number when present.
    """
    d = fold_column_names(df)
    cols = []
    if "line_no" in d.columns:
        cols.append(F.col("line_no").cast("bigint").alias("line_no"))
    for primary, alias in ALIASES:
        cols.append(F.coalesce(_text(d, primary), _text(d, alias)).alias(primary))
    for name in SINGLE_FIELDS:
        cols.append(_text(d, name).alias(name))
    resolved = d.select(*cols)
    return resolved.select(*[c for c in RESOLVED_COLUMNS if c in resolved.columns])


def cleaned_fields(resolved: DataFrame) -> DataFrame:
    """Add the cleaned values every check and payload reads.

    ``oid``, ``zip_t``, ``fbc_t``, ``fbp_t``: trimmed, NULL as ``''``;
    ``currency_c``: trimmed, ASCII upper case, NULL as USD; ``email_clean``,
    ``phone_norm``, ``amount``, ``etime``: validated values or NULL; ``em``, ``ph``,
    ``zp``: identifier hashes. Staged so each cleaned value is computed once.
    """
    cleaned = resolved.select(
        "*",
        T.trimmed_or_empty(F.col("order_id")).alias("oid"),
        T.trimmed_or_empty(F.col("zip")).alias("zip_t"),
        T.clean_currency(F.col("currency")).alias("currency_c"),
        T.trimmed_or_empty(F.col("fbc")).alias("fbc_t"),
        T.trimmed_or_empty(F.col("fbp")).alias("fbp_t"),
        T.clean_email(F.col("email")).alias("email_clean"),
        T.clean_phone(F.col("phone")).alias("phone_norm"),
        T.clean_amount(F.col("value")).alias("amount"),
    )
    timed = with_event_epoch(cleaned, "event_time", "etime")
    return timed.select(
        "*",
        hash_identifier(F.col("email_clean")).alias("em"),
        hash_identifier(F.col("phone_norm")).alias("ph"),
        F.when(~T.is_blank(F.col("zip_t")), hash_identifier(F.col("zip_t"))).alias("zp"),
    )


def _window_ok(etime: Column, as_of_epoch: int, seconds: int) -> Column:
    return (etime >= F.lit(as_of_epoch - seconds)) & (etime <= F.lit(as_of_epoch))


def required_ok() -> Column:
    return (
        ~T.is_blank(F.col("oid")) & F.col("amount").isNotNull() & F.col("etime").isNotNull()
    )


def attribution_ok() -> Column:
    """A click or browser cookie (trimmed), or an untrimmed click id or UTM source."""
    return (
        ~T.is_blank(F.col("fbc_t"))
        | ~T.is_blank(F.col("fbp_t"))
        | ~T.is_blank(F.col("fbclid"))
        | ~T.is_blank(F.col("utm_source"))
    )


def skip_reason(mode: str, as_of_epoch: int, strict: bool = True) -> Column:
    """First failed check for ``mode``: 'required', 'window', 'attribution' (web, strict
    only), or NULL when the row is kept."""
    if mode not in MODES:
        raise ValueError(f"unknown replay mode {mode!r}")
    reason = F.when(~required_ok(), F.lit("required")).when(
        ~_window_ok(F.col("etime"), as_of_epoch, MODES[mode]), F.lit("window")
    )
    if mode == "web7d" and strict:
        reason = reason.when(~attribution_ok(), F.lit("attribution"))
    return reason


def evaluate_once(df: DataFrame) -> DataFrame:
    """Optimizer fence: the columns of ``df`` become the output of a one-row generator.

    A later filter on a derived column (``web_reason IS NULL``) would otherwise be pushed
    below the projections with every derived column inlined into it, evaluating the
    regular expressions of the cleansing several times per row and overflowing the
    generated code. Behind the fence each derived value is computed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def classify_purchases(rows: DataFrame, as_of_epoch: int, strict: bool = True) -> DataFrame:
    """Resolved and cleaned purchase rows with ``web_reason`` and ``offline_reason``."""
    cleaned = evaluate_once(cleaned_fields(resolve_aliases(rows)))
    return cleaned.withColumn("web_reason", skip_reason("web7d", as_of_epoch, strict)).withColumn(
        "offline_reason", skip_reason("offline62d", as_of_epoch)
    )


def clean_text_fields(rows: DataFrame) -> DataFrame:
    c = cleaned_fields(resolve_aliases(rows))
    return c.select(
        "line_no",
        F.col("oid").alias("order_id"),
        F.col("zip_t").alias("zip"),
        F.col("currency_c").alias("currency"),
        F.col("fbc_t").alias("fbc"),
        F.col("fbp_t").alias("fbp"),
    )
