"""Attribution extract: tie each recent payment of a repeat buyer to the ad touch in force.

The stages, each a DataFrame operator:

1. ``repeat_buyers`` - user and root-session pairs with two or more distinct paid orders.
2. ``cohort_payments`` - recent eligible payments of those users, deduplicated, keyed.
3. ``identified_sessions`` / ``session_context`` - sessions with a user, a stored key and a
   landing log; the context variant adds the log fields and parsed campaign tags.
4. ``collapse_touch_runs`` - keep the first session of each run of one attribution key.
5. ``touch_intervals`` - each run start is valid until the next run starts.
6. ``attribute_payments`` - backward as-of join of payments to run starts.
7. ``nest_order_items`` / ``buyer_contacts`` - line items, phone and postal codes.
8. ``attribution_extract`` - all of the above, sorted by payment time and order.

Every stage is lazy; the extract is one Spark plan whose shuffles are the cohort aggregate,
the per-user scans, the item aggregate, the enrichment joins and the final sort.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.functions.campaign import CAMPAIGN_FIELDS, KEY_FIELDS, with_campaign_fields
from touchpay.functions.hashing import order_key
from touchpay.functions.times import ntz, to_datetime
from touchpay.operators.ordered import (
    DEFAULT_BUCKET,
    asof_last,
    next_in_order,
    previous_in_order,
)
from touchpay.sources.tables import AttributionTables

# End of the last interval of each user: a far-future wall-clock time.
OPEN_END = "2100-10-24 00:00:00"

DEFAULT_PLATFORM = "storefront"
DEFAULT_LOOKBACK_DAYS = 7

LOG_FIELDS = ("ip_address", "server_name", "url")

EXTRACT_COLUMNS = (
    "pk_user_orders",
    "user_id",
    "email",
    "phone",
    "zipcode",
    "order_id",
    "payment_date",
    "first_interaction_at_pt",
    "ip_address",
    "server_name",
    "event_source_url",
    *CAMPAIGN_FIELDS,
    "order_items",
)


# ---------------------------------------------------------------- filters


def eligible_payments(payments: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Non-test payments whose status counts, on one platform (exact match)."""
    return payments.filter(
        (F.col("is_test_flag") == 0)
        & (F.col("payment_status_inclusion_flag") == 1)
        & (F.col("platform") == F.lit(platform))
    )


def platform_scope(df: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    return df.filter(F.col("platform") == F.lit(platform))


def lookback_bounds(as_of, days: int = DEFAULT_LOOKBACK_DAYS) -> tuple[_dt.datetime, _dt.datetime]:
    hi = to_datetime(as_of)
    return hi - _dt.timedelta(days=days), hi


def payment_lookback(
    df: DataFrame, as_of, days: int = DEFAULT_LOOKBACK_DAYS, col: str = "payment_created_at_pt"
) -> DataFrame:
    """Half-open window ``[as_of - days, as_of)``; literal bounds reach the Parquet scan."""
    lo, hi = lookback_bounds(as_of, days)
    return df.filter((F.col(col) >= ntz(lo)) & (F.col(col) < ntz(hi)))


def channel_filter(df: DataFrame, channel: str | None = None) -> DataFrame:
    """Keep rows of one ad channel (exact); applied after attribution. ``None`` keeps all."""
    if channel is None:
        return df
    return df.filter(F.col("ad_channel") == F.lit(channel))


# ---------------------------------------------------------------- cohort and payments


def repeat_buyers(guest_payments: DataFrame, min_orders: int = 2) -> DataFrame:
    """(user_id, root_session_id) groups with ``min_orders`` or more distinct paid orders.

    NULL is a group value of its own. Spark plans the distinct count as two aggregations,
    first on (user, session, order) and then on (user, session), both combined map-side,
    so one huge group (for example all guests with no session) is never one task's input.
    """
    return (
        guest_payments.groupBy("user_id", "root_session_id")
        .agg(F.count_distinct("order_id").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def cohort_users(guest_payments: DataFrame, min_orders: int = 2) -> DataFrame:
    return (
        repeat_buyers(guest_payments, min_orders)
        .filter(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def _runs_column(as_of_values: Sequence) -> Column:
    return F.explode(F.array(*[ntz(a) for a in as_of_values]))


def cohort_payments(
    payments: DataFrame,
    guest_payments: DataFrame,
    as_of,
    platform: str = DEFAULT_PLATFORM,
    days: int = DEFAULT_LOOKBACK_DAYS,
    min_orders: int = 2,
) -> DataFrame:
    """Recent eligible payments of repeat buyers, one row per (user, email, order, time)."""
    return cohort_payment_runs(payments, guest_payments, [as_of], platform, days, min_orders).drop(
        "run_as_of"
    )


def cohort_payment_runs(
    payments: DataFrame,
    guest_payments: DataFrame,
    as_of_values: Sequence,
    platform: str = DEFAULT_PLATFORM,
    days: int = DEFAULT_LOOKBACK_DAYS,
    min_orders: int = 2,
) -> DataFrame:
    """``cohort_payments`` for several ``as_of`` values at once, tagged with ``run_as_of``.

    The widest window is a literal filter that reaches the scan; each payment is then
    repeated once per run whose window holds it.
    """
    times = sorted(to_datetime(a) for a in as_of_values)
    lo = times[0] - _dt.timedelta(days=days)
    hi = times[-1]
    recent = (
        eligible_payments(payments, platform)
        .filter(F.col("user_id").isNotNull())
        .filter((F.col("payment_created_at_pt") >= ntz(lo)) & (F.col("payment_created_at_pt") < ntz(hi)))
        .select("user_id", "email", "order_id", F.col("payment_created_at_pt").alias("payment_date"))
        .withColumn("run_as_of", _runs_column(times))
        .filter(
            (F.col("payment_date") >= F.col("run_as_of") - F.make_dt_interval(F.lit(days)))
            & (F.col("payment_date") < F.col("run_as_of"))
        )
    )
    cohort = cohort_users(guest_payments, min_orders)
    return (
        recent.join(cohort, "user_id", "left_semi")
        .distinct()
        .select(
            "run_as_of",
            order_key(F.col("user_id"), F.col("order_id")).alias("pk_user_orders"),
            "user_id",
            "email",
            "order_id",
            "payment_date",
        )
    )


# ---------------------------------------------------------------- touches


DERIVED_KEY = "derived"


def identified_sessions(
    session_starts: DataFrame, interaction_logs: DataFrame, key: str = "ad_attribution_id"
) -> DataFrame:
    """Sessions with a user, a non-NULL attribution key and at least one landing log.

    ``key`` names the stored key column; ``key="derived"`` (or a session table without the
    stored column) derives the key from the landing's tags instead: the first non-NULL of
    ad_id, utm_content and utm_campaign. The result's key column is ``key`` (or
    ``ad_attribution_id`` for a derived key). With a stored key only the log id is read (a
    semi-join), so the wide log rows are not carried through the per-user scans.
    """
    base = ["root_session_id", "guest_id", "user_id", "created_at_pt"]
    if key == DERIVED_KEY or key not in session_starts.columns:
        return derived_key_sessions(session_starts.select(*base), interaction_logs)
    log_ids = interaction_logs.select(F.col("id").alias("root_session_id"))
    return (
        session_starts.filter(F.col("user_id").isNotNull() & F.col(key).isNotNull())
        .select(*base, key)
        .join(log_ids, "root_session_id", "left_semi")
    )


def derived_key_sessions(sessions: DataFrame, interaction_logs: DataFrame) -> DataFrame:
    """Sessions keyed by the attribution key parsed from their landing log's tags.

    One key per log id: the copy with the greatest ``synced_at`` is parsed.
    """
    from touchpay.operators.merge import keep_latest

    logs = keep_latest(
        interaction_logs.select("id", "query_parameters", "synced_at"), ["id"], "synced_at"
    )
    keyed = with_campaign_fields(logs, key_name="ad_attribution_id").select(
        F.col("id").alias("root_session_id"), "ad_attribution_id"
    )
    return (
        sessions.filter(F.col("user_id").isNotNull())
        .join(keyed, "root_session_id", "inner")
        .filter(F.col("ad_attribution_id").isNotNull())
    )


def session_context(
    session_starts: DataFrame, interaction_logs: DataFrame, key: str = "ad_attribution_id"
) -> DataFrame:
    """Identified sessions joined to their landing logs, with parsed campaign tags.

    One row per joined pair: repeated session or log rows multiply, as an inner join does.
    ``derived_key`` is the first non-NULL of ad_id, utm_content and utm_campaign.
    """
    sessions = session_starts.filter(F.col("user_id").isNotNull() & F.col(key).isNotNull())
    logs = interaction_logs.select(
        F.col("id").alias("root_session_id"), *LOG_FIELDS, "query_parameters"
    )
    joined = sessions.select(
        "root_session_id", "guest_id", "user_id", "created_at_pt", key
    ).join(logs, "root_session_id", "inner")
    return with_campaign_fields(joined, key_name="derived_key").drop("query_parameters")


def collapse_touch_runs(
    touches: DataFrame,
    key: str = "ad_attribution_id",
    by: str = "user_id",
    order: Sequence[str] = ("created_at_pt", "root_session_id"),
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Keep the first row of each run of equal ``key`` per ``by`` in ``order``: A,A,B,A -> A,B,A.

    Repeats of one session sit together, so only one copy survives.
    """
    marked = previous_in_order(touches, by, list(order), key, "__prev", unit)
    keep = F.col("__prev").isNull() | ~F.col("__prev.v").eqNullSafe(F.col(key))
    return marked.filter(keep).drop("__prev")


def touch_intervals(
    collapsed: DataFrame,
    by: str = "user_id",
    order: Sequence[str] = ("created_at_pt", "root_session_id"),
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Half-open ``[valid_from, valid_to)`` per run start; the last ends at ``OPEN_END``."""
    ts = order[0]
    nxt = next_in_order(collapsed, by, list(order), ts, "__next", unit)
    return nxt.withColumn("valid_from", F.col(ts)).withColumn(
        "valid_to", F.coalesce(F.col("__next.v"), ntz(OPEN_END))
    ).drop("__next")


def collapsed_touches(
    session_starts: DataFrame,
    interaction_logs: DataFrame,
    key: str = "ad_attribution_id",
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Run starts per user, computed on narrow session rows (no log fields)."""
    sessions = identified_sessions(session_starts, interaction_logs, key)
    return collapse_touch_runs(sessions, key=key, unit=unit)


def attach_log_fields(
    touches: DataFrame, interaction_logs: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Add ip, server, url and the campaign tags of each touch's landing log.

    ``identity`` names the columns that identify a touch row. A log synced again later
    appears twice; the copy with the greatest ``synced_at`` is kept. The wide log table is
    scanned once and only joined, never aggregated; the JSON is parsed after the join,
    for matched rows only.
    """
    logs = interaction_logs.select(
        F.col("id").alias("root_session_id"), *LOG_FIELDS, "query_parameters",
        F.col("synced_at").alias("__synced"),
    )
    joined = touches.join(logs, "root_session_id", "left")
    newest = Window.partitionBy(*identity).orderBy(F.col("__synced").desc_nulls_last())
    picked = joined.withColumn("__n", F.row_number().over(newest)).filter(F.col("__n") == 1)
    return with_campaign_fields(picked.drop("__n", "__synced")).drop("query_parameters")


# ---------------------------------------------------------------- attribution


def attribute_payments(
    payments: DataFrame,
    collapsed: DataFrame,
    how: str = "inner",
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """As-of join: each payment takes the last run start at or before ``payment_date``.

    Equivalent to the interval join ``valid_from <= payment_date < valid_to`` on
    ``touch_intervals``, computed as a sort instead of a per-user product. Adds
    ``root_session_id``, ``ad_attribution_id`` and ``first_interaction_at_pt``.
    """
    touches = collapsed.select(
        "user_id", "created_at_pt", "root_session_id", "ad_attribution_id"
    )
    matched = asof_last(
        payments,
        touches,
        key="user_id",
        left_ts="payment_date",
        right_order=["created_at_pt", "root_session_id"],
        payload=["root_session_id", "ad_attribution_id", "created_at_pt"],
        out="__touch",
        how=how,
        unit=unit,
    )
    return matched.select(
        *payments.columns,
        F.col("__touch.root_session_id").alias("root_session_id"),
        F.col("__touch.ad_attribution_id").alias("ad_attribution_id"),
        F.col("__touch.created_at_pt").alias("first_interaction_at_pt"),
    )


def attribute_by_interval(payments: DataFrame, intervals: DataFrame) -> DataFrame:
    """The same attribution written as the interval join; used to cross-check
    ``attribute_payments``. It costs payments x run starts per user."""
    iv = intervals.select(
        F.col("user_id").alias("__u"),
        "root_session_id",
        "ad_attribution_id",
        F.col("valid_from").alias("first_interaction_at_pt"),
        "valid_to",
    )
    cond = (
        (payments["user_id"] == iv["__u"])
        & (payments["payment_date"] >= iv["first_interaction_at_pt"])
        & (payments["payment_date"] < iv["valid_to"])
    )
    return payments.join(iv, cond, "inner").drop("__u", "valid_to")


def attribute_last_touch(payments: DataFrame, touches: DataFrame, unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Each payment with the latest identified touch at or before it (runs not collapsed).

    Adds ``root_session_id``, ``ad_attribution_id`` and ``touch_at``; repeated session
    rows add nothing.
    """
    t = touches.select("user_id", "created_at_pt", "root_session_id", "ad_attribution_id")
    matched = asof_last(
        payments, t, key="user_id", left_ts="payment_date",
        right_order=["created_at_pt", "root_session_id"],
        payload=["root_session_id", "ad_attribution_id", "created_at_pt"],
        out="__touch", unit=unit,
    )
    return matched.select(
        *payments.columns,
        F.col("__touch.root_session_id").alias("root_session_id"),
        F.col("__touch.ad_attribution_id").alias("ad_attribution_id"),
        F.col("__touch.created_at_pt").alias("touch_at"),
    )


def attribute_first_touch(payments: DataFrame, touches: DataFrame) -> DataFrame:
    """Each payment with its user's earliest identified touch, when that is not later than
    the payment. One aggregate row per user, then an equi-join on user."""
    first = touches.groupBy("user_id").agg(
        F.min_by(
            F.struct("root_session_id", "ad_attribution_id", "created_at_pt"),
            F.struct("created_at_pt", "root_session_id"),
        ).alias("__first")
    )
    joined = payments.join(first, "user_id", "inner").filter(
        F.col("__first.created_at_pt") <= F.col("payment_date")
    )
    return joined.select(
        *payments.columns,
        F.col("__first.root_session_id").alias("root_session_id"),
        F.col("__first.ad_attribution_id").alias("ad_attribution_id"),
        F.col("__first.created_at_pt").alias("touch_at"),
    )


# ---------------------------------------------------------------- items and contacts

ITEM_TYPE = (
    "array<struct<order_item_sku:string,order_item_name:string,quantity:double,unit_price:double>>"
)


def _nulls_last_key(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def nest_order_items(lines: DataFrame, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per order: its lines as ``{sku, name, quantity, unit_price}`` sorted by every
    field, NULLs last at each level; repeated lines repeat."""
    sort_key = F.struct(
        *_nulls_last_key("order_item_sku"),
        *_nulls_last_key("order_item_name"),
        *_nulls_last_key("order_line_quantity"),
        *_nulls_last_key("order_line_amount"),
        F.struct(
            F.col("order_item_sku").alias("order_item_sku"),
            F.col("order_item_name").alias("order_item_name"),
            F.col("order_line_quantity").cast("double").alias("quantity"),
            F.col("order_line_amount").cast("double").alias("unit_price"),
        ).alias("item"),
    )
    grouped = lines.groupBy(*by).agg(F.sort_array(F.collect_list(sort_key)).alias("__items"))
    return grouped.select(
        *by, F.transform("__items", lambda x: x["item"]).alias("order_items")
    )


def buyer_order_lines(order_lines: DataFrame, buyers: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Lines of the platform whose user is one of ``buyers`` (a frame with ``user_id`` and any
    extra run columns): the match is on user, so all of a buyer's orders qualify."""
    return platform_scope(order_lines, platform).join(buyers, "user_id", "inner")


def buyer_contacts(
    buyers: DataFrame,
    users: DataFrame,
    geolocation: DataFrame,
    platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Phone, customer identifier and each matching postal code of every buyer.

    Left joins: a buyer without a user row keeps NULLs, and two postal-code rows give two
    output rows.
    """
    u = platform_scope(users, platform).select("user_id", "phone", "customer_identifier")
    g = geolocation.select(
        "customer_identifier", F.col("final_postal_code").alias("zipcode")
    )
    return left_join_keyed(buyers.join(u, "user_id", "left"), g, "customer_identifier")


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join on ``key`` where left rows with a NULL key skip the join.

    A NULL key matches nothing, but a shuffle would still send every such row to the one
    reducer that owns the NULL hash; routing them around the join keeps that reducer from
    holding all of them.
    """
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    keyed = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    unkeyed = left.filter(F.col(key).isNull()).select("*", *extra)
    return keyed.unionByName(unkeyed)


# ---------------------------------------------------------------- the extract


def attribution_runs(
    tables: AttributionTables,
    as_of_values: Sequence,
    platform: str = DEFAULT_PLATFORM,
    days: int = DEFAULT_LOOKBACK_DAYS,
    min_orders: int = 2,
    key: str = "ad_attribution_id",
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """The extract for one or more ``as_of`` values, each row tagged with ``run_as_of``.

    Touches do not depend on ``as_of``, so their per-user scans run once for all runs.
    Before the scans, sessions are cut down to the users with a cohort payment.
    """
    pays = cohort_payment_runs(
        tables.payments, tables.guest_payments, as_of_values, platform, days, min_orders
    )
    buyers = pays.select("user_id").distinct()
    sessions = identified_sessions(tables.session_starts, tables.interaction_logs, key)
    sessions = sessions.join(buyers, "user_id", "left_semi")
    if key not in ("ad_attribution_id", DERIVED_KEY) and key in sessions.columns:
        sessions = sessions.withColumnRenamed(key, "ad_attribution_id")
    collapsed = collapse_touch_runs(sessions, unit=unit)
    attributed = attribute_payments(pays, collapsed, unit=unit)
    touched = attach_log_fields(
        attributed, tables.interaction_logs, ["run_as_of", "user_id", "email", "order_id", "payment_date"]
    )

    run_buyers = pays.select("run_as_of", "user_id").distinct()
    items = nest_order_items(
        buyer_order_lines(tables.order_lines, run_buyers, platform), by=("run_as_of", "order_id")
    )
    contacts = buyer_contacts(
        attributed.select("user_id").distinct(), tables.users, tables.geolocation, platform
    ).drop("customer_identifier")

    out = touched.join(items, ["run_as_of", "order_id"], "left").join(contacts, "user_id", "left")
    return out.select(
        "run_as_of",
        "pk_user_orders",
        "user_id",
        "email",
        "phone",
        "zipcode",
        "order_id",
        "payment_date",
        "first_interaction_at_pt",
        "ip_address",
        "server_name",
        F.col("url").alias("event_source_url"),
        *CAMPAIGN_FIELDS,
        F.col("order_items").cast(ITEM_TYPE).alias("order_items"),
    )


def ordered_extract(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("payment_date").asc_nulls_last(), F.col("order_id").asc_nulls_last())


def attribution_extract(
    tables: AttributionTables,
    as_of,
    platform: str = DEFAULT_PLATFORM,
    days: int = DEFAULT_LOOKBACK_DAYS,
    channel: str | None = None,
    min_orders: int = 2,
    key: str = "ad_attribution_id",
    unit: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Each recent payment of a repeat buyer with the ad touch in force when it was made,
    the buyer's phone and postal code, and the order's line items; sorted by payment time
    and order id. ``channel`` optionally keeps one ad channel after attribution."""
    runs = attribution_runs(tables, [as_of], platform, days, min_orders, key, unit)
    return ordered_extract(channel_filter(runs.drop("run_as_of"), channel))


__all__ = [
    "EXTRACT_COLUMNS",
    "KEY_FIELDS",
    "attribute_by_interval",
    "attribute_payments",
    "attribution_extract",
    "attribution_runs",
    "buyer_contacts",
    "channel_filter",
    "cohort_payments",
    "collapse_touch_runs",
    "collapsed_touches",
    "eligible_payments",
    "identified_sessions",
    "nest_order_items",
    "payment_lookback",
    "repeat_buyers",
    "session_context",
    "touch_intervals",
]
