"""Customer lists for ad audiences: who they are, by hashed identifiers only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.functions import text as T
from touchpay.functions.hashing import hash_identifier
from touchpay.operators.attribution import DEFAULT_PLATFORM, eligible_payments, platform_scope

MATCH_KEYS = ("em", "ph", "zp")


def hashed_audience(
    members: DataFrame, payments: DataFrame, users: DataFrame, geolocation: DataFrame, platform: str = DEFAULT_PLATFORM
) -> DataFrame:
    """(user_id, em, ph, zp): a row per distinct ``user_id`` of ``members`` with the SHA-256 match keys of
    the emails they paid with, their phone and their postal codes, each an ascending array.

    Values are cleaned as those of purchase rows are; what is invalid or blank gives no key, and a
    member without any keeps empty arrays. Hashes are made before anything is shuffled.
    """
    members = members.select("user_id").dropna().distinct()
    known = platform_scope(users, platform).select("user_id", "phone", "customer_identifier")
    zips = known.filter("customer_identifier IS NOT NULL").join(geolocation, "customer_identifier")
    zipcode = T.trimmed_or_empty(F.col("final_postal_code"))
    parts = {
        "em": (eligible_payments(payments, platform), hash_identifier(T.clean_email(F.col("email")))),
        "ph": (known, hash_identifier(T.clean_phone(F.col("phone")))),
        "zp": (zips, F.when(~T.is_blank(zipcode), hash_identifier(zipcode))),
    }
    rows = None
    for kind, (source, value) in parts.items():
        part = source.select("user_id", F.lit(kind).alias("kind"), value.alias("hash"))
        rows = part if rows is None else rows.unionByName(part)
    keys = rows.filter("user_id IS NOT NULL AND hash IS NOT NULL").join(members, "user_id", "left_semi").groupBy("user_id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("kind") == k, F.col("hash")))).alias(k) for k in MATCH_KEYS]
    )
    none = F.array().cast("array<string>")
    return members.join(keys, "user_id", "left").select("user_id", *[F.coalesce(k, none).alias(k) for k in MATCH_KEYS])
