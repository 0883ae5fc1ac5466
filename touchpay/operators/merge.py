"""Keyed upserts into Parquet tables kept in buckets of keys.

A merge unions the stored rows with the incoming rows and keeps, per key, the row with
the greatest version value; NULL key values group together. Rows lie in buckets by a hash of
their key. Each merge that changes something writes a new version folder that holds the
changed buckets only, and the table is the newest committed copy of each bucket: work follows
the buckets that a merge touches, and the others stay as they were. A merge whose rows are all
already stored writes nothing, so repeating a merge is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpay.sources.storage import (
    committed_attempt,
    list_subfolders,
    write_attempt,
)

_PREFIX = "v="
_BUCKET = "bucket"
# Buckets of a new table; a stored one keeps its number.
BUCKETS = 16


def keep_latest(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row per ``key`` (NULLs equal): the one with the greatest ``version``.

    Rows equal in key and version must be equal in content; the choice among them is then
    immaterial.
    """
    cols = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("__row")
    )
    return picked.select(*key, *[F.col("__row")[c].alias(c) for c in cols]).select(*rows.columns)


def merge_rows(stored: DataFrame | None, incoming: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Stored rows merged with incoming rows: newest version per key wins, nothing deleted.

    An incoming row with an older version than the stored one is ignored.
    """
    incoming = keep_latest(incoming, key, version)
    if stored is None:
        return incoming
    return keep_latest(stored.unionByName(incoming), key, version)


def _bucket_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest committed folder of each bucket of the table at ``path``."""
    found: dict[str, str] = {}
    versions = sorted((int(n[len(_PREFIX):]) for n in list_subfolders(spark, path) if n.startswith(_PREFIX)), reverse=True)
    for version in versions:
        attempt = committed_attempt(spark, f"{path}/{_PREFIX}{version}")
        for name in list_subfolders(spark, attempt) if attempt else []:
            if name.startswith(f"{_BUCKET}="):
                found.setdefault(name.split("=")[1], f"{attempt}/{name}")
        # a bucket's name tells how many there are
        if found and len(found) == int(next(iter(found)).split("-")[0]):
            break
    return found


def _read(spark: SparkSession, folders: Iterable[str]) -> DataFrame | None:
    folders = list(folders)
    return spark.read.parquet(*folders) if folders else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was merged into it yet."""
    return _read(spark, _bucket_folders(spark, path).values())


def merge_into(
    spark: SparkSession, path: str, incoming: DataFrame, key: Sequence[str], version: str, buckets: int = BUCKETS
) -> DataFrame:
    """Upsert ``incoming`` into the table at ``path``; returns the current table.

    A new table gets ``buckets`` buckets. Choose enough for one merge to touch few of them, or for
    each to be a few gigabytes.
    """
    folders = _bucket_folders(spark, path)
    if folders:
        buckets = int(next(iter(folders)).split("-")[0])
    bucket = F.concat(F.lit(f"{buckets}-"), F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("string"))
    latest = keep_latest(incoming, key, version).withColumn(_BUCKET, bucket)
    stored = _read(spark, folders.values())
    kept = None
    if stored is not None:
        theirs = stored.select(
            *[F.col(k).alias(f"__s_{k}") for k in key], F.col(version).alias("__stored_version")
        )
        ours = latest.select(*key, version, _BUCKET)
        null_safe = [ours[k].eqNullSafe(theirs[f"__s_{k}"]) for k in key]
        newer = ours.join(theirs, null_safe, "left").filter(
            F.col("__stored_version").isNull() | (F.col(version) > F.col("__stored_version"))
        )
        touched = [r[0] for r in newer.select(_BUCKET).distinct().collect()]
        if not touched:
            return stored
        latest = latest.filter(F.col(_BUCKET).isin(touched))
        kept = _read(spark, [folders[b] for b in touched if b in folders])
    merged = merge_rows(kept, latest.drop(_BUCKET), key, version).withColumn(_BUCKET, bucket)
    versions = [int(n[len(_PREFIX):]) for n in list_subfolders(spark, path) if n.startswith(_PREFIX)]
    # files follow the buckets; large buckets are split
    write_attempt(merged.hint("rebalance", _BUCKET), f"{path}/{_PREFIX}{max(versions, default=-1) + 1}", by=[_BUCKET])
    current = read_current(spark, path)
    return latest.drop(_BUCKET).limit(0) if current is None else current
