"""Shared storage for checkpoints, receipts, merged tables and streaming state.

Everything a job persists goes under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor. Only when that setting
is missing and Spark runs in local mode does the library pick a local folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also registered as the RDD checkpoint dir.

    Read from ``spark.checkpoint.dir`` (or an already registered checkpoint dir). Only a
    local-mode session without either gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchpay-"))
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def folder_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet dataset."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors do not recompute
    its whole lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_attempt(df: DataFrame, path: str, fmt: str = "parquet", by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new attempt folder under the table folder ``path``.

    Nothing existing is replaced or removed: every write goes to a fresh
    ``attempt=<time>-<id>`` folder, and readers take the newest committed attempt. A
    retried or resumed job thus supersedes an earlier attempt without deleting it. ``by``
    names columns to partition the folder by.
    """
    attempt = f"{path.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*by).format(fmt).save(attempt)
    return attempt


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest committed attempt folder of the table folder ``path``, or None."""
    names = [
        n for n in list_subfolders(spark, path)
        if n.startswith("attempt=") and folder_has_data(spark, f"{path.rstrip('/')}/{n}")
    ]
    return f"{path.rstrip('/')}/{max(names)}" if names else None


def read_committed(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The newest committed attempt of the table folder ``path``, or None."""
    attempt = committed_attempt(spark, path)
    if attempt is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(attempt)


def write_table_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the table folder ``path`` unless a committed attempt is already
    there; return the stored copy."""
    if committed_attempt(spark, path) is None:
        write_attempt(df, path)
    return read_committed(spark, path)
