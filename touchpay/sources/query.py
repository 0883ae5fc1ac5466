"""Rows fetched by the caller's SQL: over JDBC from a warehouse, or from Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_source(
    spark: SparkSession,
    sql: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``sql`` and return its rows.

    With ``url``, the statement runs on that JDBC database (``properties`` holds the user,
    password and driver); a ``partition_column`` with bounds splits the read over
    ``num_partitions`` parallel queries. Without ``url``, the statement runs on Spark's own
    catalog (tables and views of this session).
    """
    if url is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        reader = (
            reader.option("dbtable", f"({sql}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    else:
        reader = reader.option("query", sql)
    return reader.load()
