"""Relational database tables over JDBC.

Reads are split into parallel range queries on a numeric column when bounds are given, so a
large table is not pulled through one connection; writes append, leaving omitted columns to
the database's defaults. The driver jar and connection properties come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Partitioning:
    """Split a read into ``num_partitions`` range queries on ``column`` between the bounds."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partitioning: Partitioning | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    props = {"fetchsize": str(fetch_size), **properties}
    if partitioning is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partitioning.column,
        lowerBound=partitioning.lower_bound,
        upperBound=partitioning.upper_bound,
        numPartitions=partitioning.num_partitions,
        properties=props,
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Append rows; columns absent from ``df`` take the table's defaults."""
    df.write.jdbc(url, table, mode="append", properties={"batchsize": str(batch_size), **properties})
