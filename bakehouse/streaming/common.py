"""Shared pieces of the streaming jobs: table streams, idempotent upserts, running a query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bakehouse.sources.catalog import read_if_exists


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder in arrival order.

    A table stored as one file is streamed through its folder with a file-name filter. Each
    micro-batch takes whole files (``max_files_per_trigger`` of them when given).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def upsert_partitions(
    batch: DataFrame,
    target: str,
    partition_col: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Merge a micro-batch into a Parquet table, rewriting only the partitions it touches.

    ``merge`` receives the stored rows of the touched partitions together with the batch rows
    (column ``_batch`` is 0 for stored, 1 for new) and returns the partitions' new content. It is
    written in one pass: a dynamic overwrite puts new files aside and exchanges whole partitions once
    all are written, so the stored rows can be read until then. A merge that is idempotent makes
    replaying a batch after a failure harmless. Only the touched partitions are read, by their values,
    and their new content is returned as stored; it is None while nothing was ever stored.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn("_batch", F.lit(1))
    stored = read_if_exists(spark, target)
    in_touched = F.lit(True)
    if stored is not None:
        in_touched = F.col(partition_col).isin([row[0] for row in batch.select(partition_col).distinct().collect()])
        incoming = stored.filter(in_touched).withColumn("_batch", F.lit(0)).unionByName(incoming, allowMissingColumns=True)
    (
        merge(incoming)
        .drop("_batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target)
    )
    written = read_if_exists(spark, target)
    return None if written is None else written.filter(in_touched)
