"""Streaming jobs over item lines and dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.plans.dumps import DUMP_TABLE_NAMES, dump_table_counts
from bakehouse.sources import dump
from bakehouse.streaming.common import run_until_caught_up, table_stream
from bakehouse.session import materialize


def product_units_stream(lines: DataFrame) -> DataFrame:
    """Running lines and units per product; a repeated ``item_id`` is a repeated delivery.

    Streaming de-duplication keeps the seen item ids in the state store across batches and
    restarts; the aggregation's state is one row per product.
    """
    return (
        lines.dropDuplicates(["item_id"])
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


def stream_product_units(
    spark: SparkSession, source: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    output = f"{location}/product_units"

    def overwrite(batch: DataFrame, _batch_id: int) -> None:
        # Complete mode: the batch is the whole result, one row per product.
        batch.write.mode("overwrite").parquet(output)

    query = (
        product_units_stream(table_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite)
        .option("checkpointLocation", f"{location}/_checkpoints/product_units")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(output)


def dump_statement_stream(
    spark: SparkSession,
    folder: str,
    line_sep: str = ";\n",
    max_files_per_trigger: int | None = None,
    named_folders: bool = False,
) -> DataFrame:
    """Statements of dump files arriving in ``folder`` (records end at ``;`` + newline).

    A file's statements arrive in one micro-batch. With ``named_folders`` each file sits in a
    ``dump_file=<name>/`` sub-folder that names it; otherwise its path names it.
    """
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if named_folders:
        stream = reader.schema("value string, dump_file string").text(folder)
        name = F.col("dump_file")
    else:
        stream = reader.text(folder)
        name = F.col("_metadata.file_path")
    return stream.select(name.alias("dump_file"), F.col("value").alias("statement"))


def stream_dump_ingest(
    spark: SparkSession,
    folder: str,
    location: str,
    max_files_per_trigger: int | None = None,
    named_folders: bool = False,
) -> DataFrame:
    """Type the tuples of dump files as they arrive, exactly once per file; return counts.

    Each micro-batch's typed rows and rejects are written partitioned by dump file with
    dynamic overwrite, so a replayed batch rewrites the same files' rows instead of adding.
    """

    def ingest(batch: DataFrame, _batch_id: int) -> None:
        split = dump.split_tuples(dump.insert_tuples(batch)).transform(materialize)
        outputs = {name: dump.typed_rows(split, table) for table, name in DUMP_TABLE_NAMES.items()}
        outputs["dump_rejects"] = dump.rejects(split)
        for name, df in outputs.items():
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dump_file").parquet(
                f"{location}/{name}"
            )

    query = (
        dump_statement_stream(spark, folder, max_files_per_trigger=max_files_per_trigger, named_folders=named_folders)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", f"{location}/_checkpoints/dumps")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return dump_counts(spark, location)


def dump_counts(spark: SparkSession, location: str) -> DataFrame:
    """Accepted and rejected tuples per dump table from the ingested tables."""
    return dump_table_counts(spark, location)
