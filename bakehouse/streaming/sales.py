"""Streaming jobs over the sale table as rows arrive in load order.

Re-exports of a sale arrive later and replace its earlier version. Every job keeps a table of current
sales, partitioned by ranges of the sale id: a micro-batch is merged into the ranges it touches, and
the merge is order-independent and idempotent (the newest ``loaded_at`` wins and the set of seen load
times only grows), so any batching or replay gives the same table.

Revenue per date and sales per status come from a summary of each range, by date and status. It is
rebuilt from the range's merged sales whenever they change, so a sale that is cancelled or moves to
another date leaves nothing behind. A range never loses its last sale, so its summary is always
replaced. All of it is built-in functions; no watermark is used, since a late row must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakehouse.functions.calendar import iso_weekday
from bakehouse.functions.text import BILLED, status_key
from bakehouse.sources.catalog import read_if_exists
from bakehouse.streaming.common import run_until_caught_up, table_stream, upsert_partitions

# ---------------------------------------------------------------- sales table upsert

SALES_TABLE_COLUMNS = ["sale_id", "customer_id", "status", "sale_date", "total", "loaded_at", "versions"]
MERGED_COLUMNS = ["bucket", *SALES_TABLE_COLUMNS[:-1], "loaded_ats"]


def merge_sales(rows: DataFrame) -> DataFrame:
    """Merge sale versions: the newest ``loaded_at`` wins; seen load times accumulate.

    The merge is associative, commutative and idempotent, so any batching or replay gives the
    same table. Copies of a row add one load time, however many there are.
    """
    newest_first = Window.partitionBy("bucket", "sale_id").orderBy(F.col("loaded_at").desc())
    every = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = rows.select(*MERGED_COLUMNS).withColumn("_version", F.row_number().over(newest_first))
    merged = numbered.withColumn("loaded_ats", F.array_distinct(F.flatten(F.collect_set("loaded_ats").over(every))))
    return merged.filter("_version = 1").drop("_version")


def sale_versions(rows: DataFrame, bucket_width: int) -> DataFrame:
    """Sale rows shaped for ``merge_sales``: status key, bucket by sale-id range, load-time set."""
    return rows.select(
        F.coalesce(F.floor(F.col("sale_id") / bucket_width), F.lit(-1)).alias("bucket"),
        "sale_id",
        "customer_id",
        status_key("status").alias("status"),
        "sale_date",
        "total",
        "loaded_at",
        F.array("loaded_at").alias("loaded_ats"),
    )


SUMMARY_SCHEMA = "sale_date date, status string, sales bigint, totals bigint, total decimal(38,2), bucket bigint"


def summarise_sales(sales: DataFrame) -> DataFrame:
    """Sales, known totals and their sum per range, date and status."""
    return sales.groupBy("bucket", "sale_date", "status").agg(
        F.count(F.lit(1)).alias("sales"), F.count("total").alias("totals"), F.sum("total").cast("decimal(38,2)").alias("total")
    )


def update_sales(
    spark: SparkSession, source: str, location: str, max_files_per_trigger: int | None = None, bucket_width: int = 1 << 16
) -> None:
    """Merge the sale rows that have arrived into ``location``/sales and refresh ``location``/summary.

    Sales arrive roughly in id order, so a batch touches few ranges.
    """

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merge_ranges(rows: DataFrame) -> DataFrame:
        # A range of ids is small: one task merges it and writes its file.
        return merge_sales(rows.repartition(partitions, "bucket"))

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        merged = upsert_partitions(sale_versions(batch, bucket_width), f"{location}/sales", "bucket", merge_ranges)
        if merged is None:
            return
        # A range's summary has at most as many rows as the range has sales: one task writes it.
        summary = summarise_sales(merged).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        summary.partitionBy("bucket").parquet(f"{location}/summary")

    # A batch cannot narrow its own scan, so the columns are chosen here: baskets are never read.
    query = (
        table_stream(spark, source, max_files_per_trigger)
        .select(*SALES_TABLE_COLUMNS[:-1])
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{location}/_checkpoints/sales")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def _summary(spark: SparkSession, location: str) -> DataFrame:
    stored = read_if_exists(spark, f"{location}/summary")
    return spark.createDataFrame([], SUMMARY_SCHEMA) if stored is None else stored


def stream_daily_revenue(
    spark: SparkSession, source: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Billed revenue per sale date, kept current as sale rows stream in.

    A date without billed sales has no row.
    """
    update_sales(spark, source, location, max_files_per_trigger)
    billed = _summary(spark, location).filter((F.col("status") == BILLED) & (F.col("totals") > 0) & F.col("sale_date").isNotNull())
    per_date = billed.groupBy("sale_date").agg(
        F.sum("total").cast("decimal(38,2)").alias("revenue"), F.sum("totals").cast("bigint").alias("sales")
    )
    return per_date.select("sale_date", iso_weekday("sale_date").alias("weekday"), "revenue", "sales")


def stream_status_counts(
    spark: SparkSession, source: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Live count and sum of known totals of current sales per normalised status (null is a status)."""
    update_sales(spark, source, location, max_files_per_trigger)
    return _summary(spark, location).groupBy("status").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("total").cast("decimal(38,2)").alias("billed_total")
    )


def stream_sales_upsert(
    spark: SparkSession, source: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table of current sales, maintained as sale rows stream in."""
    update_sales(spark, source, location, max_files_per_trigger)
    return spark.read.parquet(f"{location}/sales").select(
        *SALES_TABLE_COLUMNS[:-1], F.size("loaded_ats").cast("bigint").alias("versions")
    )


def sales_upsert(purchases: DataFrame) -> DataFrame:
    """Batch form of the sales table: every row merged at once."""
    merged = merge_sales(sale_versions(purchases, 1 << 62))
    return merged.select(*SALES_TABLE_COLUMNS[:-1], F.size("loaded_ats").cast("bigint").alias("versions"))
