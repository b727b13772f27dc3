"""Streaming queries over a folder of shop tables: the sale and item tables are read as streams.

Each query keeps its checkpoints and output beside the session's warehouse, in a location
named for the query and its input, so running it again resumes from its checkpoint: rows
already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bakehouse.sources.catalog import location_for
from bakehouse.sources.tables import ShopTables, table_path
from bakehouse.streaming import lines as sl
from bakehouse.streaming import overdue
from bakehouse.streaming import sales as ss


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales table keyed by sale id, newest load winning, with the number of distinct loads."""
    return ss.sales_upsert(ShopTables(spark, data_dir).purchases)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.stream_daily_revenue(
        spark, table_path(data_dir, "purchases"), location_for(spark, "stream_daily_revenue", data_dir)
    )


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.stream_status_counts(
        spark, table_path(data_dir, "purchases"), location_for(spark, "stream_status_counts", data_dir)
    )


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.stream_sales_upsert(
        spark, table_path(data_dir, "purchases"), location_for(spark, "stream_sales_upsert", data_dir)
    )


def stream_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.stream_product_units(
        spark, table_path(data_dir, "purchase_lines"), location_for(spark, "stream_product_units", data_dir)
    )


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for orders that stay open for 30 days."""
    return overdue.stream_overdue_orders(
        spark, table_path(data_dir, "purchases"), location_for(spark, "stream_overdue_orders", data_dir)
    )
