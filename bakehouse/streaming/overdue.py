"""Alerts for orders that stay open too long, raised as sale rows stream in.

Between micro-batches only the open orders are kept, in one of two folders that take turns: a batch
reads what the batch before it wrote. Replaying a batch after a failure therefore gives the same
alerts, which replace the ones that it had already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakehouse.functions.text import OPEN, collapse_spaces_lower
from bakehouse.session import materialize
from bakehouse.sources.catalog import read_if_exists
from bakehouse.streaming.common import run_until_caught_up, table_stream

ALERT_SCHEMA = "sale_id long, opened_at timestamp, alert_at timestamp, customer_id long, total decimal(13,2)"


def open_spells(rows: DataFrame, now, days: int) -> DataFrame:
    """The spells in which sales are open: when they began, when they ended, and whether they are overdue at ``now``.

    ``rows`` are versions of sales (sale_id, loaded_at, is_open, customer_id, total, alerted).
    """
    by_load = Window.partitionBy("sale_id").orderBy("loaded_at", F.col("alerted").desc())
    later = by_load.rowsBetween(1, Window.unboundedFollowing)
    was_open = F.coalesce(F.lag("is_open").over(by_load), F.lit(False))
    closed_at = F.first(F.when(~F.col("is_open"), F.col("loaded_at")), ignorenulls=True).over(later)
    spells = rows.select("*", was_open.alias("was_open"), closed_at.alias("closed_at")).filter("is_open and not was_open")
    alert_at = F.col("loaded_at") + F.expr(f"interval {24 * days} hours")
    overdue = (alert_at <= F.lit(now)) & (F.col("closed_at").isNull() | (F.col("closed_at") >= alert_at))
    return spells.withColumn("alert_at", alert_at).withColumn("overdue", overdue).drop("was_open")


def stream_overdue_orders(
    spark: SparkSession, source: str, location: str, days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert for every spell of ``days`` days in which an order stayed open.

    Rows arrive in the order of their load. The latest load seen is the present time. An order is forgotten when
    it is no longer open; one that had its alert is remembered until then, so that it gets no second one.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before, after = (f"{location}/open/{(batch_id + step) % 2}" for step in (1, 0))
        is_open = F.coalesce(collapse_spaces_lower("status") == OPEN.lower(), F.lit(False))
        rows = batch.select("sale_id", "loaded_at", is_open.alias("is_open"), "customer_id", "total", F.lit(False).alias("alerted"))
        clock = batch.agg(F.max("loaded_at").alias("now"))
        if batch_id:
            rows = rows.unionByName(session.read.parquet(f"{before}/orders"))
            clock = clock.unionByName(session.read.parquet(f"{before}/clock")).agg(F.max("now").alias("now"))
        clock = materialize(clock)
        spells = materialize(open_spells(rows, clock.first()["now"], days))
        alerts = spells.filter("overdue and not alerted")
        alerts.select("sale_id", F.col("loaded_at").alias("opened_at"), "alert_at", "customer_id", "total").write.mode(
            "overwrite"
        ).parquet(f"{location}/alerts/batch={batch_id}")
        still = spells.filter("closed_at is null").withColumn("alerted", F.col("alerted") | F.col("overdue"))
        still.select("sale_id", "loaded_at", "is_open", "customer_id", "total", "alerted").write.mode("overwrite").parquet(f"{after}/orders")
        clock.write.mode("overwrite").parquet(f"{after}/clock")

    query = (
        table_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{location}/_checkpoints")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    alerts = read_if_exists(spark, f"{location}/alerts")
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts.drop("batch")
