"""Streaming jobs: any micro-batch boundaries, restarts from checkpoints, same final tables."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bakehouse.session import checkpoint_dir
from bakehouse.sources.tables import table_path
from bakehouse.streaming import lines as sl
from bakehouse.streaming import sales as ss
from bakehouse.streaming.overdue import stream_overdue_orders
from tests.oracle import assert_matches, reference_sql


def _split_into_files(spark, source, parts):
    """Copy a table into ``parts`` Parquet files holding consecutive slices of its stored order."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    rows = spark.read.parquet(source).withColumn("_pos", F.monotonically_increasing_id())
    n = rows.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    # The test tables are tiny, so one global ordering window is fine here.
    ordered = rows.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)
    for i in range(parts):
        part = ordered.filter((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1])).drop("_pos", "_rank")
        part.coalesce(1).write.parquet(f"{folder}/staging-{i}")
    return folder


def _arrive(folder, i):
    """Move slice ``i`` into the watched folder (file names sort in arrival order)."""
    src = f"{folder}/staging-{i}"
    (name,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.makedirs(f"{folder}/in", exist_ok=True)
    os.rename(f"{src}/{name}", f"{folder}/in/part-{i:03d}.parquet")


def test_overdue_orders_are_the_same_for_any_batches_and_after_a_restart(spark, odd_dir):
    # Alerts need rows in the order of their load.
    loaded = f"{tempfile.mkdtemp(prefix='loaded-')}/purchases"
    spark.read.parquet(table_path(odd_dir, "purchases")).coalesce(1).sortWithinPartitions("loaded_at").write.parquet(loaded)
    folder, location = _split_into_files(spark, loaded, 5), tempfile.mkdtemp(prefix="stream-")
    for i in range(5):
        _arrive(folder, i)
        if i in (1, 4):
            alerts = stream_overdue_orders(spark, f"{folder}/in", location, max_files_per_trigger=1)
            alerts.collect()
    assert_matches(alerts, odd_dir, reference_sql("stream_overdue_orders"))


def test_product_units_stream_drops_repeated_deliveries(spark, odd_dir):
    folder = _split_into_files(spark, table_path(odd_dir, "purchase_lines"), 3)
    location = tempfile.mkdtemp(prefix="stream-")
    _arrive(folder, 0)
    sl.stream_product_units(spark, f"{folder}/in", location, max_files_per_trigger=1).collect()
    _arrive(folder, 1)
    _arrive(folder, 2)
    result = sl.stream_product_units(spark, f"{folder}/in", location, max_files_per_trigger=1)
    assert_matches(result, odd_dir, reference_sql("stream_product_units"))


def test_a_cancelled_sale_leaves_no_date_behind(spark):
    schema = "sale_id long, customer_id long, status string, sale_date date, total decimal(13,2), loaded_at timestamp"
    row = lambda status, day: spark.range(1).selectExpr(
        "7L sale_id", "1L customer_id", f"'{status}' status", "date'2024-05-01' sale_date", "cast(5 as decimal(13,2)) total",
        f"timestamp'2024-05-0{day} 00:00:00' loaded_at",
    )
    folder, location = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    assert ss.stream_daily_revenue(spark, folder, location).isEmpty()
    row("FATURADO", 1).write.mode("append").parquet(folder)
    assert ss.stream_daily_revenue(spark, folder, location).count() == 1
    row("CANCELADO", 2).write.mode("append").parquet(folder)
    assert ss.stream_daily_revenue(spark, folder, location).isEmpty()


def test_sale_streams_write_few_files_however_many_ranges_a_batch_touches(spark):
    source, location = (tempfile.mkdtemp(prefix=name) for name in ("sales-", "stream-"))
    rows = spark.range(4000).selectExpr(
        "id sale_id", "id % 7 customer_id", "'Faturado' status", "date_add(date'2024-01-01', int(id % 5)) sale_date",
        "cast(id as decimal(13,2)) total", "timestamp'2024-02-01 00:00:00' loaded_at",
    )
    rows.write.mode("overwrite").parquet(source)
    ss.update_sales(spark, source, location, bucket_width=100)
    files = {name: len(spark.read.parquet(f"{location}/{name}").inputFiles()) for name in ("sales", "summary")}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 40 <= files["sales"] <= 40 + partitions and files["summary"] == 40
    assert spark.read.parquet(f"{location}/sales").count() == 4000


def test_merging_a_batch_keeps_no_second_copy_of_its_sales(spark):
    source, location = (tempfile.mkdtemp(prefix=name) for name in ("sales-", "stream-"))
    sales = spark.range(300).selectExpr(
        "id % 100 sale_id", "1L customer_id", "'FATURADO' status", "date'2024-01-01' sale_date",
        "cast(id as decimal(13,2)) total", "timestamp_seconds(1700000000 + id div 200) loaded_at",
    )
    kept = checkpoint_dir(spark)
    before = set(os.listdir(kept.removeprefix("file:")))
    for _ in range(2):  # the second batch replaces ranges that it also reads
        sales.write.mode("append").parquet(source)
        (day,) = ss.stream_daily_revenue(spark, source, location).collect()
        assert (day.sales, day.revenue) == (100, sum(range(200, 300)))
    assert set(os.listdir(kept.removeprefix("file:"))) == before
    assert {row.n for row in spark.read.parquet(f"{location}/sales").selectExpr("size(loaded_ats) n").collect()} == {2}


def test_sale_streams_read_no_baskets(spark, odd_dir, monkeypatch):
    batches, versions = [], ss.sale_versions
    monkeypatch.setattr(ss, "sale_versions", lambda rows, width: batches.append(rows.columns) or versions(rows, width))
    ss.update_sales(spark, table_path(odd_dir, "purchases"), tempfile.mkdtemp(prefix="stream-"))
    assert batches == [["sale_id", "customer_id", "status", "sale_date", "total", "loaded_at"]]
