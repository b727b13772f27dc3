"""Physical plans of the report queries: built-in expressions only, no single-partition windows."""

import contextlib
import io
import re

import pytest

from bakehouse.operators.sales import distinct_lines
from bakehouse.operators.warehouse import reviewed_lines
from bakehouse.plans import analytics, reports

QUERIES = [
    (reports, "revenue_by_month"),
    (reports, "daily_revenue"),
    (reports, "product_ranking"),
    (reports, "product_seasonality"),
    (reports, "status_matrix"),
    (reports, "top_products_by_month"),
    (reports, "total_vs_lines_reconciliation"),
    (analytics, "product_pair_counts"),
    (analytics, "basket_lines_mismatch"),
    (analytics, "approx_ticket_quantiles"),
]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", QUERIES)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, small_dir, module, name):
    plan = formatted_plan(getattr(module, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for args in re.findall(r"\(\d+\) Window\s*\n(?:.*\n)*?Arguments: (.*)", plan):
        # Arguments: [window expressions], [partition spec], [order spec]
        assert ", [], [" not in args, f"unpartitioned window in {name}: {args}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = formatted_plan(reports.revenue_by_month(spark, small_dir))
    (schema,) = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert "basket" not in schema and "customer_id" not in schema


def test_copies_collapse_before_shuffles(spark, small_dir):
    plan = formatted_plan(reports.product_totals(spark, small_dir))
    # Repeated item lines are combined map-side before the shuffle on item_id.
    assert re.search(r"HashAggregate\s*\n\s*Input \[\d+\]: \[item_id", plan) or "partial_first" in plan
    # Sale versions are cut to one per sale on each map task before the shuffle on sale_id.
    assert "WindowGroupLimit" in plan


def test_lines_are_shuffled_before_copies_are_dropped(spark):
    lines = spark.range(50).selectExpr("id div 2 item_id", "1L sale_id", "2L product_id", "3 quantity", "cast(4 as decimal(13,2)) unit_price")
    once = distinct_lines(lines)
    assert once.count() == 25
    plan = once._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from its last step to its first.
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(item_id")


def test_lines_of_reviewed_sales_stay_spread_over_all_partitions(spark):
    lines = spark.range(50).selectExpr("id item_id", "id div 2 sale_id", "2L product_id", "3 quantity", "cast(4 as decimal(13,2)) unit_price")
    sales = spark.range(25).selectExpr("id sale_id", "1L customer_id", "date'2024-01-01' sale_date")
    products = spark.range(3).selectExpr("id product_id", "cast(5 as decimal(13,2)) list_price")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (broadcast, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            merged = reviewed_lines(sales, lines, products, sales.select("sale_id"))
            assert merged.count() == 25
            assert merged.select("sale_id").rdd.getNumPartitions() == partitions
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
