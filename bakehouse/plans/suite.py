"""The shop's seven sales reports as one job.

Shared inputs are computed once and checkpointed - the billed sales, their distinct item lines
with the sale date, and every line with its current sale's status - then each report is written
under the target folder. The job returns one row per written report with its row count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.operators import reports as r
from bakehouse.operators import sales as s
from bakehouse.sources.catalog import location_for
from bakehouse.sources.tables import ShopTables
from bakehouse.session import in_parallel, materialize


def report_frames(purchases: DataFrame, lines: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Every report of the suite, keyed by report and part name, over shared staged inputs.

    The current sales and the distinct item lines are each computed and staged once; the billed
    lines and the lines with their sale's status are joined from those and staged too, so no
    report repeats a window, a de-duplication or a join.
    """
    current = materialize(s.current_sales(purchases, s.SALE_COLUMNS))
    distinct = materialize(s.distinct_lines(lines))
    billed = s.billed_from_current(current)
    billed_lines = materialize(distinct.join(billed.select("sale_id", "sale_date"), "sale_id"))
    with_status = materialize(distinct.join(current.select("sale_id", "status_key"), "sale_id", "left"))
    by_weekday = r.revenue_by_weekday(billed)
    daily = r.daily_revenue(billed)
    totals = r.product_totals(billed_lines, products)
    ranking = r.product_ranking(totals)
    seasonality = r.product_seasonality(billed_lines, products)
    matrix = r.status_matrix(with_status, products)
    above = r.status_matrix_above(matrix)
    return {
        "r1_revenue_by_month": r.revenue_by_month(billed),
        "r1_revenue_by_quarter": r.revenue_by_quarter(billed),
        "r1_revenue_by_weekday": by_weekday,
        "r2_daily_revenue": daily,
        "r2_weekend_viability": r.weekend_viability(daily),
        "r2_weekday_extremes": r.weekday_extremes(by_weekday),
        "r3_average_ticket": r.average_ticket(billed),
        "r4_product_seasonality": seasonality,
        "r4_seasonality_matrix": r.seasonality_matrix(seasonality),
        "r5_product_ranking": r.product_ranking_text(ranking).join(
            ranking.select("product_id", "revenue", "revenue_share"), "product_id"
        ),
        "r5_product_extremes": r.product_extremes(totals),
        "r6_status_matrix": matrix,
        "r6_status_extremes": r.status_extremes(matrix),
        "r7_status_matrix_above": above,
        "r7_billed_extremes": r.billed_extremes(above),
    }


def run_report_suite(tables: ShopTables, target: str) -> DataFrame:
    spark = tables.spark
    frames = report_frames(tables.purchases, tables.purchase_lines, tables.products)
    def write(name: str) -> None:
        frames[name].write.mode("overwrite").parquet(f"{target}/{name}")

    in_parallel({name: partial(write, name) for name in frames})
    counts = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name in frames
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven reports over the folder's report tables; one row per written report part."""
    return run_report_suite(ShopTables(spark, data_dir), location_for(spark, "reports", data_dir))
