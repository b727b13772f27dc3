"""Report queries over a folder of shop tables: each takes ``(spark, data_dir)``.

They read ``purchases`` (the report database's sale table, with re-exports), ``purchase_lines``
(its item table) and ``products`` (the catalogue), and compose the operators of
``bakehouse.operators.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bakehouse.operators import reports as r
from bakehouse.operators import sales as s
from bakehouse.sources.tables import ShopTables


def _billed(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.billed_sales(ShopTables(spark, data_dir).purchases)


def _billed_lines(spark: SparkSession, data_dir: str, sale_cols=("sale_date",)) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return s.billed_lines_with_sale(t.purchases, t.purchase_lines, sale_cols)


def billed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed sales the revenue reports count: current version, FATURADO, known total."""
    return _billed(spark, data_dir)


def billed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item lines that belong to billed sales."""
    t = ShopTables(spark, data_dir)
    return s.billed_items(t.purchases, t.purchase_lines)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.revenue_by_month(_billed(spark, data_dir))


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.revenue_by_quarter(_billed(spark, data_dir))


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.revenue_by_year_month(_billed(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.revenue_by_weekday(_billed(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.daily_revenue(_billed(spark, data_dir))


def weekend_viability(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.weekend_viability(r.daily_revenue(_billed(spark, data_dir)))


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.average_ticket(_billed(spark, data_dir))


def weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.weekday_extremes(r.revenue_by_weekday(_billed(spark, data_dir)))


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return r.product_seasonality(_billed_lines(spark, data_dir), t.products)


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product name by observed month label, billed units, gaps 0."""
    return r.seasonality_matrix(product_seasonality(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return r.product_totals(_billed_lines(spark, data_dir, ()), t.products)


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.product_ranking(product_totals(spark, data_dir))


def product_ranking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.product_ranking_text(product_ranking(spark, data_dir))


def product_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.product_extremes(product_totals(spark, data_dir))


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return r.status_matrix(s.lines_with_current_status(t.purchases, t.purchase_lines), t.products)


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product name with a column for every observed status key."""
    t = ShopTables(spark, data_dir)
    return r.status_pivot(s.lines_with_current_status(t.purchases, t.purchase_lines), t.products)


def status_matrix_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.status_matrix_above(status_matrix(spark, data_dir))


def status_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.status_extremes(status_matrix(spark, data_dir))


def billed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.billed_extremes(status_matrix_above(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return r.load_summary({"purchases": t.purchases, "purchase_lines": t.purchase_lines, "products": t.products})


def status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = s.current_sales(ShopTables(spark, data_dir).purchases, s.SALE_COLUMNS)
    return r.status_by_month(cur)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.customer_summary(_billed(spark, data_dir))


def revenue_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return r.revenue_by_product_type(_billed_lines(spark, data_dir, ()), t.products, t.product_kinds)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.top_products_by_month(_billed_lines(spark, data_dir))


def total_vs_lines_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales (any status) whose stored total differs from their lines' amount."""
    t = ShopTables(spark, data_dir)
    cur = s.current_sales(t.purchases, ("total",))
    return r.total_vs_lines(cur, s.distinct_lines(t.purchase_lines))
