"""The shop's sales reports as lazy DataFrames.

Reports 1-3 sum the stored sale ``total`` of billed sales; Reports 4-7 work on item lines
(quantity x unit price), so the two kinds of revenue need not agree.

Scale notes: every aggregation is a groupBy with map-side partial aggregation. Line-level
data is aggregated per product (or product and month) *before* it meets the product catalogue,
so a hot product never concentrates raw lines in one join task. Grand totals (revenue shares,
support thresholds) are lazy scalar subqueries, never a window over one partition. Extremes
over small aggregated results use ``min_by`` with explicit tie-breaks.

Reports with a ``by`` argument give one report for each value of those columns, such as a branch
of the shop; all of their inputs must have these columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.functions.calendar import iso_weekday, weekday_label
from bakehouse.functions.formatting import money_text, percent_text
from bakehouse.functions.text import BILLED, CANCELLED, OPEN
from bakehouse.session import materialize
from bakehouse.operators.sales import (
    billed_lines_with_sale,
    billed_sales,
    current_sales,
    distinct_lines,
    lines_with_current_status,
    product_units_revenue,
)

MONEY = "decimal(38,2)"
# Measures of the status matrix, in column order.
STATUS_UNITS = ["billed_units", "cancelled_units", "open_units", "no_status_units", "total_units"]


def _revenue(col: str = "total") -> Column:
    return F.sum(col).cast(MONEY).alias("revenue")


def _sales() -> Column:
    return F.count(F.lit(1)).alias("sales")


# ---------------------------------------------------------------- Report 1: periods


def revenue_by_month(billed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Billed revenue and sales per calendar month number; years pooled; null date is one row."""
    return (
        billed.groupBy(*by, F.month("sale_date").alias("month"))
        .agg(_revenue(), _sales())
        .orderBy(*by, F.col("month").asc_nulls_first())
    )


def revenue_by_quarter(billed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        billed.groupBy(*by, F.quarter("sale_date").alias("quarter"))
        .agg(_revenue(), _sales())
        .orderBy(*by, F.col("quarter").asc_nulls_first())
    )


def revenue_by_year_month(billed: DataFrame) -> DataFrame:
    return (
        billed.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(_revenue(), _sales())
        .orderBy("year", "month")
    )


def revenue_by_weekday(billed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ISO weekday (1 Monday .. 7 Sunday) with Portuguese label; best revenue first."""
    return (
        billed.groupBy(*by, iso_weekday("sale_date").alias("weekday"))
        .agg(_revenue(), _sales())
        .select(*by, "weekday", weekday_label("weekday").alias("label"), "revenue", "sales")
        .orderBy(*by, F.col("revenue").desc(), F.col("weekday").asc_nulls_last())
    )


# ---------------------------------------------------------------- Report 2: days and weekends


def daily_revenue(billed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Billed revenue per sale date that has billed sales; undated sales are left out."""
    return (
        billed.filter(F.col("sale_date").isNotNull())
        .groupBy(*by, "sale_date")
        .agg(_revenue(), _sales())
        .select(*by, "sale_date", iso_weekday("sale_date").alias("weekday"), "revenue", "sales")
    )


def weekend_viability(daily: DataFrame, threshold_tenths: int = 8, by: Sequence[str] = ()) -> DataFrame:
    """Mean daily revenue of weekend dates against weekday dates.

    Viable when weekend_mean >= threshold x weekday_mean, decided exactly on the decimal
    sums: 10 x weekend_sum x weekday_days >= threshold_tenths x weekday_sum x weekend_days.
    An empty group gives a null mean and ``viable = false``.
    """
    weekend = F.col("weekday") >= 6
    agg = daily.groupBy(*by).agg(
        F.count(F.when(~weekend, 1)).alias("weekday_days"),
        F.sum(F.when(~weekend, F.col("revenue"))).alias("weekday_sum"),
        F.count(F.when(weekend, 1)).alias("weekend_days"),
        F.sum(F.when(weekend, F.col("revenue"))).alias("weekend_sum"),
    )
    wd_days, we_days = F.col("weekday_days"), F.col("weekend_days")
    wd_sum, we_sum = F.col("weekday_sum").cast("decimal(38,2)"), F.col("weekend_sum").cast("decimal(38,2)")
    lhs = F.lit(10).cast("decimal(2,0)") * we_sum * wd_days.cast("decimal(20,0)")
    rhs = F.lit(threshold_tenths).cast("decimal(2,0)") * wd_sum * we_days.cast("decimal(20,0)")
    return agg.select(
        *by,
        wd_days,
        F.try_divide(wd_sum.cast("double"), wd_days).alias("weekday_mean"),
        we_days,
        F.try_divide(we_sum.cast("double"), we_days).alias("weekend_mean"),
        F.when((wd_days > 0) & (we_days > 0), lhs >= rhs).otherwise(F.lit(False)).alias("viable"),
    )


def weekday_extremes(by_weekday: DataFrame) -> DataFrame:
    """Best and worst weekday by revenue; ties go to the lower weekday number."""
    rows = by_weekday.filter(F.col("weekday").isNotNull())
    best = F.min_by(F.struct("weekday", "label", "revenue"), F.struct(-F.col("revenue"), F.col("weekday")))
    worst = F.min_by(F.struct("weekday", "label", "revenue"), F.struct(F.col("revenue"), F.col("weekday")))
    return (
        rows.agg(best.alias("b"), worst.alias("w"))
        .filter(F.col("b").isNotNull())
        .select(
            F.col("b.weekday").alias("best_weekday"),
            F.col("b.label").alias("best_label"),
            F.col("b.revenue").alias("best_revenue"),
            F.col("w.weekday").alias("worst_weekday"),
            F.col("w.label").alias("worst_label"),
            F.col("w.revenue").alias("worst_revenue"),
        )
    )


# ---------------------------------------------------------------- Report 3: ticket


def average_ticket(billed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: billed revenue (0 if none), number of billed sales, revenue / sales."""
    agg = billed.groupBy(*by).agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("sales"))
    revenue = F.coalesce(F.col("s"), F.lit(0)).cast(MONEY)
    return agg.select(
        *by,
        revenue.alias("revenue"),
        "sales",
        F.try_divide(F.col("s").cast("double"), F.col("sales")).alias("average_ticket"),
    )


# ---------------------------------------------------------------- Report 4: seasonality


def product_seasonality(billed_lines: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Billed units per exact product name and calendar month (years pooled).

    Lines are first summed per (product_id, month) - a partial aggregate the size of the
    catalogue times twelve - and only then joined to the catalogue and merged by name.
    """
    per_product = billed_lines.groupBy(*by, "product_id", F.month("sale_date").alias("month")).agg(
        F.sum("quantity").alias("units")
    )
    named = per_product.join(products.select(*by, "product_id", "product_name"), [*by, "product_id"], "inner")
    return (
        named.groupBy(*by, "product_name", "month")
        .agg(F.sum("units").cast("bigint").alias("units"))
        .orderBy(*by, "product_name", F.col("month").asc_nulls_first())
    )


def seasonality_matrix(seasonality: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Product name by month label (``01-Jan`` ..), gaps 0.

    Without ``months`` only observed months become columns (Spark discovers them with one
    small extra job over the aggregated rows).
    """
    from bakehouse.functions.calendar import MONTH_LABELS, month_label

    labelled = seasonality.withColumn("month_label", F.coalesce(month_label("month"), F.lit("NO_MONTH")))
    if months is None:
        labelled = materialize(labelled)  # read for the columns and again for their values
    values = None if months is None else [MONTH_LABELS[m - 1] for m in sorted(months)]
    pivoted = labelled.groupBy("product_name").pivot("month_label", values).agg(F.sum("units"))
    month_cols = sorted(c for c in pivoted.columns if c != "product_name")
    return pivoted.na.fill(0, subset=month_cols).select("product_name", *month_cols)


# ---------------------------------------------------------------- Report 5: ranking


def product_totals(billed_lines: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every catalogue product with billed units and item revenue (unsold: 0 and 0)."""
    per_product = product_units_revenue(billed_lines, by)
    catalogue = products.select(*by, "product_id", "product_name")
    return catalogue.join(per_product, [*by, "product_id"], "left").select(
        *by,
        "product_id",
        "product_name",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def share_of_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Percentage of the grand total of ``column``, or 0 for every row when the total is 0.

    The grand total is a scalar subquery, so no window collapses the rows into one task.
    """
    total = df.agg(F.sum(column).alias("t")).scalar()
    share = F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.col(column).cast("double") * F.lit(100.0) / total.cast("double")
    )
    return df.withColumn(name, share)


def product_ranking(totals: DataFrame) -> DataFrame:
    """All products by billed units descending (ties by id), with revenue share."""
    return share_of_total(totals, "revenue", "revenue_share").orderBy(
        F.col("units").desc(), F.col("product_id").asc()
    )


def product_ranking_text(ranking: DataFrame) -> DataFrame:
    return ranking.select(
        "product_id",
        "product_name",
        "units",
        money_text("revenue").alias("revenue_text"),
        percent_text("revenue_share").alias("share_text"),
    )


def product_extremes(totals: DataFrame) -> DataFrame:
    """Most units, fewest units and highest revenue; ties go to the lowest product id."""
    item = F.struct("product_id", "product_name", "units", "revenue")
    pid = F.col("product_id")
    agg = totals.agg(
        F.min_by(item, F.struct(-F.col("units"), pid)).alias("most"),
        F.min_by(item, F.struct(F.col("units"), pid)).alias("fewest"),
        F.min_by(item, F.struct(-F.col("revenue"), pid)).alias("top"),
    )
    return agg.filter(F.col("most").isNotNull()).select(
        F.col("most.product_id").alias("most_units_id"),
        F.col("most.product_name").alias("most_units_name"),
        F.col("most.units").alias("most_units"),
        F.col("fewest.product_id").alias("fewest_units_id"),
        F.col("fewest.product_name").alias("fewest_units_name"),
        F.col("fewest.units").alias("fewest_units"),
        F.col("top.product_id").alias("top_revenue_id"),
        F.col("top.product_name").alias("top_revenue_name"),
        F.col("top.revenue").alias("top_revenue"),
    )


# ---------------------------------------------------------------- Reports 6 and 7: status


def status_matrix(lines_with_status: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Units per exact product name and status key, with a row total; largest total first.

    ``lines_with_status`` holds distinct lines with their current sale's ``status_key``
    (null for a missing sale or status). Lines are summed per product before the catalogue
    join; every catalogue name appears, unsold names with zeros.
    """
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    key = F.col("status_key")

    def units_when(cond: Column) -> Column:
        return F.sum(F.when(cond, qty).otherwise(F.lit(0).cast("bigint")))

    per_product = lines_with_status.groupBy(*by, "product_id").agg(
        units_when(key == BILLED).alias("billed_units"),
        units_when(key == CANCELLED).alias("cancelled_units"),
        units_when(key == OPEN).alias("open_units"),
        units_when(key.isNull()).alias("no_status_units"),
        F.sum(qty).alias("total_units"),
    )
    joined = products.select(*by, "product_id", "product_name").join(per_product, [*by, "product_id"], "left")
    return (
        joined.groupBy(*by, "product_name")
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in STATUS_UNITS])
        .orderBy(*by, F.col("total_units").desc(), F.col("product_name").asc())
    )


def status_pivot(lines_with_status: DataFrame, products: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Units per exact product name with one column per status key, plus ``total_units``.

    Lines of a missing sale or a null status form the ``NO_STATUS`` column. Without
    ``statuses`` the observed keys become columns (discovered by one small job over the
    per-product aggregate); every catalogue name appears, gaps 0, largest total first.
    """
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    per_product = lines_with_status.groupBy(
        "product_id", F.coalesce(F.col("status_key"), F.lit("NO_STATUS")).alias("status")
    ).agg(F.sum(qty).alias("units"))
    named = products.select("product_id", "product_name").join(per_product, "product_id", "left")
    if statuses is None:
        named = materialize(named)  # read for the columns and again for their values
    pivoted = named.groupBy("product_name").pivot("status", statuses).agg(F.sum("units"))
    status_cols = sorted(c for c in pivoted.columns if c not in ("product_name", "null"))
    total = sum((F.col(f"`{c}`") for c in status_cols), F.lit(0).cast("bigint"))
    return (
        pivoted.na.fill(0, subset=status_cols)
        .select("product_name", *[F.col(f"`{c}`").cast("bigint").alias(c) for c in status_cols])
        .withColumn("total_units", total)
        .orderBy(F.col("total_units").desc(), F.col("product_name").asc())
    )


def status_matrix_above(matrix: DataFrame, units: int = 1) -> DataFrame:
    return matrix.filter(F.col("total_units") > units).orderBy(
        F.col("total_units").desc(), F.col("product_name").asc()
    )


def status_extremes(matrix: DataFrame) -> DataFrame:
    """Names with the most and fewest total units; ties go to the least name."""
    name = F.col("product_name")
    agg = matrix.agg(
        F.min_by(F.struct("product_name", "total_units"), F.struct(-F.col("total_units"), name)).alias("most"),
        F.min_by(F.struct("product_name", "total_units"), F.struct(F.col("total_units"), name)).alias("fewest"),
    )
    return agg.filter(F.col("most").isNotNull()).select(
        F.col("most.product_name").alias("most_name"),
        F.col("most.total_units").alias("most_units"),
        F.col("fewest.product_name").alias("fewest_name"),
        F.col("fewest.total_units").alias("fewest_units"),
    )


def billed_extremes(above: DataFrame) -> DataFrame:
    """Among rows with billed units, the names with most and fewest billed units."""
    rows = above.filter(F.col("billed_units") > 0)
    name = F.col("product_name")
    item = F.struct("product_name", "billed_units")
    agg = rows.agg(
        F.min_by(item, F.struct(-F.col("billed_units"), name)).alias("most"),
        F.min_by(item, F.struct(F.col("billed_units"), name)).alias("fewest"),
    )
    return agg.filter(F.col("most").isNotNull()).select(
        F.col("most.product_name").alias("most_name"),
        F.col("most.billed_units").alias("most_billed_units"),
        F.col("fewest.product_name").alias("fewest_name"),
        F.col("fewest.billed_units").alias("fewest_billed_units"),
    )


# ---------------------------------------------------------------- further sales analytics


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Unfiltered row count of each named input table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_by_month(current: DataFrame) -> DataFrame:
    """Current sales per (year, month, status key): count and sum of non-null totals."""
    return current.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), F.col("status_key").alias("status")
    ).agg(_sales(), F.sum("total").cast(MONEY).alias("total"))


def customer_summary(billed: DataFrame) -> DataFrame:
    return (
        billed.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _sales(),
            _revenue(),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )


def revenue_by_product_type(billed_lines: DataFrame, products: DataFrame, kinds: DataFrame) -> DataFrame:
    """Billed units and item revenue per type name; null or unknown types form one null row."""
    per_product = product_units_revenue(billed_lines)
    typed = (
        per_product.join(products.select("product_id", "product_type_id"), "product_id", "inner")
        .join(kinds.select("product_type_id", "type_name"), "product_type_id", "left")
    )
    return typed.groupBy("type_name").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def top_products_by_month(billed_lines: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products by billed units in each year and month."""
    per = (
        billed_lines.filter(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "product_id", "units")
    )


def total_vs_lines(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Current sales with a total that differs from the amount of their distinct lines."""
    amount = F.when(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(),
        F.col("quantity").cast("decimal(13,0)") * F.col("unit_price"),
    )
    per_sale = lines.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("lines_amount")
    )
    sales = current.filter(F.col("total").isNotNull()).select("sale_id", "total")
    joined = sales.join(per_sale, "sale_id", "left").select(
        "sale_id",
        "total",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("lines_amount"), F.lit(0)).cast(MONEY).alias("lines_amount"),
    )
    return joined.withColumn("difference", (F.col("total") - F.col("lines_amount")).cast(MONEY)).filter(
        F.col("difference") != 0
    )


__all__ = [
    "average_ticket",
    "billed_extremes",
    "billed_lines_with_sale",
    "billed_sales",
    "current_sales",
    "customer_summary",
    "daily_revenue",
    "distinct_lines",
    "lines_with_current_status",
    "load_summary",
    "product_extremes",
    "product_ranking",
    "product_ranking_text",
    "product_seasonality",
    "product_totals",
    "revenue_by_month",
    "revenue_by_product_type",
    "revenue_by_quarter",
    "revenue_by_weekday",
    "revenue_by_year_month",
    "seasonality_matrix",
    "share_of_total",
    "status_by_month",
    "status_extremes",
    "status_matrix",
    "status_matrix_above",
    "status_pivot",
    "top_products_by_month",
    "total_vs_lines",
    "weekday_extremes",
    "weekend_viability",
]
