"""How sales develop: months restated after their close, customers who buy again, and orders that are open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.functions.text import BILLED, OPEN, collapse_spaces_lower, status_key

MONEY = "decimal(38,2)"


def month_close_restatement(purchases: DataFrame) -> DataFrame:
    """Billed sales and revenue of each month as known at its close (UTC) and as known now.

    A version of a sale is in force from its load until the next version's, so one pass over the
    versions tells which of them counted at the close of their own month and which count today.
    """
    columns = ["sale_id", "loaded_at", "sale_date", "status", "total"]
    versions = purchases.select(*columns).dropDuplicates(["sale_id", "loaded_at"])
    following = F.lead("loaded_at").over(Window.partitionBy("sale_id").orderBy("loaded_at"))
    next_month = F.add_months(F.trunc("sale_date", "month"), 1)
    zero, utc = F.lit(0), F.lit("UTC")
    close = F.make_timestamp(F.year(next_month), F.month(next_month), F.lit(1), zero, zero, zero, utc)
    known = (
        versions.withColumn("_next", following)
        .filter((status_key("status") == BILLED) & F.col("total").isNotNull() & F.col("sale_date").isNotNull())
        .withColumn("_current", F.col("_next").isNull())
        .withColumn("_closed", (F.col("loaded_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close)))
        .filter("_current or _closed")
    )

    def revenue(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("total"))), F.lit(0)).cast(MONEY)

    return (
        known.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            F.count_if("_closed").alias("closed_sales"),
            revenue("_closed").alias("closed_revenue"),
            F.count_if("_current").alias("current_sales"),
            revenue("_current").alias("current_revenue"),
        )
        .withColumn("change", (F.col("current_revenue") - F.col("closed_revenue")).cast(MONEY))
    )


def customer_retention(billed: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: the customers who bought again, and their revenue.

    Sales are summed per customer and month first, so a customer with very many sales is small.
    """
    monthly = (
        billed.filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("_month"))
        .agg(F.sum("total").alias("_revenue"))
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    later = F.months_between("_month", "cohort_month").cast("int")
    per_month = monthly.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").cast(MONEY).alias("revenue")
    )
    # All customers of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_later",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "revenue",
    )


def open_orders_by_day(purchases: DataFrame) -> DataFrame:
    """Orders open at the end of every day (UTC), and their value, as known at that moment.

    A version of a sale is in force from its load until the next version's. Only each sale's last
    version of a day matters, and only its change against the one before; changes are summed by day
    and added up along the calendar. Rows loaded later never change an earlier day.
    """
    day = F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int")
    is_open = F.coalesce(collapse_spaces_lower("status") == OPEN.lower(), F.lit(False)).cast("long")
    value = F.coalesce(F.when(is_open == 1, F.col("total")), F.lit(0)).cast(MONEY)
    versions = purchases.select("sale_id", "loaded_at", day.alias("_day"), is_open.alias("_open"), value.alias("_value"))
    last = versions.groupBy("sale_id", "_day").agg(F.max_by(F.struct("_open", "_value"), "loaded_at").alias("_now"))
    before = F.lag("_now").over(Window.partitionBy("sale_id").orderBy("_day"))
    changes = last.withColumn("_before", before).select(
        "_day",
        F.col("_now._open").alias("_open"),
        F.coalesce("_before._open", F.lit(0)).alias("_was_open"),
        (F.col("_now._value") - F.coalesce("_before._value", F.lit(0))).alias("_change"),
    )
    by_day = changes.groupBy("_day").agg(
        F.count_if(F.col("_open") > F.col("_was_open")).alias("opened"), F.count_if(F.col("_open") < F.col("_was_open")).alias("closed"), F.sum("_change").alias("_change")
    )
    # One row a day from here on.
    span = by_day.agg(F.min("_day").alias("first"), F.max("_day").alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("_day"))
    so_far = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    opened, closed = F.coalesce("opened", zero), F.coalesce("closed", zero)
    return calendar.join(by_day, "_day", "left").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias("day"),
        F.sum(opened - closed).over(so_far).alias("open_sales"),
        F.coalesce(F.sum("_change").over(so_far), F.lit(0)).cast(MONEY).alias("open_total"),
        opened.alias("opened"),
        closed.alias("closed"),
    )
