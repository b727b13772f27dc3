"""Sales, their current version, billing status and item lines.

A sale can be exported more than once (a re-export is usually billed later), so every report
works on the *current* sale: the row with the latest ``loaded_at`` per ``sale_id``. Item lines
can be delivered twice; rows with the same ``item_id`` are copies and count once.

Partitioning and skew: the current-sale window shuffles sales by ``sale_id`` behind a partial
per-key limit, so even a sale exported many times sends at most one row per map task. Lines are
shuffled by ``item_id`` and then de-duplicated, so a task holds only its share of the ids. The join of lines to their sale is then an ordinary
shuffle join on ``sale_id`` that adaptive execution can split when one sale is hot (or turn into
a broadcast when one side is measured small). Aggregations by product also combine map-side, so
a hot product never concentrates raw lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.functions.text import BILLED, status_key

SALE_COLUMNS = ("sale_id", "customer_id", "sale_date", "status", "total")
LINE_COLUMNS = ("item_id", "sale_id", "product_id", "quantity", "unit_price")


def current_sales(
    purchases: DataFrame, columns: tuple[str, ...] | None = None, version_col: str = "loaded_at"
) -> DataFrame:
    """Latest row per ``sale_id`` by ``version_col``, with its ``status_key``.

    Rows equal in ``sale_id`` and ``loaded_at`` are copies, so the pick is deterministic.
    Spark plans ``row_number() == 1`` with a partial per-key limit before the shuffle.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["sale_id", version_col, *columns]))
        purchases = purchases.select(*keep)
    w = Window.partitionBy("sale_id").orderBy(F.col(version_col).desc())
    latest = purchases.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")
    if "status" in latest.columns:
        latest = latest.withColumn("status_key", status_key("status"))
    return latest


def billed_sales(purchases: DataFrame) -> DataFrame:
    """Current sales whose status key is FATURADO and whose total is known.

    Output: sale_id, customer_id, sale_date, status (the key, FATURADO), total.
    """
    return billed_from_current(current_sales(purchases, SALE_COLUMNS))


def billed_from_current(current: DataFrame) -> DataFrame:
    """The billed sales among current sales that carry ``status_key`` and ``total``."""
    return current.filter((F.col("status_key") == BILLED) & F.col("total").isNotNull()).select(
        "sale_id", "customer_id", "sale_date", F.col("status_key").alias("status"), "total"
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Item lines with repeated ``item_id`` rows (copies) counted once.

    Few lines are copies, so they are shuffled first: collapsing them in the tasks that read the table
    would hold nearly every line of a file split in memory. All shuffle partitions are used, as lines
    take much more room in memory than in the shuffle files by whose size partitions are joined up.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.select(*LINE_COLUMNS).repartition(partitions, "item_id").dropDuplicates(["item_id"])


def billed_items(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct item lines of billed sales; a sale never multiplies its lines (semi join)."""
    billed = billed_sales(purchases).select("sale_id")
    return distinct_lines(lines).join(billed, "sale_id", "left_semi").select(*LINE_COLUMNS)


def billed_lines_with_sale(
    purchases: DataFrame, lines: DataFrame, sale_cols: tuple[str, ...] = ("sale_date",)
) -> DataFrame:
    """Distinct lines of billed sales joined to chosen columns of their sale."""
    billed = billed_sales(purchases).select("sale_id", *sale_cols)
    return distinct_lines(lines).join(billed, "sale_id", "inner")


def lines_with_current_status(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines left-joined to their current sale's status key (any status; orphans null)."""
    cur = current_sales(purchases, ("status",)).select("sale_id", "status_key")
    return distinct_lines(lines).join(cur, "sale_id", "left")


def product_units_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product: units (null quantity as 0) and revenue (null quantity or price as 0)."""
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(13,2)"))
    return lines.groupBy(*by, "product_id").agg(
        F.sum(qty.cast("bigint")).alias("units"),
        F.sum(qty.cast("decimal(13,0)") * price).alias("revenue"),
    )
