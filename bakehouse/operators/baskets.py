"""Market-basket analysis of billed sales: pair counts and frequent product sets.

A basket is the *set* of distinct products of one sale, so its size is bounded by the catalogue
however many lines the sale has. Pair counting joins each basket with itself (pairs per basket
are bounded by the catalogue squared) and aggregates with map-side combining. Frequent sets use
MLlib's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.session import in_parallel, materialize


def basket_products(lines: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id) of lines with a product."""
    return lines.filter(F.col("product_id").isNotNull()).select("sale_id", "product_id").distinct()


def product_pair_counts(lines: DataFrame) -> DataFrame:
    """For every product pair a < b bought together: the number of sales containing both."""
    items = basket_products(lines)
    a = items.select("sale_id", F.col("product_id").alias("product_a"))
    b = items.select("sale_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "sale_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("sales"))
    )


def frequent_product_sets(
    billed_sale_ids: DataFrame,
    lines: DataFrame,
    support_per_mille: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """All sets of two or more products in at least ``support_per_mille``/1000 of billed sales.

    The threshold counts every billed sale, including sales without lines (empty baskets). The
    FP-growth threshold is set a hair below the exact one and the result is filtered exactly in
    integers, so floating-point rounding can neither add nor drop a set.
    """
    spark = lines.sparkSession
    baskets = basket_products(lines).groupBy("sale_id").agg(F.collect_list("product_id").alias("items"))
    baskets = materialize(baskets.select("items"))
    # Two counts fix the FP-growth threshold before it runs; they are independent jobs.
    counts = in_parallel({"sales": billed_sale_ids.count, "baskets": baskets.count})
    n_sales, n_baskets = counts["sales"], counts["baskets"]
    schema = "items array<bigint>, size int, support bigint"
    if n_sales == 0 or n_baskets == 0:
        return spark.createDataFrame([], schema)
    fraction = min(1.0, support_per_mille * n_sales / (1000.0 * n_baskets) * (1 - 1e-9))
    model = FPGrowth(
        itemsCol="items",
        minSupport=fraction,
        minConfidence=1.0,
        numPartitions=partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
    ).fit(baskets)
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("support")
    )
    return sets.filter(
        (F.size("items") >= 2) & (F.col("support") * 1000 >= F.lit(support_per_mille * n_sales).cast("bigint"))
    ).select("items", F.size("items").cast("int").alias("size"), "support")
