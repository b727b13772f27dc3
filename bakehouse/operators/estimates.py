"""Approximate aggregates and stratified sampling of sales.

Estimates use Spark's mergeable sketches (DataSketches HLL for distinct counts, the
Greenwald-Khanna summary for percentiles), which aggregate partially on every partition and
merge in the shuffle. Sampling is a pure function of the sale id and a seed, so it does not
depend on partitioning or on row order after a shuffle, and a rerun gives the same sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakehouse.functions.text import BILLED

_UNIT = float(1 << 53)


def approx_distinct_customers_by_month(billed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct buying customers per year and month.

    A DataSketches HLL sketch per month (mergeable, so it aggregates partially per partition):
    small counts are kept as exact coupon lists, large ones have a relative standard error of
    about 1.04 / sqrt(2^lg_config_k), 0.4% at the default.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return (
        billed.filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate"))
    )


def approx_ticket_quantiles(billed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th-percentile billed total per year and month; both are observed totals."""
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        billed.filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(q.alias("_q"))
        .select(
            "year",
            "month",
            F.col("_q")[0].cast("decimal(13,2)").alias("median_total"),
            F.col("_q")[1].cast("decimal(13,2)").alias("p90_total"),
        )
    )


def top_products_by_units(billed_lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most billed units.

    Units per product are summed with partial aggregation (one row per product per partition),
    then Spark's distributed top-k keeps k rows per partition; the result is exact, which meets
    any estimate bound.
    """
    units = (
        billed_lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units").isNotNull())
    )
    return (
        units.orderBy(F.col("units").desc(), F.col("product_id").asc())
        .limit(k)
        .select("product_id", F.col("units").cast("double").alias("units_estimate"))
    )


def uniform_from_key(key: Column, seed: int) -> Column:
    """A number in [0, 1) determined by the key and the seed (xxHash64)."""
    h = F.xxhash64(key, F.lit(seed))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_UNIT)


def sample_by_status(current: DataFrame, fractions: dict[str, float], default: float, seed: int = 42) -> DataFrame:
    """Keep each current sale independently with its status's probability."""
    p = F.lit(default)
    for status, fraction in fractions.items():
        p = F.when(F.col("status_key") == status, F.lit(fraction)).otherwise(p)
    return current.filter(uniform_from_key(F.col("sale_id"), seed) < p).select(
        "sale_id", F.col("status_key").alias("status"), "sale_date", "total"
    )


def sample_sales_by_status(current: DataFrame, seed: int = 42) -> DataFrame:
    """1% of billed sales and 10% of every other status (null status included)."""
    return sample_by_status(current, {BILLED: 0.01}, 0.1, seed)
