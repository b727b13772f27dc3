"""Product-level analytics: ingredient demand, supplier exposure, ratings and basket checks.

Line-level data is always reduced per product (or per sale and product) before it meets the
recipe and supplier links, whose size is the catalogue's, not the sales'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.operators.sales import product_units_revenue

MONEY = "decimal(38,2)"


def units_by_ingredient(billed_lines: DataFrame, recipe_links: DataFrame, ingredient_sources: DataFrame) -> DataFrame:
    """Billed units of all products that use each ingredient (each product once per ingredient)."""
    units = (
        billed_lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .filter(F.col("units").isNotNull())
    )
    pairs = recipe_links.select("product_id", "ingredient_id").distinct()
    names = ingredient_sources.groupBy("ingredient_id").agg(F.min("ingredient_name").alias("ingredient_name"))
    per_ingredient = (
        pairs.join(units, "product_id")
        .groupBy("ingredient_id")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("units").cast("bigint").alias("units"))
    )
    named = per_ingredient.join(names, "ingredient_id", "left")
    return named.select("ingredient_id", "ingredient_name", "products", "units")


def supplier_revenue_exposure(
    billed_lines: DataFrame,
    products: DataFrame,
    recipe_links: DataFrame,
    ingredient_sources: DataFrame,
    providers: DataFrame,
) -> DataFrame:
    """Per supplier: catalogue products made with any ingredient it supplies, and their billed revenue."""
    revenue = product_units_revenue(billed_lines).select("product_id", "revenue")
    catalogue = products.select("product_id").distinct()
    product_revenue = catalogue.join(revenue, "product_id", "left").select(
        "product_id", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    depends = (
        recipe_links.select("product_id", "ingredient_id")
        .distinct()
        .join(ingredient_sources.select("ingredient_id", "supplier_id").distinct(), "ingredient_id")
        .select("supplier_id", "product_id")
        .distinct()
    )
    per_supplier = (
        depends.join(product_revenue, "product_id")
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    return providers.select("supplier_id", "trade_name").join(per_supplier, "supplier_id").select(
        "supplier_id", "trade_name", "products", "revenue"
    )


def rating_by_product(reviews: DataFrame, sale_ids: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Valid reviews (rating 1-5, known sale) per product contained in the reviewed sale."""
    valid = reviews.filter(F.col("rating").between(1, 5)).join(sale_ids, "sale_id", "left_semi")
    contains = (
        lines.select("sale_id", "product_id")
        .filter(F.col("product_id").isNotNull())
        .distinct()
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    return (
        valid.select("sale_id", "rating")
        .join(contains, "sale_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").cast("double").alias("mean_rating"))
    )


def basket_lines_mismatch(basket_items: DataFrame, lines: DataFrame) -> DataFrame:
    """(sale, product) pairs whose basket units and line units differ, a missing side as 0.

    ``basket_items`` are the exploded basket entries of the sales to reconcile; ``lines`` the
    distinct item lines of those sales.
    """

    def units(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
            .groupBy("sale_id", "product_id")
            .agg(F.sum("quantity").cast("bigint").alias(name))
        )

    both = units(basket_items, "basket_units").join(units(lines, "line_units"), ["sale_id", "product_id"], "full")
    filled = both.select(
        "sale_id",
        "product_id",
        F.coalesce(F.col("basket_units"), F.lit(0)).cast("bigint").alias("basket_units"),
        F.coalesce(F.col("line_units"), F.lit(0)).cast("bigint").alias("line_units"),
    )
    return filled.filter(F.col("basket_units") != F.col("line_units"))
