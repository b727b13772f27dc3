"""Normalised tables, star tables and constraint reports over a folder of shop tables.

The shop's typed sheet copies map directly onto the loaders: ``shoppers`` is the customer
sheet, ``providers`` the supplier sheet, ``ingredient_sources`` the ingredient sheet,
``product_kinds`` and ``products`` the catalogue sheets, ``purchases`` the sale sheet (with
re-exports) and ``reviews`` the feedback sheet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.functions.text import STATUS_DOMAIN, status_key
from bakehouse.operators import constraints as k
from bakehouse.operators import normalize as n
from bakehouse.operators import warehouse as w
from bakehouse.operators.sales import billed_sales
from bakehouse.session import in_parallel
from bakehouse.sources.catalog import location_for
from bakehouse.sources.tables import ShopTables



def _written(name: str) -> Callable:
    """Make a builder of rows a load of table ``name``: it writes the table and returns it as read back.

    A rerun on the same folder replaces the table with the same rows. ``rows`` of the result builds
    them without writing.
    """

    def load(rows: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(rows)
        def query(spark: SparkSession, data_dir: str) -> DataFrame:
            path = f"{location_for(spark, 'tables', data_dir)}/{name}"
            rows(spark, data_dir).write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        query.rows = rows
        return query

    return load


# ---------------------------------------------------------------- normalised tables


@_written("customers")
def customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return n.customers(t.shoppers, t.name_genders)


@_written("customer_addresses")
def customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.customer_addresses(ShopTables(spark, data_dir).shoppers)


@_written("suppliers")
def suppliers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.suppliers(ShopTables(spark, data_dir).providers)


@_written("supplier_addresses")
def supplier_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.supplier_addresses(ShopTables(spark, data_dir).providers)


@_written("ingredients")
def ingredients_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.ingredients(ShopTables(spark, data_dir).ingredient_sources)


@_written("supplier_ingredients")
def supplier_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.supplier_ingredients(ShopTables(spark, data_dir).ingredient_sources)


@_written("product_types")
def product_types_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.product_types(ShopTables(spark, data_dir).product_kinds)


@_written("products")
def products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.products(ShopTables(spark, data_dir).products)


@_written("sales")
def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.sales(ShopTables(spark, data_dir).purchases)


@_written("feedback")
def feedback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.feedback(ShopTables(spark, data_dir).reviews)


@_written("sale_items")
def sale_items_from_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return n.sale_items(t.purchases, t.products)


# ---------------------------------------------------------------- star tables


@_written("dim_date")
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.dim_date(n.sales(ShopTables(spark, data_dir).purchases))


@_written("dim_customer")
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return w.dim_customer(n.customers(t.shoppers, t.name_genders), n.first_addresses(t.shoppers))


@_written("dim_product")
def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return w.dim_product(n.products(t.products), n.product_types(t.product_kinds))


@_written("dim_ingredient")
def dim_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.dim_ingredient(ingredients_table.rows(spark, data_dir))


@_written("dim_supplier")
def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.dim_supplier(suppliers_table.rows(spark, data_dir))


@_written("dim_feedback")
def dim_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return w.dim_feedback(feedback_table.rows(spark, data_dir))


@_written("bridge_product_ingredient")
def bridge_product_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return w.bridge_product_ingredient(t.recipe_links, dim_product.rows(spark, data_dir), dim_ingredient.rows(spark, data_dir))


@_written("bridge_ingredient_supplier")
def bridge_ingredient_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return w.bridge_ingredient_supplier(
        t.ingredient_sources, dim_ingredient.rows(spark, data_dir), dim_supplier.rows(spark, data_dir)
    )


def _fact_with_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales fact together with the date and product dimensions it was keyed with.

    The four dimensions the fact needs are keyed independently, so they are built side by side.
    """
    t = ShopTables(spark, data_dir)
    fb = feedback_table.rows(spark, data_dir)
    dims = in_parallel(
        {
            "date": lambda: dim_date.rows(spark, data_dir),
            "customer": lambda: dim_customer.rows(spark, data_dir),
            "product": lambda: dim_product.rows(spark, data_dir),
            "feedback": lambda: w.dim_feedback(fb),
        }
    )
    fact = w.fact_sales(
        w.fact_lines(t.purchases, t.purchase_lines, t.products, t.reviews),
        fb,
        dims["date"],
        dims["customer"],
        dims["product"],
        dims["feedback"],
    )
    return fact, dims["date"], dims["product"]


@_written("fact_sales")
def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact_with_dimensions(spark, data_dir)[0]


def incremental_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads of the date dimension: rows loaded before 2024 first, then everything.

    The second load appends only dates the first did not have, after its largest key.
    """
    purchases = ShopTables(spark, data_dir).purchases
    cutoff = F.lit("2024-01-01T00:00:00Z").cast("timestamp")  # an instant, whatever the session time zone
    first = w.dim_date(n.sales(purchases.filter(F.col("loaded_at") < cutoff)))
    added = w.dim_date(n.sales(purchases), existing=first)
    return first.unionByName(added)


def fact_revenue_by_quarter_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star query: fact units and line totals per year, quarter and product type."""
    fact, d_date, d_product = _fact_with_dimensions(spark, data_dir)
    dd = d_date.select("date_key", "year", "quarter")
    dp = d_product.select("product_key", "type_name")
    return (
        fact.join(dd, "date_key")
        .join(dp, "product_key")
        .groupBy("year", "quarter", "type_name")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").cast("decimal(38,2)").alias("line_total"),
        )
    )


def revenue_by_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue per customer city and state (first address after repair)."""
    t = ShopTables(spark, data_dir)
    # One row per customer before the join, however many sales the walk-in customer has.
    per_customer = billed_sales(t.purchases).groupBy("customer_id").agg(
        F.sum("total").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    return (
        per_customer.join(n.first_addresses(t.shoppers), "customer_id", "left")
        .groupBy("city", "state")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("sales").cast("bigint").alias("sales"))
    )


# ---------------------------------------------------------------- checks on the raw tables


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return k.check_primary_keys(
        {
            "product_kinds": (t.product_kinds, "product_type_id"),
            "products": (t.products, "product_id"),
            "providers": (t.providers, "supplier_id"),
            "name_genders": (t.name_genders, "first_name"),
            "shoppers": (t.shoppers, "customer_id"),
            "purchases": (t.purchases, "sale_id"),
            "purchase_lines": (t.purchase_lines, "item_id"),
        }
    )


SHOP_REFERENCES = [
    k.Reference("purchases", "customer_id", "shoppers", "customer_id"),
    k.Reference("purchase_lines", "sale_id", "purchases", "sale_id"),
    k.Reference("reviews", "sale_id", "purchases", "sale_id"),
    k.Reference("purchase_lines", "product_id", "products", "product_id"),
    k.Reference("recipe_links", "product_id", "products", "product_id"),
    k.Reference("products", "product_type_id", "product_kinds", "product_type_id"),
    k.Reference("recipe_links", "ingredient_id", "ingredient_sources", "ingredient_id"),
    k.Reference("ingredient_sources", "supplier_id", "providers", "supplier_id"),
]


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    names = {r.child_table for r in SHOP_REFERENCES} | {r.parent_table for r in SHOP_REFERENCES}
    return k.check_references({name: getattr(t, name) for name in names}, SHOP_REFERENCES)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    skey = status_key("status")
    return k.check_columns(
        [
            (
                t.products,
                "products",
                "product_id",
                {"name_too_long": k.too_long("product_name", 80), "price_missing": F.col("list_price").isNull()},
            ),
            (
                t.providers,
                "providers",
                "supplier_id",
                {
                    "legal_name_too_long": k.too_long("legal_name", 50),
                    "trade_name_too_long": k.too_long("trade_name", 30),
                },
            ),
            (
                t.shoppers,
                "shoppers",
                "customer_id",
                {
                    "name_missing": F.col("name").isNull(),
                    "name_too_long": k.too_long("name", 60),
                    "tax_id_invalid": F.col("tax_id").isNull() | (F.length("tax_id") != 11),
                },
            ),
            (
                t.purchases,
                "purchases",
                "sale_id",
                {
                    "status_invalid": skey.isNull() | ~skey.isin(*STATUS_DOMAIN),
                    "date_missing": F.col("sale_date").isNull(),
                },
            ),
            (
                t.purchase_lines,
                "purchase_lines",
                "item_id",
                {"product_missing": F.col("product_id").isNull(), "quantity_missing": F.col("quantity").isNull()},
            ),
            (
                t.reviews,
                "reviews",
                "sale_id",
                {
                    "rating_missing": F.col("rating").isNull(),
                    "comment_too_long": F.col("comment").isNull() | k.too_long("comment", 80),
                },
            ),
        ]
    )
