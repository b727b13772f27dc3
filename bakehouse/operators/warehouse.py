"""Star schema: six dimensions, two bridges and the sales fact.

Dimensions get engine-assigned surrogate keys in natural-key order (``assign_keys``); passing
the dimension already stored as ``existing`` appends only unseen natural keys, so a reload
keeps earlier keys and a rerun adds nothing.

The fact holds **reviewed sales only, once per review**: each (sale, product) line pair meets
every feedback row of its sale, so ``line_total`` summed over the fact is not shop revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.functions.calendar import with_calendar
from bakehouse.operators.keys import assign_keys
from bakehouse.operators.sales import current_sales, distinct_lines

DIM_DATE_COLUMNS = ["date_key", "full_date", "day", "month", "year", "month_name", "weekday_name", "quarter"]


def dim_date(sales: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per observed non-null sale date (not a full calendar), English names."""
    dates = sales.select(F.col("sale_date").alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()
    keyed = assign_keys(
        dates,
        "date_key",
        ["full_date"],
        existing=existing,
        natural_key=["full_date"],
        distinct_rows=True,
    )
    cal = with_calendar(keyed, "full_date")
    return cal.select(*DIM_DATE_COLUMNS)


def dim_customer(customers: DataFrame, first_addresses: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customers that have an address, with the city and state of their first address.

    ``first_addresses`` holds (customer_id, city, state) of each customer's first address.
    """
    joined = customers.join(first_addresses, "customer_id", "inner")
    keyed = assign_keys(
        joined,
        "customer_key",
        ["customer_id"],
        existing=existing,
        natural_key=["customer_id"],
        distinct_rows=True,
    )
    return keyed.select("customer_key", "customer_id", "name", "tax_id", "gender", "birth_date", "city", "state")


def dim_product(products: DataFrame, types: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Products whose type is known, with the type name; list price as current price."""
    joined = products.join(types.select("product_type_id", "type_name"), "product_type_id", "inner")
    keyed = assign_keys(
        joined,
        "product_key",
        ["product_id"],
        existing=existing,
        natural_key=["product_id"],
        distinct_rows=True,
    )
    return keyed.select(
        "product_key", "product_id", "product_name", "type_name", F.col("list_price").alias("current_price")
    )


def dim_ingredient(ingredients: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    keyed = assign_keys(
        ingredients,
        "ingredient_key",
        ["ingredient_id"],
        existing=existing,
        natural_key=["ingredient_id"],
        distinct_rows=True,
    )
    return keyed.select("ingredient_key", "ingredient_id", "ingredient_name")


def dim_supplier(suppliers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    keyed = assign_keys(
        suppliers,
        "supplier_key",
        ["supplier_id"],
        existing=existing,
        natural_key=["supplier_id"],
        distinct_rows=True,
    )
    return keyed.select("supplier_key", "supplier_id", "legal_name", "trade_name", "tax_id", "city", "state")


def dim_feedback(feedback: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Each review's rating and comment, without its sale; key follows feedback_id."""
    keyed = assign_keys(
        feedback.select("feedback_id", "rating", "comment"),
        "feedback_key",
        ["feedback_id"],
        existing=existing,
        natural_key=["feedback_id"],
        distinct_rows=True,
    )
    return keyed.select("feedback_key", "feedback_id", "rating", "comment")


def bridge_product_ingredient(links: DataFrame, dim_prod: DataFrame, dim_ingr: DataFrame) -> DataFrame:
    """Distinct (product_key, ingredient_key) of links whose both ends are in the dimensions."""
    return (
        links.select("product_id", "ingredient_id")
        .distinct()
        .join(dim_prod.select("product_id", "product_key"), "product_id")
        .join(dim_ingr.select("ingredient_id", "ingredient_key"), "ingredient_id")
        .select("product_key", "ingredient_key")
        .distinct()
    )


def bridge_ingredient_supplier(links: DataFrame, dim_ingr: DataFrame, dim_supp: DataFrame) -> DataFrame:
    return (
        links.select("ingredient_id", "supplier_id")
        .distinct()
        .join(dim_ingr.select("ingredient_id", "ingredient_key"), "ingredient_id")
        .join(dim_supp.select("supplier_id", "supplier_key"), "supplier_id")
        .select("ingredient_key", "supplier_key")
        .distinct()
    )


def fact_lines(purchases: DataFrame, lines: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """The merged lines of reviewed sales from raw purchases and item lines, which may hold copies."""
    cur = current_sales(purchases, ("customer_id", "sale_date")).select("sale_id", "customer_id", "sale_date")
    return reviewed_lines(cur, distinct_lines(lines), products, reviews)


def reviewed_lines(sales: DataFrame, lines: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed current sale (any status) and product: merged quantity, amount and unit price.

    A line needs a product and a quantity; its price is the item price, else the product's list
    price; lines with neither are left out. unit_price is amount / quantity rounded half-up to
    cents, null when the quantity is 0.

    Lines and reviews are shuffled by sale over all shuffle partitions, for the joins and the merge
    alike. Partitions joined up by their small size in the shuffle files would have one task sort
    several million sales and lines.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prices = products.select("product_id", "list_price")
    priced = (
        lines.repartition(partitions, "sale_id")
        .join(reviews.select("sale_id").repartition(partitions, "sale_id").distinct(), "sale_id", "left_semi")
        .filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .join(prices, "product_id", "left")
        .withColumn("_price", F.coalesce(F.col("unit_price"), F.col("list_price")))
        .filter(F.col("_price").isNotNull())
    )
    merged = priced.groupBy("sale_id", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum(F.col("quantity").cast("decimal(13,0)") * F.col("_price")).cast("decimal(38,2)").alias("line_total"),
    )
    unit = F.when(
        F.col("quantity") != 0, F.round(F.try_divide(F.col("line_total"), F.col("quantity").cast("decimal(20,0)")), 2)
    ).cast("decimal(13,2)")
    return merged.withColumn("unit_price", unit).join(
        sales.select("sale_id", "customer_id", "sale_date"), "sale_id", "inner"
    )


def fact_sales(
    fact_rows: DataFrame,
    feedback: DataFrame,
    d_date: DataFrame,
    d_customer: DataFrame,
    d_product: DataFrame,
    d_feedback: DataFrame,
) -> DataFrame:
    """Join merged lines to every review of their sale and to the four dimensions.

    A sale without a review, or a missing dimension row, drops the fact row.
    """
    fb = feedback.select("sale_id", "feedback_id")
    out = (
        fact_rows.join(fb, "sale_id", "inner")
        .join(d_date.select(F.col("full_date").alias("sale_date"), "date_key"), "sale_date")
        .join(d_customer.select("customer_id", "customer_key"), "customer_id")
        .join(d_product.select("product_id", "product_key"), "product_id")
        .join(d_feedback.select("feedback_id", "feedback_key"), "feedback_id")
    )
    return out.select(
        "date_key",
        "customer_key",
        "product_key",
        "feedback_key",
        "sale_id",
        F.col("quantity").cast("bigint"),
        "unit_price",
        F.col("line_total").cast("decimal(38,2)"),
    )
