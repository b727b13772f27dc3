"""The shop's eleven normalised tables, built from typed sheet-shaped DataFrames.

Each function takes the typed rows of one workbook sheet (or the tables already derived from
them) and returns a table of the relational model. Generated ids use ``assign_keys`` over all
of a row's columns, so repeated rows take consecutive ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.functions.text import status_key
from bakehouse.operators.cleaning import (
    DEFAULT_CITY,
    DEFAULT_NUMBER,
    DEFAULT_POSTAL_CODE,
    DEFAULT_STATE,
    explode_basket,
    fill_together,
    infer_gender,
    resolve_products,
)
from bakehouse.operators.keys import apply_defaults, assign_keys
from bakehouse.operators.sales import current_sales

ADDRESS_COLUMNS = [
    ("address_id", "bigint"),
    ("customer_id", "bigint"),
    ("street", "string"),
    ("number", "string"),
    ("complement", "string"),
    ("district", "string"),
    ("city", "string"),
    ("state", "string"),
    ("postal_code", "string"),
]


def customers(sheet: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per customer id, gender inferred from the first name.

    When a customer's rows disagree, name and tax id come from the row with the least
    (name, tax_id), nulls last, in binary order; birth_date is the least known one.
    """
    pick = F.min_by(
        F.struct("name", "tax_id"),
        F.struct(F.col("name").isNull(), F.col("name"), F.col("tax_id").isNull(), F.col("tax_id")),
    )
    per_customer = sheet.groupBy("customer_id").agg(pick.alias("_p"), F.min("birth_date").alias("birth_date"))
    flat = per_customer.select("customer_id", "_p.name", "_p.tax_id", "birth_date")
    return infer_gender(flat, "name", lexicon).select("customer_id", "name", "tax_id", "gender", "birth_date")


# Address ids number addresses in this order.
ADDRESS_ORDER = ["customer_id", "street", "number", "complement", "district", "city", "state", "postal_code"]


def repaired_addresses(sheet: DataFrame) -> DataFrame:
    """Address columns of the customer sheet; an incomplete location becomes the shop's default."""
    return fill_together(
        sheet.select(*ADDRESS_ORDER),
        {"city": DEFAULT_CITY, "state": DEFAULT_STATE, "postal_code": DEFAULT_POSTAL_CODE},
    )


def customer_addresses(sheet: DataFrame) -> DataFrame:
    """One row per sheet row, repaired, numbered in address order (copies consecutively)."""
    keyed = assign_keys(repaired_addresses(sheet), "address_id", ADDRESS_ORDER)
    return keyed.select(*[c for c, _ in ADDRESS_COLUMNS])


def first_addresses(sheet: DataFrame) -> DataFrame:
    """City and state of each customer's first address (the one with the lowest address id).

    Address ids follow ``ADDRESS_ORDER`` with the customer id first, so the first address is the
    least (street, number, ...) tuple of the customer's rows, nulls first: one aggregation, no
    numbering needed.
    """
    rest = ADDRESS_ORDER[1:]
    order = F.struct(*[x for c in rest for x in (F.col(c).isNotNull().alias(f"_{c}_set"), F.col(c))])
    pick = F.min_by(F.struct("city", "state"), order)
    return (
        repaired_addresses(sheet)
        .groupBy("customer_id")
        .agg(pick.alias("_a"))
        .select("customer_id", "_a.city", "_a.state")
    )


def suppliers(sheet: DataFrame) -> DataFrame:
    """Supplier rows as written; a missing city or state becomes Recife, PE."""
    repaired = fill_together(sheet, {"city": DEFAULT_CITY, "state": DEFAULT_STATE})
    return repaired.select("supplier_id", "legal_name", "trade_name", "tax_id", "city", "state")


def supplier_addresses(sheet: DataFrame) -> DataFrame:
    """Supplier addresses: the sheet has no number or complement, so number takes ``s/n``."""
    repaired = fill_together(sheet, {"city": DEFAULT_CITY, "state": DEFAULT_STATE})
    shaped = apply_defaults(
        repaired.select("supplier_id", "street", "district", "city", "state", "postal_code"),
        [(c, t) for c, t in ADDRESS_COLUMNS if c not in ("address_id", "customer_id")]
        + [("supplier_id", "bigint")],
        {"number": DEFAULT_NUMBER},
    )
    keyed = assign_keys(shaped, "address_id", ["supplier_id", "street", "district", "postal_code"])
    return keyed.select(
        "address_id", "supplier_id", "street", "number", "complement", "district", "city", "state", "postal_code"
    )


def ingredients(sheet: DataFrame) -> DataFrame:
    """One row per ingredient id; the least known name; stock unknown."""
    return sheet.groupBy("ingredient_id").agg(
        F.min("ingredient_name").alias("ingredient_name"), F.lit(None).cast("int").alias("stock")
    )


def supplier_ingredients(sheet: DataFrame) -> DataFrame:
    """Supplier-ingredient pairs, repeated pairs kept."""
    return sheet.select("supplier_id", "ingredient_id")


def product_types(sheet: DataFrame) -> DataFrame:
    return sheet.select(F.col("product_type_id").cast("bigint"), "type_name")


def products(sheet: DataFrame) -> DataFrame:
    return sheet.select(
        F.col("product_id").cast("bigint"),
        F.col("product_type_id").cast("bigint"),
        "product_name",
        F.col("list_price").cast("decimal(13,2)"),
        F.col("stock").cast("int"),
    )


def sales(sheet: DataFrame, version_col: str = "loaded_at") -> DataFrame:
    """One row per sale id (its latest version) with the normalised status."""
    cur = current_sales(sheet, ("customer_id", "status", "sale_date"), version_col)
    return cur.select("sale_id", "customer_id", status_key("status").alias("status"), "sale_date")


def feedback(sheet: DataFrame) -> DataFrame:
    """Every review row with a generated feedback id (ascending sale, rating, comment)."""
    keyed = assign_keys(sheet.select("sale_id", "rating", "comment"), "feedback_id", ["sale_id", "rating", "comment"])
    return keyed.select("feedback_id", "sale_id", "rating", "comment")


def feedback_ids(sheet: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The reviews of ``sheet`` that ``existing`` lacks, with ids that never change once given.

    ``review`` identifies a review by its sale, rating, comment and, among equal ones, its number.
    Without ``existing`` the ids are those of ``feedback``.
    """
    columns = ["sale_id", "rating", "comment"]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(1)))
    numbered = sheet.select(*columns).withColumn("copy", copy)
    # As JSON with nulls kept, so that missing values match each other.
    named = numbered.withColumn("review", F.to_json(F.struct(*columns, "copy"), {"ignoreNullFields": "false"}))
    return assign_keys(
        named, "feedback_id", [*columns, "copy"], existing=existing, natural_key=["review"], distinct_rows=True
    ).select("feedback_id", *columns, "review")


def sale_items(sales_sheet: DataFrame, products_table: DataFrame, version_col: str = "loaded_at") -> DataFrame:
    """One item row per basket entry of each current sale, product found by exact name."""
    cur = current_sales(sales_sheet, ("basket",), version_col).select("sale_id", "basket")
    items = explode_basket(cur, "basket")
    resolved = resolve_products(items, products_table.select("product_id", "product_name"))
    return resolved.select("sale_id", "entry_no", "item_name", "product_id", "quantity")
