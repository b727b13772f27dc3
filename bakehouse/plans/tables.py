"""Loading the shop's eleven normalised tables: all checks first, then parents before children."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.operators import constraints as k
from bakehouse.operators import normalize as n
from bakehouse.session import in_parallel, staged_table
from bakehouse.sources.catalog import location_for
from bakehouse.sources.tables import ShopTables

# Tables in write order: parents before children.
TABLE_ORDER = [
    "product_types",
    "products",
    "ingredients",
    "suppliers",
    "supplier_addresses",
    "supplier_ingredients",
    "customers",
    "customer_addresses",
    "sales",
    "feedback",
    "sale_items",
]

# Write levels: every table's parents are in an earlier level.
WRITE_LEVELS = [
    ["product_types", "ingredients", "suppliers", "customers"],
    ["products", "supplier_addresses", "supplier_ingredients", "customer_addresses", "sales"],
    ["feedback", "sale_items"],
]

_KEYS = {
    "product_types": "product_type_id",
    "products": "product_id",
    "ingredients": "ingredient_id",
    "suppliers": "supplier_id",
    "supplier_addresses": "address_id",
    "customers": "customer_id",
    "customer_addresses": "address_id",
    "sales": "sale_id",
    "feedback": "feedback_id",
}

_REFERENCES = [
    k.Reference("products", "product_type_id", "product_types", "product_type_id"),
    k.Reference("supplier_addresses", "supplier_id", "suppliers", "supplier_id"),
    k.Reference("supplier_ingredients", "supplier_id", "suppliers", "supplier_id"),
    k.Reference("supplier_ingredients", "ingredient_id", "ingredients", "ingredient_id"),
    k.Reference("customer_addresses", "customer_id", "customers", "customer_id"),
    k.Reference("sales", "customer_id", "customers", "customer_id"),
    k.Reference("feedback", "sale_id", "sales", "sale_id"),
    k.Reference("sale_items", "sale_id", "sales", "sale_id"),
    k.Reference("sale_items", "product_id", "products", "product_id"),
]


class TableViolation(RuntimeError):
    """Raised when tables would break a rule; nothing has been written."""


def column_rules() -> dict[str, tuple[str, dict[str, Column]]]:
    """Per table: the column that names a row, and conditions that no row may meet."""
    return {
        "products": ("product_id", {"name_too_long": k.too_long("product_name", 80), "price_missing": F.col("list_price").isNull()}),
        "suppliers": (
            "supplier_id",
            {"legal_name_too_long": k.too_long("legal_name", 50), "trade_name_too_long": k.too_long("trade_name", 30)},
        ),
        "customers": ("customer_id", {"name_missing": F.col("name").isNull(), "name_too_long": k.too_long("name", 60)}),
        "sales": ("sale_id", {"date_missing": F.col("sale_date").isNull()}),
    }


def load_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary keys, orphan references and broken column rules of the tables, in one report."""
    dup = k.check_primary_keys({name: (staged[name], key) for name, key in _KEYS.items()}).select(
        F.lit("duplicate_key").alias("kind"),
        "table_name",
        F.col("key_column").alias("column_name"),
        F.col("key_value").alias("value"),
        F.col("occurrences").alias("rows"),
    )
    orphan = k.check_references(staged, _REFERENCES).select(
        F.lit("orphan_reference").alias("kind"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        F.col("value").cast("string").alias("value"),
        "rows",
    )
    rules = k.check_columns([(staged[name], name, key, rules) for name, (key, rules) in column_rules().items()]).select(
        F.lit("column_rule").alias("kind"),
        "table_name",
        F.col("rule").alias("column_name"),
        F.col("row_key").alias("value"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    return dup.unionByName(orphan).unionByName(rules)


def write_tables(tables: dict[str, DataFrame], target: str, stop_on_violation: bool = True) -> DataFrame:
    """Write the eleven tables under ``target`` and return their row counts.

    Every table is computed once and checked before anything is written. By default a violation
    stops the load; otherwise all are listed in ``load_violations`` beside the tables.
    """
    staged = in_parallel({name: partial(staged_table, df, name) for name, df in tables.items()})
    # Every rule has its own tasks, mostly without a finding: the few rows found are brought together.
    violations = staged_table(load_violations(staged).repartition("table_name", "column_name", "value"), "violations")
    if stop_on_violation and not violations.isEmpty():
        raise TableViolation(f"tables not written: {violations.limit(20).collect()}")
    violations.write.mode("overwrite").parquet(f"{target}/load_violations")

    def write(name: str) -> None:
        staged[name].write.mode("overwrite").parquet(f"{target}/{name}")

    # Parents before children: each level is written once the previous one is complete.
    for level in WRITE_LEVELS:
        in_parallel({name: partial(write, name) for name in level})
    counts = [staged[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in TABLE_ORDER]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


def tables_from_sheets(t: ShopTables) -> dict[str, DataFrame]:
    """The eleven tables from the shop's typed sheets."""
    products = n.products(t.products)
    return {
        "product_types": n.product_types(t.product_kinds),
        "products": products,
        "ingredients": n.ingredients(t.ingredient_sources),
        "suppliers": n.suppliers(t.providers),
        "supplier_addresses": n.supplier_addresses(t.providers),
        "supplier_ingredients": n.supplier_ingredients(t.ingredient_sources),
        "customers": n.customers(t.shoppers, t.name_genders),
        "customer_addresses": n.customer_addresses(t.shoppers),
        "sales": n.sales(t.purchases),
        "feedback": n.feedback(t.reviews),
        "sale_items": n.sale_items(t.purchases, products),
    }


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all normalised tables of a folder's typed sheets, with a list of the rules they break."""
    target = location_for(spark, "tables", data_dir)
    return write_tables(tables_from_sheets(ShopTables(spark, data_dir)), target, stop_on_violation=False)
