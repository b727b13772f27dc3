"""Loading the shop's twelve normalised tables under its schema's rules.

A row that breaks a rule is kept out of its table and written to the quarantine instead, with the
rules it breaks. Parents are loaded before their children, which are checked against the parents'
loaded rows, so whatever depends on a quarantined row is quarantined as well.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.functions.text import STATUS_DOMAIN
from bakehouse.plans.tables import tables_from_sheets
from bakehouse.session import in_parallel, materialize
from bakehouse.sources.catalog import location_for
from bakehouse.sources.tables import ShopTables

# Parents before children.
LEVELS = [
    ["product_types", "ingredients", "suppliers", "customers"],
    ["products", "supplier_addresses", "supplier_ingredients", "customer_addresses", "sales"],
    ["product_ingredients", "feedback", "sale_items"],
]

# Per table: the id columns that must name a loaded row, and the table that has it.
PARENTS = {
    "products": {"product_type_id": "product_types"},
    "supplier_addresses": {"supplier_id": "suppliers"},
    "supplier_ingredients": {"supplier_id": "suppliers", "ingredient_id": "ingredients"},
    "customer_addresses": {"customer_id": "customers"},
    "sales": {"customer_id": "customers"},
    "product_ingredients": {"product_id": "products", "ingredient_id": "ingredients"},
    "feedback": {"sale_id": "sales"},
    "sale_items": {"sale_id": "sales", "product_id": "products"},
}

REQUIRED = {
    "customers": ["name", "tax_id"],
    "products": ["list_price"],
    "sales": ["sale_date"],
    "sale_items": ["quantity"],
    "feedback": ["rating", "comment"],
}

# Longest text of a column, in characters; a table's own limit comes first.
LIMITS = {
    "product_name": 80,
    "comment": 80,
    "name": 60,
    "street": 60,
    "complement": 60,
    "district": 60,
    "ingredient_name": 60,
    "type_name": 60,
    "legal_name": 50,
    "city": 40,
    "trade_name": 30,
    "number": 10,
    "postal_code": 10,
    "state": 2,
}
TABLE_LIMITS = {"customers": {"tax_id": 11}, "suppliers": {"tax_id": 18}}


def row_rules(name: str, df: DataFrame) -> dict[str, Column]:
    """Conditions on a row alone that keep it out of the table, by name."""
    rules = {f"{c} is missing": F.col(c).isNull() for c in REQUIRED.get(name, [])}
    if name == "sales":
        rules["status is unknown"] = ~F.col("status").isin(*STATUS_DOMAIN)
    limits = LIMITS | TABLE_LIMITS.get(name, {})
    rules |= {f"{c} is too long": F.length(c) > limits[c] for c in df.columns if c in limits}
    return rules


def checked(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of a table with ``broken_rules``, the names of the rules that each one breaks.

    ``parents`` has the loaded rows of each table that this one refers to.
    """
    rules, columns = row_rules(name, df), df.columns
    for column, parent in PARENTS.get(name, {}).items():
        ids = parents[parent].select(F.col(column).alias(f"_{column}")).distinct()
        df = df.join(ids, F.col(column) == F.col(f"_{column}"), "left")
        rules[f"{column} has no row in {parent}"] = F.col(f"_{column}").isNull()
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(text)) for text, rule in rules.items()]))
    return df.select(*columns, (broken if rules else F.array().cast("array<string>")).alias("broken_rules"))


def load_valid_rows(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the twelve tables and the quarantine under ``target``; return both counts per table.

    A quarantined row is kept as JSON. Loading the same rows again replaces them.
    """
    spark = tables["sales"].sparkSession

    def load(name: str) -> None:
        parents = {p: spark.read.parquet(f"{target}/{p}") for p in PARENTS.get(name, {}).values()}
        rows = materialize(checked(name, tables[name], parents))
        good = F.size("broken_rules") == 0
        rows.filter(good).drop("broken_rules").write.mode("overwrite").parquet(f"{target}/{name}")
        row = F.to_json(F.struct(*tables[name].columns), {"ignoreNullFields": "false"})
        rows.filter(~good).select("broken_rules", row.alias("row")).write.mode("overwrite").parquet(
            f"{target}/quarantine/table_name={name}"
        )

    for level in LEVELS:
        in_parallel({name: partial(load, name) for name in level})
    counts = []
    for name in (name for level in LEVELS for name in level):
        loaded = spark.read.parquet(f"{target}/{name}").select(F.lit(1).alias("loaded"), F.lit(0).alias("quarantined"))
        kept_out = spark.read.parquet(f"{target}/quarantine/table_name={name}").select(F.lit(0), F.lit(1))
        both = loaded.union(kept_out).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in loaded.columns])
        counts.append(both.select(F.lit(name).alias("table_name"), "loaded", "quarantined"))
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


# What the load reports each table as, where that differs from the table's folder.
REPORT_NAMES = {
    "customers": "customers_table",
    "suppliers": "suppliers_table",
    "ingredients": "ingredients_table",
    "product_types": "product_types_table",
    "products": "products_table",
    "sales": "sales_table",
    "sale_items": "sale_items_from_baskets",
    "feedback": "feedback_table",
}


def normalised_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's typed sheets and recipe links; rows loaded and quarantined per table."""
    t = ShopTables(spark, data_dir)
    tables = tables_from_sheets(t) | {"product_ingredients": t.recipe_links.select("product_id", "ingredient_id")}
    counts = load_valid_rows(tables, location_for(spark, "valid_tables", data_dir))
    return counts.replace(REPORT_NAMES, subset=["table_name"])
