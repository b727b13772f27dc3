"""Parquet tables of the shop, one file or folder per table under a data folder.

Reading is lazy: Spark prunes columns and pushes filters into the Parquet scan, so callers
select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The shop's raw tables, as their loaders receive them.
SHOP_TABLES = (
    "product_kinds",
    "products",
    "providers",
    "ingredient_sources",
    "recipe_links",
    "name_genders",
    "shoppers",
    "purchases",
    "purchase_lines",
    "reviews",
    "dump_lines",
    "sheet_rows",
)
# Those with typed columns; the others hold text yet to be parsed.
TYPED_TABLES = SHOP_TABLES[:10]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class ShopTables:
    """Lazy accessor for the shop tables under one folder: ``ShopTables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHOP_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
