"""Where jobs write their tables, and catalog registration of the model's tables.

Job output goes under the session's ``spark.sql.warehouse.dir`` (shared storage on a
cluster), in a folder named for the job and a digest of its input location, so rerunning a job
on the same inputs finds and extends its own earlier output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    return path[len("file:"):] if path.startswith("file:") else path


def location_for(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark).rstrip('/')}/bakehouse/{job}-{digest}"


def read_if_exists(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder without data files holds a table that was never written to.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# Column definitions of the relational model, as Spark DDL.
NORMALISED_SCHEMAS = {
    "customers": "customer_id BIGINT, name STRING, tax_id STRING, gender STRING, birth_date DATE",
    "customer_addresses": "address_id BIGINT, customer_id BIGINT, street STRING, number STRING, complement STRING, "
    "district STRING, city STRING, state STRING, postal_code STRING",
    "suppliers": "supplier_id BIGINT, legal_name STRING, trade_name STRING, tax_id STRING, city STRING, state STRING",
    "supplier_addresses": "address_id BIGINT, supplier_id BIGINT, street STRING, number STRING, complement STRING, "
    "district STRING, city STRING, state STRING, postal_code STRING",
    "ingredients": "ingredient_id BIGINT, ingredient_name STRING, stock INT",
    "supplier_ingredients": "supplier_id BIGINT, ingredient_id BIGINT",
    "product_types": "product_type_id BIGINT, type_name STRING",
    "products": "product_id BIGINT, product_type_id BIGINT, product_name STRING, list_price DECIMAL(13,2), stock INT",
    "product_ingredients": "product_id BIGINT, ingredient_id BIGINT",
    "sales": "sale_id BIGINT, customer_id BIGINT, status STRING, sale_date DATE",
    "sale_items": "sale_id BIGINT, entry_no INT, item_name STRING, product_id BIGINT, quantity INT",
    "feedback": "feedback_id BIGINT, sale_id BIGINT, rating INT, comment STRING",
}

# Column definitions of the star schema, as Spark DDL.
STAR_SCHEMAS = {
    "dim_date": "date_key BIGINT, full_date DATE, day INT, month INT, year INT, month_name STRING, "
    "weekday_name STRING, quarter INT",
    "dim_customer": "customer_key BIGINT, customer_id BIGINT, name STRING, tax_id STRING, gender STRING, "
    "birth_date DATE, city STRING, state STRING",
    "dim_product": "product_key BIGINT, product_id BIGINT, product_name STRING, type_name STRING, "
    "current_price DECIMAL(13,2)",
    "dim_ingredient": "ingredient_key BIGINT, ingredient_id BIGINT, ingredient_name STRING",
    "dim_supplier": "supplier_key BIGINT, supplier_id BIGINT, legal_name STRING, trade_name STRING, tax_id STRING, "
    "city STRING, state STRING",
    "dim_feedback": "feedback_key BIGINT, feedback_id BIGINT, rating INT, comment STRING",
    "bridge_product_ingredient": "product_key BIGINT, ingredient_key BIGINT",
    "bridge_ingredient_supplier": "ingredient_key BIGINT, supplier_key BIGINT",
    "fact_sales": "date_key BIGINT, customer_key BIGINT, product_key BIGINT, feedback_key BIGINT, sale_id BIGINT, "
    "quantity BIGINT, unit_price DECIMAL(13,2), line_total DECIMAL(38,2)",
}


def create_tables(
    spark: SparkSession, database: str, location: str, model: str = "star", replace: bool = False
) -> list[str]:
    """Create the model's empty Parquet tables in ``database`` (files under ``location``).

    Existing tables are kept unless ``replace`` is set; returns the tables created.
    """
    schemas = {"star": STAR_SCHEMAS, "normalised": NORMALISED_SCHEMAS}[model]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, ddl in schemas.items():
        full = f"`{database}`.`{name}`"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
            # Dropping a table with a location keeps its rows; an empty write replaces them.
            spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{location.rstrip('/')}/{name}")
        elif spark.catalog.tableExists(f"{database}.{name}"):
            continue
        spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet LOCATION '{location.rstrip('/')}/{name}'")
        created.append(name)
    return created
