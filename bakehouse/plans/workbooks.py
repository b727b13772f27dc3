"""Workbook uploads to the shop's normalised tables.

``sheet_rows`` holds the cells of every uploaded workbook (seven sheets in the shop's order:
product types, products, ingredients, suppliers, customers, sales, feedback). The load finds
each sheet's header, quarantines workbooks with a sheet lacking one, types the data rows by
header name and builds the eleven relational tables. Catalogue ids repeat in every workbook; a
repeated id keeps the rows of the least workbook path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.operators import normalize as n
from bakehouse.plans.tables import write_tables
from bakehouse.plans.warehouse import build_from_tables, resolved_facts
from bakehouse.sources import workbook as wb
from bakehouse.sources.catalog import create_tables, location_for
from bakehouse.sources.tables import ShopTables
from bakehouse.session import materialize

# Sheet position -> {header name: (column, type)}; header names are the shop's, misspelling included.
SHEET_COLUMNS: dict[int, dict[str, tuple[str, str]]] = {
    0: {"id_tipo_produto": ("product_type_id", "bigint"), "descricao": ("type_name", "string")},
    1: {
        "id_produto": ("product_id", "bigint"),
        "id_tipo_produto": ("product_type_id", "bigint"),
        "descricao": ("product_name", "string"),
        "preco_uniatrio": ("list_price", "decimal(13,2)"),
        "estoque": ("stock", "int"),
    },
    2: {
        "id_ingrediente": ("ingredient_id", "bigint"),
        "ingrediente": ("ingredient_name", "string"),
        "id_fornecedor": ("supplier_id", "bigint"),
    },
    3: {
        "id_fornecedor": ("supplier_id", "bigint"),
        "razao_social": ("legal_name", "string"),
        "nome_fantasia": ("trade_name", "string"),
        "cnpj": ("tax_id", "string"),
        "rua": ("street", "string"),
        "bairro": ("district", "string"),
        "cidade": ("city", "string"),
        "uf": ("state", "string"),
        "cep": ("postal_code", "string"),
    },
    4: {
        "id_cliente": ("customer_id", "bigint"),
        "nome": ("name", "string"),
        "cpf": ("tax_id", "string"),
        "data_nascimento": ("birth_date", "date"),
        "rua": ("street", "string"),
        "numero": ("number", "string"),
        "complemento": ("complement", "string"),
        "bairro": ("district", "string"),
        "cidade": ("city", "string"),
        "uf": ("state", "string"),
        "cep": ("postal_code", "string"),
    },
    5: {
        "id_venda": ("sale_id", "bigint"),
        "id_cliente": ("customer_id", "bigint"),
        "status": ("status", "string"),
        "data_venda": ("sale_date", "date"),
        "itens vendidos": ("basket", "string"),
    },
    6: {"idvenda": ("sale_id", "bigint"), "nota": ("rating", "int"), "comentario": ("comment", "string")},
}

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of the folder; rows equal in (workbook, sheet_index, row_index) are copies."""
    return ShopTables(spark, data_dir).sheet_rows.dropDuplicates(["workbook", "sheet_index", "row_index"])


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.header_rows(_cells(spark, data_dir))


def sheet_header_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.header_errors(_cells(spark, data_dir))


def first_workbook(df: DataFrame, id_col: str) -> DataFrame:
    """Rows of each id from the least workbook path holding it, and all rows without an id."""
    firsts = df.groupBy(F.col(id_col).alias("_id")).agg(F.min("workbook").alias("_first"))
    own = firsts.filter(F.col("_id").isNotNull())
    known = df.join(own, (df[id_col] == own["_id"]) & (df["workbook"] == own["_first"]), "left_semi")
    return known.unionByName(df.filter(F.col(id_col).isNull()))


def normalised_tables(rows: DataFrame, lexicon: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eleven tables from cell rows, and the quarantined sheets (workbook, sheet_index, sheet_name)."""
    # Headers and the quarantine list are one row per sheet; the data rows are the table once.
    # Materialising them keeps every table's plan short instead of repeating header detection.
    headers = wb.header_rows(rows).transform(materialize)
    quarantined = wb.header_errors(rows, headers).transform(materialize)
    good = rows.join(quarantined.select("workbook").distinct(), "workbook", "left_anti")
    data = wb.data_rows(good, headers).transform(materialize)
    sheet = {i: wb.typed_sheet(data, i, cols) for i, cols in SHEET_COLUMNS.items()}

    products_sheet = first_workbook(sheet[1], "product_id")
    ingredient_sheet = first_workbook(sheet[2], "ingredient_id")
    supplier_sheet = first_workbook(sheet[3], "supplier_id")
    customer_sheet = first_workbook(sheet[4], "customer_id")
    sales_sheet = first_workbook(sheet[5], "sale_id")
    products = n.products(products_sheet)
    tables = {
        "product_types": n.product_types(first_workbook(sheet[0], "product_type_id")),
        "products": products,
        "ingredients": n.ingredients(ingredient_sheet),
        "suppliers": n.suppliers(supplier_sheet),
        "supplier_addresses": n.supplier_addresses(supplier_sheet),
        "supplier_ingredients": n.supplier_ingredients(ingredient_sheet),
        "customers": n.customers(customer_sheet, lexicon),
        "customer_addresses": n.customer_addresses(customer_sheet),
        # Within one workbook the lower row of a repeated sale id is the later entry.
        "sales": n.sales(sales_sheet, version_col="row_index"),
        "feedback": n.feedback(first_workbook(sheet[6], "sale_id")),
        "sale_items": n.sale_items(sales_sheet, products, version_col="row_index"),
    }
    return tables, quarantined


def load_workbooks(rows: DataFrame, lexicon: DataFrame, target: str, stop_on_violation: bool = False) -> DataFrame:
    """Write the eleven tables, the quarantine list and the load's violations; return row counts.

    Uploads are expected to break rules (for example basket entries naming no catalogue product, or
    an id repeated inside one sheet), so violations are listed in ``load_violations`` for follow-up
    unless ``stop_on_violation`` is set. Workbooks missing a header are kept out entirely and listed
    in ``quarantine``.
    """
    tables, quarantined = normalised_tables(rows, lexicon)
    counts = write_tables(tables, target, stop_on_violation)
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    return counts


def workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole workbook job over the folder's ``sheet_rows`` and first-name lexicon."""
    t = ShopTables(spark, data_dir)
    return load_workbooks(_cells(spark, data_dir), t.name_genders, location_for(spark, "workbooks", data_dir))


def workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's workbooks, build the star from the tables this wrote, and return its facts.

    The star fills tables of a catalog database, so users can query it by name.
    """
    t = ShopTables(spark, data_dir)
    tables, star = location_for(spark, "workbook_tables", data_dir), location_for(spark, "workbook_star", data_dir)
    load_workbooks(_cells(spark, data_dir), t.name_genders, tables)
    database = f"bakehouse_workbooks_{star.rsplit('-', 1)[-1]}"
    create_tables(spark, database, star)
    build_from_tables(spark, tables, star)
    for table in spark.catalog.listTables(database):
        spark.catalog.refreshTable(f"{database}.{table.name}")
    return resolved_facts(spark, star)
