"""Workbook headers and the whole-workbook load."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Row

from bakehouse.plans.tables import TABLE_ORDER
from bakehouse.plans import workbooks as p
from bakehouse.sources.workbook import CELL_SCHEMA
from tests.oracle import assert_matches, reference_sql


@pytest.mark.parametrize("name", ["sheet_headers", "sheet_header_errors"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_headers_match_reference(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(getattr(p, name)(spark, data_dir), data_dir, reference_sql(name))


def _sheet(workbook, index, name, rows):
    return [(workbook, index, name, i, cells) for i, cells in enumerate(rows)]


def _workbook(path, customer_header="id_cliente", sales_rows=None):
    """Cells of one workbook; the names, tax ids and sales are made up for the test."""
    title = ["Relatório"]  # title rows above the header, as the shop's exports have
    rows = []
    rows += _sheet(path, 0, "tipos", [title, [], ["id_tipo_produto", "descricao"], ["1", "Clássico"]])
    rows += _sheet(path, 1, "produtos", [title, [], [], ["id_produto", "id_tipo_produto", "descricao", "preco_uniatrio"],
                                         ["1.0", "1", "Oat", "10.5"], ["2", "1", "Cocoa", "25"], [""]])
    rows += _sheet(path, 2, "ingredientes", [["id_ingrediente", "ingrediente", "id_fornecedor"], ["1", "Aveia", "1"], ["1", "Aveia", "1"]])
    rows += _sheet(path, 3, "fornecedores", [["id_fornecedor", "razao_social", "nome_fantasia", "cnpj", "cidade", "uf"],
                                             ["1", "Forn Ltda", "Forn", "00.000.000/0001-00", "", "PE"]])
    rows += _sheet(path, 4, "clientes", [[customer_header, "nome", "cpf", "rua", "numero", "complemento", "bairro", "cidade", "uf", "cep"],
                                         ["10", " Joana Lima", "12345678901", "Rua A", "1", "", "Centro", "Natal", "RN", ""]])
    rows += _sheet(path, 5, "vendas", sales_rows or [["id_venda", "id_cliente", "status", "data_venda", "itens vendidos"],
                                                     ["100", "10.0", " faturado ", "45292", "2X Oat, 10XCocoa, 1x Oat"]])
    rows += _sheet(path, 6, "feedback", [["idvenda", "nota", "comentario"], ["100", "5", "Ótimo"], ["100", "5", "Ótimo"]])
    return rows


def test_workbook_load_builds_tables_and_quarantines(spark):
    rows = _workbook("b/second.xlsx") + _workbook("a/first.xlsx") + _workbook("c/broken.xlsx", customer_header="ID_cliente")
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    lexicon = spark.createDataFrame([("joana", "feminino")], "first_name string, gender string")
    target = tempfile.mkdtemp(prefix="workbooks-")
    counts = {r.table_name: r.rows for r in p.load_workbooks(cells, lexicon, target).collect()}
    assert list(counts) == TABLE_ORDER
    # Catalogue ids repeat in both good workbooks; each keeps one workbook's rows.
    assert counts["products"] == 2 and counts["product_types"] == 1
    assert counts["supplier_ingredients"] == 2  # repeated pairs of one sheet stay
    assert counts["sale_items"] == 3 and counts["feedback"] == 2
    q = spark.read.parquet(f"{target}/quarantine").collect()
    assert [(r.workbook, r.sheet_index) for r in q] == [("c/broken.xlsx", 4)]
    sales = spark.read.parquet(f"{target}/sales").collect()
    assert sales == [Row(sale_id=100, customer_id=10, status="FATURADO", sale_date=dt.date(2024, 1, 1))]
    products = {r.product_id: r.list_price for r in spark.read.parquet(f"{target}/products").collect()}
    assert str(products[1]) == "10.50" and str(products[2]) == "25.00"
    items = sorted((r.entry_no, r.item_name, r.product_id, r.quantity) for r in spark.read.parquet(f"{target}/sale_items").collect())
    assert items == [(0, "Oat", 1, 2), (1, "Cocoa", 2, 10), (2, "", None, None)]
    cust = spark.read.parquet(f"{target}/customers").collect()
    assert [(c.customer_id, c.gender) for c in cust] == [(10, "feminino")]
    addr = spark.read.parquet(f"{target}/customer_addresses").collect()
    assert [(a.city, a.state, a.postal_code) for a in addr] == [("Recife", "PE", "00000-000")]
    supp = spark.read.parquet(f"{target}/suppliers").collect()
    assert [(s.city, s.state) for s in supp] == [("Recife", "PE")]


def test_duplicate_ids_inside_a_sheet_are_reported_not_fatal(spark):
    rows = _workbook("a/first.xlsx")
    # The same product id twice on one product sheet, with different names.
    rows += [("a/first.xlsx", 1, "produtos", 7, ["1", "1", "Oat Bar", "11"])]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    lexicon = spark.createDataFrame([("joana", "feminino")], "first_name string, gender string")
    target = tempfile.mkdtemp(prefix="workbooks-")
    counts = {r.table_name: r.rows for r in p.load_workbooks(cells, lexicon, target).collect()}
    assert counts["products"] == 3
    found = [(r.kind, r.table_name, r.value, r.rows) for r in spark.read.parquet(f"{target}/load_violations").collect()]
    assert ("duplicate_key", "products", "1", 2) in found
    assert any(kind == "orphan_reference" and table == "sale_items" for kind, table, _, _ in found) is False
