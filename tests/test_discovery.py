"""Repaired basket entries, discovered references and open orders against plain recounts."""

import re
from collections import Counter

import pytest

from bakehouse.operators import matching as m
from bakehouse.operators import references
from bakehouse.operators.references import discovered_references
from bakehouse.plans import analytics as a
from bakehouse.plans import model
from bakehouse.sources.tables import TYPED_TABLES, ShopTables
from tests.oracle import assert_matches, reference_sql

SPACE = " \t\n\r\f\x0b"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return re.sub(f"[{SPACE}]+", " ", name.strip(SPACE)).lower()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_basket_entries_get_the_nearest_product(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = ShopTables(spark, data_dir)
    products = [(plain(r.product_name), r.product_id) for r in t.products.collect()]
    baskets = {r.sale_id: r.basket for r in spark.sql("SELECT sale_id, max_by(basket, loaded_at) basket FROM {p} GROUP BY sale_id", p=t.purchases).collect()}
    unresolved = model.sale_items_from_baskets.rows(spark, data_dir).filter("product_id is null").collect()
    want, known = {}, {}
    for r in unresolved:
        text = baskets[r.sale_id].split(",")[r.entry_no].strip(SPACE)
        if not text:
            continue
        hit = re.fullmatch(rf"(?s)([0-9]+)[{SPACE}]*[xX][{SPACE}]*([^{SPACE}].*)", text)
        name = hit[2] if hit else text
        key = plain(name)
        if key not in known:
            near = [
                (edits(key, p), i) for p, i in products if abs(len(p) - len(key)) <= 2 and re.sub("[^0-9]", "", p) == re.sub("[^0-9]", "", key)
            ]
            least = min((e for e, _ in near if e <= 2), default=None)
            known[key] = least, [i for e, i in near if e == least]
        least, ids = known[key] if known[key][0] is not None else (None, [])
        want[r.sale_id, r.entry_no] = (name, int(hit[1]) if hit else None, ids[0] if len(ids) == 1 else None, len(ids), least)
    got = {(r.sale_id, r.entry_no): tuple(r)[2:] for r in a.repaired_basket_entries(spark, data_dir).collect()}
    assert got == want and any(x[2] for x in got.values())


def test_similar_names_lose_no_pair(spark):
    # Short invented names, where pieces are empty or a single letter.
    names = ["", "a", "b", "ab", "ba", "abc", "acb", "é", "1a", "a1", "abcdefgh", "bcdefghi", "abXdefYh", "aabcdefgh1", "abcdefg1"]
    left, right = (spark.createDataFrame([(n,) for n in names], f"{c} string") for c in ("name", "known_name"))
    got = {(r.name, r.known_name): r.edits for r in m.similar_names(left, right).collect()}
    digits = lambda x: re.sub("[^0-9]", "", x)
    assert got == {(x, y): edits(x, y) for x in names for y in names if edits(x, y) <= 2 and digits(x) == digits(y)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_references_equal_a_comparison_of_all_columns(spark, request, which):
    t = ShopTables(spark, request.getfixturevalue(which))
    columns = {}
    for name in TYPED_TABLES:
        table = getattr(t, name)
        rows = [tuple(r) for r in table.collect()]
        for i, (column, kind) in enumerate(table.dtypes):
            values = [r[i] for r in rows]
            different = [r[i] for r in set(rows)]
            unique = None not in values and len(set(different)) == len(different)
            columns[name, column] = kind, Counter(v for v in values if v is not None), unique
    want = set()
    for child, (kind, values, _) in columns.items():
        for parent, (other, there, unique) in columns.items():
            filled, orphans = sum(values.values()), sum(n for v, n in values.items() if v not in there)
            if child != parent and kind == other and filled and 10 * (filled - orphans) >= 9 * filled:
                want.add((*child, *parent, filled, orphans, unique))
    got = [tuple(r) for r in a.discovered_references(t.spark, t.data_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def test_repeated_rows_change_no_reference(spark):
    parent = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id int, name string")
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "ref int")
    found = {tuple(r) for r in discovered_references({"parent": parent, "child": child}).collect()}
    assert ("child", "ref", "parent", "id", 3, 0, True) in found


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_open_orders_equal_a_recount_day_by_day(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(a.open_orders_by_day(spark, data_dir), data_dir, reference_sql("open_orders_by_day"))
    early = ShopTables(spark, data_dir).purchases.filter("loaded_at < '2023-01-01'")
    days = a.h.open_orders_by_day(early).filter("day < '2022-12-31'")
    assert days.exceptAll(a.open_orders_by_day(spark, data_dir)).isEmpty()


def test_references_are_worked_out_from_few_rows(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(references, "materialize", lambda df: staged.append(df.count()) or df)
    tables = {"sales": spark.range(3000).toDF("sale_id"), "items": spark.range(6000).selectExpr("id item_id", "id div 2 sale_id")}
    found = {(r.child_table, r.child_column, r.parent_table, r.parent_column) for r in discovered_references(tables).collect()}
    assert ("items", "sale_id", "sales", "sale_id") in found
    assert staged and sum(staged) < 20


def test_only_columns_that_share_a_type_are_compared(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(references, "materialize", lambda df: staged.extend(df.collect()) or df)
    rows = [(1, "", 0.5), (1, "", 0.5), (2, None, 1.5), (None, "é", 2.5), (None, None, 3.5)]
    tables = {
        "items": spark.createDataFrame(rows, "ref int, note string, weight double"),
        "kinds": spark.createDataFrame([(1, ""), (2, "É"), (3, "")], "id int, name string"),
        "days": spark.sql("SELECT DATE'2024-01-01' AS day UNION ALL SELECT NULL"),
    }
    found = {tuple(r) for r in discovered_references(tables).collect()}
    assert found == {("items", "ref", "kinds", "id", 3, 0, True)}
    # Different values of the four columns of numbers and texts, missing ones included; weights and days are left out.
    assert sum(r["values"] for r in staged) == 3 + 3 + 3 + 2
    # Without two columns of one type there is nothing to refer to.
    assert discovered_references({"days": tables["days"]}).isEmpty()


def test_different_rows_are_counted_once(spark, tmp_path):
    spark.range(9).selectExpr("id", "id div 2 as ref").write.parquet(f"{tmp_path}/rows")
    found = discovered_references({"rows": spark.read.parquet(f"{tmp_path}/rows")})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert [tuple(r) for r in found.collect()] == [("rows", "ref", "rows", "id", 9, 0, True)]


def test_baskets_are_read_once_for_names_and_entries(spark, tmp_path):
    # Invented baskets: misspelt, doubled, without a name, blank or missing.
    baskets = [(1, "2X Pao,3x  PÃO , ,,2X Pão"), (2, None), (3, ""), (4, "4X,pao"), (4, "4X,pao"), (None, "1xbolo 2")]
    sales = spark.createDataFrame([(sale, "2024-01-01", basket) for sale, basket in baskets], "sale_id long, loaded_at string, basket string")
    sales.write.parquet(f"{tmp_path}/sales")
    products = spark.createDataFrame([(1, "Pão"), (2, "Bolo 1"), (3, None)], "product_id long, product_name string")
    found = m.repaired_basket_entries(spark.read.parquet(f"{tmp_path}/sales"), products)
    assert set(map(tuple, found.collect())) == {
        (1, 0, "Pao", 2, 1, 1, 1), (1, 1, "PÃO", 3, 1, 1, 0), (4, 0, "4X", None, None, 0, None), (4, 1, "pao", None, 1, 1, 1),
        (None, 0, "bolo 2", 1, None, 0, None),
    }
    assert found.count() == 5
    assert not [path for path in found.inputFiles() if str(tmp_path) in path]
