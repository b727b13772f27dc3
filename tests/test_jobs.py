"""Whole jobs: warehouse build, dump load and report suite."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bakehouse.plans import model, suite, tables
from bakehouse.plans import warehouse as wh
from bakehouse.plans import workbooks as wb
from bakehouse.sources.tables import ShopTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sorted(rows):
    return sorted(rows, key=str)


def test_warehouse_build_matches_queries_and_rerun_adds_nothing(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="star-")
    first = dict(_rows(wh.build_warehouse(ShopTables(spark, odd_dir), target)))
    second = dict(_rows(wh.build_warehouse(ShopTables(spark, odd_dir), target)))
    assert first == second
    for name in ("dim_date", "dim_product", "fact_sales", "bridge_product_ingredient"):
        stored = spark.read.parquet(f"{target}/{name}")
        expected = getattr(model, name)(spark, odd_dir)
        assert _rows(stored.select(*expected.columns)) == _rows(expected)


def test_warehouse_build_stops_before_writing_on_violation(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="star-")
    # A stored date dimension holding one key twice: the next load must refuse to write.
    bad = model.dim_date(spark, odd_dir).limit(2).withColumn("date_key", F.lit(1).cast("bigint"))
    bad.write.parquet(f"{target}/dim_date")
    before = sorted(glob.glob(f"{target}/**/*.parquet", recursive=True))
    with pytest.raises(wh.StarViolation):
        wh.build_warehouse(ShopTables(spark, odd_dir), target)
    assert sorted(glob.glob(f"{target}/**/*.parquet", recursive=True)) == before


def test_report_suite_writes_every_report(spark, small_dir):
    target = tempfile.mkdtemp(prefix="reports-")
    counts = dict(_rows(suite.run_report_suite(ShopTables(spark, small_dir), target)))
    assert len(counts) == 15
    assert counts["r3_average_ticket"] == 1
    assert counts["r5_product_ranking"] == ShopTables(spark, small_dir).products.count()


def test_warehouse_grows_with_new_loads_and_keeps_keys(spark, odd_dir):
    from bakehouse.sources.tables import SHOP_TABLES

    # The first load sees only the sale rows loaded before 2024; the second sees all of them.
    early = tempfile.mkdtemp(prefix="early-")
    for name in SHOP_TABLES:
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        if name == "purchases":
            df = df.filter(F.col("loaded_at") < F.lit("2024-01-01T00:00:00Z").cast("timestamp"))
        df.write.parquet(f"{early}/{name}.parquet")
    target = tempfile.mkdtemp(prefix="star-")
    wh.build_warehouse(ShopTables(spark, early), target)
    before = {name: _rows(spark.read.parquet(f"{target}/{name}")) for name in ("dim_date", "dim_customer", "fact_sales")}
    wh.build_warehouse(ShopTables(spark, odd_dir), target)
    after = {name: _rows(spark.read.parquet(f"{target}/{name}")) for name in ("dim_date", "dim_customer", "fact_sales")}
    for name in before:
        assert set(before[name]) <= set(after[name]), f"{name} lost or changed stored rows"
    dates_before = {r[1]: r[0] for r in before["dim_date"]}
    dates_after = {r[1]: r[0] for r in after["dim_date"]}
    assert all(dates_after[d] == k for d, k in dates_before.items())
    new_keys = sorted(k for d, k in dates_after.items() if d not in dates_before)
    assert new_keys == list(range(len(dates_before) + 1, len(dates_after) + 1))
    keys = [r[0] for r in after["dim_date"]]
    assert len(keys) == len(set(keys))


def _facts_by_natural_key(spark, target):
    """The fact with its dimensions' natural columns in place of keys."""
    read = lambda name: spark.read.parquet(f"{target}/{name}")
    joined = (
        read("fact_sales")
        .join(read("dim_date").select("date_key", "full_date"), "date_key")
        .join(read("dim_customer").select("customer_key", "customer_id"), "customer_key")
        .join(read("dim_product").select("product_key", "product_id"), "product_key")
        .join(read("dim_feedback").select("feedback_key", "rating", "comment"), "feedback_key")
    )
    columns = ["full_date", "customer_id", "product_id", "rating", "comment", "sale_id", "quantity", "unit_price", "line_total"]
    return sorted(map(str, joined.select(*columns).collect()))


@pytest.mark.parametrize("name", ["reviews", "purchase_lines"])
def test_warehouse_loaded_in_two_steps_equals_a_fresh_one(spark, odd_dir, name):
    from bakehouse.sources.tables import SHOP_TABLES

    half = tempfile.mkdtemp(prefix="half-")
    for table in SHOP_TABLES:
        df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        if table == name:
            df = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)
        df.write.parquet(f"{half}/{table}.parquet")
    grown, fresh = tempfile.mkdtemp(prefix="star-"), tempfile.mkdtemp(prefix="star-")
    wh.build_warehouse(ShopTables(spark, half), grown)
    keys = {r["feedback_key"]: r for r in spark.read.parquet(f"{grown}/dim_feedback").collect()}
    wh.build_warehouse(ShopTables(spark, odd_dir), grown)
    wh.build_warehouse(ShopTables(spark, odd_dir), fresh)
    assert _facts_by_natural_key(spark, grown) == _facts_by_natural_key(spark, fresh)
    after = {r["feedback_key"]: r for r in spark.read.parquet(f"{grown}/dim_feedback").collect()}
    assert len(after) == spark.read.parquet(f"{fresh}/dim_feedback").count()
    assert all(after[key] == row for key, row in keys.items())


def test_a_changed_sale_rewrites_only_its_range_of_the_fact(spark):
    target, width = tempfile.mkdtemp(prefix="fact-"), 10
    read = lambda name: wh.read_if_exists(spark, f"{target}/{name}")
    files = lambda: {(path, os.stat(path).st_mtime_ns) for path in glob.glob(f"{target}/fact_sales/*/*.parquet")}

    def load(facts, sales):
        """Store the facts of these sales; return the ranges whose files changed."""
        before = files()
        rows = spark.createDataFrame(facts, "sale_id long, product_key long, feedback_key long, quantity long")
        ids = spark.createDataFrame([(s,) for s in sales], "sale_id long")
        wh.changed_facts(rows, ids, read("fact_sales"), read("fact_ranges"), width).write(target)
        return {int(path.split("sale_range=")[1].split("/")[0]) for path, _ in before ^ files()}

    stored = lambda: _sorted(map(tuple, read("fact_sales").select("sale_id", "product_key", "feedback_key", "quantity").collect()))
    facts = [(sale, product, 1, None if sale == 7 else sale) for sale in range(40) for product in (1, 2)]
    assert load([], []) == {0} and stored() == []
    assert load(facts, range(40)) == {0, 1, 2, 3} and stored() == _sorted(facts)
    assert load(facts[::-1], range(40)) == set()
    # One sale changes, all sales of another range lose their facts.
    facts = [(s, p, f, 5 if s == 7 else q) for s, p, f, q in facts if s // width != 2]
    assert load(facts, range(40)) == {0, 2} and stored() == _sorted(facts)
    # Loads that name only some sales leave the facts of the others alone.
    assert load([f for f in facts if f[0] % 2], range(1, 40, 2)) == set() and stored() == _sorted(facts)
    assert load([], [33]) == {3} and stored() == _sorted(f for f in facts if f[0] != 33)
    # A load that died before it noted what it wrote is made good by the next one.
    void = spark.range(1).selectExpr("-1L as facts", "cast(0 as decimal(30,0)) as digest", "0L as sale_range")
    void.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("sale_range").parquet(f"{target}/fact_ranges")
    assert load(facts, range(40)) == {0, 3} and stored() == _sorted(facts)


def test_a_later_load_stages_each_fact_once(spark, monkeypatch):
    target, staged, stage = tempfile.mkdtemp(prefix="fact-"), [], wh.staged_table
    monkeypatch.setattr(wh, "staged_table", lambda df, name="table": staged.append(stage(df, name)) or staged[-1])
    read = lambda name: wh.read_if_exists(spark, f"{target}/{name}")

    def load(facts, sales):
        staged.clear()
        rows = spark.createDataFrame(facts, "sale_id long, product_key long, feedback_key long, quantity long")
        ids = spark.createDataFrame([(s,) for s in sales], "sale_id long")
        wh.changed_facts(rows, ids, read("fact_sales"), read("fact_ranges"), 10).write(target)
        return sum(df.count() for df in staged)

    # Repeated facts and missing values count like any others; a sale without an id has no range.
    facts = [(sale, 1, 1, None if sale % 3 else sale) for sale in range(20)] + [(4, 1, 1, None)] * 2
    assert load(facts, [*range(20), None]) == 22
    corrected = [(s, p, f, 9) for s, p, f, _ in facts if s in (4, 5)]
    # Four corrected facts and those of the eight other sales in their range, which stay as they were.
    assert load(corrected, [4, 5, None]) == 4 + 8
    want = [f for f in facts if f[0] not in (4, 5)] + corrected
    stored = read("fact_sales").select("sale_id", "product_key", "feedback_key", "quantity")
    assert _sorted(map(tuple, stored.collect())) == _sorted(want)
    assert load(want, range(20)) == 22


def test_rows_without_an_id_come_from_every_workbook(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("a", None), ("b", None), ("b", 2)], "workbook string, id long")
    kept = wb.first_workbook(rows, "id").collect()
    assert sorted(map(str, kept)) == sorted(map(str, rows.filter("not (workbook = 'b' and id <=> 1)").collect()))


def test_replacing_catalog_tables_drops_their_rows(spark):
    from bakehouse.sources.catalog import create_tables

    location = tempfile.mkdtemp(prefix="catalog-")
    create_tables(spark, "replaced_tables", location)
    spark.sql("INSERT INTO replaced_tables.dim_ingredient VALUES (1, 1, 'sal')")
    create_tables(spark, "replaced_tables", location, replace=True)
    assert spark.table("replaced_tables.dim_ingredient").isEmpty()


def test_table_load_writes_checked_tables(spark, odd_dir):
    sheets = tables.tables_from_sheets(ShopTables(spark, odd_dir))
    target = tempfile.mkdtemp(prefix="tables-")
    with pytest.raises(tables.TableViolation):
        tables.write_tables(sheets, target)
    assert not glob.glob(f"{target}/*")
    counts = dict(_rows(tables.write_tables(sheets, target, stop_on_violation=False)))
    assert list(counts) == sorted(tables.TABLE_ORDER)
    for name, query in (("feedback", model.feedback_table), ("products", model.products_table), ("sales", model.sales_table)):
        assert counts[name] == query(spark, odd_dir).count() == spark.read.parquet(f"{target}/{name}").count()
    kinds = {r["kind"] for r in spark.read.parquet(f"{target}/load_violations").select("kind").distinct().collect()}
    assert kinds == {"orphan_reference", "column_rule"}
