"""Jobs over tables that other jobs have written: branch reports, valid rows, the workbooks' star."""

import os
import tempfile
from collections import Counter

from bakehouse.plans import quarantine, tables, warehouse, workbooks
from bakehouse.session import checkpoint_dir
from bakehouse.sources.tables import ShopTables


def test_quarantined_parents_take_their_children_along(spark, odd_dir):
    tables = quarantine.tables_from_sheets(quarantine.ShopTables(spark, odd_dir))
    links = quarantine.ShopTables(spark, odd_dir).recipe_links
    tables = tables | {"product_ingredients": links}
    target = tempfile.mkdtemp(prefix="valid-")
    first = quarantine.load_valid_rows(tables, target).collect()
    for r in first:
        assert r.loaded + r.quarantined == tables[r.table_name].count()
    read = {r.table_name: spark.read.parquet(f"{target}/{r.table_name}") for r in first}
    for child, parents in quarantine.PARENTS.items():
        for column, parent in parents.items():
            assert read[child].join(read[parent], column, "left_anti").isEmpty(), (child, column)
    known = {r.customer_id for r in read["customers"].collect()}
    for r in read["customers"].collect():
        assert r.name is not None and len(r.name) <= 60 and len(r.tax_id) <= 11
    kept_out = spark.read.parquet(f"{target}/quarantine")
    rules = {x for r in kept_out.filter("table_name = 'sales'").collect() for x in r.broken_rules}
    assert "customer_id has no row in customers" in rules
    expected = sum(
        r.customer_id in known and r.sale_date is not None and r.status in (None, "FATURADO", "CANCELADO", "EM ABERTO")
        for r in tables["sales"].collect()
    )
    assert read["sales"].count() == expected
    assert sorted(quarantine.load_valid_rows(tables, target).collect()) == sorted(first)


def test_star_of_workbooks_is_in_the_catalog_and_a_rerun_adds_nothing(spark, odd_dir):
    rows = sorted(map(str, workbooks.workbooks_to_warehouse(spark, odd_dir).collect()))
    assert rows
    again = sorted(map(str, workbooks.workbooks_to_warehouse(spark, odd_dir).collect()))
    assert rows == again
    (database,) = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("bakehouse_workbooks_")]
    assert spark.table(f"{database}.fact_sales").count() == len(rows)


def test_broken_rules_of_all_tables_are_written_together(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="tables-")
    loaded = tables.write_tables(tables.tables_from_sheets(ShopTables(spark, odd_dir)), target, stop_on_violation=False)
    assert {r.table_name: r.rows for r in loaded.collect()} == {
        name: spark.read.parquet(f"{target}/{name}").count() for name in tables.TABLE_ORDER
    }
    broken = spark.read.parquet(f"{target}/load_violations")
    assert broken.select("kind", "table_name").distinct().count() > 1
    assert len(broken.inputFiles()) == 1


def test_a_star_build_works_out_every_new_table_once(spark, odd_dir):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    warehouse.build_warehouse(ShopTables(spark, odd_dir), tempfile.mkdtemp(prefix="star-"))
    staged = Counter(name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before)
    assert {name: staged[name] for name in ("sales", "facts", *warehouse.STAR_ORDER[:8])} == dict.fromkeys(
        ("sales", "facts", *warehouse.STAR_ORDER[:8]), 1
    )
