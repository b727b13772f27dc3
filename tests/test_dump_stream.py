"""File-watching dump ingest with dump files written by the test."""

import os
import tempfile

from bakehouse.streaming import lines as sl

# Made-up dump files for the test: one clean file, one with a short tuple and tricky strings.
FIRST = """-- export
INSERT INTO `tb_vendas` VALUES (1,10,'2024-01-01','FATURADO',100.00),(2,NULL,'0000-00-00','EM ABERTO',null);
INSERT INTO `tb_produto` VALUES (1,2,'Oat',9.50);
"""
SECOND = """INSERT INTO `tb_log` VALUES (1,'x; INSERT INTO `tb_vendas` VALUES (0,0)');
INSERT INTO `tb_produto` VALUES (2,1,'Kit \\'Doce\\' (3, sortido); promo',49.9),(3,1,'f''g',1);
INSERT INTO `tb_vendas` VALUES (3,11,'2024-02-30','FATURADO');
"""


def _drop(folder, name, text):
    path = os.path.join(folder, f"dump_file={name}")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as fh:
        fh.write(text)


def test_dump_files_ingested_once_each(spark):
    folder = tempfile.mkdtemp(prefix="dumps-in-")
    location = tempfile.mkdtemp(prefix="dumps-out-")
    _drop(folder, "a.sql", FIRST)
    first = {r.table_name: (r.accepted, r.rejected) for r in sl.stream_dump_ingest(spark, folder, location, named_folders=True).collect()}
    assert first == {"tb_vendas": (2, 0), "tb_venda_itens": (0, 0), "tb_produto": (1, 0)}
    _drop(folder, "b.sql", SECOND)
    second = {r.table_name: (r.accepted, r.rejected) for r in sl.stream_dump_ingest(spark, folder, location, named_folders=True).collect()}
    assert second == {"tb_vendas": (2, 1), "tb_venda_itens": (0, 0), "tb_produto": (3, 0)}
    names = sorted(r.product_name for r in spark.read.parquet(f"{location}/dump_products").collect())
    assert names == ["Kit 'Doce' (3, sortido); promo", "Oat", "f'g"]
    sales = {r.sale_id: (r.customer_id, r.sale_date, r.total) for r in spark.read.parquet(f"{location}/dump_sales").collect()}
    assert sales[2] == (None, None, None)
    rejects = spark.read.parquet(f"{location}/dump_rejects").collect()
    assert [(r.dump_file, r.tuple_text, r.field_count) for r in rejects] == [("b.sql", "3,11,'2024-02-30','FATURADO'", 4)]
