"""Surrogate key assignment."""

from bakehouse.operators.keys import apply_defaults, assign_keys


def _keys(df, key="k"):
    return sorted((tuple(r[c] for c in df.columns if c != key), r[key]) for r in df.collect())


def test_keys_follow_order_and_copies_are_consecutive(spark):
    # Made-up rows: a value repeated 7 times, nulls (ordered first) and distinct values.
    rows = [("b", 2)] * 7 + [(None, 1), ("a", 5), ("c", 0), (None, 1)]
    df = spark.createDataFrame(rows, "name string, n int")
    out = assign_keys(df, "k", ["name", "n"], buckets=3, chunk_rows=2)
    got = sorted((r.k, r.name, r.n) for r in out.collect())
    assert [k for k, _, _ in got] == list(range(1, 12))
    assert [(name, n) for _, name, n in got] == [(None, 1)] * 2 + [("a", 5)] + [("b", 2)] * 7 + [("c", 0)]


def test_keys_do_not_depend_on_bucket_count(spark):
    df = spark.range(500).selectExpr("id % 37 AS g", "CAST(id % 5 AS STRING) AS s")
    one = _keys(assign_keys(df, "k", ["g", "s"], buckets=1))
    many = _keys(assign_keys(df, "k", ["g", "s"], buckets=16, chunk_rows=3))
    assert one == many


def test_existing_keys_kept_and_new_rows_continue(spark):
    existing = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k long, code string")
    incoming = spark.createDataFrame([("y",), ("w",), ("a",)], "code string")
    new = assign_keys(incoming, "k", ["code"], existing=existing, natural_key=["code"])
    assert sorted((r.code, r.k) for r in new.collect()) == [("a", 4), ("w", 5)]


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([("Rua A", None)], "street string, complement string")
    out = apply_defaults(df, [("street", "string"), ("number", "string"), ("complement", "string")], {"number": "s/n"})
    assert [tuple(r) for r in out.collect()] == [("Rua A", "s/n", None)]
