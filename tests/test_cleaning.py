"""Cleaning operators on rows built by the test, odd values included."""

from bakehouse.operators import cleaning as c


def test_fill_together_replaces_the_whole_group(spark):
    df = spark.createDataFrame(
        [("Natal", "RN", None), ("Natal", "RN", "59000-000"), ("", "RN", "1")], "city string, state string, postal_code string"
    )
    out = c.fill_together(df, {"city": "Recife", "state": "PE", "postal_code": "00000-000"})
    assert [tuple(r) for r in out.collect()] == [
        ("Recife", "PE", "00000-000"),
        ("Natal", "RN", "59000-000"),
        ("", "RN", "1"),  # blank is not missing
    ]


def test_infer_gender_through_lexicon(spark):
    # Made-up customer names.
    names = spark.createDataFrame(
        [(1, "Joana Lima"), (2, "PEDRO"), (3, "Ariel"), (4, "Zzyx"), (5, None), (6, "  joana  "), (7, " ")],
        "id long, name string",
    )
    lexicon = spark.createDataFrame([("joana", "feminino"), ("pedro", "masculino"), ("ariel", "ambos")], "first_name string, gender string")
    got = {r.id: r.gender for r in c.infer_gender(names, "name", lexicon).collect()}
    assert got == {1: "feminino", 2: "masculino", 3: "desconhecido", 4: "desconhecido", 5: "desconhecido", 6: "feminino", 7: "desconhecido"}


def test_explode_basket_entries(spark):
    baskets = spark.createDataFrame(
        [(1, "2X Oat, 10XCocoa"), (2, "2x Oat"), (3, "2 X Oat"), (4, ""), (5, None), (6, "3X  Fig ,, 99999999999X Oat")],
        "sale_id long, basket string",
    )
    got = sorted((r.sale_id, r.entry_no, r.quantity, r.item_name) for r in c.explode_basket(baskets).collect())
    assert got == [
        (1, 0, 2, "Oat"),
        (1, 1, 10, "Cocoa"),
        (2, 0, None, ""),
        (3, 0, None, ""),
        (4, 0, None, ""),
        (6, 0, 3, "Fig"),
        (6, 1, None, ""),
        (6, 2, None, "Oat"),  # too large for an int
    ]


def test_resolve_products_needs_a_unique_exact_name(spark):
    items = spark.createDataFrame([(1, "Oat"), (2, "Cocoa"), (3, "cocoa"), (4, "Lime")], "sale_id long, item_name string")
    products = spark.createDataFrame([(1, "Oat"), (3, "Oat"), (2, "Cocoa")], "product_id long, product_name string")
    got = {r.sale_id: r.product_id for r in c.resolve_products(items, products).collect()}
    assert got == {1: None, 2: 2, 3: None, 4: None}


def test_conform_renames_and_casts_leniently(spark):
    df = spark.createDataFrame([("7", "abc", "9.5")], "`id_produto` string, `itens vendidos` string, preco string")
    out = c.conform(df, {"id_produto": "product_id", "itens vendidos": "basket", "preco": "list_price"},
                    {"product_id": "bigint", "list_price": "decimal(13,2)"})
    assert out.columns == ["product_id", "basket", "list_price"]
    assert [tuple(map(str, r)) for r in out.collect()] == [("7", "abc", "9.50")]
