"""Shared customers against exact counts, and purchase sequences against brute force."""

import random
from collections import defaultdict
from datetime import date, timedelta

from bakehouse.operators import audience as a

SALES = "sale_id long, customer_id long, sale_date date"
LINES = "sale_id long, product_id long"


def test_shared_customers_are_within_their_bound_and_merge(spark):
    draw = random.Random(3)
    sales = [(i, draw.choice([None, *range(300)]), date(2024, 1, 1) + timedelta(days=draw.randrange(150))) for i in range(2_000)]
    lines = [(draw.randrange(2_100), draw.choice([None, *range(6)])) for _ in range(4_000)]
    types = {0: 5, 1: 5, 2: 7, 3: None, 4: 9}
    products = spark.createDataFrame(list(types.items()), "product_id long, product_type_id long")
    members = defaultdict(set)
    for _, customer, day in sales:
        members[f"{day:%Y-%m}"].add(customer)
    for sale, product in lines:
        if sale < len(sales) and types.get(product):
            members[f"type {types[product]}"].add(sales[sale][1])
    frame, items = spark.createDataFrame(sales, SALES), spark.createDataFrame(lines, LINES)
    parts = [a.customer_sketches(frame.filter(f"sale_id % 2 = {i}"), items, products) for i in range(2)]
    for sketches in (a.customer_sketches(frame, items.union(items), products), a.merge_sketches(*parts)):
        got = {(r["group_a"], r["group_b"]): r["shared_customers"] for r in a.shared_customers(sketches).collect()}
        assert set(got) == {(x, y) for x in members for y in members if x < y}
        for (x, y), shared in got.items():
            exact, either = (members[x] & members[y]) - {None}, (members[x] | members[y]) - {None}
            assert abs(shared - len(exact)) <= 0.05 * len(either)


def test_purchase_sequences_equal_brute_force(spark):
    draw = random.Random(4)
    sales = [(i, draw.choice([None, 1, *range(2, 32)]), draw.choice([None, *(date(2024, 1, d) for d in range(1, 9))])) for i in range(140)]
    lines = [(draw.randrange(140), draw.choice([None, *range(6)])) for _ in range(220)]
    visits = defaultdict(lambda: defaultdict(set))
    for sale, customer, day in sales:
        if day and customer not in (None, 1):
            visits[customer][day] |= {p for s, p in lines if s == sale and p is not None}
    support = defaultdict(int)
    for days in visits.values():
        found = {()}
        for day in sorted(days):
            found |= {(*known, product) for known in found for product in days[day]}
        for products in found:
            support[products] += 1
    want = {(p, len(p), n) for p, n in support.items() if len(p) > 1 and n * 10 >= len(visits)}
    frame = spark.createDataFrame(sales, SALES)
    got = a.purchase_sequences(frame, spark.createDataFrame(lines + lines[:50], LINES), one_in=10).collect()
    assert want and sorted((tuple(r["products"]), r["length"], r["support"]) for r in got) == sorted(want)
    assert a.purchase_sequences(frame.limit(0), spark.createDataFrame([], LINES)).count() == 0


def test_purchase_sequences_are_mined_in_all_shuffle_partitions(spark, monkeypatch):
    parts, mine = [], a.PrefixSpan.findFrequentSequentialPatterns
    monkeypatch.setattr(
        a.PrefixSpan, "findFrequentSequentialPatterns", lambda miner, df: parts.append(df.rdd.getNumPartitions()) or mine(miner, df)
    )
    sales = spark.range(200).selectExpr("id sale_id", "2 + id % 40 customer_id", "date_add(date'2024-01-01', int(id div 40)) sale_date")
    found = a.purchase_sequences(sales, spark.range(200).selectExpr("id sale_id", "id div 40 product_id"))
    assert found.filter("length = 5").first()["support"] == 40
    assert parts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
