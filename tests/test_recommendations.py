"""Suggested products follow customers' tastes and the rules for what may be suggested."""

import random
from datetime import date

from bakehouse.operators import recommendations as rc


def test_suggestions_follow_tastes(spark):
    draw = random.Random(8)
    big = 9_000_000_000  # ids beyond 32 bits
    # Even customers buy products 0 to 14, odd ones 15 to 29; one has all, one only a product unknown to the catalogue.
    rows = [(big + c, p) for c in range(2, 42) for p in draw.sample(range(15 * (c % 2), 15 * (c % 2) + 15), 9)]
    rows += [(big, p) for p in range(30)] + [(big + 1, 900)]
    bought = spark.createDataFrame([(c, p, date(2024, 1, 1)) for c, p in rows], "customer_id long, product_id long, sale_date date")
    products = spark.createDataFrame([(p,) for p in [*range(35), 3]], "product_id long")
    tastes = rc.fit_tastes(bought, products, regularisation=0.1)
    got = {}
    for customer, rank, product in sorted(tuple(r) for r in rc.suggestions(tastes, bought, products, 5).collect()):
        assert rank == len(got.setdefault(customer - big, [])) + 1
        got[customer - big].append(product)
    assert set(got) == {1, *range(2, 42)}
    assert all(len(set(p)) == 5 and set(p) <= set(range(30)) for p in got.values())
    assert not {(big + c, p) for c, found in got.items() for p in found} & set(rows)
    fitting = [p // 15 == c % 2 for c in range(2, 42) for p in got[c]]
    assert sum(fitting) > 0.9 * len(fitting)


def test_nothing_bought_gives_no_suggestions(spark):
    nothing = spark.createDataFrame([], "customer_id long, product_id long, sale_date date")
    products = spark.createDataFrame([(1,)], "product_id long")
    assert rc.fit_tastes(nothing, products) is None
    assert rc.suggestions(None, nothing, products).count() == 0


def test_groups_of_customers_read_stored_purchases(spark, monkeypatch):
    plans, suggest = [], rc.ALSModel.recommendForUserSubset
    monkeypatch.setattr(
        rc.ALSModel,
        "recommendForUserSubset",
        lambda model, users, n: plans.append(users._jdf.queryExecution().optimizedPlan().toString()) or suggest(model, users, n),
    )
    bought = spark.range(60).selectExpr("2 + id % 9 customer_id", "id % 13 product_id", "date'2024-01-01' sale_date")
    products = spark.range(13).toDF("product_id")
    assert rc.suggestions(rc.fit_tastes(bought, products), bought, products, 3).count() == 9 * 3
    assert plans and not any("Aggregate" in plan for plan in plans)
