"""The seven reports on a small hand-built shop, including sort order and edge rows."""

import datetime as dt
from decimal import Decimal

import pytest

from bakehouse.operators import reports as r
from bakehouse.operators import sales as s

D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    """A made-up shop: eight sales, nine item lines and five catalogue products."""
    t = dt.datetime(2024, 12, 31, 12, 0)
    purchases = spark.createDataFrame(
        [
            (1, 10, "FATURADO", dt.date(2024, 1, 1), D("100.00"), t),
            (2, 10, "FATURADO", dt.date(2024, 1, 1), D("50.00"), t),
            (3, 11, "FATURADO", dt.date(2024, 1, 6), D("80.00"), t),
            (4, 12, "FATURADO", dt.date(2025, 1, 7), D("30.00"), t),
            (5, 12, "FATURADO", dt.date(2024, 4, 3), D("120.00"), t),
            (6, 13, "CANCELADO", dt.date(2024, 4, 4), D("40.00"), t),
            (7, 13, "FATURADO", dt.date(2024, 4, 5), None, t),
            (8, 14, "EM ABERTO", dt.date(2024, 4, 7), D("10.00"), t),
            # An older version of sale 6 that was still billed: replaced by the row above.
            (6, 13, "FATURADO", dt.date(2024, 4, 4), D("40.00"), dt.datetime(2024, 4, 4)),
        ],
        "sale_id long, customer_id long, status string, sale_date date, total decimal(13,2), loaded_at timestamp",
    )
    lines = spark.createDataFrame(
        [
            (1, 1, 1, 10, D("10.00")),
            (2, 2, 2, 2, D("25.00")),
            (3, 3, 1, 8, D("10.00")),
            (4, 4, 3, 3, D("10.00")),
            (5, 5, 2, 8, D("25.00")),
            (6, 6, 1, 4, D("10.00")),
            (7, 7, 2, 5, D("25.00")),
            (8, 8, 5, 1, D("10.00")),
            (9, 99, 2, 7, D("25.00")),  # an item whose sale is missing
            (9, 99, 2, 7, D("25.00")),  # delivered twice
        ],
        "item_id long, sale_id long, product_id long, quantity int, unit_price decimal(13,2)",
    )
    products = spark.createDataFrame(
        [(1, "Oat"), (2, "Cocoa"), (3, "Oat"), (4, "Lime"), (5, "Fig")], "product_id long, product_name string"
    )
    billed = s.billed_sales(purchases)
    return {
        "billed": billed,
        "billed_lines": s.billed_lines_with_sale(purchases, lines),
        "with_status": s.lines_with_current_status(purchases, lines),
        "products": products,
    }


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_period_reports(shop):
    assert rows(r.revenue_by_month(shop["billed"])) == [(1, D("260.00"), 4), (4, D("120.00"), 1)]
    weekdays = rows(r.revenue_by_weekday(shop["billed"]))
    assert [(w, rev) for w, _, rev, _ in weekdays] == [(1, D("150.00")), (3, D("120.00")), (6, D("80.00")), (2, D("30.00"))]
    assert weekdays[0][1] == "Segunda-feira"


def test_weekend_and_ticket(shop):
    (v,) = rows(r.weekend_viability(r.daily_revenue(shop["billed"])))
    assert v == (3, 100.0, 1, 80.0, True)
    assert rows(r.average_ticket(shop["billed"])) == [(D("380.00"), 5, 76.0)]
    (e,) = rows(r.weekday_extremes(r.revenue_by_weekday(shop["billed"])))
    assert (e[0], e[3]) == (1, 2)


def test_seasonality(shop):
    got = rows(r.product_seasonality(shop["billed_lines"], shop["products"]))
    assert got == [("Cocoa", 1, 2), ("Cocoa", 4, 8), ("Oat", 1, 21)]
    matrix = r.seasonality_matrix(r.product_seasonality(shop["billed_lines"], shop["products"]))
    assert matrix.columns == ["product_name", "01-Jan", "04-Abr"]
    assert sorted(rows(matrix)) == [("Cocoa", 2, 8), ("Oat", 21, 0)]


def test_ranking_and_extremes(shop):
    totals = r.product_totals(shop["billed_lines"], shop["products"])
    ranking = rows(r.product_ranking(totals))
    assert [(p, u, rev, round(sh, 2)) for p, _, u, rev, sh in ranking] == [
        (1, 18, D("180.00"), 39.13),
        (2, 10, D("250.00"), 54.35),
        (3, 3, D("30.00"), 6.52),
        (4, 0, D("0.00"), 0.0),
        (5, 0, D("0.00"), 0.0),
    ]
    text = rows(r.product_ranking_text(r.product_ranking(totals)))
    assert text[1][3:] == ("R$ 250.00", "54.35%")
    (x,) = rows(r.product_extremes(totals))
    assert (x[0], x[3], x[6]) == (1, 4, 2)


def test_status_reports(shop):
    matrix = r.status_matrix(shop["with_status"], shop["products"])
    assert rows(matrix) == [
        ("Oat", 21, 4, 0, 0, 25),
        ("Cocoa", 15, 0, 0, 7, 22),
        ("Fig", 0, 0, 1, 0, 1),
        ("Lime", 0, 0, 0, 0, 0),
    ]
    assert [x[0] for x in rows(r.status_matrix_above(matrix))] == ["Oat", "Cocoa"]
    assert rows(r.status_extremes(matrix)) == [("Oat", 25, "Lime", 0)]
    assert rows(r.billed_extremes(r.status_matrix_above(matrix))) == [("Oat", 21, "Cocoa", 15)]


def test_share_of_zero_total_is_zero(spark):
    df = spark.createDataFrame([(1, D("0.00")), (2, D("0.00"))], "product_id long, revenue decimal(38,2)")
    assert [x.share for x in r.share_of_total(df, "revenue", "share").collect()] == [0.0, 0.0]


def test_empty_inputs_give_no_extremes(spark):
    empty = spark.createDataFrame([], "weekday int, label string, revenue decimal(38,2), sales long")
    assert r.weekday_extremes(empty).collect() == []
    totals = spark.createDataFrame([], "product_id long, product_name string, units long, revenue decimal(38,2)")
    assert r.product_extremes(totals).collect() == []


def test_status_pivot_has_a_column_per_observed_status(shop):
    pivot = r.status_pivot(shop["with_status"], shop["products"])
    assert pivot.columns == ["product_name", "CANCELADO", "EM ABERTO", "FATURADO", "NO_STATUS", "total_units"]
    assert rows(pivot) == [
        ("Oat", 4, 0, 21, 0, 25),
        ("Cocoa", 0, 0, 15, 7, 22),
        ("Fig", 0, 1, 0, 0, 1),
        ("Lime", 0, 0, 0, 0, 0),
    ]
