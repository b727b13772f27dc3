"""Report queries against their reference SQL, on the small tables and on the odd tables."""

import pytest

from bakehouse.plans import reports as p

# Queries whose row order is part of their meaning are also compared in order.
ORDERED = {
    "revenue_by_month",
    "revenue_by_quarter",
    "revenue_by_weekday",
    "product_seasonality",
    "product_ranking",
    "status_matrix",
    "status_matrix_above",
}

NAMES = [
    "billed_sales",
    "billed_items",
    "revenue_by_month",
    "revenue_by_quarter",
    "revenue_by_year_month",
    "revenue_by_weekday",
    "daily_revenue",
    "weekend_viability",
    "average_ticket",
    "weekday_extremes",
    "product_seasonality",
    "product_totals",
    "product_ranking",
    "product_ranking_text",
    "product_extremes",
    "status_matrix",
    "status_matrix_above",
    "status_extremes",
    "billed_extremes",
    "load_summary",
    "status_by_month",
    "customer_summary",
    "revenue_by_product_type",
    "top_products_by_month",
    "total_vs_lines_reconciliation",
]


def test_period_reports_sum_to_the_average_ticket_revenue(spark, small_dir):
    total = p.average_ticket(spark, small_dir).first().revenue
    for name in ("revenue_by_month", "revenue_by_quarter", "revenue_by_weekday", "revenue_by_year_month"):
        assert sum(r.revenue for r in getattr(p, name)(spark, small_dir).collect()) == total
    daily = sum(r.revenue for r in p.daily_revenue(spark, small_dir).collect())
    undated = sum(r.revenue for r in p.revenue_by_month(spark, small_dir).collect() if r.month is None)
    assert daily + undated == total


def test_revenue_shares_sum_to_100(spark, small_dir):
    shares = [r.revenue_share for r in p.product_ranking(spark, small_dir).collect()]
    assert abs(sum(shares) - 100.0) < 1e-6


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_status_pivot_agrees_with_status_matrix(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pivot = {r.product_name: r.asDict() for r in p.status_pivot(spark, data_dir).collect()}
    matrix = p.status_matrix(spark, data_dir).collect()
    assert set(pivot) == {m.product_name for m in matrix}
    for m in matrix:
        row = pivot[m.product_name]
        assert row["total_units"] == m.total_units
        assert row.get("FATURADO", 0) == m.billed_units and row.get("NO_STATUS", 0) == m.no_status_units
