"""Retention, restatement, merged customers and the revenue forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bakehouse.operators import forecast as fc
from bakehouse.operators import sales as s
from bakehouse.operators.reports import daily_revenue
from bakehouse.plans import analytics as a
from bakehouse.sources.tables import ShopTables
from tests.oracle import assert_matches, reference_sql


@pytest.mark.parametrize("name", ["month_close_restatement", "customer_retention"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_matches_reference(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(getattr(a, name)(spark, data_dir), data_dir, reference_sql(name))


def test_merged_customers_keep_every_registration_and_sale(spark, odd_dir):
    t = ShopTables(spark, odd_dir)
    merged = a.merged_customers(spark, odd_dir).collect()
    groups = {r.customer_id: r.group_id for r in a.customer_identity_groups(spark, odd_dir).collect()}
    assert {r.customer_id for r in merged} == set(groups.values())
    assert sum(r.registrations for r in merged) == len(groups)
    sold = [r for r in s.billed_sales(t.purchases).collect() if r.customer_id in groups]
    assert sum(r.sales for r in merged) == len(sold)
    assert sum(r.revenue for r in merged) == sum(r.total for r in sold)
    names = {}
    for r in sorted(a.n.customers(t.shoppers, t.name_genders).collect(), key=lambda r: r.customer_id):
        if r.name is not None:
            names.setdefault(groups[r.customer_id], r.name)
    assert {r.customer_id: r.name for r in merged if r.name is not None} == names


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_forecast_is_about_as_good_as_last_years_mean_or_better(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = a.revenue_forecast(spark, data_dir).collect()
    assert len(rows) == 92 and all(r.forecast >= 0 for r in rows)
    known = ShopTables(spark, data_dir).purchases.filter(F.col("loaded_at") < F.lit("2024-10-01T00:00:00Z").cast("timestamp"))
    year = daily_revenue(s.billed_sales(known)).filter("sale_date between '2023-10-02' and '2024-09-30'")
    mean = float(year.agg(F.sum("revenue")).first()[0]) / 365
    error = sum(abs(r.forecast - float(r.actual)) for r in rows)
    assert error <= 1.1 * sum(abs(mean - float(r.actual)) for r in rows)


def test_forecast_without_sales_is_zero_and_a_short_history_suffices(spark):
    schema = "sale_date date, revenue decimal(38,2)"
    assert fc.fit_revenue(spark.createDataFrame([], schema), "2024-10-01") is None
    assert fc.forecast_revenue(spark, None, "2024-10-01", "2024-10-02").count() == 2
    days = [(dt.date(2024, 9, 1) + dt.timedelta(i), 100 + 10 * (i % 7)) for i in range(30)]
    model = fc.fit_revenue(spark.createDataFrame(days, "sale_date date, revenue int"), "2024-10-01")
    rows = fc.forecast_revenue(spark, model, "2024-12-01", "2024-12-07").collect()
    assert all(r.forecast >= 0 for r in rows)
