"""Analytical queries over a folder of shop tables: product, basket, identity, estimates, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.operators import audience as a
from bakehouse.operators import baskets as b
from bakehouse.operators import estimates as e
from bakehouse.operators import forecast as fc
from bakehouse.operators import history as h
from bakehouse.operators import learning as ml
from bakehouse.operators import levels as lv
from bakehouse.operators import matching as m
from bakehouse.operators import normalize as n
from bakehouse.operators import privacy as pv
from bakehouse.operators import products as pr
from bakehouse.operators import recommendations as rc
from bakehouse.operators import references as rf
from bakehouse.operators import sales as s
from bakehouse.operators.identity import identity_groups, merged_customers as merge_customers
from bakehouse.operators.reports import daily_revenue
from bakehouse.plans import model
from bakehouse.session import materialize
from bakehouse.sources.catalog import location_for
from bakehouse.sources.tables import TYPED_TABLES, ShopTables

# The revenue forecast covers this quarter and learns from what was loaded before it began.
FORECAST_FIRST, FORECAST_LAST = "2024-10-01", "2024-12-31"
# The days on which the shop's sales are followed.
CALENDAR_FIRST, CALENDAR_LAST = "2021-01-01", "2024-12-31"
# Suggestions are learned from sales before this date and judged by later ones.
SUGGESTED_FROM = "2024-10-01"


def _billed_lines(t: ShopTables, sale_cols=()) -> DataFrame:
    return s.billed_lines_with_sale(t.purchases, t.purchase_lines, sale_cols)


def units_by_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient demand: billed units of the products that use each ingredient."""
    t = ShopTables(spark, data_dir)
    return pr.units_by_ingredient(_billed_lines(t), t.recipe_links, t.ingredient_sources)


def supplier_revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed item revenue of the products depending on each supplier's ingredients."""
    t = ShopTables(spark, data_dir)
    return pr.supplier_revenue_exposure(
        _billed_lines(t), t.products, t.recipe_links, t.ingredient_sources, t.providers
    )


def rating_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review count and mean rating of the sales containing each product."""
    t = ShopTables(spark, data_dir)
    sale_ids = t.purchases.select("sale_id").distinct()
    return pr.rating_by_product(t.reviews, sale_ids, t.purchase_lines, t.products)


def basket_lines_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and product pairs whose basket text and item lines disagree on units."""
    t = ShopTables(spark, data_dir)
    items = n.sale_items(t.purchases, t.products)
    with_basket = s.current_sales(t.purchases, ("basket",)).filter(F.col("basket").isNotNull()).select("sale_id")
    lines = s.distinct_lines(t.purchase_lines).join(with_basket, "sale_id", "left_semi")
    return pr.basket_lines_mismatch(items, lines)


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed sales containing each pair of products."""
    return b.product_pair_counts(_billed_lines(ShopTables(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets bought together in at least 0.5% of billed sales."""
    t = ShopTables(spark, data_dir)
    billed = s.billed_sales(t.purchases).select("sale_id")
    return b.frequent_product_sets(billed, _billed_lines(t))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids of the same person (shared tax id, or name and postal code), transitively."""
    return identity_groups(ShopTables(spark, data_dir).shoppers)


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer per person, credited with the sales of all the person's registrations.

    Writes the merged table and the surviving id of every old one, and returns the former.
    """
    t, target = ShopTables(spark, data_dir), location_for(spark, "merged_customers", data_dir)
    groups = materialize(identity_groups(t.shoppers))
    groups.withColumnRenamed("group_id", "surviving_id").write.mode("overwrite").parquet(f"{target}/customer_ids")
    merged = merge_customers(groups, n.customers(t.shoppers, t.name_genders), s.billed_sales(t.purchases))
    merged.write.mode("overwrite").parquet(f"{target}/customers")
    return spark.read.parquet(f"{target}/customers")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return h.customer_retention(s.billed_sales(ShopTables(spark, data_dir).purchases))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's billed revenue when it closed and now."""
    return h.month_close_restatement(ShopTables(spark, data_dir).purchases)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual revenue of each day of a quarter; the fitted model is kept for reuse."""
    purchases = ShopTables(spark, data_dir).purchases
    known = purchases.filter(F.col("loaded_at") < F.lit(f"{FORECAST_FIRST}T00:00:00Z").cast("timestamp"))
    model = fc.fit_revenue(daily_revenue(s.billed_sales(known)), FORECAST_FIRST)
    if model is not None:
        model.write().overwrite().save(location_for(spark, "revenue_model", data_dir))
    actual = daily_revenue(s.billed_sales(purchases)).select("sale_date", F.col("revenue").alias("actual"))
    forecast = fc.forecast_revenue(spark, model, FORECAST_FIRST, FORECAST_LAST)
    return forecast.join(actual, "sale_date", "left").na.fill({"actual": 0}).select(
        "sale_date", "forecast", F.col("actual").cast("decimal(38,2)")
    )


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return e.approx_distinct_customers_by_month(s.billed_sales(ShopTables(spark, data_dir).purchases))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return e.approx_ticket_quantiles(s.billed_sales(ShopTables(spark, data_dir).purchases))


def approx_top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return e.top_products_by_units(_billed_lines(ShopTables(spark, data_dir)))


def sample_sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified sample of current sales: 1% of billed, 10% of every other status; fixed seed."""
    cur = s.current_sales(ShopTables(spark, data_dir).purchases, s.SALE_COLUMNS)
    return e.sample_sales_by_status(cur)


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the comment sentiment model, keep it beside the warehouse, classify every comment."""
    reviews = ShopTables(spark, data_dir).reviews
    model = ml.fit_review_model(reviews)
    model.write().overwrite().save(location_for(spark, "review_model", data_dir))
    return ml.classify_reviews(model, reviews)


def gender_from_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn gender from the lexicon's first names; predict it for customers it lacks."""
    t = ShopTables(spark, data_dir)
    model = ml.fit_name_model(t.name_genders)
    customers = n.customers(t.shoppers, t.name_genders)
    return ml.infer_unknown_genders(model, customers, t.name_genders)


def repaired_basket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product meant by every basket entry that names none exactly."""
    t = ShopTables(spark, data_dir)
    return m.repaired_basket_entries(t.purchases, t.products)


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of the orders open at the end of every day, as known then."""
    return h.open_orders_by_day(ShopTables(spark, data_dir).purchases)


def discovered_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the shop's tables refer to which others, judged by their values alone."""
    t = ShopTables(spark, data_dir)
    return rf.discovered_references({name: getattr(t, name) for name in TYPED_TABLES})


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that any two months or product types share, estimated from one stored summary per group."""
    t, target = ShopTables(spark, data_dir), location_for(spark, "customer_sketches", data_dir)
    a.customer_sketches(s.billed_sales(t.purchases), t.purchase_lines, t.products).write.mode("overwrite").parquet(target)
    return a.shared_customers(spark.read.parquet(target))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least one in twenty customers buy one after another on later visits."""
    t = ShopTables(spark, data_dir)
    return a.purchase_sequences(s.billed_sales(t.purchases), t.purchase_lines)


def product_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a catalogue product's daily sales settled on a higher or lower level."""
    t = ShopTables(spark, data_dir)
    lines = _billed_lines(t, ("sale_date",)).filter(F.col("quantity").isNotNull())
    daily = lines.groupBy("product_id", "sale_date").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    return lv.level_changes(daily.join(t.products, "product_id", "left_semi"), CALENDAR_FIRST, CALENDAR_LAST)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten further products for each customer, and whether they bought them later; the fitted model is kept for reuse."""
    t = ShopTables(spark, data_dir)
    bought = materialize(rc.purchases_by_customer(s.billed_sales(t.purchases), t.purchase_lines))
    early = F.col("sale_date") < F.lit(SUGGESTED_FROM).cast("date")
    known = bought.filter(early)
    tastes = rc.fit_tastes(known, t.products)
    if tastes is not None:
        tastes.save(location_for(spark, "tastes", data_dir))
    later = bought.filter(~early).select("customer_id", "product_id", F.lit(True).alias("_later")).distinct()
    return rc.suggestions(tastes, known, t.products).join(later, ["customer_id", "product_id"], "left").select(
        "customer_id", "rank", "product_id", F.coalesce("_later", F.lit(False)).alias("bought")
    )


def anonymous_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales for outside analysts, with pseudonyms for customers and without rare traits.

    The secret behind the pseudonyms is made on the first run and kept in a folder of its own, which must
    not be published.
    """
    target = location_for(spark, "anonymous_sales", data_dir)
    secret = pv.stored_secret(spark, location_for(spark, "pseudonym_secret", data_dir))
    sales = s.current_sales(ShopTables(spark, data_dir).purchases, s.SALE_COLUMNS)
    pv.anonymous_sales(sales, model.dim_customer.rows(spark, data_dir), secret).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
