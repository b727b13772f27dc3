"""Daily revenue forecasts from the shop's weekly and yearly pattern and its growth.

Weekday, month and growth each multiply a day's revenue, so they are learned together by a Poisson
regression with a logarithmic link. It sees one row a day, whatever the number of sales.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.functions.calendar import iso_weekday


def calendar_days(spark: SparkSession, first: Column, last: Column) -> DataFrame:
    """One row for each date from ``first`` to ``last``; none if either is missing."""
    return spark.range(1).select(F.explode(F.sequence(first, last)).alias("sale_date"))


def with_pattern(days: DataFrame, origin: str) -> DataFrame:
    """Add what the forecast depends on: weekday and month as 0/1 columns, and years since ``origin``."""
    weekdays = {f"weekday_{i}": (iso_weekday("sale_date") == i).cast("double") for i in range(2, 8)}
    months = {f"month_{i}": (F.month("sale_date") == i).cast("double") for i in range(2, 13)}
    years = F.date_diff("sale_date", F.lit(origin).cast("date")) / 365.25
    return days.withColumns({**weekdays, **months, "years": years})


PATTERN = [*(f"weekday_{i}" for i in range(2, 8)), *(f"month_{i}" for i in range(2, 13)), "years"]


def fit_revenue(daily: DataFrame, until: str) -> PipelineModel | None:
    """Fit on daily revenue before the date ``until``; dates without revenue count as 0.

    Equal weekdays of a month are fitted by their mean, since single days without sales make the fit
    unstable in a small shop. None if nothing was sold before.
    """
    known = daily.filter((F.col("sale_date") < F.lit(until).cast("date")) & (F.col("revenue") > 0))
    first = known.agg(F.min("sale_date")).first()[0]
    if first is None:
        return None
    last = F.date_sub(F.lit(until).cast("date"), 1)
    days = calendar_days(daily.sparkSession, F.lit(first), last).join(known.select("sale_date", "revenue"), "sale_date", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    rows = with_pattern(days, until).groupBy(F.trunc("sale_date", "month"), *PATTERN[:-1]).agg(
        F.avg("years").alias("years"), F.avg(revenue).alias("label"), F.count(F.lit(1)).cast("double").alias("days")
    )
    stages = [
        VectorAssembler(inputCols=PATTERN, outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", weightCol="days", predictionCol="forecast", maxIter=50),
    ]
    return Pipeline(stages=stages).fit(rows.select(*PATTERN, "label", "days"))


def forecast_revenue(spark: SparkSession, model: PipelineModel | None, first: str, last: str) -> DataFrame:
    """(sale_date, forecast) for each date from ``first``, where the model's data ended, to ``last``."""
    days = calendar_days(spark, F.lit(first).cast("date"), F.lit(last).cast("date"))
    if model is None:
        return days.withColumn("forecast", F.lit(0.0))
    return model.transform(with_pattern(days, first)).select("sale_date", "forecast")
