"""Products to suggest to each customer, learned from what all customers bought.

Customers and products get vectors by matrix factorisation (alternating least squares), so that those
of a customer and of a product they are likely to buy point the same way. The factorisation takes
32-bit numbers: customers are numbered for it, product ids must fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.operators.keys import assign_keys
from bakehouse.session import materialize

WALK_IN = 1
SUGGESTED = 10


def purchases_by_customer(billed: DataFrame, lines: DataFrame) -> DataFrame:
    """Each sale's customer, date and different products, without walk-in sales."""
    known = billed.filter((F.col("customer_id") != WALK_IN) & F.col("sale_date").isNotNull())
    products = lines.filter(F.col("product_id").isNotNull()).select("sale_id", "product_id").distinct()
    return known.select("sale_id", "customer_id", "sale_date").join(products, "sale_id")


@dataclass(frozen=True)
class Tastes:
    """A fitted model and the number that each customer_id has in it."""

    model: ALSModel
    numbers: DataFrame

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        self.numbers.write.mode("overwrite").parquet(f"{path}/numbers")


def fit_tastes(bought: DataFrame, products: DataFrame, rank: int = 4, regularisation: float = 1.0, alpha: float = 1.0) -> Tastes | None:
    """Fit on how many sales of each customer hold each catalogue product; None if there are none."""
    counts = bought.join(products, "product_id", "left_semi").groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).cast("float").alias("sales")
    )
    counts = materialize(counts)
    if counts.isEmpty():
        return None
    numbers = assign_keys(counts.select("customer_id").distinct(), "number", ["customer_id"], distinct_rows=True)
    counts = counts.join(numbers, "customer_id").select("number", "product_id", "sales")
    # A fixed layout and order, so that the same purchases give the same model.
    parts = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    als = ALS(rank=rank, regParam=regularisation, alpha=alpha, implicitPrefs=True, seed=7)
    als.setUserCol("number").setItemCol("product_id").setRatingCol("sales")
    return Tastes(als.fit(counts.repartition(parts, "number").sortWithinPartitions("number", "product_id")), numbers)


def suggestions(tastes: Tastes | None, bought: DataFrame, products: DataFrame, number: int = SUGGESTED) -> DataFrame:
    """(customer_id, rank, product_id): the best products that a customer has not bought, from rank 1.

    Customers who bought nothing of the catalogue get its best sellers.
    """
    in_catalogue = bought.join(products, "product_id", "left_semi")
    if tastes is None:
        return in_catalogue.select("customer_id", F.lit(1).alias("rank"), "product_id").limit(0)
    own = in_catalogue.groupBy("customer_id").agg(F.collect_set("product_id").alias("own")).join(tastes.numbers, "customer_id")
    # The model also names products that a customer has, so it is asked for that many more. Customers
    # are asked for in groups that have up to 1, 2, 4, ... products, as one may have hundreds.
    own = own.withColumn("most", F.pow(F.lit(2), F.ceil(F.log2(F.size("own")))).cast("int"))
    # Every group below reads it.
    own = materialize(own)
    ranked = None
    for (most,) in sorted(own.select("most").distinct().collect()):
        group = tastes.model.recommendForUserSubset(own.filter(F.col("most") == most).select("number"), number + most)
        ranked = group if ranked is None else ranked.unionByName(group)
    fresh = F.filter(F.col("recommendations.product_id").cast("array<bigint>"), lambda p: ~F.array_contains("own", p))
    suggested = ranked.withColumn("number", F.col("number").cast("bigint")).join(own, "number").select(
        "customer_id", F.posexplode(F.slice(fresh, 1, number)).alias("rank", "product_id")
    )
    best = in_catalogue.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(number)
    best = best.agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("n"), "product_id"))).alias("best"))
    others = bought.select("customer_id").distinct().join(own, "customer_id", "left_anti")
    others = others.select("customer_id", F.posexplode(best.select("best.product_id").scalar()).alias("rank", "product_id"))
    return suggested.unionByName(others).withColumn("rank", F.col("rank") + 1)
