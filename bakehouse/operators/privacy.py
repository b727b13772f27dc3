"""Sales that can be given away: pseudonyms for customers, and no traits that few of them share."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.sources.catalog import read_if_exists

TRAITS = ("gender", "birth_decade", "city")


def stored_secret(spark: SparkSession, path: str) -> DataFrame:
    """The one row of random keys stored under ``path``; made there on first use."""
    if read_if_exists(spark, path) is None:
        keys = [(secrets.token_hex(32), secrets.token_hex(32))]
        spark.createDataFrame(keys, "inner_key string, outer_key string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def with_codes(customers: DataFrame, secret: DataFrame) -> DataFrame:
    """Add ``customer_code``, a keyed hash of the customer id.

    The id is hashed twice, each time behind a random key, so nobody without the keys can work out the
    codes of known ids. The keys are read by the job itself and show in no plan.
    """
    inner, outer = (secret.select(key).scalar() for key in ("inner_key", "outer_key"))
    return customers.withColumn(
        "customer_code", F.sha2(F.concat(outer, F.sha2(F.concat(inner, F.col("customer_id").cast("string")), 256)), 256)
    )


def common_traits(customers: DataFrame, least: int = 5) -> DataFrame:
    """Gender, decade of birth and city of each customer; all null if fewer than ``least`` customers share them.

    A missing trait counts as a value. Customers are counted by traits before the join, so a large
    group does not travel as a whole.
    """
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    traits = customers.withColumn("birth_decade", decade).select("customer_id", *TRAITS)
    common = traits.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least)
    common = common.select(*[F.col(c).alias(f"_{c}") for c in TRAITS], F.lit(True).alias("_common"))
    same = [traits[c].eqNullSafe(common[f"_{c}"]) for c in TRAITS]
    joined = traits.join(common, same[0] & same[1] & same[2], "left")
    return joined.select("customer_id", *[F.when(F.col("_common"), F.col(c)).alias(c) for c in TRAITS])


def anonymous_sales(current: DataFrame, customers: DataFrame, secret: DataFrame, least: int = 5) -> DataFrame:
    """Current sales of known customers with a pseudonym and common traits instead of the customer."""
    people = with_codes(common_traits(customers, least), secret)
    return current.join(people, "customer_id").select(
        "sale_id", "customer_code", *TRAITS, "sale_date", F.col("status_key").alias("status"), "total"
    )
