"""Customers over time and across products: who groups of customers share, and what they buy one visit after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.session import materialize

# Theta sketches keep 2^14 hashes, at most 128 KB a group. The standard error is below 1 % of both groups together.
SKETCH_BITS = 14
WALK_IN_CUSTOMER = 1
# Longer than any history: sequences are not cut.
ANY_LENGTH = 1 << 20


def customer_sketches(sales: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One small summary (group, sketch) of the customers of every month and every product type.

    ``sales`` are billed sales, ``lines`` their item lines. A sketch holds each customer once,
    however often they bought. Rows are summarised before the shuffle, so a busy month is no hot key.
    """
    known = sales.filter("customer_id is not null").select("sale_id", "customer_id", "sale_date")
    months = known.filter("sale_date is not null").select(F.date_format("sale_date", "yyyy-MM").alias("group"), "customer_id")
    typed = products.filter("product_type_id is not null").select("product_id", "product_type_id").distinct()
    bought = lines.select("sale_id", "product_id").join(typed, "product_id").join(known, "sale_id")
    types = bought.select(F.concat(F.lit("type "), F.col("product_type_id").cast("string")).alias("group"), "customer_id")
    return months.unionByName(types).groupBy("group").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def merge_sketches(*summaries: DataFrame) -> DataFrame:
    """Summaries of several loads as one; customers found in more than one load count once."""
    first, *others = summaries
    for other in others:
        first = first.unionByName(other)
    return first.groupBy("group").agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))


def shared_customers(sketches: DataFrame) -> DataFrame:
    """Estimated number of customers that any two groups share, also where they share none.

    The result has a row for each pair of groups, of which there are as many as months and product types.
    """
    a = sketches.select(F.col("group").alias("group_a"), F.col("sketch").alias("_a"))
    b = sketches.select(F.col("group").alias("group_b"), F.col("sketch").alias("_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double")
    return a.join(b, F.col("group_a") < F.col("group_b")).select("group_a", "group_b", shared.alias("shared_customers"))


def purchase_sequences(sales: DataFrame, lines: DataFrame, one_in: int = 20) -> DataFrame:
    """Lists of products that at least one in ``one_in`` customers bought in that order, each on a later date.

    ``sales`` are billed sales, ``lines`` their item lines. Other purchases may lie between, and a product may
    recur. The walk-in customer is no person and is left out; sales without a date or customer are, too.
    """
    known = sales.filter(f"sale_date is not null and customer_id <> {WALK_IN_CUSTOMER}").select("sale_id", "customer_id", "sale_date")
    known = materialize(known)
    customers = known.agg(F.count_distinct("customer_id")).first()[0]
    bought = lines.filter("product_id is not null").select("sale_id", "product_id").join(known, "sale_id")
    visits = bought.groupBy("customer_id", "sale_date").agg(F.collect_set("product_id").alias("products"))
    history = F.transform(F.sort_array(F.collect_list(F.struct("sale_date", "products"))), lambda visit: visit["products"])
    # Stored once in all shuffle partitions: the miner reads them in every round and works in as many tasks.
    histories = materialize(visits.groupBy("customer_id").agg(history.alias("sequence")).select("sequence"))
    least = -(-customers // one_in)
    # The miner rounds its share up to a count of the histories, so it gets a share just below the wanted count.
    share = max(0.0, (least - 0.5) / max(1, histories.count()))
    miner = PrefixSpan(minSupport=share, maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories)
    # Products of one visit have no order, so each step of a list is a single product.
    lists = found.filter((F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1) & (F.col("freq") >= least))
    return lists.select(F.flatten("sequence").alias("products"), F.size("sequence").alias("length"), F.col("freq").alias("support"))
