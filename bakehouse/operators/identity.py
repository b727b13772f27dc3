"""Customer identity resolution: ids that belong to the same person, linked transitively.

Ids sharing a matching key (a valid tax id, or a normalised name with a postal code) are linked
to the least id holding that key - a star per key, never all pairs - and the connected
components of those links are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which converges in a
logarithmic number of rounds. Each round is a few aggregations and joins; the edge set is
checkpointed every round so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakehouse.functions.text import collapse_spaces_lower, digits_only
from bakehouse.session import checkpoint_dir, materialize


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of a node to the node's least neighbourhood member."""
    sym = _both_ways(edges)
    least = sym.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    larger = sym.join(least, "a").filter(F.col("b") > F.col("a"))
    return _canonical(larger.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    smaller = _both_ways(edges).filter(F.col("b") < F.col("a"))
    least = smaller.groupBy("a").agg(F.min("b").alias("m"))
    to_least = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(to_least.unionByName(least.select("a", F.col("m").alias("b"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the least node of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b``.
    """
    checkpoint_dir(nodes.sparkSession)
    current = _canonical(edges).transform(materialize)
    changed = True
    while changed:
        nxt = _small_star(_large_star(current)).transform(materialize)
        # Both edge sets are distinct: equal sizes and one-way containment mean equal sets.
        changed = nxt.count() != current.count() or not nxt.exceptAll(current).isEmpty()
        current = nxt
    # At convergence every component is a star around its least node.
    centre = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.select("node").distinct().join(centre, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def _key_edges(members: DataFrame, key: Column) -> DataFrame:
    """Star edges: every id holding a key links to the least id holding it."""
    keyed = members.select(key.alias("_key"), F.col("customer_id")).filter(F.col("_key").isNotNull()).distinct()
    least = keyed.groupBy("_key").agg(F.min("customer_id").alias("_least"))
    return keyed.join(least, "_key").select(F.col("customer_id").alias("a"), F.col("_least").alias("b"))


def identity_groups(shoppers: DataFrame) -> DataFrame:
    """(customer_id, group_id): group_id is the least customer id of the person's group.

    Links: (a) the tax id's digits, when they are 11 and not all zeros; (b) the name (trimmed,
    inner white space collapsed, lower-cased) together with the postal code's digits.
    """
    tax = digits_only("tax_id")
    tax_key = F.when((F.length(tax) == 11) & (tax != "00000000000"), tax)
    name = collapse_spaces_lower("name")
    postal = digits_only("postal_code")
    both = F.col("name").isNotNull() & F.col("postal_code").isNotNull()
    name_key = F.when(both, F.concat_ws("\u0000", name, postal))
    people = shoppers.filter(F.col("customer_id").isNotNull())
    edges = _key_edges(people, F.concat(F.lit("t:"), tax_key)).unionByName(
        _key_edges(people, F.concat(F.lit("n:"), name_key))
    )
    nodes = people.select(F.col("customer_id").alias("node"))
    groups = connected_components(nodes, edges)
    return groups.select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))


def merged_customers(groups: DataFrame, customers: DataFrame, billed: DataFrame) -> DataFrame:
    """One row per person: what is known of them under their ids, and the billed sales of all these ids.

    ``groups`` is the result of ``identity_groups``. Name, tax id and birth date each come from the
    lowest id that has them. Sales are summed per id first, so a customer with very many is small.
    """
    sales = billed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_sales"), F.sum("total").alias("_revenue"))

    def known(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("customer_id"))).alias(column)

    people = groups.join(customers, "customer_id", "left").join(sales, "customer_id", "left").groupBy("group_id")
    return people.agg(
        F.count(F.lit(1)).alias("registrations"),
        known("name"),
        known("tax_id"),
        known("birth_date"),
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    ).withColumnRenamed("group_id", "customer_id")
