"""Products meant by basket entries whose name is misspelt or written another way.

Names are compared by a similarity join: with at most two edits between two names, at least one of
three pieces of the first stands unchanged in the second, moved by two places at most. So names are
joined on pieces, and edits are only counted for pairs that share one. Equal names are matched once,
however many entries hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakehouse.functions.text import collapse_spaces_lower, digits_only, strip_outer
from bakehouse.operators.cleaning import explode_basket, resolve_products
from bakehouse.operators.sales import current_sales
from bakehouse.session import staged_table

MOST_EDITS = 2


def _bounds(length: Column, piece: Column) -> tuple[Column, Column]:
    """Where one of the pieces of a name of this length begins and ends."""
    pieces = MOST_EDITS + 1
    return F.floor(piece * length / pieces).cast("int"), F.floor((piece + 1) * length / pieces).cast("int")


def similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known_name, edits): pairs of names with the same digits and at most two edits between them.

    Both inputs have distinct non-null names, in ``name`` and ``known_name``.
    """
    pieces = F.sequence(F.lit(0), F.lit(MOST_EDITS))
    lengths = known.select("known_name", F.length("known_name").alias("length"), F.explode(pieces).alias("piece"))
    begin, end = _bounds(F.col("length"), F.col("piece"))
    left = lengths.select("known_name", "length", "piece", F.substring("known_name", begin + 1, end - begin).alias("part"))

    size = F.length("name")
    near = F.sequence(F.greatest(size - MOST_EDITS, F.lit(0)), size + MOST_EDITS)
    right = names.select("name", F.explode(near).alias("length")).select("*", F.explode(pieces).alias("piece"))
    right = right.select("*", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))).alias("shift"))
    at = begin + F.col("shift")
    right = right.filter((at >= 0) & (at + end - begin <= size))
    right = right.select("name", "length", "piece", F.substring("name", at + 1, end - begin).alias("part")).distinct()

    pairs = left.join(right, ["length", "piece", "part"]).select("name", "known_name").distinct()
    pairs = pairs.filter(digits_only("name") == digits_only("known_name"))
    return pairs.withColumn("edits", F.levenshtein("name", "known_name", MOST_EDITS)).filter("edits >= 0")


def repaired_basket_entries(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Basket entries without an exactly named product, with the one product whose name is nearest.

    An entry reads as a number, x and a name, or is all name. Letter case and the amount of white
    space never matter. ``candidates`` counts the products with the fewest ``edits``; ``product_id``
    is null unless there is just one.
    """
    baskets = current_sales(purchases, ("basket",)).select("sale_id", "basket")
    items = resolve_products(explode_basket(baskets), products.select("product_id", "product_name"))
    text = strip_outer(F.get(F.split("basket", ",", -1), F.col("entry_no")))
    open_items = items.filter("product_id is null").select("sale_id", "entry_no", text.alias("text"))
    numbered = r"(?s)^([0-9]+)\s*[xX]\s*(\S.*)$"
    name = F.when(F.col("text").rlike(numbered), F.regexp_extract("text", numbered, 2)).otherwise(F.col("text"))
    entries = open_items.select(
        "sale_id", "entry_no", name.alias("written_name"), F.regexp_extract("text", numbered, 1).try_cast("int").alias("quantity"),
        collapse_spaces_lower(name).alias("name"),
    )
    # Baskets are read once for the names and the result. Empty entries are left out only now: as a
    # filter on the text of baskets, that would be worked out for every entry before products are found.
    entries = staged_table(entries, "basket-entries").filter("written_name != ''")
    catalogue = products.filter("product_name is not null").groupBy(collapse_spaces_lower("product_name").alias("known_name"))
    catalogue = catalogue.agg(F.count("*").alias("products"), F.min("product_id").alias("product_id"))
    pairs = similar_names(entries.select("name").distinct(), catalogue.select("known_name")).join(catalogue, "known_name")
    by_edits = pairs.groupBy("name", "edits").agg(F.sum("products").alias("candidates"), F.min("product_id").alias("product_id"))
    nearest = by_edits.groupBy("name").agg(F.min(F.struct("edits", "candidates", "product_id")).alias("best"))
    return entries.join(nearest, "name", "left").select(
        "sale_id",
        "entry_no",
        "written_name",
        "quantity",
        F.when(F.col("best.candidates") == 1, F.col("best.product_id")).alias("product_id"),
        F.coalesce("best.candidates", F.lit(0)).cast("int").alias("candidates"),
        F.col("best.edits").alias("edits"),
    )
