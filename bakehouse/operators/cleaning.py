"""Cleaning steps used by the loaders: conforming columns, location repair, gender lookup and
basket parsing. All are column expressions or joins; nothing runs row by row in Python."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.functions.text import first_word_lower, strip_outer

# Gender values of the customer table.
MALE, FEMALE, UNKNOWN = "masculino", "feminino", "desconhecido"

# The shop's default location, used when an address has an incomplete location.
DEFAULT_CITY, DEFAULT_STATE, DEFAULT_POSTAL_CODE = "Recife", "PE", "00000-000"
# Default of the street-number column when a sheet has no such column.
DEFAULT_NUMBER = "s/n"


def conform(df: DataFrame, renames: dict[str, str], types: dict[str, str] | None = None) -> DataFrame:
    """Select and rename columns for a target table, casting leniently (bad values become null)."""
    types = types or {}
    cols = []
    for src, dst in renames.items():
        c = F.col(f"`{src}`")
        if dst in types:
            c = c.try_cast(types[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def fill_together(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """If any column of the group is null, overwrite all of them with their defaults.

    This is not ``fillna``: a complete group keeps its values, an incomplete one is replaced as a
    whole. All replacements are computed from the original values in one projection.
    """
    any_null = F.lit(False)
    for name in defaults:
        any_null = any_null | F.col(name).isNull()
    return df.withColumns(
        {name: F.when(any_null, F.lit(value)).otherwise(F.col(name)) for name, value in defaults.items()}
    )


def infer_gender(df: DataFrame, name_col: str, lexicon: DataFrame, out_col: str = "gender") -> DataFrame:
    """Gender from the first name through a ``(first_name, gender)`` lexicon.

    The name is stripped of outer white space and lower-cased; the text before the first space
    is looked up. Only masculino and feminino are kept; anything else (ambos, unknown, null or
    blank names) is desconhecido. The lexicon join is left to the optimiser, which broadcasts it
    when its measured size is small.
    """
    lex = lexicon.select(F.col("first_name").alias("_first"), F.col("gender").alias("_lex_gender"))
    keyed = df.withColumn("_first", first_word_lower(name_col))
    joined = keyed.join(lex, "_first", "left")
    gender = F.when(F.col("_lex_gender").isin(MALE, FEMALE), F.col("_lex_gender")).otherwise(F.lit(UNKNOWN))
    return joined.withColumn(out_col, gender).drop("_first", "_lex_gender")


def explode_basket(df: DataFrame, basket_col: str = "basket") -> DataFrame:
    """One row per comma-separated basket entry: ``entry_no``, ``quantity``, ``item_name``.

    Each piece is stripped of outer white space; empty pieces count. ``quantity`` is the digits
    of the first digits-then-upper-case-X match (null if none or too large for an int);
    ``item_name`` is the text after that match and any white space, else empty. A null basket
    gives no rows.
    """
    exploded = df.select("*", F.posexplode(F.split(F.col(basket_col), ",", -1)).alias("entry_no", "_piece"))
    piece = strip_outer("_piece")
    digits = F.regexp_extract(piece, r"(\d+)X", 1)
    return exploded.withColumns(
        {
            "entry_no": F.col("entry_no").cast("int"),
            "quantity": F.when(digits != "", digits.try_cast("int")),
            "item_name": F.regexp_extract(piece, r"(?s)\d+X\s*(.*)", 1),
        }
    ).drop("_piece")


def unique_names(products: DataFrame) -> DataFrame:
    """``(product_name, product_id)`` for names held by exactly one catalogue product."""
    return (
        products.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("product_id"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def resolve_products(items: DataFrame, products: DataFrame, name_col: str = "item_name") -> DataFrame:
    """Product id of the single catalogue product whose name equals ``name_col`` exactly.

    Unknown or ambiguous names keep a null id, so the checks can report them.
    """
    names = unique_names(products).withColumnRenamed("product_name", name_col)
    return items.join(names, name_col, "left")
