"""References between tables, found in the data instead of declared.

A column refers to another if nearly all of its values occur there. Values of all columns are counted
once, grouped by value, and reduced to how many values lie in each combination of columns; pairs
of columns are only formed from these few combinations, never per value.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.session import materialize

# Percent of a column's values that must occur in the column it refers to.
LEAST_PERCENT = 90


def _column_values(table: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """(column, value, n): how often each value occurs in each numbered column; null values included."""
    # Values of one type are equal if their texts are.
    cells = [F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c, i in numbers.items()]
    return table.select(F.inline(F.array(*cells))).groupBy("column", "value").agg(F.count("*").alias("n"))


def discovered_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns of one type where the child's values nearly all occur in the parent.

    ``filled`` counts the child's non-null values, repeats included, and ``orphans`` those that the parent
    lacks. ``parent_unique`` tells whether a parent value identifies a row; equal rows count as one.
    """
    columns = [(name, column, kind) for name, table in tables.items() for column, kind in table.dtypes]
    # A column that is the only one of its type has no other to be compared with.
    shared = {kind for kind, n in Counter(kind for _, _, kind in columns).items() if n > 1}
    columns = [c for c in columns if c[2] in shared] or columns
    # Columns and types go by their numbers until few rows are left, as each value carries them.
    numbers = {name: {c: i for i, (table, c, _) in enumerate(columns) if table == name} for name in tables}
    values = reduce(DataFrame.unionByName, [_column_values(tables[n], of) for n, of in numbers.items() if of])
    kinds = list(dict.fromkeys(kind for _, _, kind in columns))
    kind = F.get(F.array(*[F.lit(kinds.index(k)) for _, _, k in columns]), F.col("column"))
    # A value is in at most as many columns as there are. Rows are sorted by value first, which soon tells them apart.
    owners = F.sort_array(F.collect_set("column").over(Window.partitionBy("value", kind)))
    found = values.select("column", "n", F.col("value").isNull().alias("missing"), owners.alias("owners"))
    # From here on only a few rows are left, whatever the size of the tables.
    found = materialize(found.groupBy("column", "missing", "owners").agg(F.sum("n").alias("n"), F.count("*").alias("values")))
    names = F.array(*[F.lit(f"{table}.{c}") for table, c, _ in columns])
    found = found.withColumns({"column": F.get(names, F.col("column")), "owners": F.transform("owners", lambda i: F.get(names, i))})
    pairs = found.filter("not missing").select(F.col("column").alias("child"), F.explode("owners").alias("parent"), "n")
    pairs = pairs.filter("child != parent").groupBy("child", "parent").agg(F.sum("n").alias("matched"))

    profile = found.groupBy("column").agg(
        F.coalesce(F.sum(F.when(~F.col("missing"), F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(~F.col("missing"), F.col("values"))), F.lit(0)).alias("different"),
        F.count_if("missing").alias("nulls"),
    )
    children = profile.select(F.col("column").alias("child"), "filled")
    rows = [t.distinct().agg(F.lit(n).alias("table"), F.count("*").alias("rows")) for n, t in tables.items()]
    rows = reduce(DataFrame.unionByName, rows)
    # With as many values as different rows, no two rows share one.
    profile = profile.withColumn("table", F.substring_index("column", ".", 1)).join(rows, "table")
    unique = profile.select(F.col("column").alias("parent"), ((F.col("nulls") == 0) & (F.col("different") == F.col("rows"))).alias("parent_unique"))
    kept = pairs.join(children, "child").filter(100 * F.col("matched") >= LEAST_PERCENT * F.col("filled")).join(unique, "parent")

    def part(column: str, name: str, place: int):
        return F.get(F.split(column, r"\.", 2), F.lit(place)).alias(name)

    return kept.select(
        part("child", "child_table", 0), part("child", "child_column", 1), part("parent", "parent_table", 0), part("parent", "parent_column", 1),
        "filled", (F.col("filled") - F.col("matched")).alias("orphans"), "parent_unique",
    )
