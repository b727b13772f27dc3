"""Key, reference and column checks, reported as DataFrames of violations.

Parquet enforces no constraint, so each rule is a table-level Spark job: duplicate keys are a
grouped count, orphan references an anti join of the child's *distinct* values (aggregated
first, so a hot foreign key is one row by then), column rules one projection and an explode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_duplicates(df: DataFrame, table: str, key: str | list[str]) -> DataFrame:
    """Key values held by more than one row (exact repeats counted); null keys ignored.

    A composite key is reported as its column names and values joined by commas.
    """
    cols = [key] if isinstance(key, str) else list(key)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    value = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    return (
        df.filter(not_null)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("key_column"),
            value.alias("key_value"),
            "occurrences",
        )
    )


def check_primary_keys(tables: dict[str, tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """``{table: (df, key_columns)}`` -> table_name, key_column, key_value, occurrences."""
    return _union([key_duplicates(df, name, key) for name, (df, key) in tables.items()])


def orphans(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values absent from the parent column, with the child rows holding each."""
    counts = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_col).alias(child_col)).filter(F.col(child_col).isNotNull())
    return counts.join(keys, child_col, "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.col(child_col).cast("bigint").alias("value"),
        F.col("rows").cast("bigint"),
    )


@dataclass(frozen=True)
class Reference:
    child_table: str
    child_col: str
    parent_table: str
    parent_col: str


def check_references(tables: dict[str, DataFrame], refs: list[Reference]) -> DataFrame:
    return _union(
        [
            orphans(tables[r.child_table], r.child_table, r.child_col, tables[r.parent_table], r.parent_col)
            for r in refs
        ]
    )


def rule_violations(df: DataFrame, table: str, key_col: str, rules: dict[str, Column]) -> DataFrame:
    """One row per table row and broken rule: table_name, row_key (key column as text), rule."""
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (
        df.select(F.col(key_col).cast("string").alias("row_key"), hits.alias("_rules"))
        .filter(F.size("_rules") > 0)
        .select(F.lit(table).alias("table_name"), "row_key", F.explode("_rules").alias("rule"))
    )


def check_columns(checks: list[tuple[DataFrame, str, str, dict[str, Column]]]) -> DataFrame:
    return _union([rule_violations(df, t, k, rules) for df, t, k, rules in checks])


def too_long(col: str, n: int) -> Column:
    """Longer than ``n`` Unicode characters."""
    return F.length(F.col(col)) > n
