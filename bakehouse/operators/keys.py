"""Surrogate keys and column defaults.

``assign_keys`` numbers rows 1..n in a total order without collapsing the data into one
partition:

1. identical rows are collapsed to one row with a count (partial aggregation, so a group of
   copies never reaches a single task whole);
2. the distinct rows are range-partitioned on the ordering, tagged with their bucket and
   checkpointed (range bounds come from a sample, so the bucketing is fixed before counting);
3. each bucket's offset is the sum of the counts of the buckets before it (one row per bucket,
   so broadcasting it is bounded by the bucket count) and each distinct row's first key is its
   bucket offset plus the running count inside the bucket;
4. rows with copies expand back into consecutive keys, in chunks of at most ``chunk_rows`` keys
   so a huge group of copies is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.session import checkpoint_dir, materialize

CHUNK_ROWS = 1 << 20


def _order_cols(order_by) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: list[str],
    existing: DataFrame | None = None,
    natural_key: list[str] | None = None,
    buckets: int | None = None,
    chunk_rows: int = CHUNK_ROWS,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``key`` numbering the rows of ``df`` from 1 in ``order_by`` order.

    Rows equal in every column take consecutive keys; remaining columns break ties so the
    numbering is deterministic. With ``existing`` (a table already holding ``key`` and the
    ``natural_key`` columns) only rows whose natural key is unseen are numbered, continuing after
    the largest existing key; the returned frame holds just those new rows. Callers whose rows
    are already distinct (a dimension keyed by its natural key) pass ``distinct_rows`` to skip
    collapsing copies.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    columns = df.columns
    base: Column = F.lit(0).cast("bigint")
    if existing is not None:
        if not natural_key:
            raise ValueError("natural_key is required with existing")
        df = df.join(existing.select(*natural_key), natural_key, "left_anti").select(*columns)
        base = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)).cast("bigint")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = _order_cols(list(order_by) + [c for c in columns if c not in order_by])

    if distinct_rows:
        distinct = df.withColumn("_copies", F.lit(1).cast("bigint"))
    else:
        distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    tagged = materialize(distinct.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()))
    sizes = tagged.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    # One row per bucket: a window without partitioning is bounded by the bucket count.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    earlier_in_bucket = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first_keys = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        "_first", base + F.col("_offset") + F.coalesce(F.sum("_copies").over(earlier_in_bucket), F.lit(0)) + 1
    )
    single = first_keys.filter(F.col("_copies") == 1).withColumn(key, F.col("_first").cast("bigint"))
    if distinct_rows:
        return single.select(*columns, key)
    copies = first_keys.filter(F.col("_copies") > 1)
    chunks = copies.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk_rows)))
    ).withColumn("_start", F.col("_first") + F.col("_chunk") * chunk_rows)
    chunk_end = F.least(F.col("_start") + chunk_rows - 1, F.col("_first") + F.col("_copies") - 1)
    expanded = chunks.repartition("_start").withColumn(key, F.explode(F.sequence(F.col("_start"), chunk_end)))
    return single.select(*columns, key).unionByName(expanded.select(*columns, key))


def apply_defaults(df: DataFrame, columns: list[tuple[str, str]], defaults: dict[str, object]) -> DataFrame:
    """Shape ``df`` to ``columns`` (name, type): an omitted column takes its default or null.

    Explicit nulls in columns that are present stay null, as in a database insert that lists
    the column.
    """
    out = []
    for name, dtype in columns:
        if name in df.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name in defaults:
            out.append(F.lit(defaults[name]).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)
