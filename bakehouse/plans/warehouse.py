"""The warehouse build job and catalog table creation.

``build_star`` derives the star from the shop's normalised tables, checks keys and foreign keys of
the star it would produce (the fact only where it changes), and only then writes, in dependency
order: six dimensions, two bridges, the fact. Surrogate keys are assigned by Spark; dimensions
already stored keep their keys and only unseen natural keys are added, so running the job again on
the same inputs adds nothing. Reviews have no key of their own, so the ids given to them are kept in
``review_ids``. ``build_warehouse`` does this for the shop's raw tables.

The fact is stored by ranges of sale ids, with a row count and digest of each range in
``fact_ranges``. A load compares its facts with these few rows, then reads and replaces only the
ranges that differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.operators import constraints as k
from bakehouse.operators import normalize as n
from bakehouse.operators import warehouse as w
from bakehouse.operators.sales import distinct_lines
from bakehouse.plans.tables import TABLE_ORDER
from bakehouse.sources.catalog import create_tables, location_for, read_if_exists
from bakehouse.sources.tables import ShopTables
from bakehouse.session import in_parallel, materialize, staged_table

STAR_ORDER = [
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_ingredient",
    "dim_supplier",
    "dim_feedback",
    "bridge_product_ingredient",
    "bridge_ingredient_supplier",
    "fact_sales",
]

STAR_KEYS: dict[str, list[str]] = {
    "dim_date": ["date_key"],
    "dim_customer": ["customer_key"],
    "dim_product": ["product_key"],
    "dim_ingredient": ["ingredient_key"],
    "dim_supplier": ["supplier_key"],
    "dim_feedback": ["feedback_key"],
    "bridge_product_ingredient": ["product_key", "ingredient_key"],
    "bridge_ingredient_supplier": ["ingredient_key", "supplier_key"],
    "fact_sales": ["sale_id", "product_key", "feedback_key"],
}

NATURAL_KEYS = {
    "dim_date": ["full_date"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_ingredient": ["ingredient_id"],
    "dim_supplier": ["supplier_id"],
    "dim_feedback": ["feedback_id"],
}

STAR_REFERENCES = [
    k.Reference("bridge_product_ingredient", "product_key", "dim_product", "product_key"),
    k.Reference("bridge_product_ingredient", "ingredient_key", "dim_ingredient", "ingredient_key"),
    k.Reference("bridge_ingredient_supplier", "ingredient_key", "dim_ingredient", "ingredient_key"),
    k.Reference("bridge_ingredient_supplier", "supplier_key", "dim_supplier", "supplier_key"),
    k.Reference("fact_sales", "date_key", "dim_date", "date_key"),
    k.Reference("fact_sales", "customer_key", "dim_customer", "customer_key"),
    k.Reference("fact_sales", "product_key", "dim_product", "product_key"),
    k.Reference("fact_sales", "feedback_key", "dim_feedback", "feedback_key"),
]


class StarViolation(RuntimeError):
    """Raised when the star would break a key or reference; nothing has been written."""


def _union_existing(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if existing is None else existing.select(*new.columns).unionByName(new)


def star_violations(
    new: dict[str, DataFrame], existing: dict[str, DataFrame | None] | None = None
) -> DataFrame:
    """Key and reference violations of the star as it would be after appending ``new``.

    Dimensions and bridges are checked whole (stored plus new rows): they are small next to the
    fact. Of the fact, ``new`` holds the whole content of every range of sales that changes. Facts of
    one key share a range, so that is enough to find repeated ones.
    """
    existing = existing or {name: None for name in new}
    whole = {name: _union_existing(existing.get(name), df) for name, df in new.items() if name != "fact_sales"}
    checks = [
        k.check_primary_keys({name: (df, STAR_KEYS[name]) for name, df in whole.items()}),
        k.check_primary_keys({name: (whole[name], cols) for name, cols in NATURAL_KEYS.items()}),
    ]
    if "fact_sales" in new:
        checks.append(k.key_duplicates(new["fact_sales"], "fact_sales", STAR_KEYS["fact_sales"]))
    refs = k.check_references({**whole, **{n: df for n, df in new.items() if n == "fact_sales"}}, STAR_REFERENCES)
    checks.append(
        refs.select(
            F.col("child_table").alias("table_name"),
            F.col("child_column").alias("key_column"),
            F.col("value").cast("string").alias("key_value"),
            F.col("rows").alias("occurrences"),
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Sale ids in one stored range of the fact. A star keeps the width it was first built with.
FACT_RANGE = 1 << 22


def _range_summaries(facts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Row count and digest of the facts in each of ``ranges``; equal facts give equal ones in any order."""
    columns = [c for c in facts.columns if c != "sale_range"]
    # Hashing skips nulls, so which columns are null is hashed as well.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    found = facts.groupBy("sale_range").agg(F.count(F.lit(1)).alias("facts"), F.sum(row).alias("digest"))
    zero = F.lit(0)
    return ranges.join(found, "sale_range", "left").select(
        "sale_range",
        F.coalesce("facts", zero).cast("bigint").alias("facts"),
        F.coalesce("digest", zero).cast("decimal(30,0)").alias("digest"),
    )


@dataclass(frozen=True)
class FactChange:
    """New content of the ranges of the stored fact that a load changes, and their summaries."""

    facts: DataFrame
    summaries: DataFrame

    def write(self, target: str) -> None:
        """Replace these ranges one by one; all others stay untouched.

        Their summaries are voided first, so a load that dies in between is noticed by the next one.
        """
        in_ranges = lambda df, name: (
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_range").parquet(f"{target}/{name}")
        )
        in_ranges(self.summaries.withColumn("facts", F.lit(-1).cast("bigint")), "fact_ranges")
        in_ranges(self.facts.repartitionByRange("sale_id", "product_key", "feedback_key"), "fact_sales")
        # Ranges without rows are not replaced by the write above.
        for row in self.summaries.filter("facts = 0").select("sale_range").collect():
            empty = self.facts.limit(0).drop("sale_range")
            empty.write.mode("overwrite").parquet(f"{target}/fact_sales/sale_range={row[0]}")
        in_ranges(self.summaries, "fact_ranges")


def changed_facts(
    facts: DataFrame, sales: DataFrame, stored: DataFrame | None, summaries: DataFrame | None, width: int = FACT_RANGE
) -> FactChange:
    """What storing ``facts``, all those of ``sales``, changes. Stored facts of other sales stay.

    The numbers of the changed ranges come to the driver so that only their files are read: one for
    every ``width`` sale ids at most.
    """
    sale_range = F.floor(F.col("sale_id") / width).cast("bigint").alias("sale_range")
    facts = staged_table(facts.select("*", sale_range), "facts")
    ranges = materialize(sales.select(sale_range).filter("sale_range is not null").distinct())
    if stored is None:
        # A table without any row still needs a file that names its columns.
        ranges = sales.sparkSession.range(1).select(F.col("id").alias("sale_range")) if ranges.isEmpty() else ranges
        return FactChange(facts, materialize(_range_summaries(facts, ranges)))

    def differing(found: DataFrame) -> DataFrame:
        return found if summaries is None else found.join(summaries, ["sale_range", "facts", "digest"], "left_anti")

    loaded = materialize(_range_summaries(facts, ranges))
    touched = [row[0] for row in differing(loaded).select("sale_range").collect()]
    in_touched = F.col("sale_range").isin(touched)
    others = stored.filter(in_touched).join(sales.select("sale_id"), "sale_id", "left_anti").select(*facts.columns)
    others = staged_table(others, "facts")
    # Ranges may differ only because this load does not hold all their sales. Counts and digests are
    # sums, so those of a whole range follow from its two parts without reading the loaded facts again.
    loaded = loaded.filter(in_touched)
    parts = loaded.unionByName(_range_summaries(others, loaded.select("sale_range")))
    whole = parts.groupBy("sale_range").agg(F.sum("facts").alias("facts"), F.sum("digest").cast("decimal(30,0)").alias("digest"))
    changed = materialize(differing(whole))
    merged = others.unionByName(facts.filter(in_touched))
    return FactChange(merged.join(changed.select("sale_range"), "sale_range", "left_semi").select(*facts.columns), changed)


@dataclass(frozen=True)
class StarInputs:
    """What a star is built from: normalised tables, each without copies of a row's id.

    ``first_addresses`` has each customer's city and state; ``lines`` has sale, product, quantity and
    the item's price, which may be null.
    """

    customers: DataFrame
    first_addresses: DataFrame
    sales: DataFrame
    lines: DataFrame
    products: DataFrame
    product_types: DataFrame
    ingredients: DataFrame
    suppliers: DataFrame
    reviews: DataFrame
    product_ingredients: DataFrame
    supplier_ingredients: DataFrame


def build_star(inputs: StarInputs, target: str, fact_range: int = FACT_RANGE) -> DataFrame:
    """Store the star's new and changed rows under ``target`` once they pass the checks; return row counts."""
    spark = inputs.sales.sparkSession
    existing = {name: read_if_exists(spark, f"{target}/{name}") for name in STAR_ORDER}

    stored_ids = read_if_exists(spark, f"{target}/review_ids")
    new_ids = n.feedback_ids(inputs.reviews, stored_ids).transform(materialize)
    feedback = _union_existing(stored_ids, new_ids)

    # The six dimensions are independent: their key assignments run side by side. Every new row is
    # computed once: the fact, the checks and the writes then read the same data.
    dimensions = {
        "dim_date": lambda: w.dim_date(inputs.sales, existing["dim_date"]),
        "dim_customer": lambda: w.dim_customer(inputs.customers, inputs.first_addresses, existing["dim_customer"]),
        "dim_product": lambda: w.dim_product(inputs.products, inputs.product_types, existing["dim_product"]),
        "dim_ingredient": lambda: w.dim_ingredient(inputs.ingredients, existing["dim_ingredient"]),
        "dim_supplier": lambda: w.dim_supplier(inputs.suppliers, existing["dim_supplier"]),
        "dim_feedback": lambda: w.dim_feedback(feedback, existing["dim_feedback"]),
    }
    new: dict[str, DataFrame] = in_parallel(
        {name: lambda name=name, build=build: staged_table(build(), name) for name, build in dimensions.items()}
    )
    full = {name: _union_existing(existing[name], df) for name, df in new.items()}
    bridges_and_fact = {
        "bridge_product_ingredient": w.bridge_product_ingredient(
            inputs.product_ingredients, full["dim_product"], full["dim_ingredient"]
        ),
        "bridge_ingredient_supplier": w.bridge_ingredient_supplier(
            inputs.supplier_ingredients, full["dim_ingredient"], full["dim_supplier"]
        ),
        "fact_sales": w.fact_sales(
            w.reviewed_lines(inputs.sales, inputs.lines, inputs.products, feedback),
            feedback,
            full["dim_date"],
            full["dim_customer"],
            full["dim_product"],
            full["dim_feedback"],
        ),
    }
    for name, df in bridges_and_fact.items():
        old = existing[name]
        # The anti join puts its key columns first; keep the table's own column order.
        if old is not None and name != "fact_sales":
            df = df.join(old.select(*STAR_KEYS[name]), STAR_KEYS[name], "left_anti").select(*df.columns)
        new[name] = df
    fact_change = changed_facts(
        new["fact_sales"], inputs.sales, existing.pop("fact_sales"), read_if_exists(spark, f"{target}/fact_ranges"), fact_range
    )
    new |= in_parallel({name: partial(staged_table, new[name], name) for name in STAR_ORDER[6:8]})
    new["fact_sales"] = fact_change.facts

    violations = star_violations(new, existing)
    if not violations.isEmpty():
        raise StarViolation(f"star not written: {violations.limit(20).collect()}")

    def append(name: str) -> None:
        if name == "fact_sales":
            if not fact_change.summaries.isEmpty():
                fact_change.write(target)
        else:
            new[name].write.mode("append").parquet(f"{target}/{name}")

    # Before the dimension that uses them, so an id is never given twice.
    new_ids.write.mode("append").parquet(f"{target}/review_ids")

    # Dimensions first, then bridges, then the fact; tables of one level are written together.
    for level in (STAR_ORDER[:6], STAR_ORDER[6:8], STAR_ORDER[8:]):
        in_parallel({name: partial(append, name) for name in level})
    counts = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in STAR_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_warehouse(tables: ShopTables, target: str, fact_range: int = FACT_RANGE) -> DataFrame:
    """Build or extend the star under ``target`` from the shop's raw tables."""
    inputs = StarInputs(
        customers=n.customers(tables.shoppers, tables.name_genders),
        first_addresses=n.first_addresses(tables.shoppers),
        sales=staged_table(n.sales(tables.purchases), "sales"),
        lines=distinct_lines(tables.purchase_lines),
        products=n.products(tables.products),
        product_types=n.product_types(tables.product_kinds),
        ingredients=n.ingredients(tables.ingredient_sources),
        suppliers=n.suppliers(tables.providers),
        reviews=tables.reviews,
        product_ingredients=tables.recipe_links,
        supplier_ingredients=tables.ingredient_sources,
    )
    return build_star(inputs, target, fact_range)


def build_from_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build or extend the star under ``target`` from the normalised tables written under ``source``.

    Their items have no price of their own, so each takes its product's. Without a table that links
    products to ingredients that bridge is empty.
    """
    read = {name: spark.read.parquet(f"{source}/{name}") for name in TABLE_ORDER}
    place = F.min_by(F.struct("city", "state"), "address_id").alias("_a")
    links = read_if_exists(spark, f"{source}/product_ingredients")
    if links is None:
        links = spark.createDataFrame([], "product_id bigint, ingredient_id bigint")
    inputs = StarInputs(
        customers=read["customers"],
        first_addresses=read["customer_addresses"].groupBy("customer_id").agg(place).select("customer_id", "_a.*"),
        sales=read["sales"],
        lines=read["sale_items"].withColumn("unit_price", F.lit(None).cast("decimal(13,2)")),
        products=read["products"],
        product_types=read["product_types"],
        ingredients=read["ingredients"],
        suppliers=read["suppliers"],
        reviews=read["feedback"],
        product_ingredients=links,
        supplier_ingredients=read["supplier_ingredients"],
    )
    return build_star(inputs, target)


def resolved_facts(spark: SparkSession, star: str) -> DataFrame:
    """The facts of a stored star with what their keys stand for: date, customer, product and review."""
    read = {name: spark.read.parquet(f"{star}/{name}") for name in STAR_ORDER}
    return (
        read["fact_sales"]
        .join(read["dim_date"].select("date_key", "full_date"), "date_key")
        .join(read["dim_customer"].select("customer_key", "customer_id", "city"), "customer_key")
        .join(read["dim_product"].select("product_key", "product_id", "type_name"), "product_key")
        .join(read["dim_feedback"].select("feedback_key", "rating", "comment"), "feedback_key")
        .select(
            "sale_id",
            "full_date",
            "customer_id",
            "city",
            "product_id",
            "type_name",
            "rating",
            "comment",
            "quantity",
            "unit_price",
            "line_total",
        )
    )


def dimension_keys(spark: SparkSession, star: str) -> DataFrame:
    """Every row of a stored star's dimensions: its natural key as text and its surrogate key.

    A review is named by its sale, rating, comment and number among equal reviews, joined by ``|``
    with ``\\N`` for a missing value.
    """
    parts = []
    for name, (natural,) in NATURAL_KEYS.items():
        dimension, key = spark.read.parquet(f"{star}/{name}"), STAR_KEYS[name][0]
        text = F.col(natural).cast("string")
        if name == "dim_feedback":
            ids = spark.read.parquet(f"{star}/review_ids")
            copy = F.get_json_object("review", "$.copy")
            named = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in ("sale_id", "rating", "comment")], copy)
            dimension, text = dimension.select(key, natural).join(ids.select(natural, named.alias("_name")), natural), F.col("_name")
        parts.append(dimension.select(F.lit(name).alias("table_name"), text.alias("natural_key"), F.col(key).alias("key")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole warehouse job over a folder of shop tables; output beside the session's warehouse."""
    return build_warehouse(ShopTables(spark, data_dir), location_for(spark, "star", data_dir))


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty normalised and star tables in catalog databases for a folder's load.

    Tables that already exist are kept; the result lists every table of both databases.
    """
    base = location_for(spark, "catalog", data_dir)
    suffix = base.rsplit("-", 1)[-1]
    created = []
    for model in ("normalised", "star"):
        database = f"bakehouse_{model}_{suffix}"
        created += [(database, t) for t in create_tables(spark, database, f"{base}/{model}", model)]
    rows = []
    for model in ("normalised", "star"):
        database = f"bakehouse_{model}_{suffix}"
        rows += [(database, t.name, (database, t.name) in created) for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "database string, table_name string, created_now boolean")
