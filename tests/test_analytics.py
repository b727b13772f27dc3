"""Analytical queries: reference SQL where exact, brute force and stated bounds otherwise."""

import itertools
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bakehouse.operators import baskets, estimates, identity, learning
from bakehouse.plans import analytics as a
from tests.oracle import assert_matches, duckdb_rows, reference_sql

EXACT = ["units_by_ingredient", "supplier_revenue_exposure", "rating_by_product", "product_pair_counts", "basket_lines_mismatch"]

BILLED = """
WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) * FROM purchase_lines)
"""


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_exact_analytics_match_reference(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(getattr(a, name)(spark, data_dir), data_dir, reference_sql(name))


def _baskets(data_dir):
    _, rows = duckdb_rows(data_dir, BILLED + """
        SELECT b.sale_id, list(DISTINCT l.product_id) FILTER (WHERE l.product_id IS NOT NULL)
        FROM billed b LEFT JOIN lines l ON l.sale_id = b.sale_id GROUP BY 1""")
    return [frozenset(items or []) for _, items in rows]


def test_frequent_sets_equal_brute_force(spark, small_dir):
    got = {tuple(r.items): (r.size, r.support) for r in a.frequent_product_sets(spark, small_dir).collect()}
    found = _baskets(small_dir)
    n = len(found)
    support = defaultdict(int)
    # Level-wise enumeration over the test's small baskets.
    frequent = {frozenset([i]) for b in found for i in b}
    size = 1
    expected = {}
    while frequent:
        counts = {s: sum(1 for b in found if s <= b) for s in frequent}
        keep = {s for s, c in counts.items() if c * 1000 >= 5 * n}
        for s in keep:
            if len(s) >= 2:
                expected[tuple(sorted(s))] = (len(s), counts[s])
        size += 1
        frequent = {x | y for x in keep for y in keep if len(x | y) == size}
    assert got == expected
    assert all(s >= 2 for s, _ in got.values())


def test_frequent_sets_threshold_counts_empty_baskets(spark):
    # Made-up sales: 3 baskets, two with {1, 2}; 1000 billed sales in all.
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 3)], "sale_id long, product_id long")
    billed = spark.range(1, 1001).withColumnRenamed("id", "sale_id")
    rows = baskets.frequent_product_sets(billed, lines, support_per_mille=2).collect()
    assert [(list(r.items), r.support) for r in rows] == [([1, 2], 2)]
    assert baskets.frequent_product_sets(billed, lines, support_per_mille=3).collect() == []


def _union_find_groups(data_dir):
    _, rows = duckdb_rows(data_dir, "SELECT customer_id, name, tax_id, postal_code FROM shoppers WHERE customer_id IS NOT NULL")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(set)
    for cid, name, tax, postal in rows:
        parent.setdefault(cid, cid)
        digits = re.sub(r"[^0-9]", "", tax or "")
        if tax is not None and len(digits) == 11 and digits != "0" * 11:
            keys[("t", digits)].add(cid)
        if name is not None and postal is not None:
            norm = re.sub(r"[ \t\n\r\f\x0b]+", " ", re.sub(r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$", "", name)).lower()
            keys[("n", norm, re.sub(r"[^0-9]", "", postal))].add(cid)
    for members in keys.values():
        first, *rest = sorted(members)
        for m in rest:
            ra, rb = find(first), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    return {c: min(x for x in parent if find(x) == find(c)) for c in parent}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_identity_groups_equal_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.customer_id: r.group_id for r in a.customer_identity_groups(spark, data_dir).collect()}
    expected = _union_find_groups(data_dir)
    assert got == expected
    assert any(c != g for c, g in got.items())  # the tables do hold re-registered people


def test_identity_groups_follow_long_chains(spark):
    # Made-up customers linked in a chain: tax ids pair 1-2, 3-4, ...; names pair 2-3, 4-5, ...
    rows = []
    for i in range(1, 41):
        tax = f"{(i + 1) // 2:011d}"
        name = f"Pessoa {i // 2}"
        rows.append((i, name if i % 2 == 0 else f"pessoa  {(i - 1) // 2} ", tax, "50000-000"))
    shoppers = spark.createDataFrame(rows, "customer_id long, name string, tax_id string, postal_code string")
    groups = {r.group_id for r in identity.identity_groups(shoppers).collect()}
    assert groups == {1}


def test_approx_distinct_within_bound(spark, small_dir):
    est = {(r.year, r.month): r.customers_estimate for r in a.approx_distinct_customers_by_month(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, BILLED + """SELECT CAST(year(sale_date) AS INT), CAST(month(sale_date) AS INT),
        count(DISTINCT customer_id) FROM billed WHERE sale_date IS NOT NULL GROUP BY 1, 2""")
    assert set(est) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(est[(y, m)] - n) <= 0.05 * n


def test_ticket_quantiles_within_rank_bound(spark, odd_dir):
    got = {(r.year, r.month): (r.median_total, r.p90_total) for r in a.approx_ticket_quantiles(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, BILLED + """SELECT CAST(year(sale_date) AS INT), CAST(month(sale_date) AS INT),
        list(total ORDER BY total) FROM billed WHERE sale_date IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(y, m) for y, m, _ in rows}
    for y, m, totals in rows:
        n = len(totals)
        median, p90 = got[(y, m)]
        assert median <= p90
        for value, q in ((median, 0.5), (p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products_within_bound(spark, odd_dir):
    got = {r.product_id: r.units_estimate for r in a.approx_top_products_by_units(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, BILLED + """SELECT l.product_id, sum(l.quantity) FROM lines l JOIN billed b USING (sale_id)
        WHERE l.product_id IS NOT NULL GROUP BY 1 HAVING sum(l.quantity) IS NOT NULL""")
    exact = dict(rows)
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.01 * exact[pid]
        assert exact[pid] >= 0.99 * twentieth


def test_sample_is_stratified_and_repeatable(spark, small_dir):
    first = a.sample_sales_by_status(spark, small_dir)
    ids = [r.sale_id for r in first.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.sale_id for r in a.sample_sales_by_status(spark, small_dir).collect())
    kept = defaultdict(int)
    for r in first.collect():
        kept[r.status] += 1
    _, strata = duckdb_rows(small_dir, BILLED + "SELECT skey, count(*) FROM cur GROUP BY 1")
    for status, n in strata:
        p = 0.01 if status == "FATURADO" else 0.1
        assert abs(kept[status] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_uniform_hash_is_spread(spark):
    u = spark.range(20000).select(estimates.uniform_from_key(F.col("id"), 7).alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.02


def test_review_model_accuracy_and_case_law(spark, small_dir):
    out = a.review_rating_model(spark, small_dir)
    _, rows = duckdb_rows(small_dir, "SELECT count(*) FROM reviews WHERE comment IS NOT NULL AND trim(comment) <> ''")
    assert out.count() == rows[0][0]
    reviews = spark.read.parquet(f"{small_dir}/reviews.parquet")
    scored = out.join(reviews.select("sale_id", "comment", "rating").distinct(), ["sale_id", "comment"])
    rated = scored.filter(F.col("rating").between(1, 5)).withColumn(
        "truth", F.element_at(F.array(*[F.lit(s) for s in learning.SENTIMENTS]), learning.rating_class("rating").cast("int") + 1)
    )
    accuracy = rated.agg(F.avg((F.col("truth") == F.col("predicted_class")).cast("double"))).first()[0]
    assert accuracy >= 0.9
    model = learning.fit_review_model(reviews)
    # Made-up comments in two cases: the class must not depend on case.
    probe = spark.createDataFrame([(1, "Chegou quebrado."), (2, "CHEGOU QUEBRADO."), (3, "razoável."), (4, "RAZOÁVEL.")],
                                  "sale_id long, comment string")
    classes = {r.sale_id: r.predicted_class for r in learning.classify_reviews(model, probe).collect()}
    assert classes[1] == classes[2] and classes[3] == classes[4]


def test_gender_model_covers_unknown_names(spark, small_dir):
    out = a.gender_from_first_name(spark, small_dir)
    rows = out.collect()
    assert rows and all(r.predicted_gender in learning.GENDERS for r in rows)
    lexicon = {r.first_name for r in spark.read.parquet(f"{small_dir}/name_genders.parquet").collect()}
    assert not any(r.first_name in lexicon for r in rows)


def test_review_model_held_out_accuracy(spark, small_dir):
    reviews = spark.read.parquet(f"{small_dir}/reviews.parquet")
    fold = estimates.uniform_from_key(F.col("sale_id"), 11) < 0.8
    model = learning.fit_review_model(reviews.filter(fold))
    held_out = learning.commented(reviews.filter(~fold)).filter(F.col("rating").between(1, 5))
    scored = learning.classify_reviews(model, held_out.select("sale_id", "comment")).join(
        held_out.select("sale_id", "comment", "rating"), ["sale_id", "comment"]
    )
    names = F.array(*[F.lit(s) for s in learning.SENTIMENTS])
    truth = F.element_at(names, learning.rating_class("rating").cast("int") + 1)
    accuracy = scored.agg(F.avg((truth == F.col("predicted_class")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_name_model_beats_chance_on_held_out_names(spark, small_dir):
    lexicon = spark.read.parquet(f"{small_dir}/name_genders.parquet").filter(F.col("gender").isin(*learning.GENDERS))
    fold = estimates.uniform_from_key(F.col("first_name"), 3) < 0.7
    model = learning.fit_name_model(lexicon.filter(fold))
    held_out = lexicon.filter(~fold)
    scored = model.transform(held_out)
    labels = F.array(*[F.lit(g) for g in learning.GENDERS])
    predicted = F.element_at(labels, F.col("prediction").cast("int") + 1)
    accuracy = scored.agg(F.avg((predicted == F.col("gender")).cast("double"))).first()[0]
    assert accuracy > 0.5
