"""The anonymous export keeps sales whole, codes stable and rare traits out."""

import tempfile
from datetime import date

from bakehouse.operators import privacy as pv


def test_anonymous_sales(spark):
    people = [(c, "feminino", date(1980 + c, 5, 1), None) for c in range(5)]
    people += [(c, "masculino", date(1980, 5, 1), "Recife") for c in range(5, 9)] + [(9, None, None, None)]
    customers = spark.createDataFrame(people, "customer_id long, gender string, birth_date date, city string")
    rows = [(s, s % 12 if s else None, date(2024, 1, 1), "FATURADO", s) for s in range(30)]
    sales = spark.createDataFrame(rows, "sale_id long, customer_id long, sale_date date, status_key string, total long")
    path = f"{tempfile.mkdtemp(prefix='secret-')}/keys"
    export = lambda at: {r["sale_id"]: r for r in pv.anonymous_sales(sales, customers, pv.stored_secret(spark, at)).collect()}
    got = export(path)
    assert got == export(path)
    assert set(got) == {s for s, c, *_ in rows if c is not None and c < 10}
    codes = {(r["customer_code"], s % 12) for s, r in got.items()}
    assert len(codes) == len({code for code, _ in codes}) == len({c for _, c in codes})
    for sale, row in got.items():
        shared = ("feminino", 1980, None) if sale % 12 < 5 else (None, None, None)
        assert (row["gender"], row["birth_decade"], row["city"]) == shared
        assert row["total"] == sale
    other = export(f"{path}-other")
    assert not {r["customer_code"] for r in got.values()} & {r["customer_code"] for r in other.values()}
