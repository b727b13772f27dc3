import random
import re

from bakehouse.llm import decontamination as dc
from tests.llm.conftest import prose

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        out.append((doc, len(own), len(hit), sorted(found - {"None"})))
    return sorted(out, key=str)


def test_every_shared_passage_is_found(spark):
    draw = random.Random(1)
    text = lambda n: " ".join(draw.choice("abc") if draw.random() < 0.8 else draw.choice(["x", "Y", "zé", "7"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate((25, 12, 11, 10, 9, 6, 3, 14, 0))] + [(None, text(12)), (5, text(10)), (77, None)]
    docs = [(i, text(draw.choice([0, 1, 5, 9, 10, 30, 200]))) for i in range(120)]
    docs += [(None, items[0][1]), (3, items[1][1] + " " + text(5)), (3, items[1][1]), (3, items[1][1]), (900, None)]
    found = dc.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r["id"], r["n_words"], r["n_hit"], list(r["items"])) for r in found.collect()), key=str)
    assert got == brute_force(docs, items)


def test_odd_documents_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, prose(20)), (2, "")], "item_id long, text string")
    clean = dc.without_contamination(odd_docs, items)
    assert clean.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in clean.collect()) == sorted("3 4 5 None None 6 7 7 8 9".split())
    assert dc.contamination(no_docs, items).count() == 0
    assert dc.contamination(odd_docs, items.limit(0)).filter("n_hit > 0").count() == 0
