import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from bakehouse.llm import repeated_passages as rp


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    found = []
    for t in data:
        gone = np.zeros(len(t) + 1, np.int8)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = 1
        kept = bytes(np.frombuffer(t, np.uint8)[gone[:-1] == 0])
        found.append((len(t), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def result(docs, length):
    return sorted(tuple(r)[1:] for r in rp.repeated_passages(docs, length).collect())


@pytest.mark.parametrize(("piece", "partitions"), [(1 << 20, 3), (700, 40)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, piece, partitions):
    monkeypatch.setattr(rp, "PIECE_BYTES", piece)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # many small buckets have many boundaries
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdé ", k=draw.randint(1, 9)))
    passages = [" ".join(word() for _ in range(draw.randint(5, 40))) for _ in range(12)]
    texts = []
    for _ in range(250):
        parts = [draw.choice(passages) if draw.random() < 0.4 else word() * draw.choice([1, 1, 1, 30]) for _ in range(draw.randint(0, 12))]
        texts.append("".join(p[draw.randint(0, 9) :] if draw.random() < 0.3 else p for p in parts))
    texts += [texts[0], texts[1] + "x", "a" * 3000, "ab" * 900, None, ""]
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert result(docs, 60) == brute_force(texts, 60)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_odd_documents_and_empty_tables(odd_docs, no_docs):
    assert result(odd_docs, 400) == brute_force([r["text"] for r in odd_docs.collect()], 400)
    assert rp.repeated_passages(no_docs).count() == 0


def test_quicksort_orders_rows_and_counts_shared_tokens():
    draw = np.random.default_rng(3)
    rows = draw.integers(0, 4, (500, 4))
    order, shared = rp.multikey_quicksort(list(rows.T))
    got = rows[order].tolist()
    assert got == sorted(rows.tolist())
    assert shared.tolist()[1:] == [next((i for i in range(4) if a[i] != b[i]), 4) for a, b in zip(got, got[1:])]
