import numpy as np
import xxhash

from bakehouse.llm import near_duplicates as nd
from tests.llm.conftest import SCHEMA, prose, rows


def components(values):
    """Brute force: the least index reachable by steps of at most three bits."""
    parent = list(range(len(values)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i] ^ values[i + 1 :]) <= 3) + i + 1:
            a, b = root(i), root(int(j))
            parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(values))]


def clustered_values(seed=1):
    draw = np.random.default_rng(seed)
    base = draw.integers(0, 2**64, 200, dtype=np.uint64)
    one = lambda: np.uint64(1) << draw.integers(0, 64, 100, dtype=np.uint64)
    return np.unique(np.concatenate([base, *[base[:100] ^ one() ^ one() for _ in range(6)]]))


def test_fingerprint_is_the_bit_majority_of_shingle_hashes():
    for text in ("", "one", "One two", "a b c d e a b c", prose(500)):
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(nd.fingerprints([b"x y z", text.encode(), b""])[1]) == want


def test_trie_walk_connects_what_brute_force_does(monkeypatch):
    values = clustered_values()
    assert list(nd.trie_links(values, 0, 3)) == components(values)
    monkeypatch.setattr(nd, "WALK_PAIRS", 64)
    assert list(nd.trie_links(values, 0, 3)) == components(values)


def test_links_are_complete_when_groups_are_split(spark):
    values = clustered_values(2)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    for limit in (4, 1000):
        place = {int(v): i for i, v in enumerate(values.view(np.int64))}
        links = [(place[r["a"]], place[r["b"]]) for r in nd.fingerprint_links(frame, 3, limit).collect()]
        a, b = np.array(links).T
        assert list(nd.connect(np.arange(len(values)), a, b)) == components(values)


def test_groups_of_odd_documents(odd_docs, no_docs):
    found = {(r["id"], r["fp"]): r["component_id"] for r in nd.near_duplicates(odd_docs).collect()}
    assert found[3, 0] == found[4, 0] == found[5, 0] == found[None, 0] == 3
    assert {c for (doc, _), c in found.items() if doc in (1, 2)} == {1}
    assert nd.near_duplicates(odd_docs).count() == odd_docs.count()
    assert nd.near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = nd.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # Both texts of the repeated id 7 differ from all others.
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted("1 3 6 7 7 8 9 None".split())
    repeated = spark.createDataFrame(rows((1, prose(9)), (1, prose(9))), SCHEMA)
    assert nd.without_near_duplicates(repeated).count() == 1
