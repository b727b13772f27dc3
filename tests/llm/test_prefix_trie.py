import hashlib
import random
from collections import defaultdict

import pytest

from bakehouse.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, length int, key_1 string"


def brute_force(rows, idle=()):
    paths = defaultdict(list)
    for c in idle:
        paths[c] = []
    for c, turn, role, text in sorted(((r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in rows if r[0] is not None)):
        paths[c].append((role, text))
    nodes = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes[tuple(path[:d])].append(c)
    found = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if len(paths[c]) == len(node))
        found.append((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def trie(spark, rows, idle=()):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    members = spark.createDataFrame([(c,) for c in idle], "conv_id long") if idle else None
    return sorted(map(tuple, pt.prefix_trie(frame, members).collect()), key=str)


def test_every_prefix_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pt, "CHUNK_IDS", 3)  # so that several chunks are joined
    draw = random.Random(1)
    rows = []
    for c in range(60):  # invented turns; few distinct ones, so that many conversations begin alike
        for turn in range(draw.choice([1, 2, 3, 7, 8, 9, 16, 17, 20])):
            rows.append((c - 5, turn, draw.choice(["u", "u", "u", None]), "é" if turn % 7 else draw.choice("ab")))
    assert trie(spark, rows, [3, 900, 901]) == brute_force(rows, [900, 901])


def test_odd_conversations(spark):
    rows = [
        (1, None, "u", "b"), (1, 0, None, None), (1, 0, None, None), (2, None, "u", "b"), (2, 0, "", ""), (None, 1, "u", "b"),
        (3, 5, "ab", "c"), (4, 5, "a", "bc"), (5, 1, "u", "long " * 50_000), (6, 1, "u", "long " * 50_000),
    ]  # made up for the test: ties, repeated rows, nulls, long texts
    assert trie(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("idle", [(), (7, 9)])
def test_without_turns_there_is_at_most_a_root(spark, idle):
    assert trie(spark, [], idle) == brute_force([], idle)
