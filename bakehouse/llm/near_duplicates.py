"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared with binary tries: node pairs are walked together from the root, the
bits in which their paths differ are added up, and a pair is left as soon as it has more than
the allowed number. To spread that walk over a cluster, a fingerprint takes part once for each
of ``max_bits + 1`` blocks of its bits, rotated to the front: two fingerprints within the bound
agree in at least one whole block, so they meet below a common node of that block's trie.

Only connections matter, not every pair: subtrees that are already connected are skipped, and a
task returns at most one link for each fingerprint it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import fresh_name, read, text_slices
from bakehouse.operators.identity import connected_components
from bakehouse.session import materialize

# Fingerprints below one block value that a task compares; larger groups are split into pairs of parts.
GROUP_LIMIT = 200_000
# Node pairs walked at once: bounds a task's memory.
WALK_PAIRS = 1 << 18
HASH_SEED = 42


def fingerprints(texts: list[bytes], shingle: int = 3) -> np.ndarray:
    """SimHash of each text (ASCII letters in lower case): a bit is set if set in over half the shingle hashes.

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    """
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        width = min(shingle, len(words))
        cuts = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
        hashes += [digest(line[a:b], HASH_SEED) for a, b in cuts]
        counts[i] = len(words) - width + 1
    ones = np.zeros((len(texts), 64), np.int64)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    values = np.array(hashes, np.uint64)
    for begin in range(0, len(values), 1 << 16):
        part = values[begin : begin + (1 << 16)]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64)
        first = np.searchsorted(bounds, begin, side="right") - 1
        last = np.searchsorted(bounds, begin + len(part), side="left")
        rows = np.arange(first, last)[counts[first:last] > 0]
        cuts = np.maximum(bounds[rows] - begin, 0)
        ones[rows] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``; every entry of ``parent`` is the least index of its group."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def trie_links(values: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """The least index connected with each of the sorted distinct values by steps of ``max_bits`` bits.

    Only values that agree in their first ``depth`` bits are compared. A node is a range of the
    values with a common prefix, so a node pair is four indexes, its depth and the bits that differ.
    """
    parent = np.arange(len(values))
    if len(values) < 2:
        return parent
    top = values >> np.uint64(64 - depth)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(top)) + 1))
    ends = np.append(starts[1:], len(values))
    roots = ends - starts > 1
    zero = np.zeros(int(roots.sum()), np.int64)
    stack = [(depth, np.stack([starts[roots], ends[roots], starts[roots], ends[roots], zero]))]
    same_until = np.arange(1, len(values) + 1)
    while stack:
        at, pairs = stack.pop()
        if pairs.shape[1] > WALK_PAIRS:
            stack += [(at, pairs[:, WALK_PAIRS:])]
            pairs = pairs[:, :WALK_PAIRS]
        a, a_end, b, b_end, off = pairs
        joined = (same_until[a] >= a_end) & (same_until[b] >= b_end) & (parent[a] == parent[b])
        single = ~joined & (a_end - a == 1) & (b_end - b == 1)
        # Single leaves: their whole remaining paths at once.
        i, j = a[single], b[single]
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        if near.any():
            parent = connect(parent, i[near], j[near])
            change = np.append(np.flatnonzero(np.diff(parent)) + 1, len(values))
            same_until = change[np.searchsorted(change, np.arange(len(values)), side="right")]
        a, a_end, b, b_end, off = pairs[:, ~joined & ~single]
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(63 - at)
        below = ~((bit << np.uint64(1)) - np.uint64(1)) if at else np.uint64(0)
        a_mid = np.searchsorted(values, (values[a] & below) | bit)
        b_mid = np.searchsorted(values, (values[b] & below) | bit)
        a_mid, b_mid = np.clip(a_mid, a, a_end), np.clip(b_mid, b, b_end)
        own = a == b  # a node with itself: its halves meet only once
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, off]),
                np.stack([a_mid, a_end, b_mid, b_end, off]),
                np.stack([a, a_mid, b_mid, b_end, off + 1]),
                np.stack([a_mid, a_end, b, b_mid, off + 1])[:, ~own],
            ],
            axis=1,
        )
        a, a_end, b, b_end, off = children
        alone = (a == b) & (a_end - a == 1)
        keep = (a < a_end) & (b < b_end) & (off <= max_bits) & ~alone
        if keep.any():
            stack.append((at + 1, children[:, keep]))
    return parent


def _rotate(values: np.ndarray, by: int) -> np.ndarray:
    return values if by == 0 else (values << np.uint64(by)) | (values >> np.uint64(64 - by))


def _linker(max_bits: int, width: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("unit").to_numpy(), b.column("fp").to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        units = np.concatenate([p[0] for p in parts])
        values = np.concatenate([p[1] for p in parts]).view(np.uint64)
        for unit in np.unique(units):
            by = int(unit) % (max_bits + 1) * width
            own = np.unique(_rotate(values[units == unit], by))
            parent = trie_links(own, width, max_bits)
            child = np.flatnonzero(parent != np.arange(len(own)))
            back = _rotate(own, 64 - by if by else 0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back[child]), pa.array(back[parent[child]])], ["a", "b"])

    return link


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    A block value shared by more than ``group_limit`` fingerprints is split into parts, and every
    pair of parts is compared in a task of its own.
    """
    width = 64 // (max_bits + 1)
    blocks = F.array(
        *[
            F.struct(
                F.lit(r).cast("long").alias("turn"),
                F.shiftrightunsigned(F.shiftleft("fp", r * width), 64 - width).alias("block"),
            )
            for r in range(max_bits + 1)
        ]
    )
    placed = distinct.select("fp", F.inline(blocks))
    sizes = placed.groupBy("turn", "block").count().filter(F.col("count") > group_limit)
    parts = F.ceil(2 * F.coalesce(F.col("count"), F.lit(0)) / group_limit)
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: x != F.col("own")),
        lambda x: F.least(x, F.col("own")) * F.col("parts") + F.greatest(x, F.col("own")) + 1,
    )
    spread = (
        placed.join(sizes, ["turn", "block"], "left")
        .withColumn("parts", parts)
        .withColumn("own", F.when(F.col("parts") > 1, own))
        .withColumn("pair", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))))
        .select((F.col("pair") * (max_bits + 1) + F.col("turn")).alias("unit"), "block", "fp")
    )
    return spread.repartition("unit", "block").select("unit", "fp").mapInArrow(_linker(max_bits, width), "a long, b long")


def _fingerprinter(shingle: int):
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            values = pa.array(fingerprints(texts, shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("text_hash"), values], ["id", "text_hash", "fp"])

    return add


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per document: ``id``, ``text_hash`` (tells rows of a repeated id apart), ``fp``
    (the fingerprint as a signed long), ``least_fp`` (names the group) and ``component_id``, the
    smallest id of the group. Documents are linked if their fingerprints differ in at most
    ``max_bits`` bits, and groups are closed under links. Null and empty texts have fingerprint
    zero and are linked like any other; a null id takes part but never names a group, so
    ``component_id`` is null only if all ids of the group are. Copies share a fingerprint and
    are compared once.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.col(text_column)
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    marked = materialize(keyed.mapInArrow(_fingerprinter(shingle), f"id {kind}, text_hash long, fp long"))
    firsts = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    links = fingerprint_links(firsts.select("fp"), max_bits)
    groups = connected_components(firsts.select(F.col("fp").alias("node")), links)
    members = firsts.join(groups.select(F.col("node").alias("fp"), F.col("component").alias("least_fp")), "fp")
    names = members.groupBy("least_fp").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "least_fp").select("fp", "least_fp", "component_id")
    return marked.join(named, "fp").select("id", "text_hash", "fp", "least_fp", "component_id")


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Repeated rows count as copies, so one of them stays. Columns are those of ``docs``.
    """
    marked = near_duplicates(docs, id_column, text_column, shingle, max_bits)
    row = F.struct(F.col("id").isNull(), "id", "text_hash")
    kept = marked.groupBy("least_fp").agg(F.min(row).alias("row"))
    key, digest = fresh_name(docs, "kept_id"), fresh_name(docs, "kept_hash")
    kept = materialize(kept.select(F.col("row.id").alias(key), F.col("row.text_hash").alias(digest)))
    same = docs[id_column].eqNullSafe(kept[key]) & (F.xxhash64(docs[text_column]) == kept[digest])
    survivors = docs.join(kept, same, "left_semi")
    if survivors_repeat(marked, kept, key, digest):
        survivors = survivors.dropDuplicates([id_column, text_column])
    return survivors


def survivors_repeat(marked: DataFrame, kept: DataFrame, key: str, digest: str) -> bool:
    """Whether a kept row has exact repeats (same id and text) in the input."""
    repeated = marked.groupBy("id", "text_hash").count().filter("count > 1")
    same = repeated["id"].eqNullSafe(kept[key]) & (repeated["text_hash"] == kept[digest])
    return not repeated.join(kept, same, "left_semi").isEmpty()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
