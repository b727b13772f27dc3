"""Passages that occur more than once in a corpus, found in a distributed suffix array.

Suffixes are compared by their leading tokens, which are hashes of stretches of the following text.
Sampled splitters deal them over buckets by range, each bucket is sorted by multikey quicksort, and
neighbours are compared within buckets and across their boundaries: equal suffixes end up side by
side, also where so many are equal that they fill several buckets.

A suffix for every byte would be many times the text, so the array is built in rounds, for ranges of
windows of ``length`` bytes. First, a range has one anchor: the least of the short strings that begin in
the first half of its windows; equal windows have equal anchors at the same place. Suffixes start with
what all windows of a range share. Where nothing else begins so, no window is repeated; where
another range is wholly equal, all are; only the rest is looked at again in smaller ranges, and at last
window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakehouse.llm.batches import RangeHashes, joined, mixed, read, text_slices
from bakehouse.session import materialize

# Bytes of the strings whose hashes choose the anchors.
GRAM = 16
# Text that is searched for anchors at once; longer texts are cut into overlapping pieces.
PIECE_BYTES = 1 << 20
# Suffixes that a bucket should hold at most.
BUCKET_ROWS = 4_000_000

KEY = ["key_1", "key_2"]
# A range of windows: its anchor, and where its first and last window begin in the text.
RANGE = ["anchor", "first", "last"]
# Hashes of either half of what all windows of a range share, and of all that the range covers.
TOKENS = ["half_1", "half_2", "whole"]
# Windows in a range in each round after the first.
ROUNDS = (12, 1)


def multikey_quicksort(tokens: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of tokens, and how many leading tokens each row shares with the one before.

    Rows are sorted by their first token; only runs of equal ones go on to the next token.
    """
    order = np.argsort(tokens[0])
    shared = np.zeros(len(order), np.int32)
    value = tokens[0][order]
    shared[1:] = value[1:] == value[:-1]
    for depth, column in enumerate(tokens[1:], 1):
        tied = shared == depth
        at = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(at):
            break
        run = np.cumsum(~tied[at])
        rows = order[at]
        order[at] = rows = rows[np.lexsort((column[rows], run))]
        value = column[rows]
        same = (value[1:] == value[:-1]) & (run[1:] == run[:-1])
        shared[at[1:][same]] = depth + 1
    return order, shared


def neighbours(suffixes: DataFrame, tokens: Sequence[str], rows: int, least: int) -> DataFrame:
    """Suffixes that share at least ``least`` leading tokens with a neighbour in sorted order.

    Adds ``before`` and ``after``, the numbers of leading tokens shared with either neighbour. ``rows``
    is about how many suffixes there are.
    """
    kept = [c for c in suffixes.columns if c not in tokens]
    fields = ", ".join(f"{c} {suffixes.schema[c].dataType.simpleString()}" for c in suffixes.columns)

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        order, before = multikey_quicksort([table.column(t).to_numpy() for t in tokens])
        after = np.append(before[1:], 0).astype(np.int32)
        # The bucket's first and last suffix are compared later.
        chosen = np.flatnonzero((np.maximum(before, after) >= least) | (np.arange(len(order)) % max(1, len(order) - 1) == 0))
        end = np.where(chosen == 0, 1, 0) + np.where(chosen == len(order) - 1, 2, 0)
        table = table.take(pa.array(order[chosen]))
        more = [before[chosen], after[chosen], end.astype(np.int32), np.full(len(chosen), TaskContext.get().partitionId(), np.int32)]
        for name, values in zip(("before", "after", "end", "bucket"), more, strict=True):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(1 << 16)

    partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The text's key and the place deal equal suffixes over several buckets.
    dealt = suffixes.repartitionByRange(max(partitions, -(-rows // BUCKET_ROWS)), *tokens, *kept[:3])
    found = materialize(dealt.mapInArrow(sort, f"{fields}, before int, after int, end int, bucket int"))
    # Two rows for each bucket: the last suffix of one is followed by the first of the next.
    along = Window.orderBy("bucket", "end")

    def shared(other) -> Column:
        """How many leading tokens a row shares with the one before or after."""
        tests = [(F.col(t) != other(t)) | other(t).isNull() for t in tokens]
        return reduce(lambda rest, i: F.when(tests[i], i).otherwise(rest), reversed(range(len(tokens))), F.lit(len(tokens)))

    ends = found.filter("end > 0").withColumns(
        {
            "before": F.when(F.col("end").isin(1, 3), shared(lambda t: F.lag(t).over(along))).otherwise(F.col("before")),
            "after": F.when(F.col("end").isin(2, 3), shared(lambda t: F.lead(t).over(along))).otherwise(F.col("after")),
        }
    )
    both = found.filter("end = 0").unionByName(ends).filter(F.greatest("before", "after") >= least)
    return both.select(*kept, "before", "after")


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows of ``length`` bytes, by text.

    Returns each anchor's text and place, and the first and last beginning of a window that has it;
    places count from the beginning of all texts joined. Of equal short strings the first is taken.
    """
    data, starts = joined(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    windows = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    begin = np.arange(len(text)) + np.repeat(starts - np.cumsum(windows) + windows, windows)
    if not len(begin):
        return text, begin, begin, begin
    grams = RangeHashes(data).all_of(GRAM)
    # The place fills the lower half, so the least value tells where it is.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = length // 2 + 1
    padded = np.full(-(-len(ranked) // width) * width + width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(to_right[begin], from_left[begin + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    return text[new], place[new], begin[new], begin[np.append(new[1:], len(begin)) - 1]


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text, offset, piece) of about PIECE_BYTES that hold each window of ``length`` bytes once."""
    some, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE_BYTES):
            some.append((i, at, text[at : at + PIECE_BYTES + length - 1]))
            size += len(some[-1][2])
            if size >= PIECE_BYTES:
                yield some
                some, size = [], 0
    if some:
        yield some


def _tokens(hashes: RangeHashes, length: int, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, near: np.ndarray, far: np.ndarray) -> list[np.ndarray]:
    """The tokens of ranges whose windows begin between ``near`` and ``far`` bytes before their anchor."""
    start, end = anchor - near, anchor - far + length
    middle = (start + end) // 2
    extent = ((anchor - first) * length + last - first).astype(np.uint64)
    whole = np.where(near == far, np.uint64(0), mixed(hashes.of(first, last + length) + extent))
    return [x.view(np.int64) for x in (hashes.of(start, middle), hashes.of(middle, end), whole)]


def _anchor_suffixes(length: int):
    """One suffix for each anchor. Of those that repeat within a text two are sent, the second with the ranges of the ``others``."""

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            keys = [rows.column(k).to_numpy() for k in KEY]
            for pieces in _pieces(texts, length):
                data, starts = joined([p for _, _, p in pieces])
                piece, anchor, first, last = anchors([p for _, _, p in pieces], length)
                near, far = np.zeros_like(anchor), np.full_like(anchor, length // 2)
                tokens = _tokens(RangeHashes(data), length, anchor, first, last, near, far)
                text = np.array([i for i, _, _ in pieces])[piece]
                offset = np.array([a for _, a, _ in pieces])[piece] - starts[piece]
                places = [(x + offset).astype(np.int32) for x in (anchor, first, last)]
                alike = text.astype(np.uint64)
                for t in tokens:
                    alike = mixed(alike + t.view(np.uint64))
                order = np.argsort(alike, kind="stable")
                third = np.flatnonzero(alike[order[2:]] == alike[order[:-2]]) + 2
                others: list[list | None] = [None] * len(order)
                second = 0
                for at in third.tolist():
                    if at < 3 or alike[order[at - 3]] != alike[order[at]]:
                        second = order[at - 1]
                        others[second] = []
                    own, (low, high) = others[second], (int(x[order[at]]) for x in places[1:])
                    if own and own[-1]["last"] + 1 >= low:
                        own[-1]["last"] = high
                    else:
                        own.append({"first": low, "last": high})
                sent = np.ones(len(order), bool)
                sent[order[third]] = False
                ranges = pa.array(others, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
                columns = [*(k[text] for k in keys), *places, *tokens, ranges]
                batch = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [*KEY, *RANGE, *TOKENS, "others"])
                yield batch.filter(pa.array(sent))

    return suffixes


def _range_suffixes(length: int, width: int):
    """Suffixes of the ``ranges`` of each text, cut into smaller ones of ``width`` windows, counted from their anchors."""

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            keys = [rows.column(k).to_numpy() for k in KEY]
            ranges = [(i, r["anchor"], r["first"], r["last"]) for i, own in enumerate(rows.column("ranges").to_pylist()) for r in own]
            for begin in range(0, len(ranges), 2000):
                part = ranges[begin : begin + 2000]
                data, starts = joined([texts[i][a : b + length] for i, _, a, b in part])
                text, anchor, first, last = np.array(part).T
                low, high = (anchor - last) // width, (anchor - first) // width
                counts = high - low + 1
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
                offset = np.repeat(first - starts, counts)
                text, anchor, first, last = (np.repeat(x, counts) for x in (text, anchor, first, last))
                near, far = step * width, step * width + width - 1
                first, last = np.maximum(first, anchor - far), np.minimum(last, anchor - near)
                tokens = _tokens(RangeHashes(data), length, anchor - offset, first - offset, last - offset, near, far)
                columns = [*(k[text] for k in keys), *(x.astype(np.int32) for x in (anchor, first, last)), *tokens]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], [*KEY, *RANGE, *TOKENS])

    return suffixes


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(key_1, key_2, first, last): ranges of beginnings of windows that occur elsewhere too.

    Together the windows of these ranges cover every byte that a repeated string of ``length`` bytes
    covers. ``texts`` holds different texts, named by their keys.
    """
    schema = ", ".join([f"{k} long" for k in KEY] + [f"{k} int" for k in RANGE] + [f"{k} long" for k in TOKENS])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    suffixes = texts.mapInArrow(_anchor_suffixes(length), f"{schema}, others array<struct<first:int,last:int>>")
    # A random text has an anchor about every quarter of the length.
    found = neighbours(suffixes, TOKENS, 4 * size // length, 2)
    others = found.select(*KEY, F.inline("others"))
    repeated = []
    for width in (*ROUNDS, None):
        repeated.append(found.filter(F.greatest("before", "after") == 3).select(*KEY, *RANGE))
        if width is None:
            break
        partly = found.filter("before = 2 or after = 2")
        size = partly.agg(F.sum((F.col("last") - F.col("first")) / width + 2)).first()[0] or 0
        ranges = partly.groupBy(*KEY).agg(F.collect_list(F.struct(*RANGE)).alias("ranges"))
        found = neighbours(texts.join(ranges, KEY).mapInArrow(_range_suffixes(length, width), schema), TOKENS, int(size), 2)
    # All windows of an anchor overlap, so the first and last repeated one tell what they cover.
    covered = reduce(DataFrame.unionByName, repeated).groupBy(*KEY, "anchor").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return covered.drop("anchor").unionByName(others)


def _without_spans(length: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = []
            for text, spans in zip(texts, rows.column("spans").to_pylist(), strict=True):
                kept, removed, n, at = hashlib.sha256(), 0, 0, -1
                for span in sorted(spans, key=lambda s: s["first"]):
                    if span["first"] > at:
                        kept.update(text[max(at, 0) : span["first"]])
                        at, n = span["first"], n + 1
                    removed += max(0, span["last"] + length - at)
                    at = max(at, span["last"] + length)
                kept.update(text[at:])
                found.append((removed, n, kept.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(k) for k in KEY), *map(pa.array, zip(*found, strict=True))], [*KEY, "n_removed", "n_spans", "kept_sha256"]
            )

    return cut


def repeated_passages(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every document without the bytes of strings that occur more than once.

    A byte goes if a string of ``length`` bytes (32 at least) that covers it also begins anywhere else,
    in the same document or another. Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches that
    go) and ``kept_sha256`` (a hash of the bytes left). A null text is an empty one; texts shorter than
    ``length`` stay whole; of repeated rows and other exact copies all go. Other columns aren't used.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages of less than {2 * GRAM} bytes are not supported")
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("key_1"), F.xxhash64(F.lit(1), "text").alias("key_2")
    )
    # Copies are compared once: they are repeated as a whole.
    texts = keyed.filter(F.col("n_bytes") >= length).groupBy(*KEY).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = texts.persist(StorageLevel.DISK_ONLY)
    spans = repeated_spans(texts.select(*KEY, "text"), length)
    spans = spans.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = texts.filter("copies = 1").join(spans, KEY).select(*KEY, "text", "spans")
    schema = "key_1 long, key_2 long, n_removed long, n_spans long, kept_sha256 string"
    changed = cut.mapInArrow(_without_spans(length), schema)
    copied = texts.filter("copies > 1").select(
        *KEY, F.octet_length("text").cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256")
    )
    changed = materialize(changed.unionByName(copied))
    texts.unpersist()
    whole = keyed.select("id", "n_bytes", *KEY, F.sha2("text", 256).alias("own_sha256"))
    return whole.join(changed, KEY, "left").select(
        "id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "own_sha256").alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    return repeated_passages(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
