"""Documents that contain passages of benchmark items, found by winnowing.

Every window of ``SPAN - GRAM + 1`` consecutive word k-grams keeps its k-gram with the least hash.
Equal passages of ``SPAN`` words keep the same k-gram, so joining the kept hashes of documents and
benchmark misses none of them. Hits are then extended to the whole passages around them, which
are compared word by word. Items shorter than ``SPAN`` words are looked up as a whole.

A Bloom-style bit table of the benchmark's hashes, of fixed size, goes to every task first, so
only documents' passages that probably occur in the benchmark are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import HASH_BASE, fresh_name, joined, mixed, read, runs, text_slices, word_hashes
from bakehouse.session import materialize

# Words of a passage that counts as contamination, and of the k-grams whose hashes are kept.
SPAN = 10
GRAM = 5
# log2 of the number of bits in the table of benchmark hashes (8 MB).
TABLE_BITS = 26

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

class Words:
    """The words of some texts: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""

    def __init__(self, texts: list[bytes]):
        data, first = joined(texts)
        upper = (data >= 0x41) & (data <= 0x5A)
        self.data = data + (upper * np.uint8(32))
        self.start, self.end = runs(WORD_BYTE[self.data])
        self.text = np.searchsorted(first, self.start, side="right") - 1
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.first = np.concatenate(([0], np.cumsum(self.counts)))

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.start, self.end)

    def grams(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on (of what follows, where a text ends before)."""
        total = np.zeros(len(hashes), np.uint64)
        for i in range(min(size, len(hashes))):
            total[: len(total) - i] = total[: len(total) - i] * HASH_BASE + hashes[i:]
        return mixed(total)

    def whole(self, size: int) -> np.ndarray:
        """Whether ``size`` words follow from each word on within its text."""
        return np.arange(len(self.text)) + size <= self.first[self.text + 1]

    def passage(self, at: int, size: int) -> bytes:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[at : at + size], self.end[at : at + size], strict=True))


def winnowed(grams: np.ndarray, whole_span: np.ndarray, span: int = SPAN, gram: int = GRAM) -> np.ndarray:
    """Positions of the k-grams that are the least of some window (the last one, if equal)."""
    n = len(grams)
    best, at = grams.copy(), np.arange(n)
    for i in range(1, min(span - gram + 1, n)):
        ahead = grams[i:]
        less = np.flatnonzero(ahead <= best[: n - i])
        best[less], at[less] = ahead[less], less + i
    kept = np.zeros(n, bool)
    kept[at[whole_span]] = True
    return np.flatnonzero(kept)


def _benchmark_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's passages: all of SPAN words, or the whole of a shorter item; with the hashes that find them."""
    for rows, texts in text_slices(batches):
        words = Words(texts)
        hashes = words.hashes()
        at = np.flatnonzero(words.whole(SPAN))
        kept = winnowed(words.grams(hashes, GRAM), words.whole(SPAN))
        grams = words.grams(hashes, GRAM)[kept]
        item = rows.column("item")
        # A passage row has its text; a row of a kept k-gram has only a hash.
        short = np.flatnonzero((words.counts > 0) & (words.counts < SPAN))
        sizes = words.counts[short]
        keys = [words.grams(hashes[words.first[i] : words.first[i + 1]], int(n))[0] for i, n in zip(short, sizes, strict=True)]
        passages = [words.passage(i, SPAN) for i in at] + [words.passage(words.first[i], int(n)) for i, n in zip(short, sizes, strict=True)]
        owners = np.concatenate([words.text[at], short, words.text[kept]]).astype(np.int64)
        n_keys = len(at)
        yield pa.RecordBatch.from_arrays(
            [
                item.take(pa.array(owners)),
                pa.array(passages + [None] * len(kept), pa.binary()),
                pa.array(np.concatenate([np.full(n_keys, SPAN), sizes, np.full(len(kept), GRAM)]).astype(np.int32)),
                pa.array([None] * n_keys + [int(np.uint64(k).astype(np.int64)) for k in keys] + grams.view(np.int64).tolist(), pa.int64()),
                pa.array([False] * (n_keys + len(short)) + [True] * len(kept)),
            ],
            ["item", "passage", "size", "hash", "winnowed"],
        )


def _finder(table: dict[int, np.ndarray], bits: int):
    """Passages of documents around hashes that the benchmark's bit tables hold; table: by number of words."""

    def held(size: int, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64((1 << bits) - 1)
        return (table[size][(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = Words(texts)
            hashes = words.hashes() if table else None
            found: list[tuple[np.ndarray, int]] = []
            if 0 in table:
                whole = words.whole(SPAN)
                grams = words.grams(hashes, GRAM)
                kept = winnowed(grams, whole)
                kept = kept[held(0, grams[kept])]
                around = np.unique((kept[:, None] - np.arange(SPAN - GRAM + 1)).ravel())
                around = around[around >= 0]
                found.append((around[whole[around]], SPAN))
            for size in table.keys() - {0}:
                at = np.flatnonzero(words.whole(size))
                found.append((at[held(size, words.grams(hashes, size)[at])], size))
            spans: list[list[dict]] = [[] for _ in texts]
            for at, size in found:
                for i in at.tolist():
                    text = words.text[i]
                    spans[text].append({"at": i - int(words.first[text]), "size": size, "passage": words.passage(i, size)})
            kind = pa.list_(pa.struct([("at", pa.int64()), ("size", pa.int32()), ("passage", pa.binary())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("text_hash"), pa.array(words.counts), pa.array(spans, kind)],
                ["id", "text_hash", "n_words", "spans"],
            )

    return find


def _bit_tables(grams: DataFrame, bits: int) -> dict[int, np.ndarray]:
    """Bit tables of the hashes, by passage size (0: winnowed k-grams); at most SPAN tables of 2^bits bits."""
    slot = F.col("hash").bitwiseAND((1 << bits) - 1)
    size = F.when(F.col("winnowed"), 0).otherwise(F.col("size"))
    word = F.shiftright(slot, 6)
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    tables: dict[int, np.ndarray] = {}
    for row in grams.groupBy(size.alias("size"), word.alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        table = tables.setdefault(row["size"], np.zeros(1 << (bits - 6), np.uint64))
        table[row["word"]] = np.int64(row["bits"]).astype(np.uint64)
    return tables


def _covered_words() -> Column:
    """Words covered by a sorted array of (start, end) ranges."""
    state = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))

    def add(x: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(x["reach"], span["start"]))
        return F.struct((x["total"] + new).alias("total"), F.greatest(x["reach"], span["end"]).alias("reach"))

    return F.aggregate(F.sort_array(F.collect_set(F.struct("start", "end"))), state, add, lambda x: x["total"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    table_bits: int = TABLE_BITS,
) -> DataFrame:
    """Per document row: ``id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside a benchmark passage) and
    ``items`` (ids of the items with a passage in the document, as sorted strings).

    A passage is SPAN consecutive words of an item, or the whole of a shorter item. Null texts have
    no words, and items without words never match. An item without an id marks words but is not
    listed. Repeated rows each get their own result row; an empty benchmark marks nothing.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    item_kind = benchmark.schema[item_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    schema = f"item {item_kind}, passage binary, size int, hash long, winnowed boolean"
    known = materialize(items.mapInArrow(_benchmark_passages, schema))
    tables = _bit_tables(known.filter("hash is not null"), table_bits)

    text = F.col(text_column)
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    schema = f"id {kind}, text_hash long, n_words long, spans array<struct<at:long,size:int,passage:binary>>"
    seen = materialize(keyed.mapInArrow(_finder(tables, table_bits), schema))

    passages = known.filter("passage is not null").select("passage", "size", F.col("item").cast("string").alias("item")).distinct()
    candidates = seen.select("id", "text_hash", F.explode("spans").alias("span")).select(
        "id", "text_hash", "span.passage", "span.size", F.col("span.at").alias("start"), (F.col("span.at") + F.col("span.size")).alias("end")
    )
    hits = candidates.distinct().join(passages, ["passage", "size"])
    found = hits.groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        _covered_words().alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return seen.join(found, same, "left").select(
        "id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    key, digest = fresh_name(docs, "hit_id"), fresh_name(docs, "hit_hash")
    marked = contamination(docs, benchmark, id_column, text_column).filter("n_hit > 0")
    marked = marked.select(F.col("id").alias(key), F.col("text_hash").alias(digest))
    same = docs[id_column].eqNullSafe(marked[key]) & (F.xxhash64(docs[text_column]) == marked[digest])
    return docs.join(marked, same, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
