"""Which tokens of two tokenizers end together, and how often two tokens do in the whole corpus.

Both tokenizers cut the same bytes, so the places where a token of each ends split a text into groups of
corresponding tokens. All texts of a batch are merged in lockstep: one NumPy vector holds a place in
either sequence for every text, each step moves the place whose token ends first (both, if they end
together), and finished texts leave the vector. Long texts take several places, from known common
ends on, so a batch takes few steps.

Counts of linked token pairs cover the corpus. The most frequent pairs go to all tasks; a
document's other pairs are joined with the table of all counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import most_frequent, read, text_slices
from bakehouse.session import materialize, scratch_path

# How the byte-level tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space runs beyond this overflow the fast encoder's stack.
LONG_SPACE = re.compile(r"\s{5000}")
# Tokens after which a long text gets a further place of its own.
LANE_TOKENS = 512
# Pairs whose counts every task gets.
FREQUENT_PAIRS = 1_000_000


class ByteTokens:
    """A byte-level BPE tokenizer, from the content of its ``.json`` file; special tokens' names are plain text."""

    def __init__(self, content: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        described = json.loads(content)
        # Bytes are written as printable characters: themselves where they are, else from U+0100 on in turn.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        character = {chr(b if b in printable else next(others)): b for b in range(256)}
        special = {t["id"] for t in described["added_tokens"]}
        tokens = {i: bytes(character[c] for c in t) for t, i in described["model"]["vocab"].items() if i not in special}
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.exact = Tokenizer.from_buffer(content)
        self.exact.encode_special_tokens = True
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        def one(text: str) -> list[int]:
            if LONG_SPACE.search(text):
                return self.exact.encode(text, add_special_tokens=False).ids
            return self.fast.encode_ordinary(text)

        return [one(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece tokenizer, from the content of its file; it puts a space before the text by itself."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=content)
        names = enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        self.bytes = [bytes([int(n[3:-1], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sequences that end together, in order.

    Ends grow through all texts, which follow each other; ``starts`` are the texts' first tokens in
    the first sequence. Every text must end together in both.
    """
    # Further places where a long text's tokens happen to end together.
    more = np.arange(LANE_TOKENS, len(a_ends), LANE_TOKENS)
    near = np.searchsorted(b_ends, a_ends[more])
    a = np.union1d(starts, more[b_ends[near] == a_ends[more]] + 1)
    a = a[a < len(a_ends)]
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, a_ends[a - 1], side="right")
    b[a == 0] = 0
    found = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        found.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate([f[0] for f in found])), np.sort(np.concatenate([f[1] for f in found]))


@dataclass
class Alignment:
    """The token ids of some texts, how many each has, and the links: tokens that end together."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and aligns them."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.first, self.second = first, second
        self.a_bytes, self.b_bytes = (pa.array(t.bytes, pa.large_binary()) for t in (first, second))
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t.bytes]) for t in (first, second))
        # Each token's number as text, followed by what separates it from the next in a description of groups.
        a, b = range(len(first.bytes)), range(len(second.bytes))
        self.written = pa.array([f"{i}{mark}" for ids, end in ((a, "|"), (b, ";")) for i in ids for mark in (",", end)], pa.large_string())

    def align(self, texts: list[bytes]) -> Alignment:
        """Texts that the tokens of one tokenizer don't give back byte for byte have no tokens."""
        decoded = [t.decode("utf-8", "replace") for t in texts]
        a_lists = [x if t else [] for x, t in zip(self.first.encode(decoded), texts, strict=True)]
        b_lists = self.second.encode(decoded) if texts else []
        for i, text in enumerate(texts):
            whole = b" " + text
            if not text or any(b"".join(map(t.bytes.__getitem__, x)) != whole for t, x in ((self.first, a_lists[i]), (self.second, b_lists[i]))):
                a_lists[i], b_lists[i] = [], []
        n_a, n_b = (np.array([len(x) for x in lists], np.int64) for lists in (a_lists, b_lists))
        a, b = (np.array([i for x in lists for i in x], np.int64) for lists in (a_lists, b_lists))
        starts = (np.cumsum(n_a) - n_a)[n_a > 0]
        link_a, link_b = common_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), starts)
        n_links = np.diff(np.searchsorted(link_a, np.append(0, np.cumsum(n_a))))
        return Alignment(a, b, n_a, n_b, link_a, link_b, n_links)

    def group_hashes(self, found: Alignment) -> list[str]:
        """The SHA-256 of each text's groups, as ``a1,a2|b1;a3|b2,b3``; without tokens an empty text."""
        order = np.zeros(len(found.a) + len(found.b), np.int64)
        last_a, last_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
        last_a[found.link_a], last_b[found.link_b] = 1, 1
        # A group's tokens of the first tokenizer come after all of the second in earlier groups, and so on.
        groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order[np.arange(len(found.a)) + np.append(0, found.link_b + 1)[groups_a]] = 2 * found.a + last_a
        order[np.arange(len(found.b)) + np.append(found.link_a + 1, 0)[groups_b]] = 2 * (len(self.a_sizes) + found.b) + last_b
        text = self.written.take(pa.array(order))
        ends = np.frombuffer(text.buffers()[1], np.int64)[np.append(0, np.cumsum(found.n_a + found.n_b))].tolist()
        data = memoryview(text.buffers()[2] or b"")
        return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:], strict=True)]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row of each."""
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def aligned(docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token and link counts, a hash of its groups, and its distinct linked pairs with their counts.

    A pair is one number: the first tokenizer's id times the size of the second's vocabulary, plus the
    second's id. ``row`` tells documents with the same id apart.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    with open(first_file, "rb") as first, open(second_file, "rb") as second:
        files = first.read(), second.read()
    # Workers keep what a broadcast holds between tasks, and so the tokenizers loaded from it.
    shared = docs.sparkSession.sparkContext.broadcast({"files": files})

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.get("aligner") or Aligner(ByteTokens(shared.value["files"][0]), PieceTokens(shared.value["files"][1]))
        shared.value["aligner"] = aligner
        row = TaskContext.get().partitionId() << 33
        for rows, texts in text_slices(batches, limit=2 << 20):
            found = aligner.align(texts)
            n = len(texts)
            pairs = found.a[found.link_a] * len(aligner.b_sizes) + found.b[found.link_b]
            owner = np.repeat(np.arange(n), found.n_links)
            order = np.lexsort((pairs, owner))
            pairs, owner = pairs[order], owner[order]
            new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1]))) if len(pairs) else np.zeros(0, np.int64)
            times = np.diff(np.append(new, len(pairs))).astype(np.int32)
            distinct = np.bincount(owner[new], minlength=n)
            columns = [
                rows.column("id"), pa.array(np.arange(row, row + n)), pa.array(found.n_a), pa.array(found.n_b), pa.array(found.n_links),
                pa.array(aligner.group_hashes(found)), _lists(pairs[new], distinct), _lists(times, distinct),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n_a", "n_b", "n_links", "groups_sha256", "pairs", "times"])
            row += n

    schema = f"id {kind}, row long, n_a long, n_b long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(align, schema)


def _sum_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
        n = np.bincount(place, batch.column("times").flatten().to_numpy(), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def alignment(docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Returns ``id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, ``n_best`` (links to the
    partner that their second token has most often in the corpus, ties included), ``count_sum`` (how
    often each link's pair is linked in the corpus, summed) and ``groups_sha256``. Null and empty texts,
    and texts that a tokenizer doesn't give back byte for byte, have no tokens; repeated rows count
    as often as they occur. Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "alignment")
    # Sorted pairs are stored as small differences.
    options = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}
    aligned(docs, first_file, second_file, id_column, text_column).write.options(**options).parquet(path)
    stored = spark.read.parquet(path)
    with open(second_file, "rb") as file:
        width = len(PieceTokens(file.read()).bytes)
    counts = materialize(stored.select("pairs", "times").mapInArrow(_sum_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    second = F.col("pair") % width
    # At most one row for each entry of the vocabulary.
    best = np.zeros(width, np.int64)
    for row in counts.groupBy(second.alias("b")).agg(F.max("n").alias("n")).collect():
        best[row["b"]] = row["n"]
    frequent = most_frequent(counts, FREQUENT_PAIRS).toArrow().sort_by("pair")
    known, known_n = frequent.column("pair").to_numpy(), frequent.column("n").to_numpy()
    shared = spark.sparkContext.broadcast((known, known_n, best))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, best = shared.value
        for batch in batches:
            n = len(batch)
            pairs, owner = _flat(batch.column("pairs"))
            times = batch.column("times").flatten().to_numpy()
            place = np.searchsorted(known, pairs)
            found = np.append(known, -1)[place] == pairs
            count = np.where(found, np.append(known_n, 0)[place], 0)
            top = found & (count == best[pairs % width])
            # Float sums are exact up to 2^53, far above one document's.
            sums = [np.bincount(owner, times * value, n).astype(np.int64) for value in (top, count)]
            rare = np.bincount(owner[~found], minlength=n)
            columns = [batch.column("row"), *map(pa.array, sums), _lists(pairs[~found], rare), _lists(times[~found], rare)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_best", "count_sum", "pairs", "times"])

    scored = stored.select("row", "pairs", "times").mapInArrow(score, "row long, n_best long, count_sum long, pairs array<long>, times array<int>")
    scored = materialize(scored)
    rare = scored.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnsRenamed({"pairs": "pair", "times": "times"})
    highest = spark.createDataFrame(pa.table({"b": np.arange(width), "highest": best}))
    rare = rare.join(counts, "pair").withColumn("b", second).join(F.broadcast(highest), "b")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
    )
    sums = scored.select("row", "n_best", "count_sum").join(more, "row", "left")
    add = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    sums = sums.select("row", add("n_best", "more_best"), add("count_sum", "more_sum"))
    own = stored.select("id", "row", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "groups_sha256")
    return own.join(sums, "row").select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level and piece tokens correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment(read(spark, data_dir, "documents"), *files).withColumnRenamed("id", "doc_id")
