"""Tokenised documents as Parquet files that are read selectively.

Token ids are Parquet lists. Pages are dictionary-encoded where a row group has few distinct ids and
delta-encoded otherwise, row groups and pages have a set size, and page indexes are written, so a
reader of some documents or of the counts alone touches only their pages. Rows are in order of the
document id across and within files: a file covers a range of ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakehouse.llm.batches import read, text_slices
from bakehouse.session import scratch_path

# Bytes of a row group and of a page; together they set how little a selective read can touch.
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Stands for the end of a word while its bytes are merged.
WORD_END = "\x01"
# Kinds of characters; 0 is one that the fast way doesn't know.
SPACE, LETTER, NUMBER, SIGN = 1, 2, 3, 4


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of the code points that the fast way knows.

    These are all up to U+024F and common punctuation and currency signs. Normalisation leaves them
    as they are, and each has one lower-case letter. The word-end mark itself is not among them.
    """
    known = [*range(0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F), *range(0x20A0, 0x20C1)]
    kind, lower = np.zeros(0x20C1, np.int8), np.arange(0x20C1, dtype="<u4")
    for c in known:
        if c == ord(WORD_END) or len(chr(c).lower()) != 1:
            continue
        category = unicodedata.category(chr(c))
        is_space = category[0] == "Z" or chr(c) in "\t\n\v\f\r\x85"
        kind[c] = SPACE if is_space else {"L": LETTER, "N": NUMBER}.get(category[0], SIGN)
        lower[c] = ord(chr(c).lower())
    return kind, lower


class WordEncoder:
    """Encodes texts for a lower-casing BPE tokenizer whose tokens tell whether they end a word.

    Words are found with NumPy and get a mark at their end, which stands for the tokenizer's own
    suffix; a fast encoder then merges the bytes of each marked word. Texts with other characters, or
    with the name of a special token, are left to the tokenizer itself.
    """

    def __init__(self, tokenizer):
        import tiktoken

        self.tokenizer = tokenizer
        self.special = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]
        # Most texts hold none of these, so they need not be searched for the names.
        self.signs = {c for name in self.special for c in (name[0], name[0].upper())}
        model = json.loads(tokenizer.to_str())["model"]
        # Bytes are written as printable characters: themselves where they are, else from U+0100 on in turn.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        character = {chr(b if b in printable else next(others)): b for b in range(256)}
        ranks, suffix = {}, model["end_of_word_suffix"]
        for ends_word in (False, True):
            for token, i in model["vocab"].items():
                if token.endswith(suffix) == ends_word and token.lower() not in self.special:
                    ranks[bytes(character[c] for c in token.removesuffix(suffix)) + WORD_END.encode() * ends_word] = i
        self.fast = tiktoken.Encoding("word-ends", pat_str=f"[^{WORD_END}]*{WORD_END}", mergeable_ranks=ranks, special_tokens={})
        self.kind, self.lower = _characters()

    def _marked(self, text: str) -> str | None:
        """The words of a text in lower case, each with a mark at its end, or None if it needs the tokenizer."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if codes.max() >= len(self.kind):
            return None
        kind, lower = self.kind[codes], self.lower[codes]
        if not kind.all():
            return None
        after = np.append(kind[1:], np.int8(SPACE))
        ends = (kind != SPACE) & ((kind != after) | (kind == NUMBER))
        # An apostrophe that follows no other sign makes a word with s, t, m, d, re, ve or ll after it.
        quotes = np.flatnonzero((lower == ord("'")) & (np.append(np.int8(SPACE), kind[:-1]) != SIGN))
        if len(quotes):
            padded = np.append(lower, [0, 0])
            next_1, next_2 = padded[quotes + 1], padded[quotes + 2]
            short = np.isin(next_1, [ord(c) for c in "stmd"])
            long = np.isin(next_1 * 256 + next_2, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (next_2 < 256)
            ends[quotes[short | long]] = False
            ends[quotes[short] + 1] = True
            ends[quotes[long] + 2] = True
        shown = kind != SPACE
        places = np.cumsum(shown.astype(np.int64) + ends)
        marked = np.full(places[-1], ord(WORD_END), "<u4")
        marked[(places - ends - 1)[shown]] = lower[shown]
        return marked.tobytes().decode("utf-32-le")

    def ids(self, text: str) -> Sequence[int]:
        if not text:
            return []
        named = any(c in text for c in self.signs) and any(name in text.lower() for name in self.special)
        marked = None if named else self._marked(text)
        if marked is None:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(marked)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, ``end_id`` after each, and how many each has. A text equal to the one before is not encoded again."""
        last, own, parts = None, None, []
        for text in texts:
            if text != last:
                last, own = text, np.append(self.ids(text.decode("utf-8", "replace")), end_id).astype(np.int32)
            parts.append(own)
        return np.concatenate(parts), np.array([len(x) for x in parts], np.int64)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, part, before, n_tokens, ids) in order of the id; null ids come first.

    ``ids`` end with ``end_id``; a null text has no other. ``before`` counts the ids of earlier
    documents in the same ``part`` of the order. Rows with the same id are ordered by a hash of
    their text.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    # Workers keep what a broadcast holds between tasks, and so the encoder put there.
    shared = spark.sparkContext.broadcast({"tokenizer": Tokenizer.from_file(tokenizer_file)})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get("encoder") or WordEncoder(shared.value["tokenizer"])
        shared.value["encoder"] = encoder
        before = 0
        for rows, texts in text_slices(batches):
            ids, counts = encoder.encode(texts, end_id)
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
            starts = pa.array(before + ends - counts)
            before += int(ends[-1])
            yield pa.RecordBatch.from_arrays([rows.column("id"), starts, pa.array(counts), lists], ["doc_id", "before", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    tokens = ordered.mapInArrow(encode, f"doc_id {kind}, before long, n_tokens long, ids array<int>")
    return tokens.select("doc_id", F.spark_partition_id().alias("part"), "before", "n_tokens", "ids")


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write token rows in their order, one file for each part."""
    options = {
        "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary doesn't pay
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.dictionary.page.size": PAGE_BYTES,
        "compression": "zstd",
    }
    tokens.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """The documents of a token folder, of a range of ids if given, with ``start``: the ids of all documents before.

    Columns that the caller doesn't select are not read.
    """
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    # One row for each file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("offset"))
    chosen = stored
    if first_id is not None:
        chosen = chosen.filter(F.col("doc_id") >= first_id)
    if last_id is not None:
        chosen = chosen.filter(F.col("doc_id") <= last_id)
    return chosen.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        cuts = lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_digest(tokens: DataFrame) -> DataFrame:
    """Token rows with the checksum of their ids, as little-endian unsigned 32-bit integers, in place of the ids."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_checksums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` into files on the shared checkpoint folder, and describe each document as read back from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(tokenize(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=1), path)
    return token_digest(read_tokens(docs.sparkSession, path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the files they were written to."""
    return tokenized_documents(read(spark, data_dir, "documents"))
