"""Secrets in documents: passwords and tokens in assignments, access keys, long hexadecimal strings.

One Aho-Corasick pass over a text finds the words that secrets come with; regular expressions are
tried only there, anchored to the hit. Tokens that carry a checksum are reported as such only if
it is right, which tells real ones from look-alikes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm import spans
from bakehouse.llm.batches import read, text_slices

# Kinds that need no checksum, and those that do, in the order in which equal starts are listed.
PLAIN_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# A prefix, 30 random characters and six of a checksum.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

# What a text must hold, in lower case, for the pattern of a kind to match there.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(text: str) -> str:
    """The CRC-32 of ``text`` as six base-62 digits."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


def secret_finder() -> Callable[[bytes], list[spans.Span]]:
    """A function that lists a text's secrets by start.

    Matches of a kind don't overlap; one that turns out too short or has a wrong checksum is dropped
    with the characters it covers.
    """
    words = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            words.add_word(keyword, (kind, len(keyword)))
    words.make_automaton()
    order = {kind: i for i, kind in enumerate(PLAIN_KINDS + CHECKED_KINDS)}

    def find(data: bytes) -> list[spans.Span]:
        text = data.decode("utf-8", "replace")
        found = [("hex", *hit.span()) for hit in HEX.finditer(text)]
        done = dict.fromkeys(KEYWORDS, 0)
        # Only ASCII letters change, so positions stay.
        for last, (kind, size) in words.iter(data.lower().decode("utf-8", "replace")):
            start = last + 1 - size
            if start < done[kind]:
                continue
            pattern = ASSIGN if kind == "assign" else ACCESS if kind == "access" else CHECKED
            if not (hit := pattern.match(text, start)):
                continue
            done[kind] = hit.end()
            if kind == "assign":
                good = len(hit[1]) >= 6
            elif kind == "access":
                good = hit.end() - start >= 20
            else:
                good = checksum(hit[1]) == hit[2]
            if good:
                found.append((kind, start, hit.end()))
        return sorted(found, key=lambda x: (x[1], order[x[0]]))

    return find


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans, secrets) of every document: where its secrets lie and what they are, by start.

    A null text has none. Every row of ``docs`` has one row.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = secret_finder()
        for rows, texts in text_slices(batches):
            found = [find(text) for text in texts]
            values = [[t.decode("utf-8", "replace")[a:b] for _, a, b in own] if own else [] for t, own in zip(texts, found, strict=True)]
            columns = [rows.column("id"), pa.array(map(spans.as_rows, found), spans.SPANS_ARROW), pa.array(values, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "secrets"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(scan, f"doc_id {kind}, spans {spans.SPANS}, secrets array<string>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[spans.count_of("spans", kind).alias(f"n_{kind}") for kind in PLAIN_KINDS],
        F.sha2(spans.as_text(spans.of_kinds("spans", PLAIN_KINDS)), 256).alias("base_sha256"),
        spans.as_text("spans").alias("spans"),
    )
