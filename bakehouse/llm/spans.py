"""Marked spans of documents: array columns of (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

Span = tuple[str, int, int]


def as_rows(spans: Sequence[Span]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def of_kinds(spans: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def count_of(spans: str, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")


def as_text(spans: str | Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
