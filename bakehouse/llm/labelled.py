"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.llm.batches import held_out


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, size: int, id_column: str = "doc_id"
) -> DataFrame:
    """(text, label) of about ``size`` labelled documents outside the held-out fold, or all if there are fewer.

    A hash of the id chooses them, so no sorting is needed; their ids are sent to every task to pick
    the texts. Rows without a label or an id are left out; an id with both labels counts as 1.
    """
    usable = F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column, folds, fold)
    ids = labels.filter(usable).groupBy(F.col(id_column).alias("sample_id")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, size / max(1, ids.count()))
    chosen = ids.filter(F.pmod(F.xxhash64("sample_id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    texts = docs.select(F.col(id_column).alias("sample_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "sample_id").select("text", "label")
