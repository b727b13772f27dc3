"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and tokenise a corpus.

``run`` applies the stages to the documents of a folder of tables. Every stage reads what the one
before it kept, and its result is written as Parquet to the shared checkpoint folder, so a lost
executor or a failed stage never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bakehouse.llm import batches, decontamination, mixing, near_duplicates, token_files, toxicity
from bakehouse.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds clean."""
    model = toxicity.fit_toxicity(docs, batches.read(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_contamination(docs, batches.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of scarce sources again, as near to the target weights as four passes allow."""
    levels = mixing.document_levels()
    plan = mixing.mixing_plan(docs, levels, mixing.DOCUMENT_WEIGHTS, share=None)
    epoch = batches.fresh_name(docs, "epoch")
    return mixing.mix(docs, plan, levels, epoch=epoch).drop(epoch)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the corpus, described document by document."""
    return token_files.tokenized_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = batches.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
