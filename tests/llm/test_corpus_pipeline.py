"""The pipeline over the small tables: every stage takes what the one before kept."""

from pyspark.sql import functions as F

import corpus_pipeline
from bakehouse.llm import mixing
from bakehouse.session import materialize


def test_stages_follow_each_other(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
        kept = materialize(kept)
        if name == "mixing":
            # Scarce sources repeat; no document goes.
            assert docs.exceptAll(kept).isEmpty() and kept.count() > docs.count()
        else:
            counts.append(kept.count())
        docs = kept
    assert all(a > b > 0.5 * counts[0] for a, b in zip(counts, counts[1:], strict=False))


def test_the_mix_meets_its_weights(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, small_dir)
    tokens = dict(mixed.groupBy(mixing.length_domain()).agg(F.sum(mixing.token_count())).collect())
    for (kind,), weight in ((k, w) for k, w in mixing.DOCUMENT_WEIGHTS.items() if len(k) == 1):
        assert abs(tokens[kind] / sum(tokens.values()) - weight) < 0.05, kind


def test_run_describes_the_tokens_of_what_is_left(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.count() > 100
