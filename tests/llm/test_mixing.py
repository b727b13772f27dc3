import pytest
from pyspark.sql import functions as F

from bakehouse.llm import mixing
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def levels(spark):
    return [("lang", F.col("lang")), ("source", F.col("source"))]


@pytest.fixture(scope="module")
def corpus(spark):
    """900 tokens of en/a, 300 of en/b, 100 of de/a."""
    data = [(f"{lang}{source}{i}", prose(9, i), lang, source) for lang, source, n in (("en", "a", 90), ("en", "b", 30), ("de", "a", 10)) for i in range(n)]
    return spark.createDataFrame(data, "doc_id string, text string, lang string, source string")


def budgets(plan):
    return {(r["level_lang"], r["level_source"]): round(r["budget"], 3) for r in plan.collect()}


def test_shortage_goes_to_siblings_before_ancestors(corpus, levels):
    weights = {("en",): 1, ("de",): 1, ("en", "a"): 1, ("en", "b"): 1}
    # de can give 200 of its 650 in two passes; en takes the rest, of which b can give 600.
    plan = mixing.mixing_plan(corpus, levels, weights, max_epochs=2)
    assert budgets(plan) == {("de", "a"): 200, ("en", "a"): 550, ("en", "b"): 550}
    # Within en, b's limit of 300 leaves 700 of en's 1000 to its sibling.
    plan = mixing.mixing_plan(corpus, levels, weights | {("en",): 10}, max_epochs=1, share=1.1 / 1.3)
    assert budgets(plan) == {("de", "a"): 100, ("en", "a"): 700, ("en", "b"): 300}


def test_unlisted_names_weigh_in_proportion_to_listed_ones(corpus, levels):
    # en has 0.6 of the listed weight; de's square root of tokens is 10 beside en's 34.6.
    got = budgets(mixing.mixing_plan(corpus, levels, {("en",): 0.6}, power=0.5))
    assert got["de", "a"] == pytest.approx(1300 * 10 / (10 + 1200**0.5), abs=0.01)


def test_what_a_weight_of_zero_bars_is_left_to_siblings_elsewhere(corpus, levels):
    # Without its source a, en has 300 to give in one pass; the rest comes from de.
    got = budgets(mixing.mixing_plan(corpus, levels, {("en",): 1, ("de",): 1, ("en", "a"): 0}, share=400 / 1300, max_epochs=1))
    assert got == {("en", "a"): 0, ("en", "b"): 300, ("de", "a"): 100}


def test_leaves_take_whole_epochs_and_the_longest_prefix(corpus, levels):
    plan = mixing.mixing_plan(corpus, levels, {("en",): 1, ("de",): 1}, max_epochs=3)
    taken = mixing.mix(corpus, plan, levels)
    assert taken.columns == [*corpus.columns, "epoch"]
    got = {(r["lang"], r["source"]): r["n"] for r in taken.groupBy("lang", "source").agg(F.sum(mixing.token_count()).alias("n")).collect()}
    for leaf, budget in budgets(plan).items():
        assert budget - 10 < got[leaf] <= budget
    again = mixing.mix(corpus, plan, levels)
    assert taken.exceptAll(again).isEmpty()
    # A document never comes twice in an epoch, nor in an epoch before all earlier ones.
    assert taken.groupBy("doc_id", "lang", "source", "epoch").count().filter("count > 1").isEmpty()
    assert taken.groupBy("doc_id").agg((F.max("epoch") + 1 - F.count("*")).alias("gap")).filter("gap != 0").isEmpty()


def test_odd_documents_and_empty_tables(odd_docs, no_docs):
    levels = mixing.document_levels()
    plan = mixing.mixing_plan(odd_docs, levels, {}, max_epochs=1)
    everything = mixing.mix(odd_docs, plan, levels, epoch="pass").drop("pass")
    assert everything.columns == odd_docs.columns
    assert everything.exceptAll(odd_docs).isEmpty() and odd_docs.exceptAll(everything).isEmpty()
    assert mixing.mix(no_docs, mixing.mixing_plan(no_docs, levels, {}), levels, epoch="pass").isEmpty()
