"""Quality rules judged by host: documents of hosts whose documents mostly fail are dropped with them.

Each document is checked on its own first. Failures are then counted by host and rule, and the failure
rates of hosts with few documents are drawn towards the mean of all hosts: a beta distribution
fitted to the hosts' rates serves as prior. A host whose rate stays high fails as a whole, and its
verdict goes back to its documents. All of it is built-in functions; a text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm.batches import read
from bakehouse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# A document needs this many words, and at most this share of them in repeated passages.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
# Symbols a word and copies a line beyond which a document fails its own rules.
MOST_SYMBOLS = 0.2
MOST_COPIED_LINES = 0.5
# A host fails when its drawn-in failure rate of any rule is above this.
MOST_FAILURES = 0.6


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` refers to it within a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words found at least twice in the array."""

    def repeats(sorted_windows: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            before = F.get(sorted_windows, at - 1)["hash"]
            after = F.get(sorted_windows, at + 1)["hash"]
            return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(sorted_windows, same), lambda x: x["at"]))

    def windows(own: Column) -> Column:
        starts = F.when(F.size(own) >= size, F.sequence(F.lit(0), F.size(own) - size)).otherwise(F.array().cast("array<int>"))
        window = lambda i: F.struct(F.xxhash64(*[F.get(own, i + k) for k in range(size)]).alias("hash"), i.alias("at"))
        return F.sort_array(F.transform(starts, window))

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
        add = lambda s, at: F.struct(
            (s["total"] + at + size - F.greatest(s["reach"], at)).alias("total"), (at + size).alias("reach")
        )
        return F.aggregate(starts, state, add, lambda s: s["total"])

    return covered(_with(_with(words, windows), repeats))


def text_measures(text: Column) -> dict[str, Column]:
    """What the document rules look at; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    measures = _with(
        words,
        lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
            repeated_words(own).alias("n_repeat_words"),
        ),
    )
    copies = _with(
        lines,
        lambda own: F.struct(F.size(own).cast("long").alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")),
    )
    return {"words": measures, "lines": copies, "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")}


def host_verdicts(checked: DataFrame, rules: list[str]) -> DataFrame:
    """(host, host_failed) from the documents' boolean ``rules`` columns.

    The prior's strength follows from how much the hosts' rates vary beyond chance (method of
    moments); hosts that hardly vary are drawn almost fully to the common rate.
    """
    sums = checked.groupBy("host").agg(F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    common = []
    for rule in rules:
        mean = F.sum(rule) / F.sum("n")
        common.append(F.struct(mean.alias("mean"), F.var_pop(F.col(rule) / F.col("n")).alias("variance"), F.avg(1 / F.col("n")).alias("chance")).alias(f"all_{rule}"))
    # One row of moments.
    joined = sums.join(F.broadcast(sums.agg(*common)))
    failed = F.lit(False)
    for rule in rules:
        own = F.col(f"all_{rule}")
        spread = own["mean"] * (1 - own["mean"])
        beyond = F.greatest(own["variance"] - spread * own["chance"], spread / 1000)
        strength = F.when(spread > 0, F.greatest(spread / beyond - 1, F.lit(1.0))).otherwise(1.0)
        failed = failed | ((F.col(rule) + strength * own["mean"]) / (F.col("n") + strength) > MOST_FAILURES)
    return joined.select("host", failed.alias("host_failed"))


def host_rules(docs: DataFrame, host: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its measures, its own verdicts and its host's.

    ``base_failed``: too short or too repetitive. ``rules_failed``: too many symbols or copied lines; this
    counts against the host alone. ``kept``: the document passed the first and its host did not fail. Documents without a host are judged together.
    """
    measured = docs.select(F.col(id_column).alias("doc_id"), F.col(host).alias("host"), *[c.alias(n) for n, c in text_measures(F.col(text_column)).items()])
    flat = measured.select("doc_id", "host", "words.*", "lines.*", "n_symbols")
    too_short = F.col("n_words") < LEAST_WORDS
    repetitive = 100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words")
    symbols = F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words")
    copied = F.col("n_dup_lines") > MOST_COPIED_LINES * F.col("n_lines")
    rules = {"too_short": too_short, "repetitive": repetitive, "symbols": symbols, "copied_lines": copied}
    checked = materialize(flat.withColumns(rules))
    verdicts = host_verdicts(checked, list(rules)).withColumnRenamed("host", "verdict_host")
    joined = checked.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
    base, own = F.col("too_short") | F.col("repetitive"), F.col("symbols") | F.col("copied_lines")
    return joined.select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), own.alias("rules_failed"), "host_failed", (~base & ~F.col("host_failed")).alias("kept"),
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, with its source as host."""
    judged = host_rules(read(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rules_failed", "host_failed"
    )
