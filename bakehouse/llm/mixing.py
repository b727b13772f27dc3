"""Mixing a corpus to target weights along a tree, such as domain, language and source.

The token budget flows from the root down. Siblings share their parent's budget by weight, but a
node never gets more than its documents yield in ``max_epochs`` passes; what it can't use goes to
its siblings. Since a parent's own limit is the sum of its children's, only what the siblings can't
use either shows up one level higher. Each leaf then takes whole epochs and, of one more epoch
in seeded random order, the longest prefix that fits its budget.

The prefix is found without sorting a leaf: tokens are summed by the leading bits of the random
order, the sums are accumulated to the range that holds the cut, and so on within it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakehouse.llm.batches import fresh_name, read
from bakehouse.session import materialize

# Bits of the random order that one step towards the cut looks at.
STEP_BITS = 12

Levels = Sequence[tuple[str, Column]]
Weights = Mapping[tuple[str, ...], float]


def token_count(text: str = "text") -> Column:
    """White-space separated words and one end token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def length_domain(text: str = "text") -> Column:
    """The kind of a document by its length in characters: snippet, article or longform."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1_000, "snippet").when(size < 10_000, "article").otherwise("longform")


def _names(levels: Levels) -> list[str]:
    return [f"level_{name}" for name, _ in levels]


def _placed(docs: DataFrame, levels: Levels, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """The tree's levels of each document as text (a missing name is the empty one) and a hash of its id and text."""
    columns = [F.coalesce(column.cast("string"), F.lit("")).alias(f"level_{name}") for name, column in levels]
    return docs.select(*columns, F.xxhash64(id_column, text_column).alias("row_hash"), *more)


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("epochs"), F.col("row_hash"))


def _listed(path: list[str], weights: Weights) -> Column:
    """A node's weight in ``weights``, or null."""
    listed = {k: float(v) for k, v in weights.items() if len(k) == len(path)}
    if not listed:
        return F.lit(None).cast("double")
    table = F.create_map(*[F.lit(x) for k, v in sorted(listed.items()) for x in ("\x1f".join(k), v)])
    return table[F.concat_ws("\x1f", *path)]


def _weight(path: list[str], weights: Weights, power: float) -> Column:
    """A node's listed weight, else its supply to the power of ``power``, on the scale of its listed siblings."""
    own, listed = F.pow(F.col("supply"), F.lit(power)), _listed(path, weights)
    siblings = Window.partitionBy(*path[:-1])
    scale = F.sum(F.when(listed > 0, listed)).over(siblings) / F.sum(F.when(listed > 0, own)).over(siblings)
    return F.coalesce(listed, own * F.coalesce(scale, F.lit(1.0)))


def leaf_budgets(leaves: DataFrame, names: list[str], total: Column, weights: Weights, max_epochs: float, power: float) -> DataFrame:
    """Add each leaf's ``budget``; ``leaves`` has the level columns ``names`` and its tokens as ``supply``."""
    above = leaves.groupBy().agg(total.alias("given"))
    # What lies below a weight of 0 can't be used, at no level.
    barred = reduce(Column.__or__, [F.coalesce(_listed(names[:depth], weights) <= 0, F.lit(False)) for depth in range(1, len(names) + 1)])
    leaves = leaves.withColumn("limit", F.when(barred, 0.0).otherwise(F.col("supply") * max_epochs))
    for depth in range(1, len(names) + 1):
        path, parent = names[:depth], names[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("supply").alias("supply"), F.sum("limit").alias("limit"))
        nodes = nodes.withColumn("weight", F.when(F.col("limit") > 0, _weight(path, weights, power)).otherwise(0.0))
        nodes = nodes.join(above, parent) if parent else nodes.join(F.broadcast(above))
        # In the order in which siblings reach their limits as all are filled in step with their weights.
        filling = Window.partitionBy(*parent).orderBy(
            F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(0.0), *path
        )
        before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumns({"before": before, "rest": rest})
        full = F.col("before") * F.col("weight") + F.col("limit") * F.col("rest") <= F.col("given") * F.col("weight")
        nodes = nodes.withColumn("full", full | (F.col("weight") <= 0))
        siblings = Window.partitionBy(*parent)
        used = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("limit")).otherwise((F.col("given") - used) * F.col("weight") / open_weight)
        above = nodes.select(*path, F.least(share, F.col("limit")).alias("given"))
    return leaves.drop("limit").join(above.withColumnRenamed("given", "budget"), names)


def mixing_plan(
    docs: DataFrame,
    levels: Levels,
    weights: Weights,
    share: float | None = 1.0,
    max_epochs: float = 4.0,
    power: float = 0.5,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """What each leaf of the tree contributes to a mix of ``share`` times the tokens of ``docs``.

    Without a ``share`` the mix is as large as it must be for the leaf most above its target to be
    used once: no document is left out but those of weight 0, and scarcer leaves repeat, up to
    ``max_epochs`` times. What they can't use makes the others' part larger.
    ``weights`` maps paths of names from the root to weights among siblings; others weigh their
    supply to the power of ``power``, in proportion to their listed siblings. A null text counts as an empty one, with one token. Returns a row per leaf: its levels, ``supply``, ``budget``,
    ``epochs`` (whole ones) and ``cut``, the last place in the seeded order of the next epoch that
    still fits (null: none). Rows that are equal in id and text share a place and stay together.
    """
    names = _names(levels)
    rows = materialize(_placed(docs, levels, id_column, text_column, token_count(text_column).alias("tokens")))
    leaves = rows.groupBy(*names).agg(F.sum("tokens").cast("double").alias("supply"))
    if share is None:
        leaves = materialize(leaves)
        targets = leaf_budgets(leaves, names, F.sum("supply"), weights, math.inf, power)
        share = targets.agg(F.max(F.when(F.col("budget") > 0, F.col("supply") / F.col("budget")))).first()[0] or 1.0
    planned = leaf_budgets(leaves, names, F.sum("supply") * share, weights, max_epochs, power)
    # A billionth absorbs rounding of the shares.
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    planned = planned.withColumn("epochs", whole).withColumn("left", F.col("budget") - F.col("epochs") * F.col("supply"))
    planned = materialize(planned.withColumn("left", F.floor(F.greatest(F.col("left"), F.lit(0.0)))))

    near = rows.join(planned.select(*names, "epochs", "left"), names).withColumn("place", _order(seed))
    near = near.select(*names, "place", "tokens", "left")
    cuts = []
    for step in (1, 2, None):
        # The last step looks at single places, of which a range of 24 leading bits holds few.
        digit = F.shiftright("place", 64 - STEP_BITS * step) if step else F.col("place")
        sums = near.groupBy(*names, digit.alias("digit")).agg(F.sum("tokens").alias("tokens"), F.max("left").alias("left"))
        through = F.sum("tokens").over(Window.partitionBy(*names).orderBy("digit"))
        sums = sums.withColumn("through", through)
        last = F.max(F.when(F.col("through") <= F.col("left"), F.col("digit")))
        if step is None:
            cuts.append(sums.groupBy(*names).agg(last.alias("cut")))
            break
        ends = sums.groupBy(*names).agg(
            last.alias("cut"),
            F.min(F.when(F.col("through") > F.col("left"), F.struct("digit", (F.col("left") - F.col("through") + F.col("tokens")).alias("left")))).alias("next"),
        )
        ends = materialize(ends)
        # The last place of the whole range that fits.
        filled = F.shiftleft(F.col("cut") + 1, 64 - STEP_BITS * step) - 1
        cuts.append(ends.select(*names, filled.alias("cut")))
        split = ends.filter("next is not null").select(*names, F.col("next.digit").alias("at"), F.col("next.left").alias("rest"))
        near = near.join(split, names).filter(digit == F.col("at")).select(*names, "place", "tokens", F.col("rest").alias("left"))
    cut = cuts[0].unionByName(cuts[1]).unionByName(cuts[2]).groupBy(*names).agg(F.max("cut").alias("cut"))
    return materialize(planned.join(cut, names, "left").select(*names, "supply", "budget", "epochs", "cut"))


def mix(
    docs: DataFrame, plan: DataFrame, levels: Levels, seed: int = 42, id_column: str = "doc_id", text_column: str = "text", epoch: str = "epoch"
) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each epoch in which it is taken, numbered in ``epoch``; null texts are taken like others."""
    names = _names(levels)
    taken = F.col("epochs") + F.when(_order(seed) <= F.col("cut"), 1).otherwise(0)
    whole = F.struct(*docs.columns).alias("doc")  # keeps the documents' column names apart from those used here
    chosen = _placed(docs, levels, id_column, text_column, whole).join(plan.select(*names, "epochs", "cut"), names)
    chosen = chosen.withColumn("times", taken).filter("times > 0")
    return chosen.select("doc.*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias(epoch))


# Weights of languages within a kind of document; sources weigh the square root of their tokens.
LANGUAGE_WEIGHTS = {(kind, lang): w for kind in ("snippet", "article", "longform") for lang, w in (("en", 0.55), ("de", 0.15), ("es", 0.15), ("fr", 0.15))}
DOCUMENT_WEIGHTS = {("snippet",): 0.1, ("article",): 0.6, ("longform",): 0.3} | LANGUAGE_WEIGHTS


def document_levels() -> Levels:
    return [("domain", length_domain()), ("lang", F.col("lang")), ("source", F.col("source"))]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents enter a mix as large as the corpus, in which epochs, and the place in the tree that earned it."""
    docs, levels = read(spark, data_dir, "documents"), document_levels()
    epoch = fresh_name(docs, "epoch")
    chosen = mix(docs, mixing_plan(docs, levels, DOCUMENT_WEIGHTS), levels, epoch=epoch)
    return chosen.select("doc_id", F.col(epoch).alias("epoch"), length_domain().alias("domain"), "lang", "source", token_count().alias("n_tokens"))
