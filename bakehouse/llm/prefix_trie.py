"""The trie of conversation prefixes: which conversations begin alike, for how long, and what that saves.

A conversation is a path of turns from the root; every distinct prefix is a node. ROLLUP over
columns that hold a conversation's turn ids by position aggregates all prefixes of a block of turns
at once, and ``grouping_id`` tells how many turns a row stands for. Longer conversations go on in
further blocks of the same columns, kept apart by a hash of all turns before the block. All blocks
are aggregated in one job, whatever the length of the longest conversation.

Sums over subtrees are sums over conversations: each node's share is credited to the least of its
conversations, and a conversation brings along what it was credited at or below a given depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bakehouse.session import materialize

# Turns that one pass of ROLLUP aggregates.
BLOCK_TURNS = 8
# Conversation ids that lie this close together are joined into one text before hashing.
CHUNK_IDS = 4096
# What tells a node from others: its depth and 128 bits of its turns.
KEY = ("depth", "key_1", "key_2")


def _turn_hashes() -> tuple[Column, Column]:
    """Two hashes of a turn and its place; a prefix has the exclusive or of those of its turns."""
    return F.xxhash64("pos", "turn_id"), F.xxhash64(F.lit(1), "turn_id", "pos")


def placed_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, its id by role and text, and the key of the prefix it ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).filter("conv_id is not null")
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    identity = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    numbered = own.select(
        "conv_id", F.row_number().over(ordered).alias("pos"), identity.alias("turn_id"), F.octet_length("text").cast("long").alias("size")
    )
    so_far = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    hash_1, hash_2 = _turn_hashes()
    keyed = numbered.select("*", F.bit_xor(hash_1).over(so_far).alias("key_1"), F.bit_xor(hash_2).over(so_far).alias("key_2"))
    return keyed.withColumn("length", F.count("*").over(Window.partitionBy("conv_id")))


def _prefixes(turns: DataFrame, idle: DataFrame) -> DataFrame:
    """(depth, conv_id, n_convs, deepest, saved, leaves) of every prefix, by ROLLUP.

    ``turns`` has for each turn what its conversation is credited from there on (``credit``) and
    whether it owns a leaf (``leaf``); ``idle`` are the conversations without turns.
    """
    hash_1, hash_2 = _turn_hashes()
    turn = F.struct("pos", "turn_id", "credit", F.col("key_1").bitwiseXOR(hash_1).alias("key_1"), F.col("key_2").bitwiseXOR(hash_2).alias("key_2"))
    block = F.floor((F.col("pos") - 1) / BLOCK_TURNS).alias("block")
    rows = turns.groupBy("conv_id", "length", "leaf", block).agg(F.sort_array(F.collect_list(turn)).alias("own"))
    slots = range(BLOCK_TURNS)
    blocks = rows.select(
        "conv_id", "length", "leaf", "block",
        F.get("own", F.lit(0))["key_1"].alias("before_1"), F.get("own", F.lit(0))["key_2"].alias("before_2"),
        *[F.get("own", F.lit(i))["turn_id"].alias(f"turn_{i}") for i in slots],
        *[F.get("own", F.lit(i))["credit"].alias(f"credit_{i}") for i in slots],
    )
    zero = F.lit(0).cast("long")
    nothing = idle.select("conv_id", *[zero.alias(n) for n in ("length", "leaf", "block", "before_1", "before_2")])
    blocks = blocks.unionByName(nothing, allowMissingColumns=True)
    rolled = turns.sparkSession.sql(
        f"""
        SELECT block * {BLOCK_TURNS} + {BLOCK_TURNS} - bit_count(grouping_id()) AS depth, block,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS deepest, sum(leaf) AS leaves,
               array({", ".join(f"sum(credit_{i})" for i in slots)}) AS credits
        FROM {{blocks}}
        GROUP BY block, before_1, before_2, ROLLUP ({", ".join(f"turn_{i}" for i in slots)})
        """,
        blocks=blocks,
    )
    # Groups of conversations that ended before this depth are no prefixes; a later block's first level is the block before.
    real = (F.col("deepest") >= F.col("depth")) & ((F.col("block") == 0) | (F.col("depth") > F.col("block") * BLOCK_TURNS))
    slot = F.greatest(F.col("depth") - F.col("block") * BLOCK_TURNS - 1, F.lit(0)).cast("int")
    saved = F.coalesce(F.get("credits", slot), zero)
    return rolled.filter(real).select("depth", "conv_id", "n_convs", "deepest", saved.alias("saved"), "leaves")


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows with the same key, over their texts joined by commas."""
    names = [*KEY, "ends_sha256"]
    last, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch.column(n).to_pylist() for n in (*KEY, "ids")], strict=True):
            if key == last:
                state.update(b",")
            else:
                if last:
                    done.append([*last, state.hexdigest()])
                last, state = key, hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, state.hexdigest())], names)


def ended_conversations(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Ids are joined in chunks first, so a task that hashes a node where very many end reads few rows,
    one after the other.
    """
    chunk = F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk")
    chunks = ends.groupBy(*KEY, chunk).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = chunks.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").select(*KEY, "ids")
    return ordered.mapInArrow(_hash_ids, "depth long, key_1 long, key_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then role and text; equal rows are turns of their own.
    A null role or text is an empty one, and rows without a conversation id are left out.
    ``conversations`` (conv_id) may add conversations without turns. A node is named by ``conv_id``,
    the least conversation in it, and its ``depth`` in turns; the root has depth 0 and a null
    ``parent_conv_id``. ``n_leaves`` and ``saved_tokens`` cover the subtree: its childless nodes, and
    the bytes of text that need not be processed again for each further conversation of a node.
    ``ends_sha256`` is a hash of the ids of conversations that end there. Without conversations there
    is no node. Other columns of ``turns`` are not used.
    """
    placed = materialize(placed_turns(turns))
    idle = placed.select("conv_id").limit(0)
    if conversations is not None:
        ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
        idle = materialize(ids.join(placed.select("conv_id"), "conv_id", "left_anti"))
    zero = F.lit(0).cast("long")
    nodes = _prefixes(placed.select("*", zero.alias("credit"), zero.alias("leaf")), idle)
    owned = nodes.select("conv_id", F.col("depth").alias("pos"), "n_convs", (F.col("deepest") == F.col("depth")).alias("childless"))
    worth = F.coalesce((F.col("n_convs") - 1) * F.col("size"), zero)
    onwards = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(0, Window.unboundedFollowing)
    leaf = F.coalesce(F.max(F.col("childless").cast("long")).over(Window.partitionBy("conv_id")), zero)
    credited = placed.join(owned, ["conv_id", "pos"], "left").select(*placed.columns, F.sum(worth).over(onwards).alias("credit"), leaf.alias("leaf"))
    nodes = _prefixes(credited, idle)

    hash_1, hash_2 = _turn_hashes()
    above = [F.col("key_1").bitwiseXOR(hash_1).alias("above_1"), F.col("key_2").bitwiseXOR(hash_2).alias("above_2")]
    keys = placed.select("conv_id", F.col("pos").cast("long").alias("depth"), "key_1", "key_2", *above)
    nodes = nodes.join(keys, ["conv_id", "depth"], "left").withColumns({k: F.coalesce(k, zero) for k in ("key_1", "key_2")})
    nodes = materialize(nodes)
    up = [(F.col("depth") - 1).alias("depth"), F.col("above_1").alias("key_1"), F.col("above_2").alias("key_2")]
    children = nodes.filter("depth > 0").select(*up).groupBy(*KEY).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("above_1"), F.col("key_2").alias("above_2"), F.col("conv_id").alias("parent_conv_id"))
    ends = placed.filter("pos = length").select("conv_id", F.col("pos").cast("long").alias("depth"), "key_1", "key_2")
    ends = ends.unionByName(idle.select("conv_id", zero.alias("depth"), zero.alias("key_1"), zero.alias("key_2")))
    full = nodes.join(children, list(KEY), "left").join(ended_conversations(ends), list(KEY), "left")
    full = full.join(parents, ["depth", "above_1", "above_2"], "left")
    n_children = F.coalesce("n_children", zero)
    return full.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        n_children.alias("n_children"),
        # A root without any turn below it is itself the only leaf.
        F.when((F.col("depth") == 0) & (n_children == 0), 1).otherwise(F.col("leaves")).cast("long").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
