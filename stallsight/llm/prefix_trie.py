"""The trie of all conversation openings: which turns conversations share from their first turn on.

Every distinct sequence of first turns is a node; its members are the
conversations that begin with it.  A node tells how many conversations share
it, how many endings lie below it, and how many characters need not be
processed again when shared openings are kept.

Turns are ordered by turn, null first, then by role and text; null roles and
texts are empty, and repeated rows count as turns.  Rows without a conv_id
belong to no conversation and are left out; other columns are ignored.  Without
any conversation the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stallsight.llm.tree_totals import subtree_totals

#: Turns of a conversation that one task numbers, and ids that are joined into one text.
BLOCK = 1000


def running(rows: DataFrame, block: Column, order: list[str], values: list[str], fold: Callable[[str], Column],
            add: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace values by their running total within the conversation, block by block, so that no task needs a whole one."""
    rows = rows.withColumn("block", block)
    before = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "block").agg(*(fold(v).alias(v) for v in values))
    earlier = totals.select("conv_id", "block", *(fold(v).over(before).alias(f"_{v}") for v in values)).where(F.col(f"_{values[0]}").isNotNull())
    inside = W.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.withColumns({v: fold(v).over(inside) for v in values}).join(earlier, ["conv_id", "block"], "left")
    return rows.withColumns({v: add(F.col(v), F.coalesce(f"_{v}", F.lit(0).cast("long"))) for v in values}).drop(
        "block", *(f"_{v}" for v in values))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) with the turns of each conversation numbered from 1."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.lit(1).cast("long").alias("place"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62))
    return running(rows, block, ["turn", "role", "text"], ["place"], F.sum, Column.__add__).select("conv_id", "place", "role", "text")


def openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, chars) per turn: hashes of the turns up to it, and up to the one before."""
    step = lambda seed: F.xxhash64(F.lit(seed), "place", "role", "text")
    rows = numbered_turns(turns).select("conv_id", "place", step(1).alias("a"), step(2).alias("b"), F.length("text").cast("long").alias("chars"))
    rows = rows.withColumns({"up_a": F.col("a"), "up_b": F.col("b")})
    # Every place is hashed with its number, so the exclusive or of all hashes tells their sequence.
    rows = running(rows, F.floor((F.col("place") - 1) / BLOCK), ["place"], ["a", "b"], lambda v: F.expr(f"bit_xor({v})"), Column.bitwiseXOR)
    return rows.select("conv_id", F.col("place").alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("up_a")).alias("up_a"),
                       F.col("b").bitwiseXOR(F.col("up_b")).alias("up_b"), "chars")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that share (depth, a, b), ascending and joined by commas.

    The ids of a range are joined first; the digest then takes in one range
    after the other, so that no task holds all ids of a common conversation.
    """
    key = ["depth", "a", "b"]
    ranges = ends.groupBy(*key, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            rows = []
            for *now, ids in zip(*(batch.column(c).to_pylist() for c in (*key, "ids")), strict=True):
                if now == last:
                    state.update(b",")
                else:
                    if last:
                        rows.append((*last, state.hexdigest()))
                    last, state = now, hashlib.sha256()
                state.update(ids.encode())
            yield table(rows)
        if last:
            yield table([(*last, state.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip((*key, "ends_sha256"), r, strict=True)) for r in rows], pa.schema(
            [*((c, pa.int64()) for c in key), ("ends_sha256", pa.string())]))

    ordered = ranges.repartition(*key).sortWithinPartitions(*key, "block").select(*key, "ids")
    return ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, named by its smallest member ``conv_id`` and its ``depth`` in turns.

    ``parent_conv_id`` is null for the root, the opening of no turns.
    ``n_leaves`` counts childless nodes of the subtree; ``saved_tokens`` sums
    (members - 1) * characters of the last text over it; ``ends_sha256`` is
    the digest of the members that end here.  ``turns`` has (conv_id, turn,
    role, text); ``conversations`` the ``conv_id`` of all conversations, if
    some have no turns.
    """
    every = (turns if conversations is None else conversations).where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
    zero = lambda name: F.lit(0).cast("long").alias(name)
    none = F.lit(None).cast("long")
    root = every.select("conv_id", *(zero(c) for c in ("depth", "a", "b")), none.alias("up_a"), none.alias("up_b"), zero("chars"))
    rows = openings(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).unionByName(root).checkpoint()
    key = ["depth", "a", "b"]
    nodes = rows.groupBy(*key).agg(F.min("conv_id").alias("item"), F.count("*").alias("n_convs"),
                                   *(F.max(c).alias(c) for c in ("up_a", "up_b", "chars")))
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    nodes = nodes.join(id_digests(ends), key, "left").checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("item").alias("up"))
    nodes = nodes.join(parents, ["depth", "up_a", "up_b"], "left").withColumn("up_depth", F.when(F.col("up").isNotNull(), F.col("depth") - 1))
    counts = nodes.where("up is not null").groupBy(F.col("up").alias("item"), F.col("up_depth").alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(counts, ["item", "depth"], "left").fillna(0, ["n_children"]).select(
        "item", "depth", "up", "up_depth", "n_convs", "n_children", "ends_sha256", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")).checkpoint()
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    return nodes.drop("n_leaves", "saved_tokens").join(totals, ["item", "depth"]).select(
        F.col("item").alias("conv_id"), "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
