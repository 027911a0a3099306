"""Totals over every subtree of a tree whose nodes are rows, by parallel tree contraction.

Each round takes all childless nodes off the tree (rake), adding their values
to their parents, and then links out nodes with a single child (compress),
adding their values to their parents too.  So both wide and deep trees shrink
to nothing in a number of rounds that grows with the logarithm of their size.
Afterwards the nodes that were linked out return in reverse order: the total
of such a node is what it had gathered plus the total of its child.

A node is named by the pair (item, depth).  It keeps the exclusive or of its
children's names, which is the name of the child once only one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = ["item", "depth"]
#: A tree, or what is left of one, of so many nodes is kept in one partition, so that its rounds exchange nothing.
SMALL_TREE = 50_000


def changed(tree: DataFrame, news: DataFrame, values: list[str]) -> DataFrame:
    """The tree after each node took in its ``news``: values and children to add, children to swap, a new parent."""
    sums = [*values, "n"]
    merged = news.groupBy(*NAME).agg(
        *(F.sum(c).alias(f"_{c}") for c in sums), *(F.expr(f"bit_xor({c})").alias(f"_{c}") for c in ("kid", "kid_depth")),
        *(F.max(c).alias(f"_{c}") for c in ("up", "up_depth")))
    none = F.lit(0).cast("long")
    return tree.join(merged, NAME, "left").select(
        *NAME, *(F.coalesce(f"_{c}", c).alias(c) for c in ("up", "up_depth")),
        *((F.col(c) + F.coalesce(f"_{c}", none)).alias(c) for c in sums),
        *(F.col(c).bitwiseXOR(F.coalesce(f"_{c}", none)).alias(c) for c in ("kid", "kid_depth")))


def rake(tree: DataFrame, values: list[str]) -> DataFrame:
    """The tree without its childless nodes."""
    news = tree.where("n = 0 and up is not null").select(
        F.col("up").alias("item"), F.col("up_depth").alias("depth"), *values, F.lit(-1).cast("long").alias("n"),
        F.col("item").alias("kid"), F.col("depth").alias("kid_depth"), *(F.lit(None).cast("long").alias(c) for c in ("up", "up_depth")))
    return changed(tree.where("n > 0"), news, values)


def priority(item: str, depth: str) -> Column:
    """Of a chain, every second node comes before its neighbours: odd depths first, then odd halves of depths, and so on."""
    return F.struct(F.bit_count(F.col(depth).bitwiseXOR(F.col(depth) - 1)), F.xxhash64(item, depth), F.col(item), F.col(depth))


def compress(tree: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """The tree without some nodes that have one child and a parent, no two of them linked; and those nodes."""
    own = priority("item", "depth")
    out = (F.col("n") == 1) & F.col("up").isNotNull() & (own < priority("up", "up_depth")) & (own < priority("kid", "kid_depth"))
    gone = tree.where(out)
    zero, null = F.lit(0).cast("long"), F.lit(None).cast("long")
    to_parent = F.struct(
        F.col("up").alias("item"), F.col("up_depth").alias("depth"), *values, F.col("item").bitwiseXOR(F.col("kid")).alias("kid"),
        F.col("depth").bitwiseXOR(F.col("kid_depth")).alias("kid_depth"), null.alias("up"), null.alias("up_depth"))
    to_child = F.struct(
        F.col("kid").alias("item"), F.col("kid_depth").alias("depth"), *(zero.alias(v) for v in values), zero.alias("kid"),
        zero.alias("kid_depth"), F.col("up"), F.col("up_depth"))
    news = gone.select(F.inline(F.array(to_parent, to_child))).withColumn("n", zero)
    return changed(tree.where(~F.coalesce(out, F.lit(False))), news, values), gone


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(item, depth, *values) with every value summed over the node's subtree, itself included.

    ``nodes`` has the long columns item and depth, which name a node, up and
    up_depth, which name its parent (null: a root), and the values, never null.
    """
    kids = nodes.where("up is not null").groupBy(F.col("up").alias("item"), F.col("up_depth").alias("depth")).agg(
        F.count("*").alias("n"), F.expr("bit_xor(item)").alias("kid"), F.expr("bit_xor(depth)").alias("kid_depth"))
    together = lambda rows, number: rows.coalesce(1) if number <= SMALL_TREE else rows
    tree = nodes.select(*NAME, "up", "up_depth", *values).join(kids, NAME, "left").fillna(0, ["n", "kid", "kid_depth"]).checkpoint()
    rounds = []
    while number := tree.count():
        tree = together(tree, number)
        leaves = tree.where("n = 0").select(*NAME, *values)
        tree, gone = compress(together(rake(tree, values).checkpoint(), number), values)
        tree = tree.checkpoint()
        rounds.append((number, leaves, gone))
    known = nodes.where("false").select(*NAME, *values).coalesce(1)
    for number, leaves, gone in reversed(rounds):
        child = known.select(F.col("item").alias("kid"), F.col("depth").alias("kid_depth"), *(F.col(v).alias(f"_{v}") for v in values))
        back = gone.join(child, ["kid", "kid_depth"]).select(*NAME, *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))
        known = together(known.unionByName(back).unionByName(leaves), number)
        known = together((known if number <= SMALL_TREE else known.repartition(*NAME)).checkpoint(), number)
    return known
