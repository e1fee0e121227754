"""Merkle trees over a table, with a proof for every row.

Rows are digested one by one and form a tree for each group, in which every
``ARITY`` neighbours are hashed into their parent until one node is left.  The
groups' roots form one more tree, whose root stands for the whole table.

An aligned block of ``BLOCK`` neighbours keeps each of its levels as one
string of hexadecimal digests.  Fixed-width substrings of it are hashed into
the next level, and the substrings around a node are its siblings.  Block
roots are the nodes of the next, much smaller round of blocks.

A null group is a group of its own, and null order values come first.  Rows
that tie in the order are ordered by their digest, so repeated rows are leaves
of their own and the root does not depend on how the table is stored.  An
empty table has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import keep
from eventlens.session import shuffle_partitions

ARITY = 8
#: Rounds of hashing within a block, and the nodes that they join into one.
ROUNDS = 3
BLOCK = ARITY**ROUNDS
#: Characters of a digest.
WIDTH = 64


def digest(*columns: Column | str) -> Column:
    """SHA-256 over columns: each as its length in bytes, a colon and its text, or ``-`` for null."""

    def part(c: Column | str) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, order, leaf, row) with their ``position`` in the tree and its ``members``."""
    # The scan position only separates equal rows, so that many of them don't fill one task.
    order = ["tree", "order", "leaf", "scanned"]
    placed = nodes.withColumn("scanned", F.monotonically_increasing_id()).repartitionByRange(shuffle_partitions(nodes.sparkSession), *order)
    placed = keep(placed.sortWithinPartitions(*order).drop("scanned", "order").withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("place", 33)
    runs = placed.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # At most one row for each task and tree.
    own = Window.partitionBy("of")
    runs = runs.select("of", "part", (F.sum("n").over(own.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(own).alias("members"))
    joined = placed.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
    return joined.select("tree", (F.col("place") + F.col("shift")).alias("position"), "members", "leaf", "row")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of numbered ``nodes`` with their levels, the root of their tree and their own path to it."""
    number = F.expr(f"position div {BLOCK}").alias("block")
    blocks = nodes.groupBy("tree", number, "members").agg(F.array_sort(F.collect_list(F.struct("position", "leaf", "row"))).alias("nodes"))
    # Levels are hashed until the whole tree, not just the block, has one node left.
    blocks = blocks.withColumn("rounds", sum(F.when(F.col("members") > ARITY**k, 1).otherwise(0) for k in range(ROUNDS)))
    blocks = blocks.withColumn("level_0", F.array_join(F.transform("nodes", lambda n: n["leaf"]), ""))
    for k in range(ROUNDS):
        level, size = F.col(f"level_{k}"), ARITY * WIDTH
        parents = F.transform(F.sequence(F.lit(0), F.expr(f"int((length(level_{k}) - 1) div {size})")), lambda i: F.sha2(F.substring(level, i * size + 1, F.lit(size)), 256))
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("rounds") > k, F.array_join(parents, "")).otherwise(level))
    levels = [f"level_{k}" for k in range(ROUNDS)]
    blocks = keep(blocks.select("tree", "block", "members", "rounds", F.transform("nodes", lambda n: n["row"]).alias("rows"), *levels, F.col(f"level_{ROUNDS}").alias("top")), "manifest-blocks")
    if blocks.filter(F.col("members") > BLOCK).isEmpty():
        return blocks.withColumns({"path": F.expr("array() :: array<struct<before: string, after: string>>"), "root": F.col("top")})
    roots = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("members") / BLOCK).alias("members"), F.col("top").alias("leaf"), F.lit(0).alias("row"))
    upper = _proven(_blocks(roots)).select(F.col("tree").alias("of"), F.col("position").alias("at"), F.col("proof").alias("path"), "root")
    return blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")


def _proven(blocks: DataFrame) -> DataFrame:
    """The nodes of ``blocks`` with their proofs: per level, the digests before and after their own."""

    def siblings(i: Column, k: int) -> Column:
        run = F.substring(F.col(f"level_{k}"), F.floor(i / ARITY ** (k + 1)).cast("int") * (ARITY * WIDTH) + 1, F.lit(ARITY * WIDTH))
        own = (F.floor(i / ARITY**k).cast("int") % ARITY) * WIDTH
        return F.struct(F.substring(run, F.lit(1), own).alias("before"), F.substring(run, own + WIDTH + 1, F.lit(ARITY * WIDTH)).alias("after"))

    def node(row: Column, i: Column) -> Column:
        inside = F.slice(F.array(*(siblings(i, k) for k in range(ROUNDS))), F.lit(1), F.col("rounds"))
        return F.struct((F.col("block") * BLOCK + i).alias("position"), row.alias("row"), F.substring("level_0", i * WIDTH + 1, F.lit(WIDTH)).alias("leaf"), F.concat(inside, F.col("path")).alias("proof"))

    return blocks.select("tree", "root", F.inline(F.transform("rows", node)))


def prove(leaves: DataFrame, *, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """The Merkle proof of every row of ``leaves``, whose digest is in the column ``leaf``.

    Returns ``row`` (a struct of the row's own columns), ``leaf``, ``subroot``
    (of its group), ``root`` (of all groups, in their order) and ``proof``, an
    array with the digests ``before`` and ``after`` on each level up to the root.
    """
    nodes = keep(leaves.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct("*").alias("row")), "manifest-leaves")
    blocks = _blocks(_numbered(nodes))
    groups = keep(blocks.filter("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("root").alias("leaf"), F.struct(F.col("tree").alias("of")).alias("row")), "manifest-groups")
    top = _proven(_blocks(_numbered(groups))).select("row.of", F.col("root").alias("table_root"), F.col("proof").alias("table_path"))
    joined = blocks.withColumnRenamed("root", "subroot").join(top, F.col("tree").eqNullSafe(F.col("of")))
    joined = joined.withColumns({"path": F.concat("path", "table_path"), "root": F.struct("subroot", F.col("table_root").alias("root"))})
    return _proven(joined).select("row", "leaf", "root.subroot", "root.root", "proof")
