"""Merkle trees over the rows of a dataset: digests, proofs and their verification.

A level of the tree is never a table of single nodes. An aligned block of nodes
keeps a level as one string of hex digests of fixed width, so a run's parent is
the hash of a substring, and what stands beside a node in its run, its siblings,
are the substrings to its left and right. The roots of all blocks are the nodes of
the next stage, until every tree has one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.ranking import numbered
from gridlens.session import materialize

RUN = 8        # nodes under one parent
DIGEST = 64    # characters of a digest
LEVELS = 3     # levels inside one block
BLOCK = RUN ** LEVELS


def field_digest(fields: list[Column]) -> Column:
    """SHA-256 over ``fields``: ``-`` for a null, else its length in bytes, a colon and its text."""
    marked = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
              for f in fields]
    return F.sha2(F.concat(*marked), 256)


def _up(size: Column) -> Column:
    return F.ceil(size / F.lit(RUN))


def _parents(level: Column, size: Column) -> Column:
    """The level above: one digest for every run; a level of one node has none above it."""
    width = RUN * DIGEST
    runs = F.sequence(F.lit(0), ((F.length(level) - 1) / width).cast("int"))
    return F.when(size > 1, F.array_join(F.transform(
        runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "")).otherwise(level)


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``size``, ``node``, ``row``) as blocks that keep each level as a string."""
    block = (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"), "size")
             .agg(F.array_sort(F.collect_list(F.struct("position", "node", "row"))).alias("nodes"))
             .withColumn("level0", F.array_join("nodes.node", "")).withColumn("size0", F.col("size")))
    for i in range(LEVELS):
        block = (block.withColumn(f"level{i + 1}", _parents(F.col(f"level{i}"), F.col(f"size{i}")))
                 .withColumn(f"size{i + 1}", _up(F.col(f"size{i}"))))
    return block


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of every stage, from the leaves up to one block for each tree."""
    stages = []
    while True:
        stages.append(materialize(_blocks(nodes)))
        top = stages[-1]
        if not top.where(F.col(f"size{LEVELS}") > 1).limit(1).count():
            return stages
        nodes = top.select("tree", F.col("block").alias("position"), F.col(f"size{LEVELS}").alias("size"),
                           F.col(f"level{LEVELS}").alias("node"), F.lit(None).cast("string").alias("row"))


def _siblings(index: Column, i: int) -> Column:
    """What stands left and right of a node's ancestor in its run on level ``i``; null above the root."""
    at = F.floor(index / RUN ** i).cast("int")
    first = at - at % RUN
    level = F.col(f"level{i}")
    left = F.substring(level, first * DIGEST + 1, (at - first) * DIGEST)
    right = F.substring(level, (at + 1) * DIGEST + 1, (first + RUN - 1 - at) * DIGEST)
    return F.when(F.col(f"size{i}") > 1, F.struct(left.alias("left"), right.alias("right")))


def _paths(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf of ``stages`` with the siblings on its way up: its tree's columns in ``above`` with ``path`` extended.

    Walks from the top stage down. Only blocks are joined with what lies above
    them; the rows of a block take their siblings from its strings.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    on = ["tree"]
    for stage in reversed(stages):
        inside = (stage.join(above, on).withColumn("_n", F.explode("nodes"))
                  .withColumn("_index", F.col("_n.position") % BLOCK))
        own = F.array_compact(F.array(*[_siblings(F.col("_index"), i) for i in range(LEVELS)]))
        above = inside.select("tree", F.col("_n.position").alias("block"), F.concat(own, "path").alias("path"),
                              F.col("_n.node").alias("node"), F.col("_n.row").alias("row"), *carried)
        on = ["tree", "block"]
        leaves, above = above, above.drop("node", "row")
    return leaves


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives together with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf",
             keep: list[str] | None = None) -> DataFrame:
    """Every row of ``leaves`` with the root of its group's tree, the dataset's root and its proof.

    The leaves of a group ascend by ``order_col``; the groups' roots, ordered by
    ``group_col`` (null first, else by bytes), are the leaves of the tree above. Runs of
    eight nodes become one; the last run may be shorter. A tree of one leaf is that leaf.

    Returns ``keep``, ``leaf``, ``subroot``, ``root`` and ``path``: from the leaf up, the
    digests left and right of its ancestors in their runs. Rows with a null in
    ``order_col`` come first, ties by leaf, and rows that repeat are leaves of their own.
    An empty table gives an empty result. Columns not in ``keep`` do not matter.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order_col).alias("_order"), F.col(leaf_col).alias("node"),
                         F.struct(*(keep or [order_col])).alias("row"))
    at = ["tree", "position", F.col("group_size").alias("size"), "node"]
    stages = _stages(numbered(rows, "tree", ["_order", "node"]).select(*at, "row"))
    subroots = stages[-1].select("tree", F.col(f"level{LEVELS}").alias("node"))
    tops = (subroots.withColumnsRenamed({"tree": "_name"}).withColumn("tree", F.lit("")))
    over = _stages(numbered(tops, "tree", ["_name"]).select(*at, F.col("_name").alias("row")))
    root = over[-1].select(F.col(f"level{LEVELS}")).first()
    start = over[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    groups = materialize(_paths(over, start).select(F.col("row").alias("tree"), F.col("node").alias("subroot"), "path"))
    return _paths(stages, groups).select("row.*", F.col("node").alias("leaf"), "subroot",
                                         F.lit(root[0] if root else None).cast("string").alias("root"), "path")
