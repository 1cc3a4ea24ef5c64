"""Placing rows in a weighted tree of regions, racks and shards by hash draws."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT = "/"


@dataclass(frozen=True)
class Shard:
    """One shard, where it stands and how much of the data it should take."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_shards(count: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``count`` equal shards, ``per_rack`` in a rack and ``racks`` racks in a region, filled in order."""
    return [Shard(i, f"{i // (per_rack * racks)}", f"{i // per_rack}") for i in range(count)]


def _branches(shards: list[Shard]) -> Column:
    """Every inner node's children with their weights, a parent weighing what its shards weigh."""
    tree: dict[str, dict[str, float]] = {}
    for s in shards:
        if s.weight > 0:
            region, rack = f"{ROOT}{s.region}", f"{ROOT}{s.region}/{s.rack}"
            for parent, child in ((ROOT, region), (region, rack), (rack, f"{rack}/{s.number}")):
                branch = tree.setdefault(parent, {})
                branch[child] = branch.get(child, 0.0) + s.weight
    if not tree:
        raise ValueError("no shard has a positive weight")
    child = lambda name, weight: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
    return F.create_map(*[c for parent, children in sorted(tree.items())
                          for c in (F.lit(parent), F.array(*[child(*x) for x in sorted(children.items())]))])


def _draw(key: Column, children: Column) -> Column:
    """The child that wins a race of exponential waiting times, its weight being its rate."""
    uniform = lambda name: (F.shiftrightunsigned(F.xxhash64(key, name), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    waits = F.transform(children, lambda c: F.struct((-F.log(uniform(c["name"])) / c["weight"]).alias("wait"),
                                                     c["name"].alias("name")))
    return F.array_min(waits)["name"]


def place(rows: DataFrame, shards: list[Shard], key: Column, out_col: str = "shard") -> DataFrame:
    """``rows`` with the number of the shard that ``key`` falls to, an int.

    Starting at the root, every level draws one child by a hash of the key and the
    child's name: a region, a rack in it, a shard in that. Each child is drawn in
    proportion to its weight, and its draw depends on nothing but the key, its own
    name and weight. So when weights change, rows move only into subtrees that
    grew, out of those that shrank, or inside either. A shard that opens a region
    of its own takes rows from all others into itself alone.

    Shards of weight 0 take nothing. Equal keys share a shard, null keys too. An
    empty table stays empty; a column named like ``out_col`` is replaced.
    """
    branches = _branches(shards)
    node = F.lit(ROOT)
    steps = ["_region", "_rack", "_shard"]
    placed = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != out_col], key.alias("_key"))
    for step in steps:
        placed = placed.withColumn(step, _draw(F.col("_key"), F.element_at(branches, node)))
        node = F.col(step)
    return placed.withColumn(out_col, F.substring_index(node, "/", -1).cast("int")).drop("_key", *steps)
