"""Exact row numbers within keys that may be very large.

A plain window numbers a key's rows in one task, so a key holding a third of
the table makes one task do a third of the work. Here every row names the
bucket it belongs to, a value computed from the row alone that rises with the
wanted order. Rows are numbered inside (key, bucket) and shifted by the counts
of the key's earlier buckets, so the result never depends on how the rows
happen to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import materialize

_INDEX_BITS = 33  # of a monotonically increasing id; the bits above hold the partition


def row_number_within(df: DataFrame, key: str, bucket: Column, order: list[Column], name: str = "row_no") -> DataFrame:
    """Add ``name``: 1.. within ``key`` following ``order`` (which must break ties).

    ``bucket`` must never fall along ``order``.
    """
    marked = df.withColumn("_bucket", bucket)
    local = marked.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    earlier = Window.partitionBy("_okey").orderBy("_obucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (marked.groupBy(F.col(key).alias("_okey"), F.col("_bucket").alias("_obucket")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    joined = local.join(offsets, F.col(key).eqNullSafe(F.col("_okey")) & F.col("_bucket").eqNullSafe(F.col("_obucket")))
    return (joined.withColumn(name, F.col("_local") + F.col("_offset"))
                  .drop("_bucket", "_obucket", "_okey", "_local", "_offset"))


def numbered(rows: DataFrame, group: str, order: list[str | Column]) -> DataFrame:
    """``rows`` with ``position``, from 0 in every ``group`` along ``order``, and the group's ``group_size``.

    Rows are spread by ranges of group and order, so a group that holds most of
    the table lies in many partitions. A row's place inside its partition comes from the
    sorted partition itself; only one count per group and partition is added to
    it. Rows that tie in ``order`` are numbered in any order. ``group`` must not
    hold nulls. The numbered rows are stored once, so a repeated task cannot
    number them differently.
    """
    keyed = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(group), *order, F.col("_tie")]
    stored = materialize(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
                         .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _INDEX_BITS)
    runs = stored.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(whole).alias("group_size"))
    return (stored.withColumn("_part", part).join(runs, [group, "_part"])
            .withColumn("position", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_part", "_first", "_before"))
