"""Row numbers within keys, spread over buckets, equal a plain window."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from gridlens.operators.ranking import row_number_within


def test_hot_key_numbering_matches_window(spark):
    # One key holds most rows; ties on the first order column are broken by id.
    rows = [("hot", i % 37, i) for i in range(3000)] + [(f"k{i % 5}", i % 3, i) for i in range(200)]
    rows += [(None, 1, 99999)]
    df = spark.createDataFrame(rows, "owner string, t int, id long")
    order = [F.col("t").desc(), F.col("id").desc()]
    numbered = row_number_within(df, "owner", -F.floor(F.col("t") / 5), order, "rank")
    got = {(r.owner, r.id): r.rank for r in numbered.collect()}
    want = {(r.owner, r.id): r.rank
            for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("owner").orderBy(*order))).collect()}
    assert got == want
