"""Fits of long series: blocks change nothing, and no task sees a whole series. All values are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridlens.operators import long_series as LS
from gridlens.operators import modelling as M


@pytest.fixture(scope="module")
def files(spark):
    """One file of 3,000 lines with a daily pattern and three spikes, one of 40, one of 7 and one of 3."""
    rows = (spark.range(3000).withColumn("file_id", F.lit(1).cast("long")).unionByName(spark.range(40).withColumn("file_id", F.lit(2).cast("long")))
            .unionByName(spark.range(7).withColumn("file_id", F.lit(3).cast("long"))).unionByName(spark.range(3).withColumn("file_id", F.lit(4).cast("long"))))
    hour = F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, cast(id as int), 0, 0)")
    kwh = F.sin(F.col("id") / 24 * math.pi) * 20 + 50 + F.hash("id") % 100 / 50.0
    return (rows.select("file_id", F.col("id").cast("int").alias("line_no"), hour.alias("ts"),
                        F.when(F.col("id").isin(500, 1500, 2500), 5000.0).otherwise(kwh).alias("kwh")).repartition(6))


def analysed(files, block_rows):
    out = LS.analyzed(files, "file_id", ["ts", "line_no"], "kwh", "ts", block_rows=block_rows)
    return {(r.file_id, r.line_no): r for r in out.collect()}


def test_blocks_do_not_change_the_result(spark, files):
    whole, cut = analysed(files, 100_000), analysed(files, 250)
    assert {r.block for r in cut.values()} == set(range(12)) and whole.keys() == cut.keys()
    want = {(r.file_id, r.line_no): r for r in M.fit_features(files, "file_id", ["ts", "line_no"], "kwh", "ts").collect()}
    assert want.keys() == cut.keys() and {f for f, _ in cut} == {1, 2, 3}
    for key, r in cut.items():
        w = want[key]
        assert (r.weekday, r.is_weekend, r.lag_1, r.diff_1) == (w.weekday, w.is_weekend, w.lag_1, w.diff_1)
        assert math.isclose(r.mean_7, w.mean_7) and (r.train == w.train or r.file_id == 3)
        assert math.isclose(r.prediction, whole[key].prediction, rel_tol=1e-6) and r.score == whole[key].score


def test_fit_and_flags_have_their_properties(files):
    rows = [r for r in analysed(files, 500).values() if r.file_id == 1]
    train = [r for r in rows if r.train]
    assert len(train) == 4 * len(rows) // 5
    assert np.mean([abs(r.prediction - r.kwh) for r in train]) < 0.2 * np.std([r.kwh for r in train])
    flagged = {r.line_no for r in rows if r.is_anomaly}
    assert {500, 1500, 2500} <= flagged and 0.02 < len(flagged) / len(rows) < 0.08
