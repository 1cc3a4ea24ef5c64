"""Streaming totals and alerts equal their batch statements, survive restarts
and count re-delivered readings once."""

from __future__ import annotations

import os
import tempfile

import pytest

from table_checks import assert_same_rows
from gridlens.plans import streams as P
from gridlens.streaming import daily as SD


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_totals_match_batch(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(P.stream_daily_totals(spark, data_dir), data_dir, P.STREAM_DAILY_TOTALS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_alerts_match_batch(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(P.stream_alerts(spark, data_dir), data_dir, P.STREAM_ALERTS_SQL)


def test_restart_from_checkpoint_counts_each_reading_once(spark, small_dir):
    src = spark.read.parquet(os.path.join(small_dir, "meter_readings.parquet"))
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(work, "landing")
    ordered = src.orderBy("received_at", "reading_id")
    n = ordered.count()
    first = ordered.limit(n // 2)
    # The second delivery repeats part of the first: re-delivered copies.
    second = ordered.subtract(first).unionByName(first.orderBy("received_at").limit(50))
    first.coalesce(1).write.parquet(os.path.join(landing, "part1"))
    SD.run_daily_stream(spark, landing + "/*", f"{work}/out", f"{work}/ckpt")
    second.coalesce(1).write.parquet(os.path.join(landing, "part2"))
    SD.run_daily_stream(spark, landing + "/*", f"{work}/out", f"{work}/ckpt")
    assert_same_rows(SD.current_totals(spark, f"{work}/out"), small_dir, P.STREAM_DAILY_TOTALS_SQL)
    rejects = SD.current_rejects(spark, f"{work}/out")
    assert rejects.count() == rejects.select("reading_id").distinct().count()


def test_alerts_after_restart_equal_batch(spark, small_dir):
    from gridlens.plans.daily_series import daily
    from gridlens.sources.tables import load
    src = spark.read.parquet(os.path.join(small_dir, "meter_readings.parquet"))
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    landing = os.path.join(work, "landing")
    thresholds = SD.alert_thresholds(daily(spark, small_dir), load(spark, small_dir, "meters"))
    ordered = src.orderBy("received_at", "reading_id")
    first = ordered.limit(src.count() // 3)
    first.coalesce(1).write.parquet(os.path.join(landing, "part1"))
    SD.run_daily_stream(spark, landing + "/*", f"{work}/out", f"{work}/ckpt", thresholds)
    ordered.subtract(first).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    SD.run_daily_stream(spark, landing + "/*", f"{work}/out", f"{work}/ckpt", thresholds)
    assert_same_rows(SD.current_alerts(spark, f"{work}/out"), small_dir, P.STREAM_ALERTS_SQL)


def test_files_newest_first_with_copies_equal_batch(spark, small_dir):
    src = spark.read.parquet(os.path.join(small_dir, "meter_readings.parquet"))
    work = tempfile.mkdtemp(prefix="stream-order-")
    middle = src.selectExpr("percentile_approx(unix_date(to_date(received_at)), 0.5)").first()[0]
    late = f"unix_date(to_date(received_at)) >= {middle}"
    newest, rest = src.where(late), src.where(f"not ({late})").unionByName(src.where(late).limit(40))
    for i, part in enumerate((newest, rest)):
        part.coalesce(1).write.parquet(f"{work}/landing/part{i}")
        SD.run_daily_stream(spark, f"{work}/landing/*", f"{work}/out", f"{work}/ckpt")
    assert_same_rows(SD.current_totals(spark, f"{work}/out"), small_dir, P.STREAM_DAILY_TOTALS_SQL)
