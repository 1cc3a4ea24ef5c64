"""Plan checks: relational jobs stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from gridlens.plans import daily_series as DS
from gridlens.plans import forecast_tables as FT
from gridlens.plans import settlement as ST
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "ArrowEvalPython",
             "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def test_daily_totals_shuffle_once(spark, small_dir):
    plan = DS.daily_totals_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_daily_totals_parse_cells_once(spark, small_dir):
    """Values are matched once per reading, and no date is read below the sums, where every row passes."""
    plan = DS.daily_totals_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    rows = plan[plan.index("partial_sum"):]
    assert rows.count("[eE]") == 1 and "00:00:00" not in rows and "make_timestamp" not in rows.lower()


def test_outages_gather_only_the_latest_day(spark, small_dir):
    """Only partial maxima, one row per task, meet in one partition, for the fleet's latest day."""
    plan = ST.outage_periods(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert [p for p in FORBIDDEN if p in plan] == ["SinglePartition"]
    assert plan.count("Exchange SinglePartition") == plan.count("partial_max")


def test_top_k_is_cut_before_the_shuffle(spark, small_dir):
    plan = DS.recent_anomalies(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_source_filter_reaches_the_scan(spark, small_dir):
    plan = FT.read_forecast_source(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,LSTM)]" in plan
    assert "ReadSchema: struct<row_id:bigint,meter_id:bigint,date:date,total_active_pow:double,source:string>" in plan
