"""Round trips of the table-writing jobs: write, read back, compare."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_rows
from gridlens.operators import forecasts as FC
from gridlens.plans import daily_series as DS
from gridlens.plans import forecast_tables as FT
from gridlens.plans import storage as ST
from gridlens.sources.stored import StoredTable


def _tmp():
    return tempfile.mkdtemp(prefix="gridlens-rt-")


def test_ingest_twice_writes_each_reading_once(spark, odd_dir):
    out = _tmp()
    ST.ingest_exports(spark, odd_dir, f"{out}/clean", f"{out}/rejects")
    ST.ingest_exports(spark, odd_dir, f"{out}/clean", f"{out}/rejects")
    stored = StoredTable(spark, f"{out}/clean").read()
    assert "month" in stored.columns
    clean = stored.drop("month")
    assert_same_rows(clean, odd_dir, DS.CLEAN_READINGS_SQL)
    assert_same_rows(StoredTable(spark, f"{out}/rejects").read(), odd_dir, DS.READING_REJECTS_SQL)


def test_daily_features_round_trip_and_restage(spark, small_dir):
    path = f"{_tmp()}/features"
    ST.store_daily_features(spark, small_dir, path)
    stored = ST.store_daily_features(spark, small_dir, path)
    assert_same_rows(stored, small_dir, DS.DAILY_FEATURES_SQL)
    assert all(abs(r.lag_1 + r.diff_1 - r.kwh) < 1e-6 for r in stored.collect())


def test_replace_source_rewrites_only_that_source(spark, odd_dir):
    out = _tmp()
    ST.store_source_partitioned(FT.forecast_rows(spark, odd_dir), f"{out}/forecasts")
    before = StoredTable(spark, f"{out}/forecasts").read()
    lstm_before = sorted(before.where("source = 'LSTM'").collect())
    report = ST.replace_source_forecasts(spark, f"{out}/forecasts", f"{out}/report")
    after = StoredTable(spark, f"{out}/forecasts").read().select(*FC.FORECAST_COLUMNS)
    assert_same_rows(after, odd_dir, FT.REPLACE_SOURCE_FORECASTS_SQL)
    assert sorted(StoredTable(spark, f"{out}/forecasts").read().where("source = 'LSTM'").collect()) == lstm_before
    _, want = duck_rows(odd_dir, "SELECT meter_id, count(*) FROM forecast_rows WHERE source = 'XGBoost' "
                                 "AND meter_id IN (SELECT meter_id FROM forecast_rows WHERE source = 'XGBoost' "
                                 "AND date IS NOT NULL) GROUP BY meter_id")
    assert {r.meter_id: r.removed for r in report.collect()} == dict(want)


def test_dedupe_rewrites_the_table_and_reports(spark, odd_dir):
    path = f"{_tmp()}/forecasts"
    StoredTable(spark, path).replace(FT.forecast_rows(spark, odd_dir))
    report = ST.dedupe_forecast_table(spark, path).collect()[0]
    assert_same_rows(StoredTable(spark, path).read().select(*FC.FORECAST_COLUMNS), odd_dir, FT.DEDUPE_FORECASTS_SQL)
    _, n = duck_rows(odd_dir, "SELECT count(*) FROM forecast_rows WHERE source = 'XGBoost'")
    assert report.removed + report.remaining == n[0][0]


def test_publish_logs_the_batch_around_the_write(spark, odd_dir):
    out = _tmp()
    ST.store_published(spark.read.parquet(os.path.join(odd_dir, "published_forecasts.parquet")), f"{out}/published")
    batches = ST.publish_forecasts(spark, f"{out}/published", FT.forecast_rows(spark, odd_dir), f"{out}/batches")
    result = StoredTable(spark, f"{out}/published").read().select("meter_id", "date", "model_version",
                                                           "prediction_value", "confidence")
    assert_same_rows(result, odd_dir, FT.PUBLISH_FORECASTS_SQL)
    events = StoredTable(spark, f"{out}/batches").read().orderBy("event_at").collect()
    for b in batches.collect():
        assert [e.status for e in events if e.batch_id == b.batch_id] == ["PENDING", "COMPLETED"]
        assert b.batch_id.startswith("xgb_batch_") and len(b.batch_id.split("_")[-1]) == 8


def test_export_json_lines(spark, small_dir):
    out = f"{_tmp()}/json"
    ST.export_daily_json(spark, small_dir, out)
    lines = spark.read.text(out).collect()
    assert len(lines) == FT.export_daily_json(spark, small_dir).count()
    assert all(line.value.startswith('{"dates":[') for line in lines)


def test_forecast_status_and_store(spark, small_dir):
    from gridlens.plans import models as MP
    out = _tmp()
    fc = MP.forecast_and_cost(spark, small_dir)
    ST.store_forecasts(fc, f"{out}/forecasts", f"{out}/costs", "XGBoost")
    ST.store_forecasts(fc, f"{out}/forecasts", f"{out}/costs", "XGBoost")
    assert StoredTable(spark, f"{out}/forecasts").read().count() == fc.count()
    costs = StoredTable(spark, f"{out}/costs").read().collect()
    assert all(abs(r.predicted_cost - 0.15 * r.predicted_consumption) < 1e-9 for r in costs)
    status = {r.status for r in ST.forecast_status(spark, small_dir, fc).collect()}
    assert "ok" in status


def test_sequence_forecast_replaces_only_its_meters(spark, small_dir):
    from gridlens.operators import modelling as M
    path = f"{_tmp()}/forecasts"
    stored = FT.forecast_rows(spark, small_dir)
    ST.store_source_partitioned(stored, path)
    after = ST.store_sequence_forecast(spark, small_dir, path)
    new = M.sequence_forecast(DS.daily(spark, small_dir))
    renewed = {r.meter_id for r in new.select("meter_id").distinct().collect()}
    keep = stored.where((F.col("source") != "LSTM") | ~F.col("meter_id").isin(list(renewed)))
    assert after.count() == keep.count() + new.count()
    assert after.where("source = 'XGBoost'").count() == stored.where("source = 'XGBoost'").count()


def test_upload_analysis_table_and_summaries(spark, small_dir):
    from gridlens.plans import models as MP
    path = f"{_tmp()}/analysis"
    lines = spark.read.parquet(os.path.join(small_dir, "upload_lines.parquet"))
    out = MP.store_upload_analysis(spark, lines, path).collect()
    stored = StoredTable(spark, path).read()
    assert stored.columns == MP.ANALYSIS_COLUMNS and stored.count() > 0
    files = {r.file_id for r in stored.select("file_id").distinct().collect()}
    for r in out:
        if r.status == "ok" and r.file_id in files:
            assert r.summary.startswith("Energy summary:\n- Mean: ") and "Next month (fitted): " in r.summary
        else:
            assert r.summary is None


def test_resume_after_a_partial_run(spark, odd_dir):
    from gridlens.sources import meter_exports as mx
    out = _tmp()
    exports = DS.exports(spark, odd_dir)
    first = exports.where(F.col("reading_id") % 2 == 0)
    mx.ingest_exports(first, f"{out}/clean", f"{out}/rejects")
    mx.ingest_exports(exports, f"{out}/clean", f"{out}/rejects")
    assert_same_rows(StoredTable(spark, f"{out}/clean").read().drop("month"), odd_dir, DS.CLEAN_READINGS_SQL)
    assert_same_rows(StoredTable(spark, f"{out}/rejects").read(), odd_dir, DS.READING_REJECTS_SQL)
