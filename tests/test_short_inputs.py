"""Small made-up rows at the limits of what jobs accept."""

from __future__ import annotations

import datetime as dt

from gridlens.operators import modelling
from gridlens.plans import daily_series, storage
from gridlens.sources import documents, meter_exports
from gridlens.sources.stored import StoredTable


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = daily_series.readings_of_day(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(date_text,14/03/2025)" in plan


def test_line_break_after_the_time_is_rejected(spark):
    df = spark.createDataFrame([("01/02/2024", "10:00:00"), ("01/02/2024", "10:00:00\n")], "d string, t string")
    stamps = [r[0] for r in df.select(meter_exports.export_timestamp(df.d, df.t)).collect()]
    assert stamps == [dt.datetime(2024, 2, 1, 10), None]


def test_two_day_series_keep_their_dates(spark):
    days = [(1, dt.date(2024, 1, d), 5.0) for d in (1, 2)]
    df = spark.createDataFrame(days, "meter_id long, date date, kwh double")
    flags = modelling.reconstruction_anomalies(df).collect()
    assert [(r.reconstruction_error, r.is_anomaly) for r in flags] == [(None, False)] * 2
    assert modelling.seasonal_forecast(df).count() == 32


def test_document_without_pages_stays(spark):
    df = spark.createDataFrame([(1, bytearray(b"x"))], "file_id long, content binary")
    row = documents.extract_documents(df, lambda content: []).first()
    assert (row.doc_id, row.n_pages, row.text, row.error) == (1, 0, "", None)


def test_published_table_keeps_its_columns(spark, small_dir, tmp_path):
    stored = spark.read.parquet(f"{small_dir}/published_forecasts.parquet")
    storage.store_published(stored, f"{tmp_path}/published")
    storage.publish_forecasts(spark, f"{tmp_path}/published", spark.read.parquet(f"{small_dir}/forecast_rows.parquet"),
                              f"{tmp_path}/batches")
    result = StoredTable(spark, f"{tmp_path}/published").read()
    assert result.columns == [*stored.columns, "month"]
    assert result.select("id").distinct().count() == result.count()
    assert result.where("created_at is null or updated_at is null").count() == 0
