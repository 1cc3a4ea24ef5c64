"""Meter export ingestion, daily series, windows, anomalies and summaries
against their DuckDB statements, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from gridlens.operators.daily import daily_totals
from gridlens.plans import daily_series as P

CASES = [
    (P.ingest_meter_exports, P.CLEAN_READINGS_SQL),
    (P.reading_rejects, P.READING_REJECTS_SQL),
    (P.reading_quality, P.READING_QUALITY_SQL),
    (P.daily_totals_job, P.DAILY_TOTALS_SQL),
    (P.readings_of_day, P.READINGS_OF_DAY_SQL),
    (P.rolling_mean, P.ROLLING_MEAN_SQL),
    (P.lag_diff, P.LAG_DIFF_SQL),
    (P.smooth_centered, P.SMOOTH_CENTERED_SQL),
    (P.minmax_scale, P.MINMAX_SCALE_SQL),
    (P.sliding_sequences, P.SLIDING_SEQUENCES_SQL),
    (P.chronological_split, P.CHRONOLOGICAL_SPLIT_SQL),
    (P.calendar_features, P.CALENDAR_FEATURES_SQL),
    (P.seasonal_encoding, P.SEASONAL_ENCODING_SQL),
    (P.drop_warmup, P.DROP_WARMUP_SQL),
    (P.horizon_dates, P.HORIZON_DATES_SQL),
    (P.daily_features, P.DAILY_FEATURES_SQL),
    (P.latest_rows, P.LATEST_ROWS_SQL),
    (P.sigma_anomalies, P.SIGMA_ANOMALIES_SQL),
    (P.recent_anomalies, P.RECENT_ANOMALIES_SQL),
    (P.anomaly_stats, P.ANOMALY_STATS_SQL),
    (P.anomaly_severity, P.ANOMALY_SEVERITY_SQL),
    (P.anomaly_digest, P.ANOMALY_DIGEST_SQL),
    (P.consumption_summary, P.CONSUMPTION_SUMMARY_SQL),
    (P.load_profile, P.LOAD_PROFILE_SQL),
    (P.weekly_trend, P.WEEKLY_TREND_SQL),
    (P.progressive_tariff, P.PROGRESSIVE_TARIFF_SQL),
    (P.meter_coverage, P.METER_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_daily_totals_leave_out_copies_and_unreadable_cells(spark):
    """Readings made up for the test, one of each kind that does not count."""
    rows = [(1, 7, "29/02/2024", "10:00:00", " 1.5 "), (1, 7, "29/02/2024", "10:00:00", " 1.5 "),
            (2, 7, "29/02/2024", "11:00:00", "2"), (3, 7, "29/02/2024", "24:00:00", "4"), (4, 7, "29/02/2024", None, "4"),
            (5, 7, "29/02/2024", "12:00:00", "1e999"), (6, 7, "29/02/2024", "12:00:00", "NaN"),
            (7, 7, "30/02/2024", "12:00:00", "8"), (8, 7, "1/3/2024", "12:00:00", "8"), (9, None, "01/03/2024", "12:00:00", "8")]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, date_text string, time_text string, global_active_power string")
    assert [(r.meter_id, str(r.date), r.kwh, r.n_readings) for r in daily_totals(df).collect()] == [(7, "2024-02-29", 3.5, 2)]
