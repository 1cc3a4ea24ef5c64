"""The parts of model outputs that are fixed (keys, features, dates, split
flags) against DuckDB statements; learned values are checked elsewhere."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from gridlens.plans import daily_series as DS
from gridlens.plans import models as MP
from gridlens.plans import uploads as UP

ANALYSIS_FIXED_SQL = UP.UPLOAD_CTE + """,
rd AS (""" + UP.INGEST_UPLOAD_FILES_SQL.split(UP.UPLOAD_CTE, 1)[1] + """),
f AS (
  SELECT file_id, line_no, ts, kwh, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, isodow(ts) - 1 >= 5 AS is_weekend,
         CASE WHEN count(*) OVER w7 = 7 THEN avg(kwh) OVER w7 END AS mean_7,
         lag(kwh) OVER w AS lag_1, kwh - lag(kwh) OVER w AS diff_1
  FROM rd
  WINDOW w AS (PARTITION BY file_id ORDER BY ts, line_no),
         w7 AS (PARTITION BY file_id ORDER BY ts, line_no ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT * FROM f WHERE mean_7 IS NOT NULL AND lag_1 IS NOT NULL"""

FIT_FIXED_SQL = DS.DAILY_CTE + """,
kept AS (SELECT meter_id, date, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date) - 6 AS k,
                count(*) OVER (PARTITION BY meter_id) - 6 AS n FROM daily)
SELECT meter_id, date, kwh, k <= (4 * n) // 5 AS train FROM kept WHERE k >= 1"""

HORIZON_FOR_LONG_SERIES_SQL = DS.DAILY_CTE + """
SELECT meter_id, CAST(last_date + s * INTERVAL 1 DAY AS DATE) AS date
FROM (SELECT meter_id, max(date) AS last_date FROM daily GROUP BY meter_id HAVING count(*) >= 44), range(1, 31) t(s)"""

SEASONAL_DATES_SQL = DS.DAILY_CTE + """,
sm AS (SELECT meter_id, date, count(*) OVER (PARTITION BY meter_id) AS n FROM daily)
SELECT meter_id, date AS ds FROM sm WHERE n >= 3
UNION ALL
SELECT meter_id, CAST(last_date + s * INTERVAL 1 DAY AS DATE) FROM (
  SELECT meter_id, max(date) AS last_date FROM daily GROUP BY meter_id HAVING count(*) >= 3), range(1, 31) t(s)"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_upload_analysis_features(spark, which, request):
    d = request.getfixturevalue(which)
    df = MP.analyze_consumption(spark, d).drop("is_anomaly", "prediction")
    assert_same_rows(df, d, ANALYSIS_FIXED_SQL)


def test_boosted_fit_rows_and_split(spark, small_dir):
    df = MP.boosted_fit(spark, small_dir).select("meter_id", "date", "kwh", "train")
    assert_same_rows(df, small_dir, FIT_FIXED_SQL)


def test_forecast_dates(spark, small_dir):
    lstm = MP.sequence_forecast(spark, small_dir).select("meter_id", "date")
    assert_same_rows(lstm, small_dir, HORIZON_FOR_LONG_SERIES_SQL)
    boosted = MP.boosted_forecast(spark, small_dir).select("meter_id", "date")
    assert_same_rows(boosted, small_dir, HORIZON_FOR_LONG_SERIES_SQL)


def test_seasonal_dates(spark, small_dir):
    assert_same_rows(MP.seasonal_forecast(spark, small_dir).select("meter_id", "ds"), small_dir, SEASONAL_DATES_SQL)
