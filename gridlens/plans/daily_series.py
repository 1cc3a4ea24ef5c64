"""Jobs over meter exports and the daily series.

Each job takes a Spark session and the folder holding the stored tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import calendar, tariff
from gridlens.operators import anomalies, profiles, shapes
from gridlens.operators import series as S
from gridlens.operators.daily import daily_totals
from gridlens.sources import meter_exports as mx
from gridlens.sources.tables import load

FILTER_DAY = "2025-03-14"


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export rows with the all-text schema fixed, not inferred."""
    df = load(spark, data_dir, "meter_readings")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in mx.EXPORT_SCHEMA.fields])


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the stored export table."""
    return mx.clean_readings(exports(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series: one row per meter and day with clean readings."""
    return daily_totals(exports(spark, data_dir))


# ---- ingestion -------------------------------------------------------------

VALIDATED_SQL = r"""
validated AS (
  SELECT reading_id, meter_id, source_file, line_no, global_active_power, received_at, ts,
         CASE WHEN isfinite(kwh0) THEN kwh0 END AS kwh,
         CASE WHEN meter_id IS NULL THEN 'no_meter'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN kwh0 IS NULL OR NOT isfinite(kwh0) THEN 'bad_value' END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(date_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
            AND regexp_matches(time_text, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
           THEN try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M:%S') END AS ts,
      CASE WHEN regexp_matches(regexp_replace(global_active_power, '^\s+|\s+$', '', 'g'),
                               '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           THEN TRY_CAST(regexp_replace(global_active_power, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS kwh0
    FROM meter_readings) x
),
clean AS (
  SELECT DISTINCT reading_id, meter_id, ts, kwh, source_file, line_no, received_at
  FROM validated WHERE reason IS NULL
),
daily AS (
  SELECT meter_id, CAST(ts AS DATE) AS date, sum(kwh) AS kwh, count(*) AS n_readings
  FROM clean GROUP BY ALL
)"""

DAILY_CTE = "WITH " + VALIDATED_SQL

CLEAN_READINGS_SQL = DAILY_CTE + "\nSELECT * FROM clean"

READING_REJECTS_SQL = DAILY_CTE + """
SELECT DISTINCT reading_id, reason, source_file, line_no, global_active_power AS raw_value
FROM validated WHERE reason IS NOT NULL"""

DAILY_TOTALS_SQL = DAILY_CTE + "\nSELECT * FROM daily"

READINGS_OF_DAY_SQL = DAILY_CTE + f"""
SELECT reading_id, meter_id, ts, kwh FROM clean
WHERE ts >= TIMESTAMP '{FILTER_DAY} 00:00:00' AND ts < TIMESTAMP '{FILTER_DAY} 00:00:00' + INTERVAL 1 DAY"""


READING_QUALITY_SQL = DAILY_CTE + """,
per_id AS (SELECT reading_id, any_value(meter_id) AS meter_id, any_value(reason) AS reason, any_value(ts) AS ts,
                  any_value(received_at) AS received_at, count(*) AS copies FROM validated GROUP BY reading_id),
corr AS (SELECT meter_id, sum(c - 1) AS n_corrections FROM (
           SELECT meter_id, ts, count(*) AS c FROM per_id WHERE reason IS NULL GROUP BY meter_id, ts) GROUP BY meter_id),
pm AS (SELECT meter_id, sum(copies) AS n_rows, count(*) AS n_readings,
              count(*) FILTER (WHERE reason IS NULL) AS n_clean,
              count(*) FILTER (WHERE reason = 'no_meter') AS n_no_meter,
              count(*) FILTER (WHERE reason = 'bad_timestamp') AS n_bad_timestamp,
              count(*) FILTER (WHERE reason = 'bad_value') AS n_bad_value,
              count(*) FILTER (WHERE reason IS NULL AND received_at > ts + INTERVAL 24 HOUR) AS n_late
       FROM per_id GROUP BY meter_id)
SELECT pm.meter_id, n_rows, n_readings, n_rows - n_readings AS n_redelivered, n_clean, n_no_meter,
       n_bad_timestamp, n_bad_value, CAST(coalesce(n_corrections, 0) AS BIGINT) AS n_corrections, n_late
FROM pm LEFT JOIN corr ON pm.meter_id IS NOT DISTINCT FROM corr.meter_id"""


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion health per meter: copies, rejects by reason, corrections, late arrivals."""
    return mx.reading_quality(exports(spark, data_dir))


def ingest_meter_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, duplicate-free readings of the raw export rows."""
    return clean(spark, data_dir)


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined export rows with the first failing check."""
    return mx.reading_rejects(exports(spark, data_dir))


def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total kWh and reading count per meter and calendar day."""
    return daily(spark, data_dir)


def readings_of_day(spark: SparkSession, data_dir: str, day: str = FILTER_DAY) -> DataFrame:
    """Clean readings of one whole calendar day, fleet-wide.

    Copies of a reading are identical, so the day is filtered by its text first:
    the filter reaches the scan and only that day is shuffled.
    """
    text = "/".join(reversed(day[:10].split("-")))
    rows = exports(spark, data_dir).where(F.col("date_text") == text)
    return mx.readings_of_day(mx.clean_readings(rows), day).select("reading_id", "meter_id", "ts", "kwh")


# ---- window features -------------------------------------------------------

ROLLING_MEAN_SQL = DAILY_CTE + """
SELECT meter_id, date, kwh,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(kwh) OVER w7 END AS mean_7,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(kwh) OVER w30 END AS mean_30
FROM daily
WINDOW w7 AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

LAG_DIFF_SQL = DAILY_CTE + """
SELECT meter_id, date, kwh, lag(kwh) OVER w AS lag_1, kwh - lag(kwh) OVER w AS diff_1
FROM daily WINDOW w AS (PARTITION BY meter_id ORDER BY date)"""

SMOOTH_CENTERED_SQL = DAILY_CTE + """,
raw AS (
  SELECT meter_id, date, kwh,
    CASE WHEN count(*) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) = 3
         THEN avg(kwh) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) END AS r
  FROM daily)
SELECT meter_id, date, kwh,
  coalesce(r,
    first(r IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    last(r IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS smoothed
FROM raw"""

MINMAX_SCALE_SQL = DAILY_CTE + """
SELECT meter_id, date, kwh,
  CASE WHEN max(kwh) OVER p = min(kwh) OVER p THEN 0.0
       ELSE (kwh - min(kwh) OVER p) / (max(kwh) OVER p - min(kwh) OVER p) END AS scaled,
  min(kwh) OVER p AS min_kwh, max(kwh) OVER p AS max_kwh
FROM daily WINDOW p AS (PARTITION BY meter_id)"""

SLIDING_SEQUENCES_SQL = DAILY_CTE + """
SELECT meter_id, date, win AS window, kwh AS target FROM (
  SELECT meter_id, date, kwh,
    list(kwh) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS win
  FROM daily) WHERE len(win) = 14"""

CHRONOLOGICAL_SPLIT_SQL = DAILY_CTE + """
SELECT meter_id, date, row_no, n, row_no <= (4 * n) // 5 AS train_80, row_no <= (9 * n) // 10 AS train_90
FROM (SELECT meter_id, date, row_number() OVER (PARTITION BY meter_id ORDER BY date) AS row_no,
             count(*) OVER (PARTITION BY meter_id) AS n FROM daily)"""

CALENDAR_FEATURES_SQL = DAILY_CTE + """
SELECT meter_id, date, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month,
       isodow(date) - 1 >= 5 AS is_weekend FROM daily"""

SEASONAL_ENCODING_SQL = DAILY_CTE + """
SELECT meter_id, date, sin(2 * pi() * dayofyear(date) / 365.0) AS sin_doy,
       cos(2 * pi() * dayofyear(date) / 365.0) AS cos_doy FROM daily"""

DROP_WARMUP_SQL = DAILY_CTE + """,
numbered AS (SELECT meter_id, date, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date) AS rn FROM daily)
SELECT 'short' AS feature_set, meter_id, date, kwh FROM numbered WHERE rn >= 7
UNION ALL
SELECT 'long' AS feature_set, meter_id, date, kwh FROM numbered WHERE rn >= 30"""

HORIZON_DATES_SQL = DAILY_CTE + """
SELECT meter_id, CAST(s AS INTEGER) AS step, CAST(last_date + s * INTERVAL 1 DAY AS DATE) AS date
FROM (SELECT meter_id, max(date) AS last_date FROM daily GROUP BY meter_id), range(1, 31) t(s)"""

DAILY_FEATURES_SQL = DAILY_CTE + """
SELECT meter_id, date, kwh, weekday, month, is_weekend, mean_7, lag_1, diff_1 FROM (
  SELECT meter_id, date, kwh, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month,
    isodow(date) - 1 >= 5 AS is_weekend,
    avg(kwh) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
    lag(kwh) OVER (PARTITION BY meter_id ORDER BY date) AS lag_1,
    kwh - lag(kwh) OVER (PARTITION BY meter_id ORDER BY date) AS diff_1,
    row_number() OVER (PARTITION BY meter_id ORDER BY date) AS rn
  FROM daily) WHERE rn >= 7"""

LATEST_ROWS_SQL = DAILY_CTE + """
SELECT meter_id, CAST(rank AS INTEGER) AS rank, date, kwh FROM (
  SELECT meter_id, date, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS rank FROM daily)
WHERE rank <= 100"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row means of each meter's daily kWh."""
    return S.rolling_mean(daily(spark, data_dir), (7, 30)).select(
        "meter_id", "date", "kwh", "mean_7", "mean_30")


def lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous day's value and the difference for each meter's daily series."""
    return S.lag_diff(daily(spark, data_dir)).select("meter_id", "date", "kwh", "lag_1", "diff_1")


def smooth_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-row mean of each daily series, edges filled from neighbours."""
    return S.smooth_centered(daily(spark, data_dir)).select("meter_id", "date", "kwh", "smoothed")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values scaled to [0, 1] per meter, with the bounds kept for inversion."""
    return S.minmax_scale(daily(spark, data_dir)).select(
        "meter_id", "date", "kwh", "scaled", "min_kwh", "max_kwh")


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 14 consecutive daily values with the next value as target."""
    return S.sliding_sequences(daily(spark, data_dir), 14).select("meter_id", "date", "window", "target")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flags for the 80/20 and 90/10 time-ordered splits."""
    return S.chronological_split(daily(spark, data_dir)).select(
        "meter_id", "date", "row_no", "n", "train_80", "train_90")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 0), month and weekend flag of every daily row."""
    return calendar.with_calendar(daily(spark, data_dir)).select(
        "meter_id", "date", "weekday", "month", "is_weekend")


def seasonal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of the day of year of every daily row."""
    return calendar.with_season(daily(spark, data_dir)).select("meter_id", "date", "sin_doy", "cos_doy")


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows whose lag and rolling features are complete, per feature set."""
    return S.drop_warmup(daily(spark, data_dir)).select("feature_set", "meter_id", "date", "kwh")


def horizon_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 days after each meter's last daily date."""
    return S.horizon_dates(daily(spark, data_dir), 30)


def feature_table(daily_df: DataFrame) -> DataFrame:
    """Calendar, 7-row mean, lag and difference; the first 6 rows per meter dropped."""
    f = S.lag_diff(S.rolling_mean(calendar.with_calendar(daily_df), (7,)))
    return (f.where(F.col("mean_7").isNotNull() & F.col("lag_1").isNotNull())
             .select("meter_id", "date", "kwh", "weekday", "month", "is_weekend",
                     "mean_7", "lag_1", "diff_1"))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's daily feature table (see ``plans.storage.store_daily_features``)."""
    return feature_table(daily(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's 100 most recent daily rows, newest first."""
    return S.latest_rows(daily(spark, data_dir), 100).select(
        "meter_id", F.col("rank").cast("int"), "date", "kwh")


# ---- anomalies -------------------------------------------------------------

SIGMA_ANOMALIES_SQL = DAILY_CTE + """,
stats AS (SELECT meter_id, avg(kwh) AS mean, coalesce(stddev_samp(kwh), 0) AS sd FROM daily GROUP BY meter_id)
SELECT d.meter_id, d.date, d.kwh, s.mean, s.mean + 2 * s.sd AS threshold,
       s.sd > 0 AND d.kwh > s.mean + 2 * s.sd AS is_anomaly
FROM daily d JOIN stats s USING (meter_id)"""

RECENT_CTE = DAILY_CTE + """,
recent AS (
  SELECT * FROM (SELECT meter_id, date, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS r FROM daily)
  WHERE r <= 100),
rstats AS (SELECT meter_id, count(*) AS n_points, avg(kwh) AS mean, coalesce(stddev_samp(kwh), 0) AS sd
           FROM recent GROUP BY meter_id),
rflag AS (
  SELECT r.meter_id, r.date, r.kwh, s.mean, s.mean + 2 * s.sd AS threshold, s.n_points,
         s.sd > 0 AND r.kwh > s.mean + 2 * s.sd AS is_anomaly,
         CASE WHEN s.mean <> 0 THEN 100 * (r.kwh - s.mean) / s.mean END AS deviation_pct,
         CASE WHEN r.kwh > 1.5 * (s.mean + 2 * s.sd) THEN 'High' ELSE 'Medium' END AS severity
  FROM recent r JOIN rstats s USING (meter_id))"""

RECENT_ANOMALIES_SQL = RECENT_CTE + """
SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS INTEGER) AS rank,
       date, kwh, mean, threshold, deviation_pct, severity
FROM rflag WHERE is_anomaly"""

ANOMALY_STATS_SQL = RECENT_CTE + """
SELECT meter_id, any_value(n_points) AS n_points, any_value(mean) AS mean_kwh, any_value(threshold) AS threshold,
       count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
       count(*) FILTER (WHERE is_anomaly AND severity = 'High') AS n_high,
       count(*) FILTER (WHERE is_anomaly AND severity = 'Medium') AS n_medium
FROM rflag GROUP BY meter_id"""

ANOMALY_SEVERITY_SQL = "SELECT meter_id, date, kwh, deviation_pct, severity, " \
    "CASE WHEN deviation_pct > 50 THEN 'danger' WHEN deviation_pct > 25 THEN 'warning' ELSE 'info' END AS band " \
    "FROM (SELECT meter_id, date, kwh, CASE WHEN mean <> 0 THEN 100 * (kwh - mean) / mean END AS deviation_pct, " \
    "CASE WHEN kwh > 1.5 * threshold THEN 'High' ELSE 'Medium' END AS severity FROM (" \
    + SIGMA_ANOMALIES_SQL + ") WHERE is_anomaly)"

ANOMALY_DIGEST_SQL = "SELECT meter_id, count(*) FILTER (WHERE is_anomaly) AS n_flagged, " \
    "coalesce(list_sort(list(date) FILTER (WHERE is_anomaly))[1:5], []) AS first_dates " \
    "FROM (" + SIGMA_ANOMALIES_SQL + ") GROUP BY meter_id"


def sigma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days above the meter's mean plus two sample deviations over all history."""
    return anomalies.sigma_anomalies(daily(spark, data_dir)).select(
        "meter_id", "date", "kwh", "mean", "threshold", "is_anomaly")


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormally high days among each meter's latest 100, with severity."""
    return anomalies.recent_anomalies(daily(spark, data_dir)).select(
        "meter_id", F.col("rank").cast("int"), "date", "kwh", "mean", "threshold",
        "deviation_pct", "severity")


def anomaly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: points scanned, mean, threshold and flagged counts of the recent-window scan."""
    return anomalies.anomaly_stats(daily(spark, data_dir))


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation, severity and display band of every sigma-flagged day."""
    return anomalies.anomaly_severity(daily(spark, data_dir)).select(
        "meter_id", "date", "kwh", "deviation_pct", "severity", "band")


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: flagged day count and the first five flagged days."""
    return anomalies.anomaly_digest(anomalies.sigma_anomalies(daily(spark, data_dir)))


# ---- summaries -------------------------------------------------------------

CONSUMPTION_SUMMARY_SQL = DAILY_CTE + """
SELECT meter_id, count(*) AS n_days, avg(kwh) AS mean_kwh, sum(kwh) AS total_kwh, max(kwh) AS peak_kwh,
       arg_max(date, (kwh, -epoch_ms(date))) AS peak_date
FROM daily GROUP BY meter_id"""

LOAD_PROFILE_SQL = DAILY_CTE + """
SELECT meter_id, sum(kwh) AS actual_total, max(kwh) AS peak_kwh, avg(kwh) AS mean_kwh,
       100.0 * count(*) FILTER (WHERE flat OR kwh <= m) / count(*) AS efficiency_pct
FROM (SELECT *, avg(kwh) OVER (PARTITION BY meter_id) AS m,
             max(kwh) OVER (PARTITION BY meter_id) = min(kwh) OVER (PARTITION BY meter_id) AS flat FROM daily)
GROUP BY meter_id"""

WEEKLY_TREND_SQL = DAILY_CTE + """,
last14 AS (SELECT * FROM (SELECT meter_id, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS r
                          FROM daily) WHERE r <= 14),
agg AS (SELECT meter_id, avg(kwh) FILTER (WHERE r <= 7) AS rec, avg(kwh) FILTER (WHERE r > 7) AS old,
               count(*) FILTER (WHERE r > 7) AS old_n FROM last14 GROUP BY meter_id)
SELECT meter_id, pct AS trend_pct,
  CASE WHEN pct > 5 THEN 'up' WHEN pct < -5 THEN 'down'
       WHEN pct IS NULL AND old_n > 0 AND old = 0 AND rec > 0 THEN 'up' ELSE 'stable' END AS trend_label
FROM (SELECT *, CASE WHEN old_n > 0 AND old <> 0 THEN 100 * (rec - old) / old END AS pct FROM agg)"""

METER_COVERAGE_SQL = DAILY_CTE + """,
per AS (
  SELECT d.meter_id, min(d.date) AS first_day, max(d.date) AS last_day, count(*) AS n_days,
         sum(d.n_readings) AS n_readings,
         count(*) FILTER (WHERE m.installed_on IS NULL OR d.date < m.installed_on
                          OR d.date > m.decommissioned_on) AS n_days_out_of_service
  FROM daily d LEFT JOIN meters m USING (meter_id) GROUP BY d.meter_id)
SELECT coalesce(m.meter_id, p.meter_id) AS meter_id, m.meter_id IS NOT NULL AS in_registry,
       m.installed_on, m.decommissioned_on, p.first_day, p.last_day,
       coalesce(p.n_days, 0) AS n_days, coalesce(p.n_days_out_of_service, 0) AS n_days_out_of_service,
       CAST(coalesce(p.n_readings, 0) AS BIGINT) AS n_readings
FROM meters m FULL OUTER JOIN per p ON m.meter_id = p.meter_id"""

PROGRESSIVE_TARIFF_SQL = DAILY_CTE + """
SELECT meter_id, date, kwh, net, net * 0.19 AS vat, net * 1.19 AS gross FROM (
  SELECT meter_id, date, kwh,
    CASE WHEN kwh <= 0 THEN 0.0 ELSE
      0.122 * greatest(0, least(kwh, 50) - 0) + 0.153 * greatest(0, least(kwh, 100) - 50)
      + 0.189 * greatest(0, least(kwh, 200) - 100) + 0.218 * greatest(0, least(kwh, 300) - 200)
      + 0.245 * greatest(0, least(kwh, 500) - 300) + 0.279 * greatest(0, kwh - 500) END AS net
  FROM daily)"""


def consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean, total and peak per meter, with the first peak's date."""
    return profiles.consumption_summary(daily(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: total, peak, mean and the share of days at or below the mean."""
    return profiles.load_profile(daily(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: change of the latest week's mean over the week before, labelled."""
    return profiles.weekly_trend(daily(spark, data_dir))


def meter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: registry service dates, reporting days and days reported out of service."""
    return profiles.meter_coverage(daily(spark, data_dir), load(spark, data_dir, "meters"))


def progressive_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily total priced under the six-band progressive tariff with VAT."""
    d = daily(spark, data_dir)
    t = tariff.progressive_tariff(F.col("kwh"))
    return d.select("meter_id", "date", "kwh", t["net"].alias("net"), t["vat"].alias("vat"),
                    t["gross"].alias("gross"))


def group_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters in six groups of similar consumption over the week."""
    return shapes.group_shapes(shapes.weekday_shapes(daily(spark, data_dir)))
