"""Jobs that settle corrected readings, bill them by month, correct and project bills, and list outages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import settlement as ST
from gridlens.operators.anomalies import sigma_anomalies
from gridlens.plans.daily_series import DAILY_CTE, clean, daily, exports
from gridlens.sources import meter_exports as mx
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import load

PROJECTED_ON = dt.date(2025, 6, 16)

SETTLED_CTE = DAILY_CTE + """,
settled AS (
  SELECT meter_id, ts, arg_max(reading_id, (received_at, reading_id)) AS reading_id,
         arg_max(kwh, (received_at, reading_id)) AS kwh, max(received_at) AS received_at,
         arg_min(kwh, (received_at, reading_id)) AS first_kwh, count(*) AS n_readings
  FROM clean GROUP BY meter_id, ts)"""

SETTLE_READINGS_SQL = SETTLED_CTE + "\nSELECT * FROM settled"

def net_price_sql(kwh: str) -> str:
    """The progressive tariff without tax, for the column ``kwh``."""
    return f"""CASE WHEN {kwh} <= 0 THEN 0.0 ELSE
    0.122 * least({kwh}, 50) + 0.153 * greatest(0, least({kwh}, 100) - 50) + 0.189 * greatest(0, least({kwh}, 200) - 100)
    + 0.218 * greatest(0, least({kwh}, 300) - 200) + 0.245 * greatest(0, least({kwh}, 500) - 300)
    + 0.279 * greatest(0, {kwh} - 500) END"""


MONTHLY_BILLS_SQL = SETTLED_CTE + """,
m AS (SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month, sum(kwh) AS kwh,
             count(DISTINCT CAST(ts AS DATE)) AS n_days FROM settled GROUP BY ALL),
priced AS (SELECT *, """ + net_price_sql("kwh") + """ AS net FROM m)
SELECT *, net * 0.19 AS vat, net * 1.19 AS gross FROM priced"""

BILL_ADJUSTMENTS_SQL = DAILY_CTE + """,
r AS (SELECT *, date_trunc('month', ts) AS m,
             received_at < date_trunc('month', ts) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS in_time FROM clean),
billed AS (SELECT meter_id, m, sum(kwh) AS kwh FROM (
  SELECT meter_id, m, ts, arg_max(kwh, (received_at, reading_id)) AS kwh FROM r WHERE in_time GROUP BY ALL) GROUP BY ALL),
settled AS (SELECT meter_id, m, sum(kwh) AS kwh FROM (
  SELECT meter_id, m, ts, arg_max(kwh, (received_at, reading_id)) AS kwh FROM r GROUP BY ALL) GROUP BY ALL),
late AS (SELECT meter_id, m, count(DISTINCT reading_id) AS n_late FROM r WHERE NOT in_time GROUP BY ALL),
j AS (SELECT meter_id, CAST(m AS DATE) AS month, n_late, coalesce(b.kwh, 0.0) AS b, s.kwh AS s
      FROM late JOIN settled s USING (meter_id, m) LEFT JOIN billed b USING (meter_id, m)),
p AS (SELECT meter_id, month, n_late, b AS billed_kwh, s AS settled_kwh, 1.19 * (""" + net_price_sql("b") + """) AS billed_gross,
             1.19 * (""" + net_price_sql("s") + """) AS settled_gross FROM j)
SELECT *, sign(settled_gross - billed_gross) * floor(abs(settled_gross - billed_gross) * 100 + 0.5) / 100 AS adjustment FROM p"""

ANOMALY_COST_SQL = DAILY_CTE + """,
s AS (SELECT meter_id, avg(kwh) AS mean, coalesce(stddev_samp(kwh), 0) AS sd FROM daily GROUP BY meter_id),
f AS (SELECT *, sd > 0 AND kwh > mean + 2 * sd AS high FROM daily JOIN s USING (meter_id)),
m AS (SELECT meter_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) FILTER (WHERE high) AS n_flagged,
             sum(kwh) AS kwh, sum(CASE WHEN high THEN mean ELSE kwh END) AS normal_kwh FROM f GROUP BY ALL),
p AS (SELECT *, 1.19 * (""" + net_price_sql("kwh") + """) AS gross, 1.19 * (""" + net_price_sql("normal_kwh") + """) AS normal_gross
      FROM m WHERE n_flagged > 0)
SELECT *, gross - normal_gross AS excess_cost FROM p"""

PROJECT_MONTH_BILL_SQL = DAILY_CTE + """,
s AS (SELECT meter_id, ts, arg_max(kwh, (received_at, reading_id)) AS kwh FROM clean
      WHERE ts < TIMESTAMP '2025-06-16' AND received_at < TIMESTAMP '2025-06-16' GROUP BY ALL),
m AS (SELECT meter_id, coalesce(sum(kwh) FILTER (WHERE ts >= DATE '2025-06-01'), 0.0) AS measured_kwh,
             sum(kwh) FILTER (WHERE ts >= DATE '2025-05-17')
               / count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE ts >= DATE '2025-05-17') AS mean
      FROM s GROUP BY meter_id HAVING max(ts) >= DATE '2025-05-17'),
f AS (SELECT meter_id, date, arg_max(total_active_pow, (written_at, row_id)) AS kwh FROM forecast_rows
      WHERE source = 'XGBoost' AND written_at < TIMESTAMP '2025-06-16' GROUP BY ALL),
d AS (SELECT meter_id, measured_kwh, CAST(day AS DATE) AS date, mean
      FROM m, generate_series(TIMESTAMP '2025-06-16', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) AS g(day)),
t AS (SELECT meter_id, any_value(measured_kwh) AS measured_kwh, sum(coalesce(f.kwh, mean)) AS forecast_kwh,
             CAST(count(f.date) AS INTEGER) AS n_forecast
      FROM d LEFT JOIN f USING (meter_id, date) GROUP BY meter_id),
p AS (SELECT *, measured_kwh + forecast_kwh AS total_kwh FROM t)
SELECT *, """ + net_price_sql("total_kwh") + """ AS net, net * 0.19 AS vat, net * 1.19 AS gross FROM p"""

# Watched days without a daily row, numbered so that consecutive days share date minus number.
OUTAGE_PERIODS_SQL = DAILY_CTE + """,
fleet AS (SELECT max(date) AS f FROM daily),
watched AS (SELECT d.meter_id, min(d.date) AS a, least(any_value(f), any_value(m.decommissioned_on) - 1) AS b
            FROM daily d CROSS JOIN fleet LEFT JOIN meters m USING (meter_id) GROUP BY d.meter_id),
silent AS (SELECT meter_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM watched
           EXCEPT SELECT meter_id, date FROM daily),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY meter_id ORDER BY date) AS INTEGER) AS run FROM silent)
SELECT meter_id, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       max(date) = (SELECT f FROM fleet) AS is_open
FROM runs GROUP BY meter_id, run"""


def settle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value received last for each meter and instant, beside the one received first."""
    return ST.settle_readings(clean(spark, data_dir))


def store_settled_readings(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the settled readings table, partitioned by month, and return it as stored."""
    settled = settle_readings(spark, data_dir).withColumn("month", F.trunc("ts", "month"))
    return StoredTable(spark, path).replace(settled, ["month"])


def monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's settled energy per calendar month under the progressive tariff."""
    return ST.monthly_bills(settle_readings(spark, data_dir))


def bill_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills that later readings have changed, with what to charge or credit."""
    return ST.bill_adjustments(clean(spark, data_dir))


def anomaly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each meter's abnormally high days added to its monthly bills."""
    return ST.anomaly_cost(sigma_anomalies(daily(spark, data_dir)))


def project_month_bill(spark: SparkSession, data_dir: str, as_of: dt.date = PROJECTED_ON) -> DataFrame:
    """Each meter's energy and bill for the running month, from what was known at the start of ``as_of``."""
    forecasts = load(spark, data_dir, "forecast_rows").where(F.col("source") == "XGBoost")
    return ST.project_month_bill(clean(spark, data_dir), forecasts, as_of)


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a meter in service reported nothing."""
    valid = mx.validate_exports(exports(spark, data_dir)).where(F.col("reason").isNull())
    last_day = valid.agg(F.max(F.to_date("ts"))).scalar()
    return ST.outage_periods(daily(spark, data_dir), load(spark, data_dir, "meters"), last_day)
