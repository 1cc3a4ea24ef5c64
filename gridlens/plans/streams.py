"""Streaming jobs over the stored export table, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans.daily_series import DAILY_CTE, DAILY_TOTALS_SQL, daily
from gridlens.session import shared_dir
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import load, table_path
from gridlens.streaming import daily as SD


# Once all input is processed the streamed totals equal the batch daily totals.
STREAM_DAILY_TOTALS_SQL = DAILY_TOTALS_SQL

STREAM_ALERTS_SQL = DAILY_CTE + """,
st AS (SELECT meter_id, avg(kwh) AS mean, coalesce(stddev_samp(kwh), 0) AS sd FROM daily GROUP BY meter_id),
th AS (SELECT st.meter_id, st.mean, coalesce(m.alert_limit_kwh, st.mean + 2 * st.sd) AS threshold,
              m.alert_limit_kwh IS NULL AND st.sd = 0 AS flat
       FROM st LEFT JOIN meters m USING (meter_id))
SELECT d.meter_id, d.date, d.kwh, th.threshold,
       CASE WHEN th.mean <> 0 THEN 100 * (d.kwh - th.mean) / th.mean END AS deviation_pct,
       CASE WHEN d.kwh > 1.5 * th.threshold THEN 'High' ELSE 'Medium' END AS severity
FROM daily d JOIN th USING (meter_id) WHERE d.kwh > th.threshold AND NOT th.flat"""


STREAM_METER_STATUS_SQL = DAILY_CTE + """,
last AS (SELECT meter_id, max(ts) AS last_ts, arg_max(kwh, (ts, received_at, reading_id)) AS last_kwh,
                max(received_at) AS last_received_at FROM clean GROUP BY meter_id)
SELECT l.meter_id, l.last_ts, l.last_kwh, d.kwh AS day_kwh, l.last_received_at
FROM last l JOIN daily d ON d.meter_id = l.meter_id AND d.date = CAST(l.last_ts AS DATE)"""


def _source(data_dir: str) -> str:
    # A glob lets the file source watch a single stored Parquet table.
    path = table_path(data_dir, "meter_readings")
    return path[:-1] + "[" + path[-1] + "]"


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals kept by the streaming job, read back once all input is processed."""
    out = shared_dir(spark, "stream-daily-totals")
    SD.run_daily_stream(spark, _source(data_dir), f"{out}/tables", f"{out}/checkpoint")
    return SD.current_totals(spark, f"{out}/tables")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter-days whose streamed total ends above the meter's limit, with severity."""
    out = shared_dir(spark, "stream-alerts")
    thresholds = SD.alert_thresholds(daily(spark, data_dir), load(spark, data_dir, "meters"))
    SD.run_daily_stream(spark, _source(data_dir), f"{out}/tables", f"{out}/checkpoint", thresholds)
    return SD.current_alerts(spark, f"{out}/tables")



def stream_meter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status table of all meters, written once the stream has processed all input."""
    out = shared_dir(spark, "stream-meter-status")
    SD.run_daily_stream(spark, _source(data_dir), f"{out}/tables", f"{out}/checkpoint")
    status = StoredTable(spark, f"{out}/status")
    status.replace(SD.meter_status(spark, f"{out}/tables"))
    return status.read()
