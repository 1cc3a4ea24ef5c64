"""Jobs over stored forecasts, published forecasts and batch logs, and the
dashboards that set them against the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import tariff
from gridlens.operators import anomalies, batches
from gridlens.operators import forecasts as FC
from gridlens.plans.daily_series import DAILY_CTE, daily
from gridlens.sources.tables import load

LIST_AS_OF = "2025-06-30"


def forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forecast rows of every model run."""
    return load(spark, data_dir, "forecast_rows")


FORECAST_CTE = DAILY_CTE + """,
spine AS (SELECT meter_id, date FROM daily UNION SELECT meter_id, date FROM forecast_rows WHERE date IS NOT NULL),
fsum AS (SELECT meter_id, date, sum(total_active_pow) AS v FROM forecast_rows WHERE date IS NOT NULL GROUP BY ALL),
boost AS (SELECT meter_id, date, arg_max(total_active_pow, (written_at, row_id)) AS v,
                 arg_min(total_active_pow, row_id) AS v_first
          FROM forecast_rows WHERE source = 'XGBoost' AND date IS NOT NULL GROUP BY ALL),
lstm AS (SELECT meter_id, date, arg_max(total_active_pow, (written_at, row_id)) AS v,
                arg_min(total_active_pow, row_id) AS v_first
         FROM forecast_rows WHERE source = 'LSTM' AND date IS NOT NULL GROUP BY ALL),
aligned AS (
  SELECT s.meter_id, s.date, coalesce(d.kwh, 0.0) AS actual_kwh, coalesce(p.v, 0.0) AS predicted_kwh,
         coalesce(b.v, 0.0) AS boosted_kwh, coalesce(l.v, 0.0) AS lstm_kwh,
         d.meter_id IS NOT NULL AS has_actual, b.meter_id IS NOT NULL AS has_boosted,
         l.meter_id IS NOT NULL AS has_lstm, b.v_first AS boosted_first, l.v_first AS lstm_first
  FROM spine s
  LEFT JOIN daily d ON d.meter_id = s.meter_id AND d.date = s.date
  LEFT JOIN fsum p ON p.meter_id = s.meter_id AND p.date = s.date
  LEFT JOIN boost b ON b.meter_id = s.meter_id AND b.date = s.date
  LEFT JOIN lstm l ON l.meter_id = s.meter_id AND l.date = s.date),
lookup AS (
  SELECT meter_id, date, round(actual_kwh, 2) AS actual, round(coalesce(lstm_first, 0.0), 2) AS lstm,
         round(coalesce(boosted_first, 0.0), 2) AS boosted, round(coalesce(lstm_first, 0.0), 2) AS predicted
  FROM aligned),
metrics AS (
  SELECT meter_id,
    count(*) FILTER (WHERE has_boosted AND actual_kwh <> 0) AS n_acc,
    avg(abs(actual_kwh - boosted_kwh) / actual_kwh) FILTER (WHERE has_boosted AND actual_kwh <> 0) AS rel,
    count(*) FILTER (WHERE has_boosted) AS n_paired,
    avg(abs(actual_kwh - boosted_kwh)) FILTER (WHERE has_boosted) AS dev,
    sum(greatest(0, 100 * (1 - abs(actual_kwh - boosted_kwh) / actual_kwh)))
      FILTER (WHERE has_boosted AND actual_kwh > 0) AS score
  FROM aligned WHERE has_actual GROUP BY meter_id),
ftotal AS (SELECT meter_id, sum(v) AS forecast_total FROM boost GROUP BY meter_id)"""


def _tariff_sql(x: str) -> str:
    return (f"CASE WHEN {x} <= 0 THEN 0.0 ELSE 0.122 * greatest(0, least({x}, 50) - 0) "
            f"+ 0.153 * greatest(0, least({x}, 100) - 50) + 0.189 * greatest(0, least({x}, 200) - 100) "
            f"+ 0.218 * greatest(0, least({x}, 300) - 200) + 0.245 * greatest(0, least({x}, 500) - 300) "
            f"+ 0.279 * greatest(0, {x} - 500) END")


DATE_SPINE_SQL = FORECAST_CTE + "\nSELECT meter_id, date FROM spine"

ALIGN_DAILY_SQL = FORECAST_CTE + """
SELECT meter_id, date, actual_kwh, predicted_kwh, boosted_kwh, lstm_kwh, has_actual, has_boosted, has_lstm
FROM aligned"""

FILL_MISSING_SQL = FORECAST_CTE + """
SELECT meter_id, date, raw,
  coalesce(raw,
    first(raw IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    last(raw IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS filled
FROM (SELECT meter_id, date, CASE WHEN has_boosted THEN boosted_kwh END AS raw FROM aligned)"""

DAY_LOOKUP_SQL = FORECAST_CTE + "\nSELECT * FROM lookup"

DAY_ERROR_SQL = FORECAST_CTE + """
SELECT meter_id, date,
  CASE WHEN actual <> 0 AND boosted <> 0 THEN round(actual - boosted, 2) ELSE 0.0 END AS difference,
  CASE WHEN actual <> 0 AND boosted <> 0 AND actual > 0
       THEN round(100 * (1 - abs(round(actual - boosted, 2)) / actual), 1) ELSE 0.0 END AS accuracy_pct
FROM lookup"""

CONSUMPTION_BAND_SQL = FORECAST_CTE + """
SELECT meter_id, date,
  CASE WHEN actual_kwh > 1000 THEN 'peak' WHEN actual_kwh > 500 THEN 'high' ELSE 'normal' END AS band,
  CASE WHEN actual_kwh > 0 AND boosted_kwh > 0 THEN 'both' WHEN actual_kwh > 0 THEN 'actual_only'
       WHEN boosted_kwh > 0 THEN 'forecast_only' ELSE 'none' END AS presence
FROM aligned"""

FORECAST_ACCURACY_SQL = FORECAST_CTE + """
SELECT meter_id, n_acc AS n_days, CASE WHEN n_acc > 0 THEN greatest(0, 100 - 100 * rel) ELSE 0.0 END AS accuracy_pct
FROM metrics"""

FORECAST_DEVIATION_SQL = FORECAST_CTE + """
SELECT meter_id, n_paired AS n_days, coalesce(dev, 0.0) AS deviation_kwh FROM metrics"""

FORECAST_PRECISION_SQL = FORECAST_CTE + """
SELECT meter_id, n_paired AS n_days,
       CASE WHEN n_paired > 0 THEN coalesce(score, 0.0) / n_paired ELSE 0.0 END AS precision_pct
FROM metrics"""

FORECAST_COST_SUMMARY_SQL = FORECAST_CTE + f"""
SELECT meter_id, forecast_total, 0.15 * forecast_total AS flat_cost, net AS tariff_net,
       net * 0.19 AS tariff_vat, net * 1.19 AS tariff_gross
FROM (SELECT meter_id, forecast_total, {_tariff_sql('forecast_total')} AS net FROM ftotal)"""

FLEET_DASHBOARD_SQL = FORECAST_CTE + f""",
lp AS (SELECT meter_id, sum(kwh) AS actual_total, max(kwh) AS peak_kwh, avg(kwh) AS mean_kwh,
              100.0 * count(*) FILTER (WHERE flat OR kwh <= m) / count(*) AS efficiency_pct
       FROM (SELECT *, avg(kwh) OVER (PARTITION BY meter_id) AS m,
                    max(kwh) OVER (PARTITION BY meter_id) = min(kwh) OVER (PARTITION BY meter_id) AS flat FROM daily)
       GROUP BY meter_id),
last14 AS (SELECT * FROM (SELECT meter_id, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS r
                          FROM daily) WHERE r <= 14),
tagg AS (SELECT meter_id, avg(kwh) FILTER (WHERE r <= 7) AS rec, avg(kwh) FILTER (WHERE r > 7) AS old,
                count(*) FILTER (WHERE r > 7) AS old_n FROM last14 GROUP BY meter_id),
tr AS (SELECT meter_id, pct AS trend_pct,
         CASE WHEN pct > 5 THEN 'up' WHEN pct < -5 THEN 'down'
              WHEN pct IS NULL AND old_n > 0 AND old = 0 AND rec > 0 THEN 'up' ELSE 'stable' END AS trend_label
       FROM (SELECT *, CASE WHEN old_n > 0 AND old <> 0 THEN 100 * (rec - old) / old END AS pct FROM tagg)),
meters_seen AS (SELECT DISTINCT meter_id FROM spine),
base AS (
  SELECT m.meter_id, coalesce(lp.actual_total, 0.0) AS actual_total, lp.peak_kwh, lp.mean_kwh, lp.efficiency_pct,
    CASE WHEN coalesce(x.n_acc, 0) > 0 THEN greatest(0, 100 - 100 * x.rel) ELSE 0.0 END AS accuracy_pct,
    coalesce(x.dev, 0.0) AS deviation_kwh,
    CASE WHEN coalesce(x.n_paired, 0) > 0 THEN coalesce(x.score, 0.0) / x.n_paired ELSE 0.0 END AS precision_pct,
    tr.trend_pct, coalesce(tr.trend_label, 'stable') AS trend_label,
    coalesce(f.forecast_total, 0.0) AS forecast_total
  FROM meters_seen m LEFT JOIN lp USING (meter_id) LEFT JOIN metrics x USING (meter_id)
  LEFT JOIN tr USING (meter_id) LEFT JOIN ftotal f USING (meter_id))
SELECT meter_id, actual_total, peak_kwh, mean_kwh, efficiency_pct, accuracy_pct, deviation_kwh, precision_pct,
       trend_pct, trend_label, forecast_total, net AS tariff_net, net * 0.19 AS tariff_vat, net * 1.19 AS tariff_gross
FROM (SELECT *, {_tariff_sql('forecast_total')} AS net FROM base)"""

DASHBOARD_KPIS_SQL = DAILY_CTE + """,
st AS (SELECT meter_id, count(*) AS n_days, sum(kwh) AS total_kwh, avg(kwh) AS mean_kwh,
              coalesce(stddev_samp(kwh), 0) AS sd FROM daily GROUP BY meter_id),
an AS (SELECT d.meter_id, count(*) FILTER (WHERE st.sd > 0 AND d.kwh > st.mean_kwh + 2 * st.sd) AS n_anomalies
       FROM daily d JOIN st USING (meter_id) GROUP BY d.meter_id),
fx AS (SELECT meter_id, count(*) AS n, sum(total_active_pow) AS total FROM forecast_rows
       WHERE source = 'XGBoost' GROUP BY meter_id),
pb AS (SELECT meter_id, count(*) AS n FROM published_forecasts GROUP BY meter_id)
SELECT m.meter_id, coalesce(fx.n, 0) AS n_forecasts, coalesce(pb.n, 0) AS n_published,
       coalesce(st.n_days, 0) AS n_days, coalesce(st.total_kwh, 0.0) AS total_kwh,
       coalesce(st.mean_kwh, 0.0) AS mean_kwh, coalesce(st.mean_kwh + 2 * st.sd, 0.0) AS threshold,
       coalesce(an.n_anomalies, 0) AS n_anomalies, coalesce(fx.total, 0.0) AS forecast_total,
       0.15 * coalesce(fx.total, 0.0) AS cost_total
FROM meters m LEFT JOIN st USING (meter_id) LEFT JOIN an USING (meter_id)
LEFT JOIN fx USING (meter_id) LEFT JOIN pb USING (meter_id)"""

FORECAST_TOTALS_SQL = """
WITH f AS (SELECT meter_id, source, sum(total_active_pow) AS t, count(*) AS n FROM forecast_rows GROUP BY ALL),
p AS (SELECT meter_id, sum(prediction_value) AS t, count(*) AS n FROM published_forecasts GROUP BY ALL),
only_pub AS (SELECT meter_id FROM p WHERE meter_id NOT IN (SELECT meter_id FROM forecast_rows
                                                          WHERE source = 'XGBoost' AND meter_id IS NOT NULL))
SELECT f.meter_id, f.source,
       f.t + CASE WHEN f.source = 'XGBoost' THEN coalesce(p.t, 0.0) ELSE 0.0 END AS total_kwh,
       f.n AS n_rows, CASE WHEN f.source = 'XGBoost' THEN coalesce(p.n, 0) ELSE 0 END AS n_published
FROM f LEFT JOIN p USING (meter_id)
UNION ALL
SELECT meter_id, 'XGBoost', p.t, 0, p.n FROM p WHERE meter_id IN (SELECT meter_id FROM only_pub)"""

FORECAST_ERROR_BY_LEAD_SQL = DAILY_CTE + """
SELECT f.source, f.date - CAST(f.written_at AS DATE) AS lead_days, count(*) AS n_forecasts,
       avg(abs(f.total_active_pow - d.kwh)) AS mean_abs_error, avg(f.total_active_pow - d.kwh) AS bias,
       CASE WHEN sum(d.kwh) > 0 THEN 100 * sum(abs(f.total_active_pow - d.kwh)) / sum(d.kwh) END AS error_pct
FROM forecast_rows f JOIN daily d USING (meter_id, date) WHERE isfinite(f.total_active_pow) GROUP BY ALL"""

COUNT_OVER_LIMIT_SQL = """
SELECT meter_id, count(*) AS n_rows, count(*) FILTER (WHERE total_active_pow > 5000) AS n_over
FROM forecast_rows GROUP BY meter_id"""

FLAT_COST_SQL = """
SELECT row_id, meter_id, strftime(date, '%Y-%m-%d') AS date_text, 0.15 * total_active_pow AS predicted_cost,
       total_active_pow AS predicted_consumption, source
FROM forecast_rows WHERE source = 'XGBoost' AND date IS NOT NULL"""

LIST_FORECASTS_SQL = f"""
SELECT meter_id, source, CAST(position AS INTEGER) AS position, strftime(date, '%Y-%m-%d') AS date_text,
       round(total_active_pow, 2) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, source ORDER BY date, row_id) AS position
      FROM forecast_rows WHERE date >= DATE '{LIST_AS_OF}' - INTERVAL 30 DAY)
WHERE position <= 30"""

READ_FORECAST_SOURCE_SQL = """
SELECT row_id, meter_id, date, total_active_pow FROM forecast_rows WHERE source = 'LSTM'"""

DEDUPE_FORECASTS_SQL = """
SELECT row_id, meter_id, date, total_active_pow, source, written_at FROM forecast_rows f
WHERE NOT (source = 'XGBoost' AND date IS NOT NULL AND row_id <> (
  SELECT min(row_id) FROM forecast_rows g
  WHERE g.source = 'XGBoost' AND g.meter_id = f.meter_id AND g.date = f.date))"""

REPLACE_SOURCE_FORECASTS_SQL = """
WITH r AS (SELECT * FROM forecast_rows f WHERE source = 'XGBoost' AND date IS NOT NULL
           AND row_id = (SELECT min(row_id) FROM forecast_rows g WHERE g.source = 'XGBoost'
                         AND g.meter_id = f.meter_id AND g.date = f.date)),
rm AS (SELECT DISTINCT meter_id FROM r)
SELECT row_id, meter_id, date, total_active_pow, source, written_at FROM forecast_rows
WHERE source <> 'XGBoost' OR meter_id NOT IN (SELECT meter_id FROM rm)
UNION ALL
SELECT row_id, meter_id, date, total_active_pow, source, written_at FROM r"""

PUBLISH_FORECASTS_SQL = """
WITH nw AS (SELECT meter_id, date, arg_max(total_active_pow, (written_at, row_id)) AS v
            FROM forecast_rows WHERE source = 'XGBoost' AND date IS NOT NULL GROUP BY ALL),
bd AS (SELECT meter_id, min(date) AS lo, max(date) AS hi FROM nw GROUP BY meter_id)
SELECT p.meter_id, p.date, p.model_version, p.prediction_value, p.confidence FROM published_forecasts p
WHERE NOT EXISTS (SELECT 1 FROM bd WHERE bd.meter_id = p.meter_id AND p.date BETWEEN bd.lo AND bd.hi)
UNION ALL
SELECT meter_id, date, 'XGBoost_v1.0', v, 0.95 FROM nw"""

BATCH_CTE = """
WITH bs AS (
  SELECT batch_id, any_value(meter_id) AS meter_id,
         arg_max(status, (event_at, CASE WHEN status IN ('COMPLETED', 'FAILED') THEN 1 ELSE 0 END)) AS status,
         any_value(created_at) AS created_at, any_value(total_predictions) AS total_predictions,
         min(event_at) FILTER (WHERE status IN ('COMPLETED', 'FAILED')) AS finished_at
  FROM batch_events GROUP BY batch_id)"""

BATCH_STATUS_SQL = BATCH_CTE + "\nSELECT * FROM bs"

RECENT_BATCHES_SQL = BATCH_CTE + """
SELECT meter_id, CAST(rank AS INTEGER) AS rank, batch_id, created_at, total_predictions FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY created_at DESC, batch_id DESC) AS rank
  FROM bs WHERE status = 'COMPLETED') WHERE rank <= 5"""

ACTIVITY_FEED_SQL = BATCH_CTE + """,
fr AS (SELECT meter_id, 1 AS part, k, source AS name, strftime(date, '%Y-%m-%d') || ' 00:00' AS "at" FROM (
         SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY date DESC, row_id DESC) AS k
         FROM forecast_rows WHERE date IS NOT NULL) WHERE k <= 3),
bt AS (SELECT meter_id, 2 AS part, k, 'XGBoost batch (' || total_predictions || ' predictions)' AS name,
              strftime(created_at, '%Y-%m-%d %H:%M') AS "at" FROM (
         SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY created_at DESC, batch_id DESC) AS k
         FROM bs WHERE status = 'COMPLETED') WHERE k <= 2)
SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY part, k) AS INTEGER) AS position, name, "at"
FROM (SELECT * FROM fr UNION ALL SELECT * FROM bt)"""

EXPORT_DAILY_JSON_SQL = DAILY_CTE + """
SELECT meter_id, count(*) AS n_days,
       json_object('dates', list(strftime(date, '%Y-%m-%d') ORDER BY date), 'values', list(kwh ORDER BY date))::VARCHAR AS json
FROM daily GROUP BY meter_id"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days per meter present in actuals or dated forecasts."""
    return FC.date_spine(daily(spark, data_dir), forecast_rows(spark, data_dir))


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals aligned with stored forecasts per meter and spine day."""
    return FC.align_daily(daily(spark, data_dir), forecast_rows(spark, data_dir))


def align_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals and stored forecasts side by side per spine day, zero-filled, with flags."""
    return aligned(spark, data_dir)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted forecast per spine day with gaps filled from the next, else the previous known value."""
    return FC.fill_missing(aligned(spark, data_dir))


def day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and spine day: actual, first LSTM and first boosted value, rounded for display."""
    return FC.day_lookup(daily(spark, data_dir), forecast_rows(spark, data_dir))


def day_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: difference and accuracy of the boosted forecast against the actual."""
    return FC.day_error(day_lookup(spark, data_dir))


def consumption_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour band of each day's actual and which of actual and forecast are present."""
    return FC.consumption_band(aligned(spark, data_dir))


def _metrics(spark, data_dir):
    return FC.accuracy_metrics(aligned(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: 100 minus the mean relative error of boosted forecasts, floored at 0."""
    return _metrics(spark, data_dir).select("meter_id", F.col("n_acc_days").alias("n_days"), "accuracy_pct")


def forecast_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: mean absolute error of boosted forecasts against actuals."""
    return _metrics(spark, data_dir).select("meter_id", F.col("n_paired").alias("n_days"), "deviation_kwh")


def forecast_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: per-day precision scores clipped at 0, averaged over all paired days."""
    return _metrics(spark, data_dir).select("meter_id", F.col("n_paired").alias("n_days"), "precision_pct")


def forecast_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: boosted forecast total priced flat and under the progressive tariff."""
    return FC.forecast_cost_summary(forecast_rows(spark, data_dir))


def fleet_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter: load profile, forecast accuracy, weekly trend, tariffed forecast total.

    Computed in one pass over the aligned actuals and forecasts.
    """
    return FC.fleet_metrics(aligned(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered meter: forecast, published and daily counts, totals and true anomaly count."""
    d = anomalies.sigma_anomalies(daily(spark, data_dir))
    st = (d.groupBy("meter_id")
           .agg(F.count(F.lit(1)).alias("n_days"), F.sum("kwh").alias("total_kwh"),
                F.avg("kwh").alias("mean_kwh"), F.first("threshold").alias("threshold"),
                F.count_if("is_anomaly").alias("n_anomalies")))
    fr = forecast_rows(spark, data_dir).where(F.col("source") == FC.BOOSTED)
    fx = fr.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_forecasts"),
                                    F.sum("total_active_pow").alias("forecast_total"))
    pb = load(spark, data_dir, "published_forecasts").groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_published"))
    meters = load(spark, data_dir, "meters").select("meter_id")
    j = meters.join(st, "meter_id", "left").join(fx, "meter_id", "left").join(pb, "meter_id", "left")
    z, zl = F.lit(0.0), F.lit(0).cast("bigint")
    ft = F.coalesce("forecast_total", z)
    return j.select("meter_id", F.coalesce("n_forecasts", zl).alias("n_forecasts"),
                    F.coalesce("n_published", zl).alias("n_published"),
                    F.coalesce("n_days", zl).alias("n_days"), F.coalesce("total_kwh", z).alias("total_kwh"),
                    F.coalesce("mean_kwh", z).alias("mean_kwh"), F.coalesce("threshold", z).alias("threshold"),
                    F.coalesce("n_anomalies", zl).alias("n_anomalies"), ft.alias("forecast_total"),
                    tariff.flat_cost(ft).alias("cost_total"))


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast energy per meter and model; the boosted total adds published forecasts."""
    return FC.forecast_totals(forecast_rows(spark, data_dir), load(spark, data_dir, "published_forecasts"))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stored forecasts per model and number of days ahead."""
    return FC.error_by_lead(forecast_rows(spark, data_dir), daily(spark, data_dir))


def count_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: stored forecast rows, and those above 5000 kWh."""
    return FC.count_over_limit(forecast_rows(spark, data_dir))


def flat_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-rate cost of every dated boosted forecast row."""
    return FC.flat_cost_rows(forecast_rows(spark, data_dir))


def list_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and model, the first 30 forecasts from 30 days before the as-of date."""
    return FC.list_forecasts(forecast_rows(spark, data_dir), LIST_AS_OF)


def read_forecast_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The LSTM rows, filtered and projected at the Parquet scan."""
    from gridlens.sources.tables import read_table, table_path
    return read_table(spark, table_path(data_dir, "forecast_rows"), {"source": FC.SEQUENCE},
                      ["row_id", "meter_id", "date", "total_active_pow"])


def dedupe_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows without repeated boosted rows (the lowest row id per meter and day stays)."""
    return FC.dedupe_forecasts(forecast_rows(spark, data_dir))


def replace_source_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows with the boosted model's rows replaced per meter by its deduplicated dated rows."""
    result, _ = FC.replace_source(forecast_rows(spark, data_dir), FC.BOOSTED)
    return result


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table after publishing the latest boosted forecasts over each meter's date range."""
    return FC.publish_boosted(load(spark, data_dir, "published_forecasts"), forecast_rows(spark, data_dir))


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every publishing batch from its status log."""
    return batches.batch_status(load(spark, data_dir, "batch_events"))


def recent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's five latest completed batches."""
    return batches.recent_completed(batch_status(spark, data_dir), 5).withColumn("rank", F.col("rank").cast("int"))


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: its three latest forecast rows, then its two latest completed batches."""
    return batches.activity_feed(forecast_rows(spark, data_dir), batch_status(spark, data_dir)).withColumn(
        "position", F.col("position").cast("int"))


def export_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily series as one JSON document of date-ordered parallel arrays.

    A meter's list is bounded by its days in the calendar.
    """
    d = daily(spark, data_dir)
    g = d.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_days"),
                                  F.array_sort(F.collect_list(F.struct("date", "kwh"))).alias("_s"))
    doc = F.struct(F.transform("_s", lambda x: F.date_format(x["date"], "yyyy-MM-dd")).alias("dates"),
                   F.transform("_s", lambda x: x["kwh"]).alias("values"))
    return g.select("meter_id", "n_days", F.to_json(doc).alias("json"))
