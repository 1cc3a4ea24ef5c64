"""Stored forecasts: alignment with actuals, accuracy metrics, totals and upkeep.

Forecast rows carry ``meter_id, date, total_active_pow, source, written_at,
row_id``. Model runs overlap, so a meter, source and date may repeat; the
"boosted forecast" of a meter-day is its latest written 'XGBoost' row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import labels, tariff
from gridlens.functions.numbers import round_half_away
from gridlens.operators import series as S

BOOSTED = "XGBoost"
SEQUENCE = "LSTM"
PUBLISHED_VERSION = "XGBoost_v1.0"
PUBLISHED_CONFIDENCE = 0.95
OVER_LIMIT_KWH = 5000.0


def _latest(source: str):
    """Value of the source's row with the latest written_at, ties to the highest row_id."""
    is_src = F.col("source").eqNullSafe(F.lit(source))
    return F.max_by(F.when(is_src, F.col("fvalue")),
                    F.when(is_src, F.struct(F.col("written_at"), F.col("row_id"))))


def _first(source: str):
    """Value of the source's row with the lowest row_id."""
    is_src = F.col("source").eqNullSafe(F.lit(source))
    return F.min_by(F.when(is_src, F.col("fvalue")), F.when(is_src, F.col("row_id")))


def day_rollup(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per meter and day present in actuals or dated forecasts.

    Actuals and forecasts are tagged and unioned, then grouped once, with a
    partial aggregate before the shuffle on (meter, day), so a meter with a
    large share of forecast rows spreads over many tasks.
    """
    actual = daily.select("meter_id", "date", F.col("kwh").alias("actual"),
                          F.lit(None).cast("string").alias("source"),
                          F.lit(None).cast("double").alias("fvalue"),
                          F.lit(None).cast("timestamp_ntz").alias("written_at"),
                          F.lit(None).cast("bigint").alias("row_id"))
    fc = (forecasts.where(F.col("date").isNotNull())
                   .select("meter_id", "date", F.lit(None).cast("double").alias("actual"),
                           "source", F.col("total_active_pow").alias("fvalue"),
                           F.col("written_at").cast("timestamp_ntz").alias("written_at"), "row_id"))
    tagged = actual.unionByName(fc)
    return (tagged.groupBy("meter_id", "date")
                  .agg(F.sum("actual").alias("_actual"),
                       F.count("actual").alias("_n_actual"),
                       F.sum("fvalue").alias("_predicted"),
                       _latest(BOOSTED).alias("_boosted"),
                       _latest(SEQUENCE).alias("_lstm"),
                       _first(BOOSTED).alias("_boosted_first"),
                       _first(SEQUENCE).alias("_lstm_first"),
                       F.count_if(F.col("source") == BOOSTED).alias("_n_boosted"),
                       F.count_if(F.col("source") == SEQUENCE).alias("_n_lstm")))


def date_spine(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Distinct (meter, day) of actuals and dated forecasts; gaps stay."""
    return day_rollup(daily, forecasts).select("meter_id", "date")


def align_daily(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals beside summed, boosted and LSTM forecasts per spine day, zero-filled."""
    r = day_rollup(daily, forecasts)
    z = F.lit(0.0)
    return r.select(
        "meter_id", "date",
        F.coalesce("_actual", z).alias("actual_kwh"),
        F.coalesce("_predicted", z).alias("predicted_kwh"),
        F.coalesce("_boosted", z).alias("boosted_kwh"),
        F.coalesce("_lstm", z).alias("lstm_kwh"),
        (F.col("_n_actual") > 0).alias("has_actual"),
        (F.col("_n_boosted") > 0).alias("has_boosted"),
        (F.col("_n_lstm") > 0).alias("has_lstm"))


def fill_missing(aligned: DataFrame) -> DataFrame:
    """Boosted forecast per spine day with gaps filled: next known, else previous."""
    raw = F.when(F.col("has_boosted"), F.col("boosted_kwh"))
    return (aligned.withColumn("raw", raw)
                   .withColumn("filled", S.back_then_forward_fill(F.col("raw")))
                   .select("meter_id", "date", "raw", "filled"))


def day_lookup(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actual, first LSTM and first boosted value per spine day, 2 places, 0 if absent."""
    r = day_rollup(daily, forecasts)
    z = F.lit(0.0)
    lstm = round_half_away(F.coalesce("_lstm_first", z), 2)
    return r.select("meter_id", "date",
                    round_half_away(F.coalesce("_actual", z), 2).alias("actual"),
                    lstm.alias("lstm"),
                    round_half_away(F.coalesce("_boosted_first", z), 2).alias("boosted"),
                    lstm.alias("predicted"))


def day_error(lookup: DataFrame) -> DataFrame:
    """Difference and accuracy of the rounded boosted value against the rounded actual, per day."""
    e = labels.day_error(F.col("actual"), F.col("boosted"))
    return lookup.select("meter_id", "date", e["difference"].alias("difference"),
                         e["accuracy_pct"].alias("accuracy_pct"))


def consumption_band(aligned: DataFrame) -> DataFrame:
    """Colour band of each day's actual and which of actual and boosted forecast are positive."""
    r, p = F.col("actual_kwh"), F.col("boosted_kwh")
    return aligned.select("meter_id", "date", labels.consumption_band(r).alias("band"),
                          labels.presence(r, p).alias("presence"))


def accuracy_metrics(aligned: DataFrame) -> DataFrame:
    """Per meter with actuals: accuracy, deviation and precision of boosted forecasts.

    Paired days have both an actual and a boosted forecast. Accuracy skips
    days with a zero actual; precision scores days with a positive actual and
    divides by all paired days.
    """
    a = aligned.where("has_actual")
    r, p = F.col("actual_kwh"), F.col("boosted_kwh")
    paired = F.col("has_boosted")
    used = paired & (r != 0)
    rel = F.when(used, F.abs(r - p) / r)
    score = F.when(paired & (r > 0), F.greatest(F.lit(0.0), F.lit(100.0) * (F.lit(1.0) - F.abs(r - p) / r)))
    g = (a.groupBy("meter_id")
          .agg(F.count_if(used).alias("n_acc_days"),
               F.avg(rel).alias("_rel"),
               F.count_if(paired).alias("n_paired"),
               F.avg(F.when(paired, F.abs(r - p))).alias("_dev"),
               F.sum(score).alias("_score")))
    z = F.lit(0.0)
    return g.select(
        "meter_id", "n_acc_days", "n_paired",
        F.when(F.col("n_acc_days") > 0, F.greatest(z, F.lit(100.0) - F.lit(100.0) * F.col("_rel")))
         .otherwise(z).alias("accuracy_pct"),
        F.coalesce(F.col("_dev"), z).alias("deviation_kwh"),
        F.when(F.col("n_paired") > 0, F.coalesce(F.col("_score"), z) / F.col("n_paired"))
         .otherwise(z).alias("precision_pct"))


def fleet_metrics(aligned: DataFrame, trend_days: int = 7) -> DataFrame:
    """Every dashboard figure per meter from the aligned table in one pass.

    One window over the meter gives the mean of its actuals and the recency
    rank of each actual day; one grouping, on the same partitioning, then
    computes the load profile, forecast accuracy, weekly trend and boosted
    forecast total.
    """
    from gridlens.operators.profiles import trend_label
    a, b = F.col("has_actual"), F.col("has_boosted")
    r, p = F.col("actual_kwh"), F.col("boosted_kwh")
    act = F.when(a, r)
    wp = Window.partitionBy("meter_id")
    recency = Window.partitionBy("meter_id").orderBy(a.desc(), F.col("date").desc())
    x = (aligned.withColumn("_mean", F.avg(act).over(wp))
                .withColumn("_flat", F.max(act).over(wp) == F.min(act).over(wp))
                .withColumn("_rn", F.row_number().over(recency)))
    recent = a & (F.col("_rn") <= trend_days)
    older = a & (F.col("_rn") > trend_days) & (F.col("_rn") <= 2 * trend_days)
    paired = a & b
    used = paired & (r != 0)
    z = F.lit(0.0)
    g = (x.groupBy("meter_id")
          .agg(F.count_if(a).alias("_n"), F.sum(act).alias("_total"), F.max(act).alias("peak_kwh"),
               F.avg(act).alias("mean_kwh"),
               F.count_if(a & (F.col("_flat") | (r <= F.col("_mean")))).alias("_low"),
               F.count_if(used).alias("_n_acc"), F.avg(F.when(used, F.abs(r - p) / r)).alias("_rel"),
               F.count_if(paired).alias("_n_paired"), F.avg(F.when(paired, F.abs(r - p))).alias("_dev"),
               F.sum(F.when(paired & (r > 0), F.greatest(z, F.lit(100.0) * (F.lit(1.0) - F.abs(r - p) / r))))
                .alias("_score"),
               F.avg(F.when(recent, r)).alias("_recent"), F.avg(F.when(older, r)).alias("_older"),
               F.count_if(older).alias("_older_n"), F.sum(F.when(b, p)).alias("_ftotal")))
    pct = F.when((F.col("_older_n") > 0) & (F.col("_older") != 0),
                 F.lit(100.0) * (F.col("_recent") - F.col("_older")) / F.col("_older"))
    total = F.coalesce(F.col("_ftotal"), z)
    t = tariff.progressive_tariff(total)
    return (g.withColumn("trend_pct", pct)
             .select("meter_id", F.coalesce(F.col("_total"), z).alias("actual_total"), "peak_kwh", "mean_kwh",
                     F.when(F.col("_n") > 0, F.lit(100.0) * F.col("_low") / F.col("_n")).alias("efficiency_pct"),
                     F.when(F.col("_n_acc") > 0, F.greatest(z, F.lit(100.0) - F.lit(100.0) * F.col("_rel")))
                      .otherwise(z).alias("accuracy_pct"),
                     F.coalesce(F.col("_dev"), z).alias("deviation_kwh"),
                     F.when(F.col("_n_paired") > 0, F.coalesce(F.col("_score"), z) / F.col("_n_paired"))
                      .otherwise(z).alias("precision_pct"),
                     "trend_pct",
                     trend_label(F.col("trend_pct"), F.col("_older_n"), F.col("_older"), F.col("_recent"))
                      .alias("trend_label"),
                     total.alias("forecast_total"), t["net"].alias("tariff_net"), t["vat"].alias("tariff_vat"),
                     t["gross"].alias("tariff_gross")))


def boosted_by_day(forecasts: DataFrame) -> DataFrame:
    """The latest boosted forecast per meter and date (dated rows only)."""
    b = forecasts.where((F.col("source") == BOOSTED) & F.col("date").isNotNull())
    return (b.groupBy("meter_id", "date")
             .agg(F.max_by("total_active_pow", F.struct("written_at", "row_id")).alias("kwh")))


def forecast_cost_summary(forecasts: DataFrame) -> DataFrame:
    """Boosted forecast total per meter, priced flat and under the progressive tariff."""
    totals = boosted_by_day(forecasts).groupBy("meter_id").agg(F.sum("kwh").alias("forecast_total"))
    t = tariff.progressive_tariff(F.col("forecast_total"))
    return totals.select("meter_id", "forecast_total",
                         tariff.flat_cost(F.col("forecast_total")).alias("flat_cost"),
                         t["net"].alias("tariff_net"), t["vat"].alias("tariff_vat"),
                         t["gross"].alias("tariff_gross"))


def forecast_totals(forecasts: DataFrame, published: DataFrame) -> DataFrame:
    """Forecast energy per meter and source; the boosted total adds published rows.

    A meter with published rows but no boosted forecast rows gets a boosted row
    of its own. Both inputs are aggregated partially before one shuffle.
    """
    f = forecasts.select("meter_id", "source", F.col("total_active_pow").alias("v"),
                         F.lit(1).alias("is_row"), F.lit(0).alias("is_pub"))
    p = published.select("meter_id", F.lit(BOOSTED).alias("source"),
                         F.col("prediction_value").alias("v"),
                         F.lit(0).alias("is_row"), F.lit(1).alias("is_pub"))
    return (f.unionByName(p).groupBy("meter_id", "source")
             .agg(F.sum("v").alias("total_kwh"), F.sum("is_row").cast("bigint").alias("n_rows"),
                  F.sum("is_pub").cast("bigint").alias("n_published")))


def error_by_lead(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Error of every stored forecast against the measured day, per source and days ahead.

    ``lead_days`` counts from the day a forecast was written. Forecasts without
    a date, a finite value or a measured day are left out; runs that repeat a
    day all count.
    """
    f = (forecasts.where(F.abs("total_active_pow") < float("inf"))
                  .select("meter_id", "date", "source", F.col("total_active_pow").alias("p"),
                          F.date_diff("date", F.to_date("written_at")).alias("lead_days")))
    off = F.col("p") - F.col("kwh")
    return (f.join(daily.select("meter_id", "date", "kwh"), ["meter_id", "date"])
             .groupBy("source", "lead_days")
             .agg(F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(off)).alias("mean_abs_error"),
                  F.avg(off).alias("bias"), F.sum(F.abs(off)).alias("_off"), F.sum("kwh").alias("_kwh"))
             .withColumn("error_pct", F.when(F.col("_kwh") > 0, F.lit(100.0) * F.col("_off") / F.col("_kwh")))
             .drop("_off", "_kwh"))


def count_over_limit(forecasts: DataFrame, limit: float = OVER_LIMIT_KWH) -> DataFrame:
    """Per meter: forecast rows, and those strictly above ``limit`` kWh (nulls never count)."""
    return (forecasts.groupBy("meter_id")
                     .agg(F.count(F.lit(1)).alias("n_rows"),
                          F.count_if(F.col("total_active_pow") > limit).alias("n_over")))


def flat_cost_rows(forecasts: DataFrame, rate: float = tariff.FLAT_RATE) -> DataFrame:
    """Flat-rate cost of every dated boosted forecast row, with its date as text."""
    b = forecasts.where((F.col("source") == BOOSTED) & F.col("date").isNotNull())
    return b.select("row_id", "meter_id", F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                    tariff.flat_cost(F.col("total_active_pow"), rate).alias("predicted_cost"),
                    F.col("total_active_pow").alias("predicted_consumption"),
                    F.col("source"))


def list_forecasts(forecasts: DataFrame, as_of: str, days_back: int = 30, n: int = 30) -> DataFrame:
    """Per meter and source, the first ``n`` forecasts dated from as_of - days_back."""
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), days_back)
    w = Window.partitionBy("meter_id", "source").orderBy("date", "row_id")
    return (forecasts.where(F.col("date") >= cutoff)
                     .withColumn("position", F.row_number().over(w))
                     .where(F.col("position") <= n)
                     .select("meter_id", "source", "position",
                             F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                             round_half_away(F.col("total_active_pow"), 2).alias("value")))


def read_source(forecasts: DataFrame, source: str,
                columns=("row_id", "meter_id", "date", "total_active_pow")) -> DataFrame:
    """One model's rows, with an equality filter and a projection the scan can use."""
    return forecasts.where(F.col("source") == source).select(*columns)


FORECAST_COLUMNS = ["row_id", "meter_id", "date", "total_active_pow", "source", "written_at"]


def dedupe_boosted(forecasts: DataFrame) -> DataFrame:
    """Flag repeated boosted rows: per meter and non-null date, all but the lowest row_id.

    The first row id per meter-day is found by a partial aggregate and joined
    back, so repeats of a hot meter never gather in one window task.
    """
    b = F.col("source") == BOOSTED
    firsts = (forecasts.where(b & F.col("date").isNotNull())
                       .groupBy("meter_id", "date").agg(F.min("row_id").alias("_first")))
    j = forecasts.join(firsts, ["meter_id", "date"], "left")
    dup = b & F.col("date").isNotNull() & (F.col("row_id") != F.col("_first"))
    return j.withColumn("is_repeat", dup).drop("_first")


def dedupe_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows without the repeated boosted rows flagged by ``dedupe_boosted``."""
    return dedupe_boosted(forecasts).where(~F.col("is_repeat")).select(*FORECAST_COLUMNS)


def dedupe_report(forecasts: DataFrame) -> DataFrame:
    """Removed and remaining boosted row counts (one row)."""
    d = dedupe_boosted(forecasts)
    b = F.col("source") == BOOSTED
    return d.agg(F.count_if("is_repeat").alias("removed"),
                 F.count_if(b & ~F.col("is_repeat")).alias("remaining"))


def replace_source(forecasts: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Replace one source's rows per meter with its deduplicated dated rows.

    New rows: the source's dated rows, the lowest row_id per meter and date.
    For each meter with new rows, every stored row of the source (null dates
    too) is removed and the new rows added; other sources and meters stay.
    Returns the resulting table and per meter the rows removed and added.
    """
    is_src = F.col("source").eqNullSafe(F.lit(source))
    new = (forecasts.where(is_src & F.col("date").isNotNull())
                    .withColumn("_first", F.min("row_id").over(Window.partitionBy("meter_id", "date")))
                    .where(F.col("row_id") == F.col("_first")).select(*FORECAST_COLUMNS))
    counts_new = new.groupBy("meter_id").agg(F.count(F.lit(1)).alias("added"))
    stored_src = forecasts.where(is_src)
    removed = (stored_src.join(counts_new.select("meter_id"), "meter_id", "left_semi")
                         .groupBy("meter_id").agg(F.count(F.lit(1)).alias("removed")))
    kept = (forecasts.where(~is_src)
                     .unionByName(stored_src.join(counts_new.select("meter_id"), "meter_id", "left_anti")
                                            .select(*FORECAST_COLUMNS)))
    result = kept.select(*FORECAST_COLUMNS).unionByName(new)
    report = (removed.join(counts_new, "meter_id", "full")
                     .select("meter_id", F.lit(source).alias("source"),
                             F.coalesce("removed", F.lit(0)).alias("removed"),
                             F.coalesce("added", F.lit(0)).alias("added")))
    return result, report


PUBLISHED_COLUMNS = ["meter_id", "date", "model_version", "prediction_value", "confidence"]


def publish_boosted(published: DataFrame, forecasts: DataFrame, version: str = PUBLISHED_VERSION,
                    confidence: float = PUBLISHED_CONFIDENCE) -> DataFrame:
    """The published forecasts after publishing the latest boosted ones."""
    kept, added = published_parts(published, forecasts, version, confidence)
    return kept.select(*PUBLISHED_COLUMNS).unionByName(added)


def published_parts(published: DataFrame, forecasts: DataFrame, version: str = PUBLISHED_VERSION,
                    confidence: float = PUBLISHED_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """The stored rows that stay, with all their columns, and the new ones.

    Per meter, stored rows of any version from its first to its last new date
    are removed (a range anti join on per-meter bounds); the new rows are
    added with the given version and confidence.
    """
    new = boosted_by_day(forecasts)
    bounds = new.groupBy("meter_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    p = published.alias("p")
    keep = p.join(bounds.alias("b"),
                  (F.col("p.meter_id") == F.col("b.meter_id"))
                  & (F.col("p.date") >= F.col("b._lo")) & (F.col("p.date") <= F.col("b._hi")),
                  "left_anti")
    added = new.select("meter_id", "date", F.lit(version).alias("model_version"),
                       F.col("kwh").alias("prediction_value"),
                       F.lit(confidence).alias("confidence"))
    return keep, added
