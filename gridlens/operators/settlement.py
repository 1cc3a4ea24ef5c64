"""Settled readings, bills and their corrections, and outages of the metered fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import tariff
from gridlens.functions.numbers import round_half_away


def settle_readings(readings: DataFrame) -> DataFrame:
    """One row per meter and instant: the value received last, beside the first one.

    ``readings`` are clean readings, each ``reading_id`` once; a correction is
    a later one for the same meter and instant. Ties in arrival go to the
    highest id for the last value and to the lowest for the first.
    """
    arrival = F.struct("received_at", "reading_id")
    return (readings.groupBy("meter_id", "ts")
                    .agg(F.max_by(F.struct("reading_id", "kwh", "received_at"), arrival).alias("_last"),
                         F.min_by("kwh", arrival).alias("first_kwh"), F.count(F.lit(1)).alias("n_readings"))
                    .select("meter_id", "ts", "_last.*", "first_kwh", "n_readings"))


def monthly_bills(settled: DataFrame) -> DataFrame:
    """Energy per meter and calendar month, priced once per month under the progressive tariff.

    Days are summed first, so a meter with very many readings is spread over its days.
    """
    days = settled.groupBy("meter_id", F.to_date("ts").alias("_day")).agg(F.sum("kwh").alias("kwh"))
    months = (days.groupBy("meter_id", F.trunc("_day", "month").alias("month"))
                  .agg(F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("n_days")))
    return months.withColumn("_t", tariff.progressive_tariff(F.col("kwh"))).select(
        "meter_id", "month", "kwh", "n_days", "_t.*")


def outage_periods(daily: DataFrame, meters: DataFrame, last_day: Column) -> DataFrame:
    """Every longest run of days in which a meter in service reported nothing.

    A meter is watched from its first daily row to ``last_day``, the fleet's
    latest day, or to the day before it was decommissioned. ``is_open`` marks
    outages that last until ``last_day``.
    """
    following = F.lead("date").over(Window.partitionBy("meter_id").orderBy("date"))
    gaps = (daily.select("meter_id", "date", following.alias("_next"))
                 .join(meters.select("meter_id", "decommissioned_on"), "meter_id", "left")
                 .withColumn("_fleet", last_day))
    # least() skips nulls: the last row has no next one, and most meters are still in service.
    ends = F.least(F.date_sub("_next", 1), F.col("_fleet"), F.date_sub("decommissioned_on", 1))
    return (gaps.select("meter_id", F.date_add("date", 1).alias("first_day"), ends.alias("last_day"), "_fleet")
                .where(F.col("first_day") <= F.col("last_day"))
                .select("meter_id", "first_day", "last_day",
                        (F.date_diff("last_day", "first_day") + 1).alias("n_days"),
                        (F.col("last_day") == F.col("_fleet")).alias("is_open")))


def _priced(months: DataFrame, kwh: str, gross: str) -> DataFrame:
    """``months`` with ``gross``, the month's ``kwh`` priced once under the progressive tariff."""
    return months.withColumn(gross, tariff.progressive_tariff(F.col(kwh))["gross"])


def bill_adjustments(readings: DataFrame, issue_day: int = 5) -> DataFrame:
    """What readings that arrived after a month's bill was issued change about it.

    A bill is issued at 00:00 on ``issue_day`` of the following month from the clean ``readings``
    received before. Every month with later readings gets a row, also if they change nothing;
    ``adjustment`` above 0 is a charge. Both versions of a value come from the same grouping by
    meter and instant, so the readings are shuffled once.
    """
    issued = F.date_add(F.add_months(F.trunc("ts", "month"), 1), issue_day - 1).cast("timestamp_ntz")
    in_time = F.col("received_at") < issued
    arrival = F.struct("received_at", "reading_id")
    settled = readings.groupBy("meter_id", "ts").agg(
        F.max_by("kwh", arrival).alias("settled_kwh"), F.max_by("kwh", F.when(in_time, arrival)).alias("billed_kwh"),
        F.count_if(~in_time).alias("n_late"))
    sums = [F.sum(c).alias(c) for c in ("n_late", "billed_kwh", "settled_kwh")]
    months = (settled.groupBy("meter_id", F.to_date("ts").alias("_day")).agg(*sums)
                     .groupBy("meter_id", F.trunc("_day", "month").alias("month")).agg(*sums)
                     .where("n_late > 0").fillna(0.0, ["billed_kwh"]))
    priced = _priced(_priced(months, "billed_kwh", "billed_gross"), "settled_kwh", "settled_gross")
    return priced.withColumn("adjustment", round_half_away(F.col("settled_gross") - F.col("billed_gross"), 2))


def anomaly_cost(flagged: DataFrame) -> DataFrame:
    """What abnormally high days added to each month's bill.

    ``flagged`` are daily rows with their meter's ``mean`` and ``is_anomaly``. A month is priced as measured and
    with the mean in place of its flagged days; months without such days are left out.
    """
    normal = F.when(F.col("is_anomaly"), F.col("mean")).otherwise(F.col("kwh"))
    months = (flagged.groupBy("meter_id", F.trunc("date", "month").alias("month"))
                     .agg(F.count_if("is_anomaly").alias("n_flagged"), F.sum("kwh").alias("kwh"), F.sum(normal).alias("normal_kwh"))
                     .where("n_flagged > 0"))
    return (_priced(_priced(months, "kwh", "gross"), "normal_kwh", "normal_gross")
            .withColumn("excess_cost", F.col("gross") - F.col("normal_gross")))


def project_month_bill(readings: DataFrame, forecasts: DataFrame, as_of: dt.date, recent_days: int = 30) -> DataFrame:
    """Each meter's energy and bill for the month of ``as_of``, as they look at 00:00 of that day.

    Days before ``as_of`` count as measured; the others take the forecast of that day written
    last, or else the meter's mean over the measured days among the ``recent_days`` before. Readings and forecasts that
    arrived later take no part, so the projection can be repeated. Meters that reported nothing lately are left out.
    """
    first = as_of.replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    since, now = as_of - dt.timedelta(days=recent_days), F.lit(as_of).cast("timestamp_ntz")
    known = readings.where((F.col("ts") >= F.lit(min(first, since)).cast("timestamp_ntz")) & (F.col("ts") < now)
                           & (F.col("received_at") < now))
    days = settle_readings(known).groupBy("meter_id", F.to_date("ts").alias("date")).agg(F.sum("kwh").alias("kwh"))
    recent = F.col("date") >= F.lit(since)
    meters = (days.groupBy("meter_id")
                  .agg(F.coalesce(F.sum(F.when(F.col("date") >= F.lit(first), F.col("kwh"))), F.lit(0.0)).alias("measured_kwh"),
                       F.avg(F.when(recent, F.col("kwh"))).alias("_mean"), F.count_if(recent).alias("_n"))
                  .where("_n > 0"))
    ahead = (forecasts.where((F.col("date") >= F.lit(as_of)) & (F.col("date") < F.lit(following)) & (F.col("written_at") < now))
                      .groupBy("meter_id", "date").agg(F.max_by("total_active_pow", F.struct("written_at", "row_id")).alias("kwh"))
                      .groupBy("meter_id").agg(F.sum("kwh").alias("_sum"), F.count("*").cast("int").alias("n_forecast")))
    joined = meters.join(ahead, "meter_id", "left").fillna(0, ["_sum", "n_forecast"])
    filled = F.col("_sum") + F.col("_mean") * ((following - as_of).days - F.col("n_forecast"))
    return (joined.withColumn("forecast_kwh", filled).withColumn("total_kwh", F.col("measured_kwh") + F.col("forecast_kwh"))
                  .withColumn("_t", tariff.progressive_tariff(F.col("total_kwh")))
                  .select("meter_id", "measured_kwh", "forecast_kwh", "n_forecast", "total_kwh", "_t.*"))
