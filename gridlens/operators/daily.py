"""Daily totals: the per-meter daily series that every series job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import decimal_value, is_finite
from gridlens.sources.meter_exports import TIME_PATTERN, export_timestamp


def daily_totals(exports: DataFrame) -> DataFrame:
    """Energy and readings per meter and calendar day, straight from export rows with one shuffle.

    Copies of a reading share its meter and day, so rows placed by these two
    are freed of copies, parsed and summed where they are. Dropping copies leaves
    a day's readings in the order of their ids, so that repeated runs give the same
    sums to the last bit. Each value is parsed once and each date once per meter.
    Days without valid readings are absent; gaps are not filled.
    """
    rows = (exports.select("reading_id", "meter_id", "date_text", "time_text", "global_active_power")
                   .where(F.col("meter_id").isNotNull() & F.col("date_text").isNotNull()))
    once = rows.repartition("meter_id", "date_text").dropDuplicates(["meter_id", "date_text", "reading_id"])
    value = F.when(F.col("time_text").rlike(TIME_PATTERN), decimal_value(F.col("global_active_power")))
    valid = (once.select("meter_id", "date_text", value.alias("kwh"))
                 .select("meter_id", "date_text", F.when(is_finite(F.col("kwh")), F.col("kwh")).alias("kwh")))
    # Tied to the count, the date is read once per group; as a filter on the key alone it would run on every row.
    date = F.when(F.col("n_readings") > 0, F.to_date(export_timestamp(F.col("date_text"), F.lit("00:00:00"))))
    return (valid.groupBy("meter_id", "date_text").agg(F.sum("kwh").alias("kwh"), F.count("kwh").alias("n_readings"))
            .select("meter_id", date.alias("date"), "kwh", "n_readings")
            .where(F.col("date").isNotNull()))
