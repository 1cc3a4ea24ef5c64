"""Validation and ingestion of raw meter export rows.

Each export row carries its cells as text. A row is valid when it names a
meter, its date is a real day-first calendar date ``dd/mm/yyyy``, its time is
``HH:MM:SS`` within a day, and its value is a finite decimal number. Valid rows
become typed readings; the others go to a quarantine table with the first
check they fail. Re-delivered copies share a ``reading_id`` and are kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numbers import parse_decimal
from gridlens.sources.stored import StoredTable

# Every cell of the export as landed; typed columns are parsed from the text.
EXPORT_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("global_active_power", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Day-first date and time joined by one space: dd/mm/yyyy HH:MM:SS.
STAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

CLEAN_COLUMNS = ["reading_id", "meter_id", "ts", "kwh", "source_file", "line_no", "received_at"]
REJECT_COLUMNS = ["reading_id", "reason", "source_file", "line_no", "raw_value"]


def export_timestamp(date_text: Column, time_text: Column) -> Column:
    """Zone-less timestamp of a day-first date and a time, null when invalid.

    One pattern check on the joined text, then the parts are read by
    position; ``try_make_timestamp_ntz`` rejects impossible calendar dates.
    """
    stamp = F.concat(date_text, F.lit(" "), time_text)
    part = lambda start, n: F.substring(stamp, start, n).cast("int")
    return F.when(stamp.rlike(STAMP_PATTERN), F.try_make_timestamp_ntz(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2),
        F.substring(stamp, 18, 2).cast("decimal(10,6)")))


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add ``ts``, ``kwh`` and ``reason`` (null for valid rows) to export rows."""
    ts = export_timestamp(F.col("date_text"), F.col("time_text"))
    kwh = parse_decimal(F.col("global_active_power"))
    return (exports
            .withColumn("ts", ts)
            .withColumn("kwh", kwh)
            .withColumn("reason",
                        F.when(F.col("meter_id").isNull(), F.lit("no_meter"))
                         .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
                         .when(F.col("kwh").isNull(), F.lit("bad_value"))))


def distinct_exports(exports: DataFrame) -> DataFrame:
    """One raw row per ``reading_id`` (copies are identical).

    The dedupe shuffles on ``reading_id``, which spreads evenly even when one
    meter holds a large share of all rows, and runs partially before the
    shuffle. Parsing after it happens once per reading, in every partition.
    """
    return exports.dropDuplicates(["reading_id"])


def clean_readings(exports: DataFrame) -> DataFrame:
    """Valid readings, one per ``reading_id``."""
    v = validate_exports(distinct_exports(exports.select(*[f.name for f in EXPORT_SCHEMA.fields])))
    return v.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def reading_rejects(exports: DataFrame) -> DataFrame:
    """Invalid rows, one per ``reading_id``, with the first failing check."""
    v = validate_exports(distinct_exports(exports.select(*[f.name for f in EXPORT_SCHEMA.fields])))
    return (v.where(F.col("reason").isNotNull())
             .select("reading_id", "reason", "source_file", "line_no", F.col("global_active_power").alias("raw_value")))


def reading_quality(exports: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Ingestion health per meter (null meter included as its own row).

    Counts raw rows, distinct readings, re-delivered copies, clean readings,
    rejects by reason, corrections (extra readings of the same meter and
    instant) and clean readings received more than ``late_after_hours`` after
    they were taken. Everything is a partial aggregate: first per reading id
    (copies counted and one row kept, both shuffled on the id), then per meter
    and instant, then per meter.
    """
    copies = exports.groupBy("reading_id").agg(F.count(F.lit(1)).alias("copies"))
    per_id = validate_exports(distinct_exports(exports)).join(copies, "reading_id")
    clean = F.col("reason").isNull()
    late = clean & (F.col("received_at") > F.col("ts") + F.make_dt_interval(hours=F.lit(late_after_hours)))
    per_meter = (per_id.groupBy("meter_id")
                 .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_readings"),
                      F.count_if(clean).alias("n_clean"),
                      F.count_if(F.col("reason") == "no_meter").alias("n_no_meter"),
                      F.count_if(F.col("reason") == "bad_timestamp").alias("n_bad_timestamp"),
                      F.count_if(F.col("reason") == "bad_value").alias("n_bad_value"),
                      F.count_if(late).alias("n_late")))
    corrections = (per_id.where(clean).groupBy("meter_id", "ts").count()
                   .groupBy("meter_id").agg(F.sum(F.col("count") - 1).alias("n_corrections")))
    j = per_meter.join(corrections, per_meter["meter_id"].eqNullSafe(corrections["meter_id"]), "left")
    return j.select(per_meter["meter_id"], "n_rows", "n_readings",
                    (F.col("n_rows") - F.col("n_readings")).alias("n_redelivered"), "n_clean", "n_no_meter",
                    "n_bad_timestamp", "n_bad_value",
                    F.coalesce(F.col("n_corrections"), F.lit(0)).cast("bigint").alias("n_corrections"), "n_late")


def readings_of_day(readings: DataFrame, day: str, ts_col: str = "ts") -> DataFrame:
    """Readings with ``ts`` in the half-open range [day 00:00, day+1 00:00)."""
    start = F.to_timestamp_ntz(F.lit(day))
    end = F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(day)), 1))
    return readings.where((F.col(ts_col) >= start) & (F.col(ts_col) < end))


def unseen(clean: DataFrame, readings: StoredTable) -> DataFrame:
    """``clean`` (with its ``month``) without the reading ids that ``readings`` holds.

    A copy has its original's month, so only the stored months that the new rows
    touch are read (a list bounded by the calendar).
    """
    if not readings.exists():
        return clean
    months = [r["month"] for r in clean.select("month").distinct().collect()]
    stored = readings.read().where(F.col("month").isin(months)).select("month", "reading_id")
    return clean.join(stored, ["month", "reading_id"], "left_anti")


def ingest_exports(exports: DataFrame, clean_path: str, rejects_path: str) -> None:
    """Append clean readings, by the ``month`` they were taken in, and rejects to their stored tables.

    Only unseen reading ids are added, so running it again, or after a stop, writes
    no reading twice. A load adds about one file for each month it touches;
    ``StoredTable.pack`` joins them.
    """
    spark = exports.sparkSession
    readings, quarantine = StoredTable(spark, clean_path), StoredTable(spark, rejects_path)
    readings.append(unseen(clean_readings(exports).withColumn("month", F.trunc("ts", "month")), readings), ["month"])
    rejects = reading_rejects(exports)
    if quarantine.exists():
        rejects = rejects.join(quarantine.read().select("reading_id"), "reading_id", "left_anti")
    quarantine.append(rejects)
