"""Daily histories completed from the files that users uploaded for their meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def files_of_meters(status: DataFrame, meters: DataFrame) -> DataFrame:
    """The meter each uploaded file belongs to, or why it has none: ``file_id, file_name, meter_id, reason``.

    A file belongs to the meter whose code is the folder that holds it. ``reason`` is the file's own
    status if it was rejected, 'no_date_column', 'no_meter' or 'several_meters', and null for files that can be used.
    """
    codes = meters.groupBy("meter_code").agg(F.min("meter_id").alias("meter_id"), F.count("*").alias("_n"))
    folder = F.nullif(F.regexp_extract("file_name", "([^/]*)/[^/]*$", 1), F.lit(""))
    reason = (F.when(F.col("status") != "ok", F.col("status"))
               .when(F.col("date_column").isNull(), F.lit("no_date_column"))
               .when(F.col("_n").isNull(), F.lit("no_meter"))
               .when(F.col("_n") > 1, F.lit("several_meters")))
    return (status.withColumn("meter_code", folder).join(codes, "meter_code", "left").withColumn("reason", reason)
                  .select("file_id", "file_name", F.when(F.col("reason").isNull(), F.col("meter_id")).alias("meter_id"), "reason"))


def backfill_history(daily: DataFrame, readings: DataFrame, texts: DataFrame, files: DataFrame) -> DataFrame:
    """``daily`` and, for days it lacks, the total of the meter's file uploaded last: ``meter_id, date, kwh, file_id``.

    ``readings`` are those of the uploaded files and ``texts`` their lines; lines of a file with the same
    text count once. Of files uploaded at the same time the highest id wins, and totals of
    different files are never added up. ``file_id`` is null where the meter's own readings count.
    """
    used = files.where("reason is null").select("file_id", "meter_id")
    once = (readings.join(used, "file_id").join(texts.select("file_id", "line_no", "text", "uploaded_at"), ["file_id", "line_no"])
                    .dropDuplicates(["file_id", "text"]))
    totals = (once.groupBy("meter_id", "file_id", F.to_date("ts").alias("date"))
                  .agg(F.sum("kwh").alias("kwh"), F.max("uploaded_at").alias("uploaded_at"))
                  .groupBy("meter_id", "date").agg(F.max_by(F.struct("kwh", "file_id"), F.struct("uploaded_at", "file_id")).alias("_file")))
    own = daily.select("meter_id", "date", "kwh", F.lit(True).alias("_own"))
    measured = F.col("_own").isNotNull()
    return own.join(totals, ["meter_id", "date"], "full").select(
        "meter_id", "date", F.when(measured, F.col("kwh")).otherwise(F.col("_file.kwh")).alias("kwh"),
        F.when(~measured, F.col("_file.file_id")).alias("file_id"))
