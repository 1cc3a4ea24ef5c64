"""Forecast publishing batches: an append-only status log and its current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.ranking import row_number_within

FINAL_STATES = ("COMPLETED", "FAILED")
BATCH_PREFIX = "xgb_batch_"

# Groups in which a run's meters are numbered side by side.
NUMBER_BUCKETS = 1024


def free_second(events: DataFrame | None, now: dt.datetime | None = None) -> dt.datetime:
    """The first second (UTC, without zone) from ``now`` on in which no logged batch was made."""
    at = (now or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None, microsecond=0)
    while events is not None and not events.where(F.col("batch_id").startswith(batch_stem(at))).isEmpty():
        at += dt.timedelta(seconds=1)
    return at


def batch_stem(at: dt.datetime) -> str:
    """What the ids of all batches made in one second start with: prefix, date and time."""
    return f"{BATCH_PREFIX}{at:%Y%m%d_%H%M%S}_"


def plan_batches(new: DataFrame, removed: DataFrame, created_at: dt.datetime) -> DataFrame:
    """One publishing batch per meter of ``new`` (``meter_id, date``), with the rows it removes counted.

    The last 8 hex digits of a batch id number the run's meters, so no two
    batches of a run share an id.
    """
    meters = (new.groupBy("meter_id").agg(F.count(F.lit(1)).cast("int").alias("total_predictions"),
                                          F.min("date").alias("first_date"), F.max("date").alias("last_date"))
                 .withColumn("_run", F.lit(0)))
    numbered = row_number_within(meters, "_run", F.pmod(F.xxhash64("meter_id"), F.lit(NUMBER_BUCKETS)), [F.col("meter_id")], "_n")
    gone = removed.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_removed"))
    suffix = F.lower(F.lpad(F.hex("_n"), 8, "0"))
    return (numbered.join(gone, "meter_id", "left")
                    .select("meter_id", F.concat(F.lit(batch_stem(created_at)), suffix).alias("batch_id"),
                            "total_predictions", "first_date", "last_date",
                            F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
                            F.lit(created_at).cast("timestamp_ntz").alias("created_at")))


def batch_events(batches: DataFrame, status: str) -> DataFrame:
    """One event of ``status`` per batch, ready to append to the log."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return batches.select("batch_id", "meter_id", F.lit(status).alias("status"), "total_predictions", "created_at",
                          F.lit(now).cast("timestamp_ntz").alias("event_at"))


def batch_status(events: DataFrame) -> DataFrame:
    """Current state per batch: the latest event, a final state winning ties.

    ``finished_at`` is the first final event; repeated events change nothing.
    """
    final = F.col("status").isin(*FINAL_STATES)
    return (events.groupBy("batch_id")
                  .agg(F.first("meter_id").alias("meter_id"),
                       F.max_by("status", F.struct(F.col("event_at"), final.cast("int"))).alias("status"),
                       F.first("created_at").alias("created_at"),
                       F.first("total_predictions").alias("total_predictions"),
                       F.min(F.when(final, F.col("event_at"))).alias("finished_at")))


def recent_completed(status: DataFrame, n: int = 5) -> DataFrame:
    """Each meter's ``n`` latest completed batches, rank 1 = newest."""
    w = Window.partitionBy("meter_id").orderBy(F.col("created_at").desc(), F.col("batch_id").desc())
    return (status.where(F.col("status") == "COMPLETED")
                  .withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= n)
                  .select("meter_id", "rank", "batch_id", "created_at", "total_predictions"))


def activity_feed(forecasts: DataFrame, status: DataFrame, n_rows: int = 3, n_batches: int = 2) -> DataFrame:
    """Per meter: the latest dated forecast rows, then the latest completed batches.

    Both parts are per-meter top-k (cut before their shuffles); the short
    feed is numbered by a window over at most ``n_rows + n_batches`` rows.
    """
    wf = Window.partitionBy("meter_id").orderBy(F.col("date").desc(), F.col("row_id").desc())
    rows = (forecasts.where(F.col("date").isNotNull())
                     .withColumn("_k", F.row_number().over(wf)).where(F.col("_k") <= n_rows)
                     .select("meter_id", F.lit(1).alias("_part"), "_k",
                             F.col("source").alias("name"),
                             F.date_format(F.col("date").cast("timestamp_ntz"), "yyyy-MM-dd HH:mm").alias("at")))
    batches = (recent_completed(status, n_batches)
               .select("meter_id", F.lit(2).alias("_part"), F.col("rank").alias("_k"),
                       F.format_string("XGBoost batch (%d predictions)", F.col("total_predictions")).alias("name"),
                       F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("at")))
    wp = Window.partitionBy("meter_id").orderBy("_part", "_k")
    return (rows.unionByName(batches)
                .withColumn("position", F.row_number().over(wp))
                .select("meter_id", "position", "name", "at"))
