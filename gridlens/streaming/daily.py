"""Structured Streaming: daily totals and alerts kept current as exports arrive.

Raw export rows stream in with the batch validation rules. Every micro-batch stores
its new readings by calendar month, leaving out ids already stored for those months,
and adds what it brings to each meter-day to a log of changes. So copies count once
and late rows always count, in whatever order files arrive and however late, no state
grows with the stream, and earlier readings are never summed again. A load adds about
one file for each month it touches, however many days that is, and small files are
packed as they gather.

Each table takes a numbered micro-batch once, so one that is replayed after a failure
changes nothing that it had already written. That makes restarts from the checkpoint
exactly-once in effect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import labels
from gridlens.sources.meter_exports import EXPORT_SCHEMA, REJECT_COLUMNS, distinct_exports, unseen, validate_exports
from gridlens.sources.stored import StoredTable

# Files of one month, or of the whole change log, that are joined once they have gathered.
LOOSE_FILES = 16


def export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export rows read as a stream of Parquet files with the fixed schema."""
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def alert_thresholds(daily: DataFrame, meters: DataFrame | None) -> DataFrame:
    """Per meter: its configured daily limit, else mean + 2 sample deviations of its history."""
    st = (daily.groupBy("meter_id")
               .agg(F.avg("kwh").alias("mean"), F.coalesce(F.stddev_samp("kwh"), F.lit(0.0)).alias("sd")))
    if meters is not None:
        # Also meters without history, whose limit holds from their first day.
        st = st.join(meters.select("meter_id", "alert_limit_kwh"), "meter_id", "full")
    else:
        st = st.withColumn("alert_limit_kwh", F.lit(None).cast("double"))
    computed = F.col("mean") + F.lit(2.0) * F.col("sd")
    flat = F.coalesce(F.col("alert_limit_kwh").isNull() & (F.col("sd") == 0), F.lit(False))
    return (st.select("meter_id", "mean", F.coalesce("alert_limit_kwh", computed).alias("threshold"), flat.alias("_flat"))
            .where(F.col("threshold").isNotNull()))


def alert_rows(totals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Current totals against thresholds, with ``above`` and severity."""
    j = totals.join(thresholds, "meter_id")
    above = (F.col("kwh") > F.col("threshold")) & ~F.col("_flat")
    return j.select("meter_id", "date", "kwh", "threshold",
                    labels.deviation_pct(F.col("kwh"), F.col("mean")).alias("deviation_pct"),
                    labels.severity(F.col("kwh"), F.col("threshold")).alias("severity"),
                    above.alias("above"))


class ExportSink:
    """foreachBatch writer of readings, rejects, changes of daily totals and alerts; each takes a batch once."""

    def __init__(self, out_dir: str, thresholds: DataFrame | None = None):
        self.out_dir = out_dir
        self.thresholds = thresholds

    def __call__(self, exports: DataFrame, batch_id: int) -> None:
        spark = exports.sparkSession
        table = lambda name: StoredTable(spark, f"{self.out_dir}/{name}")
        checked = validate_exports(distinct_exports(exports)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = checked.where(F.col("reason").isNotNull()).withColumnRenamed("global_active_power", "raw_value")
            table("rejects").append(rejects.select(*REJECT_COLUMNS), batch=batch_id)
            readings = table("readings")
            if not readings.holds_batch(batch_id):
                clean = checked.where(F.col("reason").isNull()).select(
                    "reading_id", "meter_id", "ts", "kwh", "received_at", F.trunc("ts", "month").alias("month"))
                readings.append(unseen(clean, readings), ["month"], batch=batch_id)
        finally:
            checked.unpersist()
        totals = table("totals")
        if not totals.holds_batch(batch_id):
            totals.append(day_changes(readings.read(batch_id)), batch=batch_id)
        if self.thresholds is not None and not (alerts := table("alerts")).holds_batch(batch_id):
            touched = totals.read(batch_id).select("meter_id", "date").distinct()
            now = day_totals(totals.read().join(touched, ["meter_id", "date"], "left_semi"))
            alerts.append(alert_rows(now, self.thresholds).withColumn("batch_id", F.lit(batch_id)), batch=batch_id)
        for name in ("readings", "totals", "rejects"):
            table(name).pack(least_files=LOOSE_FILES)


def day_changes(readings: DataFrame) -> DataFrame:
    """What ``readings`` add to every meter-day: energy, count, the last reading and the last arrival."""
    return (readings.groupBy("meter_id", F.to_date("ts").alias("date"))
            .agg(F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("n_readings"),
                 F.max(F.struct("ts", "received_at", "reading_id", "kwh")).alias("last"),
                 F.max("received_at").alias("last_received_at")))


def day_totals(changes: DataFrame) -> DataFrame:
    """The totals that all changes of a meter-day add up to."""
    return (changes.groupBy("meter_id", "date")
            .agg(F.sum("kwh").alias("kwh"), F.sum("n_readings").alias("n_readings"), F.max("last").alias("last"),
                 F.max("last_received_at").alias("last_received_at")))


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row per key of a change log."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def run_daily_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                     thresholds: DataFrame | None = None, max_files_per_trigger: int | None = None,
                     timeout_s: float | None = None) -> None:
    """Process everything available in ``source`` and stop (``availableNow``).

    Keeps four stored tables in ``out_dir``: ``readings``, the changes of daily
    ``totals``, quarantined ``rejects`` and, when thresholds are given, ``alerts``. Progress lives in ``checkpoint_dir``; a
    later call with the same folders continues where this one stopped.
    """
    if thresholds is not None:
        # Written once, so micro-batches join a stored table instead of
        # recomputing every meter's history.
        stored = StoredTable(spark, f"{out_dir}/thresholds")
        stored.replace(thresholds)
        thresholds = stored.read()
    query = (export_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(ExportSink(out_dir, thresholds)).option("checkpointLocation", f"{checkpoint_dir}/exports")
             .trigger(availableNow=True).start())
    ended = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    if not ended:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} seconds; a later call continues it")


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest daily totals."""
    return day_totals(StoredTable(spark, f"{out_dir}/totals").read()).select("meter_id", "date", "kwh", "n_readings")


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Meter-days whose latest total is above the threshold."""
    log = StoredTable(spark, f"{out_dir}/alerts").read()
    return (latest(log, ["meter_id", "date"]).where("above")
            .select("meter_id", "date", "kwh", "threshold", "deviation_pct", "severity"))


def current_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined rows written by the stream, one per reading id."""
    return StoredTable(spark, f"{out_dir}/rejects").read().dropDuplicates(["reading_id"])


def meter_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each meter's latest reading, its energy so far that day and the latest arrival of any of its readings."""
    days = day_totals(StoredTable(spark, f"{out_dir}/totals").read())
    return (days.groupBy("meter_id")
                .agg(F.max_by(F.struct(F.col("last.ts").alias("last_ts"), F.col("last.kwh").alias("last_kwh"),
                                       F.col("kwh").alias("day_kwh")), "date").alias("_s"),
                     F.max("last_received_at").alias("last_received_at"))
                .select("meter_id", "_s.*", "last_received_at"))
