"""Jobs that write stored tables.

Every change becomes visible at once, as the table's next version. Replacing one
source's forecasts rewrites only that source's partition, and publishing only the
months it touches. Publishing is logged as a batch: PENDING first, COMPLETED only
after the write, FAILED on error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import batches as B
from gridlens.operators import forecasts as FC
from gridlens.operators import inspections as I
from gridlens.plans import daily_series as DS
from gridlens.plans import forecast_tables as FT
from gridlens.plans import inspections as IP
from gridlens.session import materialize, shared_dir
from gridlens.sources import meter_exports as mx
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import assert_unique, load


def ingest_exports(spark: SparkSession, data_dir: str, clean_path: str, rejects_path: str) -> None:
    """Append clean readings and rejects, skipping reading ids already stored."""
    mx.ingest_exports(DS.exports(spark, data_dir), clean_path, rejects_path)


def store_daily_features(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replace the fleet's daily feature table as a whole and return it as stored."""
    return StoredTable(spark, path).replace(DS.daily_features(spark, data_dir))


def store_source_partitioned(df: DataFrame, path: str) -> None:
    """Write a forecast table partitioned by ``source``."""
    StoredTable(df.sparkSession, path).replace(df, ["source"])


def replace_source_forecasts(spark: SparkSession, path: str, report_path: str,
                             source: str = FC.BOOSTED) -> DataFrame:
    """Replace one source's rows per meter in the stored table.

    The per-meter report of rows removed and added is written to
    ``report_path`` before the table changes; then only the source's
    partition is rewritten. Returns the report.
    """
    result, report = FC.replace_source(StoredTable(spark, path).read(), source)
    report = StoredTable(spark, report_path).replace(report)
    _replace_source(spark, path, result.where(F.col("source") == source), source)
    return report


def _replace_source(spark: SparkSession, path: str, rows: DataFrame, source: str) -> None:
    """Make ``rows`` the only ones of ``source`` in the table at ``path``, which is partitioned by it."""
    StoredTable(spark, path).replace_partitions(rows, spark.createDataFrame([(source,)], "source string"))


def merge_source_rows(stored: DataFrame, new: DataFrame, source: str) -> DataFrame:
    """The source's rows, those of every meter in ``new`` replaced by ``new``."""
    meters = new.select("meter_id").distinct()
    own = F.col("source").eqNullSafe(F.lit(source))
    return stored.where(own).join(meters, "meter_id", "left_anti").unionByName(new.select(*stored.columns))


def store_sequence_forecast(spark: SparkSession, data_dir: str, forecasts_path: str) -> DataFrame:
    """Replace the LSTM rows of every meter that got a new forecast; others stay.

    Meters with too little history get no forecast, so their stored rows are
    untouched; only the LSTM partition of the table is rewritten.
    """
    from gridlens.operators import modelling as M
    stored = StoredTable(spark, forecasts_path).read()
    last = stored.agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0]
    new = materialize(M.sequence_forecast(DS.daily(spark, data_dir))).select(
        (F.monotonically_increasing_id() + last + 1).alias("row_id"), "meter_id", "date",
        F.col("kwh").alias("total_active_pow"), "source",
        F.current_timestamp().cast("timestamp_ntz").alias("written_at"))
    _replace_source(spark, forecasts_path, merge_source_rows(stored, new, FC.SEQUENCE), FC.SEQUENCE)
    return StoredTable(spark, forecasts_path).read()


def dedupe_forecast_table(spark: SparkSession, path: str) -> DataFrame:
    """Remove repeated boosted rows from the stored table; return removed and remaining counts."""
    table = StoredTable(spark, path)
    stored = table.read()
    report = FC.dedupe_report(stored).collect()
    table.replace(FC.dedupe_forecasts(stored))
    return spark.createDataFrame(report)


def export_daily_json(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write each meter's daily series document as JSON lines."""
    FT.export_daily_json(spark, data_dir).select("json").write.mode("overwrite").text(out_path)


def store_published(df: DataFrame, path: str) -> None:
    """Store a published table at ``path``, partitioned by the ``month`` of its dates."""
    StoredTable(df.sparkSession, path).replace(df.withColumn("month", F.trunc("date", "month")), ["month"])


def _touched_months(forecasts: DataFrame) -> DataFrame:
    """The months in which publishing ``forecasts`` can remove or add rows: ``month``, one row each."""
    spans = FC.boosted_by_day(forecasts).groupBy("meter_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
    return spans.select(F.explode(months).alias("month")).distinct()


def publish_forecasts(spark: SparkSession, published_path: str, forecasts: DataFrame, batches_path: str) -> DataFrame:
    """Publish the latest boosted forecasts, logged as one batch per meter; returns the batches.

    Every batch logs PENDING first. The new rows are checked for unique
    (meter, date, version) before the table changes, and only then are
    the batches marked COMPLETED; any failure marks them FAILED. Only the months
    from a meter's first to its last new date are read and rewritten.
    """
    table, log = StoredTable(spark, published_path), StoredTable(spark, batches_path)
    months = materialize(_touched_months(forecasts))
    published = table.read()
    here = published.where(F.col("month").isin([r["month"] for r in months.collect()]))
    kept, added = FC.published_parts(here, forecasts)
    removed = here.select("meter_id", "date").exceptAll(kept.select("meter_id", "date"))
    second = B.free_second(log.read() if log.exists() else None)
    batches = materialize(B.plan_batches(added.where(F.col("meter_id").isNotNull()), removed, second))
    log.append(B.batch_events(batches, "PENDING"))
    try:
        result = kept.unionByName(_new_rows(published, added), allowMissingColumns=True)
        assert_unique(result, ["meter_id", "date", "model_version"])
        table.replace_partitions(result, months)
    except Exception:
        log.append(B.batch_events(batches, "FAILED"))
        raise
    log.append(B.batch_events(batches, "COMPLETED"))
    return batches


def publish_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored boosted forecasts into a new copy of the published table; the run's batches as logged.

    The batch log is copied as well, so the stored tables stay as they are.
    """
    out = shared_dir(spark, "publish")
    store_published(load(spark, data_dir, "published_forecasts"), f"{out}/published")
    log = StoredTable(spark, f"{out}/batches")
    log.replace(load(spark, data_dir, "batch_events"))
    batches = publish_forecasts(spark, f"{out}/published", FT.forecast_rows(spark, data_dir), f"{out}/batches")
    status = B.batch_status(log.read()).select("batch_id", "status")
    return batches.join(status, "batch_id").select("meter_id", "batch_id", "status", "total_predictions",
                                                   "first_date", "last_date", "n_removed")


def purge_image_files(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the image table to ``path`` without the files that no remaining inspection uses, and return it."""
    images = load(spark, data_dir, "equipment_images")
    kept = images.join(IP.purge_image_files(spark, data_dir), "path", "left_anti").select(*images.columns)
    return StoredTable(spark, path).replace(kept)


def _new_rows(published: DataFrame, added: DataFrame) -> DataFrame:
    """``added`` with their month, new ids and the current time, where the published table has these columns."""
    if "id" in published.columns:
        last = published.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        added = materialize(added).withColumn("id", F.monotonically_increasing_id() + last + 1)
    now = F.current_timestamp().cast("timestamp_ntz")
    added = added.withColumns({c: now for c in ("created_at", "updated_at") if c in published.columns})
    return added.withColumn("month", F.trunc("date", "month"))


def store_forecasts(forecast: DataFrame, forecasts_path: str, costs_path: str, source: str) -> None:
    """Replace this source's rows of every forecast meter in the forecast and cost tables.

    Both are partitioned by source. Meters without a new forecast keep their rows.
    """
    forecast = materialize(forecast)
    fc = forecast.select("meter_id", "date", F.col("kwh").alias("total_active_pow"), F.lit(source).alias("source"))
    costs = forecast.select("meter_id", F.date_format("date", "yyyy-MM-dd").alias("date"),
                            F.col("predicted_cost"), F.col("kwh").alias("predicted_consumption"),
                            F.lit(source).alias("source"))
    for rows, path in ((fc, forecasts_path), (costs, costs_path)):
        spark = forecast.sparkSession
        if (table := StoredTable(spark, path)).exists():
            _replace_source(spark, path, merge_source_rows(table.read(), rows, source), source)
        else:
            table.replace(rows, ["source"])


def forecast_status(spark: SparkSession, data_dir: str, forecast: DataFrame) -> DataFrame:
    """Per registered meter: 'ok' with a forecast, 'no_history' without daily rows, else 'too_short'."""
    meters = load(spark, data_dir, "meters").select("meter_id")
    have = DS.daily(spark, data_dir).select("meter_id").distinct().withColumn("_h", F.lit(True))
    done = forecast.select("meter_id").distinct().withColumn("_f", F.lit(True))
    j = meters.join(have, "meter_id", "left").join(done, "meter_id", "left")
    return j.select("meter_id", F.when(F.col("_f").isNotNull(), F.lit("ok"))
                                 .when(F.col("_h").isNull(), F.lit("no_history"))
                                 .otherwise(F.lit("too_short")).alias("status"))


def store_inspections(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store the inspections table after all actions and return it."""
    merged = I.apply_actions(load(spark, data_dir, "inspections"), load(spark, data_dir, "inspection_actions"))
    return StoredTable(spark, path).replace(merged)


def pack_readings(spark: SparkSession, path: str) -> DataFrame:
    """Join the small files that loads left in the stored readings at ``path``.

    Returns per month of the readings its number of rows, of loads (told apart by
    the month in which readings were received) and of files before and after.
    """
    table = StoredTable(spark, path)
    before = table.files()
    table.pack()
    counts = [(p.removeprefix("month="), before[p]["files"], f["files"]) for p, f in table.files().items()]
    files = spark.createDataFrame(counts, "month string, files_before long, files_after long")
    loads = (table.read().groupBy("month", F.trunc("received_at", "month").alias("load")).count()
             .groupBy("month").agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_loads")))
    return (loads.join(files.withColumn("month", F.col("month").cast("date")), "month")
            .select("month", "n_rows", "n_loads", "files_before", "files_after"))


def stored_sizes(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """For each of ``names`` under ``folder``: whether such a table is stored, and how many rows a reader gets."""
    tables = {name: StoredTable(spark, f"{folder}/{name}") for name in names}
    rows = [(name, t.exists(), t.read().count() if t.exists() else None) for name, t in tables.items()]
    return spark.createDataFrame(rows, "table_name string, is_stored boolean, n_rows long")
