"""Model jobs over the fleet's daily series and uploaded files: isolation
flags, boosted fits and forecasts, recurrent and seasonal forecasts, the
autoencoder, and the summaries and prompts built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import tariff
from gridlens.operators import anomalies, profiles
from gridlens.operators import long_series as LS
from gridlens.operators import modelling as M
from gridlens.operators import prompts as PR
from gridlens.operators import retrieval as R
from gridlens.plans.daily_series import daily
from gridlens.plans.guidance import vector_table
from gridlens.session import materialize
from gridlens.sources import uploads as U
from gridlens.sources.stored import StoredTable
from gridlens.sources.tables import load

RETRIEVE_K = 3


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 5% of each meter's days flagged as most isolated (100-tree forest)."""
    return M.isolation_anomalies(daily(spark, data_dir), 0.05).select(
        "meter_id", "date", "kwh", "score", "is_anomaly")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily rows without its 2% most isolated days."""
    return M.remove_outliers(daily(spark, data_dir), 0.02).select("meter_id", "date", "kwh")


def fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted fit of every meter with its features."""
    return M.boosted_fit(daily(spark, data_dir))


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree fit per meter on row features, trained on the first 80%."""
    return fitted(spark, data_dir).select("meter_id", "date", "kwh", "prediction", "train")


def fitted_tail_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: the sum of its last 30 fitted values, reported as next month's figure."""
    return M.fitted_tail_total(fitted(spark, data_dir)).select("meter_id", "n_rows", "fitted_total")


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 30-day boosted-tree forecast per meter."""
    return M.boosted_forecast(daily(spark, data_dir))


def with_flat_cost(forecast: DataFrame, source: str = "XGBoost") -> DataFrame:
    """Add the flat-rate cost of each forecast day and the source name."""
    return forecast.select("meter_id", "date", "kwh", tariff.flat_cost(F.col("kwh")).alias("predicted_cost"),
                           F.lit(source).alias("source"))


def forecast_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted forecast of every meter, each day priced at the flat rate."""
    return with_flat_cost(boosted_forecast(spark, data_dir))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's last 30 days forecast from its earlier history, beside what was measured.

    The daily series is checkpointed, since training and comparison both read it.
    """
    return M.backtest(materialize(daily(spark, data_dir)))


def sequence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter LSTM forecast of the 30 days after its last daily date."""
    return M.sequence_forecast(daily(spark, data_dir))


def autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trained autoencoder per meter: weights, shapes and scaler bounds."""
    return M.autoencoder_fit(daily(spark, data_dir))


def reconstruction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose autoencoder reconstruction error is above the meter's 95th percentile."""
    return M.reconstruction_anomalies(daily(spark, data_dir)).select(
        "meter_id", "date", "reconstruction_error", "threshold", "is_anomaly")


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: trend-times-seasonality fit of the smoothed series plus 30 days, with an 80% interval."""
    return M.seasonal_forecast(daily(spark, data_dir))


def summaries(daily_df: DataFrame) -> DataFrame:
    """Per meter summary text: consumption figures, sigma flags and the fitted tail.

    The daily series is checkpointed, since all three read it.
    """
    daily_df = materialize(daily_df)
    heads = PR.summary_head(profiles.consumption_summary(daily_df),
                            anomalies.anomaly_digest(anomalies.sigma_anomalies(daily_df)))
    tail = M.fitted_tail_total(M.boosted_fit(daily_df))
    return PR.with_fitted_line(heads, tail)


def summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's consumption summary as text, also the query for guidance."""
    return summaries(daily(spark, data_dir))


def advisory_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter prompt: its summary and the 3 most similar guidance chunks.

    The summaries (which include a boosted fit per meter) are computed once
    and checkpointed, because retrieval reads its queries more than once.
    """
    s = materialize(summaries(daily(spark, data_dir)))
    hits = R.retrieve(s.select(F.col("meter_id").alias("query_id"), F.col("summary").alias("query")),
                      materialize(vector_table(spark, data_dir)), RETRIEVE_K)
    ctx = R.build_context(hits).withColumnRenamed("query_id", "meter_id")
    j = s.join(ctx, "meter_id", "left")
    return j.select("meter_id", "summary", "context", PR.advisory_prompt(F.col("summary"), F.col("context")).alias("prompt"))


def report_prompts(flags: DataFrame, table: DataFrame, keys: DataFrame, k: int = RETRIEVE_K) -> DataFrame:
    """Per key: the first flagged rows as text, guidance retrieved with that text, the prompt.

    The listing is checkpointed once, since retrieval reads it more than once.
    """
    listing = materialize(PR.anomaly_listing(flags.where("is_anomaly")))
    hits = R.retrieve(listing.select(F.col("meter_id").alias("query_id"), F.col("listing").alias("query")), table, k)
    ctx = R.build_context(hits).withColumnRenamed("query_id", "meter_id")
    j = keys.join(listing, "meter_id", "left").join(ctx, "meter_id", "left")
    return j.select("meter_id", "listing", "context",
                    PR.anomaly_report_prompt(F.col("listing"), F.col("context")).alias("prompt"))


def anomaly_report_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter anomaly report prompt from its autoencoder flags and retrieved guidance."""
    d = materialize(daily(spark, data_dir))
    flags = M.reconstruction_anomalies(d)
    return report_prompts(flags, materialize(vector_table(spark, data_dir)), d.select("meter_id").distinct())


def anomaly_report(spark: SparkSession, data_dir: str, generator_factory, timeout_s: float = PR.REPORT_TIMEOUT_S) -> DataFrame:
    """Smooth, encode, train autoencoders, flag, retrieve guidance and generate each report."""
    return PR.generate_texts(anomaly_report_prompt(spark, data_dir), generator_factory, "prompt", timeout_s)


# ---- upload analysis -------------------------------------------------------

ANALYSIS_COLUMNS = ["file_id", "line_no", "ts", "kwh", "weekday", "is_weekend", "mean_7", "lag_1", "diff_1",
                    "is_anomaly", "prediction"]


def analyzed_uploads(lines: DataFrame, seed: int = M.SEED) -> DataFrame:
    """Per uploaded file, rows (not days) in (ts, line_no) order with row features,
    isolation flags (5%) and a boosted fit trained on the first 80% of kept rows.
    Files may be of any length."""
    fit = LS.analyzed(U.upload_readings(lines), key="file_id", order=["ts", "line_no"], value="kwh", date_col="ts", seed=seed)
    return fit.select(*ANALYSIS_COLUMNS)


def analyze_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row features, isolation flags and boosted fits of every uploaded file."""
    return analyzed_uploads(load(spark, data_dir, "upload_lines"))


def upload_summaries(analyzed: DataFrame) -> DataFrame:
    """One summary text per analysed file."""
    rows = analyzed.withColumn("date", F.to_date("ts"))
    summary = profiles.consumption_summary(rows, key="file_id", order="date")
    digest = anomalies.anomaly_digest(rows, key="file_id", order="date")
    heads = PR.summary_head(summary, digest, key="file_id")
    tail = M.fitted_tail_total(rows, key="file_id", order=["ts", "line_no"])
    return PR.with_fitted_line(heads, tail, key="file_id")


def store_upload_analysis(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Replace the stored feature table as a whole and return per-file summaries.

    Files without a value column are reported with their status instead of a
    summary.
    """
    analyzed = analyzed_uploads(lines)
    stored = StoredTable(spark, table_path).replace(analyzed)
    status = U.upload_status(lines).select("file_id", "status")
    return status.join(upload_summaries(stored), "file_id", "left")
