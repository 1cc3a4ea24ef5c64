"""Fleet model jobs: one small model per series, fitted where the series lives.

Features, scaling and thresholds are Spark SQL; only the fit itself runs in a
grouped pandas function per key. On the daily series a key holds at most one
row per calendar day, so a group stays small whatever the volume of raw
readings. Kernels sort their rows and seed from (seed, key), so results do not
depend on partitioning or on the order rows arrive in.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import calendar
from gridlens.models.boosting import fit_series
from gridlens.models.isolation import isolation_scores
from gridlens.models.neural import Autoencoder, LSTMRegressor, fit_autoencoders
from gridlens.models.seasonal import fit_forecast
from gridlens.operators import series as S
from gridlens.session import ship_package

SEED = 42
HORIZON = 30
# Series that one call fits side by side.
SERIES_AT_ONCE = 32


def key_rng(seed: int, key) -> np.random.Generator:
    """A generator seeded from the seed and a stable hash of the key."""
    return np.random.default_rng([seed, zlib.crc32(repr(key).encode())])


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def by_key(df: DataFrame, key) -> DataFrame:
    """Hash-partition on the key for a CPU-heavy grouped fit.

    Fit inputs are small in bytes, so adaptive execution would merge their
    shuffle into very few tasks. An explicit partition count is left alone,
    but only if it differs from the default one: a repartition equal to an
    exchange already below it is dropped as redundant. So the count is four
    times the cores, moved off the shuffle default when the two coincide. Four
    tasks per core let uneven fits pack well.
    """
    spark = df.sparkSession
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(4 * spark.sparkContext.defaultParallelism, 2)
    if n == default:
        n += 1
    return df.repartition(n, *_keys(key))


def fit_together(df: DataFrame, key, run: Callable[[list[pd.DataFrame]], Iterator[pd.DataFrame]],
                 schema: T.StructType | str) -> DataFrame:
    """``run`` over the series of ``df``, up to ``SERIES_AT_ONCE`` in one call.

    Small models take far less time when many are fitted side by side. A task
    holds no more series than that, however many there are.
    """
    keys = _keys(key)
    whole = [k for k in keys if isinstance(df.schema[k].dataType, T.IntegralType)]

    def series(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the rows of a series that may go on in the next frame
        for frame in frames:
            if not len(frame):
                continue
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            values = rows[keys]
            new = ((values != values.shift()) & ~(values.isna() & values.shift().isna())).any(axis=1).to_numpy()
            new[0] = True
            begin = np.nonzero(new)[0]
            for start, end in zip(begin[:-1], begin[1:]):
                yield rows.iloc[start:end]
            held = rows.iloc[begin[-1]:]
        if held is not None:
            yield held

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A null key in the same frame turns whole numbers into floats.
        ready = (s.astype({k: "int64" for k in whole if s[k].notna().all()}) for s in series(frames))
        while some := list(islice(ready, SERIES_AT_ONCE)):
            yield from run(some)

    ship_package(df.sparkSession)
    return by_key(df, key).sortWithinPartitions(*keys).mapInPandas(fit, schema)


def empty_frame(columns) -> pd.DataFrame:
    """A zero-row frame whose untyped columns Arrow can cast to any Spark type."""
    return pd.DataFrame({c: pd.Series([], dtype=object) for c in columns})


def _key_value(pdf: pd.DataFrame, key):
    return tuple(pdf[k].iloc[0] for k in _keys(key))


# ---- isolation forest ------------------------------------------------------

def isolation_flags(values: np.ndarray, share: float, rng: np.random.Generator, n_trees: int = 100,
                    max_samples: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Scores and flags: strictly above the exact, linearly interpolated (1 - share) percentile."""
    scores = isolation_scores(values, n_trees, max_samples, rng)
    if len(scores) == 0:
        return scores, np.zeros(0, dtype=bool)
    return scores, scores > np.percentile(scores, 100.0 * (1.0 - share))


def isolation_anomalies(df: DataFrame, share: float = 0.05, key=S.KEY, order=S.ORDER, value=S.VALUE,
                        n_trees: int = 100, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``is_anomaly``: about ``share`` of each key's rows flagged as most isolated."""
    orders = [order] if isinstance(order, str) else list(order)
    cols = list(dict.fromkeys(_keys(key) + orders + [value]))
    base = df.select(*cols)
    schema = T.StructType(base.schema.fields + [T.StructField("score", T.DoubleType()),
                                                T.StructField("is_anomaly", T.BooleanType())])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(orders, kind="stable").reset_index(drop=True)
        rng = key_rng(seed, _key_value(pdf, key))
        pdf["score"], pdf["is_anomaly"] = isolation_flags(pdf[value].to_numpy(dtype=np.float64), share, rng, n_trees)
        return pdf

    ship_package(base.sparkSession)
    return by_key(base, key).groupBy(*_keys(key)).applyInPandas(score, schema)


def isolation_scored(df: DataFrame, key=S.KEY, order=S.ORDER, value=S.VALUE, n_trees: int = 100,
                     seed: int = SEED) -> DataFrame:
    """The isolation-forest score of ``value`` within its key."""
    return isolation_anomalies(df, 0.05, key, order, value, n_trees, seed).drop("is_anomaly")


def flag_top_share(scored: DataFrame, share: float, key=S.KEY, col: str = "score",
                   flag: str = "is_anomaly") -> DataFrame:
    """Flag rows strictly above the key's exact, interpolated (1 - share) percentile."""
    thr = F.percentile(F.col(col), 1.0 - share).over(S.whole(key))
    return scored.withColumn("_thr", thr).withColumn(flag, F.col(col) > F.col("_thr")).drop("_thr")


def remove_outliers(daily: DataFrame, share: float = 0.02, key=S.KEY, order=S.ORDER, value=S.VALUE,
                    seed: int = SEED) -> DataFrame:
    """The rows left after dropping the ``share`` most isolated of each key."""
    flagged = isolation_anomalies(daily, share, key, order, value, seed=seed)
    return flagged.where(~F.col("is_anomaly")).drop("score", "is_anomaly")


# ---- boosted fit on row features -------------------------------------------

FIT_FEATURES = ["weekday", "is_weekend", "mean_7", "lag_1", "diff_1"]


def fit_features(df: DataFrame, key=S.KEY, order=S.ORDER, value=S.VALUE, date_col: str = "date") -> DataFrame:
    """Weekday, weekend, 7-row mean, lag and difference; warm-up rows dropped;
    ``train`` marks the first floor(4n/5) surviving rows of each key."""
    d = F.col(date_col)
    f = (df.withColumn("weekday", calendar.weekday(d)).withColumn("is_weekend", calendar.is_weekend(d)))
    f = S.lag_diff(S.rolling_mean(f, (7,), key, order, value), key, order, value)
    f = f.where(F.col("mean_7").isNotNull() & F.col("lag_1").isNotNull())
    f = S.chronological_split(f, key, order, shares=((4, 5, "train"),))
    return f.drop("row_no", "n")


def boosted_fit(df: DataFrame, key=S.KEY, order=S.ORDER, value=S.VALUE, date_col: str = "date",
                n_trees: int = 100, depth: int = 6, rate: float = 0.3, seed: int = SEED,
                extra_cols=(), flag_share: float | None = None) -> DataFrame:
    """Fit boosted trees per key on the training rows and score every row.

    The features include the target (lag_1 + diff_1 equals it), so this is a
    fit of the series, not a forecast. With ``flag_share`` the same pass adds
    ``is_anomaly``: the isolation flags of the kept rows, as
    ``isolation_anomalies`` would give them.
    """
    orders = [order] if isinstance(order, str) else list(order)
    feats = fit_features(df, key, order, value, date_col)
    cols = list(dict.fromkeys(_keys(key) + orders + [date_col, value] + list(extra_cols) + FIT_FEATURES + ["train"]))
    base = feats.select(*cols)
    extra = [T.StructField("prediction", T.DoubleType())]
    if flag_share is not None:
        extra.append(T.StructField("is_anomaly", T.BooleanType()))
    schema = T.StructType(base.schema.fields + extra)

    def fit(series: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series = [pdf.sort_values(orders, kind="stable").reset_index(drop=True) for pdf in series]
        xs = [pdf[FIT_FEATURES].astype(np.float64).to_numpy() for pdf in series]
        ys = [pdf[value].to_numpy(dtype=np.float64) for pdf in series]
        learn = [pdf["train"].to_numpy(dtype=bool) for pdf in series]
        learn = [tr if tr.any() else np.ones(len(tr), dtype=bool) for tr in learn]
        rngs = [key_rng(seed, _key_value(pdf, key)) for pdf in series]
        for pdf, y, fitted in zip(series, ys, fit_series(xs, ys, learn, rngs, n_trees, depth, rate)[1]):
            pdf["prediction"] = fitted
            if flag_share is not None:
                pdf["is_anomaly"] = isolation_flags(y, flag_share, key_rng(seed, _key_value(pdf, key)))[1]
            yield pdf

    return fit_together(base, key, fit, schema)


def fitted_tail_total(fitted: DataFrame, n: int = 30, key=S.KEY, order=S.ORDER) -> DataFrame:
    """Sum of each key's last ``n`` fitted values by order, and how many were summed."""
    last = S.latest_rows(fitted, n, key, order, rank="_r")
    return last.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.sum("prediction").alias("fitted_total"))


# ---- recursive boosted forecast --------------------------------------------

LAGGED = ["weekday", "month", "is_weekend", "mean_7", "mean_30", "lag_1", "diff_1"]
MIN_HISTORY = 32


def _lagged_row(history: np.ndarray, day: dt.date) -> list[float]:
    """Features of a target day from earlier values only, plus its calendar."""
    wd = day.weekday()
    return [wd, day.month, 1.0 if wd >= 5 else 0.0, history[-7:].mean(), history[-30:].mean(),
            history[-1], history[-1] - history[-2]]


def forecast_kernel(dates: list[list[dt.date]], values: list[np.ndarray], last_days: list[dt.date],
                    rngs: list[np.random.Generator], steps: int = HORIZON, n_trees: int = 150, depth: int = 5,
                    rate: float = 0.05, row_share: float = 0.9, col_share: float = 0.9) -> list[list[float]]:
    """Fit each series on lagged features of its cleaned history and forecast ``steps`` days recursively.

    Every series has at least ``MIN_HISTORY`` values.
    """
    xs = [np.array([_lagged_row(v[:t], d[t]) for t in range(30, len(v))]) for d, v in zip(dates, values)]
    ys = [v[30:] for v in values]
    model, _ = fit_series(xs, ys, [np.ones(len(y), dtype=bool) for y in ys], rngs, n_trees, depth, rate, row_share, col_share)
    histories = [list(v) for v in values]
    for s in range(1, steps + 1):
        # Features look back 30 days at most.
        rows = [_lagged_row(np.array(h[-30:]), last + dt.timedelta(days=s)) for h, last in zip(histories, last_days)]
        for h, v in zip(histories, model.predict_next(np.array(rows, dtype=np.float64)).tolist()):
            h.append(v)
    return [h[len(v):] for h, v in zip(histories, values)]


def boosted_forecast(daily: DataFrame, key: str = S.KEY, steps: int = HORIZON, outlier_share: float = 0.02,
                     seed: int = SEED, n_trees: int = 150) -> DataFrame:
    """Recursive ``steps``-day forecast per key after removing isolated outliers.

    One pass per key: isolation scores drop the ``outlier_share`` most
    isolated days, then boosted trees learn from lagged features. Each step's
    features come from earlier values (predictions included) and the target
    day's calendar; the horizon follows the key's last daily date.
    """
    base = daily.select(key, "date", "kwh")
    schema = T.StructType([daily.schema[key], T.StructField("date", T.DateType()),
                           T.StructField("kwh", T.DoubleType())])

    def run(series: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for pdf in series:
            pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
            k, values = pdf[key].iloc[0], pdf["kwh"].to_numpy(dtype=np.float64)
            keep = ~isolation_flags(values, outlier_share, key_rng(seed, (k,)))[1]
            if keep.sum() >= MIN_HISTORY:
                found.append((k, list(pdf["date"][keep]), values[keep], pdf["date"].iloc[-1], key_rng(seed, k)))
        if found:
            keys, dates, values, last_days, rngs = zip(*found)
            for k, last, kwh in zip(keys, last_days, forecast_kernel(dates, values, last_days, rngs, steps, n_trees)):
                yield pd.DataFrame({key: [k] * steps, "date": [last + dt.timedelta(days=s) for s in range(1, steps + 1)], "kwh": kwh})

    return fit_together(base, key, run, schema)


def backtest(daily: DataFrame, key: str = S.KEY, days: int = HORIZON, min_rows: int = 40) -> DataFrame:
    """The boosted forecast of each key's held-out last ``days`` days beside what was measured.

    Only rows dated at least ``days`` days before the last one are learned
    from; keys with fewer than ``min_rows`` of them are left out.
    ``mean_kwh``, the mean of those rows, is the forecast to beat.
    """
    last = F.max("date").over(Window.partitionBy(key))
    marked = daily.select(key, "date", "kwh", (F.col("date") <= F.date_sub(last, days)).alias("_train"))
    train = marked.where("_train")
    known = (train.groupBy(key).agg(F.max("date").alias("_last"), F.avg("kwh").alias("mean_kwh"), F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= min_rows))
    forecast = (boosted_forecast(train.join(known.select(key), key, "left_semi").select(key, "date", "kwh"), key, days)
                .withColumnRenamed("kwh", "forecast_kwh"))
    return (marked.where("not _train").join(known, key).join(forecast, [key, "date"])
                  .select(key, "date", F.date_diff("date", "_last").alias("lead_days"),
                          F.col("kwh").alias("actual_kwh"), "forecast_kwh", "mean_kwh"))


def backtest_errors(tested: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per key: mean absolute error of the forecast and of the plain mean over the held-out days."""
    off = lambda c: F.avg(F.abs(F.col("actual_kwh") - F.col(c)))
    return tested.groupBy(key).agg(F.count(F.lit(1)).alias("n_days"), off("forecast_kwh").alias("forecast_error"),
                                   off("mean_kwh").alias("mean_error"))


# ---- recurrent forecast ----------------------------------------------------

WINDOW = 14
MIN_SAMPLES = 30


def sequence_forecast(daily: DataFrame, key: str = S.KEY, steps: int = HORIZON, seed: int = SEED,
                      units: int = 64, epochs: int = 1, batch: int = 8) -> DataFrame:
    """Per key LSTM forecast from windows of 14 scaled values, unscaled at the end.

    Scaling and the training windows are built in Spark; a key with fewer
    than 30 windows (44 rows) gets no forecast.
    """
    scaled = S.minmax_scale(daily, key, "kwh", out="scaled", bounds=("_lo", "_hi"))
    samples = S.sliding_sequences(scaled, WINDOW, key, "date", "scaled")
    base = samples.select(key, "date", "window", "target", "_lo", "_hi")
    schema = T.StructType([daily.schema[key], T.StructField("date", T.DateType()),
                           T.StructField("kwh", T.DoubleType()), T.StructField("source", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        k = pdf[key].iloc[0]
        if len(pdf) < MIN_SAMPLES:
            return empty_frame([key, "date", "kwh", "source"])
        x = np.array([np.asarray(w, dtype=np.float64) for w in pdf["window"]])
        y = pdf["target"].to_numpy(dtype=np.float64)
        n_train = int(0.8 * len(y))
        rng = key_rng(seed, k)
        model = LSTMRegressor(units, rng).fit(x[:n_train], y[:n_train], epochs, batch, rng=rng)
        recent = list(np.r_[x[-1][1:], y[-1]])
        preds = []
        for _ in range(steps):
            v = float(model.predict(np.array([recent[-WINDOW:]]))[0])
            preds.append(v)
            recent.append(v)
        lo, hi = float(pdf["_lo"].iloc[0]), float(pdf["_hi"].iloc[0])
        last = pdf["date"].max()
        return pd.DataFrame({key: [k] * steps,
                             "date": [last + dt.timedelta(days=s) for s in range(1, steps + 1)],
                             "kwh": [lo + p * (hi - lo) for p in preds],
                             "source": ["LSTM"] * steps})

    ship_package(base.sparkSession)
    return by_key(base, key).groupBy(key).applyInPandas(run, schema)


# ---- autoencoder -----------------------------------------------------------

AE_FEATURES = ["smoothed", "weekday", "month", "sin_doy", "cos_doy"]
LAYERS = 4


def autoencoder_inputs(daily: DataFrame, key: str = S.KEY, with_short: bool = False) -> DataFrame:
    """Smoothed value, weekday, month and season encodings, each scaled to [0, 1] per key.

    Keys with fewer than three rows have no smoothed value and are left out, unless
    ``with_short`` keeps their rows.
    """
    f = calendar.with_season(calendar.with_calendar(S.smooth_centered(daily, key)))
    known = F.col("smoothed").isNotNull()
    if with_short:
        f = f.withColumn("_days", F.count(F.lit(1)).over(S.whole(key)))
        known = known | (F.col("_days") < 3)
    f = f.where(known)
    for c in AE_FEATURES:
        f = S.minmax_scale(f, key, c, out=f"x_{c}", bounds=(f"lo_{c}", f"hi_{c}"))
    return f


def _weights_schema(key_field) -> T.StructType:
    fields = [key_field, T.StructField("n_rows", T.LongType()), T.StructField("epochs", T.IntegerType()),
              T.StructField("best_loss", T.DoubleType())]
    for k in range(LAYERS):
        fields += [T.StructField(f"w{k}", T.ArrayType(T.DoubleType())),
                   T.StructField(f"w{k}_shape", T.ArrayType(T.IntegerType())),
                   T.StructField(f"b{k}", T.ArrayType(T.DoubleType()))]
    fields += [T.StructField("lo", T.ArrayType(T.DoubleType())), T.StructField("hi", T.ArrayType(T.DoubleType()))]
    return T.StructType(fields)


def _autoencoders(series: list[pd.DataFrame], key: str, seed: int, epochs: int = 100, batch: int = 16,
                  patience: int = 10) -> Iterator[tuple[pd.DataFrame, np.ndarray, Autoencoder, dict]]:
    """Train one autoencoder per series: its rows by date, their inputs, the model and how training went."""
    series = [pdf.sort_values("date", kind="stable") for pdf in series]
    xs = [pdf[[f"x_{c}" for c in AE_FEATURES]].to_numpy(dtype=np.float64) for pdf in series]
    rngs = [key_rng(seed, pdf[key].iloc[0]) for pdf in series]
    models = [Autoencoder(len(AE_FEATURES), rng=rng) for rng in rngs]
    return zip(series, xs, models, fit_autoencoders(models, xs, rngs, epochs, batch, 1e-3, 0.1, patience))


def autoencoder_fit(daily: DataFrame, key: str = S.KEY, seed: int = SEED, epochs: int = 100,
                    batch: int = 16, patience: int = 10) -> DataFrame:
    """Train one autoencoder per key; one row per key with its weights and scaler bounds."""
    inputs = autoencoder_inputs(daily, key)
    xcols = [f"x_{c}" for c in AE_FEATURES]
    base = inputs.select(key, "date", *xcols, *[f"lo_{c}" for c in AE_FEATURES], *[f"hi_{c}" for c in AE_FEATURES])
    schema = _weights_schema(daily.schema[key])

    def fit(series: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for pdf, _, model, info in _autoencoders(series, key, seed, epochs, batch, patience):
            row = {key: pdf[key].iloc[0], "n_rows": len(pdf), "epochs": info["epochs"], "best_loss": info["best_loss"]}
            for i in range(LAYERS):
                w = model.p[f"w{i}"]
                row[f"w{i}"], row[f"w{i}_shape"], row[f"b{i}"] = w.ravel().tolist(), list(w.shape), model.p[f"b{i}"].tolist()
            row["lo"] = [float(pdf[f"lo_{c}"].iloc[0]) for c in AE_FEATURES]
            row["hi"] = [float(pdf[f"hi_{c}"].iloc[0]) for c in AE_FEATURES]
            rows.append(row)
        yield pd.DataFrame(rows)

    return fit_together(base, key, fit, schema)


def reconstruction_errors(inputs: DataFrame, weights: DataFrame, key: str = S.KEY) -> DataFrame:
    """Mean squared reconstruction error per row, from each key's stored weights."""
    xcols = [f"x_{c}" for c in AE_FEATURES]
    left = inputs.select(key, "date", *xcols)
    schema = T.StructType([inputs.schema[key], T.StructField("date", T.DateType()),
                           T.StructField("reconstruction_error", T.DoubleType())])

    def score(rows: pd.DataFrame, w: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or w.empty:
            return empty_frame([key, "date", "reconstruction_error"])
        a = rows[xcols].to_numpy(dtype=np.float64)
        x = a
        for i in range(LAYERS):
            shape = tuple(w[f"w{i}_shape"].iloc[0])
            z = x @ np.asarray(w[f"w{i}"].iloc[0]).reshape(shape) + np.asarray(w[f"b{i}"].iloc[0])
            x = np.maximum(z, 0.0) if i < LAYERS - 1 else z
        return pd.DataFrame({key: rows[key].to_numpy(), "date": rows["date"].to_numpy(),
                             "reconstruction_error": np.mean((x - a) ** 2, axis=1)})

    ship_package(left.sparkSession)
    return by_key(left, key).groupBy(key).cogroup(by_key(weights, key).groupBy(key)).applyInPandas(score, schema)


def reconstruction_anomalies(daily: DataFrame, key: str = S.KEY, share: float = 0.05, seed: int = SEED,
                             weights: DataFrame | None = None) -> DataFrame:
    """Flag rows whose reconstruction error is above the key's 95th percentile.

    With stored ``weights`` the rows are scored against them and the
    threshold is an exact window percentile. Without, each key's model is
    trained and applied in the same pass (the fit is identical to
    ``autoencoder_fit``), and the percentile is taken there too, so ``daily``
    is computed once. Either way, keys with under three days keep their rows,
    without an error or a flag.
    """
    if weights is not None:
        short = _short_series(daily, key).select(
            key, "date", *[F.lit(None).cast("double").alias(c) for c in ("reconstruction_error", "threshold")],
            F.lit(False).alias("is_anomaly"))
        errs = reconstruction_errors(autoencoder_inputs(daily, key), weights, key)
        thr = F.percentile("reconstruction_error", 1.0 - share).over(S.whole(key))
        return (errs.select(key, "date", "reconstruction_error", thr.alias("threshold"))
                    .withColumn("is_anomaly", F.col("reconstruction_error") > F.col("threshold")).unionByName(short))
    xcols = [f"x_{c}" for c in AE_FEATURES]
    base = autoencoder_inputs(daily, key, with_short=True).select(key, "date", *xcols)
    schema = T.StructType([daily.schema[key], T.StructField("date", T.DateType()),
                           T.StructField("reconstruction_error", T.DoubleType()),
                           T.StructField("threshold", T.DoubleType()), T.StructField("is_anomaly", T.BooleanType())])

    def fit_and_score(series: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in series:
            if len(pdf) < 3:
                yield pdf[[key, "date"]].assign(reconstruction_error=np.nan, threshold=np.nan, is_anomaly=False)
        long = [pdf for pdf in series if len(pdf) >= 3]
        for pdf, x, model, _ in _autoencoders(long, key, seed) if long else ():
            err = np.mean((model.reconstruct(x) - x) ** 2, axis=1)
            thr = float(np.percentile(err, 100.0 * (1.0 - share)))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "date": pdf["date"].to_numpy(),
                                "reconstruction_error": err, "threshold": thr, "is_anomaly": err > thr})

    return fit_together(base, key, fit_and_score, schema)


def _short_series(daily: DataFrame, key: str) -> DataFrame:
    """Rows of keys with fewer than three days, which have no smoothed value to fit."""
    return daily.withColumn("_days", F.count(F.lit(1)).over(S.whole(key))).where("_days < 3")


# ---- trend and seasonality -------------------------------------------------

def seasonal_forecast(daily: DataFrame, key: str = S.KEY, steps: int = HORIZON) -> DataFrame:
    """History plus ``steps`` future days of a trend-times-seasonality fit of the
    smoothed series, with an 80% interval.

    Keys with fewer than three days keep their dates, without values.
    """
    sm = S.smooth_centered(daily, key).where(F.col("smoothed").isNotNull()).select(key, "date", "smoothed")
    schema = T.StructType([daily.schema[key], T.StructField("ds", T.DateType()),
                           T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
                           T.StructField("yhat_upper", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        k = pdf[key].iloc[0]
        dates = list(pdf["date"])
        origin = dates[0]
        days = np.array([(d - origin).days for d in dates], dtype=np.float64)
        future = [dates[-1] + dt.timedelta(days=s) for s in range(1, steps + 1)]
        fdays = np.array([(d - origin).days for d in future], dtype=np.float64)
        yhat, lo, hi = fit_forecast(days, pdf["smoothed"].to_numpy(dtype=np.float64), fdays)
        return pd.DataFrame({key: [k] * len(yhat), "ds": dates + future, "yhat": yhat,
                             "yhat_lower": lo, "yhat_upper": hi})

    ship_package(sm.sparkSession)
    fitted = by_key(sm, key).groupBy(key).applyInPandas(run, schema)
    short = _short_series(daily, key)
    ahead = short.groupBy(key).agg(F.max("date").alias("_last")).select(
        key, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", steps))).alias("ds"))
    dates = short.select(key, F.col("date").alias("ds")).unionByName(ahead)
    return fitted.unionByName(dates.select(key, "ds", *[F.lit(None).cast("double").alias(c)
                                                        for c in ("yhat", "yhat_lower", "yhat_upper")]))
