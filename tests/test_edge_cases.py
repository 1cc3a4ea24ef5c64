"""Worked edge cases on rows built here, and window operators against pandas."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.functions import labels, tariff
from gridlens.functions.numbers import parse_decimal
from gridlens.operators import forecasts
from gridlens.operators import series as S
from gridlens.sources import images

START = dt.date(2024, 1, 1)


def daily_frame(spark, values, meter=1, gaps=False):
    days = [START + dt.timedelta(days=(3 * i if gaps else i)) for i in range(len(values))]
    rows = [(meter, d, None if v is None else float(v)) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "meter_id bigint, date date, kwh double")


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_progressive_tariff_examples(spark):
    xs = [-1.0, 0.0, 50.0, 100.0, 200.0, 300.0, 500.0, 1000.0, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    t = tariff.progressive_tariff(F.col("x"))
    got = {r.x: (r.net, r.vat, r.gross) for r in df.select("x", t["net"].alias("net"), t["vat"].alias("vat"),
                                                             t["gross"].alias("gross")).collect()}
    for x, net in zip(xs[:8], [0, 0, 6.10, 13.75, 32.65, 54.45, 103.45, 242.95]):
        assert math.isclose(got[x][0], net, abs_tol=1e-9)
    assert math.isclose(got[1000.0][1], 46.1605, abs_tol=1e-9) and math.isclose(got[1000.0][2], 289.1105, abs_tol=1e-9)
    assert got[None] == (None, None, None)
    assert df.select(tariff.flat_cost(F.lit(1000.0)).alias("c")).first().c == 150.0


def test_bands_and_labels(spark):
    df = spark.createDataFrame([(500.0,), (1000.0,), (1000.01,)], "r double")
    assert [r.b for r in df.select(labels.consumption_band(F.col("r")).alias("b")).collect()] == ["normal", "high", "peak"]
    s = spark.createDataFrame([(0.5, False), (0.8, False), (None, True)], "p double, failed boolean")
    d = labels.defect_label(F.col("p"), F.col("failed"))
    rows = s.select(d["label"].alias("l"), d["confidence"].alias("c")).collect()
    assert [(r.l, r.c) for r in rows] == [("anomaly", 0.5), ("Good", 0.8), ("Error", 0.0)]


def test_accuracy_deviation_precision_example(spark):
    rows = [(1, START, 100.0, 0.0, 90.0, 0.0, True, True, False),
            (1, START + dt.timedelta(days=1), 100.0, 0.0, 350.0, 0.0, True, True, False)]
    al = spark.createDataFrame(rows, "meter_id bigint, date date, actual_kwh double, predicted_kwh double, "
                                     "boosted_kwh double, lstm_kwh double, has_actual boolean, "
                                     "has_boosted boolean, has_lstm boolean")
    m = forecasts.accuracy_metrics(al).first()
    assert (m.accuracy_pct, m.deviation_kwh, m.precision_pct) == (0.0, 130.0, 45.0)


def test_smoothing_and_filling_examples(spark):
    assert col(S.smooth_centered(daily_frame(spark, [1, 2, 6, 10])), "smoothed") == [3, 3, 6, 6]
    assert col(S.smooth_centered(daily_frame(spark, [1, 2])), "smoothed") == [None, None]
    df = daily_frame(spark, [None, 1, None, 5, None])
    filled = df.withColumn("f", S.back_then_forward_fill(F.col("kwh")))
    assert col(filled, "f") == [1, 1, 5, 5, 5]


def test_rolling_mean_and_warmup_example(spark):
    df = daily_frame(spark, range(1, 9))
    assert col(S.rolling_mean(df, (7,)), "mean_7") == [None] * 6 + [4.0, 5.0]
    kept = S.drop_warmup(df).where("feature_set = 'short'")
    assert col(kept, "kwh") == [7.0, 8.0]


def test_minmax_of_constant_series_is_zero(spark):
    assert set(col(S.minmax_scale(daily_frame(spark, [4, 4, 4])), "scaled")) == {0.0}


@pytest.mark.parametrize("gaps", [False, True])
def test_window_operators_match_pandas(spark, gaps):
    rng = np.random.default_rng(3)
    vals = list(np.round(rng.normal(100, 20, 60), 3))
    df = daily_frame(spark, vals, gaps=gaps)
    s = pd.Series(vals, dtype=float)
    got = S.lag_diff(S.rolling_mean(df, (7, 30))).orderBy("date").toPandas()
    assert np.allclose(got["mean_7"], s.rolling(7).mean(), equal_nan=True)
    assert np.allclose(got["mean_30"], s.rolling(30).mean(), equal_nan=True)
    assert np.allclose(got["lag_1"], s.shift(1), equal_nan=True)
    assert np.allclose(got["diff_1"], s.diff(), equal_nan=True)
    sm = S.smooth_centered(df).orderBy("date").toPandas()["smoothed"]
    assert np.allclose(sm, s.rolling(3, center=True).mean().bfill().ffill())
    seq = S.sliding_sequences(df, 14).orderBy("date").toPandas()
    assert len(seq) == 60 - 14 and list(seq["window"].iloc[0]) == vals[:14] and seq["target"].iloc[0] == vals[14]
    split = S.chronological_split(df).orderBy("date").toPandas()
    assert split["train_80"].sum() == 48 and split["train_90"].sum() == 54 and not split["train_80"].iloc[-1]


def test_percentile_flag_example(spark):
    from gridlens.operators.modelling import flag_top_share
    df = spark.createDataFrame([(1, float(e)) for e in (1, 2, 3, 4)], "meter_id bigint, score double")
    assert [r.score for r in flag_top_share(df, 0.05).collect() if r.is_anomaly] == [4.0]


def test_image_size_limit(spark):
    rows = [("a", "image/png", 10 * 1024 * 1024), ("b", "image/png", 10 * 1024 * 1024 + 1),
            ("c", " IMAGE/JPG ", 1), ("d", "text/plain", 1), ("e", None, 1)]
    df = spark.createDataFrame(rows, "path string, content_type string, length bigint")
    got = {r.path: (r.accepted, r.reason) for r in images.check_images(df).collect()}
    assert got == {"a": (True, None), "b": (False, "too_large"), "c": (True, None),
                   "d": (False, "bad_type"), "e": (False, "bad_type")}


def test_number_parsing(spark):
    # Made-up dirty cells: placeholder, empty, NaN, comma decimal, padding, overflow.
    cells = ["1.5", "?", "", "NaN", "1,5", " -2e3 ", "inf", "1e999", ".5", "5.", None, "1d"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(parse_decimal(F.col("c")).alias("v")).collect()]
    assert got == [1.5, None, None, None, None, -2000.0, None, None, 0.5, 5.0, None, None]


def test_dedupe_keeps_first_boosted_row_only(spark):
    rows = [(1, 7, START, 10.0, "XGBoost", dt.datetime(2025, 1, 1)),
            (2, 7, START, 11.0, "XGBoost", dt.datetime(2025, 1, 2)),
            (3, 7, START, 12.0, "LSTM", dt.datetime(2025, 1, 1)),
            (4, 7, START, 13.0, "LSTM", dt.datetime(2025, 1, 2)),
            (5, 7, None, 14.0, "XGBoost", dt.datetime(2025, 1, 3)),
            (6, 7, None, 15.0, "XGBoost", dt.datetime(2025, 1, 4))]
    df = spark.createDataFrame(rows, "row_id bigint, meter_id bigint, date date, total_active_pow double, "
                                     "source string, written_at timestamp_ntz")
    assert sorted(r.row_id for r in forecasts.dedupe_forecasts(df).collect()) == [1, 3, 4, 5, 6]
    rep = forecasts.dedupe_report(df).first()
    assert (rep.removed, rep.remaining) == (1, 3)
