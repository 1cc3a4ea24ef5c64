"""Model properties on series built here: planted spikes, weekly patterns,
short and constant series, gradients against finite differences."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gridlens.models.neural import Adam, Autoencoder, LSTMRegressor, _Steps, fit_autoencoders
from gridlens.operators import modelling as M
from gridlens.plans.models import summaries

START = dt.date(2024, 1, 1)


def weekly(n: int, base: float = 1000.0, seed: int = 0) -> list[float]:
    """A made-up daily series with low weekends and small noise."""
    rng = np.random.default_rng(seed)
    days = [START + dt.timedelta(days=i) for i in range(n)]
    return [base * (0.5 if d.weekday() >= 5 else 1.0) * (1 + 0.02 * rng.standard_normal()) for d in days]


def frame(spark, series: dict[int, list[float]]):
    rows = [(m, START + dt.timedelta(days=i), float(v)) for m, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "meter_id bigint, date date, kwh double")


@pytest.fixture(scope="module")
def fleet(spark):
    spiky = weekly(200, seed=1)
    spiky[50] = 20000.0
    spiky[120] = -5000.0
    return frame(spark, {1: spiky, 2: weekly(160, 300.0, seed=2), 3: [7.0] * 60, 4: [5.0]})


def test_isolation_flags_planted_spikes_and_about_five_percent(fleet):
    rows = M.isolation_anomalies(fleet, 0.05).where("meter_id = 1").collect()
    flagged = {r.date for r in rows if r.is_anomaly}
    assert START + dt.timedelta(days=50) in flagged and START + dt.timedelta(days=120) in flagged
    assert 0.02 <= len(flagged) / len(rows) <= 0.08
    assert all(0 < r.score <= 1 for r in rows)


def test_isolation_does_not_depend_on_partitioning(fleet):
    a = {(r.meter_id, r.date): r.score for r in M.isolation_scored(fleet).collect()}
    b = {(r.meter_id, r.date): r.score for r in M.isolation_scored(fleet.repartition(7).sortWithinPartitions(F.rand(3))).collect()}
    assert a == b


def test_constant_and_single_row_series_flag_nothing(fleet):
    rows = M.isolation_anomalies(fleet, 0.05).where("meter_id in (3, 4)").collect()
    assert rows and not any(r.is_anomaly for r in rows)


def test_remove_outliers_keeps_about_98_percent(fleet):
    kept = M.remove_outliers(fleet, 0.02).where("meter_id = 1").collect()
    assert 0.96 * 200 <= len(kept) < 200
    assert START + dt.timedelta(days=50) not in {r.date for r in kept}


def test_top_share_threshold_is_the_exact_percentile(spark):
    df = spark.createDataFrame([(1, float(e)) for e in (1, 2, 3, 4)], "meter_id bigint, score double")
    rows = M.flag_top_share(df, 0.05).withColumn(
        "thr", F.percentile("score", 0.95).over(M.S.whole("meter_id"))).collect()
    assert math.isclose(rows[0].thr, 3.85) and [r.score for r in rows if r.is_anomaly] == [4.0]


def test_boosted_fit_is_finite_and_beats_the_deviation(fleet):
    rows = M.boosted_fit(fleet).where("meter_id = 2").collect()
    assert len(rows) == 160 - 6
    assert all(math.isfinite(r.prediction) for r in rows)
    train = [r for r in rows if r.train]
    assert len(train) == (4 * len(rows)) // 5
    mae = np.mean([abs(r.prediction - r.kwh) for r in train])
    assert mae < np.std([r.kwh for r in rows], ddof=1)


def test_boosted_forecast_beats_the_mean_on_held_out_days(spark):
    vals = weekly(400, seed=5)
    history, held = vals[:-30], vals[-30:]
    fc = M.boosted_forecast(frame(spark, {9: history, 8: weekly(20), 7: weekly(40, seed=3)}))
    rows = sorted(fc.collect(), key=lambda r: (r.meter_id, r.date))
    mine = [r for r in rows if r.meter_id == 9]
    assert [r.date for r in mine] == [START + dt.timedelta(days=370 + i) for i in range(30)]
    assert all(math.isfinite(r.kwh) for r in mine)
    err = np.mean([abs(r.kwh - h) for r, h in zip(mine, held)])
    assert err < np.mean([abs(np.mean(history) - h) for h in held])
    assert not [r for r in rows if r.meter_id == 8]
    assert len([r for r in rows if r.meter_id == 7]) == 30


def test_sequence_forecast_needs_44_rows_and_is_repeatable(spark):
    df = frame(spark, {1: weekly(43), 2: weekly(44), 3: [3.0] * 60})
    a = sorted(M.sequence_forecast(df).collect())
    b = sorted(M.sequence_forecast(df.repartition(5)).collect())
    assert a == b
    assert {r.meter_id for r in a} == {2, 3}
    two = [r for r in a if r.meter_id == 2]
    assert len(two) == 30 and all(math.isfinite(r.kwh) and r.source == "LSTM" for r in two)
    assert all(r.kwh == 3.0 for r in a if r.meter_id == 3)


def test_reconstruction_flags_about_five_percent(fleet):
    rows = M.reconstruction_anomalies(fleet).where("meter_id = 2").collect()
    assert len(rows) == 160
    share = sum(r.is_anomaly for r in rows) / len(rows)
    assert 0.02 <= share <= 0.08
    assert all(r.reconstruction_error >= 0 for r in rows)


def test_seasonal_forecast_interval_covers_about_80_percent(fleet):
    rows = M.seasonal_forecast(fleet).where("meter_id = 2").collect()
    assert len(rows) == 160 + 30
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    smoothed = {r.date: r.smoothed for r in M.S.smooth_centered(fleet.where("meter_id = 2")).collect()}
    inside = [r.yhat_lower <= smoothed[r.ds] <= r.yhat_upper for r in rows if r.ds in smoothed]
    assert 0.7 <= np.mean(inside) <= 0.9
    weekend = np.mean([r.yhat for r in rows if r.ds.weekday() >= 5])
    weekday = np.mean([r.yhat for r in rows if r.ds.weekday() < 5])
    assert weekend < weekday


def _numeric_grad(f, p, eps=1e-6):
    g = np.zeros_like(p)
    for i in np.ndindex(p.shape):
        old = p[i]
        p[i] = old + eps
        up = f()
        p[i] = old - eps
        down = f()
        p[i] = old
        g[i] = (up - down) / (2 * eps)
    return g


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    m = LSTMRegressor(units=3, rng=rng)
    x, y = rng.random((4, 5)), rng.random(4)
    grads = m._grads(x, y)
    loss = lambda: float(np.mean((m.predict(x) - y) ** 2))
    for k in ("wx", "wh", "b", "wy"):
        assert np.allclose(grads[k], _numeric_grad(loss, m.p[k]), atol=1e-6)


def test_autoencoder_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    m = Autoencoder(4, hidden=5, code=2, rng=rng)
    x = rng.random((6, 4))
    grads = m._grads(x)
    for k in ("w0", "b1", "w3"):
        assert np.allclose(grads[k], _numeric_grad(lambda: m.loss(x), m.p[k]), atol=1e-6)


def test_reconstruction_with_stored_weights_equals_one_pass(fleet):
    one = {(r.meter_id, r.date): (r.reconstruction_error, r.is_anomaly)
           for r in M.reconstruction_anomalies(fleet).collect()}
    stored = M.autoencoder_fit(fleet)
    two = {(r.meter_id, r.date): (r.reconstruction_error, r.is_anomaly)
           for r in M.reconstruction_anomalies(fleet, weights=stored).collect()}
    assert one.keys() == two.keys()
    for k, (error, flag) in one.items():
        # Keys with under three days have no error in either way.
        assert flag == two[k][1] and (error is None) == (two[k][0] is None)
        assert error is None or math.isclose(error, two[k][0], rel_tol=1e-9, abs_tol=1e-12)


def test_fit_pass_flags_equal_standalone_isolation(fleet):
    both = {(r.meter_id, r.date): r.is_anomaly for r in M.boosted_fit(fleet, flag_share=0.05).collect()}
    kept = M.boosted_fit(fleet).select("meter_id", "date", "kwh")
    alone = {(r.meter_id, r.date): r.is_anomaly for r in M.isolation_anomalies(kept, 0.05).collect()}
    assert both == alone


def test_fitted_tail_total_is_close_to_the_actual_tail(fleet):
    fitted = M.boosted_fit(fleet).where("meter_id = 2")
    tail = M.fitted_tail_total(fitted).first()
    last = sorted(fitted.collect(), key=lambda r: r.date)[-30:]
    actual = sum(r.kwh for r in last)
    assert tail.n_rows == 30 and abs(tail.fitted_total - actual) <= 0.2 * abs(actual)


def test_many_series_reach_one_call(spark):
    """Every series arrives whole and once, also where frames cut it, and not one at a time."""
    df = spark.range(3000).select((F.col("id") % 100).alias("k"), F.col("id").alias("v")).unionByName(
        spark.range(5).select(F.lit(None).cast("long").alias("k"), F.col("id").alias("v")))

    def run(series):
        for s in series:
            yield pd.DataFrame({"k": s["k"].iloc[:1], "n": [len(s)], "together": [len(series)]})

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = M.fit_together(df, "k", run, "k long, n long, together long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.k: r.n for r in rows} == {**{k: 30 for k in range(100)}, None: 5} and len(rows) == 101
    assert max(r.together for r in rows) > 1


def test_autoencoders_trained_side_by_side_are_those_trained_alone():
    """Series of other lengths, without held-out rows or stopped early change nothing for their neighbours."""
    rngs = lambda: [np.random.default_rng(i) for i in range(4)]
    xs = [rng.random((n, 5)) for rng, n in zip(rngs(), (70, 3, 120, 33))]
    together = [Autoencoder(5, rng=rng) for rng in rngs()]
    infos = fit_autoencoders(together, xs, rngs(), epochs=30, lr=0.05, patience=2)
    assert len({info["epochs"] for info in infos}) > 1
    for x, model, info, start, rng in zip(xs, together, infos, rngs(), rngs()):
        alone = Autoencoder(5, rng=start)
        assert alone.fit(x, epochs=30, lr=0.05, patience=2, rng=rng)["epochs"] == info["epochs"]
        assert np.allclose(alone.reconstruct(x), model.reconstruct(x)) and np.isclose(model.loss(x[-(len(x) // 10):]), info["best_loss"])


def test_shared_training_buffers_keep_nothing_from_other_steps():
    """Models that share buffers, and of which one pauses, end where a plain Adam takes each of them."""
    rng = np.random.default_rng(3)
    models = [Autoencoder(4, hidden=5, code=2, rng=rng) for _ in range(2)]
    x = rng.random((2, 3, 6, 4))
    steps = _Steps(np.stack([np.concatenate([v.ravel() for v in m.p.values()]) for m in models]),
                   [v.shape for v in models[0].p.values() if v.ndim == 2], 6)
    for rows, together in zip(x.swapaxes(0, 1), (2, 1, 2)):
        steps.use(together)
        with_ones = np.concatenate([rows, np.ones((2, 6, 1))], axis=2)[:together]
        steps.gradients(with_ones, np.full((together, 6, 1), 2.0 / 24))
        steps.update(0.01)
    for model, batches, line in zip(models, (x[0], x[1][[0, 2]]), steps.flat):
        plain = Adam(model.p, 0.01)
        for rows in batches:
            plain.step(model._grads(rows))
        assert np.allclose(line, plain.flat, rtol=1e-10, atol=1e-12)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def costly(daily):
    """The same series from a step that a plan shows each time it runs."""
    return daily.mapInPandas(lambda frames: frames, daily.schema)


def test_reconstruction_computes_the_daily_series_once(fleet):
    """The model is one such step, the daily series the other; short series keep their rows."""
    flags = M.reconstruction_anomalies(costly(fleet))
    assert plan_of(flags).count("MapInPandas") == 2
    assert [(r.reconstruction_error, r.threshold, r.is_anomaly) for r in flags.where("meter_id = 4").collect()] == [(None, None, False)]


def test_summaries_compute_the_daily_series_once(fleet):
    """Only the boosted fit is left to run; the series itself is read from its checkpoint."""
    assert plan_of(summaries(costly(fleet))).count("MapInPandas") == 1
