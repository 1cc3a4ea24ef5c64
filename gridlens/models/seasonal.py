"""Trend times seasonality: a piecewise-linear trend with changepoints,
multiplied by yearly and weekly Fourier seasonality, fitted by penalised
least squares, with an interval from in-sample residual quantiles."""

from __future__ import annotations

import numpy as np

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        a = 2.0 * np.pi * k * days / period
        cols += [np.sin(a), np.cos(a)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ y)


def fit_forecast(days: np.ndarray, y: np.ndarray, future_days: np.ndarray, n_changepoints: int = 25,
                 changepoint_range: float = 0.8, changepoint_prior: float = 0.05, yearly_order: int = 10,
                 weekly_order: int = 3, interval: float = 0.8):
    """Fit on (days, y) and return (yhat, lower, upper) for history then future days."""
    days = np.asarray(days, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    scale = max(np.abs(y).max(), 1e-12)
    ys = y / scale
    k = min(n_changepoints, max(len(days) - 2, 0))
    cps = days[np.linspace(0, int((len(days) - 1) * changepoint_range), k + 1).astype(int)[1:]] if k else np.zeros(0)

    def trend_design(d):
        t = (d - t0) / span
        hinge = [np.maximum(t - (c - t0) / span, 0.0) for c in cps]
        return np.column_stack([np.ones_like(t), t] + hinge)

    def season_design(d):
        return np.hstack([fourier(d, YEAR_DAYS, yearly_order), fourier(d, WEEK_DAYS, weekly_order)])

    xt, xs = trend_design(days), season_design(days)
    pen_t = np.r_[1e-6, 1e-6, np.full(len(cps), 1.0 / (2 * changepoint_prior ** 2))]
    pen_s = np.full(xs.shape[1], 1.0 / (2 * 10.0 ** 2)) + 1e-3
    beta_t = _ridge(xt, ys, pen_t)
    beta_s = np.zeros(xs.shape[1])
    for _ in range(3):
        trend = xt @ beta_t
        safe = np.where(np.abs(trend) > 1e-6, trend, np.nan)
        rel = ys / safe - 1.0
        ok = np.isfinite(rel)
        if ok.sum() > xs.shape[1]:
            beta_s = _ridge(xs[ok], rel[ok], pen_s)
        factor = 1.0 + xs @ beta_s
        beta_t = _ridge(xt * factor[:, None], ys, pen_t)
    fit = (xt @ beta_t) * (1.0 + xs @ beta_s) * scale
    resid = y - fit
    lo_q, hi_q = np.quantile(resid, [(1 - interval) / 2, (1 + interval) / 2]) if len(resid) else (0.0, 0.0)
    all_days = np.r_[days, np.asarray(future_days, dtype=np.float64)]
    yhat = (trend_design(all_days) @ beta_t) * (1.0 + season_design(all_days) @ beta_s) * scale
    return yhat, yhat + min(lo_q, 0.0), yhat + max(hi_q, 0.0)
