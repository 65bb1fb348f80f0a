"""Per-series forecasting models run as grouped pandas functions (one call per series).

* ``simple``: recent average and trend (the same rule as the native simple forecast).
* ``additive``: least-squares fit of a piecewise-linear trend with ridge-penalised
  changepoints, weekly and yearly Fourier terms and holiday indicators; the interval is
  the fit +/- z * residual std (z = 1.2816 for 80 %).
* ``ets_arima``: additive Holt-Winters with a 7-day season (smoothing constants chosen
  on a grid, all candidates run together as numpy vectors) against autoregressive
  models AR(1..7); the lower AIC wins. Bands widen with the horizon.
* ``auto``: routes by series length (< 3 simple, < 10 ETS/AR, else additive).

Every series gets a forecast: where a model needs more days than there are, the simple one
takes its place, and the column ``model`` says so.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z80 = 1.2816
OUT_SCHEMA = "model string, kind string, date date, predicted double, lower double, upper double"


def simple_np(y: np.ndarray, periods: int):
    n = len(y)
    m = min(3, n)
    sma = y[-m:].mean()
    slope = (y[-1] - y[-3]) / 2 if n >= 3 else 0.0
    std = y.std(ddof=1) if n > 1 else abs(y[-1]) * 0.1
    i = np.arange(1, periods + 1)
    pred = sma * (1 + 0.02 * i) if slope > 0 else sma * (1 - 0.01 * i)
    return pred, pred - 1.5 * std, pred + 1.5 * std, None


def _design(days: np.ndarray, span: float, changepoints: np.ndarray, holiday_days: np.ndarray):
    t = days / span
    cols = [np.ones_like(t), t]
    cols += [np.maximum(0.0, t - c) for c in changepoints]
    for k in range(1, 4):
        cols += [np.sin(2 * np.pi * k * days / 7.0), np.cos(2 * np.pi * k * days / 7.0)]
    for k in range(1, 11):
        cols += [np.sin(2 * np.pi * k * days / 365.25), np.cos(2 * np.pi * k * days / 365.25)]
    if holiday_days.size:
        cols.append(np.isin(days, holiday_days).astype(float))
    return np.column_stack(cols), 2, 2 + len(changepoints)


def additive_np(y: np.ndarray, start: dt.date, periods: int, holidays: list[dt.date]):
    n = len(y)
    if n < 5:
        raise ValueError("too short for the additive model")
    scale = max(np.abs(y).max(), 1.0)
    yy = y / scale
    days = np.arange(n, dtype=float)
    span = max(n - 1, 1)
    n_cp = min(25, max(0, n // 10))
    changepoints = np.linspace(0, 0.8, n_cp + 2)[1:-1] if n_cp else np.array([])
    hol = np.array([(h - start).days for h in holidays], dtype=float)
    x, cp_lo, cp_hi = _design(days, span, changepoints, hol)
    # Seasons are always in the model; the fewer of them the series covers, the closer to 0
    # their terms are held.
    penalty = np.full(x.shape[1], 1e-3)
    penalty[cp_hi : cp_hi + 6] = 1e-3 + (14 / n) ** 2
    penalty[cp_hi + 6 : cp_hi + 26] = 1e-3 + (730 / n) ** 2
    penalty[:2] = 0.0
    penalty[cp_lo:cp_hi] = 1.0 / 0.05  # changepoint prior scale
    a = x.T @ x + np.diag(penalty)
    beta = np.linalg.solve(a, x.T @ yy)
    fit = x @ beta
    # The ridge leaves fewer free parameters than columns.
    free = np.trace(np.linalg.solve(a, x.T @ x))
    sigma = np.sqrt(((yy - fit) ** 2).sum() / max(n - free, 1.0))
    fdays = np.arange(n, n + periods, dtype=float)
    xf, _, _ = _design(fdays, span, changepoints, hol)
    pred = xf @ beta
    return pred * scale, (pred - Z80 * sigma) * scale, (pred + Z80 * sigma) * scale, fit * scale


def holt_winters_np(y: np.ndarray, periods: int, season: int = 7):
    grid = np.array(list(itertools.product([0.2, 0.5, 0.8], [0.05, 0.2], [0.1, 0.3])))
    a, b, g = grid[:, 0], grid[:, 1], grid[:, 2]
    m = len(grid)
    level = np.full(m, y[:season].mean())
    trend = np.full(m, (y[season:2 * season].mean() - y[:season].mean()) / season if len(y) >= 2 * season else 0.0)
    seas = np.tile(y[:season] - y[:season].mean(), (m, 1))
    sse = np.zeros(m)
    for t in range(len(y)):
        s = seas[:, t % season]
        pred = level + trend + s
        err = y[t] - pred
        if t >= season:  # the first season has set the start values
            sse += err * err
        new_level = a * (y[t] - s) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        seas[:, t % season] = g * (y[t] - new_level) + (1 - g) * s
        level = new_level
    best = int(np.argmin(sse))
    n = len(y)
    scored = n - season
    sigma = np.sqrt(sse[best] / max(scored - 1, 1))
    h = np.arange(1, periods + 1)
    pred = level[best] + h * trend[best] + seas[best, (n + h - 1) % season]
    # The season's start values come from days that are not scored.
    aic = scored * np.log(max(sse[best] / scored, 1e-12)) + 2 * 3
    return pred, sigma * np.sqrt(h), aic


def ar_np(y: np.ndarray, periods: int, max_p: int = 7):
    best = None
    n = len(y)
    first = min(max_p, n // 2)  # all orders are scored on the days from here on
    for p in range(1, first + 1):
        x = np.column_stack([np.ones(n - first)] + [y[first - j - 1 : n - j - 1] for j in range(p)])
        target = y[first:]
        coef, *_ = np.linalg.lstsq(x, target, rcond=None)
        resid = target - x @ coef
        s2 = max((resid ** 2).mean(), 1e-12)
        aic = len(target) * np.log(s2) + 2 * (p + 1)
        if best is None or aic < best[0]:
            best = (aic, p, coef, np.sqrt(s2))
    if best is None:
        raise ValueError("too short for an autoregressive model")
    aic, p, coef, sigma = best
    hist = list(y)
    out = []
    for _ in range(periods):
        nxt = coef[0] + sum(coef[j + 1] * hist[-j - 1] for j in range(p))
        hist.append(nxt)
        out.append(nxt)
    h = np.arange(1, periods + 1)
    return np.array(out), sigma * np.sqrt(h), aic


def ets_arima_np(y: np.ndarray, periods: int):
    if len(y) < 5:
        raise ValueError("too short for ETS/AR models")
    cands = []
    if len(y) >= 14:
        p, w, aic = holt_winters_np(y, periods)
        cands.append((aic, "holt_winters", p, w))
    p, w, aic = ar_np(y, periods)
    cands.append((aic, "ar", p, w))
    aic, name, pred, width = min(cands, key=lambda c: c[0])
    return name, pred, pred - Z80 * width, pred + Z80 * width


def forecast_series(pdf: pd.DataFrame, method: str, periods: int, holidays: list[dt.date], with_fit: bool) -> pd.DataFrame:
    """Forecast one gap-filled daily series (columns ``date``, ``value``)."""
    pdf = pdf.sort_values("date")
    y = pdf["value"].to_numpy(dtype=float)
    start = pdf["date"].iloc[0]
    last = pdf["date"].iloc[-1]
    n = len(y)
    chosen = method
    if method == "auto":
        chosen = "simple" if n < 3 else ("ets_arima" if n < 10 else "additive")
    fit = None
    try:
        if chosen == "additive":
            pred, lo, hi, fit = additive_np(y, start, periods, holidays)
            model = "additive"
        elif chosen == "ets_arima":
            model, pred, lo, hi = ets_arima_np(y, periods)
        else:
            pred, lo, hi, _ = simple_np(y, periods)
            model = "simple"
    except (ValueError, np.linalg.LinAlgError):
        pred, lo, hi, _ = simple_np(y, periods)
        model = "simple"
    dates = [last + dt.timedelta(days=int(i)) for i in range(1, periods + 1)]
    out = pd.DataFrame({"model": model, "kind": "forecast", "date": dates, "predicted": pred, "lower": lo, "upper": hi})
    if with_fit and fit is not None:
        hist = pd.DataFrame({"model": model, "kind": "fit", "date": pdf["date"].to_numpy(), "predicted": fit, "lower": np.nan, "upper": np.nan})
        out = pd.concat([hist, out], ignore_index=True)
    return out


def holiday_dates(series: DataFrame, date: str, periods: int, holidays: DataFrame) -> list[dt.date]:
    """Holidays within the series and their forecasts: at most one date for each day covered."""
    first, last = series.agg(F.min(date), F.max(date)).first()
    if first is None:
        return []
    day = F.col("ds").cast("date")
    return [r[0] for r in holidays.where(day.between(first, last + dt.timedelta(days=periods))).select(day).distinct().collect()]


def forecast(series: DataFrame, key: str, date: str, method: str = "auto", periods: int = 30,
             holidays: DataFrame | None = None, with_fit: bool = False) -> DataFrame:
    """Per-series forecasts of a gap-filled daily series table (``key``, ``date``, ``value``)."""
    hol = [] if holidays is None else holiday_dates(series, date, periods, holidays)
    key_type = dict(series.dtypes)[key]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        out = forecast_series(group.rename(columns={date: "date"})[["date", "value"]], method, periods, hol, with_fit)
        out.insert(0, key, group[key].iloc[0])
        return out

    # An explicit number of tasks: the fits take long for their few rows.
    n = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = series.select(key, date, F.col("value").cast("double").alias("value")).repartition(n, key)
    return rows.groupBy(key).applyInPandas(run, f"{key} {key_type}, {OUT_SCHEMA}")
