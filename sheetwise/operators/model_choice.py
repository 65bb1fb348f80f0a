"""Choice of a forecasting method for each series by its errors on the series' own past."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.operators.forecast import Z80, additive_np, ets_arima_np, holiday_dates, simple_np

SEASON = 7
TEST_DAYS = 7
CUTOFFS = (7, 14, 21, 28)  # days before the last one
MIN_TRAINING_DAYS = 3


def _simple(y, start, periods, holidays):
    return tuple(np.round(part, 2) for part in simple_np(y, periods)[:3])


def _seasonal_naive(y, start, periods, holidays):
    if len(y) < SEASON:
        raise ValueError("shorter than a season")
    pred = np.resize(y[-SEASON:], periods)
    change = y[SEASON:] - y[:-SEASON]
    width = Z80 * np.sqrt((change**2).mean() if len(change) else 0.0) * np.sqrt(np.arange(periods) // SEASON + 1)
    return pred, pred - width, pred + width


def _additive(y, start, periods, holidays):
    return additive_np(y, start, periods, holidays)[:3]


def _ets_arima(y, start, periods, holidays):
    return ets_arima_np(y, periods)[1:]


METHODS = {"simple": _simple, "seasonal_naive": _seasonal_naive, "additive": _additive, "ets_arima": _ets_arima}


def past_errors(y: np.ndarray, start: dt.date, holidays: list[dt.date]) -> dict[str, float]:
    """Root mean squared error of each method over the days after all cut-offs; a method that
    can't forecast at some cut-off has none."""
    ends = [len(y) - days for days in CUTOFFS if len(y) - days >= MIN_TRAINING_DAYS]
    errors = {}
    for name, method in METHODS.items() if ends else ():
        try:
            misses = [method(y[:end], start, TEST_DAYS, holidays)[0] - y[end : end + TEST_DAYS] for end in ends]
        except (ValueError, np.linalg.LinAlgError):
            continue
        error = float(np.sqrt(np.mean(np.square(misses))))
        if np.isfinite(error):
            errors[name] = error
    return errors


def choose_and_forecast(series: DataFrame, key: str, date: str, periods: int, holidays: DataFrame) -> DataFrame:
    """Forecast each gap-filled daily series (``key``, ``date``, ``value``) by the method with the
    smallest error on its past; ``errors`` has the error of every method.

    Series too short for any test take the simple method. A task holds one series at a time,
    which has one row a day.
    """
    days = holiday_dates(series, date, periods, holidays)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(date)
        y, start, last = group["value"].to_numpy(dtype=float), group[date].iloc[0], group[date].iloc[-1]
        errors = past_errors(y, start, days)
        # The whole series is longer than its training parts, so the chosen method can forecast it.
        name = min(errors, key=errors.get, default="simple")
        pred, lower, upper = METHODS[name](y, start, periods, days)
        return pd.DataFrame({
            key: group[key].iloc[0],
            "date": [last + dt.timedelta(days=i) for i in range(1, periods + 1)],
            "method": name, "rmse": errors.get(name), "predicted": pred,
            "lower": np.minimum(lower, pred), "upper": np.maximum(upper, pred),
            "errors": [errors] * periods,
        })

    kind = dict(series.dtypes)[key]
    columns = f"{key} {kind}, date date, method string, rmse double, predicted double, lower double, upper double, errors map<string, double>"
    # An explicit number of tasks: the fits take long for their few rows.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = series.select(key, date, F.col("value").cast("double").alias("value")).repartition(tasks, key)
    return rows.groupBy(key).applyInPandas(run, columns)
