"""Forecasts of made-up series: every series gets one, trends and weeks are followed."""

import datetime as dt

import numpy as np
import pytest

from sheetwise.operators.forecast import forecast

START = dt.date(2025, 1, 6)


def series(spark, **values):
    rows = [(k, START + dt.timedelta(days=i), float(v)) for k, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "k string, d date, value double")


@pytest.mark.parametrize("method", ["additive", "ets_arima", "auto"])
def test_trend_and_week_are_followed(spark, method):
    days = np.arange(150)
    truth = 100 + 0.5 * days + 20 * (days % 7 == 5)
    table = series(spark, long=truth[:140], one=[5], three=[1, 2, 3], flat=[4] * 30)
    got = forecast(table, "k", "d", method, periods=10).toPandas()
    assert got[got.kind == "forecast"].groupby("k").size().to_dict() == {"long": 10, "one": 10, "three": 10, "flat": 10}
    assert set(got[got.k == "one"].model) == {"simple"}
    long = got[got.k == "long"].sort_values("date")
    assert np.abs(long.predicted.to_numpy(float) - truth[140:]).max() < 8
    assert (long.lower <= long.predicted).all() and (long.predicted <= long.upper).all()
    assert np.allclose(got[got.k == "flat"].predicted.astype(float), 4, atol=0.5 if method != "auto" else 1.5)


def test_holidays_and_fit(spark):
    days = np.arange(120)
    off = [20, 50, 80, 125]
    table = series(spark, shop=100 - 60.0 * np.isin(days, off))
    holidays = spark.createDataFrame([("h", START + dt.timedelta(days=i)) for i in [*off, 100_000]], "holiday string, ds date")
    got = forecast(table, "k", "d", "additive", 10, holidays, with_fit=True).toPandas()
    assert (got.kind == "fit").sum() == 120
    ahead = got[got.kind == "forecast"].sort_values("date").predicted.to_numpy(float)
    assert ahead[5] < 60 and np.abs(np.delete(ahead, 5) - 100).max() < 10
