"""Trend buckets, histogram bins, ranking ties and profitability on built rows,
checked against pandas resampling and plain Python."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from sheetwise.operators import analyses as A


@pytest.mark.parametrize("days,rule,freq", [(30, "D", "day"), (100, "W-SUN", "week"), (400, "ME", "month"), (800, "QE", "quarter")])
def test_trend_matches_pandas_resample(spark, days, rule, freq):
    rng = np.random.default_rng(days)
    d0 = dt.date(2024, 1, 3)
    dates = [d0] + [d0 + dt.timedelta(days=int(x)) for x in rng.integers(0, days, 40)] + [d0 + dt.timedelta(days=days)]
    vals = rng.integers(1, 100, len(dates))
    pdf = pd.DataFrame({"d": dates, "v": vals})
    got = A.trend(spark.createDataFrame(pdf), "v", "d").toPandas()
    ref = pdf.assign(d=pd.to_datetime(pdf.d)).set_index("d").v.resample(rule).sum()
    assert set(got.freq) == {freq}
    assert [b for b in got.sort_values("bucket").bucket] == [x.date() for x in ref.index]
    assert list(got.sort_values("bucket").value) == list(ref.values)


def test_histogram_edges(spark):
    vals = [0.0, 0.1, 0.2, 0.3, 3.0, 2.9999999, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = A.histogram(df, "x", 30).orderBy("bin").toPandas()
    assert len(got) == 30 and got["count"].sum() == 6
    lo, w = 0.0, 3.0 / 30
    want = [0] * 30
    for x in vals:
        if x is not None:
            b = next((b for b in range(1, 31) if lo + (b - 1) * w <= x < lo + b * w), 30)
            want[b - 1] += 1
    assert list(got["count"]) == want
    one = A.histogram(spark.createDataFrame([(5.0,), (5.0,)], "x double"), "x", 30).collect()
    assert [tuple(r) for r in one] == [(1, 5.0, 5.0, 2)]


def test_rank_ties_and_profitability(spark):
    rows = [("b", 5, 1), ("a", 5, 2), ("c", 1, 1), ("d", None, 3), (None, 9, 0), ("e", 0, 0)]
    df = spark.createDataFrame(rows, "p string, rev long, cost long")
    top = [tuple(r) for r in A.rank_by(df, "rev", "p", 2).collect()]
    assert top == [(1, "a", 5), (2, "b", 5)]
    low = [tuple(r) for r in A.rank_by(df, "rev", "p", 2, "asc").collect()]
    assert low == [(1, "e", 0), (2, "c", 1)]
    prof = {r["p"]: r for r in A.profitability(df, "rev", "cost", "p").collect()}
    assert prof["e"]["margin_pct"] is None and prof["d"]["total_revenue"] == 0 and prof["a"]["margin_pct"] == 60.0
    overall = A.profitability(df.where("p = 'e'"), "rev", "cost", None, zero_margin="zero").first()
    assert overall["margin_pct"] == 0.0
