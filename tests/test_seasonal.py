"""STL recovers a planted trend and season; a spike lands in the remainder."""

import datetime as dt

import numpy as np

from complaintlens.operators import seasonal as ss


def planted(n=96, spike_at=40):
    t = np.arange(n)
    trend = 3.0 + 0.02 * t
    season = 0.2 * np.sin(2 * np.pi * t / 12)
    noise = np.random.default_rng(7).normal(0, 0.01, n)
    y = trend + season + noise
    y[spike_at] += 1.5
    return y, trend, season


def test_kernel_recovers_components():
    y, trend, season = planted()
    tr, se, re = ss.stl(y)
    assert np.allclose(tr + se + re, y)
    assert np.max(np.abs(se - season)) < 0.05
    assert np.max(np.abs(tr - trend)) < 0.05
    assert re[40] > 1.2 and np.median(np.abs(re)) < 0.03


def test_decompose_per_key_with_gaps(spark):
    y, _, _ = planted()
    months = [dt.date(2013 + i // 12, i % 12 + 1, 1) for i in range(len(y))]
    rows = [("k", m, int(round(np.exp(v))), float(v)) for m, v in zip(months, y) if m != dt.date(2015, 6, 1)]
    rows += [("short", months[i], 5, float(np.log(5))) for i in range(10)]
    series = spark.createDataFrame(rows, "key string, month date, n bigint, log_n double")
    comp = ss.decompose(series, ["key"]).collect()
    assert {r.key for r in comp} == {"k"} and len(comp) == len(y)
    gap = [r for r in comp if r.month == dt.date(2015, 6, 1)][0]
    assert abs(gap.trend + gap.seasonal + gap.resid - gap.x) < 1e-9
    f = ss.seasonal_factors(ss.decompose(series, ["key"]), ["key"])
    assert f.count() == 12
