"""Monthly series and robust seasonal-trend decomposition (STL).

Spark aggregates complaints to one row per (series key, month) and runs the decomposition of
each series in parallel with ``applyInPandas``. A series holds one value per month, so every
group is small and bounded by the length of the period covered, not by the data volume.

The kernel follows Cleveland, Cleveland, McRae and Terpenning (1990), "STL: A Seasonal-Trend
Decomposition Procedure Based on Loess", Journal of Official Statistics 6(1): inner loop of
cycle-subseries smoothing, low-pass filtering and trend smoothing; outer loop of bisquare
robustness weights from the remainder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StlParams:
    """STL settings: period, loess windows (odd), loess degrees and iteration counts."""

    period: int = 12
    seasonal: int = 7
    trend: int = 23
    low_pass: int = 13
    seasonal_deg: int = 1
    trend_deg: int = 1
    low_pass_deg: int = 1
    inner: int = 2
    outer: int = 15


def _odd(v: int, floor: int = 3) -> int:
    v = max(floor, int(v))
    return v + 1 if v % 2 == 0 else v


def _loess_at(y: np.ndarray, xs: float, nleft: int, nright: int, window: int, deg: int, rw: np.ndarray | None) -> float | None:
    """Local (degree 0 or 1) tricube-weighted fit at position ``xs`` over points nleft..nright (1-based)."""
    n = len(y)
    h = max(xs - nleft, nright - xs)
    if window > n:
        h += (window - n) // 2
    j = np.arange(nleft, nright + 1, dtype=float)
    r = np.abs(j - xs)
    w = np.zeros_like(j)
    near = r <= 0.999 * h
    w[near] = np.where(r[near] <= 0.001 * h, 1.0, (1.0 - (r[near] / h) ** 3) ** 3) if h > 0 else 1.0
    if rw is not None:
        w = w * rw[nleft - 1 : nright]
    total = w.sum()
    if total <= 0:
        return None
    w = w / total
    if h > 0 and deg > 0:
        a = float((w * j).sum())
        c = float((w * (j - a) ** 2).sum())
        if np.sqrt(c) > 0.001 * (n - 1):
            b = (xs - a) / c
            w = w * (b * (j - a) + 1.0)
    return float((w * y[nleft - 1 : nright]).sum())


def _loess(y: np.ndarray, window: int, deg: int, rw: np.ndarray | None) -> np.ndarray:
    """Loess smooth of ``y`` at every position (no jumping)."""
    n = len(y)
    out = np.empty(n)
    if n < 2:
        out[:] = y
        return out
    if window >= n:
        nleft, nright = 1, n
        for i in range(1, n + 1):
            v = _loess_at(y, i, nleft, nright, window, deg, rw)
            out[i - 1] = y[i - 1] if v is None else v
        return out
    half = (window + 1) // 2
    nleft, nright = 1, window
    for i in range(1, n + 1):
        if i > half and nright != n:
            nleft += 1
            nright += 1
        v = _loess_at(y, i, nleft, nright, window, deg, rw)
        out[i - 1] = y[i - 1] if v is None else v
    return out


def _cycle_subseries(y: np.ndarray, p: StlParams, ns: int, rw: np.ndarray | None) -> np.ndarray:
    """Smooth each cycle-subseries and extend it one period at both ends (length n + 2 period)."""
    n = len(y)
    out = np.zeros(n + 2 * p.period)
    for j in range(p.period):
        sub = y[j::p.period]
        k = len(sub)
        srw = rw[j::p.period] if rw is not None else None
        smooth = _loess(sub, ns, p.seasonal_deg, srw)
        left = _loess_at(sub, 0, 1, min(ns, k), ns, p.seasonal_deg, srw)
        right = _loess_at(sub, k + 1, max(1, k - ns + 1), k, ns, p.seasonal_deg, srw)
        ext = np.concatenate([[smooth[0] if left is None else left], smooth, [smooth[-1] if right is None else right]])
        out[j :: p.period][: k + 2] = ext
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[length:] - c[:-length]) / length


def _robustness(y: np.ndarray, fit: np.ndarray) -> np.ndarray:
    r = np.abs(y - fit)
    cmad = 6.0 * float(np.median(r))
    if cmad <= 0:
        return (r <= 0).astype(float)
    return np.where(r <= 0.001 * cmad, 1.0, np.where(r <= 0.999 * cmad, (1.0 - (r / cmad) ** 2) ** 2, 0.0))


def stl(y: np.ndarray, p: StlParams = StlParams()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Robust STL of ``y``: returns (trend, seasonal, remainder); they sum to ``y``."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    ns, nt, nl = _odd(p.seasonal), _odd(p.trend), _odd(p.low_pass)
    trend = np.zeros(n)
    season = np.zeros(n)
    rw: np.ndarray | None = None
    for k in range(p.outer + 1):
        for _ in range(p.inner):
            c = _cycle_subseries(y - trend, p, ns, rw)
            low = _moving_average(_moving_average(_moving_average(c, p.period), p.period), 3)
            low = _loess(low, nl, p.low_pass_deg, None)
            season = c[p.period : p.period + n] - low
            trend = _loess(y - season, nt, p.trend_deg, rw)
        if k < p.outer:
            rw = _robustness(y, trend + season)
    return trend, season, y - trend - season


def monthly_series(df: DataFrame, keys: Sequence[str], start: str, end: str | None = None, date: str = "received") -> DataFrame:
    """Rows per key and month (first day of the month) from ``start`` (and up to ``end``), with ln n."""
    month = F.trunc(F.col(date), "month").cast("date")
    cond = month >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (month <= F.lit(end).cast("date"))
    g = df.withColumn("month", month).where(F.col("month").isNotNull() & cond).groupBy(*keys, "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    return g.withColumn("log_n", F.log(F.col("n").cast("double")))


COMPONENT_FIELDS = "month date, x double, trend double, seasonal double, resid double"


def decompose(series: DataFrame, keys: Sequence[str], params: StlParams = StlParams(), min_months: int = 24) -> DataFrame:
    """STL of each key's monthly log counts; gaps are filled by straight-line interpolation.

    Series with fewer than ``min_months`` observed months are left out. Adds ``trend_count``
    (exp trend) and the seasonal and remainder effects in percent.
    """
    keys = list(keys)
    key_types = {f.name: f.dataType.simpleString() for f in series.schema.fields if f.name in keys}
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", " + COMPONENT_FIELDS

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        if len(pdf) < min_months:
            return pd.DataFrame(columns=[*keys, "month", "x", "trend", "seasonal", "resid"])
        months = pd.to_datetime(pdf["month"]).dt.to_period("M")
        full = pd.period_range(months.iloc[0], months.iloc[-1], freq="M")
        x = pd.Series(pdf["log_n"].to_numpy(dtype=float), index=months).reindex(full).interpolate(method="linear")
        trend, seasonal, resid = stl(x.to_numpy(), params)
        out = pd.DataFrame(
            {
                "month": full.to_timestamp().date,
                "x": x.to_numpy(),
                "trend": trend,
                "seasonal": seasonal,
                "resid": resid,
            }
        )
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "month", "x", "trend", "seasonal", "resid"]]

    comp = series.select(*keys, "month", "log_n").groupBy(*keys).applyInPandas(run, schema)
    return comp.withColumns(
        {
            "trend_count": F.exp("trend"),
            "seasonal_pct": (F.exp("seasonal") - 1.0) * 100.0,
            "resid_pct": (F.exp("resid") - 1.0) * 100.0,
        }
    )


def seasonal_factors(components: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of exp(seasonal) per key and calendar month, and its effect in percent."""
    g = components.groupBy(*keys, F.month("month").cast("int").alias("month")).agg(
        F.avg(F.exp("seasonal")).alias("factor")
    )
    return g.withColumn("effect_pct", (F.col("factor") - 1.0) * 100.0)


def trend_summary(components: DataFrame, factors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Growth exp(last trend - first trend) and seasonal swing (max/min factor - 1) x 100."""
    growth = components.groupBy(*keys).agg(
        F.exp(F.max_by("trend", "month") - F.min_by("trend", "month")).alias("growth")
    )
    swing = factors.groupBy(*keys).agg(((F.max("factor") / F.min("factor") - 1.0) * 100.0).alias("swing_pct"))
    return growth.join(swing, list(keys), "inner")
