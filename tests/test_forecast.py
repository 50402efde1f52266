"""Forecast recurrences against brute-force pandas, on small series built here (with odd rows)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockpulse.functions.calendar import with_day_labels
from stockpulse.operators import forecast, smoothing


def _daily(spark, rows):
    df = spark.createDataFrame(rows, "date string, sku_code bigint, temp_category string, daily_boxes double")
    df = df.withColumn("date", F.to_date("date"))
    return with_day_labels(df).withColumns({"daily_pieces": F.lit(0.0), "daily_qty": F.lit(0.0), "daily_pallets": F.lit(0.0)})


ROWS = [
    ("2024-01-01", 1, "냉장", 4.0),
    ("2024-01-01", 1, "상온", 6.0),  # two zones on one day
    ("2024-01-02", 1, "냉장", 0.0),
    ("2024-01-05", 1, "냉장", -2.0),  # a return
    ("2024-01-09", 1, "냉장", 10.0),
    ("2024-01-03", 2, "냉동", 0.0),
    ("2024-01-04", 2, "냉동", 0.0),
    ("2024-01-08", 2, "냉동", 7.0),
    ("2024-01-02", 3, "냉동", 5.0),  # a one-row series
]


def _series(sku):
    rows = sorted([r for r in ROWS if r[1] == sku], key=lambda r: (r[0], r[2]))
    return [r[3] for r in rows]


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_exp_smoothing_matches_pandas_ewm(spark):
    out = forecast.exp_smoothing_forecast(_daily(spark, ROWS), 0.3).orderBy("sku_code", "date", "temp_category").collect()
    for sku in (1, 2, 3):
        y = pd.Series(_series(sku))
        ema = y.ewm(alpha=0.3, adjust=False).mean().tolist()
        got = [r for r in out if r.sku_code == sku]
        assert [r.ema for r in got] == pytest.approx(ema)
        assert _close(got[0].forecast, None)
        assert [r.forecast for r in got[1:]] == pytest.approx(ema[:-1])


def test_holt_matches_loop(spark):
    out = forecast.holt_forecast(_daily(spark, ROWS), 0.3, 0.1).orderBy("sku_code", "date", "temp_category").collect()
    for sku in (1, 2, 3):
        y = _series(sku)
        lev, tr = y[0], 0.0
        exp = [(lev, tr, None)]
        for v in y[1:]:
            f = lev + tr
            nl = 0.3 * v + 0.7 * f
            tr = 0.1 * (nl - lev) + 0.9 * tr
            lev = nl
            exp.append((lev, tr, f))
        got = [(r.level, r.trend, r.forecast) for r in out if r.sku_code == sku]
        for g, e in zip(got, exp):
            assert all(_close(a, b) for a, b in zip(g, e))


def test_croston_by_hand(spark):
    out = {r.sku_code: r for r in forecast.croston_forecast(_daily(spark, ROWS), 0.1).collect()}
    # SKU 1: per-date sums 10 (Jan 1), 0, -2, 10 (Jan 9): demands on Jan 1 and Jan 9.
    z, p = 10.0, 1.0
    z, p = z + 0.1 * (10 - z), p + 0.1 * (8 - p)
    assert out[1].demands == 2 and out[1].size_level == pytest.approx(z) and out[1].interval_level == pytest.approx(p)
    assert out[1].forecast == pytest.approx(z / p)
    # SKU 2: first demand on Jan 8, six days after its first date (Jan 3).
    assert out[2].demands == 1 and out[2].interval_level == pytest.approx(6.0) and out[2].size_level == 7.0
    assert out[3].demands == 1 and out[3].interval_level == 1.0


def test_croston_never_demanding_sku(spark):
    rows = [("2024-01-01", 9, "냉장", 0.0), ("2024-01-02", 9, "냉장", 0.0)]
    r = forecast.croston_forecast(_daily(spark, rows), 0.1).collect()[0]
    assert r.demands == 0 and r.size_level is None and r.forecast is None


def test_moving_average_and_metrics(spark):
    daily = _daily(spark, ROWS)
    ma = forecast.moving_average_forecast(daily, 3).orderBy("sku_code", "date", "temp_category").collect()
    y = _series(1)
    got = [r for r in ma if r.sku_code == 1]
    exp = pd.Series(y).rolling(3, min_periods=1).mean().tolist()
    assert [r.ma_7d for r in got] == pytest.approx(exp)
    assert got[0].forecast is None and [r.forecast for r in got[1:]] == pytest.approx(exp[:-1])
    long = forecast.all_forecasts(daily)
    assert long.count() == 3 * daily.count()
    m = {r.model: r for r in forecast.forecast_metrics(long).collect()}
    pdf = pd.DataFrame([r.asDict() for r in long.collect()]).dropna(subset=["actual", "forecast"])
    for model, g in pdf.groupby("model"):
        err = g.actual - g.forecast
        assert m[model].rows == len(g)
        assert m[model].mae == pytest.approx(np.rint(err.abs().mean() * 100) / 100)
        ok = g.actual != -1
        mape = (err[ok] / (g.actual[ok] + 1)).abs().mean() * 100
        assert m[model].mape == pytest.approx(np.rint(mape * 100) / 100)


def test_horizon_skips_unseen_weekdays(spark):
    daily = _daily(spark, ROWS)
    h = forecast.horizon_forecast(daily, 7).collect()
    last = max(r[0] for r in ROWS)
    assert all(str(r.date) > last for r in h)
    seen = {(r[1], r[2], pd.Timestamp(r[0]).dayofweek) for r in ROWS}
    assert {(r.sku_code, r.temp_category, pd.Timestamp(r.date).dayofweek) for r in h} <= seen


def test_causal_weekday_forecast_uses_earlier_rows_only(spark):
    rows = [("2024-01-01", 1, "냉장", 4.0), ("2024-01-08", 1, "냉장", 8.0), ("2024-01-15", 1, "냉장", 3.0)]
    got = forecast.weekday_forecast(_daily(spark, rows), causal=True).orderBy("date").collect()
    assert [r.forecast for r in got] == [None, 4.0, 6.0]


def test_long_series_match_loops_across_batches(spark):
    rng = np.random.default_rng(2)
    days = pd.date_range("2023-01-01", periods=700).strftime("%Y-%m-%d")
    # Made-up series: one long, many short, so that Arrow batches end inside series.
    rows = [(d, 5, "냉장", float(x)) for d, x in zip(days, rng.poisson(0.4, 700) * rng.integers(1, 9, 700))]
    rows += [(days[i], 100 + k, "상온", float(rng.integers(-1, 4))) for k in range(40) for i in range(k)]
    daily = _daily(spark, rows).coalesce(1).checkpoint()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        smooth = {"exponential_smoothing": smoothing.exponential(0.3), "holt": smoothing.holt(0.3, 0.1), "croston": smoothing.croston(0.1)}
        got = forecast.with_model_forecasts(daily, smooth).orderBy("sku_code", "date").collect()
        levels = {r.sku_code: r for r in forecast.croston_forecast(daily, 0.1).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected, last = [], {}
    for sku in sorted({r[1] for r in rows}):
        own = [(pd.Timestamp(d).toordinal(), y) for d, s, _, y in rows if s == sku]
        ema = lev = tr = z = p = prev = None
        for i, (day, y) in enumerate(own):
            expected.append((sku, ema, None if i == 0 else lev + tr, None if z is None else z / p))
            ema = y if i == 0 else 0.3 * y + 0.7 * ema
            new = y if i == 0 else 0.3 * y + 0.7 * (lev + tr)
            lev, tr = new, 0.0 if i == 0 else 0.1 * (new - lev) + 0.9 * tr
            if y > 0:
                gap = day - (own[0][0] - 1 if prev is None else prev)
                z, p = (y, gap) if z is None else (z + 0.1 * (y - z), p + 0.1 * (gap - p))
                prev = day
        last[sku] = None if z is None else z / p
    assert len(got) == len(expected)
    for r, (sku, *values) in zip(got, expected):
        assert r.sku_code == sku
        for a, b in zip((r.fc_exponential_smoothing, r.fc_holt, r.fc_croston), values):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
    for sku, rate in last.items():
        assert levels[sku].forecast == (None if rate is None else pytest.approx(rate))


def test_routed_forecast_scores_each_segments_own_model(spark):
    daily = _daily(spark, ROWS)
    ranks = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "sku_code bigint, cluster_rank int")
    policies = spark.createDataFrame([(0, "holt"), (1, "croston"), (2, "moving_average"), (3, "weekday_pattern")], "cluster_rank int, forecast_model string")
    got = {r.cluster_rank: r for r in forecast.routed_forecast(daily, ranks, policies).collect()}
    # SKU 2 has no demand before its last day, and SKU 3 has one row: nothing to score, but a row each.
    assert {k: (r.model, r.rows) for k, r in got.items()} == {0: ("holt", 4), 1: ("croston", 0), 2: ("moving_average", 0)}
    errors = [abs(r.daily_boxes - r.forecast) for r in forecast.holt_forecast(daily).collect() if r.sku_code == 1 and r.forecast is not None]
    assert got[0].mae == pytest.approx(sum(errors) / 4, abs=0.005) and got[1].mae is None
