"""A hand-worked shipment export (made up for the test) read from CSV, end to end."""

import os
import tempfile

import pytest

from stockpulse.operators import demand, features, forecast, report
from stockpulse.operators.prepare import prepare_shipments
from stockpulse.sources.shipments import read_shipments

CSV = """date,sku_code,degr,box_qty
2024.01.01,100,냉장,4
2024.01.01,100," 냉장 "," 6 "
2024.01.02,100,냉장,20
2024.01.06,100,냉장,x
2024.01.08,100,냉장,40
2024.01.01,200,냉동,5
2024.01.01,200,상온,7
2024.03.03,300,상온,9
2024.01.03,,냉장,3
"""


@pytest.fixture(scope="module")
def example(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(d, "shipment_202401.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    prepared = prepare_shipments(read_shipments(spark, path)).rows.checkpoint()
    return prepared, demand.daily_demand(prepared).checkpoint()


def test_overview_and_daily(example):
    prepared, daily = example
    ov = report.dataset_overview(prepared).collect()[0]
    assert ov.rows == 9 and ov.total_boxes == 94
    assert daily.count() == 7 and daily.agg({"daily_boxes": "sum"}).collect()[0][0] == 91


def test_weekly(example):
    prepared, _ = example
    got = {(r.year_week, r.sku_code, r.temp_category): (r.weekly_boxes, str(r.week_start_date))
           for r in demand.weekly_demand(prepared).collect()}
    assert got == {
        ("2024-W01", 100, "냉장"): (30.0, "2024-01-01"),
        ("2024-W01", 200, "냉동"): (5.0, "2024-01-01"),
        ("2024-W01", 200, "상온"): (7.0, "2024-01-01"),
        ("2024-W02", 100, "냉장"): (40.0, "2024-01-08"),
        ("2024-W09", 300, "상온"): (9.0, "2024-03-03"),
    }


def test_features(example):
    _, daily = example
    f = {r.sku_code: r for r in features.sku_features(daily).collect()}
    a = pytest.approx
    assert (f[100].mean_demand, f[100].std_demand, f[100].cv) == (17.5, a(17.0783, abs=1e-4), a(0.9759, abs=1e-4))
    assert f[100].weekday_pattern_strength == a(13.2288, abs=1e-4) and f[100].seasonal_pattern_strength is None
    assert (f[100].trend, f[100].zero_demand_ratio, f[100].weekend_ratio) == (a(7.0), 0.25, 0.0)
    assert (f[200].mean_demand, f[200].cv, f[200].trend, f[200].weekend_ratio) == (6.0, a(0.2357, abs=1e-4), a(2.0), None)
    assert f[200].primary_temp == "냉동"
    assert (f[300].std_demand, f[300].cv, f[300].trend, f[300].weekend_ratio) == (None, None, 0.0, 0.0)


def test_forecasts_and_metrics(example):
    _, daily = example
    ma = [r for r in forecast.moving_average_forecast(daily).orderBy("date").collect() if r.sku_code == 100]
    assert [r.ma_7d for r in ma] == pytest.approx([10, 15, 10, 17.5])
    es = [r for r in forecast.exp_smoothing_forecast(daily).orderBy("date").collect() if r.sku_code == 100]
    assert [r.ema for r in es] == pytest.approx([10, 13, 9.1, 18.37])
    wd = [r for r in forecast.weekday_forecast(daily).orderBy("date").collect() if r.sku_code == 100]
    assert [r.forecast for r in wd] == pytest.approx([25, 20, 0, 25])
    m = {r.model: r for r in forecast.forecast_metrics(forecast.all_forecasts(daily)).collect()}
    assert (m["moving_average"].rows, m["moving_average"].mae, m["moving_average"].rmse, m["moving_average"].mape) == (
        4, 14.25, 17.53, 411.45)
    assert (m["exponential_smoothing"].mae, m["exponential_smoothing"].rmse, m["exponential_smoothing"].mape) == (
        pytest.approx(13.98), 17.52, 362.0)
    assert (m["weekday_pattern"].rows, m["weekday_pattern"].mae, m["weekday_pattern"].rmse) == (7, 4.57, 8.04)


def test_horizon(example):
    _, daily = example
    got = sorted((str(r.date), r.weekday, r.sku_code, r.temp_category, r.forecast_boxes)
                 for r in forecast.horizon_forecast(daily).collect())
    assert got == sorted([
        ("2024-03-04", "월", 100, "냉장", 25.0),
        ("2024-03-05", "화", 100, "냉장", 20.0),
        ("2024-03-09", "토", 100, "냉장", 0.0),
        ("2024-03-04", "월", 200, "냉동", 5.0),
        ("2024-03-04", "월", 200, "상온", 7.0),
        ("2024-03-10", "일", 300, "상온", 9.0),
    ])


def test_cleaning_steps_compose(spark):
    from stockpulse.operators import prepare

    # Made-up raw rows for the test.
    raw = spark.createDataFrame(
        [("2024.01.06", "\u3000냉장\t", " 6 "), ("2024-12-30 00:00:00", "상온", "1,200")], "date string, degr string, box_qty string"
    )
    out = (
        raw.transform(prepare.normalize_dates)
        .transform(prepare.normalize_zone)
        .transform(prepare.coerce_quantities)
        .transform(prepare.calendar_features)
        .orderBy("date")
        .collect()
    )
    assert [r.temp_category for r in out] == ["냉장", "상온"]
    assert [r.box_qty for r in out] == [6.0, None] and out[0].pcs_change == 0.0
    assert (out[0].dayofweek, out[0].is_weekend, out[0].season, out[0].is_month_start) == (5, 1, "겨울", 1)
    assert (out[1].week, out[1].is_month_end) == (1, 1)
    bad = spark.createDataFrame([("2024.02.30",)], "date string")
    with pytest.raises(ValueError):
        prepare.normalize_dates(bad)
    assert prepare.normalize_dates(bad, errors="null").collect()[0].date is None
