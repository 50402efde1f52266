"""Backtest, anomalies, reconciliation and replenishment against plain loops on small rows."""

import datetime as dt
import random
import statistics

import pytest

from stockpulse.operators import demand, forecast, inventory

START = dt.date(2024, 1, 3)
DAILY = "date date, sku_code bigint, temp_category string, daily_boxes double"


@pytest.fixture(scope="module")
def rows():
    """Daily rows made up for the test: gaps, two zones on one day, a constant SKU and a short one."""
    rng = random.Random(3)
    out = [(START + dt.timedelta(d), s, z, float(rng.choice([0, 1, 5, 9, 60]))) for s in (1, 2) for d in range(70) for z in "ab" if rng.random() < 0.5]
    out += [(START + dt.timedelta(d), 3, "a", 4.0 if d < 20 else 5.0) for d in range(21)]
    return out + [(START, 4, "a", 1.0)]


def test_backtest_uses_only_earlier_weeks(spark, rows):
    got = {(r.sku_code, r.model): r for r in forecast.forecast_backtest(spark.createDataFrame(rows, DAILY)).collect()}
    errors = {}
    for sku in (1, 2, 3, 4):
        own = sorted(r for r in rows if r[1] == sku)
        for date, _, _, boxes in own:
            monday = date - dt.timedelta(date.weekday())
            past = [(r[0], r[3]) for r in own if r[0] < monday]
            alike = [b for d, b in past if d.weekday() == date.weekday()]
            if not alike:
                continue
            ema = past[0][1]
            for _, b in past[1:]:
                ema = 0.3 * b + 0.7 * ema
            for model, guess in (("moving_average", statistics.mean(b for _, b in past[-7:])), ("exponential_smoothing", ema), ("weekday_pattern", statistics.mean(alike))):
                errors.setdefault((sku, model), []).append((boxes, guess))
    assert got.keys() == errors.keys() and (4, "moving_average") not in got
    for key, pairs in errors.items():
        assert got[key].rows == len(pairs)
        assert got[key].mae == pytest.approx(statistics.mean(abs(a - f) for a, f in pairs))
        assert got[key].mape == pytest.approx(100 * statistics.mean(abs(a - f) / (a + 1) for a, f in pairs))
    for sku in (1, 2, 3):
        least = min(r.mae for (s, _), r in got.items() if s == sku)
        assert [m for (s, m), r in got.items() if s == sku and r.best] == [min(m for (s, m), r in got.items() if s == sku and r.mae <= least + 1e-6)]


def test_anomalies_equal_a_plain_loop(spark, rows):
    got = {(r.sku_code, r.date): (r.boxes, r.recent_days) for r in demand.demand_anomalies(spark.createDataFrame(rows, DAILY)).collect()}
    expected = {}
    for sku in (1, 2, 3, 4):
        days = {}
        for d, s, _, b in rows:
            if s == sku:
                days[d] = days.get(d, 0) + b
        for d, b in days.items():
            recent = [days[e] for e in days if 1 <= (d - e).days <= 30]
            if len(recent) >= 7 and abs(b - statistics.mean(recent)) > 3 * statistics.stdev(recent) + 1e-6:
                expected[sku, d] = (b, len(recent))
    assert got == expected and (3, START + dt.timedelta(20)) in got


def test_reconciliation_needs_the_month_before(spark):
    stock = spark.createDataFrame([(1, "2023-12", 10.0), (1, "2024-01", 14.0), (1, "2024-01", 14.0), (1, "2024-03", 9.0)], "sku_code bigint, snapshot_month string, stock_ea double")
    received = spark.createDataFrame([(dt.date(2024, 1, 5), 1, 7.0), (dt.date(2024, 1, 5), 1, None), (dt.date(2024, 2, 1), 1, 3.0)], "date date, sku_code bigint, in_qty double")
    sent = spark.createDataFrame([(dt.date(2024, 1, 31), 1, 2.0), (dt.date(2024, 1, 31), None, 9.0)], "date date, sku_code bigint, ea_qty double")
    got = {r.snapshot_month: (r.opening_ea, r.received_ea, r.dispatched_ea, r.difference_ea) for r in inventory.stock_reconciliation(stock, received, sent).collect()}
    assert got == {"2023-12": (None, 0, 0, None), "2024-01": (10, 7, 2, -1), "2024-03": (None, 0, 0, None)}


def test_orders_fill_up_to_the_target(spark):
    policies = spark.createDataFrame([(s, 0, 7, 14) for s in (1, 2, 3)] + [(4, 9, None, None)], "sku_code bigint, cluster_rank int, safety_days_min int, safety_days_max int")
    week = spark.createDataFrame([(s, 10.0) for s in (1, 2, 3, 4)], "sku_code bigint, week_boxes double")
    stock = spark.createDataFrame([(1, "2024-01", 90.0), (1, "2024-02", 5.0), (1, "2024-03", None), (2, "2024-02", 20.0), (4, "2024-02", 1.0)], "sku_code bigint, snapshot_month string, stock_box double")
    got = {r.sku_code: (r.snapshot_month, r.reorder_point, r.order_boxes) for r in inventory.replenishment_plan(policies, week, stock).collect()}
    assert got == {1: ("2024-02", 20, 25), 2: ("2024-02", 20, 0), 3: (None, 20, None), 4: ("2024-02", None, None)}


def test_replayed_plan_equals_a_loop_over_weeks(spark, rows):
    """A long pause, demand that takes goods back, a SKU without a policy and one that first sells in the last week."""
    end = max(r[0] for r in rows)
    rows = rows + [(START, 5, "a", 40.0), (START + dt.timedelta(1), 5, None, 3.0), (START + dt.timedelta(44), 5, "a", -6.0), (end, 6, "a", 2.0), (START, 7, "a", 2.0)]
    days = {1: (7, 14), 2: (0, 0), 3: (3, 10), 4: (7, 7), 5: (14, 30), 6: (1, 2), 7: (None, None)}
    policies = spark.createDataFrame([(s, s % 3, *d) for s, d in days.items()], "sku_code bigint, cluster_rank int, safety_days_min int, safety_days_max int")
    got = {r.sku_code: r for r in inventory.replenishment_backtest(spark.createDataFrame(rows, DAILY), policies).collect()}
    assert got.keys() == {1, 2, 3, 4, 5}
    for sku, r in got.items():
        own = [(d, z, b) for d, s, z, b in rows if s == sku]
        first = min(d for d, _, _ in own)
        monday, stock, held, orders, demands, shorts = first - dt.timedelta(first.weekday() - 7), 0.0, [], 0.0, [], []
        while monday <= end:
            alike = {}
            for d, z, b in own:
                if d < monday:
                    alike.setdefault((z, d.weekday()), []).append(b)
            week = sum(statistics.mean(v) for v in alike.values())
            if stock < week * (1 + days[sku][0] / 7) - 1e-6:
                raised = max(stock, week * (1 + days[sku][1] / 7))
                orders, stock = orders + raised - stock, raised
            demands.append(max(0.0, sum(b for d, _, b in own if monday <= d < monday + dt.timedelta(7))))
            shorts.append(max(0.0, demands[-1] - stock))
            stock = max(0.0, stock - demands[-1])
            held.append(stock)
            monday += dt.timedelta(7)
        assert (r.cluster_rank, r.weeks, r.short_weeks) == (sku % 3, len(held), sum(s > 1e-6 for s in shorts))
        assert (r.demand_boxes, r.order_boxes, r.short_boxes, r.mean_stock, r.closing_stock) == pytest.approx((sum(demands), orders, sum(shorts), statistics.mean(held), stock))
        assert r.closing_stock == pytest.approx(r.order_boxes - r.demand_boxes + r.short_boxes)
