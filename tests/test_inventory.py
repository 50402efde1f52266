"""Stock ageing and slotting against plain Python over whole tables, odd rows included."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from stockpulse.plans import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _stock(spark, folder):
    return jobs.inventory_rows(spark, folder).toPandas().drop_duplicates(["sku_code", "snapshot_month"])


def test_stock_consists_of_the_latest_receipts(spark, folder):
    receipts = defaultdict(lambda: defaultdict(float))
    for r in jobs.inbound_rows(spark, folder).collect():
        if r.sku_code is not None and r.in_qty is not None:
            receipts[r.sku_code][r.date] += r.in_qty
    expected = {}
    for r in _stock(spark, folder).sort_values("snapshot_month").drop_duplicates("sku_code", keep="last").itertuples():
        end, left = pd.Period(r.snapshot_month).end_time.date(), r.stock_ea
        for day in sorted((d for d, n in receipts[r.sku_code].items() if n > 0 and d <= end), reverse=True):
            part = min(left, receipts[r.sku_code][day])
            if part > 1e-6:
                expected[r.sku_code, day] = (r.zone, r.snapshot_month, (end - day).days, part)
            left -= receipts[r.sku_code][day]
            if left <= 0:
                break
        if left > 1e-6:
            expected[r.sku_code, None] = (r.zone, r.snapshot_month, None, left)
    got = {(r.sku_code, r.received_on): (r.zone, r.snapshot_month, r.age_days, r.pieces) for r in jobs.stock_ageing(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert got[key][:3] == row[:3] and got[key][3] == pytest.approx(row[3])


def test_busy_skus_get_the_nearest_locations_of_their_zone(spark, folder):
    lines = Counter(r.sku_code for r in jobs.outbound_rows(spark, folder).select("sku_code").collect())
    stock = _stock(spark, folder)
    expected = set()
    for zone, own in stock[stock.snapshot_month == stock.snapshot_month.max()].groupby("zone"):
        skus = sorted(own.itertuples(), key=lambda r: (-lines[r.sku_code], r.sku_code))
        expected |= {(r.sku_code, zone, lines[r.sku_code], r.location, to) for r, to in zip(skus, sorted(own.location), strict=True)}
    assert {tuple(r) for r in jobs.slotting_plan(spark, folder).collect()} == expected
