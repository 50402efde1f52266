"""A SKU holding a third of all shipment rows: exact results, and its rows spread over tasks."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockpulse.operators import demand, features
from stockpulse.operators.prepare import prepare_shipments


@pytest.fixture(scope="module")
def hot(spark):
    rng = random.Random(3)
    zones = ["냉장", "냉동", "상온"]
    rows = []
    # Made-up shipment rows for the test: SKU 1 is a third of all rows.
    for i in range(30000):
        sku = 1 if i % 3 == 0 else rng.randint(2, 400)
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 364))
        rows.append((d.strftime("%Y.%m.%d"), sku, rng.choice(zones), str(rng.randint(0, 20)), f"D{i}", "shipment_202401.csv"))
    raw = spark.createDataFrame(rows, "date string, sku_code bigint, degr string, box_qty string, doc_no string, src_file string")
    return raw, pd.DataFrame(rows, columns=["date", "sku_code", "degr", "box_qty", "doc_no", "src_file"])


def test_hot_sku_daily_rows_are_exact_and_spread(spark, hot):
    raw, pdf = hot
    daily = demand.daily_demand(prepare_shipments(raw.repartition(8)).rows)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        # The partition id is taken before the filter, so the filter cannot move below the shuffle.
        tagged = daily.withColumn("_pid", F.spark_partition_id()).filter("sku_code = 1")
        per_task = [r["count"] for r in tagged.groupBy("_pid").count().collect()]
    finally:
        spark.conf.set(key, before)
    # The hot SKU's daily rows spread over every shuffle partition; none holds most of them.
    assert len(per_task) == 8 and max(per_task) <= 0.5 * sum(per_task)
    pdf = pdf.assign(date=pd.to_datetime(pdf.date, format="%Y.%m.%d").dt.date, box=pdf.box_qty.astype(float))
    exp = pdf.groupby(["date", "sku_code", "degr"]).box.sum()
    got = {(r.date, r.sku_code, r.temp_category): r.daily_boxes for r in daily.collect()}
    assert got == {k: float(v) for k, v in exp.items()}


def test_hot_sku_features_match_pandas(spark, hot):
    raw, pdf = hot
    daily = demand.daily_demand(prepare_shipments(raw).rows)
    f = {r.sku_code: r for r in features.sku_features(daily).collect()}
    pdf = pdf.assign(date=pd.to_datetime(pdf.date, format="%Y.%m.%d").dt.date, box=pdf.box_qty.astype(float))
    d1 = pdf[pdf.sku_code == 1].groupby(["date", "degr"]).box.sum().reset_index().sort_values(["date", "degr"])
    assert f[1].num_days == len(d1)
    assert f[1].mean_demand == pytest.approx(d1.box.mean())
    assert f[1].std_demand == pytest.approx(d1.box.std())
    assert f[1].trend == pytest.approx(np.polyfit(np.arange(len(d1)), d1.box.to_numpy(), 1)[0], abs=1e-9)
