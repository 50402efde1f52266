"""Incremental tables and the feed stream against their batch equivalents."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse.operators.demand import daily_demand
from stockpulse.operators.prepare import prepare_shipments
from stockpulse.plans import jobs, tables
from stockpulse.sources import sinks
from stockpulse.streaming import feed

from .compare import assert_same


def test_daily_upsert_equals_batch_and_reruns_change_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = jobs.raw_shipments(spark, folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    t = tables.apply_shipment_files(spark, raw, root)
    before = t.state()
    assert_same(t.read(), daily_demand(prepare_shipments(raw).rows).toPandas())
    again = tables.apply_shipment_files(spark, raw, root)
    assert again.state() == before


def test_inventory_upsert_collapses_copies_and_is_idempotent(spark, data_root):
    inv = jobs.inventory_rows(spark, f"{data_root}/odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/inv"
    tables.apply_inventory_batch(spark, inv, root, "all")
    t = tables.apply_inventory_batch(spark, inv, root, "all-again")
    out = t.read()
    assert out.count() == inv.select("sku_code", "snapshot_month").distinct().count()
    assert out.groupBy("sku_code", "snapshot_month").count().filter("count > 1").count() == 0


def test_feed_stream_counts_each_event_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = feed.run_feed_daily(spark, folder, f"{root}/t", f"{root}/c", file_glob="shipment_feed.parquet")
    got = t.read()
    events = spark.read.parquet(f"{folder}/shipment_feed.parquet").dropDuplicates(["event_id"])
    exp = events.groupBy(
        F.to_date("event_time").alias("date"), "sku_code", F.trim("degr").alias("temp_category")
    ).agg(F.coalesce(F.sum("box_qty"), F.lit(0.0)).alias("daily_boxes"), F.count(F.lit(1)).alias("events"))
    assert_same(got, exp.toPandas())
    # A restart on the same checkpoint finds nothing new and changes nothing.
    state = t.state()
    feed.run_feed_daily(spark, folder, f"{root}/t", f"{root}/c", file_glob="shipment_feed.parquet")
    assert t.state() == state


def test_forecast_csv_has_bom_and_korean_text(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    h = jobs.horizon_forecast(spark, f"{data_root}/sf0.001")
    sinks.write_forecast_csv(h, out)
    back = spark.read.option("header", True).option("encoding", "UTF-8").csv(out)
    assert back.columns[0] == "date"
    assert back.count() == h.count()
    part = sorted(glob.glob(f"{out}/part-*.csv"))[0]
    raw = open(part, "rb").read()
    assert raw.startswith("\ufeff".encode())
    assert set(r.weekday for r in back.collect()) <= set("월화수목금토일")


def test_drift_stream_flags_equal_a_batch_over_history_and_feed(spark, data_root):
    from stockpulse.functions.text import strip_space
    from stockpulse.operators import features
    from stockpulse.streaming import drift

    source = f"{data_root}/sf0.001/shipment_feed.parquet"
    feed, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history = jobs.daily_rows(spark, f"{data_root}/sf0.001")
    events = spark.read.parquet(source)
    middle = events.agg(F.percentile_approx("event_id", 0.5)).collect()[0][0]
    early, late = events.filter(F.col("event_id") <= middle), events.filter(F.col("event_id") > middle)
    early.write.mode("append").parquet(feed)
    first = drift.run_cluster_drift(spark, history, feed, root, lateness="2000 days").collect()
    again = drift.run_cluster_drift(spark, history, feed, root, lateness="2000 days").collect()
    assert first and sorted(first) == sorted(again)
    late_sku = late.select(F.min("sku_code")).collect()[0][0]
    late = late.filter(F.col("sku_code") == late_sku)
    late.write.mode("append").parquet(feed)
    last = {r.sku_code: r for r in drift.run_cluster_drift(spark, history, feed, root, lateness="2000 days").collect()}
    # The second run of events touches its own SKU only.
    assert {r for r in first if r.sku_code != late_sku} == {r for s, r in last.items() if s != late_sku}

    model = tables.SnapshotTable(spark, f"{root}/model", "sku_code bigint, cluster int")
    held = model.state()
    cutoff = F.lit(held["cutoff"]).cast("date")
    fed = early.unionByName(late).dropDuplicates(["event_id", "event_time"]).select(
        F.to_date("event_time").alias("date"), "sku_code", strip_space(F.col("degr")).alias("temp_category"), F.coalesce("box_qty", F.lit(0.0)).alias("daily_boxes"))
    fed = fed.filter(F.col("date") > cutoff)
    both = history.filter(F.col("date") <= cutoff).select(*fed.columns).unionByName(fed).join(fed.select("sku_code").distinct(), "sku_code", "left_semi")
    daily = drift.with_day_labels(both.groupBy("date", "sku_code", "temp_category").agg(F.sum("daily_boxes").alias("daily_boxes")))
    expected = drift.distance_to_own_centre(features.sku_features(daily), spark.createDataFrame([held["stats"]]), held["centroids"], model.read()).collect()
    assert {r.sku_code: r.distance for r in expected} == pytest.approx({s: r.distance for s, r in last.items()})
    assert all(r.drifted == (r.distance > held["threshold"]) for r in last.values())


def test_report_text_file_keeps_line_order(spark, data_root):
    from stockpulse.operators import report

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report.txt"
    prepared = jobs.prepared_shipments(spark, f"{data_root}/sf0.001")
    lines = report.summary_report(prepared, jobs.daily_demand(spark, f"{data_root}/sf0.001"))
    sinks.write_report_text(lines, out)
    part = sorted(glob.glob(f"{out}/part-*"))
    text = "".join(open(p, encoding="utf-8").read() for p in part).splitlines()
    assert text == [r.text for r in lines.orderBy("line_no").collect()]
    assert text[1] == "1. 데이터 기본 정보" and text[0] == "=" * 60


def test_a_stop_before_the_commit_keeps_the_previous_version(spark, tmp_path, monkeypatch):
    table = tables.SnapshotTable(spark, f"file://{tmp_path}/t", "k bigint")
    table.commit(spark.range(3).withColumnRenamed("id", "k"), applied=["a"])
    with monkeypatch.context() as m:
        m.setattr(table, "commit_state", lambda new: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.commit(spark.range(9).withColumnRenamed("id", "k"), applied=["a", "b"])
    assert table.state()["applied"] == ["a"] and table.read().count() == 3
    table.commit(spark.range(5).withColumnRenamed("id", "k"), applied=["a", "b"])
    assert table.state()["applied"] == ["a", "b"] and table.read().count() == 5
