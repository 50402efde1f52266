"""The batch runs write all their tables, agree with the single jobs, and can be repeated in the same folder."""

from stockpulse.operators import segment
from stockpulse.operators.prepare import prepare_shipments
from stockpulse.plans import batch, jobs
from stockpulse.session import scratch_path


def _rows(df):
    return sorted(map(str, df.collect()))


def test_forecast_run_writes_every_table_and_repeats(spark, data_root):
    folder, out = f"{data_root}/sf0.001", scratch_path(spark, "forecast-run")
    source = jobs.table_path(folder, "shipments")
    first = _rows(batch.demand_forecast_run(spark, source, out))
    assert first == _rows(jobs.horizon_forecast(spark, folder))
    written = {name: _rows(spark.read.parquet(f"{out}/{name}")) for name in ("quarantine", "daily", "weekly", "sku_features", "forecast_metrics")}
    for name, job in (("quarantine", jobs.shipment_quarantine), ("daily", jobs.daily_demand), ("weekly", jobs.weekly_demand), ("forecast_metrics", jobs.forecast_metrics)):
        assert written[name] == _rows(job(spark, folder)), name
    assert spark.read.parquet(f"{out}/prepared").count() + len(written["quarantine"]) == jobs.raw_shipments(spark, folder).count()
    assert spark.read.text(f"{out}/summary_report.txt").count() > 10 and spark.read.option("header", True).csv(f"{out}/horizon_csv").count() == len(first)
    assert _rows(batch.demand_forecast_run(spark, source, out)) == first


def test_segmentation_run_labels_every_sku(spark, data_root):
    out = scratch_path(spark, "segmentation-run")
    daily = jobs.daily_rows(spark, f"{data_root}/sf0.001").checkpoint()
    labelled = batch.sku_segmentation_run(spark, daily, out)
    skus = daily.select("sku_code").distinct().count()
    assert labelled.count() == skus == spark.read.parquet(f"{out}/pca_projection").count()
    assert _rows(spark.read.parquet(f"{out}/cluster_sizes")) == _rows(segment.cluster_sizes(labelled))
    assert {r.cluster for r in labelled.select("cluster").distinct().collect()} == {0, 1, 2, 3}


def test_quarantine_keeps_the_raw_row_and_the_reason(spark):
    raw = spark.createDataFrame([("2024.02.30", 1, "냉장", "5"), ("2024.02.28", 1, "냉장", "5"), (None, 2, None, "x")], "date string, sku_code bigint, degr string, box_qty string")
    assert sorted(map(tuple, prepare_shipments(raw).quarantine.collect()), key=str) == [
        ("2024.02.30", "1", "냉장", "5", "unreadable date"), (None, "2", None, "x", "unreadable date")]
