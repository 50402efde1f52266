"""Physical-plan checks: pruning, shuffle keys, no per-row Python, no cartesian products."""

import pytest

from stockpulse.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    "daily_demand", "weekly_demand", "sku_features", "all_forecasts", "forecast_metrics", "horizon_forecast",
    "inbound_summary", "outbound_summary", "period_top_skus", "period_samples", "inventory_vs_outbound",
    "approx_period_distinct_counts", "dbscan_clusters", "sku_demand_classes",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_row_python_udf_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_daily_demand_prunes_columns_and_spreads_hot_skus(spark, data_root):
    df = jobs.daily_demand(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "remark" not in plan and "doc_no" not in plan
    # The shuffle key holds date and zone as well as SKU, so one SKU's rows
    # spread over many tasks.
    assert "hashpartitioning(date" in plan


def test_forecasts_share_one_shuffle_by_sku(spark, data_root):
    plan = _plan(jobs.all_forecasts(spark, f"{data_root}/sf0.001"))
    assert plan.count("hashpartitioning(sku_code") == 1
    assert "MapInArrow" in plan


def test_features_single_shuffle_by_sku(spark, data_root):
    plan = _plan(jobs.sku_features(spark, f"{data_root}/sf0.001"))
    assert plan.count("hashpartitioning(sku_code") == 1


def test_period_rows_use_the_whole_cluster_however_small_the_ledger(spark, data_root):
    rows = jobs.period_rows(spark, f"{data_root}/sf0.001")
    assert rows.rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
