"""Every job with reference SQL returns exactly what the SQL computes in DuckDB."""

import pytest

from stockpulse.operators.reference_sql import QUERIES
from stockpulse.plans import jobs

from .compare import assert_same, duck

JOBS = {
    "shipment_ingest": jobs.shipment_ingest,
    "shipment_quality_report": jobs.shipment_quality,
    "daily_demand": jobs.daily_demand,
    "weekly_demand": jobs.weekly_demand,
    "weekday_pattern": jobs.weekday_pattern,
    "day_type_pattern": jobs.day_type_pattern,
    "zone_pattern": jobs.zone_pattern,
    "top_skus": jobs.top_skus,
    "season_pattern": jobs.season_pattern,
    "scoped_demand": jobs.scoped_demand,
    "sku_features": jobs.sku_features,
    "sku_demand_stats": jobs.sku_demand_stats,
    "sku_pattern_strength": jobs.sku_pattern_strength,
    "sku_trend": jobs.sku_trend,
    "sku_intermittency": jobs.sku_intermittency,
    "sku_weekend_ratio": jobs.sku_weekend_ratio,
    "sku_primary_zone": jobs.sku_primary_zone,
    "first_seen_skus": jobs.first_seen_skus,
    "moving_average_forecast": jobs.moving_average_forecast,
    "weekday_forecast": jobs.weekday_forecast,
    "horizon_forecast": jobs.horizon_forecast,
    "recent_demand": jobs.recent_demand,
    "dataset_overview": jobs.dataset_overview,
    "zone_share": jobs.zone_share,
    "weekday_insights": jobs.weekday_insights,
    "inbound_ledger_load": jobs.inbound_ledger_load,
    "outbound_ledger_load": jobs.outbound_ledger_load,
    "period_rows": jobs.period_rows,
    "inbound_summary": jobs.inbound_summary,
    "outbound_summary": jobs.outbound_summary,
    "period_top_skus": jobs.period_top_skus,
    "period_samples": jobs.period_samples,
    "latest_rows": jobs.latest_rows,
    "inventory_vs_outbound": jobs.inventory_vs_outbound,
    "flag_warehouse_questions": jobs.flag_warehouse_questions,
    "horizon_totals": jobs.horizon_totals,
    "recommendations": jobs.recommendations,
    "sku_demand_classes": jobs.sku_demand_classes,
}


def test_every_sql_has_a_job():
    assert set(QUERIES) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same(JOBS[name](spark, folder), duck(folder, QUERIES[name]), rel=1e-7, abs_tol=1e-7)
