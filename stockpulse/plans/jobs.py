"""Ready-to-run jobs over a folder of warehouse tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``shipments``, ``inbound``, ``outbound``, ``inventory``, ``questions``,
``report_periods``, ``shipment_feed``, ``segment_policies``; Parquet or CSV)
and returns a lazy DataFrame. Jobs that write tables put them under the
session's ``spark.checkpoint.dir`` in a fresh folder per run.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import demand, features, forecast, periods, questions, report
from stockpulse.operators import inventory as inv
from stockpulse.operators import segment
from stockpulse.operators.prepare import prepare_shipments, shipment_quality_report
from stockpulse.session import scratch_path
from stockpulse.sources import sinks
from stockpulse.sources.shipments import read_shipments
from stockpulse.sources.warehouse import load_inbound, load_inventory, load_outbound, path_exists


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` if present, else ``<data_dir>/<name>.csv``."""
    pq = f"{data_dir.rstrip('/')}/{name}.parquet"
    if path_exists(SparkSession.active(), pq):
        return pq
    return f"{data_dir.rstrip('/')}/{name}.csv"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.option("header", True).csv(path)


# --- shipments -----------------------------------------------------------------------------------


def raw_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shipments(spark, table_path(data_dir, "shipments"))


def prepared_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_shipments(raw_shipments(spark, data_dir)).rows


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_demand(prepared_shipments(spark, data_dir))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def shipment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write the prepared table and the quarantine, return the prepared rows."""
    out = scratch_path(spark, "shipment_ingest")
    prep = prepare_shipments(raw_shipments(spark, data_dir))
    prep.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return _written(prep.rows, f"{out}/prepared")


def shipment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_shipments(raw_shipments(spark, data_dir)).quarantine


def shipment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipment_quality_report(raw_shipments(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rows(spark, data_dir)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_demand(prepared_shipments(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekday_pattern(daily_rows(spark, data_dir))


def day_type_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.day_type_pattern(daily_rows(spark, data_dir))


def zone_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_pattern(daily_rows(spark, data_dir))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_skus(daily_rows(spark, data_dir), 10)


def season_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.season_pattern(daily_rows(spark, data_dir))


def scoped_demand(spark: SparkSession, data_dir: str, zone: str = "냉동", since: str = "2024-07-01") -> DataFrame:
    return demand.scoped_demand(prepared_shipments(spark, data_dir), zone=zone, since=since)


# --- features --------------------------------------------------------------------------------------


def sku_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_demand_stats(daily_rows(spark, data_dir))


def sku_pattern_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_pattern_strength(daily_rows(spark, data_dir))


def sku_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_trend(daily_rows(spark, data_dir))


def sku_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_intermittency(daily_rows(spark, data_dir))


def sku_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_weekend_ratio(daily_rows(spark, data_dir))


def sku_primary_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_primary_zone(daily_rows(spark, data_dir))


def sku_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_features(daily_rows(spark, data_dir))


def sku_demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sku_demand_classes(features.sku_features(daily_rows(spark, data_dir)))


def approx_sku_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_sku_demand_quantiles(daily_rows(spark, data_dir))


# --- forecasts -------------------------------------------------------------------------------------


def first_seen_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.first_seen_skus(daily_rows(spark, data_dir), 5)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.moving_average_forecast(daily_rows(spark, data_dir), 7)


def exp_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.exp_smoothing_forecast(daily_rows(spark, data_dir), 0.3)


def weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.weekday_forecast(daily_rows(spark, data_dir))


def all_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.all_forecasts(daily_rows(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_metrics(forecast.all_forecasts(daily_rows(spark, data_dir)))


def horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-day horizon, also written as CSV with a byte-order mark."""
    out = scratch_path(spark, "horizon_forecast")
    horizon = _written(forecast.horizon_forecast(daily_rows(spark, data_dir), 7), f"{out}/horizon")
    sinks.write_forecast_csv(horizon, f"{out}/horizon_csv")
    return horizon


def recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.recent_demand(daily_rows(spark, data_dir), 30)


def horizon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.horizon_totals(forecast.horizon_forecast(daily_rows(spark, data_dir), 7))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(daily_rows(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_anomalies(daily_rows(spark, data_dir))


def croston_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.croston_forecast(daily_rows(spark, data_dir), 0.1)


def holt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.holt_forecast(daily_rows(spark, data_dir), 0.3, 0.1)


# --- report ----------------------------------------------------------------------------------------


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.dataset_overview(prepared_shipments(spark, data_dir))


def weekday_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.weekday_insights(daily_rows(spark, data_dir))


def zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.zone_share(daily_rows(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_rows(spark, data_dir).checkpoint(eager=True)
    return report.recommendations(report.weekday_insights(daily), report.zone_share(daily))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-section report, also written as one UTF-8 text file with lines in order."""
    # Every section reads the same rows: materialise them once.
    prepared = prepared_shipments(spark, data_dir).checkpoint(eager=True)
    lines = report.summary_report(prepared, demand.daily_demand(prepared).checkpoint(eager=True)).checkpoint(eager=True)
    sinks.write_report_text(lines, f"{scratch_path(spark, 'summary_report')}/summary_report.txt")
    return lines


# --- segmentation ------------------------------------------------------------------------------------


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.standardize_features(features.sku_features(daily_rows(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_features(spark, data_dir)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.sku_features(daily_rows(spark, data_dir)).checkpoint(eager=True)
    scaled = segment.standardize_features(feats).checkpoint(eager=True)
    return segment.kmeans_clusters(scaled, feats, k=4, seed=42, n_init=10)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.dbscan_clusters(scaled_features(spark, data_dir), eps=0.5, min_samples=2)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = scaled_features(spark, data_dir).checkpoint(eager=True)
    return segment.pca_projection(scaled)


def k_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.k_distance(scaled_features(spark, data_dir), k=5)


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = scaled_features(spark, data_dir).checkpoint(eager=True)
    return segment.select_k(scaled, range(2, 11))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = scaled_features(spark, data_dir).checkpoint(eager=True)
    return segment.cluster_stability(scaled, k=4, resamples=100)


# --- warehouse ledgers ---------------------------------------------------------------------------------


def inbound_rows(spark: SparkSession, data_dir: str) -> DataFrame | None:
    loaded = load_inbound(spark, table_path(data_dir, "inbound"))
    return loaded.rows if loaded is not None else None


def outbound_rows(spark: SparkSession, data_dir: str) -> DataFrame | None:
    loaded = load_outbound(spark, table_path(data_dir, "outbound"))
    return loaded.rows if loaded is not None else None


def inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return load_inventory(spark, table_path(data_dir, "inventory"))


def _need(df: DataFrame | None, name: str) -> DataFrame:
    if df is None:
        raise FileNotFoundError(f"table {name} is missing")
    return df


def _load_and_write(spark: SparkSession, loaded, name: str) -> DataFrame:
    if loaded is None:
        raise FileNotFoundError(f"table {name} is missing")
    out = scratch_path(spark, f"{name}_load")
    loaded.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return _written(loaded.rows, f"{out}/{name}")


def inbound_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inbound ledger, written with its quarantine; the file may be missing elsewhere."""
    return _load_and_write(spark, load_inbound(spark, table_path(data_dir, "inbound")), "inbound")


def outbound_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed outbound ledger, written with its quarantine."""
    return _load_and_write(spark, load_outbound(spark, table_path(data_dir, "outbound")), "outbound")


def inventory_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _need(inventory_rows(spark, data_dir), "inventory")


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_periods")


def period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_rows(_need(inbound_rows(spark, data_dir), "inbound"), report_periods(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _need(inbound_rows(spark, data_dir), "inbound")
    return periods.latest_rows(ledger, ["date", "in_cntr", "sku_code", "in_qty"], 5000)


def inbound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.inbound_summary(_need(inbound_rows(spark, data_dir), "inbound"), report_periods(spark, data_dir))


def outbound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.outbound_summary(_need(outbound_rows(spark, data_dir), "outbound"), report_periods(spark, data_dir))


def approx_period_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _need(inbound_rows(spark, data_dir), "inbound")
    return periods.approx_period_distinct_counts(ledger, report_periods(spark, data_dir))


def period_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_top_skus(
        inbound_rows(spark, data_dir), outbound_rows(spark, data_dir), report_periods(spark, data_dir)
    )


def period_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_samples(
        inbound_rows(spark, data_dir), outbound_rows(spark, data_dir), report_periods(spark, data_dir)
    )


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.inventory_summary(inventory_snapshot_load(spark, data_dir))


def period_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.period_context(
        inbound_rows(spark, data_dir),
        inventory_rows(spark, data_dir),
        outbound_rows(spark, data_dir),
        report_periods(spark, data_dir),
    )


def inventory_vs_outbound(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.inventory_vs_outbound(inventory_snapshot_load(spark, data_dir), _need(outbound_rows(spark, data_dir), "outbound"))


# --- questions -----------------------------------------------------------------------------------------


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.stock_reconciliation(
        _need(inventory_rows(spark, data_dir), "inventory"),
        _need(inbound_rows(spark, data_dir), "inbound"),
        _need(outbound_rows(spark, data_dir), "outbound"),
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.stock_ageing(inventory_snapshot_load(spark, data_dir), _need(inbound_rows(spark, data_dir), "inbound"))


def slotting_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.slotting_plan(inventory_snapshot_load(spark, data_dir), _need(outbound_rows(spark, data_dir), "outbound"))


def question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def flag_warehouse_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.flag_warehouse_questions(question_log(spark, data_dir))


def question_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.question_periods(question_log(spark, data_dir))


def grounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.grounded_prompts(
        question_log(spark, data_dir),
        inbound_rows(spark, data_dir),
        inventory_rows(spark, data_dir),
        outbound_rows(spark, data_dir),
    )


def segment_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_policies")


def shipment_feed_path(data_dir: str) -> str:
    return table_path(data_dir, "shipment_feed")
