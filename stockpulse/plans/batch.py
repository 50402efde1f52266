"""End-to-end batch runs: demand forecasting, SKU segmentation, question answering.

Each run writes its tables to an output folder, replacing what an earlier run
left there, and returns its main result read back from what it wrote. Shared
intermediate tables (prepared rows, daily demand) are written once and read
back, which cuts lineage and lets every later stage start from durable
storage if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import demand, features, forecast, questions, report, segment
from stockpulse.operators.prepare import prepare_shipments
from stockpulse.plans import jobs
from stockpulse.session import scratch_path
from stockpulse.sources import sinks
from stockpulse.sources.shipments import read_shipments
from stockpulse.sources.warehouse import path_exists


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def demand_forecast_run(spark: SparkSession, source, out_dir: str, horizon_days: int = 7) -> DataFrame:
    """Raw shipments to prepared rows, daily and weekly demand, features, metrics, horizon and report.

    Writes ``prepared``, ``quarantine``, ``daily``, ``weekly``, ``sku_features``,
    ``forecast_metrics`` and ``horizon`` (Parquet), ``horizon_csv`` (CSV with a
    UTF-8 byte-order mark) and ``summary_report.txt``. Returns the horizon.
    """
    out = out_dir.rstrip("/")
    raw = read_shipments(spark, source)
    prep = prepare_shipments(raw)
    prep.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    prepared = _write(prep.rows, f"{out}/prepared")
    daily = _write(demand.daily_demand(prepared), f"{out}/daily")
    demand.weekly_demand(prepared).write.mode("overwrite").parquet(f"{out}/weekly")
    features.sku_features(daily).write.mode("overwrite").parquet(f"{out}/sku_features")
    forecast.forecast_metrics(forecast.all_forecasts(daily)).write.mode("overwrite").parquet(f"{out}/forecast_metrics")
    horizon = _write(forecast.horizon_forecast(daily, horizon_days), f"{out}/horizon")
    sinks.write_forecast_csv(horizon, f"{out}/horizon_csv")
    sinks.write_report_text(report.summary_report(prepared, daily), f"{out}/summary_report.txt")
    return horizon


def sku_segmentation_run(spark: SparkSession, daily: DataFrame, out_dir: str, k: int = 4) -> DataFrame:
    """Features, K-means segments and their summaries; returns the labelled feature table.

    Writes ``labelled``, ``cluster_sizes``, ``cluster_profiles``,
    ``interpret_clusters`` and ``pca_projection``.
    """
    out = out_dir.rstrip("/")
    feats = _write(features.sku_features(daily), f"{out}/sku_features")
    labelled = _write(segment.segment_skus(feats, k=k), f"{out}/labelled")
    segment.cluster_sizes(labelled).write.mode("overwrite").parquet(f"{out}/cluster_sizes")
    segment.cluster_profiles(labelled).write.mode("overwrite").parquet(f"{out}/cluster_profiles")
    segment.interpret_clusters(labelled).write.mode("overwrite").parquet(f"{out}/interpret_clusters")
    scaled = segment.standardize_features(feats)
    segment.pca_projection(scaled).write.mode("overwrite").parquet(f"{out}/pca_projection")
    return labelled


PROMPTS = "question_id bigint, is_warehouse boolean, context string, prompt string"


def question_answer_run(
    spark: SparkSession,
    questions_df: DataFrame,
    inbound: DataFrame | None,
    inventory: DataFrame | None,
    outbound: DataFrame | None,
    out_dir: str,
) -> DataFrame:
    """Answer every question not answered yet and append the prompts to ``<out>/prompts``.

    Questions already present in the prompt table are skipped, so a rerun
    after a stop adds no duplicates. Returns the whole prompt table.
    """
    out = f"{out_dir.rstrip('/')}/prompts"
    # A declared schema, as a run stopped during its first write leaves a folder without a readable file.
    done = spark.read.schema(PROMPTS).parquet(out).select("question_id") if path_exists(spark, out) else None
    todo = questions_df if done is None else questions_df.join(done, "question_id", "left_anti")
    answered = questions.answer_questions(todo, inbound, inventory, outbound).select(
        "question_id", "is_warehouse", "context", "prompt"
    )
    answered.write.mode("append").parquet(out)
    return spark.read.parquet(out)


# --- jobs over a folder of tables ----------------------------------------------------------------------


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast_run(spark, jobs.table_path(data_dir, "shipments"), scratch_path(spark, "demand_forecast_run"))


def sku_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "sku_segmentation_run")
    daily = _write(jobs.daily_rows(spark, data_dir), f"{out}/daily")
    return sku_segmentation_run(spark, daily, out)


def question_answer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_answer_run(
        spark,
        jobs.question_log(spark, data_dir),
        jobs.inbound_rows(spark, data_dir),
        jobs.inventory_rows(spark, data_dir),
        jobs.outbound_rows(spark, data_dir),
        scratch_path(spark, "question_answer_run"),
    ).select("question_id", "is_warehouse", "context", "prompt")
