"""Cluster drift from the shipment event feed.

A stored segmentation (scaler statistics, K-means centres and each SKU's
cluster) is built from the shipment history up to a cut-off day. The feed
reports the same shipments, so only its events after that day count. Each
SKU's daily boxes are the state of a stateful streaming operator, which starts
from the history. A micro-batch extends the series of the SKUs it mentions and
no others, recomputes their clustering features, scales them with the stored
scaler and measures the distance to the SKU's own centre. SKUs farther than the
threshold are flagged. Each micro-batch writes the flags of its SKUs to a
folder of its own, which a replay after a restart replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockpulse.functions.calendar import with_day_labels
from stockpulse.functions.text import strip_space
from stockpulse.operators import features, segment
from stockpulse.plans import jobs
from stockpulse.plans.tables import SnapshotTable
from stockpulse.session import scratch_path
from stockpulse.streaming.feed import read_feed_stream, unique_events

FLAG_SCHEMA = "sku_code bigint, cluster int, distance double, threshold double, drifted boolean"
#: Boxes of a SKU on a day (counted from 1970) in a zone; ``fed`` if they come from the feed.
SERIES_SCHEMA = "sku_code bigint, day int, temp_category string, daily_boxes double, fed boolean"
STATE_SCHEMA = "day array<int>, temp_category array<string>, daily_boxes array<double>"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums within each batch, so that a SKU with many events sends few rows to its task."""
    for batch in batches:
        keys = [n for n in batch.schema.names if n != "daily_boxes"]
        sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([("daily_boxes", "sum")])
        yield from sums.rename_columns([*keys, "daily_boxes"]).select(batch.schema.names).to_batches()


def _extend_series(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new boxes to the SKU's series, and return it whole if any came from the feed."""
    days, zones, boxes = state.get if state.exists else ((), (), ())
    series, fed = dict(zip(zip(days, zones), boxes, strict=True)), False
    for batch in batches:
        fed |= bool(batch["fed"].any())
        for day, zone, more in zip(batch["day"].tolist(), batch["temp_category"], batch["daily_boxes"].tolist(), strict=True):
            at = (day, zone if isinstance(zone, str) else None)
            series[at] = series.get(at, 0.0) + more
    days, zones, boxes = [d for d, _ in series], [z for _, z in series], list(series.values())
    state.update((days, zones, boxes))
    if fed:
        yield pd.DataFrame({"sku_code": key[0], "day": days, "temp_category": zones, "daily_boxes": boxes, "fed": True})


def distance_to_own_centre(feats: DataFrame, stats: DataFrame, centroids: list[list[float]], labels: DataFrame) -> DataFrame:
    scaled = segment.apply_scaler(feats, stats).join(labels, "sku_code")
    idx = F.col("cluster") + 1
    d2 = None
    for i, f in enumerate(segment.FEATS):
        c = F.element_at(F.array(*[F.lit(float(v[i])) for v in centroids]), idx)
        t = (F.col(f) - c) * (F.col(f) - c)
        d2 = t if d2 is None else d2 + t
    return scaled.select("sku_code", "cluster", F.sqrt(d2).alias("distance"))


def build_model(spark: SparkSession, history: DataFrame, root: str, k: int = 4, threshold: float | None = None, cutoff: dt.date | None = None) -> SnapshotTable:
    """Store the series up to the cut-off day, and the scaler, centres, labels and threshold that come from them."""
    if cutoff is None:
        day = history.agg(F.date_from_unix_date(F.percentile_approx(F.unix_date("date"), 0.75))).collect()[0][0]
        cutoff = day or dt.date.min
    past = history.filter(F.col("date") <= F.lit(cutoff))
    series = past.select("sku_code", F.unix_date("date").alias("day"), "temp_category", "daily_boxes", F.lit(False).alias("fed"))
    series.write.mode("overwrite").parquet(f"{root}/history")
    feats = features.sku_features(past).checkpoint(eager=True)
    stats = segment.scaler_stats(feats)
    scaled = segment.apply_scaler(feats, stats).checkpoint(eager=True)
    labels = segment.kmeans_fit(scaled, k).checkpoint(eager=True)
    by_id = dict(segment.centroids_of(scaled.join(labels, "sku_code")))
    centroids = [by_id.get(j, [0.0] * len(segment.FEATS)) for j in range(k)]
    if threshold is None:
        base = distance_to_own_centre(feats, stats, centroids, labels)
        threshold = float(base.agg(F.percentile_approx("distance", 0.95, 10000)).collect()[0][0])
    model = SnapshotTable(spark, f"{root}/model", "sku_code bigint, cluster int")
    model.commit(labels, stats=stats.collect()[0].asDict(), centroids=centroids, threshold=threshold, cutoff=cutoff.isoformat())
    return model


def latest_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's flag from the last micro-batch that mentioned it."""
    flags = spark.read.schema(f"{FLAG_SCHEMA}, batch_id bigint").parquet(f"{root}/flags")
    names = [c for c in flags.columns if c != "sku_code"]
    return flags.groupBy("sku_code").agg(F.max_by(F.struct(*names), "batch_id").alias("last")).select("sku_code", "last.*")


def run_cluster_drift(
    spark: SparkSession,
    history: DataFrame,
    folder: str,
    root: str,
    file_glob: str | None = None,
    k: int = 4,
    threshold: float | None = None,
    lateness: str = "3 days",
    cutoff: dt.date | None = None,
) -> DataFrame:
    """Build the stored model from ``history`` (daily rows), stream the feed against it and return the latest flags.

    ``threshold`` defaults to the 95th percentile of the training distances.
    ``cutoff`` is the last day taken from ``history``; later days come from the
    feed. It defaults to the day by which three quarters of the history's rows
    had occurred. Both are stored with the model, and a restart uses them.
    """
    model = SnapshotTable(spark, f"{root}/model", "sku_code bigint, cluster int")
    if model.state()["version"] == 0:
        model = build_model(spark, history, root, k, threshold, cutoff)
        spark.createDataFrame([], FLAG_SCHEMA).write.mode("overwrite").parquet(f"{root}/flags/batch_id=-1")
    held = model.state()
    stats, labels = spark.createDataFrame([held["stats"]]), model.read()
    limit = held["threshold"] if threshold is None else threshold

    def flag(series: DataFrame, batch_id: int) -> None:
        daily = with_day_labels(series.select("sku_code", F.date_from_unix_date("day").alias("date"), "temp_category", "daily_boxes"))
        found = distance_to_own_centre(features.sku_features(daily), stats, held["centroids"], labels)
        found = found.select("sku_code", "cluster", "distance", F.lit(limit).alias("threshold"), (F.col("distance") > limit).alias("drifted"))
        found.write.mode("overwrite").parquet(f"{root}/flags/batch_id={batch_id}")

    later = F.to_date("event_time") > F.lit(held["cutoff"]).cast("date")
    events = unique_events(read_feed_stream(spark, folder, file_glob).filter(later), lateness).select(
        "sku_code", F.unix_date(F.to_date("event_time")).alias("day"), strip_space(F.col("degr")).alias("temp_category"),
        F.coalesce("box_qty", F.lit(0.0)).alias("daily_boxes"), F.lit(True).alias("fed"),
    )
    past = spark.readStream.schema(SERIES_SCHEMA).parquet(f"{root}/history")
    series = past.unionByName(events.mapInArrow(_summed, SERIES_SCHEMA)).groupBy("sku_code")
    query = (
        series.applyInPandasWithState(_extend_series, SERIES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
        .writeStream.foreachBatch(flag)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_flags(spark, root)


def cluster_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "cluster_drift")
    return run_cluster_drift(spark, jobs.daily_rows(spark, data_dir), data_dir, root, file_glob="shipment_feed.parquet")
