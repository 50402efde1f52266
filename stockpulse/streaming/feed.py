"""Daily demand kept current from the shipment event feed with Structured Streaming.

The feed is read as a stream with a declared schema. Each event counts once:
redeliveries and repeated rows share (event_id, event_time), and
``dropDuplicates`` under an event-time watermark keeps that state bounded.
Events older than the watermark (the latest event time seen, minus the
lateness bound) may be dropped; all others count. Every micro-batch is summed
per (date, SKU, zone) and added into a snapshot table whose commit records the
batch id, so a replayed batch after a restart is skipped and nothing counts
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.text import strip_space
from stockpulse.plans.tables import SnapshotTable
from stockpulse.session import scratch_path

FEED_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, sku_code bigint, degr string, "
    "box_qty double, site string"
)
FEED_DAILY_SCHEMA = "date date, sku_code bigint, temp_category string, daily_boxes double, events bigint"


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """The feed folder as a stream; event and receipt times as session-zone timestamps."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder).withColumns(
        {"event_time": F.col("event_time").cast("timestamp"), "received_at": F.col("received_at").cast("timestamp")}
    )


def unique_events(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    return stream.withWatermark("event_time", lateness).dropDuplicates(["event_id", "event_time"])


def _batch_daily(batch: DataFrame) -> DataFrame:
    return batch.groupBy(
        F.to_date("event_time").alias("date"), "sku_code", strip_space(F.col("degr")).alias("temp_category")
    ).agg(F.coalesce(F.sum("box_qty"), F.lit(0.0)).alias("daily_boxes"), F.count(F.lit(1)).alias("events"))


def merge_feed_daily(current: DataFrame, add: DataFrame) -> DataFrame:
    keys = ["date", "sku_code", "temp_category"]
    return current.unionByName(add).groupBy(*keys).agg(
        F.sum("daily_boxes").alias("daily_boxes"), F.sum("events").cast("bigint").alias("events")
    )


def run_feed_daily(
    spark: SparkSession,
    folder: str,
    table_root: str,
    checkpoint: str,
    file_glob: str | None = None,
    lateness: str = "3 days",
    available_now: bool = True,
) -> SnapshotTable:
    """Run the stream (to the end of the available input by default) into the daily table."""
    table = SnapshotTable(spark, table_root, FEED_DAILY_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        st = table.state()
        if batch_id <= st.get("last_batch", -1):
            return
        table.commit(merge_feed_daily(table.read(), _batch_daily(batch)), last_batch=batch_id)

    events = unique_events(read_feed_stream(spark, folder, file_glob), lateness)
    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return table


def shipment_feed_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "shipment_feed_daily")
    table = run_feed_daily(spark, data_dir, f"{root}/table", f"{root}/checkpoint", file_glob="shipment_feed.parquet")
    return table.read()
