"""Daily and weekly demand, and the demand profiles built on daily rows.

``daily_demand`` is the base table of every pattern, feature and forecast.
It groups on (date, sku_code, temp_category), so the shuffle spreads even a
SKU that holds a large share of all shipment rows over many tasks, and the
map-side partial sums shrink the rows before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.calendar import SEASON_LABELS, WEEKDAY_LABELS, with_day_labels, year_week
from stockpulse.functions.numeric import round_half_even
from stockpulse.functions.text import strip_space

DAILY_COLUMNS = [
    "date", "sku_code", "temp_category", "dayofweek", "weekday_kr", "season", "is_weekend", "day_type",
    "daily_boxes", "daily_pieces", "daily_qty", "daily_pallets",
]


def _zero_sum(col: str):
    """Sum skipping NULLs; 0 when every value is NULL."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def daily_demand(prepared: DataFrame) -> DataFrame:
    """Sum boxes, pieces, qty and pallets per (date, sku_code, temp_category).

    Rows with a NULL SKU or zone are left out; junk box text (NULL) sums as 0.
    Calendar labels are derived after the aggregation, from the date key.
    """
    keyed = prepared.filter(F.col("sku_code").isNotNull() & F.col("temp_category").isNotNull())
    agg = keyed.groupBy("date", "sku_code", "temp_category").agg(
        _zero_sum("box_qty").alias("daily_boxes"),
        _zero_sum("pcs_change").alias("daily_pieces"),
        _zero_sum("in_qty").alias("daily_qty"),
        _zero_sum("plt_change").alias("daily_pallets"),
    )
    return with_day_labels(agg).select(*DAILY_COLUMNS)


def weekly_demand(prepared: DataFrame) -> DataFrame:
    """Sum boxes, pieces and qty per Monday-based ``YYYY-Www``, SKU and zone."""
    keyed = prepared.filter(F.col("sku_code").isNotNull() & F.col("temp_category").isNotNull())
    return (
        keyed.withColumn("year_week", year_week("date"))
        .groupBy("year_week", "sku_code", "temp_category")
        .agg(
            _zero_sum("box_qty").alias("weekly_boxes"),
            F.min("date").alias("week_start_date"),
            _zero_sum("pcs_change").alias("weekly_pieces"),
            _zero_sum("in_qty").alias("weekly_qty"),
        )
        .select("year_week", "sku_code", "temp_category", "weekly_boxes", "week_start_date", "weekly_pieces", "weekly_qty")
    )


def _labels_frame(spark, name_order: str, name_label: str, labels: list[str], start: int) -> DataFrame:
    rows = [(i + start, lab) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, f"{name_order} int, {name_label} string")


def weekday_pattern(daily: DataFrame) -> DataFrame:
    """Seven rows, Monday (0) to Sunday (6): mean, total and sample std of boxes; mean and total qty.

    Means are per daily row. A weekday with no rows keeps its row with NULLs.
    Measures are rounded to two decimals, half to even.
    """
    agg = daily.groupBy("dayofweek").agg(
        F.avg("daily_boxes").alias("avg_boxes"),
        F.sum("daily_boxes").alias("total_boxes"),
        F.stddev_samp("daily_boxes").alias("std_boxes"),
        F.avg("daily_qty").alias("avg_qty"),
        F.sum("daily_qty").alias("total_qty"),
    )
    days = _labels_frame(daily.sparkSession, "dayofweek", "weekday_kr", WEEKDAY_LABELS, 0)
    measures = ["avg_boxes", "total_boxes", "std_boxes", "avg_qty", "total_qty"]
    return (
        days.join(F.broadcast(agg), "dayofweek", "left")
        .select("dayofweek", "weekday_kr", *[round_half_even(m).alias(m) for m in measures])
        .orderBy("dayofweek")
    )


def day_type_pattern(daily: DataFrame) -> DataFrame:
    """Mean daily boxes per day type (평일, 주말) present."""
    return daily.groupBy("day_type").agg(F.avg("daily_boxes").alias("avg_boxes")).orderBy("day_type")


def zone_pattern(daily: DataFrame) -> DataFrame:
    """Per zone: totals, means, sample std, and ranks by total and by mean (ties by zone text)."""
    agg = daily.groupBy("temp_category").agg(
        F.sum("daily_boxes").alias("total_boxes"),
        F.avg("daily_boxes").alias("avg_boxes"),
        F.stddev_samp("daily_boxes").alias("std_boxes"),
        F.sum("daily_qty").alias("total_qty"),
        F.avg("daily_qty").alias("avg_qty"),
    )
    # One row per zone: a handful of rows, so an unpartitioned window is cheap.
    by_total = Window.orderBy(F.desc("total_boxes"), F.asc("temp_category"))
    by_mean = Window.orderBy(F.desc("avg_boxes"), F.asc("temp_category"))
    ranked = agg.withColumns(
        {"rank_by_total": F.row_number().over(by_total), "rank_by_mean": F.row_number().over(by_mean)}
    )
    measures = ["total_boxes", "avg_boxes", "std_boxes", "total_qty", "avg_qty"]
    return ranked.select(
        "temp_category", *[round_half_even(m).alias(m) for m in measures], "rank_by_total", "rank_by_mean"
    ).orderBy("rank_by_total")


def sku_totals(daily: DataFrame) -> DataFrame:
    """Per SKU over all zones: total and mean boxes, daily-row count and total qty."""
    return daily.groupBy("sku_code").agg(
        F.sum("daily_boxes").alias("total_boxes"),
        F.avg("daily_boxes").alias("avg_boxes"),
        F.count(F.lit(1)).alias("days_count"),
        F.sum("daily_qty").alias("total_qty"),
    )


def top_skus(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the most boxes, ties to the smaller code, ranked 1..n.

    The limit is the feature: Spark plans it as a per-partition top-n
    (``TakeOrderedAndProject``), so only ``n`` rows per task reach the final sort.
    """
    top = sku_totals(daily).orderBy(F.desc("total_boxes"), F.asc("sku_code")).limit(n)
    w = Window.orderBy(F.desc("total_boxes"), F.asc("sku_code"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "sku_code",
        "total_boxes",
        round_half_even("avg_boxes").alias("avg_boxes"),
        "days_count",
        "total_qty",
    )


def season_pattern(daily: DataFrame) -> DataFrame:
    """Four rows, 봄 to 겨울: total, mean and row count of boxes, total qty; empty seasons keep NULLs."""
    agg = daily.groupBy("season").agg(
        F.sum("daily_boxes").alias("total_boxes"),
        F.avg("daily_boxes").alias("avg_boxes"),
        F.count(F.lit(1)).alias("days_count"),
        F.sum("daily_qty").alias("total_qty"),
    )
    seasons = _labels_frame(daily.sparkSession, "season_order", "season", SEASON_LABELS, 1)
    return (
        seasons.join(F.broadcast(agg), "season", "left")
        .select(
            "season_order",
            "season",
            round_half_even("total_boxes").alias("total_boxes"),
            round_half_even("avg_boxes").alias("avg_boxes"),
            "days_count",
            round_half_even("total_qty").alias("total_qty"),
        )
        .orderBy("season_order")
    )


def scoped_demand(prepared: DataFrame, zone: str | None = None, since=None, by_file: bool = True) -> DataFrame:
    """Daily demand for one zone from a date floor onward, kept apart per source file.

    ``zone`` compares after trimming; ``since`` is inclusive. With ``by_file``
    the source file is a further key, so late rows from another month's file
    form their own rows. The filters are plain predicates on the prepared rows,
    so they reach the scan when the source is a columnar table.
    """
    rows = prepared.filter(F.col("sku_code").isNotNull() & F.col("temp_category").isNotNull())
    if zone is not None:
        rows = rows.filter(F.col("temp_category") == strip_space(F.lit(zone)))
    if since is not None:
        rows = rows.filter(F.col("date") >= F.lit(since).cast("date"))
    keys = (["src_file"] if by_file else []) + ["date", "sku_code", "temp_category"]
    return rows.groupBy(*keys).agg(
        _zero_sum("box_qty").alias("daily_boxes"),
        _zero_sum("pcs_change").alias("daily_pieces"),
        _zero_sum("in_qty").alias("daily_qty"),
        _zero_sum("plt_change").alias("daily_pallets"),
    )


def demand_anomalies(daily: DataFrame, days: int = 30, least_days: int = 7, deviations: float = 3.0) -> DataFrame:
    """Dates on which a SKU's boxes lie more than ``deviations`` standard deviations from its recent mean.

    Recent are the dates with demand rows among the ``days`` before; a date with under ``least_days`` of them is not
    judged. Only the past counts, so later rows never change an alert.
    """
    per_day = daily.groupBy("sku_code", "date").agg(F.sum("daily_boxes").alias("boxes"))
    recent = Window.partitionBy("sku_code").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    judged = per_day.select(
        "sku_code", "date", "boxes", F.count("boxes").over(recent).cast("int").alias("recent_days"),
        F.avg("boxes").over(recent).alias("recent_mean"), F.stddev_samp("boxes").over(recent).alias("recent_std"),
    )
    far = F.abs(F.col("boxes") - F.col("recent_mean")) > deviations * F.col("recent_std") + 1e-6
    return judged.filter((F.col("recent_days") >= least_days) & far)
