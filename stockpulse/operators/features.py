"""Per-SKU demand features over daily rows.

Every feature pools a SKU's zones. The combined ``sku_features`` is one
shuffle by SKU: a row-position window and one aggregate over the same
partitioning, so Spark plans no second exchange. A SKU's daily rows are
bounded by the calendar (days x zones), not by shipment volume, so even the
busiest SKU's group stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import sample_std_of_array
from stockpulse.functions.ranking import exact_median

Y = "daily_boxes"

# The seven clustering inputs, in vector order.
CLUSTER_FEATURES = [
    "mean_demand",
    "cv",
    "weekday_pattern_strength",
    "seasonal_pattern_strength",
    "trend",
    "zero_demand_ratio",
    "weekend_ratio",
]

FEATURE_COLUMNS = [
    "sku_code", "mean_demand", "std_demand", "max_demand", "min_demand", "total_demand", "cv",
    "weekday_pattern_strength", "seasonal_pattern_strength", "trend", "zero_demand_ratio",
    "weekend_ratio", "primary_temp", "num_days",
]

SEASON_NAMES = ["봄", "여름", "가을", "겨울"]


def _stats_aggs() -> list[Column]:
    return [
        F.avg(Y).alias("mean_demand"),
        F.stddev_samp(Y).alias("std_demand"),
        F.max(Y).alias("max_demand"),
        F.min(Y).alias("min_demand"),
        F.sum(Y).alias("total_demand"),
        F.count(F.lit(1)).alias("num_days"),
    ]


def _cv() -> Column:
    m = F.col("mean_demand")
    return F.when(m <= 0, F.lit(0.0)).otherwise(F.col("std_demand") / m)


def _pattern_aggs() -> list[Column]:
    by_day = [F.avg(F.when(F.col("dayofweek") == d, F.col(Y))) for d in range(7)]
    by_season = [F.avg(F.when(F.col("season") == s, F.col(Y))) for s in SEASON_NAMES]
    return [F.array(*by_day).alias("_dow_means"), F.array(*by_season).alias("_season_means")]


def _pattern_cols() -> dict[str, Column]:
    return {
        "weekday_pattern_strength": sample_std_of_array(F.col("_dow_means")),
        "seasonal_pattern_strength": sample_std_of_array(F.col("_season_means")),
    }


def _weekend_aggs() -> list[Column]:
    return [
        F.avg(F.when(F.col("is_weekend") == 1, F.col(Y))).alias("_we"),
        F.avg(F.when(F.col("is_weekend") == 0, F.col(Y))).alias("_wd"),
    ]


def _weekend_ratio() -> Column:
    wd = F.col("_wd")
    return F.when(wd.isNull() | (wd <= 0), F.lit(0.0)).otherwise(F.col("_we") / wd)


def _zero_ratio_agg() -> Column:
    return (F.count_if(F.col(Y) == 0) / F.count(F.lit(1))).alias("zero_demand_ratio")


def _with_position(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("sku_code").orderBy("date", "temp_category")
    return daily.withColumn("_pos", (F.row_number().over(w) - 1).cast("double"))


def _trend_agg() -> Column:
    return F.coalesce(F.regr_slope(F.col(Y), F.col("_pos")), F.lit(0.0)).alias("trend")


def sku_demand_stats(daily: DataFrame) -> DataFrame:
    """Mean, sample std, max, min, total, row count and coefficient of variation per SKU."""
    return (
        daily.groupBy("sku_code")
        .agg(*_stats_aggs())
        .withColumn("cv", _cv())
        .select("sku_code", "mean_demand", "std_demand", "max_demand", "min_demand", "total_demand", "num_days", "cv")
    )


def sku_pattern_strength(daily: DataFrame) -> DataFrame:
    """Sample std of the SKU's per-weekday means and of its per-season means."""
    return (
        daily.groupBy("sku_code")
        .agg(*_pattern_aggs())
        .withColumns(_pattern_cols())
        .select("sku_code", "weekday_pattern_strength", "seasonal_pattern_strength")
    )


def sku_trend(daily: DataFrame) -> DataFrame:
    """Least-squares slope of daily boxes on row position (date, zone order); 0 for one row."""
    return _with_position(daily).groupBy("sku_code").agg(_trend_agg())


def sku_intermittency(daily: DataFrame) -> DataFrame:
    """Share of the SKU's daily rows with zero boxes."""
    return daily.groupBy("sku_code").agg(_zero_ratio_agg())


def sku_weekend_ratio(daily: DataFrame) -> DataFrame:
    """Weekend mean over weekday mean; 0 without a positive weekday mean."""
    return daily.groupBy("sku_code").agg(*_weekend_aggs()).select("sku_code", _weekend_ratio().alias("weekend_ratio"))


def sku_primary_zone(daily: DataFrame) -> DataFrame:
    """The zone on most of the SKU's daily rows; ties to the zone first in code-point order."""
    return daily.groupBy("sku_code").agg(F.mode("temp_category", True).alias("primary_temp"))


def sku_features(daily: DataFrame) -> DataFrame:
    """The fourteen-column SKU feature table, in one pass over daily rows."""
    agg = _with_position(daily).groupBy("sku_code").agg(
        *_stats_aggs(),
        *_pattern_aggs(),
        _trend_agg(),
        _zero_ratio_agg(),
        *_weekend_aggs(),
        F.mode("temp_category", True).alias("primary_temp"),
    )
    return agg.withColumns({"cv": _cv(), **_pattern_cols(), "weekend_ratio": _weekend_ratio()}).select(*FEATURE_COLUMNS)


def sku_demand_classes(features: DataFrame) -> DataFrame:
    """Variability band, intermittency band and demand-versus-variability quadrant per SKU."""
    cv = F.col("cv")
    z = F.col("zero_demand_ratio")
    med = exact_median(features, "mean_demand")
    level = F.when(F.col("mean_demand") > F.col("_median"), F.lit("고수요")).otherwise(F.lit("저수요"))
    return (
        features.crossJoin(F.broadcast(med))
        .select(
            "sku_code",
            F.when(cv < 0.5, "안정적").when(cv < 1.0, "중간 변동성").when(cv >= 1.0, "높은 변동성").alias("cv_band"),
            F.when(z < 0.1, "안정적").when(z < 0.3, "간헐적").when(z >= 0.3, "매우 불규칙").alias("zero_band"),
            level.alias("demand_level"),
            F.when(cv.isNotNull(), F.concat(level, F.lit("-"), F.when(cv < 1.0, "저변동").otherwise("고변동"))).alias(
                "quadrant"
            ),
        )
    )


def approx_sku_demand_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each SKU's daily boxes, plus the exact row count.

    ``percentile_approx`` keeps a bounded sketch per SKU and merges partial
    sketches across tasks, so the cost stays flat however many rows a SKU has;
    the rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(Y, [0.5, 0.9, 0.99], accuracy)
    return (
        daily.groupBy("sku_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sku_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
