"""Demand forecasts per SKU and their error metrics.

A SKU's series is its daily rows, all zones together, ordered by
(date, temp_category); gaps between dates are not filled, so windows count
rows. Moving averages and weekday means are window functions. The smoothing
recurrences (exponential, Holt, Croston) of ``smoothing`` run over rows
hash-partitioned by SKU. All per-SKU work shares that one shuffle by
``sku_code``: the windows and the recurrences reuse its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.calendar import weekday_label
from stockpulse.functions.numeric import round_half_even
from stockpulse.operators import smoothing
from stockpulse.operators.smoothing import SERIES_ORDER

KEYS = ["date", "sku_code", "temp_category"]
MODELS = ["moving_average", "exponential_smoothing", "weekday_pattern"]


def _series_window():
    return Window.partitionBy("sku_code").orderBy(*SERIES_ORDER)


def first_seen_skus(daily: DataFrame, n: int = 5) -> DataFrame:
    """Daily rows of the ``n`` SKUs with the earliest first date (ties by smaller code).

    The SKU list is a top-``n`` (bounded by ``n``), so broadcasting it into a
    semi-join is safe at any data size.
    """
    first = daily.groupBy("sku_code").agg(F.min("date").alias("_first")).orderBy("_first", "sku_code").limit(n)
    return daily.join(F.broadcast(first.select("sku_code")), "sku_code", "left_semi").select(*daily.columns)


def moving_average_forecast(daily: DataFrame, window: int = 7) -> DataFrame:
    """``ma_7d``: mean of this and up to ``window - 1`` earlier rows; ``forecast``: the previous row's."""
    w = _series_window()
    return daily.select(
        *KEYS,
        "daily_boxes",
        F.avg("daily_boxes").over(w.rowsBetween(1 - window, 0)).alias("ma_7d"),
        F.avg("daily_boxes").over(w.rowsBetween(-window, -1)).alias("forecast"),
    )


def weekday_forecast(daily: DataFrame, causal: bool = False) -> DataFrame:
    """Weekday-mean forecast: each row gets its SKU's mean boxes on that weekday, zones pooled.

    By default the mean is in-sample (all of the SKU's rows on that weekday,
    the row itself included). With ``causal`` only earlier rows of that
    weekday count, in (date, zone) order, so the score is out-of-sample; the
    first such row has no forecast.
    """
    w = Window.partitionBy("sku_code", "dayofweek")
    if causal:
        w = w.orderBy(*SERIES_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*KEYS, "dayofweek", "daily_boxes", F.avg("daily_boxes").over(w).alias("forecast"))


def _by_sku(daily: DataFrame) -> DataFrame:
    """Hash-partition daily rows by SKU: the one shuffle every per-SKU step reuses."""
    return daily.repartition("sku_code")


def exp_smoothing_forecast(daily: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Simple exponential smoothing of every SKU's daily boxes with one-step forecasts."""
    rows = smoothing.with_columns(_by_sku(daily.select(*KEYS, "daily_boxes")), ["ema", "fc_exponential_smoothing"], smoothing.exponential(alpha))
    return rows.withColumnRenamed("fc_exponential_smoothing", "forecast")


def holt_forecast(daily: DataFrame, alpha: float = 0.3, beta: float = 0.1) -> DataFrame:
    """Additive-trend (Holt) smoothing with one-step forecasts; forecast NULL on the first row."""
    rows = smoothing.with_columns(_by_sku(daily.select(*KEYS, "daily_boxes")), ["level", "trend", "fc_holt"], smoothing.holt(alpha, beta))
    return rows.withColumnRenamed("fc_holt", "forecast")


def croston_forecast(daily: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Croston's intermittent-demand forecast per SKU from its per-date box totals."""
    schema = "sku_code bigint, demands bigint, size_level double, interval_level double, forecast double"
    rows = _by_sku(daily.select("sku_code", *SERIES_ORDER, "daily_boxes"))
    return smoothing.map_series(rows, schema, lambda _, series: smoothing.croston_levels(series, alpha))


def all_forecasts(daily: DataFrame, window: int = 7, alpha: float = 0.3) -> DataFrame:
    """The moving-average, exponential-smoothing and weekday forecasts of every daily row.

    One shuffle by SKU feeds both windows and the smoothing; ``stack`` turns
    the three forecast columns into rows keyed by ``model``.
    """
    return long_forecasts(with_model_forecasts(daily, {"exponential_smoothing": smoothing.exponential(alpha)}, window), MODELS)


def with_model_forecasts(daily: DataFrame, smoothed: dict, window: int = 7) -> DataFrame:
    """Daily rows with a column ``fc_<model>`` for the moving average, the weekday means and each smoothing model."""
    w = _series_window()
    wd = Window.partitionBy("sku_code", "dayofweek")
    base = _by_sku(daily).select(
        *KEYS,
        "dayofweek",
        "daily_boxes",
        F.avg("daily_boxes").over(w.rowsBetween(-window, -1)).alias("fc_moving_average"),
        F.avg("daily_boxes").over(wd).alias("fc_weekday_pattern"),
    )
    return smoothing.with_columns(base, [f"fc_{m}" for m in smoothed], *smoothed.values())


def long_forecasts(wide: DataFrame, models: list[str]) -> DataFrame:
    stack = ", ".join(f"'{m}', fc_{m}" for m in models)
    return wide.selectExpr(
        f"stack({len(models)}, {stack}) as (model, forecast)", "date", "sku_code", "temp_category", "daily_boxes as actual"
    ).select("model", "date", "sku_code", "temp_category", "actual", "forecast")


def error_metrics(forecasts: DataFrame, by: list[str], rounded: bool = True) -> DataFrame:
    """MAE, RMSE and MAPE over rows with both actual and forecast, grouped by ``by``.

    MAPE divides by actual + 1 and skips rows whose actual is -1. All three are
    rounded to two decimals, half to even, unless ``rounded`` is false.
    """
    scored = forecasts.filter(F.col("actual").isNotNull() & F.col("forecast").isNotNull())
    err = F.col("actual") - F.col("forecast")
    ape = F.when(F.col("actual") != -1, F.abs(err / (F.col("actual") + 1)))
    metrics = {"mae": F.avg(F.abs(err)), "rmse": F.sqrt(F.avg(err * err)), "mape": F.avg(ape) * 100}
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), *[(round_half_even(m) if rounded else m).alias(name) for name, m in metrics.items()]
    )


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Error metrics per model, pooled over every SKU's rows."""
    return error_metrics(forecasts, ["model"])


def _horizon_means(daily: DataFrame, days: int) -> DataFrame:
    """Each (SKU, zone)'s weekday mean on the ``days`` dates after the latest daily date; few dates, so broadcast."""
    means = daily.groupBy("sku_code", "temp_category", "dayofweek").agg(F.avg("daily_boxes").alias("_mean"))
    last = daily.agg(F.max("date").alias("_last"))
    future = last.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days))).alias("date"))
    return means.join(F.broadcast(future.withColumn("dayofweek", F.weekday("date"))), "dayofweek")


def horizon_forecast(daily: DataFrame, days: int = 7) -> DataFrame:
    """For each of the ``days`` dates after the latest daily date, each (SKU, zone)'s weekday mean.

    A pair never seen on a weekday gets no row for that date.
    """
    return _horizon_means(daily, days).select(
        "date",
        weekday_label(F.col("dayofweek")).alias("weekday"),
        "sku_code",
        "temp_category",
        round_half_even("_mean", 1).alias("forecast_boxes"),
    )


def next_week(daily: DataFrame) -> DataFrame:
    """``sku_code, week_boxes``: the seven-day forecast of every SKU, summed over dates and zones before rounding."""
    return _horizon_means(daily, 7).groupBy("sku_code").agg(F.sum("_mean").alias("week_boxes"))


def forecast_backtest(daily: DataFrame, window: int = 7, alpha: float = 0.3) -> DataFrame:
    """Errors of the three models per SKU on weeks they have not seen, and which model is best.

    A row's forecasts use only rows of its SKU dated before the Monday of its week. Rows count once all three
    forecasts exist, so every model faces the same ones. The lowest MAE is best, equal ones by model name.
    """
    week = F.floor((F.unix_date("date") + 3) / 7)  # day 0 was a Thursday
    rows = exp_smoothing_forecast(daily, alpha).select(*KEYS, "daily_boxes", "ema", week.alias("week"), F.weekday("date").alias("weekday"))
    rows = rows.withColumn("mean", F.avg("daily_boxes").over(_series_window().rowsBetween(1 - window, 0)))
    before = Window.partitionBy("sku_code").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    same_weekday = Window.partitionBy("sku_code", "weekday").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    wide = rows.withColumn("last", F.max(F.struct(*SERIES_ORDER, "mean", "ema")).over(before)).select(
        *KEYS,
        "daily_boxes",
        F.col("last.mean").alias("fc_moving_average"),
        F.col("last.ema").alias("fc_exponential_smoothing"),
        F.avg("daily_boxes").over(same_weekday).alias("fc_weekday_pattern"),
    )
    scored = long_forecasts(wide.filter(F.col("fc_weekday_pattern").isNotNull()), MODELS)
    errors = error_metrics(scored, ["sku_code", "model"], rounded=False)
    of_sku = Window.partitionBy("sku_code")
    errors = errors.withColumn("_least", F.min("mae").over(of_sku) + 1e-6)
    best = F.min(F.when(F.col("mae") <= F.col("_least"), F.col("model"))).over(of_sku)
    return errors.withColumn("best", F.col("model") == best).drop("_least")


def recent_demand(daily: DataFrame, days_back: int = 30, sku=None) -> DataFrame:
    """The last ``days_back`` days of one SKU (default: most boxes) with a 7-row moving average."""
    if sku is None:
        pick = (
            daily.groupBy("sku_code")
            .agg(F.sum("daily_boxes").alias("_total"))
            .orderBy(F.desc("_total"), F.asc("sku_code"))
            .limit(1)
            .select("sku_code")
        )
        rows = daily.join(F.broadcast(pick), "sku_code", "left_semi")
    else:
        rows = daily.filter(F.col("sku_code") == F.lit(sku))
    rows = rows.withColumn("_last", F.max("date").over(Window.partitionBy("sku_code")))
    kept = rows.filter(F.col("date") >= F.date_sub("_last", days_back))
    w = Window.partitionBy("sku_code").orderBy(*SERIES_ORDER).rowsBetween(-6, 0)
    return kept.select(*KEYS, "daily_boxes", F.avg("daily_boxes").over(w).alias("ma_7d"))


def horizon_totals(horizon: DataFrame) -> DataFrame:
    """Forecast totals per date (level 'date') and per SKU (level 'sku') in one grouping-sets pass."""
    g = horizon.groupingSets([["date"], ["sku_code"]], "date", "sku_code").agg(
        F.sum("forecast_boxes").alias("total_forecast"), F.grouping_id().alias("_gid")
    )
    return g.select(
        F.when(F.col("_gid") == 1, F.lit("date")).otherwise(F.lit("sku")).alias("level"),
        "date",
        "sku_code",
        "total_forecast",
    )


def routed_forecast(daily: DataFrame, ranks: DataFrame, policies: DataFrame) -> DataFrame:
    """Score each segment's routed model on its SKUs' daily rows.

    ``ranks`` maps sku_code to cluster_rank; ``policies`` maps cluster_rank to
    forecast_model (moving_average, exponential_smoothing, weekday_pattern,
    holt or croston). Both are small per-segment tables joined by key.
    """
    wide = with_model_forecasts(daily, {"exponential_smoothing": smoothing.exponential(), "holt": smoothing.holt(), "croston": smoothing.croston()})
    route = ranks.select("sku_code", "cluster_rank").join(
        policies.select("cluster_rank", "forecast_model"), "cluster_rank"
    )
    m = F.col("forecast_model")
    chosen = (
        F.when(m == "moving_average", F.col("fc_moving_average"))
        .when(m == "exponential_smoothing", F.col("fc_exponential_smoothing"))
        .when(m == "weekday_pattern", F.col("fc_weekday_pattern"))
        .when(m == "holt", F.col("fc_holt"))
        .when(m == "croston", F.col("fc_croston"))
    )
    scored = wide.join(route, "sku_code").select(
        "cluster_rank", F.col("forecast_model").alias("model"), F.col("daily_boxes").alias("actual"), chosen.alias("forecast")
    )
    metrics = error_metrics(scored, ["cluster_rank", "model"])
    # Segments whose SKUs have no scorable rows still report a row of their model.
    present = route.select("cluster_rank", F.col("forecast_model").alias("model")).distinct()
    return present.join(metrics, ["cluster_rank", "model"], "left").select(
        "cluster_rank", "model", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "mae", "rmse", "mape"
    )
