"""Distributed dense numbering, exact quantiles and medians without single-task buffers."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import stored


def dense_index(df: DataFrame, order: list[Column | str], name: str = "index", start: int = 0) -> DataFrame:
    """Number the rows 0.. (or ``start``..) in ``order``, which must be a total order.

    A global sort range-partitions the rows and each partition numbers its own; a table with one row per partition
    says how many rows come before. No task ever holds all rows, as an unpartitioned window would.
    """
    numbered = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    sizes = numbered.groupBy(part.alias("_part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.col("_at").bitwiseAND((1 << 33) - 1)
    joined = numbered.withColumn("_part", part).join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    return joined.select(*df.columns, (F.col("_before") + within + start).alias(name))


def exact_quantiles(df: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """``group, quantiles``: each group's quantiles of its non-null values, interpolated between neighbours.

    The quantile of share p among n sorted values lies at place p(n - 1), counted from 0. All values are numbered in
    one global order, in which every group is a run, so a quantile is a lookup of one or two numbers. No group has to
    fit into one task.
    """
    numbered = dense_index(df.select(group, value).filter(F.col(value).isNotNull()), [group, value], "_at")
    runs = numbered.groupBy(group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    places = runs.select(group, "_first", F.posexplode(F.array(*[F.lit(float(p)) * (F.col("_n") - 1) for p in shares])).alias("_i", "_place"))
    lower = F.floor("_place")
    near = F.array(*[F.struct((F.col("_first") + lower + up).alias("_at"), weight.alias("_w")) for up, weight in ((0, lower + 1 - F.col("_place")), (1, F.col("_place") - lower))])
    parts = places.select("_i", F.inline(near)).filter("_w > 0").join(numbered, "_at")
    found = parts.groupBy(group, "_i").agg(F.sum(F.col("_w") * F.col(value)).alias("_q"))
    return found.groupBy(group).agg(F.transform(F.sort_array(F.collect_list(F.struct("_i", "_q"))), lambda q: q["_q"]).alias("quantiles"))


def exact_median(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """One-row frame with the exact median of the non-null ``col`` (mean of the middle two).

    An approximate quantile sketch brackets the middle ranks; only the distinct
    values inside the bracket are collected with their counts, and the exact
    middle values are picked from running counts. If the bracket
    misses (it cannot by the sketch's guarantee, but floating-point ties are
    handled conservatively) it widens until it holds the middle ranks.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return spark.createDataFrame([(None,)], "_median double")
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    width = 2.0 / accuracy
    while True:
        qs = [max(0.0, 0.5 - width), min(1.0, 0.5 + width)]
        lo, hi = vals.agg(F.percentile_approx("v", qs, accuracy)).collect()[0][0]
        below = vals.filter(F.col("v") < lo).count()
        inside = vals.filter((F.col("v") >= lo) & (F.col("v") <= hi)).groupBy("v").count().orderBy("v").collect()
        up_to = list(accumulate((r["count"] for r in inside), initial=below))
        if below <= lo_rank and hi_rank < up_to[-1]:
            a, b = (inside[bisect_right(up_to, rank) - 1]["v"] for rank in (lo_rank, hi_rank))
            return spark.createDataFrame([((a + b) / 2.0,)], "_median double")
        if qs == [0.0, 1.0]:
            raise RuntimeError("median bracket did not close")
        width *= 4
