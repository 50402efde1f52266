"""Inventory against the ledgers and the forecast: cover, unexplained differences, age, places, and what to order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.ranking import dense_index

#: Amounts up to this are rounding errors.
NOTHING = 1e-6


def distinct_snapshots(inventory: DataFrame) -> DataFrame:
    """One row per (sku_code, snapshot_month); copies of a snapshot collapse."""
    return inventory.dropDuplicates(["sku_code", "snapshot_month"])


def inventory_vs_outbound(inventory: DataFrame, outbound: DataFrame) -> DataFrame:
    """Stock per SKU-month, that month's outbound boxes, and months of cover.

    Outbound rows are first summed per (sku_code, month) with map-side partial
    sums, so the join moves one row per SKU-month from each side.
    """
    snaps = distinct_snapshots(inventory).select("sku_code", "snapshot_month", F.col("stock_box").cast("double"))
    out = (
        outbound.filter(F.col("sku_code").isNotNull())
        .groupBy("sku_code", F.date_format("date", "yyyy-MM").alias("snapshot_month"))
        .agg(F.sum("box_qty").alias("_out"))
    )
    boxes = F.coalesce(F.col("_out"), F.lit(0.0))
    return snaps.join(out, ["sku_code", "snapshot_month"], "left").select(
        "sku_code",
        "snapshot_month",
        "stock_box",
        boxes.alias("out_boxes"),
        F.when(boxes != 0, F.col("stock_box") / boxes).alias("months_cover"),
    )


def _per_month(ledger: DataFrame, quantity: str, name: str) -> DataFrame:
    """A ledger's sum of ``quantity`` per SKU and month."""
    month = F.date_format("date", "yyyy-MM").alias("snapshot_month")
    return ledger.filter(F.col("sku_code").isNotNull()).groupBy("sku_code", month).agg(F.sum(quantity).alias(name))


def stock_reconciliation(inventory: DataFrame, inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Each month-end stock in pieces against the one before plus receipts minus dispatches.

    The opening stock is the snapshot of the calendar month before. Where that one is missing, neither the expected
    stock nor the difference is known. Months without ledger rows count as zero movement.
    """
    first = F.try_to_date(F.concat("snapshot_month", F.lit("-01")), "yyyy-MM-dd")
    by_sku = Window.partitionBy("sku_code").orderBy("snapshot_month")
    snapshots = distinct_snapshots(inventory).select(
        "sku_code",
        "snapshot_month",
        F.col("stock_ea").cast("double"),
        F.when(F.lag(first).over(by_sku) == F.add_months(first, -1), F.lag(F.col("stock_ea").cast("double")).over(by_sku)).alias("opening_ea"),
    )
    keys = ["sku_code", "snapshot_month"]
    moved = snapshots.join(_per_month(inbound, "in_qty", "received_ea"), keys, "left").join(
        _per_month(outbound, "ea_qty", "dispatched_ea"), keys, "left"
    )
    moved = moved.fillna(0.0, ["received_ea", "dispatched_ea"])
    expected = F.col("opening_ea") + F.col("received_ea") - F.col("dispatched_ea")
    return moved.select(
        *keys, "opening_ea", "received_ea", "dispatched_ea", expected.alias("expected_ea"), "stock_ea",
        (F.col("stock_ea") - expected).alias("difference_ea"),
    )


def replenishment_plan(policies: DataFrame, week: DataFrame, inventory: DataFrame) -> DataFrame:
    """What to order per SKU so that stock covers next week and the safety days of its segment.

    ``policies`` holds each SKU's ``cluster_rank`` and safety days, ``week`` its forecast ``week_boxes``. Stock is the
    latest snapshot with a known number of boxes. An order fills up to ``target_boxes`` once stock is below
    ``reorder_point``; it is unknown where the stock or the policy is.
    """
    latest = inventory.filter(F.col("stock_box").isNotNull()).groupBy("sku_code").agg(
        F.max("snapshot_month").alias("snapshot_month"), F.max_by(F.col("stock_box").cast("double"), "snapshot_month").alias("stock_box")
    )
    stock, reorder, target = F.col("stock_box"), F.col("reorder_point"), F.col("target_boxes")
    return (
        policies.join(week, "sku_code", "left")
        .join(latest, "sku_code", "left")
        .withColumn("reorder_point", F.col("week_boxes") * (1 + F.col("safety_days_min") / 7))
        .withColumn("target_boxes", F.col("week_boxes") * (1 + F.col("safety_days_max") / 7))
        .select(
            "sku_code", "cluster_rank", "snapshot_month", "stock_box", "week_boxes", "reorder_point", "target_boxes",
            F.when(stock < reorder - NOTHING, F.greatest(target - stock, F.lit(0.0)))
            .when(stock.isNotNull() & reorder.isNotNull(), 0.0)
            .alias("order_boxes"),
        )
    )


def replenishment_backtest(daily: DataFrame, policies: DataFrame) -> DataFrame:
    """How often each SKU would have run short, and how much stock it would have held, had the plan been followed.

    ``daily`` holds the daily demand rows and ``policies`` each SKU's ``cluster_rank`` and safety days. A SKU starts
    without stock in the week after its first row. On every Monday up to the last week of all SKUs its forecast for
    the week is the sum, over zones and weekdays, of the mean demand so far, and stock below the reorder point is
    filled up to the target. Demand beyond the stock is lost. SKUs without a policy and those that first sell in the
    last week have no row.

    The demand of a week only moves the forecasts after it, so the weeks up to the next one with demand share one
    forecast and are replayed in one step. A SKU's steps are no more than its weeks with demand.
    """
    week = F.floor((F.unix_date("date") + 3) / 7)  # day 0 was a Thursday
    last = daily.agg(F.max(week).alias("last_week"))
    policies = policies.filter("safety_days_min is not null and safety_days_max is not null").select(
        "sku_code", "cluster_rank", (1 + F.col("safety_days_min") / 7).alias("reorder_weeks"), (1 + F.col("safety_days_max") / 7).alias("target_weeks"))
    alike = Window.partitionBy("sku_code", "temp_category", "weekday").orderBy("date")
    mean, mean_before = (F.avg("daily_boxes").over(alike.rowsBetween(Window.unboundedPreceding, end)) for end in (0, -1))
    rows = daily.select("sku_code", "temp_category", "date", "daily_boxes", F.weekday("date").alias("weekday"), week.alias("week")).repartition("sku_code")
    rows = rows.withColumn("change", mean - F.coalesce(mean_before, F.lit(0.0)))
    weeks = rows.groupBy("sku_code", "week").agg(F.sum("daily_boxes").alias("demand"), F.sum("change").alias("change"))
    in_order = Window.partitionBy("sku_code").orderBy("week")
    steps = weeks.crossJoin(F.broadcast(last)).select(  # one row
        "sku_code",
        F.struct(
            "week",
            (F.coalesce(F.lead("week").over(in_order), "last_week") - F.col("week")).alias("weeks"),
            F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("week_boxes"),
            F.greatest(F.coalesce(F.lead("demand").over(in_order), F.lit(0.0)), F.lit(0.0)).alias("demand"),
        ).alias("step"),
    ).filter("step.weeks > 0")
    replayed = steps.groupBy("sku_code").agg(F.sort_array(F.collect_list("step")).alias("steps")).join(policies, "sku_code")

    def follow(so_far: Column, step: Column) -> Column:
        """Order on the first Monday, hold the stock until the last week of the step, and meet its demand."""
        stock, target = so_far["closing_stock"], step["week_boxes"] * F.col("target_weeks")
        low = stock < step["week_boxes"] * F.col("reorder_weeks") - NOTHING
        filled = F.when(low, F.greatest(stock, target)).otherwise(stock)
        short, left = F.greatest(step["demand"] - filled, F.lit(0.0)), F.greatest(filled - step["demand"], F.lit(0.0))
        return F.struct(
            (so_far["weeks"] + step["weeks"]).alias("weeks"),
            (so_far["short_weeks"] + (short > NOTHING).cast("bigint")).alias("short_weeks"),
            (so_far["demand_boxes"] + step["demand"]).alias("demand_boxes"),
            (so_far["order_boxes"] + filled - stock).alias("order_boxes"),
            (so_far["short_boxes"] + short).alias("short_boxes"),
            (so_far["held"] + filled * (step["weeks"] - 1) + left).alias("held"),
            left.alias("closing_stock"),
        )

    counts, amounts = ("weeks", "short_weeks"), ("demand_boxes", "order_boxes", "short_boxes", "held", "closing_stock")
    start = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in counts], *[F.lit(0.0).alias(c) for c in amounts])
    return replayed.select("sku_code", "cluster_rank", F.aggregate("steps", start, follow).alias("r")).select(
        "sku_code", "cluster_rank", "r.weeks", "r.short_weeks", "r.demand_boxes", "r.order_boxes", "r.short_boxes",
        (F.col("r.held") / F.col("r.weeks")).alias("mean_stock"), "r.closing_stock",
    )


def stock_ageing(inventory: DataFrame, inbound: DataFrame) -> DataFrame:
    """How many pieces of each SKU's latest stock arrived on which day.

    Oldest goods leave first, so stock consists of the latest receipts up to the end of the snapshot's month. A day
    whose receipts and corrections don't add up to more than 0 adds nothing. Stock beyond all receipts has no day.
    """
    latest = distinct_snapshots(inventory).groupBy("sku_code").agg(F.max_by(F.struct("zone", "snapshot_month", F.col("stock_ea").cast("double").alias("stock_ea")), "snapshot_month").alias("s"))
    month_end = F.last_day(F.try_to_date(F.concat("snapshot_month", F.lit("-01")), "yyyy-MM-dd"))
    latest = latest.select("sku_code", "s.*").withColumn("month_end", month_end)
    received = inbound.filter("sku_code is not null").groupBy("sku_code", "date").agg(F.sum("in_qty").alias("received")).filter("received > 0")
    received = received.withColumnRenamed("sku_code", "_sku")
    on = (latest.sku_code == received._sku) & (received.date <= latest.month_end)
    # A SKU has at most one row per day here.
    newest_first = Window.partitionBy("sku_code").orderBy(F.desc("date"))
    later = F.coalesce(F.sum("received").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    oldest = F.lead(F.lit(True)).over(newest_first).isNull()
    days = latest.join(received, on, "left").withColumns({"later": later, "oldest": oldest})
    left = F.col("stock_ea") - F.col("later")
    in_stock = F.struct(F.col("date").alias("received_on"), F.least("received", left).alias("pieces"))
    rest = F.struct(F.lit(None).cast("date").alias("received_on"), (left - F.coalesce("received", F.lit(0.0))).alias("pieces"))
    parts = F.array_compact(F.array(F.when(F.col("received").isNotNull(), in_stock), F.when(F.col("oldest"), rest)))
    return days.select("sku_code", "zone", "snapshot_month", "month_end", F.inline(parts)).filter(F.col("pieces") > NOTHING).select(
        "sku_code", "zone", "snapshot_month", "received_on", F.datediff("month_end", "received_on").alias("age_days"), "pieces"
    )


def slotting_plan(inventory: DataFrame, outbound: DataFrame) -> DataFrame:
    """Where each SKU of the latest snapshot should lie: the more dispatch lines, the nearer to the exit.

    Each zone's present locations are dealt out anew, in the order of their names, as aisle A is nearest. SKUs and
    locations are each numbered by zone over the whole table. A zone has as many of one as of the other, so equal
    numbers belong together, and no zone has to fit into one task.
    """
    last = inventory.agg(F.max("snapshot_month").alias("snapshot_month"))
    placed = distinct_snapshots(inventory).join(F.broadcast(last), "snapshot_month").select("sku_code", "zone", F.col("location").alias("from_location"))
    lines = outbound.filter("sku_code is not null").groupBy("sku_code").agg(F.count(F.lit(1)).alias("lines"))
    skus = placed.join(lines, "sku_code", "left").fillna(0, ["lines"])
    skus = dense_index(skus, ["zone", F.desc("lines"), "sku_code"], "place")
    places = dense_index(placed.select("zone", F.col("from_location").alias("to_location")), ["zone", "to_location"], "place").drop("zone")
    return skus.join(places, "place").select("sku_code", "zone", "lines", "from_location", "to_location")
