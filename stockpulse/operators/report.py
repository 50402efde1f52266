"""The summary report: dataset overview, weekday insights, zone shares, top SKUs, recommendations.

Every section is a small aggregate of prepared or daily rows; the report is a
few dozen ordered lines, assembled with unions and written as UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_half_even
from stockpulse.operators.demand import top_skus

RULE = "=" * 60


def dataset_overview(prepared: DataFrame) -> DataFrame:
    """Date span, row count, distinct SKUs, sorted zone list and total boxes of prepared rows."""
    return prepared.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sku_code").alias("skus"),
        F.array_sort(F.collect_set("temp_category")).alias("zones"),
        F.sum("box_qty").alias("total_boxes"),
    )


def weekday_insights(daily: DataFrame) -> DataFrame:
    """Busiest and quietest weekday by mean daily boxes; weekday and weekend means."""
    per_day = daily.groupBy("weekday_kr").agg(F.avg("daily_boxes").alias("m"))
    picks = per_day.agg(
        F.min_by(F.struct("weekday_kr", "m"), F.struct(-F.col("m"), F.col("weekday_kr"))).alias("hi"),
        F.min_by(F.struct("weekday_kr", "m"), F.struct(F.col("m"), F.col("weekday_kr"))).alias("lo"),
    )
    means = daily.agg(
        F.avg(F.when(F.col("is_weekend") == 0, F.col("daily_boxes"))).alias("weekday_mean"),
        F.avg(F.when(F.col("is_weekend") == 1, F.col("daily_boxes"))).alias("weekend_mean"),
    )
    return picks.crossJoin(means).select(
        F.col("hi.weekday_kr").alias("busiest_day"),
        F.col("hi.m").alias("busiest_mean"),
        F.col("lo.weekday_kr").alias("quietest_day"),
        F.col("lo.m").alias("quietest_mean"),
        "weekday_mean",
        "weekend_mean",
    )


def zone_share(daily: DataFrame) -> DataFrame:
    """Boxes per zone, percent of all boxes and position (largest first, ties by zone text)."""
    per_zone = daily.groupBy("temp_category").agg(F.sum("daily_boxes").alias("total_boxes"))
    # One row per zone: a global window over a handful of rows.
    all_w = Window.partitionBy(F.lit(0))
    pos_w = Window.orderBy(F.desc("total_boxes"), F.asc("temp_category"))
    total = F.sum("total_boxes").over(all_w)
    return per_zone.select(
        "temp_category",
        "total_boxes",
        F.when(total != 0, F.col("total_boxes") * 100 / total).alias("share_pct"),
        F.row_number().over(pos_w).alias("position"),
    )


def recommendations(insights: DataFrame, shares: DataFrame) -> DataFrame:
    """The three recommendation lines: peak weekday, weekend operations, top zone."""
    top = shares.filter(F.col("position") == 1).select("temp_category", "share_pct")
    both = insights.crossJoin(top)
    higher = F.when(F.col("weekend_mean") > F.col("weekday_mean"), "높으므로").otherwise("낮으므로")
    pct = F.format_string("%.1f", round_half_even("share_pct", 1))
    lines = F.array(
        F.concat(F.lit("• "), F.col("busiest_day"), F.lit("요일은 입고량이 가장 많으므로 충분한 인력 및 공간 확보 필요")),
        F.concat(F.lit("• 주말 입고량이 평일 대비 "), higher, F.lit(" 주말 운영 전략 검토")),
        F.concat(F.lit("• "), F.col("temp_category"), F.lit(" 상품이 전체의 "), pct, F.lit("%를 차지하므로 별도 관리 필요")),
    )
    return both.select(F.posexplode(lines).alias("pos", "text")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "text"
    )


def _num(col, digits: int = 0):
    return F.format_number(round_half_even(col, digits), digits)


def summary_report(prepared: DataFrame, daily: DataFrame) -> DataFrame:
    """The five-section report as ordered rows of (line_no, section, text)."""
    spark = daily.sparkSession
    ov = dataset_overview(prepared)
    ins = weekday_insights(daily)
    shares = zone_share(daily)
    top5 = top_skus(daily, 5)
    rec = recommendations(ins, shares)

    def header(section: int, title: str) -> DataFrame:
        rows = [(section, 0, i, t) for i, t in enumerate([RULE, f"{section}. {title}", RULE])]
        return spark.createDataFrame(rows, "section int, part int, idx int, text string")

    def footer(section: int) -> DataFrame:
        return spark.createDataFrame([(section, 9, 0, "")], "section int, part int, idx int, text string")

    def lines(df: DataFrame, section: int, texts) -> DataFrame:
        return df.select(F.posexplode(F.array(*texts)).alias("idx", "text")).select(
            F.lit(section).alias("section"), F.lit(1).alias("part"), F.col("idx").cast("int"), "text"
        )

    s1 = lines(
        ov,
        1,
        [
            F.concat(F.lit("분석 기간: "), F.col("first_date").cast("string"), F.lit(" ~ "), F.col("last_date").cast("string")),
            F.concat(F.lit("총 데이터 수: "), F.format_number("rows", 0), F.lit(" rows")),
            F.concat(F.lit("SKU 종류: "), F.col("skus").cast("string"), F.lit(" 개")),
            F.concat(F.lit("온도대: "), F.array_join("zones", ", ")),
            F.concat(F.lit("총 입고 박스: "), _num(F.coalesce("total_boxes", F.lit(0.0))), F.lit(" boxes")),
        ],
    )
    s2 = lines(
        ins,
        2,
        [
            F.concat(F.lit("최대 입고 요일: "), F.col("busiest_day"), F.lit(" ("), F.format_string("%.1f", round_half_even("busiest_mean", 1)), F.lit(" boxes/day)")),
            F.concat(F.lit("최소 입고 요일: "), F.col("quietest_day"), F.lit(" ("), F.format_string("%.1f", round_half_even("quietest_mean", 1)), F.lit(" boxes/day)")),
            F.concat(F.lit("평일 평균: "), F.coalesce(F.format_string("%.1f", round_half_even("weekday_mean", 1)), F.lit("nan")), F.lit(" boxes/day")),
            F.concat(F.lit("주말 평균: "), F.coalesce(F.format_string("%.1f", round_half_even("weekend_mean", 1)), F.lit("nan")), F.lit(" boxes/day")),
        ],
    )
    s3 = shares.select(
        F.lit(3).alias("section"),
        F.lit(1).alias("part"),
        F.col("position").cast("int").alias("idx"),
        F.concat(
            F.col("temp_category"), F.lit(": "), _num("total_boxes"), F.lit(" boxes ("),
            F.coalesce(F.format_string("%.1f", round_half_even("share_pct", 1)), F.lit("nan")), F.lit("%)"),
        ).alias("text"),
    )
    s4 = top5.select(
        F.lit(4).alias("section"),
        F.lit(1).alias("part"),
        F.col("rank").cast("int").alias("idx"),
        F.concat(F.col("rank").cast("string"), F.lit(". SKU "), F.col("sku_code").cast("string"), F.lit(": "), _num("total_boxes"), F.lit(" boxes")).alias("text"),
    )
    s5 = rec.select(F.lit(5).alias("section"), F.lit(1).alias("part"), F.col("line_no").alias("idx"), "text")
    titles = ["데이터 기본 정보", "요일별 패턴 분석", "온도대별 패턴 분석", "Top 5 SKU", "수요예측 기반 추천사항"]
    parts = [s1, s2, s3, s4, s5]
    for i, t in enumerate(titles, start=1):
        parts += [header(i, t), footer(i)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A few dozen rows: a single ordered window numbers the lines.
    w = Window.orderBy("section", "part", "idx")
    return out.select(F.row_number().over(w).cast("int").alias("line_no"), "section", "text")
