"""Shipment cleaning: raw export rows to typed, calendar-labelled movement rows.

Also the per-file validation report, which counts what the cleaning step
repairs or sets aside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.calendar import day_type, is_weekend, season_label, with_calendar
from stockpulse.functions.text import parse_day, parse_decimal, strip_space
from stockpulse.sources.shipments import REQUIRED_SHIPMENT_COLUMNS, check_columns

OPTIONAL_QUANTITIES = ("pcs_change", "in_qty", "plt_change")
UNREADABLE_DATE = "unreadable date"
#: Rows that one task compares for copies.
ROWS_PER_TASK = 250_000

PREPARED_COLUMNS = [
    "date", "sku_code", "temp_category", "box_qty", "pcs_change", "in_qty", "plt_change", "doc_no",
    "src_file", "year", "month", "day", "dayofweek", "week", "quarter", "weekday_kr", "season",
    "is_weekend", "day_type", "is_month_start", "is_month_end",
]


class Prepared(NamedTuple):
    """Clean movement rows and the raw rows set aside with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def _sku(df: DataFrame):
    dtype = dict(df.dtypes)["sku_code"]
    if dtype == "string":
        return strip_space(F.col("sku_code")).try_cast("bigint")
    return F.col("sku_code").cast("bigint")


# --- the cleaning steps one by one, each a DataFrame -> DataFrame function -------------------------


def normalize_dates(df: DataFrame, col: str = "date", errors: str = "raise") -> DataFrame:
    """Parse ``col`` (dots read as dashes, optional time of day dropped) into a date.

    ``errors="raise"`` fails when any non-empty value cannot be read (one
    distributed check that stops at the first bad row); ``errors="null"``
    leaves such values NULL for the caller to quarantine.
    """
    out = df.withColumn(col, parse_day(F.col(col)))
    if errors == "raise":
        bad = df.filter(F.col(col).isNotNull() & parse_day(F.col(col)).isNull()).limit(1).collect()
        if bad:
            raise ValueError(f"unreadable {col}: {bad[0][col]!r}")
    elif errors != "null":
        raise ValueError("errors must be 'raise' or 'null'")
    return out


def calendar_features(df: DataFrame, col: str = "date") -> DataFrame:
    """Add year, month, day, dayofweek (Monday 0), ISO week, quarter, weekday_kr, season and day flags."""
    return with_calendar(df, col)


def season_labels(df: DataFrame, col: str = "date") -> DataFrame:
    """Add ``season``: 봄 for March-May, 여름 June-August, 가을 September-November, else 겨울."""
    return df.withColumn("season", season_label(F.month(col)))


def day_flags(df: DataFrame, col: str = "date") -> DataFrame:
    """Add is_weekend, day_type, is_month_start (day <= 7) and is_month_end (day >= 24) as 0/1 flags."""
    dow = F.weekday(col)
    day = F.dayofmonth(col)
    return df.withColumns(
        {
            "is_weekend": is_weekend(dow),
            "day_type": day_type(dow),
            "is_month_start": (day <= 7).cast("int"),
            "is_month_end": (day >= 24).cast("int"),
        }
    )


def normalize_zone(df: DataFrame, col: str = "degr") -> DataFrame:
    """Add ``temp_category``: ``col`` without surrounding Unicode white space."""
    return df.withColumn("temp_category", strip_space(F.col(col).cast("string")))


def coerce_quantities(df: DataFrame) -> DataFrame:
    """``box_qty`` as a decimal or NULL; pcs_change, in_qty, plt_change likewise but NULL or absent become 0."""
    cols = {"box_qty": parse_decimal("box_qty")}
    for name in OPTIONAL_QUANTITIES:
        cols[name] = F.coalesce(parse_decimal(name), F.lit(0.0)) if name in df.columns else F.lit(0.0)
    return df.withColumns(cols)


def prepare_shipments(raw: DataFrame) -> Prepared:
    """Validate and clean raw shipment rows.

    * ``date``: surrounding white space removed, dots read as dashes, then
      ``YYYY-MM-DD`` with an optional time of day that is dropped. Other forms
      and impossible days go to quarantine with the raw row.
    * ``temp_category``: ``degr`` without surrounding Unicode white space.
    * ``box_qty``: a signed decimal or NULL; the optional quantities
      (``pcs_change``, ``in_qty``, ``plt_change``) read alike but NULL or an
      absent column becomes 0.
    * Calendar columns: year, month, day, dayofweek (Monday 0), ISO week,
      quarter, weekday_kr, season, is_weekend, day_type, is_month_start/end.

    Repeated rows are kept: every row counts as a movement.
    """
    check_columns(raw, REQUIRED_SHIPMENT_COLUMNS, "shipments")
    tagged = raw.withColumn("_day", parse_day(F.col("date")))
    quarantine = tagged.filter(F.col("_day").isNull()).select(
        *[F.col(c).cast("string").alias(c) for c in raw.columns], F.lit(UNREADABLE_DATE).alias("reason")
    )
    good = tagged.filter(F.col("_day").isNotNull()).withColumns({"date": F.col("_day"), "sku_code": _sku(raw)})
    for name in ("doc_no", "src_file"):
        good = good.withColumn(name, F.col(name).cast("string") if name in raw.columns else F.lit(None).cast("string"))
    cleaned = good.transform(normalize_zone).transform(coerce_quantities)
    return Prepared(calendar_features(cleaned).select(*PREPARED_COLUMNS), quarantine)


def shipment_quality_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, repeated rows, undated, unkeyed, zoneless, null, junk and late rows.

    A repeated row is a copy beyond the first of a row equal in every column.
    Before any shuffle a row shrinks to its file, its flags and a 128-bit
    fingerprint of all columns, so long remarks neither travel nor fill a
    task's memory. Copies meet by fingerprint; the per-file totals are a small
    second aggregation, so no file's rows ever meet in one task.
    """
    check_columns(raw, REQUIRED_SHIPMENT_COLUMNS + ("src_file",), "shipments")
    day = F.col("_day")
    file_month = F.regexp_extract(F.col("src_file"), r"(\d{6})", 1).try_cast("int")
    flags = {
        "bad_date_rows": day.isNull(),
        "null_sku_rows": F.col("sku_code").isNull(),
        "null_zone_rows": F.coalesce(strip_space(F.col("degr").cast("string")), F.lit("")) == "",
        "null_box_rows": F.col("box_qty").isNull(),
        "junk_box_rows": F.col("box_qty").isNotNull() & parse_decimal("box_qty").isNull(),
        "late_rows": F.coalesce(F.year(day) * 100 + F.month(day) < file_month, F.lit(False)),
    }
    packed = sum((flag.cast("int") * (1 << i) for i, flag in enumerate(flags.values())), F.lit(0))
    # Hashing skips nulls, so where they stand is hashed as well.
    cells = [*raw.columns, *[F.col(c).isNull() for c in raw.columns]]
    rows = raw.withColumn("_day", parse_day("date")).select(
        "src_file", packed.alias("_flags"), F.xxhash64(*cells).alias("_h1"), F.xxhash64(F.lit(1), *cells).alias("_h2")
    )
    # Few rows are copies: adding them up before the shuffle would only hold a whole input split in memory.
    # The number of tasks grows with the rows, which bounds what each holds.
    tasks = -(-raw.count() // ROWS_PER_TASK) or 1
    copies = rows.repartition(tasks, "_h1").groupBy("src_file", "_flags", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return copies.groupBy("src_file").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        *[F.sum(n * F.getbit("_flags", F.lit(i))).alias(name) for i, name in enumerate(flags)],
    )
