"""Loaders for the warehouse ledgers: inbound, outbound and inventory.

Each ledger is a UTF-8 CSV with a header (a leading byte-order mark is
ignored) or a Parquet table. A missing file yields ``None`` rather than an
error, so a question can still be answered from the tables that exist; a
corrupt file fails the job. Rows whose date cannot be read go to a quarantine
frame that keeps the raw row and the reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.text import parse_day
from stockpulse.sources.shipments import check_columns, read_delimited

INBOUND_TYPES = {"sku_code": "bigint", "in_qty": "double", "in_cntr": "string"}
OUTBOUND_TYPES = {"sku_code": "bigint", "box_qty": "double", "ea_qty": "double", "channel": "string"}
INVENTORY_TYPES = {
    "sku_code": "bigint",
    "snapshot_month": "string",
    "zone": "string",
    "stock_box": "double",
    "stock_ea": "double",
    "location": "string",
    "note": "string",
}

UNREADABLE_DATE = "unreadable date"


class Loaded(NamedTuple):
    """A typed table and the rows set aside because they could not be read."""

    rows: DataFrame
    quarantine: DataFrame


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its own file system, or the session's default one."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table_file(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV (header, UTF-8, BOM ignored) or Parquet table; ``None`` if absent."""
    if not path_exists(spark, path):
        return None
    if path.rstrip("/").lower().endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = read_delimited(spark, path, ",")
        # Spark strips a UTF-8 BOM at the start of the file; guard a header
        # written by a tool that left it on the first column name anyway.
        first = df.columns[0] if df.columns else None
        if first and first.startswith("\ufeff"):
            df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def _cast_known(df: DataFrame, types: dict[str, str]) -> DataFrame:
    casts = {}
    for name, typ in types.items():
        if name in df.columns:
            c = F.col(name)
            if typ == "string":
                casts[name] = c.cast("string")
            else:
                casts[name] = F.trim(c.cast("string")).try_cast(typ) if dict(df.dtypes)[name] == "string" else c.cast(typ)
    return df.withColumns(casts) if casts else df


def type_ledger(df: DataFrame, types: dict[str, str], required: tuple[str, ...] = ("date",)) -> Loaded:
    """Turn a raw ledger into typed rows with a calendar-day ``date``.

    Known columns are cast; absent optional columns stay absent. Rows whose
    date text does not read as ``YYYY-MM-DD`` (time of day allowed) are
    quarantined with their raw values.
    """
    check_columns(df, required, "ledger")
    day = parse_day(F.col("date"), dots_as_dashes=False)
    tagged = df.withColumn("_day", day)
    raw_cols = [c for c in df.columns]
    quarantine = tagged.filter(F.col("_day").isNull()).select(
        *[F.col(c).cast("string").alias(c) for c in raw_cols], F.lit(UNREADABLE_DATE).alias("reason")
    )
    good = tagged.filter(F.col("_day").isNotNull()).withColumn("date", F.col("_day")).drop("_day")
    good = _cast_known(good, types)
    ordered = ["date"] + [c for c in types if c in good.columns]
    extra = [c for c in good.columns if c not in ordered]
    return Loaded(good.select(*ordered, *extra), quarantine)


def load_inbound(spark: SparkSession, path: str) -> Loaded | None:
    """Inbound ledger: date, sku_code, in_qty, in_cntr (all required)."""
    df = read_table_file(spark, path)
    if df is None:
        return None
    check_columns(df, ("date", "sku_code", "in_qty", "in_cntr"), "inbound")
    return type_ledger(df, INBOUND_TYPES)


def load_outbound(spark: SparkSession, path: str) -> Loaded | None:
    """Outbound ledger: date required; sku_code, box_qty, ea_qty, channel optional."""
    df = read_table_file(spark, path)
    if df is None:
        return None
    return type_ledger(df, OUTBOUND_TYPES)


def load_inventory(spark: SparkSession, path: str) -> DataFrame | None:
    """Inventory snapshots as read: every column kept with its name and order."""
    return read_table_file(spark, path)
