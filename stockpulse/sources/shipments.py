"""Readers for the raw shipment export.

The export arrives as monthly comma-separated ``.csv`` or tab-separated ``.txt``
files with a header. Every column is read as text so that junk values survive
until the cleaning step decides what they mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SHIPMENT_COLUMNS = ("date", "sku_code", "degr", "box_qty")


def _ext(path: str) -> str:
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return tail.rsplit(".", 1)[-1].lower() if "." in tail else ""


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str) -> DataFrame:
    """Read delimited text with a header, every column as a string."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(paths)
    )


def read_shipments(spark: SparkSession, source) -> DataFrame:
    """Read the shipment export from files, or pass a DataFrame through.

    ``source`` may be a Spark DataFrame (which wins over any path), a pandas
    DataFrame, a ``.csv`` path, a ``.txt`` path (tab-separated), a ``.parquet``
    path, or a list of paths of one kind. Raises ``ValueError`` on an unknown
    extension or no input, and when a required column is missing.
    """
    if source is None:
        raise ValueError("no shipment input given")
    if isinstance(source, DataFrame):
        df = source
    elif hasattr(source, "to_dict") and hasattr(source, "columns"):
        df = spark.createDataFrame(source.astype(object).where(source.notna(), None))
    else:
        paths = [source] if isinstance(source, str) else list(source)
        if not paths:
            raise ValueError("no shipment input given")
        kinds = {_ext(p) for p in paths}
        if len(kinds) != 1:
            raise ValueError(f"mixed shipment file kinds: {sorted(kinds)}")
        kind = kinds.pop()
        if kind == "csv":
            df = read_delimited(spark, paths, ",")
        elif kind == "txt":
            df = read_delimited(spark, paths, "\t")
        elif kind == "parquet":
            df = spark.read.parquet(*paths)
        else:
            raise ValueError(f"unsupported shipment file type: .{kind}")
    check_columns(df, REQUIRED_SHIPMENT_COLUMNS, "shipments")
    return df


def read_shipments_tsv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read tab-separated shipment text files with a header."""
    df = read_delimited(spark, path, "\t")
    check_columns(df, REQUIRED_SHIPMENT_COLUMNS, "shipments")
    return df


def check_columns(df: DataFrame, required: Sequence[str], table: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: required columns missing: {missing}")
