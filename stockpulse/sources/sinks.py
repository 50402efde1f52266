"""Writers for the run's outputs: the forecast CSV and the text report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_forecast_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """CSV with a header and a UTF-8 byte-order mark, replacing earlier output.

    Spark writes UTF-8 without a BOM, so the mark is put in front of the first
    column name; spreadsheet tools then read Korean text correctly. Every part
    file starts with the header and so with the mark.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write report lines in ``line_no`` order as one UTF-8 text file (in a folder).

    A report is a few dozen lines, so one partition is the right size.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select(F.col("text").cast("string"))
        .write.mode("overwrite")
        .text(path)
    )
