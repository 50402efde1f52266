"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, the way NumPy and pandas do.

    ``rint`` on the scaled value matches NumPy bit for bit, where Spark's
    ``round`` (half up) and ``bround`` on a decimal-converted value can differ.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * scale) / scale


def sample_std_of_array(arr: Column) -> Column:
    """Sample standard deviation of the non-null doubles in ``arr``; NULL below two."""
    vals = F.filter(arr, lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))
