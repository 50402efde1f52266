"""Calendar labels derived from a date column with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean weekday labels, Monday to Sunday.
WEEKDAY_LABELS = ["월", "화", "수", "목", "금", "토", "일"]
# Korean season labels in order: spring, summer, autumn, winter.
SEASON_LABELS = ["봄", "여름", "가을", "겨울"]
# Day-type labels: weekday and weekend.
WEEKDAY_TYPE = "평일"
WEEKEND_TYPE = "주말"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of_week(date: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(date))


def weekday_label(dow: Column) -> Column:
    """Korean weekday label for a Monday = 0 day number."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), dow + 1)


def season_order(month: Column) -> Column:
    """1 spring (Mar-May), 2 summer (Jun-Aug), 3 autumn (Sep-Nov), 4 winter."""
    return (
        F.when(month.isin(3, 4, 5), 1)
        .when(month.isin(6, 7, 8), 2)
        .when(month.isin(9, 10, 11), 3)
        .otherwise(4)
    )


def season_label(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in SEASON_LABELS]), season_order(month))


def is_weekend(dow: Column) -> Column:
    return dow.isin(5, 6).cast("int")


def day_type(dow: Column) -> Column:
    return F.when(dow.isin(5, 6), F.lit(WEEKEND_TYPE)).otherwise(F.lit(WEEKDAY_TYPE))


def year_week(date: Column | str) -> Column:
    """``YYYY-Www`` with Monday-based weeks; days before the first Monday are week 00."""
    d = _c(date)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.format_string("%d-W%02d", F.year(d), week)


def with_day_labels(df, date_col: str = "date"):
    """Add dayofweek, weekday_kr, season, is_weekend and day_type of ``date_col``."""
    d = F.col(date_col)
    dow = day_of_week(d)
    return df.withColumns(
        {
            "dayofweek": dow,
            "weekday_kr": weekday_label(dow),
            "season": season_label(F.month(d)),
            "is_weekend": is_weekend(dow),
            "day_type": day_type(dow),
        }
    )


def with_calendar(df, date_col: str = "date"):
    """Add every calendar column of prepared shipment rows."""
    d = F.col(date_col)
    dow = day_of_week(d)
    day = F.dayofmonth(d)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": day,
            "dayofweek": dow,
            "week": F.weekofyear(d),
            "quarter": F.quarter(d),
            "weekday_kr": weekday_label(dow),
            "season": season_label(F.month(d)),
            "is_weekend": is_weekend(dow),
            "day_type": day_type(dow),
            "is_month_start": (day <= 7).cast("int"),
            "is_month_end": (day >= 24).cast("int"),
        }
    )
