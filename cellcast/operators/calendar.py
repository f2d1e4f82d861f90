"""Calendar features of each day, for joining to daily series.

Features are computed from the date itself, so rows of any year get them.  Holiday exceptions come from a caller's table of
``ds, is_workday, is_holiday``; days without an exception work Monday to Friday and rest at the
weekend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2022-12-31"

CALENDAR_FEATURES = ("year", "month", "day", "dayofweek", "dayofyear", "is_workday", "is_holiday")


def date_span(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (column ``ds``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("ds")
    )


def with_calendar(rows: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """``rows`` with the calendar features of their date ``ds``, whatever the year.

    Adds year, month, day, dayofweek (Monday = 1), dayofyear, is_workday and is_holiday. No day is
    left out: days without an exception in ``holidays`` follow the weekday.
    """
    dow = (F.weekday("ds") + 1).cast("int")
    work, rest = F.when(dow <= 5, 1).otherwise(0), F.when(dow <= 5, 0).otherwise(1)
    if holidays is not None:
        exceptions = holidays.select(
            "ds", F.col("is_workday").cast("int").alias("_h_work"), F.col("is_holiday").cast("int").alias("_h_rest")
        )
        # The exception table has at most one row per calendar day: bounded, so broadcast.
        rows = rows.join(F.broadcast(exceptions), "ds", "left")
        work, rest = F.coalesce("_h_work", work), F.coalesce("_h_rest", rest)
    return rows.withColumns(
        {
            "year": F.year("ds").cast("int"),
            "month": F.month("ds").cast("int"),
            "day": F.dayofmonth("ds").cast("int"),
            "dayofweek": dow,
            "dayofyear": F.dayofyear("ds").cast("int"),
            "is_workday": work.cast("int"),
            "is_holiday": rest.cast("int"),
        }
    ).drop("_h_work", "_h_rest")


def build_calendar(
    spark: SparkSession,
    holidays: DataFrame | None = None,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its calendar features."""
    return with_calendar(date_span(spark, start, end), holidays).select("ds", *CALENDAR_FEATURES)
