"""Daily covariates: weather per city and active epidemic cases per province, gap-filled.

Each series is put on a full daily grid (one generated date sequence per series key, not a join
with a date table) and missing values take the next later non-null value of the same series.
The fill runs as a running ``last(..., ignorenulls)`` over the series in descending date order,
a frame Spark evaluates incrementally; a series has one row per day, so its window is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import WEATHER_CLASSES, history_weather_class

COVARIATE_START = "2020-01-01"
COVARIATE_END = "2022-06-30"
DEFAULT_PROVINCE = "North Vael"


def backfill(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Replace nulls of ``columns`` with the next later non-null value within each series."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(order).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def reported_span(start: str, end: str) -> list:
    """Columns ``_start, _end``: the span from ``start`` to ``end``, widened to a series' reported days."""
    return [
        F.least(F.min("ds"), F.to_date(F.lit(start))).alias("_start"),
        F.greatest(F.max("ds"), F.to_date(F.lit(end))).alias("_end"),
    ]


def daily_grid(keys: DataFrame) -> DataFrame:
    """Each row of ``keys`` repeated for every day from its ``_start`` to its ``_end`` (inclusive)."""
    return keys.withColumn("ds", F.explode(F.sequence("_start", "_end"))).drop("_start", "_end")


def weather_by_city_day(weather: DataFrame) -> DataFrame:
    """One row per city and day; repeated rows count once (they are copies)."""
    return weather.groupBy("city", "ds").agg(
        F.max("weather").alias("weather"),
        F.max("temp_max").alias("temp_max"),
        F.max("temp_min").alias("temp_min"),
    )


def cases_by_day(cases: DataFrame, province: str) -> DataFrame:
    """The province's active cases, one row per day (repeated rows are copies)."""
    return (
        cases.where(F.col("province") == province)
        .groupBy("ds")
        .agg(F.max("active_cases").alias("active_cases"))
    )


def filled_weather(weather: DataFrame, start: str = COVARIATE_START, end: str = COVARIATE_END,
                   columns: Sequence[str] = ("temp_max", "temp_min", "weather")) -> DataFrame:
    """Weather per city on every day, ``columns`` back-filled per city.

    A city's days run from ``start`` to ``end``, and beyond them as far as it has reports.
    """
    w = weather_by_city_day(weather)
    grid = daily_grid(w.groupBy("city").agg(*reported_span(start, end)))
    joined = grid.join(w, ["city", "ds"], "left")
    return backfill(joined, ["city"], "ds", list(columns))


def filled_cases(cases: DataFrame, province: str = DEFAULT_PROVINCE, start: str = COVARIATE_START,
                 end: str = COVARIATE_END) -> DataFrame:
    """The province's active cases on every day of the same span, back-filled."""
    c = cases_by_day(cases, province)
    grid = daily_grid(c.agg(*reported_span(start, end)))
    return backfill(grid.join(c, "ds", "left"), [], "ds", ["active_cases"])


def daily_covariates(weather: DataFrame, cases: DataFrame, province: str = DEFAULT_PROVINCE,
                     start: str = COVARIATE_START, end: str = COVARIATE_END) -> DataFrame:
    """Gap-filled weather per city and day with the province's gap-filled active cases."""
    w = filled_weather(weather, start, end)
    c = filled_cases(cases, province, start, end)
    # The case series has one row per day of a bounded span: broadcast.
    return (
        w.where(F.col("ds").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .join(F.broadcast(c), "ds", "left")
        .select("city", "ds", "temp_max", "temp_min", "weather", "active_cases")
    )


def weather_flags(text: str = "weather") -> list:
    """Four 0/1 indicators (cloudy, sunny, rain, snow) of the history rule; all 0 without text."""
    cls = history_weather_class(text)
    return [F.when(cls == c, 1).otherwise(0).cast("int").alias(f"is_{c}") for c in WEATHER_CLASSES]
