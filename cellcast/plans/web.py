"""Jobs that turn fetched web pages into covariate tables.

Each job takes ``(spark, root)`` where ``root`` holds the ``web_pages`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.covariates import DEFAULT_PROVINCE
from cellcast.sources import pages, sinks
from cellcast.sources.tables import WEATHER_MONTH_PAGES, WEB_PAGES, read_table


def refresh_weather_history(spark: SparkSession, root: str) -> DataFrame:
    return pages.weather_history(read_table(spark, root, WEB_PAGES))


def parse_weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    return pages.weather_forecast(read_table(spark, root, WEB_PAGES))


def parse_area_stats(spark: SparkSession, root: str) -> DataFrame:
    return pages.area_stats(read_table(spark, root, WEB_PAGES))


def refresh_case_series(spark: SparkSession, root: str, province: str = DEFAULT_PROVINCE) -> DataFrame:
    return pages.case_series(read_table(spark, root, WEB_PAGES), province)


def load_weather_months(spark: SparkSession, root: str) -> DataFrame:
    return pages.weather_months(read_table(spark, root, WEATHER_MONTH_PAGES))


def write_weather_table(spark: SparkSession, root: str, out: str) -> None:
    """Overwrite the weather table (CSV with header) parsed from the history pages."""
    sinks.export_csv(refresh_weather_history(spark, root), out)


def write_case_table(spark: SparkSession, root: str, out: str, province: str = DEFAULT_PROVINCE) -> None:
    """Overwrite the case table (CSV with header) of one province."""
    sinks.export_csv(refresh_case_series(spark, root, province), out)
