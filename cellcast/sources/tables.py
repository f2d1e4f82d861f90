"""Readers for the input tables of a data folder.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers only declare the scan;
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the tables a data folder holds.
CELL_READINGS = "cell_readings"
CELL_SITES = "cell_sites"
CELL_PAIRS = "cell_pairs"
FORECAST_FILES = "forecast_files"
HOLIDAY_DAYS = "holiday_days"
WEATHER_DAILY = "weather_daily"
CASE_DAILY = "case_daily"
WEB_PAGES = "web_pages"
EXPORT_FILES = "export_files"
WEATHER_MONTH_PAGES = "weather_month_pages"

def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def data_version(spark: SparkSession, root: str) -> str:
    """A name for the files now in ``root``, by their path, size and time; it changes when any of them does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    seen = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return f"{seen[0]}-{(seen[1] or 0) % 2**64:016x}"
