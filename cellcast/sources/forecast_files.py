"""Forecast result files: one file per cell and split, location keys only in the file name.

A result file is named ``result4g/<split>/<city>_<district>_<scene>_<cell>.csv`` (4G) or
``result5g/<split>/<city>_<scene>_<cell>.csv`` (5G) and holds ``ds, actual, predicted`` rows.  The
same layout is available two ways:

* ``forecast_rows`` – a table whose rows already carry their ``file_name`` (as delivered);
* ``read_forecast_folder`` – the CSV files themselves, whose names come from ``_metadata``.

Both return the long forecast table ``network, split, city, district, scene, cell_id, ds, step,
actual, predicted`` with keys recovered from the name and ``step`` the 0-based row position in
its file by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import NETWORK_4G, RESULT_FOLDERS, network_from_path

FORECAST_COLUMNS = (
    "network",
    "split",
    "city",
    "district",
    "scene",
    "cell_id",
    "ds",
    "step",
    "actual",
    "predicted",
)


def parse_result_name(file_name: str = "file_name") -> list:
    """Columns recovered from a result file path: network, split, city, district, scene, cell_id."""
    path = F.col(file_name)
    segments = F.split(path, "/")
    base = F.regexp_replace(F.element_at(segments, -1), r"\.csv$", "")
    parts = F.split(base, "_")
    network = network_from_path(path, RESULT_FOLDERS)
    is_4g = network == F.lit(NETWORK_4G)
    return [
        network.alias("network"),
        F.element_at(segments, 2).alias("split"),
        F.element_at(parts, 1).alias("city"),
        F.when(is_4g, F.element_at(parts, 2)).alias("district"),
        F.when(is_4g, F.element_at(parts, 3)).otherwise(F.element_at(parts, 2)).alias("scene"),
        F.when(is_4g, F.element_at(parts, 4)).otherwise(F.element_at(parts, 3)).alias("cell_id"),
    ]


def forecast_rows(rows: DataFrame) -> DataFrame:
    """The long forecast table from rows carrying ``file_name, ds, actual, predicted``.

    The step window holds the rows of one file (one horizon), a small bounded set.
    """
    keyed = rows.select(*parse_result_name("file_name"), "file_name", "ds", "actual", "predicted")
    step = (F.row_number().over(Window.partitionBy("file_name").orderBy("ds")) - 1).cast("int")
    return keyed.select(
        "network", "split", "city", "district", "scene", "cell_id", "ds",
        step.alias("step"), "actual", "predicted",
    )


def read_forecast_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder of result CSV files (``<root>/result4g/...``, ``<root>/result5g/...``).

    File names come from the hidden ``_metadata`` column; a space in a name is returned
    URL-encoded, so it is decoded before the keys are split out.
    """
    raw = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .schema("ds date, actual double, predicted double")
        .csv(root)
        .select("ds", "actual", "predicted", F.col("_metadata.file_path").alias("_path"))
    )
    decoded = F.url_decode(F.col("_path"))
    rel = F.regexp_extract(decoded, r"(result[45]g/[^/]+/[^/]+\.csv)$", 1)
    return forecast_rows(raw.select(rel.alias("file_name"), "ds", "actual", "predicted"))
