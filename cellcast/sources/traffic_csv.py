"""Traffic tables kept as CSV: a folder for each network, with the columns ``cgi, download, timestamp`` in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.sources.export_files import split_fields

HEADINGS = ("cgi", "download", "timestamp")


def read_traffic_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``network, cell_id, ds, traffic`` of all files below ``folder``, one row per line.

    The network is the name of a file's folder. Each file has its own heading line, which may order the columns in
    its own way and name others too. Ids stay as written, and numbers are read without loss; empty fields are null.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    rows = lines.where("value != ''").select(F.col("_metadata.file_path").alias("file"), split_fields(F.col("value")).alias("fields"))
    is_heading = F.size(F.array_intersect("fields", F.array(*map(F.lit, HEADINGS)))) == len(HEADINGS)
    headings = rows.where(is_heading).select("file", F.col("fields").alias("heading"))

    def value(name: str):
        field = F.try_element_at("fields", F.array_position("heading", name).cast("int"))
        return F.when(field != "", field)

    return rows.where(~is_heading).join(headings, "file").select(
        F.element_at(F.split("file", "/"), -2).alias("network"),
        value("cgi").alias("cell_id"),
        value("timestamp").try_cast("date").alias("ds"),
        value("download").try_cast("double").alias("traffic"),
    )


def import_traffic_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Writes the rows of ``read_traffic_csv`` as a typed table by network and day, and reads it back."""
    rows = read_traffic_csv(spark, folder)
    rows.repartition("network", "ds").write.partitionBy("network", "ds").parquet(table)
    columns = "network string, cell_id string, ds date, traffic double"
    return spark.read.schema(columns).parquet(table).select("network", "cell_id", "ds", "traffic")
