"""The stored daily traffic table, kept up by batch loads and by the stream.

Loads only ever add rows: each adds its own maximum per network, cell and day, and readers take the
maximum of those. A load that stops half-way and runs again, or a file that arrives twice, therefore
changes nothing, and no load rewrites what another has stored. A store folder holds

* ``daily``: the values, partitioned by network and month;
* ``rejected``: rows with a problem and its reason, by load;
* ``files``: the files that are loaded. A load writes it last, so that a load that stopped is repeated.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import ingest
from cellcast.session import reliable_checkpoint
from cellcast.sources.sinks import by_month
from cellcast.sources.snapshots import read_if_exists

DAILY_SCHEMA = "cell_id string, ds date, traffic double, has_valid int, network string, month date"


def append_daily(readings: DataFrame, table: str) -> int:
    """Adds the daily values of export rows to ``table``; returns how many."""
    daily = reliable_checkpoint(ingest.daily_cell_values(ingest.accepted_rows(readings)))
    # Tasks may publish their files at once (version 2), as those of a load that fails do no harm.
    writer = by_month(daily).write.mode("append").partitionBy("network", "month")
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(table)
    return daily.count()


def traffic_table(spark: SparkSession, table: str) -> DataFrame:
    """``network, cell_id, ds, traffic`` of tracked cells from stored daily values."""
    return ingest.traffic_from_daily(ingest.merge_daily_values(spark.read.schema(DAILY_SCHEMA).parquet(table)))


def load_exports(readings: DataFrame, store: str) -> int:
    """Adds the rows of all files that ``store`` hasn't loaded yet; returns the number of those files.

    Rows without a file name count as one file; they belong to no network and are only ever rejected.
    """
    load = uuid4().hex
    readings = readings.withColumn("file_name", F.coalesce("file_name", F.lit("")))
    new = readings.select("file_name").distinct()
    loaded = read_if_exists(readings.sparkSession, f"{store}/files")
    if loaded is not None:
        new = new.join(loaded, "file_name", "left_anti")
    new = reliable_checkpoint(new.withColumn("load", F.lit(load)))  # files that arrive from now on wait for the next load
    if files := new.count():
        rows = readings.join(new, "file_name", "left_semi")
        append_daily(rows, f"{store}/daily")
        ingest.rejected_rows(rows).withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{store}/rejected")
        new.write.mode("append").parquet(f"{store}/files")
    return files


def stored_traffic(spark: SparkSession, store: str) -> DataFrame | None:
    """The traffic table of a store folder, or None if nothing is loaded there."""
    return None if read_if_exists(spark, f"{store}/files") is None else traffic_table(spark, f"{store}/daily")


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Rejected rows with their reason, once each, of all loads that were completed."""
    loads = spark.read.parquet(f"{store}/files").select("load").distinct()
    rejected = spark.read.schema("file_name string, cgi string, time_text string, downlink double, reason string, load string")
    return rejected.parquet(f"{store}/rejected").join(loads, "load", "left_semi").drop("load")
