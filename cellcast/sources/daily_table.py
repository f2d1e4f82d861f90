"""The published traffic table (``network, cell_id, ds, traffic``), to which each load adds the days that have landed.

The table and the fixed set of its cells live in a store of ``sources.snapshots``: a load that stops half-way adds
nothing, and the next one does all of its work. Files are kept by network and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.ingest import export_day_values
from cellcast.session import reliable_checkpoint
from cellcast.sources.sinks import by_month
from cellcast.sources.snapshots import Change, publish, read_stored, stored_folders

COLUMNS = ("network", "cell_id", "ds", "traffic")

def _change(rows: DataFrame, add: bool = False) -> Change:
    return Change(by_month(rows.select(*COLUMNS)), add, partition_by=("network", "month"))


def create(traffic: DataFrame, store: str) -> None:
    """Starts the table, or starts it anew, with the given days and cells."""
    traffic = reliable_checkpoint(traffic)
    cells = traffic.select("network", "cell_id").distinct()
    publish(traffic.sparkSession, store, {"traffic": _change(traffic), "cells": Change(cells)})


def read(spark: SparkSession, store: str) -> DataFrame | None:
    found = read_stored(spark, store, "traffic")
    return found and found.select(*COLUMNS)


def add(values: DataFrame, store: str) -> None:
    """Adds rows that the table doesn't have."""
    publish(values.sparkSession, store, {"traffic": _change(values, add=True)})


def new_values(readings: DataFrame, stored: DataFrame, cells: DataFrame) -> DataFrame:
    """Values of landed exports that the stored table lacks; days and cells that it has never change."""
    found = reliable_checkpoint(export_day_values(readings, stored.select("network", "ds").distinct(), cells))
    days = [r["ds"] for r in found.select("ds").distinct().collect()]  # a few days of the calendar
    known = stored.where(F.col("ds").isin(days)) if days else stored.limit(0)
    return found.join(known.select("network", "cell_id", "ds"), ["network", "cell_id", "ds"], "left_anti")


def append_exports(readings: DataFrame, store: str) -> int:
    """Adds the landed exports of new days to the table; returns the number of rows added.

    Without any, nothing is written.
    """
    spark = readings.sparkSession
    new = reliable_checkpoint(new_values(readings, read(spark, store), read_stored(spark, store, "cells")))
    if added := new.count():
        add(new, store)
    return added


def compact(spark: SparkSession, store: str) -> bool:
    """Merges the files that several loads have left into one set; returns whether there was anything to do.

    Readers go on with the files that they know, and find the merged ones from the next time they open the table.
    """
    if len(stored_folders(spark, store, "traffic")) < 2:
        return False
    publish(spark, store, {"traffic": _change(read(spark, store))})
    return True


def files_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Per network and day: ``cells``, their ``traffic`` and the number of ``files`` that hold them."""
    rows = read_stored(spark, store, "traffic", with_file=True)
    return rows.groupBy("network", "ds").agg(
        F.countDistinct("cell_id").alias("cells"), F.sum("traffic").alias("traffic"), F.countDistinct("file").alias("files")
    )
