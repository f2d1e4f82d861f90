"""Daily upkeep of the stored tables: add landed exports, narrow the list of complete cells, read a stream of exports.

Each job takes ``(spark, root)`` where ``root`` holds the input tables, and keeps its state in ``store``, a folder
that all machines share. Without one it starts from the raw export rows in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import export_file_date, network_from_path
from cellcast.operators import ingest
from cellcast.plans import panel
from cellcast.session import scratch_path
from cellcast.sources import daily_table
from cellcast.sources.snapshots import Change, publish, read_stored
from cellcast.sources.tables import EXPORT_FILES, read_table, table_path
from cellcast.streaming import export_stream


def _traffic_store(spark: SparkSession, root: str, store: str | None) -> str:
    store = store or scratch_path(spark, "traffic")
    if daily_table.read(spark, store) is None:
        daily_table.create(panel.traffic(spark, root), store)
    return store


def append_new_exports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored traffic table after the landed exports of new days have been added to it.

    Exports of days that the table has are skipped, its cells and rows stay as they are, and loading the same
    files again changes nothing.
    """
    store = _traffic_store(spark, root, store)
    daily_table.append_exports(panel.load_export_files(spark, root), store)
    return daily_table.read(spark, store)


def stream_landed_exports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The traffic table kept current from a stream of landed files; it equals that of ``append_new_exports``.

    ``store`` holds the table as it was at the start, what the stream has added, and its progress.
    """
    store = _traffic_store(spark, root, store)
    export_stream.run(spark, export_stream.landed_bodies(spark, table_path(root, EXPORT_FILES)), store)
    return export_stream.current(spark, store)


def save_cell_list(cells: DataFrame, store: str) -> None:
    """Saves ``network, cell_id`` as text: a folder for each network, one id per line."""
    lines = cells.select(F.col("cell_id").alias("value"), "network")
    publish(cells.sparkSession, store, {"cell_list": Change(lines, partition_by=("network",), text=True)})


def saved_cell_list(spark: SparkSession, store: str) -> DataFrame | None:
    found = read_stored(spark, store, "cell_list")
    return found and found.select("network", F.col("value").alias("cell_id"))


def refresh_cell_list(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The saved list of complete cells without those that miss a newly landed export.

    The first run saves the cells that are complete in the raw export rows. No cell is ever added to the list.
    """
    store = store or scratch_path(spark, "cells")
    if saved_cell_list(spark, store) is None:
        save_cell_list(panel.build_complete_cell_list(spark, root), store)
    files = read_table(spark, root, EXPORT_FILES)
    dates = files.select(network_from_path("file_name").alias("network"), export_file_date("file_name").alias("export_date"))
    save_cell_list(ingest.narrowed_cells(saved_cell_list(spark, store), dates, panel.load_export_files(spark, root)), store)
    return saved_cell_list(spark, store)
