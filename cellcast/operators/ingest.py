"""Ingest of raw export rows into the daily traffic table.

Export rows arrive one file per day and region shard, in two column layouts that are already mapped
to one schema (``file_name, loaded_at, layout, cgi, time_text, cell_name, downlink, uplink, users,
spare``).  The jobs here:

* classify every row: accepted, or rejected with the first reason that applies;
* collapse accepted rows to one value per network, cell and day (the maximum row traffic);
* keep only *tracked* cells, those with a valid reading on every day the network reports;
* list complete cells by export file date, late and skipped files, and dates still to load.

Plan shape.  The daily collapse is a hash aggregate on ``(network, cell_id, ds)`` with map-side
partial aggregation, so a cell that reports hundreds of rows a day (one cell may hold a large share
of all rows) is reduced inside each map task before anything is shuffled.  Every later step works
on the collapsed cell-day rows, whose number per cell is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import reliable_checkpoint
from cellcast.functions.columns import (
    clean_cell_id,
    export_file_date,
    export_time_date,
    is_valid_reading,
    network_from_path,
    total_traffic,
)

# Reasons a raw export row is rejected, in the order they are tested.
REJECT_REASONS = ("short_row", "long_row", "no_cell", "bad_time", "low_downlink")

# Reasons that keep a row out of the traffic table.  Low downlink rows still carry traffic.
UNUSABLE_REASONS = ("short_row", "long_row", "no_cell", "bad_time")


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add ``network, cell_id, ds, traffic, valid, reason`` to raw export rows.

    ``reason`` is the first problem of the row in the order of ``REJECT_REASONS``, or null.
    """
    cell_id = clean_cell_id("cgi")
    ds = export_time_date("time_text")
    reason = (
        F.when(F.col("time_text").isNull(), F.lit("short_row"))
        .when(F.col("spare").isNotNull(), F.lit("long_row"))
        .when(cell_id.isNull(), F.lit("no_cell"))
        .when(ds.isNull(), F.lit("bad_time"))
        .when(~is_valid_reading("downlink"), F.lit("low_downlink"))
    )
    return readings.select(
        "*",
        network_from_path("file_name").alias("network"),
        cell_id.alias("cell_id"),
        ds.alias("ds"),
        total_traffic("downlink", "uplink").alias("traffic"),
        is_valid_reading("downlink").alias("valid"),
        reason.alias("reason"),
    )


def rejected_rows(readings: DataFrame) -> DataFrame:
    """Quarantine report: every row with a problem, repeats kept, with its first reason."""
    return (
        classify_readings(readings)
        .where(F.col("reason").isNotNull())
        .select("file_name", "cgi", "time_text", "downlink", "reason")
    )


def accepted_rows(readings: DataFrame) -> DataFrame:
    """Rows the ingest can use: ``network, cell_id, ds, traffic, valid`` (plus file columns)."""
    c = classify_readings(readings)
    return c.where(
        c.network.isNotNull() & (c.reason.isNull() | ~c.reason.isin(*UNUSABLE_REASONS))
    ).select("file_name", "loaded_at", "network", "cell_id", "ds", "traffic", "valid")


def daily_cell_values(accepted: DataFrame) -> DataFrame:
    """One row per network, cell and day: maximum row traffic and whether any reading was valid.

    This is the stored form of the traffic table: it is exact to merge (``max`` of ``max``), so
    files delivered twice, batches replayed after a failure and late files change nothing or add
    their rows without duplicating a day.
    """
    return accepted.groupBy("network", "cell_id", "ds").agg(
        F.max("traffic").alias("traffic"),
        F.max(F.col("valid").cast("int")).alias("has_valid"),
    )


def merge_daily_values(daily: DataFrame) -> DataFrame:
    """Re-collapse daily values that may hold several partial rows per network, cell and day."""
    return daily.groupBy("network", "cell_id", "ds").agg(
        F.max("traffic").alias("traffic"),
        F.max("has_valid").alias("has_valid"),
    )


def tracked_cells(daily: DataFrame) -> DataFrame:
    """Cells with a valid reading on every distinct day their network's accepted rows have.

    The per-network day count is one row per network (bounded by the number of networks), so it
    is broadcast; the per-cell count is a partial-then-final aggregate over cell-day rows.
    """
    days = daily.groupBy("network").agg(F.countDistinct("ds").alias("network_days"))
    per_cell = daily.groupBy("network", "cell_id").agg(F.sum("has_valid").alias("valid_days"))
    return (
        per_cell.join(F.broadcast(days), "network")
        .where(F.col("valid_days") == F.col("network_days"))
        .select("network", "cell_id")
    )


def traffic_from_daily(daily: DataFrame) -> DataFrame:
    """The traffic table (``network, cell_id, ds, traffic``) of tracked cells only."""
    return daily.join(tracked_cells(daily), ["network", "cell_id"], "left_semi").select(
        "network", "cell_id", "ds", "traffic"
    )


def daily_traffic(readings: DataFrame) -> DataFrame:
    """Raw export rows of both networks to one value per tracked cell and day.

    The cell-day values are read three times (rows, valid days per cell, days per network), so
    they are checkpointed once: the raw rows are scanned and parsed a single time.
    """
    return traffic_from_daily(reliable_checkpoint(daily_cell_values(accepted_rows(readings))))


def complete_cells(readings: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Cells whose valid readings cover every export date of their network, by file-name date.

    Export dates are taken from all rows before any filtering.  When ``previous`` (a saved list
    with ``network, cell_id``) is given, the result is intersected with it.
    """
    rows = readings.select(
        network_from_path("file_name").alias("network"),
        export_file_date("file_name").alias("export_date"),
        clean_cell_id("cgi").alias("cell_id"),
        is_valid_reading("downlink").alias("valid"),
    ).where(F.col("network").isNotNull())
    dates = rows.groupBy("network").agg(F.countDistinct("export_date").alias("network_dates"))
    cell_dates = (
        rows.where(F.col("valid") & F.col("cell_id").isNotNull() & F.col("export_date").isNotNull())
        .groupBy("network", "cell_id", "export_date")
        .agg(F.lit(1).alias("one"))
        .groupBy("network", "cell_id")
        .agg(F.count("*").alias("cell_dates"))
    )
    out = (
        cell_dates.join(F.broadcast(dates), "network")
        .where(F.col("cell_dates") == F.col("network_dates"))
        .select("network", "cell_id")
    )
    if previous is not None:
        out = out.intersect(previous.select("network", "cell_id"))
    return out


def narrowed_cells(listed: DataFrame, dates: DataFrame, readings: DataFrame) -> DataFrame:
    """Cells of a list (``network, cell_id``) with a valid reading on each of their network's new export dates.

    ``dates`` has ``network, export_date`` of all new files, those without readings included; ``readings`` has
    ``network, export_date, cgi, downlink``. Networks without new files keep their cells.
    """
    needed = dates.where(F.col("export_date").isNotNull()).groupBy("network").agg(F.countDistinct("export_date").alias("_needed"))
    valid = readings.where(is_valid_reading("downlink")).select("network", clean_cell_id("cgi").alias("cell_id"), "export_date")
    found = valid.groupBy("network", "cell_id").agg(F.countDistinct("export_date").alias("_found"))
    return (
        listed.join(needed, "network", "left")
        .join(found, ["network", "cell_id"], "left")
        .where(F.col("_needed").isNull() | (F.col("_found") == F.col("_needed")))
        .select("network", "cell_id")
    )


def export_day_values(readings: DataFrame, loaded_days: DataFrame, cells: DataFrame) -> DataFrame:
    """Largest traffic per ``network, cell_id, ds`` in landed exports of days that aren't loaded yet.

    A file is left out whole if ``loaded_days`` (``network, ds``) has its export date, and so are rows that
    the ingest can't use and those of cells that aren't among ``cells`` (``network, cell_id``).
    """
    known = loaded_days.select("network", F.col("ds").alias("export_date")).distinct()
    new = readings.join(known, ["network", "export_date"], "left_anti")
    new = new.withColumns({"spare": F.lit(None).cast("string"), "loaded_at": F.lit(None).cast("timestamp")})
    usable = accepted_rows(new.drop("network")).join(cells, ["network", "cell_id"], "left_semi")
    return usable.groupBy("network", "cell_id", "ds").agg(F.max("traffic").alias("traffic"))


def export_files(readings: DataFrame) -> DataFrame:
    """One row per export file: network, export date, arrival (first ``loaded_at``) and rows."""
    return readings.groupBy("file_name").agg(
        F.min("loaded_at").alias("arrived"),
        F.count("*").alias("rows"),
    ).select(
        "file_name",
        network_from_path("file_name").alias("network"),
        export_file_date("file_name").alias("export_date"),
        "arrived",
        "rows",
    )


def skipped_late_files(readings: DataFrame) -> DataFrame:
    """Files a date-based incremental load skips: another file of the same network and date
    arrived strictly earlier.  The window holds the files of one date, a small bounded set."""
    files = export_files(readings)
    w = Window.partitionBy("network", "export_date")
    return (
        files.withColumn("first_arrival", F.min("arrived").over(w))
        .where(F.col("arrived") > F.col("first_arrival"))
        .select("file_name", "network", "export_date", "arrived", "first_arrival", "rows")
    )


def new_export_dates(readings: DataFrame, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    """Export dates an incremental run at ``cutoff`` must still load, with their file counts.

    Loaded dates are those of files that arrived before the cutoff; the rest are the dates of
    files arriving at or after it that are not loaded yet.
    """
    files = export_files(readings)
    cut = F.to_timestamp(F.lit(cutoff))
    loaded = files.where(F.col("arrived") < cut).select("network", "export_date")
    return (
        files.where(F.col("arrived") >= cut)
        .join(loaded, ["network", "export_date"], "left_anti")
        .groupBy("network", "export_date")
        .agg(F.count("*").alias("files"))
    )
