"""The stored traffic table kept current from a stream of landed export files.

The table as it was at the start decides which files, cells and days count. Each batch only adds its largest value
per network, cell and day, and readers take the largest of those, so batches that are read twice, files that
arrive late or twice, and restarts don't change the result. Progress is in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.session import reliable_checkpoint
from cellcast.sources import daily_table
from cellcast.sources.export_files import body_lines, export_readings, folder_lines, overlong_lines
from cellcast.sources.snapshots import read_if_exists, read_stored


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the lines of gzip-compressed GBK files as they land below ``folder``: ``file_name, heading, line``."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    return folder_lines(reader.text(folder))


def landed_bodies(spark: SparkSession, table: str) -> DataFrame:
    """The same from a Parquet table with a row for each landed file: ``file_name, arrived_at, body``."""
    schema = "file_name string, arrived_at timestamp, body string"
    return body_lines(spark.readStream.schema(schema).parquet(f"{table}*"))


def run(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Reads all files that have landed since the last run, then stops; returns the number of batches.

    Lines that have more fields than their heading are kept in ``overlong``, with their file.
    """
    stored, cells = daily_table.read(spark, store), read_stored(spark, store, "cells")
    batches = []

    def add(batch: DataFrame, number: int) -> None:
        batch = reliable_checkpoint(batch)
        values = daily_table.new_values(export_readings(batch), stored, cells)
        values.write.mode("append").parquet(f"{store}/streamed")
        overlong_lines(batch).write.mode("append").parquet(f"{store}/overlong")
        batches.append(number)

    query = lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return len(batches)


def current(spark: SparkSession, store: str) -> DataFrame:
    """The table at the start and what the stream has added: ``network, cell_id, ds, traffic``."""
    stored, streamed = daily_table.read(spark, store), read_if_exists(spark, f"{store}/streamed")
    if streamed is None:
        return stored
    added = streamed.groupBy("network", "cell_id", "ds").agg(F.max("traffic").alias("traffic"))
    return stored.unionByName(added)


def overlong(spark: SparkSession, store: str) -> DataFrame:
    """Lines that were left out, once each: ``file_name, line``."""
    return spark.read.schema("file_name string, line string").parquet(f"{store}/overlong").distinct()
