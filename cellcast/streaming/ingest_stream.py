"""The daily traffic table kept current from a stream of export rows.

Export rows land as Parquet files in a landing folder (the raw export schema, already mapped to
one layout).  A file stream reads them in arrival order; each micro-batch is collapsed to one
value per network, cell and day (the maximum row traffic and whether any reading was valid) and
added to the stored table of ``sources.traffic_store``:

* batches only add rows and readers take their maximum, so a batch that is replayed after a stop,
  a file delivered twice or a late file for a day already loaded all leave exactly the values a
  single batch load over all rows would give;
* stream progress lives in the query's checkpoint location, so a stopped stream restarts where
  it left off; ``availableNow`` runs process what has arrived and stop, and do nothing when no
  new file is there.

The traffic table is then read with the batch rule for tracked cells (a valid reading on every
day the network reports, judged over all days loaded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.sources import traffic_store

READINGS_SCHEMA = (
    "file_name string, loaded_at timestamp, layout string, cgi string, time_text string, "
    "cell_name string, downlink double, uplink double, users double, spare string"
)


def merge_batch(batch: DataFrame, table: str) -> int:
    """Add one batch of export rows to the stored daily values at ``table``.

    Returns the number of values written (0 when the batch holds no usable row).
    """
    return traffic_store.append_daily(batch, table)


def run_ingest(spark: SparkSession, landing: str, table: str, progress: str,
               max_files_per_trigger: int | None = None) -> int:
    """Process every file that has arrived in ``landing`` since the last run, then stop.

    ``progress`` is the stream's checkpoint location (shared storage).  Returns the number of
    micro-batches run.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    batches = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table)
        batches.append(batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(batches)


def traffic_table(spark: SparkSession, table: str) -> DataFrame:
    """``network, cell_id, ds, traffic`` of tracked cells from the stored daily values."""
    return traffic_store.traffic_table(spark, table)
