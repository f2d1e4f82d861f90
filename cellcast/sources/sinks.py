"""Writers for the tables the jobs publish.

* ``export_csv``        overwrite a small report as CSV with a header;
* ``write_table``       overwrite a Parquet table, optionally partitioned;
* ``overwrite_partitions`` replace only the partitions present in the new rows (idempotent
  re-runs: writing the same rows twice leaves the same table);
* ``by_month``          lay out daily rows for files by network and month.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as header CSV (one file per task)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


#: Rows of a file, so that a month of many cells is written by many tasks.
FILE_ROWS = 5_000_000


def by_month(rows: DataFrame) -> DataFrame:
    """Rows with their ``month``, those of a network and month together in files of about ``FILE_ROWS``."""
    rows = rows.withColumn("month", F.trunc("ds", "month"))
    size = rows.agg(F.count("*").alias("rows"), F.countDistinct("network", "month").alias("months")).first()
    parts = ceil(size["rows"] / max(1, size["months"]) / FILE_ROWS) or 1
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size["months"] * parts)
    return rows.repartition(tasks, "network", "month", F.pmod(F.xxhash64("cell_id"), F.lit(parts))).sortWithinPartitions("network", "month", "ds")
