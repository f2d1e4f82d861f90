"""Stored tables that change together, in one step.

A store is a folder. Every change writes its rows to new folders and then adds one row to the table
``versions``, which names the folders that make up each table from then on. That row is a single small
file, so it is there or it isn't: a job that stops before it leaves the store as it was, and readers see
either the old tables or the new ones. Files are never changed or removed, so a reader that started
earlier can finish. Folders that no version names come from stopped jobs.

A store takes one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_VERSIONS = "version long, tables map<string, struct<schema: string, folders: array<string>, text: boolean>>"


@dataclass(frozen=True)
class Change:
    """Rows that replace a table, or join the rows it has. A table is stored as Parquet or as text lines."""

    rows: DataFrame
    add: bool = False
    partition_by: Sequence[str] = ()
    text: bool = False


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _newest(spark: SparkSession, store: str) -> tuple[int, dict]:
    versions = read_if_exists(spark, f"{store}/versions")
    newest = versions and versions.orderBy(F.desc("version")).first()
    return (newest["version"], newest["tables"]) if newest else (0, {})


def table_names(spark: SparkSession, store: str) -> list[str]:
    return sorted(_newest(spark, store)[1])


def stored_folders(spark: SparkSession, store: str, table: str) -> list[str]:
    """Folders that make up a table: one for each change that added to it since it was last replaced."""
    found = _newest(spark, store)[1].get(table)
    return found["folders"] if found else []


def read_stored(spark: SparkSession, store: str, table: str, with_file: bool = False) -> DataFrame | None:
    """The newest version of a table, or None if the store doesn't have it; ``with_file`` adds each row's ``file``."""
    found = _newest(spark, store)[1].get(table)
    if found is None:
        return None
    schema = StructType.fromJson(json.loads(found["schema"]))
    reader = spark.read.schema(schema).option("basePath", f"{store}/data/{table}")
    folders = [f"{store}/{folder}" for folder in found["folders"]]
    rows = reader.text(folders) if found["text"] else reader.parquet(*folders)
    return rows.select(*schema.names, *([F.col("_metadata.file_path").alias("file")] if with_file else []))


def publish(spark: SparkSession, store: str, changes: dict[str, Change]) -> None:
    """Makes all ``changes``, by name of table, at once. The rows may come from the tables that they replace."""
    version, tables = _newest(spark, store)
    tables = {name: tuple(found) for name, found in tables.items()}
    for name, change in changes.items():
        folder = f"data/{name}/load={uuid4().hex}"
        writer = change.rows.write.partitionBy(*change.partition_by)
        (writer.text if change.text else writer.parquet)(f"{store}/{folder}")
        kept = tables[name][1] if change.add and name in tables else []
        tables[name] = change.rows.schema.json(), [*kept, folder], change.text
    spark.createDataFrame([(version + 1, tables)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")
