"""Session helpers.

Jobs never create their own session; they take the caller's.  ``local_session`` is for tests,
benchmarks and notebooks on one machine.  ``checkpoint_dir`` reads the shared folder the cluster
names in ``spark.checkpoint.dir`` and only falls back to a caller-given folder when that is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cellcast") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    ``fallback`` is used, and set, only when the session names none. Without one, a session on one
    machine uses a folder under its warehouse directory; on a cluster that is an error, because
    executors wouldn't see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        path = configured
    else:
        if fallback is None and not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        path = fallback or os.path.join(
            spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse"), "_cellcast_checkpoints"
        )
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing ``df`` to the cluster's shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"cellcast-{kind}-{uuid.uuid4().hex}")
