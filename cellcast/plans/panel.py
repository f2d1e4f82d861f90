"""Jobs on the daily traffic panel: ingest, cell dimension, covariates, features and windows.

Each job takes ``(spark, root)`` where ``root`` holds the input tables, and returns a DataFrame.
The traffic table is read from the folder ``traffic_store`` beside the input tables if exports were
loaded there (``load_traffic``), and else derived from the raw export rows by the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import forecast_weather_class, history_weather_class
from cellcast.operators import calendar as cal
from cellcast.operators import cells
from cellcast.operators import covariates as cov
from cellcast.operators import features as feat
from cellcast.operators import ingest
from cellcast.operators import windows as win
from cellcast.session import reliable_checkpoint, scratch_path
from cellcast.sources import traffic_store
from cellcast.sources.export_files import body_lines, export_readings
from cellcast.sources.forecast_files import forecast_rows
from cellcast.sources.tables import (
    CASE_DAILY,
    CELL_PAIRS,
    CELL_READINGS,
    CELL_SITES,
    EXPORT_FILES,
    FORECAST_FILES,
    HOLIDAY_DAYS,
    WEATHER_DAILY,
    read_table,
)

DEFAULT_CITY = "Velmora"

#: Folder beside the input tables that holds the stored traffic table.
TRAFFIC_STORE = "traffic_store"


def traffic(spark: SparkSession, root: str) -> DataFrame:
    """The daily traffic table of tracked cells: the stored one, or else from the raw export rows."""
    stored = traffic_store.stored_traffic(spark, f"{root}/{TRAFFIC_STORE}")
    return ingest.daily_traffic(read_table(spark, root, CELL_READINGS)) if stored is None else stored


def load_traffic(spark: SparkSession, root: str, store: str | None = None) -> int:
    """Loads the export files that the traffic store lacks; returns their number.

    The store is a folder beside the input tables unless another is given.
    """
    return traffic_store.load_exports(read_table(spark, root, CELL_READINGS), store or f"{root}/{TRAFFIC_STORE}")


def ingest_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """All export rows loaded into a new traffic store, and the traffic table read from it."""
    store = scratch_path(spark, "traffic")
    load_traffic(spark, root, store)
    return traffic_store.traffic_table(spark, f"{store}/daily")


def load_export_files(spark: SparkSession, root: str) -> DataFrame:
    return export_readings(body_lines(read_table(spark, root, EXPORT_FILES)))


def rejected_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected_rows(read_table(spark, root, CELL_READINGS))


def build_complete_cell_list(spark: SparkSession, root: str) -> DataFrame:
    return ingest.complete_cells(read_table(spark, root, CELL_READINGS))


def skipped_late_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest.skipped_late_files(read_table(spark, root, CELL_READINGS))


def new_export_dates(spark: SparkSession, root: str, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    return ingest.new_export_dates(read_table(spark, root, CELL_READINGS), cutoff)


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CELL_SITES)


def extract_city_traffic(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return cells.city_traffic(traffic(spark, root), sites(spark, root), city)


def panel_domains(spark: SparkSession, root: str) -> DataFrame:
    return cells.panel_domains(traffic(spark, root), sites(spark, root))


def city_daily_total(spark: SparkSession, root: str) -> DataFrame:
    return cells.city_daily_total(traffic(spark, root), sites(spark, root))


def paired_cell_traffic(spark: SparkSession, root: str) -> DataFrame:
    return cells.paired_cell_traffic(traffic(spark, root), read_table(spark, root, CELL_PAIRS))


def smooth_traffic(spark: SparkSession, root: str) -> DataFrame:
    return feat.smooth_traffic(traffic(spark, root))


def tracked_cell_sites(spark: SparkSession, root: str) -> DataFrame:
    return cells.tracked_cell_sites(sites(spark, root), traffic(spark, root))


def cell_batches(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    return cells.cell_batches(traffic(spark, root), sites(spark, root), size)


def pending_cells(spark: SparkSession, root: str) -> DataFrame:
    done = forecast_rows(read_table(spark, root, FORECAST_FILES))
    return cells.pending_cells(traffic(spark, root), sites(spark, root), done)


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cells.forecast_coverage(read_table(spark, root, CELL_READINGS), sites(spark, root))


def encode_cell_attributes(spark: SparkSession, root: str) -> DataFrame:
    return cells.encode_cell_attributes(sites(spark, root))


def join_cell_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The 4G feature table with the one-hot attributes of each row's cell."""
    return feat.join_attributes(feature_table_4g(spark, root), encode_cell_attributes(spark, root))


def build_model_input_4g(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    """The 4G feature table with each cell's encoded attributes, its numbers scaled per location group."""
    return feat.model_input_4g(reliable_checkpoint(feature_table_4g(spark, root)), sites(spark, root), L, H)


def periodic_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.periodic_features(traffic(spark, root))


def positional_encoding(spark: SparkSession, root: str, width: int = 16) -> DataFrame:
    return feat.positional_encoding(traffic(spark, root), width)


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cal.build_calendar(spark, read_table(spark, root, HOLIDAY_DAYS))


def classify_weather_text(spark: SparkSession, root: str) -> DataFrame:
    texts = read_table(spark, root, WEATHER_DAILY).select("weather").where(F.col("weather").isNotNull()).distinct()
    return texts.select(
        "weather",
        history_weather_class("weather").alias("history_class"),
        forecast_weather_class("weather").alias("forecast_class"),
    )


def daily_covariates(spark: SparkSession, root: str, province: str = cov.DEFAULT_PROVINCE) -> DataFrame:
    return cov.daily_covariates(
        read_table(spark, root, WEATHER_DAILY), read_table(spark, root, CASE_DAILY), province
    )


def feature_table_4g(spark: SparkSession, root: str, province: str = cov.DEFAULT_PROVINCE) -> DataFrame:
    return feat.feature_table_4g(
        spark,
        traffic(spark, root),
        sites(spark, root),
        read_table(spark, root, WEATHER_DAILY),
        read_table(spark, root, CASE_DAILY),
        read_table(spark, root, HOLIDAY_DAYS),
        province,
    )


def feature_table_5g(spark: SparkSession, root: str, n: int | None = 200) -> DataFrame:
    return feat.feature_table_5g(
        spark, traffic(spark, root), sites(spark, root), read_table(spark, root, HOLIDAY_DAYS), n
    )


def build_feature_table_4g(spark: SparkSession, root: str) -> DataFrame:
    return feature_table_4g(spark, root)


def build_feature_table_5g(spark: SparkSession, root: str) -> DataFrame:
    return feature_table_5g(spark, root)


def fit_minmax_scaler(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    return feat.minmax_scaler(feature_table_4g(spark, root), L, H)


def calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_profile(feature_table_5g(spark, root))


def scaled_features_4g(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    """The 4G feature table with its covariates min-max scaled per group (fit on early rows).

    The rows are checkpointed, as both the ranges and the scaled rows are made from them.
    """
    f = reliable_checkpoint(feature_table_4g(spark, root))
    return feat.apply_minmax(f, feat.minmax_scaler(f, L, H))


def build_training_windows(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    return win.training_windows(
        scaled_features_4g(spark, root, L, H), L, H, past_columns=feat.FEATURES_4G
    )


def write_training_windows(spark: SparkSession, root: str, out: str, L: int = 60, H: int = 180) -> None:
    """Write the 4G training windows as Parquet partitioned by location group.

    Rows are sorted by group inside each task first, so a task keeps one output file open at a
    time instead of one per group.
    """
    windows = build_training_windows(spark, root, L, H)
    windows.sortWithinPartitions("group_key").write.mode("overwrite").partitionBy("group_key").parquet(out)


def holdout_split(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    rows = feature_table_5g(spark, root, n=None)
    return win.split_windows(rows, L, H, validate=False)


def validation_split(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    rows = feature_table_5g(spark, root, n=None)
    return win.split_windows(rows, L, H, validate=True).drop("target_start")


def overlap_windows(spark: SparkSession, root: str, L: int = 60, H: int = 180, label_len: int = 0) -> DataFrame:
    return win.overlap_windows(feature_table_5g(spark, root, n=None), L, H, label_len)


def naive_forecast_baseline(spark: SparkSession, root: str, L: int = 60, H: int = 180) -> DataFrame:
    """Each 4G cell's test window forecast by the mean of its last ``L`` history rows.

    The test window is the cell's last ``L + H`` rows; no arrays are built.
    """
    rows = win.indexed_rows(feature_table_4g(spark, root).select("cell_id", "group_key", "ds", "traffic"), L)
    rows = rows.where(F.col("_t") >= L + H)
    start = F.col("_t") - H
    past = rows.where((F.col("_r") >= start - L) & (F.col("_r") < start)).groupBy("cell_id").agg(
        F.avg("traffic").alias("predicted")
    )
    target = rows.where(F.col("_r") >= start).select(
        "group_key", "cell_id", (F.col("_r") - start).cast("int").alias("step"), "ds",
        F.col("traffic").alias("actual"),
    )
    return target.join(past, "cell_id").select("group_key", "cell_id", "step", "ds", "actual", "predicted")

