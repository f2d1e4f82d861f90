"""Model input tables and per-row feature expansions of the daily traffic panel.

The 4G feature table enriches each cell-day with the city's 5G traffic, the province's active
cases, the city's weather and the calendar; the 5G table keeps the recent days with the calendar.
All enrichments are equi-joins on day (and city).  The covariate and calendar sides have one row
per day (and city), bounded by the calendar span, so Spark can broadcast them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import NETWORK_4G, NETWORK_5G, clean_cell_id
from cellcast.operators import calendar as cal
from cellcast.operators import cells
from cellcast.operators import covariates as cov
from cellcast.operators.ranking import join_null_safe

FEATURES_4G = (
    "other_traffic", "active_cases", "temp_max", "temp_min",
    "is_cloudy", "is_sunny", "is_rain", "is_snow",
    *cal.CALENDAR_FEATURES,
    "traffic",
)

# Covariates of the 4G table that are min-max scaled before modelling.
SCALED_FEATURES = ("other_traffic", "active_cases", "temp_max", "temp_min")


def listed_traffic(traffic: DataFrame, sites: DataFrame, network: str) -> DataFrame:
    """Traffic rows of ``network`` whose cell is listed in the dimension, with ``group_key``."""
    t = traffic.where(F.col("network") == network)
    keyed = cells.with_group_key(t, sites)
    listed = cells.clean_sites(sites).select("cell_id").where(F.col("cell_id").isNotNull())
    return keyed.join(listed, "cell_id", "left_semi")


def feature_table_4g(
    spark: SparkSession,
    traffic: DataFrame,
    sites: DataFrame,
    weather: DataFrame,
    cases: DataFrame,
    holidays: DataFrame,
    province: str = cov.DEFAULT_PROVINCE,
) -> DataFrame:
    """One row per 4G cell-day of listed cells with other-network traffic, cases, weather and
    calendar features, columns in model order (``FEATURES_4G``) after the keys."""
    base = listed_traffic(traffic, sites, NETWORK_4G).join(cells.city_of_cells(sites), "cell_id", "left")
    other = (
        cells.city_daily_total(traffic.where(F.col("network") == NETWORK_5G), sites)
        .select("city", "ds", F.col("total_traffic").alias("other_traffic"))
    )
    temps = cov.filled_weather(weather, columns=("temp_max", "temp_min")).select(
        "city", "ds", "temp_max", "temp_min"
    )
    text = cov.weather_by_city_day(weather).select("city", "ds", "weather")
    cases_d = cov.filled_cases(cases, province)
    enriched = (
        base.join(other, ["city", "ds"], "left")
        .join(temps, ["city", "ds"], "left")
        .join(text, ["city", "ds"], "left")
        .join(F.broadcast(cases_d), "ds", "left")
    )
    return cal.with_calendar(enriched, holidays).select(
        "cell_id", "group_key", "ds",
        F.coalesce(F.col("other_traffic"), F.lit(0.0)).alias("other_traffic"),
        F.col("active_cases").cast("long").alias("active_cases"),
        F.col("temp_max").cast("int").alias("temp_max"),
        F.col("temp_min").cast("int").alias("temp_min"),
        *cov.weather_flags("weather"),
        *cal.CALENDAR_FEATURES,
        "traffic",
    )


def join_attributes(features: DataFrame, encoded: DataFrame) -> DataFrame:
    """Cell-day rows with ``attributes``: the indicators of the cell's encoded attributes.

    Indicators are in the order of attribute and level, the same for all cells; ``encoded`` has one row
    per cell and level (``cells.encode_cell_attributes``). Cells that it lacks get an empty array.
    """
    entry = F.struct("attribute", "level", "indicator")
    per_cell = encoded.groupBy("cell_id").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    values = F.transform("_entries", lambda e: e["indicator"])
    return features.join(per_cell, "cell_id", "left").select(
        *features.columns, F.coalesce(values, F.array().cast("array<int>")).alias("attributes")
    )


#: Numbers of the 4G model input that are scaled per location group.
MODEL_NUMBERS = (*SCALED_FEATURES, "azimuth", "antenna_height", "year", "month", "day", "dayofweek", "dayofyear")


def model_input_4g(features: DataFrame, sites: DataFrame, L: int = 60, H: int = 180) -> DataFrame:
    """The 4G feature rows of cells with a location group, ready for a model.

    Adds the cell's largest ``azimuth`` and ``antenna_height`` over its listings and its encoded attributes
    (``indicators``). All numbers but the traffic and the flags are scaled by the range that they have in the group's
    early rows; a number without a value there is null.
    """
    listed = sites.select(clean_cell_id("cgi").alias("cell_id"), "azimuth", "antenna_height")
    placed = listed.groupBy("cell_id").agg(
        F.max("azimuth").cast("double").alias("azimuth"), F.max("antenna_height").cast("double").alias("antenna_height")
    )
    rows = features.where(F.col("group_key").isNotNull()).join(placed, "cell_id", "left")
    rows = join_attributes(rows, cells.encode_cell_attributes(sites)).withColumnRenamed("attributes", "indicators")
    scaled = apply_minmax(rows, minmax_scaler(rows, L, H, MODEL_NUMBERS), MODEL_NUMBERS)
    return scaled.select(
        "cell_id", "group_key", "ds", *SCALED_FEATURES, "azimuth", "antenna_height", "indicators",
        *[c for c in FEATURES_4G if c not in SCALED_FEATURES],
    )


def recent_dates(rows: DataFrame, n: int) -> DataFrame:
    """Rows whose ``ds`` is strictly after the ``n``-th latest distinct date (all when fewer).

    The distinct dates are one row per day; ranking them in one window is bounded by the span.
    """
    dates = rows.select("ds").distinct()
    ranked = dates.withColumn("_k", F.row_number().over(Window.orderBy(F.col("ds").desc())))
    keep = ranked.where(F.col("_k") < n).select("ds")
    return rows.join(F.broadcast(keep), "ds", "left_semi")


def feature_table_5g(
    spark: SparkSession,
    traffic: DataFrame,
    sites: DataFrame,
    holidays: DataFrame,
    n: int | None = 200,
) -> DataFrame:
    """5G cell-days of listed cells on the latest ``n - 1`` dates (all if ``n`` is None), with calendar features."""
    base = listed_traffic(traffic, sites, NETWORK_5G)
    recent = base if n is None else recent_dates(base, n)
    return cal.with_calendar(recent, holidays).select(
        "cell_id", "group_key", "ds", *cal.CALENDAR_FEATURES, "traffic"
    )


def fit_row_flags(features: DataFrame, L: int = 60, H: int = 180) -> DataFrame:
    """Mark the rows a cell's scaler may see: all but its last ``L + H`` rows by date."""
    w = Window.partitionBy("cell_id").orderBy(F.col("ds").desc())
    return features.withColumn("_fit", F.row_number().over(w) > L + H)


def minmax_scaler(features: DataFrame, L: int = 60, H: int = 180,
                  columns: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Per group and feature, ``lo`` and ``hi`` over the group's fit rows (``group_key, feature,
    lo, hi``); features without any non-null fit value give no row."""
    fit = fit_row_flags(features, L, H).where(F.col("_fit"))
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    ranges = fit.groupBy("group_key").agg(*aggs)
    stacked = ranges.select(
        "group_key",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
                      for c in columns])
        ).alias("kv"),
    )
    return stacked.select("group_key", "kv.feature", "kv.lo", "kv.hi").where(F.col("lo").isNotNull())


def apply_minmax(features: DataFrame, scaler: DataFrame, columns: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Scale ``columns`` by their group's range: ``(x - lo) / (hi - lo)``, or ``x - lo`` when the
    range is 0; unclipped.  The scaler has a handful of rows per group."""
    wide = scaler.groupBy("group_key").agg(
        *[F.max(F.when(F.col("feature") == c, F.col("lo"))).alias(f"_lo_{c}") for c in columns],
        *[F.max(F.when(F.col("feature") == c, F.col("hi"))).alias(f"_hi_{c}") for c in columns],
    )
    joined = join_null_safe(features, wide, ["group_key"], "left")
    out = []
    for c in features.columns:
        if c in columns:
            lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
            x = F.col(c).cast("double")
            out.append(F.when(hi == lo, x - lo).otherwise((x - lo) / (hi - lo)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def smooth_traffic(traffic: DataFrame, before: int = 3, after: int = 2) -> DataFrame:
    """Mean of rows ``i - before .. i + after`` of each cell (row frames), dropping rows whose
    frame is incomplete.  A cell's window holds at most one row per day."""
    order = Window.partitionBy("network", "cell_id").orderBy("ds")
    frame = order.rowsBetween(-before, after)
    size = Window.partitionBy("network", "cell_id")
    pos = F.row_number().over(order)
    total = F.count("*").over(size)
    return (
        traffic.select(
            "network", "cell_id", "ds",
            F.avg("traffic").over(frame).alias("smoothed"),
            pos.alias("_i"), total.alias("_t"),
        )
        .where((F.col("_i") > before) & (F.col("_i") <= F.col("_t") - before))
        .drop("_i", "_t")
    )


def periodic_features(traffic: DataFrame, weights: Sequence[float] = (1.0, 0.5, 2.0),
                      offsets: Sequence[float] = (0.0, 0.0, 1.0)) -> DataFrame:
    """``linear = w0 * x + b0`` and ``periodic[j-1] = sin(wj * x + bj)`` of each traffic value."""
    if len(weights) != len(offsets) or len(weights) < 1:
        raise ValueError("weights and offsets need the same, non-zero length")
    x = F.col("traffic")
    linear = F.lit(float(weights[0])) * x + F.lit(float(offsets[0]))
    periodic = F.array(*[F.sin(F.lit(float(w)) * x + F.lit(float(b))) for w, b in zip(weights[1:], offsets[1:])])
    if len(weights) == 1:
        periodic = F.array().cast("array<double>")
    return traffic.select("network", "cell_id", "ds", linear.alias("linear"), periodic.alias("periodic"))


def positional_encoding(traffic: DataFrame, width: int = 16) -> DataFrame:
    """Sine/cosine encoding of each row's 0-based position in its cell's series."""
    w = Window.partitionBy("network", "cell_id").orderBy("ds")
    p = (F.row_number().over(w) - 1).cast("int")
    with_pos = traffic.select("network", "cell_id", "ds", p.alias("position"))
    pos = F.col("position").cast("double")
    terms = []
    for i in range(width):
        rate = 1.0 / math.pow(10000.0, (2 * (i // 2)) / width)
        angle = pos * F.lit(rate)
        terms.append(F.sin(angle) if i % 2 == 0 else F.cos(angle))
    return with_pos.select("network", "cell_id", "ds", "position", F.array(*terms).alias("encoding"))


def calendar_profile(features: DataFrame) -> DataFrame:
    """Traffic of each group summed by month, day of month and weekday."""
    return features.groupBy("group_key", "month", "day", "dayofweek").agg(F.sum("traffic").alias("total"))
