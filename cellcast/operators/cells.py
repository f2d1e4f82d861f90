"""The cell dimension: cleaning, location groups, attribute encoding and cell-level joins.

``cell_sites`` may list a cell twice (with a different scene), carry blanks around ids and scenes,
and list cells that never report.  Location groups are the unit of modelling:
``city_district_scene`` for 4G and ``city_scene`` for 5G.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import NETWORK_4G, NETWORK_5G, blank_to_null, clean_cell_id, join_key, network_from_path
from cellcast.operators.ingest import accepted_rows, daily_cell_values
from cellcast.operators.ranking import rank_within_groups
from cellcast.session import reliable_checkpoint

# Categorical attributes that are one-hot encoded (location columns and ids are not).
ENCODED_ATTRIBUTES = ("network", "vendor", "band", "cover_type")


SITE_COLUMNS = (
    "cell_id", "network", "city", "district", "scene", "vendor", "band", "cover_type",
    "site_id", "azimuth", "antenna_height",
)


def group_key_for(network: Column | str, city="city", district="district", scene="scene") -> Column:
    """The location group of a cell of ``network``; null when a part is null."""
    net = F.col(network) if isinstance(network, str) else network
    return (
        F.when(net == NETWORK_4G, join_key(city, district, scene))
        .when(net == NETWORK_5G, join_key(city, scene))
    )


def clean_sites(sites: DataFrame) -> DataFrame:
    """Dimension rows with ``cell_id`` (trimmed cgi) and ``scene`` trimmed, empty as null."""
    return sites.select(
        clean_cell_id("cgi").alias("cell_id"),
        "network", "city", "district",
        blank_to_null("scene").alias("scene"),
        "vendor", "band", "cover_type", "site_id", "azimuth", "antenna_height",
    )


def cell_locations(sites: DataFrame) -> DataFrame:
    """One row per listed cell: city, district and its smallest scene over all listings."""
    return (
        clean_sites(sites)
        .where(F.col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(F.min("city").alias("city"), F.min("district").alias("district"), F.min("scene").alias("scene"))
    )


def with_group_key(traffic: DataFrame, sites: DataFrame) -> DataFrame:
    """Traffic-like rows (``network, cell_id, ...``) with the cell's ``group_key`` added.

    Unlisted cells get a null key.  The location table has one row per listed cell.
    """
    loc = cell_locations(sites)
    return traffic.join(loc, "cell_id", "left").withColumn(
        "group_key", group_key_for("network")
    ).drop("city", "district", "scene")


def tracked_cell_sites(sites: DataFrame, traffic: DataFrame) -> DataFrame:
    """Dimension rows of cells that have traffic in the same network (both listings kept)."""
    cells = traffic.select("network", "cell_id").distinct()
    dim = clean_sites(sites)
    return (
        dim.join(cells, ["network", "cell_id"], "left_semi")
        .withColumn("group_key", group_key_for("network"))
        .select(*SITE_COLUMNS, "group_key")
    )


def panel_domains(traffic: DataFrame, sites: DataFrame) -> DataFrame:
    """Per network and location group: distinct cells and days, date range and row count."""
    keyed = with_group_key(traffic, sites)
    return keyed.groupBy("network", "group_key").agg(
        F.countDistinct("cell_id").alias("cells"),
        F.countDistinct("ds").alias("days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count("*").alias("rows"),
    )


def city_of_cells(sites: DataFrame) -> DataFrame:
    """One row per listed cell with its city."""
    return cell_locations(sites).select("cell_id", "city")


def city_daily_total(traffic: DataFrame, sites: DataFrame) -> DataFrame:
    """Traffic summed per network, city and day over listed cells."""
    return (
        traffic.join(city_of_cells(sites), "cell_id", "inner")
        .groupBy("network", "city", "ds")
        .agg(F.sum("traffic").alias("total_traffic"))
    )


def city_traffic(traffic: DataFrame, sites: DataFrame, city: str) -> DataFrame:
    """Traffic rows of the cells listed with ``city`` (exact match)."""
    cells = clean_sites(sites).where(F.col("city") == city).select("cell_id")
    return traffic.join(cells, "cell_id", "left_semi").select("network", "cell_id", "ds", "traffic")


def paired_cell_traffic(traffic: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each 5G cell and day, mean traffic of its paired 4G cells that have a row that day."""
    p = pairs.select("cgi", "paired_cgi").distinct()
    t4 = traffic.where(F.col("network") == NETWORK_4G).select(
        F.col("cell_id").alias("paired_cgi"), "ds", "traffic"
    )
    return (
        p.join(t4, "paired_cgi", "inner")
        .groupBy(F.col("cgi").alias("cell_id"), "ds")
        .agg(F.avg("traffic").alias("paired_mean"), F.count("*").alias("paired_cells"))
    )


def encode_cell_attributes(sites: DataFrame, attributes=ENCODED_ATTRIBUTES) -> DataFrame:
    """Long one-hot table: ``cell_id, attribute, level, indicator`` for every encoded level.

    An attribute's levels are its distinct non-null values in code point order, without the first.
    The indicator is 1 if any listing of the cell has the level. Levels are a table, joined by
    attribute, so there may be any number of them.
    """
    values = sites.select(
        clean_cell_id("cgi").alias("cell_id"),
        F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level")) for a in attributes])),
    )
    levels = values.where(F.col("level").isNotNull()).select("attribute", "level").distinct()
    first = levels.groupBy("attribute").agg(F.min("level").alias("_first"))
    encoded = levels.join(first, "attribute").where(F.col("level") != F.col("_first")).drop("_first")
    listed = (
        values.where(F.col("cell_id").isNotNull())
        .groupBy("cell_id", "attribute")
        .agg(F.collect_set("level").alias("_levels"))
    )
    return listed.join(encoded, "attribute").select(
        "cell_id", "attribute", "level", F.array_contains("_levels", F.col("level")).cast("int").alias("indicator")
    )


def cell_batches(traffic: DataFrame, sites: DataFrame, size: int = 100) -> DataFrame:
    """Cells of each network and location group numbered by id, in batches of ``size``.

    Numbering uses range-partitioned ranks, so a group holding most cells is not sent to one task.
    """
    cells = with_group_key(traffic.select("network", "cell_id").distinct(), sites).where(
        F.col("group_key").isNotNull()
    )
    ranked = rank_within_groups(cells, ["network", "group_key"], ["cell_id"], rank_col="_n")
    return ranked.select(
        "network", "group_key", "cell_id",
        F.floor((F.col("_n") - 1) / F.lit(size)).cast("int").alias("batch"),
    )


def pending_cells(traffic: DataFrame, sites: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Cells with traffic and a location group that still lack a test forecast file."""
    done = forecasts.where(F.col("split") == "test").select("network", "cell_id").distinct()
    cells = with_group_key(traffic.select("network", "cell_id").distinct(), sites).where(
        F.col("group_key").isNotNull()
    )
    return cells.join(done, ["network", "cell_id"], "left_anti").select("network", "group_key", "cell_id")


#: Days that a cell needs for one training window of 60 + 180 days before the 180 days held out.
TRAINABLE_DAYS = 60 + 2 * 180


def forecast_coverage(readings: DataFrame, sites: DataFrame, days: int = TRAINABLE_DAYS) -> DataFrame:
    """Tells for every cell that is listed or reports whether it can be forecast and, if not, what stands in the way.

    Returns ``network, cell_id, group_key, status, valid_days, missing_days, last_valid``. ``missing_days`` are those on
    which the network reports and the cell has no valid reading. The status is the first that applies:
    ``no_readings`` (no row that the ingest can use), ``incomplete`` (days are missing, so the cell isn't tracked),
    ``no_group`` (no location group), ``short`` (fewer than ``days`` valid days) or ``ready``.
    """
    daily = reliable_checkpoint(daily_cell_values(accepted_rows(readings)))
    network_days = daily.groupBy("network").agg(F.countDistinct("ds").alias("_days"))
    reported = daily.groupBy("network", "cell_id").agg(
        F.sum("has_valid").alias("valid_days"), F.max(F.when(F.col("has_valid") == 1, F.col("ds"))).alias("last_valid")
    )
    seen = readings.select(network_from_path("file_name").alias("network"), clean_cell_id("cgi").alias("cell_id"))
    known = seen.union(sites.select("network", clean_cell_id("cgi"))).dropna().distinct()
    found = with_group_key(known, sites).join(reported, ["network", "cell_id"], "left").join(network_days, "network", "left")
    valid = F.coalesce("valid_days", F.lit(0))
    missing = F.coalesce("_days", F.lit(0)) - valid
    status = (
        F.when(F.col("valid_days").isNull(), "no_readings")
        .when(missing > 0, "incomplete")
        .when(F.col("group_key").isNull(), "no_group")
        .when(valid < days, "short")
        .otherwise("ready")
    )
    return found.select(
        "network", "cell_id", "group_key", status.alias("status"), valid.alias("valid_days"), missing.alias("missing_days"), "last_valid"
    )
