"""Parsers for fetched web pages (``url, fetched_at, body``): weather history, seven-day weather
forecasts, area case statistics and per-province case series.

Fetching is outside this package; the jobs parse an already-fetched page table for any number of
places and days.  Parsing uses native string, regex and JSON expressions only, so it runs inside
whole-stage code generation; a malformed page gives nulls, not a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import forecast_weather_class, history_weather_class


def _path_parts(url: str = "url") -> tuple[Column, Column]:
    """(segment before the file name, yyyyMMdd date of the file name) of a page URL."""
    path = F.regexp_replace(F.col(url), r"[?#].*$", "")
    segments = F.split(path, "/")
    place = F.element_at(segments, -2)
    stamp = F.regexp_extract(F.element_at(segments, -1), r"^(\d{8})", 1)
    return place, F.try_to_date(F.when(stamp != "", stamp), "yyyyMMdd")


def _cells(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(r"<t[hd][^>]*>(.*?)</t[hd]>"), 1)


def _text_or_null(c: Column) -> Column:
    t = F.trim(F.regexp_replace(c, r"<[^>]*>", ""))
    return F.when(t != "", t)


def _degrees(c: Column) -> Column:
    """The integer written before ``℃`` in a cell, or null."""
    n = F.regexp_extract(c, r"(-?\d+)\s*℃", 1)
    return F.when(n != "", n).try_cast("int")


def weather_history(pages: DataFrame) -> DataFrame:
    """One row per weather-history page: day and night condition and temperature and class.

    The first table has a header row naming the 白天 (day) and 夜晚 (night) columns, a
    condition row and a temperature row.
    """
    hist = pages.where(F.col("url").contains("/history/"))
    city, ds = _path_parts()
    table = F.regexp_extract(F.col("body"), r"(?s)<table[^>]*>(.*?)</table>", 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)
    parsed = hist.select(
        city.alias("city"),
        ds.alias("ds"),
        _cells(F.try_element_at(rows, F.lit(1))).alias("_head"),
        _cells(F.try_element_at(rows, F.lit(2))).alias("_cond"),
        _cells(F.try_element_at(rows, F.lit(3))).alias("_temp"),
    )
    day_i = F.array_position("_head", "白天").cast("int")
    night_i = F.array_position("_head", "夜晚").cast("int")

    def at(arr: str, i: Column) -> Column:
        return F.when(i > 0, F.try_element_at(F.col(arr), i))

    day_w = _text_or_null(at("_cond", day_i))
    night_w = _text_or_null(at("_cond", night_i))
    both = F.concat_ws("/", day_w, night_w)
    return parsed.select(
        "city",
        "ds",
        day_w.alias("day_weather"),
        night_w.alias("night_weather"),
        _degrees(at("_temp", day_i)).alias("temp_day"),
        _degrees(at("_temp", night_i)).alias("temp_night"),
        F.when(day_w.isNotNull() | night_w.isNotNull(), history_weather_class(both)).alias("weather_class"),
    )


def weather_forecast(pages: DataFrame) -> DataFrame:
    """One row per forecast page and day position (0 to 6) of its ``ul class="t clearfix"``.

    A missing high takes the high of the next position; the window holds one page's days.
    """
    fc = pages.where(F.col("url").contains("/forecast/"))
    city, issued = _path_parts()
    ul = F.regexp_extract(F.col("body"), r'(?s)<ul class="t clearfix">(.*?)</ul>', 1)
    days = F.regexp_extract_all(ul, F.lit(r"(?s)<li[^>]*>(.*?)</li>"), 1)
    items = fc.select(
        "url", city.alias("city"), issued.alias("issued"), F.posexplode(days).alias("position", "_li")
    )

    def grab(pattern: str) -> Column:
        v = F.regexp_extract(F.col("_li"), pattern, 1)
        return F.when(v != "", v)

    weather = F.trim(grab(r'(?s)<p class="wea">(.*?)</p>'))
    high = F.regexp_extract(F.coalesce(grab(r"(?s)<span[^>]*>(.*?)</span>"), F.lit("")), r"(-?\d+)", 1)
    low = F.regexp_extract(F.coalesce(grab(r"(?s)<i[^>]*>(.*?)</i>"), F.lit("")), r"(-?\d+)", 1)
    parsed = items.select(
        "url", "city", "issued", F.col("position").cast("int").alias("position"),
        F.when(weather != "", weather).alias("weather"),
        F.when(high != "", high).try_cast("int").alias("_high"),
        F.when(low != "", low).try_cast("int").alias("low"),
    )
    w = Window.partitionBy("url").orderBy("position")
    return parsed.select(
        "city", "issued", "position",
        F.date_add("issued", F.col("position")).alias("ds"),
        "weather",
        F.coalesce(F.col("_high"), F.lead("_high", 1).over(w)).alias("high"),
        "low",
        forecast_weather_class("weather").alias("weather_class"),
    )


_COUNTS = "currentConfirmedCount long, confirmedCount long, suspectedCount long, curedCount long, deadCount long, locationId long"
AREA_SCHEMA = (
    f"array<struct<provinceName string, provinceShortName string, {_COUNTS}, statisticsData string, "
    f"cities array<struct<cityName string, {_COUNTS}>>>>"
)
SERIES_SCHEMA = "struct<data array<struct<dateId long, currentConfirmedCount long>>>"


def area_stats(pages: DataFrame) -> DataFrame:
    """Province and city case counts from area-statistics pages (``script id="getAreaStat"``)."""
    area = pages.where(F.col("url").contains("/area/"))
    _, page_date = _path_parts()
    script = F.regexp_extract(F.col("body"), r'(?s)<script id="getAreaStat">(.*?)</script>', 1)
    payload = F.regexp_extract(script, r"(?s)(\[.*\])", 1)
    provinces = area.select(
        page_date.alias("page_date"),
        F.explode(F.from_json(F.when(payload != "", payload), AREA_SCHEMA)).alias("p"),
    )

    def counts(prefix: str) -> list[Column]:
        return [
            F.col(f"{prefix}.locationId").alias("location_id"),
            F.col(f"{prefix}.currentConfirmedCount").alias("current_confirmed"),
            F.col(f"{prefix}.confirmedCount").alias("confirmed"),
            F.col(f"{prefix}.suspectedCount").alias("suspected"),
            F.col(f"{prefix}.curedCount").alias("cured"),
            F.col(f"{prefix}.deadCount").alias("dead"),
        ]

    prov_rows = provinces.select(
        "page_date", F.lit("province").alias("level"), F.col("p.provinceShortName").alias("province"),
        F.lit(None).cast("string").alias("city"), *counts("p"),
        F.col("p.statisticsData").alias("statistics_url"),
    )
    city_rows = provinces.select(
        "page_date", F.col("p.provinceShortName").alias("province"),
        F.col("p.statisticsData").alias("statistics_url"), F.explode_outer("p.cities").alias("c"),
    ).where(F.col("c").isNotNull()).select(
        "page_date", F.lit("city").alias("level"), "province", F.col("c.cityName").alias("city"),
        *counts("c"), "statistics_url",
    )
    return prov_rows.unionByName(city_rows)


def case_series(pages: DataFrame, province: str) -> DataFrame:
    """A province's daily active cases, following its statistics link from the latest area page.

    Only the latest area page counts: without the province there, there is no series. The link lookup
    reduces all area pages to one row, which then joins the page table on URL.
    A date listed twice keeps its later entry.
    """
    links = (
        area_stats(pages)
        .where(F.col("level") == "province")
        .groupBy("page_date")
        .agg(F.max(F.when(F.col("province") == province, F.col("statistics_url"))).alias("url"))
    )
    link = links.agg(F.max_by("url", "page_date").alias("url")).withColumn("province", F.lit(province))
    series = pages.join(link, "url", "inner")
    entries = series.select(
        "province",
        F.posexplode(F.from_json(F.col("body"), SERIES_SCHEMA)["data"]).alias("_pos", "e"),
    )
    dated = entries.select(
        "province", "_pos",
        F.try_to_date(F.col("e.dateId").cast("string"), "yyyyMMdd").alias("ds"),
        F.col("e.currentConfirmedCount").alias("active_cases"),
    ).where(F.col("ds").isNotNull())
    return dated.groupBy("province", "ds").agg(F.max_by("active_cases", "_pos").alias("active_cases"))


def weather_months(pages: DataFrame) -> DataFrame:
    """Daily weather from monthly history pages, one row per line of a page's table.

    Impossible dates, empty texts and missing temperatures are null; a page without a table has no rows.
    """
    table = F.regexp_extract("body", r"(?s)<table[^>]*>(.*?)</table>", 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)

    def plain(row: Column) -> Column:
        return F.transform(_cells(row), lambda cell: F.trim(F.regexp_replace(cell, "<[^>]*>", "")))

    cells = pages.select(
        F.element_at(F.split("url", "/"), -2).alias("city"),
        plain(F.try_element_at(rows, F.lit(1))).alias("_head"),
        F.explode(F.slice(rows, 2, F.greatest(F.size(rows), F.lit(1)))).alias("_row"),
    ).withColumn("_row", plain(F.col("_row")))

    def under(heading: str) -> Column:
        at = F.array_position("_head", heading).cast("int")
        return F.trim(F.when(at > 0, F.try_element_at("_row", at)))

    def degrees(side: str) -> Column:
        return F.regexp_extract(side, r"(-?\d+)", 1).try_cast("int")

    weather = under("天气状况")
    heat = F.split(under("气温"), "/")
    dated = cells.select(
        "city",
        F.try_to_date(F.regexp_replace(under("日期"), "[年月日]", ""), "yyyyMMdd").alias("ds"),
        F.when(weather != "", weather).alias("weather"),
        F.try_element_at(heat, F.lit(1)).alias("_high"),
        F.try_element_at(heat, F.lit(2)).alias("_low"),
    )
    kind = F.lit("cloudy")
    for name, sign in (("sunny", "晴"), ("snow", "雪"), ("rain", "雨")):
        kind = F.when(F.contains("weather", F.lit(sign)), name).otherwise(kind)
    return dated.select(
        "city", "ds", "weather", F.when(F.col("weather").isNotNull(), kind).alias("weather_class"),
        degrees("_high").alias("temp_max"), degrees("_low").alias("temp_min"),
    )
