"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Network labels and the folder prefixes that carry them in export and result file names.
NETWORK_4G = "4G"
NETWORK_5G = "5G"
EXPORT_FOLDERS = {"exports4g/": NETWORK_4G, "exports5g/": NETWORK_5G}
RESULT_FOLDERS = {"result4g/": NETWORK_4G, "result5g/": NETWORK_5G}

# A reading counts as valid when its downlink volume reaches this floor.
MIN_DOWNLINK = 1e-5


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def network_from_path(path: str | Column, folders: dict[str, str] = EXPORT_FOLDERS) -> Column:
    """4G or 5G from the top folder of a file name; null for anything else."""
    p = col(path)
    expr = None
    for prefix, label in folders.items():
        cond = p.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def clean_cell_id(cgi: str | Column) -> Column:
    """Cell id with surrounding blanks removed; empty becomes null."""
    t = F.trim(col(cgi))
    return F.when(t != "", t)


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def export_time_date(time_text: str | Column) -> Column:
    """Date of an export time text such as ``Jul  1 2021 12:00:00:000AM``.

    Runs of blanks count as one; only the ``month day year`` prefix is parsed (the time part,
    including its 12-hour clock, is ignored).  Text without such a prefix gives null.
    """
    text = col(time_text)
    # Fast path for the usual fixed-width text (``Jul  1 2021`` or ``Jul 12 2021`` first): no
    # regular expression; it only yields a date where the general rule gives the same one.
    fast = F.try_to_date(F.replace(F.substring(text, 1, 11), F.lit("  "), F.lit(" ")), "MMM d yyyy")
    squeezed = F.regexp_replace(F.trim(text), r"\s+", " ")
    prefix = F.regexp_extract(squeezed, r"^([A-Za-z]{3} \d{1,2} \d{4})", 1)
    return F.coalesce(fast, F.try_to_date(F.when(prefix != "", prefix), "MMM d yyyy"))


def export_file_date(file_name: str | Column) -> Column:
    """Export date named in an export file name.

    4G names read ``exports4g/yyyyMM/yyyy-MMdd_rNN.csv.gz``, 5G names
    ``exports5g/yyyyMM/yyyy-MM-dd_rNN.csv.gz``; the date is taken after the month folder.
    """
    base = F.element_at(F.split(col(file_name), "/"), -1)
    digits = F.regexp_replace(F.regexp_extract(base, r"^(\d{4}-\d{2}-?\d{2})", 1), "-", "")
    return F.try_to_date(F.when(F.length(digits) == 8, digits), "yyyyMMdd")


def total_traffic(downlink: str | Column = "downlink", uplink: str | Column = "uplink") -> Column:
    """Downlink plus uplink, a missing side counting as 0."""
    return F.coalesce(col(downlink), F.lit(0.0)) + F.coalesce(col(uplink), F.lit(0.0))


def is_valid_reading(downlink: str | Column = "downlink") -> Column:
    d = col(downlink)
    return d.isNotNull() & (d >= F.lit(MIN_DOWNLINK))


# Weather texts: a condition containing these characters falls in the class named beside it.
# History rule, first match wins: 雨 rain, 雪 snow, 晴 sunny, anything else cloudy.
HISTORY_WEATHER_RULE = (("雨", "rain"), ("雪", "snow"), ("晴", "sunny"))
HISTORY_WEATHER_DEFAULT = "cloudy"
# Forecast rule, first match wins: 雨 rain, 雪 snow, 云 cloudy, anything else sunny.
FORECAST_WEATHER_RULE = (("雨", "rain"), ("雪", "snow"), ("云", "cloudy"))
FORECAST_WEATHER_DEFAULT = "sunny"
WEATHER_CLASSES = ("cloudy", "sunny", "rain", "snow")


def _weather_class(text: Column, rule, default: str) -> Column:
    expr = None
    for needle, label in rule:
        cond = text.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))


def history_weather_class(text: str | Column) -> Column:
    return _weather_class(col(text), HISTORY_WEATHER_RULE, HISTORY_WEATHER_DEFAULT)


def forecast_weather_class(text: str | Column) -> Column:
    return _weather_class(col(text), FORECAST_WEATHER_RULE, FORECAST_WEATHER_DEFAULT)


def join_key(*parts: str | Column) -> Column:
    """Parts joined with ``_``; null when any part is null (unlike ``concat_ws``)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(col(p))
    return F.concat(*cols)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def percent_half_even(count: Column, total: Column) -> Column:
    """100 * count / total rounded half to even to a whole number, as double."""
    return F.bround(safe_div(count * F.lit(100.0), total.cast("double")), 0)
