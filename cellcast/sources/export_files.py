"""Landed export files of daily traffic: comma-separated text in two column layouts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import export_file_date, network_from_path

#: Headings under which the files carry each column.
HEADINGS = {
    "cgi": ("cgi",),
    "time_text": ("时间", "start_time"),
    "cell_name": ("小区名称", "EUTRANCELLTDD_NAME"),
    "downlink": ("下行流量", "下行流量(TB)", "PDCP_UpOctDl"),
    "uplink": ("上行流量", "上行流量(TB)", "PDCP_UpOctUl"),
    "users": ("用户数量", "RRC_CONNMEAN"),
}
NUMBERS = ("downlink", "uplink", "users")
COUNTER_HEADING = "PDCP_UpOctDl"

#: Tasks that landed files are dealt out to, for each core.
TASKS_PER_CORE = 4

#: A comma outside of double quotes.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def folder_lines(rows: DataFrame) -> DataFrame:
    """``file_name, heading, line`` from the lines of gzip-compressed GBK files, read as text.

    ``rows`` comes from ``read.text`` or ``readStream.text``. ``heading`` is split into its fields. Lines pass through one by one, so a large file needs no more
    memory than a small one. ``file_name`` starts at the last two folders of the path. Bytes that aren't GBK
    become U+FFFD.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = heading = None
        for batch in batches:
            found = []
            for name, line in zip(batch["file_name"].to_pylist(), batch["line"].to_pylist(), strict=True):
                text = line.decode("gbk", errors="replace")
                if name != now:  # gzip files aren't split: their heading comes first
                    now, heading = name, text
                else:
                    found.append((name, heading, text))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["file_name", "heading", "line"])

    name = F.array_join(F.slice(F.split("_metadata.file_path", "/"), -3, 3), "/")
    named = rows.select(name.alias("file_name"), F.col("value").cast("binary").alias("line"))
    lines = named.mapInArrow(decoded, "file_name string, heading string, line string")
    return lines.withColumn("heading", split_fields(F.col("heading")))


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, heading, line`` of all gzip-compressed GBK files below ``folder``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    return folder_lines(reader.text(folder))


def body_lines(files: DataFrame) -> DataFrame:
    """``file_name, heading, line`` from the whole text of each file (``file_name, body``), as in ``folder_lines``.

    Files are dealt out first, as one task may read them all; without a number of tasks, Spark would put small
    compressed files together again. The heading is taken before the lines become rows, so a text is split once and
    not again for each of its lines.
    """
    tasks = TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    dealt = files.select("file_name", "body").repartition(tasks)
    heading = split_fields(F.element_at(F.split("body", "\r?\n", 2), 1))
    lines = F.split("body", "\r?\n")
    return dealt.select("file_name", "body", heading.alias("heading")).select(
        "file_name", "heading", F.explode(F.slice(lines, 2, F.size(lines))).alias("line")
    )


def split_fields(line: Column) -> Column:
    """Fields of a line; quotes around a field are taken off and doubled ones inside it count once."""

    def plain(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    # Most lines have no quotes, and a plain comma is found many times faster.
    return F.when(line.contains('"'), F.transform(F.split(line, _COMMA, -1), plain)).otherwise(F.split(line, ",", -1))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields``. Conditions on values aren't moved below ``explode``, so they don't split a line again."""
    return lines.where("line != ''").select("*", F.explode(F.array(split_fields(F.col("line")))).alias("fields"))


def export_readings(lines: DataFrame) -> DataFrame:
    """Typed readings from ``file_name, heading, line``, columns found by heading in any order.

    Repeated lines stay. Missing and empty fields are null, as are numbers that can't be read. Lines
    with more fields than the heading are left out; ``overlong_lines`` reports them.

    The values come from ``inline``, so that conditions on them read a column. Moved down to the line, they would
    repeat these expressions so often that the JVM no longer compiles the code and a file takes many times longer.
    """

    def value(name: str) -> Column:
        places = [F.nullif(F.array_position("heading", h), F.lit(0)) for h in HEADINGS[name]]
        field = F.nullif(F.try_element_at("fields", F.coalesce(*places).cast("int")), F.lit(""))
        return (field.try_cast("double") if name in NUMBERS else field).alias(name)

    return _with_fields(lines).where("size(fields) <= size(heading)").select(
        "file_name",
        network_from_path("file_name").alias("network"),
        export_file_date("file_name").alias("export_date"),
        F.when(F.array_contains("heading", COUNTER_HEADING), "counter").otherwise("named").alias("layout"),
        F.inline(F.array(F.struct(*map(value, HEADINGS)))),
    )


def overlong_lines(lines: DataFrame) -> DataFrame:
    """Lines that ``export_readings`` leaves out, with their file."""
    return _with_fields(lines).where("size(fields) > size(heading)").select("file_name", "line")
