"""Loads of landed exports into stored tables, on small files made up here."""

import datetime as dt
import gzip
import time

import pytest
from pyspark.sql import functions as F

from cellcast.operators import ingest
from cellcast.plans import loads, panel
from cellcast.sources import daily_table, snapshots
from cellcast.sources.export_files import body_lines, export_readings
from cellcast.streaming import export_stream

JULY = [dt.date(2022, 7, d) for d in range(1, 6)]


def start(spark, store):
    """Cells a and b of 4G and a of 5G, on the first two days of July."""
    rows = [(n, c, d, 1.0) for n, c in (("4G", "a"), ("4G", "b"), ("5G", "a")) for d in JULY[:2]]
    daily_table.create(spark.createDataFrame(rows, "network string, cell_id string, ds date, traffic double"), store)


def file(day, *lines, network="4g", shard="r00"):
    name = f"2022-07{day:02d}" if network == "4g" else f"2022-07-{day:02d}"
    return f"exports{network}/202207/{name}_{shard}.csv.gz", "\n".join(["cgi,start_time,PDCP_UpOctDl,PDCP_UpOctUl", *lines])


def line(cell, day, down, up=""):
    return f"{cell},Jul {day:2} 2022 12:00:00:000AM,{down},{up}"


FILES = [
    file(2, line("a", 2, 50), line("a", 3, 50)),  # its day is stored: skipped whole
    file(3, line(" a ", 3, 2, 3), line("a", 3, 4), line("new", 3, 9), line("", 3, 9), "b", line("b", 3, 0), "a,Jul  3 2022,9,9,9"),
    file(3, line("a", 3, 7), line("a", 2, 99), line("a", 4, 1), shard="r01"),
    file(4, line("b", 4, 8)),
    file(5, network="5g"),
    file(3, line("a", 3, 6), line("b", 3, 6), network="5g"),
]
ADDED = {("4G", "a", 3, 7.0), ("4G", "b", 3, 0.0), ("4G", "a", 4, 1.0), ("4G", "b", 4, 8.0), ("5G", "a", 3, 6.0)}


def readings(spark, files):
    return export_readings(body_lines(spark.createDataFrame(files, "file_name string, body string")))


def added(table):
    rows = [(r.network, r.cell_id, r.ds.day, r.traffic) for r in table.collect()]
    assert sorted(r for r in rows if r[2] <= 2) == sorted((n, c, d, 1.0) for n, c in (("4G", "a"), ("4G", "b"), ("5G", "a")) for d in (1, 2))
    later = [r for r in rows if r[2] > 2]
    assert len(later) == len(set(later))
    return set(later)


def test_only_new_days_of_known_cells_are_added(spark, scratch):
    start(spark, scratch)
    assert daily_table.append_exports(readings(spark, FILES), scratch) == len(ADDED)
    before = snapshots.stored_folders(spark, scratch, "traffic")
    assert added(daily_table.read(spark, scratch)) == ADDED
    assert daily_table.append_exports(readings(spark, FILES), scratch) == 0
    assert snapshots.stored_folders(spark, scratch, "traffic") == before


def test_a_file_of_many_lines_is_split_once(spark):
    name, body = file(3, *[line(f"cell {n}", 3, n) for n in range(20_000)], '"a,""b""",x,1,2', "")
    started = time.monotonic()
    rows = readings(spark, [(name, body.replace("\n", "\r\n"))]).collect()
    assert time.monotonic() - started < 60  # splitting the text again for each line takes minutes
    assert [r.cgi for r in rows] == [*(f"cell {n}" for n in range(20_000)), 'a,"b"']
    assert sum(r.downlink for r in rows) == sum(range(20_000)) + 1 and {r.layout for r in rows} == {"counter"}


def long_file():
    """20,000 readings of one cell on the third of July."""
    return file(3, *[line("a", 3, n) for n in range(20_000)])


def test_a_long_file_is_appended_soon(spark, scratch):
    start(spark, scratch)
    started = time.monotonic()
    assert daily_table.append_exports(readings(spark, [long_file()]), scratch) == 1
    assert time.monotonic() - started < 60
    assert added(daily_table.read(spark, scratch)) == {("4G", "a", 3, 19_999.0)}


def test_a_load_that_stopped_adds_nothing(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    real = DataFrameWriter.parquet
    start(spark, scratch)
    for part in ("/data/", "/versions"):
        def stopped(self, path, *args, part=part, **kwargs):
            if part in path:
                raise KeyboardInterrupt
            return real(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(KeyboardInterrupt):
            daily_table.append_exports(readings(spark, FILES), scratch)
        assert added(daily_table.read(spark, scratch)) == set()
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    daily_table.append_exports(readings(spark, FILES), scratch)
    assert added(daily_table.read(spark, scratch)) == ADDED


def test_stream_of_gzip_files_equals_one_load(spark, scratch, tmp_path):
    start(spark, scratch)

    def land(files):
        for name, body in files:
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(gzip.compress(body.encode("gbk")))

    def run():
        return export_stream.run(spark, export_stream.landed_files(spark, str(tmp_path)), scratch)

    land(FILES[3:])
    assert run() == 1 and added(export_stream.current(spark, scratch)) < ADDED
    land(FILES[:3])  # late files for days that the stream has added since
    assert run() == 1 and run() == 0
    assert added(export_stream.current(spark, scratch)) == ADDED
    assert [tuple(r) for r in export_stream.overlong(spark, scratch).collect()] == [(FILES[1][0], "a,Jul  3 2022,9,9,9")]


def test_a_stream_reads_a_long_file_soon(spark, scratch):
    start(spark, scratch)
    landed = spark.createDataFrame([long_file()], "file_name string, body string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    landed.write.parquet(f"{scratch}/export_files.parquet")
    started = time.monotonic()
    assert export_stream.run(spark, export_stream.landed_bodies(spark, f"{scratch}/export_files.parquet"), scratch) == 1
    assert time.monotonic() - started < 60
    assert added(export_stream.current(spark, scratch)) == {("4G", "a", 3, 19_999.0)}


def times_split(rows):
    """How often the plan splits a line at plain commas."""
    return rows._jdf.queryExecution().optimizedPlan().toString().count("split(line") // 2  # one for lines with quotes


def test_appending_splits_each_line_once(spark):
    days = spark.createDataFrame([("4G", JULY[0])], "network string, ds date")
    cells = spark.createDataFrame([("4G", "a")], "network string, cell_id string")
    assert times_split(ingest.export_day_values(readings(spark, FILES), days, cells)) == 1


def test_narrowing_splits_each_line_once(spark):
    cells = spark.createDataFrame([("4G", "a")], "network string, cell_id string")
    dates = spark.createDataFrame([("4G", JULY[2])], "network string, export_date date")
    assert times_split(ingest.narrowed_cells(cells, dates, readings(spark, FILES))) == 1


def test_a_batch_of_the_stream_splits_each_line_once(spark):
    batch = spark.createDataFrame([(FILES[1][0], ["cgi"], "a")], "file_name string, heading array<string>, line string")
    days = spark.createDataFrame([("4G", JULY[0])], "network string, ds date")
    cells = spark.createDataFrame([("4G", "a")], "network string, cell_id string")
    assert times_split(ingest.export_day_values(export_readings(batch), days, cells)) == 1


def test_small_files_are_dealt_out_over_the_tasks(spark):
    files = spark.createDataFrame([file(3, line("a", 3, n), shard=f"r{n}") for n in range(64)], "file_name string, body string").coalesce(1)
    assert body_lines(files).select(F.spark_partition_id().alias("task")).distinct().count() > 8


def test_loads_are_merged_without_changing_rows(spark, scratch):
    start(spark, scratch)
    for files in (FILES[2:3], FILES[3:]):
        daily_table.append_exports(readings(spark, files), scratch)
    open_reader = daily_table.read(spark, scratch)
    before = sorted(map(tuple, open_reader.collect()))
    assert daily_table.compact(spark, scratch) and not daily_table.compact(spark, scratch)
    assert sorted(map(tuple, daily_table.read(spark, scratch).collect())) == before == sorted(map(tuple, open_reader.collect()))
    assert daily_table.files_by_day(spark, scratch).agg(F.max("files")).first()[0] == 1


def test_cell_list_is_narrowed(spark, scratch):
    raw = [(f"exports{n}/202206/{name}_r00.csv.gz", c, 1.0) for n, name in (("4g", "2022-0601"), ("5g", "2022-06-01")) for c in ("a", "b", "c")]
    spark.createDataFrame(raw, "file_name string, cgi string, downlink double").write.parquet(f"{scratch}/cell_readings.parquet")

    def refresh(*files):
        spark.createDataFrame(files, "file_name string, body string").write.mode("overwrite").parquet(f"{scratch}/export_files.parquet")
        return {tuple(r) for r in loads.refresh_cell_list(spark, scratch, f"{scratch}/store").collect()}

    fifth = {("5G", c) for c in "abc"}
    assert refresh(file(1, line(" a ", 1, 1), line("b", 1, 1)), file(2, line("a", 2, 1), line("b", 2, 1), line("c", 2, 1), line("d", 2, 1))) == fifth | {("4G", "a"), ("4G", "b")}
    assert refresh(file(3, line("b", 3, 1), line("a", 3, 0), line("c", 3, 1))) == fifth | {("4G", "b")}
    assert refresh(file(4)) == fifth  # a file without lines


def test_a_cell_list_is_narrowed_by_a_long_file_soon(spark, scratch):
    raw = [("exports4g/202206/2022-0601_r00.csv.gz", c, 1.0) for c in ("a", "b")]
    spark.createDataFrame(raw, "file_name string, cgi string, downlink double").write.parquet(f"{scratch}/cell_readings.parquet")
    spark.createDataFrame([long_file()], "file_name string, body string").write.parquet(f"{scratch}/export_files.parquet")
    started = time.monotonic()
    assert [tuple(r) for r in loads.refresh_cell_list(spark, scratch, f"{scratch}/store").collect()] == [("4G", "a")]
    assert time.monotonic() - started < 60


def test_jobs_on_whole_tables(spark, sf001, scratch):
    table = loads.append_new_exports(spark, sf001, f"{scratch}/a")
    rows = sorted(map(tuple, table.collect()))
    assert len(rows) > panel.traffic(spark, sf001).count() and len({r[:3] for r in rows}) == len(rows)
    assert sorted(map(tuple, loads.stream_landed_exports(spark, sf001, f"{scratch}/b").collect())) == rows


def test_csv_columns_are_found_by_heading(spark, tmp_path):
    from cellcast.sources.traffic_csv import import_traffic_csv

    files = {
        "4G/a.csv": 'cgi,download,timestamp\n007,0.1,2021-01-01\n"x,""y""",1.0E-5,2021-01-02\n1e3,,2021-01-02\n',
        "4G/b.csv": "note,timestamp,download,cgi\nn,2021-01-03,123456789.12345679,007\n",
        "5G/a.csv": "timestamp,cgi,download\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    got = {tuple(r) for r in import_traffic_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    first, second, third = (dt.date(2021, 1, d) for d in (1, 2, 3))
    assert got == {
        ("4G", "007", first, 0.1), ("4G", 'x,"y"', second, 1e-5), ("4G", "1e3", second, None), ("4G", "007", third, 123456789.12345679)
    }
