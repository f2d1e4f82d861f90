"""The streaming ingest against the batch ingest on small made-up export rows."""

from __future__ import annotations

import datetime as dt
import os

from compare import rows_of_spark

from cellcast.operators import ingest
from cellcast.streaming import ingest_stream


def _rows(day: int, loaded_hour: int, extra=()):
    """Made-up export rows of one day for two 4G cells and one 5G cell."""
    d = dt.date(2021, 1, day)
    text = d.strftime("%b ") + f"{d.day:>2}" + d.strftime(" %Y 12:00:00:000AM")
    f4 = f"exports4g/202101/2021-01{day:02d}_r00.csv.gz"
    f5 = f"exports5g/202101/2021-01-{day:02d}_r00.csv.gz"
    at = dt.datetime(2021, 1, day + 1, loaded_hour)
    base = [
        (f4, at, "named", "460-00-1-1", text, "a", 1.0 + day, 0.5, 3.0, None),
        (f4, at, "named", " 460-00-1-1 ", text, "a", 0.2, None, 3.0, None),
        (f4, at, "named", "460-00-1-2", text, "b", 0.0 if day == 2 else 2.0, 1.0, None, None),
        (f4, at, "named", None, text, "c", 5.0, 5.0, 1.0, None),
        (f5, at, "named", "460-01-9-1", text, "d", 7.0 * day, 1.0, 2.0, None),
        (f5, at, "named", "460-01-9-1", None, "d", 9.0, 1.0, 2.0, None),
    ]
    return base + list(extra)


def _df(spark, rows):
    return spark.createDataFrame(rows, ingest_stream.READINGS_SCHEMA)


def _sorted(df):
    return sorted(rows_of_spark(df, ["network", "cell_id", "ds", "traffic"]), key=str)


def test_stream_with_restart_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table = os.path.join(scratch, "daily")
    progress = os.path.join(scratch, "progress")
    day1, day2, day3 = _rows(1, 6), _rows(2, 6), _rows(3, 6)
    late = _rows(1, 20, extra=[])  # a second delivery of day 1, arriving later
    _df(spark, day1).write.parquet(os.path.join(landing, "a1"))
    assert ingest_stream.run_ingest(spark, os.path.join(landing, "*"), table, progress) >= 1
    _df(spark, day2).write.parquet(os.path.join(landing, "a2"))
    _df(spark, day3 + late).write.parquet(os.path.join(landing, "a3"))
    assert ingest_stream.run_ingest(spark, os.path.join(landing, "*"), table, progress) >= 1
    # nothing new has arrived: no batch runs
    assert ingest_stream.run_ingest(spark, os.path.join(landing, "*"), table, progress) == 0
    streamed = ingest_stream.traffic_table(spark, table)
    batch = ingest.daily_traffic(_df(spark, day1 + day2 + day3 + late))
    assert _sorted(streamed) == _sorted(batch)
    # the 4G cell with a low reading on day 2 is not tracked; the 5G cell is
    cells = {(r["network"], r["cell_id"]) for r in streamed.collect()}
    assert cells == {("4G", "460-00-1-1"), ("5G", "460-01-9-1")}


def test_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "daily")
    rows = _df(spark, _rows(1, 6) + _rows(2, 6))
    ingest_stream.merge_batch(rows, table)
    once = _sorted(ingest_stream.traffic_table(spark, table))
    ingest_stream.merge_batch(rows, table)
    assert _sorted(ingest_stream.traffic_table(spark, table)) == once
    # a batch without usable rows writes nothing
    empty = _df(spark, [r for r in _rows(3, 6) if r[4] is None])
    assert ingest_stream.merge_batch(empty, table) == 0
