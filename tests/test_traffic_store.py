"""Loads into the stored traffic table, on small export rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellcast.operators import features, ingest
from cellcast.plans import panel
from cellcast.sources import traffic_store
from cellcast.streaming.ingest_stream import READINGS_SCHEMA


def exports(spark, days):
    """Made-up rows of two cells per day; the second reports too little on the third."""
    rows = []
    for day in days:
        name, at = f"exports4g/202101/2021-01{day:02d}_r00.csv.gz", dt.datetime(2021, 1, day + 1)
        text = f"Jan {day:>2} 2021 12:00:00:000AM"
        rows += [(name, at, "named", cell, text, "n", value, 1.0, 1.0, None) for cell, value in
                 (("a", 1.0 + day), ("a", 0.5), ("b", 0.0 if day == 3 else 2.0), (None, 4.0))]
    return spark.createDataFrame([*rows, (None, None, None, "x", None, None, None, None, None, None)], READINGS_SCHEMA)


def values(df):
    return sorted(map(tuple, df.select("network", "cell_id", "ds", "traffic").collect()))


def test_loads_skip_known_files_and_equal_one_load(spark, scratch):
    two, all_days = exports(spark, [1, 2]), exports(spark, [1, 2, 3, 4])
    assert traffic_store.stored_traffic(spark, scratch) is None
    assert traffic_store.load_exports(two, scratch) == 3  # one stands for rows without a file name
    assert {r[1] for r in values(traffic_store.stored_traffic(spark, scratch))} == {"a", "b"}
    assert traffic_store.load_exports(all_days, scratch) == 2
    assert traffic_store.load_exports(all_days, scratch) == 0
    got = values(traffic_store.stored_traffic(spark, scratch))
    assert got == values(ingest.daily_traffic(all_days)) and {r[1] for r in got} == {"a"}
    reasons = traffic_store.stored_rejects(spark, scratch).groupBy("reason").count().collect()
    expected = ingest.rejected_rows(all_days).groupBy("reason").count().collect()
    assert sorted(reasons) == sorted(expected)


@pytest.mark.parametrize("written", ["daily", "rejected"])
def test_a_load_that_stopped_is_repeated(spark, scratch, written):
    rows = exports(spark, [1, 2])
    part = rows.where(F.col("cgi") == "a")
    traffic_store.append_daily(part, f"{scratch}/daily")
    if written == "rejected":
        left = ingest.rejected_rows(rows).withColumn("load", F.lit("stopped"))
        left.write.partitionBy("load").parquet(f"{scratch}/rejected")
    assert traffic_store.load_exports(rows, scratch) == 3
    assert values(traffic_store.stored_traffic(spark, scratch)) == values(ingest.daily_traffic(rows))
    assert traffic_store.stored_rejects(spark, scratch).count() == ingest.rejected_rows(rows).count()


def test_jobs_read_the_stored_table(spark, scratch):
    exports(spark, [1, 2]).write.parquet(f"{scratch}/cell_readings.parquet")
    derived = values(panel.traffic(spark, scratch))
    panel.load_traffic(spark, scratch)
    stored = panel.traffic(spark, scratch)
    assert values(stored) == derived
    assert all("traffic_store/daily" in path for path in stored.inputFiles())


def test_attributes_on_every_row(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "cell_id string, ds int")
    encoded = spark.createDataFrame([("a", "v", "y", 1), ("a", "b", "z", 0)], "cell_id string, attribute string, level string, indicator int")
    assert sorted(map(tuple, features.join_attributes(rows, encoded).collect())) == [("a", 1, [0, 1]), ("a", 2, [0, 1]), ("b", 1, [])]
