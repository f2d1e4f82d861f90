"""Writers of the sinks module, read back."""

import datetime as dt

from pyspark.sql import functions as F

from cellcast.sources import sinks


def test_reports_are_replaced_as_csv(spark, scratch):
    path = f"{scratch}/report"
    for value in (1.5, 2.5):
        sinks.export_csv(spark.createDataFrame([("a,b", value, None)], "name string, share double, gone string"), path)
    assert [tuple(r) for r in spark.read.option("header", True).csv(path).collect()] == [("a,b", "2.5", None)]


def test_months_are_split_by_cells_when_large(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 100)
    days = F.explode(F.sequence(F.lit(dt.date(2021, 1, 1)), F.lit(dt.date(2021, 2, 28)))).alias("ds")
    rows = spark.range(20).select(F.lit("4G").alias("network"), F.col("id").cast("string").alias("cell_id"), days)
    sinks.by_month(rows).write.partitionBy("network", "month").parquet(scratch + "/t")
    stored = spark.read.parquet(scratch + "/t")
    files = stored.groupBy("month").agg(F.countDistinct("_metadata.file_path").alias("files")).collect()
    assert stored.count() == 20 * 59 and len(files) == 2 and all(3 <= r.files <= 6 for r in files)
