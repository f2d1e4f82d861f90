"""Export files, web pages, long histories and continued models, on small rows made up here."""

import datetime as dt
import gzip

from pyspark.sql import functions as F

from cellcast.operators import calendar as cal
from cellcast.operators import cells
from cellcast.operators.ranking import rank_within_groups
from cellcast.sources import pages
from cellcast.sources.export_files import export_readings, overlong_lines, read_export_folder


def test_gzip_gbk_exports_in_both_layouts(spark, tmp_path):
    named = 'cgi,时间,小区名称,下行流量,上行流量,用户数量\r\n c1 ,Jul  1 2022,"a, ""b"" 区",1.5,,x\r\n\r\nc2,Jul  1 2022\r\nc3,t,n,1,2,3,4\r\n'
    counter = "PDCP_UpOctDl,cgi,start_time\n2.5,c1,Jul  2 2022\n2.5,c1,Jul  2 2022"
    for name, body in (("2022-0701_r00", named), ("2022-0702_r00", counter)):
        (tmp_path / "exports4g/202207").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"exports4g/202207/{name}.csv.gz").write_bytes(gzip.compress(body.encode("gbk")))
    files = read_export_folder(spark, str(tmp_path))
    rows = sorted(tuple(r)[1:] for r in export_readings(files).collect())
    first, second = dt.date(2022, 7, 1), dt.date(2022, 7, 2)
    assert rows == [
        ("4G", first, "named", " c1 ", "Jul  1 2022", 'a, "b" 区', 1.5, None, None),
        ("4G", first, "named", "c2", "Jul  1 2022", None, None, None, None),
        ("4G", second, "counter", "c1", "Jul  2 2022", None, 2.5, None, None),
        ("4G", second, "counter", "c1", "Jul  2 2022", None, 2.5, None, None),
    ]
    assert [tuple(r) for r in overlong_lines(files).collect()] == [("exports4g/202207/2022-0701_r00.csv.gz", "c3,t,n,1,2,3,4")]


def test_monthly_weather_pages(spark):
    head = "<tr><td><b>日期</b></td><td>天气状况</td><td>气温</td></tr>"
    body = f"<table>{head}<tr><td><a>2021年02月03日</a></td><td> 小雪 /晴 </td><td>-1℃ / --</td></tr><tr><td>2021年02月31日</td><td></td><td>3℃ / -2℃</td></tr></table>"
    rows = [("/months/Town/202102.html", body), ("/months/Town/202103.html", "none")]
    got = [tuple(r) for r in pages.weather_months(spark.createDataFrame(rows, "url string, body string")).collect()]
    assert got == [("Town", dt.date(2021, 2, 3), "小雪 /晴", "snow", -1, None), ("Town", None, None, None, 3, -2)]


def test_history_page_without_a_table(spark):
    rows = spark.createDataFrame([("/history/Town/20210203.html", "<p>gone</p>")], "url string, body string")
    assert pages.weather_history(rows).select("day_weather", "temp_day").collect() == [(None, None)]


def test_only_the_latest_area_page_counts(spark):
    def area(name):
        return f'<script id="getAreaStat">[{{"provinceShortName":"{name}","statisticsData":"/series/p1.json","cities":[]}}]</script>'

    series = ("/series/p1.json", '{"data":[{"dateId":20210101,"currentConfirmedCount":4}]}')
    rows = spark.createDataFrame([("/area/20210101.html", area("A")), ("/area/20210102.html", area("B")), series], "url string, body string")
    assert pages.case_series(rows, "A").count() == 0
    assert [tuple(r) for r in pages.case_series(rows, "B").collect()] == [("B", dt.date(2021, 1, 1), 4)]


def test_calendar_features_of_any_year(spark):
    days = spark.createDataFrame([(dt.date(2019, 5, 4),), (dt.date(2023, 5, 4),)], "ds date")
    holidays = spark.createDataFrame([(dt.date(2023, 5, 4), 0, 1)], "ds date, is_workday int, is_holiday int")
    got = {r.ds.year: (r.dayofweek, r.is_workday, r.is_holiday) for r in cal.with_calendar(days, holidays).collect()}
    assert got == {2019: (6, 0, 1), 2023: (4, 0, 1)}


def test_ranks_have_no_gaps(spark):
    """Also with more columns and without reuse of exchanges, for a group of a third of the rows."""
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), F.col("id").cast("int") % 40).alias("more"), "id",
    )
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_within_groups(rows, ["g"], ["v"], count_col="n")
        bad = ranked.groupBy("g").agg(F.countDistinct("rank").alias("d"), F.max("rank").alias("m"), F.max("n").alias("n"))
        assert bad.where("d != n or m != n").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_one_hot_levels(spark):
    rows = [(" c1 ", "b", None), ("c1", "a", None), ("c2", "c", "y"), (None, "d", "x")]
    got = cells.encode_cell_attributes(spark.createDataFrame(rows, "cgi string, p string, q string"), ("p", "q")).collect()
    assert {tuple(r) for r in got} == {
        ("c1", "p", "b", 1), ("c1", "p", "c", 0), ("c1", "p", "d", 0), ("c1", "q", "y", 0),
        ("c2", "p", "b", 0), ("c2", "p", "c", 1), ("c2", "p", "d", 0), ("c2", "q", "y", 1),
    }


def daily(spark, cells):
    start = dt.date(2021, 3, 1)
    rows = [
        (c, g, start + dt.timedelta(days=t), float((hash_ * 7 + t * t) % 23 + t % 7), (t % 7) + 1, int(t % 7 < 5), int(t % 7 >= 5))
        for hash_, (c, g) in enumerate(cells) for t in range(40)
    ]
    return spark.createDataFrame(rows, "cell_id string, group_key string, ds date, traffic double, dayofweek int, is_workday int, is_holiday int")
