"""Cell-level jobs, on small tables made up here."""

import datetime as dt

from cellcast.operators import cells

READINGS = "file_name string, loaded_at timestamp, layout string, cgi string, time_text string, cell_name string, downlink double, uplink double, users double, spare string"


def test_forecast_coverage(spark):
    def row(cell, day, down=1.0, network="4g", text=None):
        return f"exports{network}/202101/x", None, "named", cell, text or f"Jan {day:2} 2021 12:00:00:000AM", "n", down, 1.0, 1.0, None

    rows = [row(c, d) for c in (" full ", "alone", "part") for d in (1, 2, 3) if (c, d) != ("part", 2)]
    rows += [rows[0], row("part", 2, 0.0), row("bad", 1, text="?"), row("zero", 1, 0.0), row(None, 1), row("", 1), row("full", 1, network="5g"), row("x", 1, network="6g")]
    sites = [("full", "4G", "C", "D", "S"), ("full", "5G", "C", None, "S"), ("part", "4G", "C", "D", " S"), ("silent", "5G", "C", None, None), (" ", "4G", "C", "D", "S")]
    sites = spark.createDataFrame([(*s, None, None, None, 1, 1, 1.0) for s in sites], "cgi string, network string, city string, district string, scene string, vendor string, band string, cover_type string, site_id int, azimuth int, antenna_height double")

    def coverage(days):
        return {(r.network, r.cell_id): tuple(r)[2:] for r in cells.forecast_coverage(spark.createDataFrame(rows, READINGS), sites, days).collect()}

    first, third = dt.date(2021, 1, 1), dt.date(2021, 1, 3)
    assert coverage(3) == {
        ("4G", "full"): ("C_D_S", "ready", 3, 0, third),
        ("4G", "alone"): (None, "no_group", 3, 0, third),
        ("4G", "part"): ("C_D_S", "incomplete", 2, 1, third),
        ("4G", "bad"): (None, "no_readings", 0, 3, None),
        ("4G", "zero"): (None, "incomplete", 0, 3, None),
        ("5G", "full"): ("C_S", "short", 1, 0, first),
        ("5G", "silent"): (None, "no_readings", 0, 1, None),
    }
    assert coverage(4)["4G", "full"][1] == "short"


def test_batches_of_a_hundred(spark):
    """Made-up group of 250 cells: batches 0 and 1 are full, the last holds the rest."""
    traffic = spark.range(250).selectExpr("'4G' AS network", "format_string('c%03d', id) AS cell_id")
    sites = traffic.selectExpr("cell_id AS cgi", "network", "'C' AS city", "'D' AS district", "'S' AS scene", "'' AS vendor", "'' AS band", "'' AS cover_type", "1 AS site_id", "1 AS azimuth", "1D AS antenna_height")
    got = {r.cell_id: r.batch for r in cells.cell_batches(traffic, sites).collect()}
    assert got == {f"c{i:03d}": i // 100 for i in range(250)}
