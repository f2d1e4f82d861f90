import datetime as dt

import pytest
from compare import assert_same
from cellcast.plans import panel as plans
from cellcast.plans import panel_sql as sql

CASES = [
    ("ingest_daily_traffic", sql.DAILY_TRAFFIC),
    ("rejected_export_rows", sql.REJECTED_ROWS),
    ("build_complete_cell_list", sql.COMPLETE_CELLS),
    ("skipped_late_files", sql.SKIPPED_LATE_FILES),
    ("new_export_dates", sql.NEW_EXPORT_DATES),
    ("extract_city_traffic", sql.CITY_TRAFFIC),
    ("panel_domains", sql.PANEL_DOMAINS),
    ("city_daily_total", sql.CITY_DAILY_TOTAL),
    ("paired_cell_traffic", sql.PAIRED_CELL_TRAFFIC),
    ("smooth_traffic", sql.SMOOTH_TRAFFIC),
    ("tracked_cell_sites", sql.TRACKED_CELL_SITES),
    ("cell_batches", sql.CELL_BATCHES),
    ("pending_cells", sql.PENDING_CELLS),
    ("periodic_features", sql.PERIODIC_FEATURES),
    ("positional_encoding", sql.POSITIONAL_ENCODING),
    ("build_calendar", sql.CALENDAR),
    ("classify_weather_text", sql.CLASSIFY_WEATHER_TEXT),
    ("daily_covariates", sql.DAILY_COVARIATES),
    ("build_feature_table_4g", sql.FEATURE_TABLE_4G),
    ("build_feature_table_5g", sql.FEATURE_TABLE_5G),
    ("build_model_input_4g", sql.MODEL_INPUT_4G),
    ("fit_minmax_scaler", sql.MINMAX_SCALER),
    ("calendar_profile", sql.CALENDAR_PROFILE),
    ("build_training_windows", sql.TRAINING_WINDOWS),
    ("holdout_split", sql.HOLDOUT_SPLIT),
    ("validation_split", sql.VALIDATION_SPLIT),
    ("overlap_windows", sql.OVERLAP_WINDOWS),
    ("naive_forecast_baseline", sql.NAIVE_FORECAST_BASELINE),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, statement):
    assert_same(getattr(plans, name)(spark, sf001), sf001, statement)


# The odd folder holds nulls, repeated rows and repeated keys in every table.
ODD_CASES = CASES


@pytest.mark.parametrize("name,statement", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, statement):
    assert_same(getattr(plans, name)(spark, odd), odd, statement)


def test_window_table_is_partitioned_by_group(spark, sf001, scratch):
    import os

    out = os.path.join(scratch, "windows")
    plans.write_training_windows(spark, sf001, out)
    folders = [d for d in os.listdir(out) if d.startswith("group_key=")]
    stored = spark.read.parquet(out)
    assert len(folders) == stored.select("group_key").distinct().count() > 0
    assert stored.count() == plans.build_training_windows(spark, sf001).count()
