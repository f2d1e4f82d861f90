import pytest
from compare import assert_same

from cellcast.plans import web as plans
from cellcast.plans import web_sql as sql

CASES = [
    ("refresh_weather_history", sql.WEATHER_HISTORY),
    ("parse_weather_forecast", sql.WEATHER_FORECAST),
    ("parse_area_stats", sql.AREA_STATS),
    ("refresh_case_series", sql.CASE_SERIES),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, statement, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(plans, name)(spark, root), root, statement)
