import pytest

from shelfcast.plans import weather as P
from tests.sqlcheck import assert_same

CASES = [
    (P.ingest_weather_payloads, P.INGEST_WEATHER_PAYLOADS_SQL),
    (P.evening_weather_readings, P.EVENING_WEATHER_READINGS_SQL),
    (P.daily_weather, P.DAILY_WEATHER_SQL),
    (P.attach_daily_weather, P.ATTACH_DAILY_WEATHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = data_root() + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_session_time_zone_does_not_move_hours(spark, mid_dir):
    before = sorted(P.evening_weather_readings(spark, mid_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(P.evening_weather_readings(spark, mid_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
