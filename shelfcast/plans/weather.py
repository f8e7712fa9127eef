"""Jobs over the weather answers: hourly table, evening readings, daily weather and its join to the panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema as S
from shelfcast.session import new_work_dir
from shelfcast.sources import weather as W
from shelfcast.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten the weather answers into one row per UTC hour, the latest answer winning; write the hourly table.

    Error answers are skipped; their count is logged with the write.
    """
    payloads = read_table(spark, base_dir, "weather_payloads")
    hourly = W.hourly_weather(payloads)
    out = new_work_dir(spark, "weather_hourly")
    hourly.write.mode("overwrite").parquet(out)
    errors = W.error_answer_count(payloads).first()[0]
    log.info("weather ingest: skipped %d error answers", errors)
    return spark.read.parquet(out).select("hour_utc", "temperature_c", "pressure_hpa", "fetch_id")


WEATHER_CTES_SQL = """
wa AS (SELECT fetch_id, fetched_at, CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
             CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS tp,
             CAST(json_extract(body, '$.hourly.pressure_msl') AS DOUBLE[]) AS pr
      FROM weather_payloads WHERE json_extract(body, '$.hourly') IS NOT NULL),
we AS (SELECT fetch_id, fetched_at, UNNEST(t) AS ts, UNNEST(tp) AS temperature_c, UNNEST(pr) AS pressure_hpa FROM wa),
wh AS (SELECT strptime(ts, '%Y-%m-%dT%H:%M') AS hour_utc, temperature_c, pressure_hpa, fetch_id FROM we
      QUALIFY ROW_NUMBER() OVER (PARTITION BY ts ORDER BY fetched_at DESC, fetch_id DESC) = 1),
wv AS (SELECT CAST(hour_utc + INTERVAL 7 HOUR AS DATE) AS local_date, CAST(hour(hour_utc + INTERVAL 7 HOUR) AS INT) AS local_hour,
             temperature_c, pressure_hpa FROM wh WHERE hour(hour_utc + INTERVAL 7 HOUR) IN (17, 18, 19)),
wd AS (SELECT local_date AS date, round_even(AVG(temperature_c), 1) AS temp_c,
             round_even(AVG(pressure_hpa) * 0.750062, 1) AS pressure_mmhg FROM wv GROUP BY 1)"""

INGEST_WEATHER_PAYLOADS_SQL = f"WITH {WEATHER_CTES_SQL} SELECT * FROM wh"


def evening_weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly readings in the local evening window (local hours 17-19, UTC + 7)."""
    return W.evening_readings(W.hourly_weather(read_table(spark, base_dir, "weather_payloads")))


EVENING_WEATHER_READINGS_SQL = f"WITH {WEATHER_CTES_SQL} SELECT * FROM wv"


def daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """One evening temperature and pressure per local day."""
    return W.daily_weather_from_payloads(read_table(spark, base_dir, "weather_payloads"))


DAILY_WEATHER_SQL = f"WITH {WEATHER_CTES_SQL} SELECT * FROM wd"


def attach_daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every panel row with the day's evening temperature and pressure (0.0 where missing)."""
    panel = read_table(spark, base_dir, "origin_daily").select(*S.KEY)
    daily = W.daily_weather_from_payloads(read_table(spark, base_dir, "weather_payloads"))
    return W.attach_daily_weather(panel, daily)


ATTACH_DAILY_WEATHER_SQL = f"""WITH {WEATHER_CTES_SQL}
SELECT o.date, o.store_id, o.product_id, COALESCE(d.temp_c, 0.0) AS temp_c, COALESCE(d.pressure_mmhg, 0.0) AS pressure_mmhg
FROM origin_daily o LEFT JOIN wd AS d USING (date)
"""
