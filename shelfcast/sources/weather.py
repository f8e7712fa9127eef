"""Weather answers: JSON with parallel hourly arrays -> one row per UTC hour -> evening readings -> daily means.

Answers overlap by a few days and may revise an hour; the answer with the latest fetched_at
(then the larger fetch_id) wins an hour, even when its value is null. Error answers carry no
'hourly' object and are skipped. The local day is UTC + 7 hours (fixed offset) and the daily
values are means over local hours 17, 18 and 19.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schema as S

HOURLY_SCHEMA = T.StructType([T.StructField("hourly", T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    T.StructField("pressure_msl", T.ArrayType(T.DoubleType())),
]))])

HOURLY_TABLE_SCHEMA = T.StructType([
    T.StructField("hour_utc", T.TimestampType()), T.StructField("temperature_c", T.DoubleType()),
    T.StructField("pressure_hpa", T.DoubleType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def parse_answers(payloads: DataFrame) -> DataFrame:
    """fetch_id, fetched_at and the parsed 'hourly' struct (null for error answers)."""
    return payloads.select("fetch_id", "fetched_at", F.from_json("body", HOURLY_SCHEMA).getField("hourly").alias("h"))


def error_answer_count(payloads: DataFrame) -> DataFrame:
    return parse_answers(payloads).agg(F.count_if(F.col("h").isNull()).alias("error_answers"))


def answer_hours(payloads: DataFrame) -> DataFrame:
    """Every (answer, hour) entry: the parallel arrays zipped by index and exploded."""
    parsed = parse_answers(payloads).where(F.col("h").isNotNull())
    entries = F.transform(F.col("h.time"), lambda t, i: F.struct(
        t.alias("t"), F.get(F.col("h.temperature_2m"), i).alias("temperature_c"),
        F.get(F.col("h.pressure_msl"), i).alias("pressure_hpa")))
    rows = parsed.select("fetch_id", "fetched_at", F.explode(entries).alias("e"))
    hour = F.to_timestamp(F.concat(F.col("e.t"), F.lit("Z")), "yyyy-MM-dd'T'HH:mmX")
    return rows.select(hour.alias("hour_utc"), F.col("e.temperature_c").alias("temperature_c"),
                       F.col("e.pressure_hpa").alias("pressure_hpa"), F.col("fetch_id").cast("bigint").alias("fetch_id"),
                       "fetched_at", F.col("e.t").alias("hour_text"))


def latest_per_hour(hours: DataFrame) -> DataFrame:
    """One row per UTC hour from the latest answer (fetched_at, then fetch_id); a partial aggregate."""
    value = F.struct("temperature_c", "pressure_hpa", "fetch_id", "fetched_at", "hour_text")
    best = hours.groupBy("hour_utc").agg(F.max_by(value, F.struct("fetched_at", "fetch_id")).alias("v"))
    return best.select("hour_utc", "v.temperature_c", "v.pressure_hpa", "v.fetch_id", "v.fetched_at", "v.hour_text")


def hourly_weather(payloads: DataFrame) -> DataFrame:
    return latest_per_hour(answer_hours(payloads))


def evening_readings(hourly: DataFrame, offset_hours: int = S.LOCAL_UTC_OFFSET_HOURS,
                     hours: list[int] = S.EVENING_HOURS) -> DataFrame:
    """Hours whose local time (UTC + offset, no daylight saving) falls in the evening window."""
    local = F.to_timestamp_ntz(F.col("hour_text"), F.lit("yyyy-MM-dd'T'HH:mm")) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    out = hourly.select(F.to_date(local).alias("local_date"), F.hour(local).alias("local_hour"),
                        "temperature_c", "pressure_hpa")
    return out.where(F.col("local_hour").isin(*hours))


def daily_weather(evening: DataFrame) -> DataFrame:
    """Per local day: mean evening temperature and mean pressure in mmHg, each rounded half-even to 0.1."""
    return evening.groupBy(F.col("local_date").alias("date")).agg(
        F.bround(F.avg("temperature_c"), 1).alias("temp_c"),
        F.bround(F.avg("pressure_hpa") * S.HPA_TO_MMHG, 1).alias("pressure_mmhg"))


def attach_daily_weather(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Evening temperature and pressure of the row's date; 0.0 where the day or the value is missing.

    The daily table has at most one row per calendar day, a size bound independent of the
    panel, so it is broadcast and the panel is not shuffled.
    """
    out = panel.join(F.broadcast(daily.select("date", F.col("temp_c").alias("_t"), F.col("pressure_mmhg").alias("_p"))),
                     "date", "left")
    return out.withColumn("temp_c", F.coalesce("_t", F.lit(0.0))).withColumn(
        "pressure_mmhg", F.coalesce("_p", F.lit(0.0))).drop("_t", "_p")


def daily_weather_from_payloads(payloads: DataFrame) -> DataFrame:
    return daily_weather(evening_readings(hourly_weather(payloads)))
