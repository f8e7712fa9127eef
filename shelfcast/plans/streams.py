"""Streaming jobs over the stored tables: each table file is read as a file stream into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import new_work_dir
from shelfcast.sources.layers import is_folder
from shelfcast.sources.tables import read_table
from shelfcast.streaming import loads as ST


def table_files(spark: SparkSession, base_dir: str, name: str) -> dict:
    """Where a table's files lie: in a folder of its own, or as one file beside other tables."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return {"folder": path} if is_folder(spark, path) else {"folder": base_dir, "glob": f"{name}.parquet"}


def stream_forecast_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast loads streamed into the forecast layer; an older load never overwrites a newer one."""
    work = new_work_dir(spark, "stream_forecast")
    return ST.stream_forecast_upsert(spark, table=f"{work}/forecast_layer", checkpoint=f"{work}/_checkpoint",
                                     **table_files(spark, base_dir, "forecast_log"))


def stream_weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather answers streamed into the hourly weather table; a later answer revises an hour."""
    work = new_work_dir(spark, "stream_weather")
    return ST.stream_weather_payloads(spark, table=f"{work}/weather_hourly", checkpoint=f"{work}/_checkpoint",
                                      **table_files(spark, base_dir, "weather_payloads"))


def stream_feed_to_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed sales lines streamed into the history panel with a high-water mark per day of arrival."""
    work = new_work_dir(spark, "stream_feed")
    return ST.stream_feed_to_origin(spark, files=read_table(spark, base_dir, "feed_files"), panel=read_table(spark, base_dir, "origin_daily"),
                                    table=f"{work}/origin_added", checkpoint=f"{work}/_checkpoint",
                                    **table_files(spark, base_dir, "landed_feed"))
