"""Incremental loads as Structured Streaming jobs.

Each job reads a folder of Parquet files as a file stream, and each micro-batch is merged
into a keyed table by foreachBatch. The merge keeps, per key, the row with the largest order
tuple, so replaying a batch after a restart changes nothing and an older row arriving late
never replaces a newer one. Progress is kept in the stream's checkpoint location on shared
storage; trigger(availableNow=True) processes what has landed and stops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schema as S
from shelfcast.operators.forecasts import FORECAST_ORDER
from shelfcast.sources import feed as FD
from shelfcast.sources import layers as L
from shelfcast.sources import weather as W

FORECAST_LOG_SCHEMA = T.StructType(S.FORECAST_SCHEMA.fields + [T.StructField("load_id", T.LongType())])
FORECAST_LAYER_SCHEMA = FORECAST_LOG_SCHEMA
WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("body", T.StringType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_utc", T.TimestampType()), T.StructField("temperature_c", T.DoubleType()),
    T.StructField("pressure_hpa", T.DoubleType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("hour_text", T.StringType()),
])
LANDED_FEED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                                   T.StructField("date_text", T.StringType())]
                                  + [f for f in S.ORIGIN_SCHEMA.fields if f.name != "date"])


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_forecast_upsert(spark: SparkSession, folder: str, table: str, checkpoint: str,
                           glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the forecast layer up to date from forecast loads landing as files; returns the final layer.

    A batch takes all files that have landed, as each batch rewrites the months it touches.
    """
    def handler(batch: DataFrame, epoch: int) -> None:
        L.upsert_layer(batch.sparkSession, batch.select(*FORECAST_LAYER_SCHEMA.fieldNames()), table,
                       FORECAST_LAYER_SCHEMA, order_cols=FORECAST_ORDER)
    _run(_file_stream(spark, folder, FORECAST_LOG_SCHEMA, glob, files_per_batch), handler, checkpoint)
    return L.read_layer(spark, table, FORECAST_LAYER_SCHEMA)


def stream_weather_payloads(spark: SparkSession, folder: str, table: str, checkpoint: str,
                            glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the hourly weather table up to date from weather answers landing as files; returns the final table.

    An hour takes its values from the answer with the latest fetched_at (then larger fetch_id),
    whichever batch brought it.
    """
    def handler(batch: DataFrame, epoch: int) -> None:
        hours = W.latest_per_hour(W.answer_hours(batch))
        L.upsert_layer(batch.sparkSession, hours, table, HOURLY_SCHEMA, key=["hour_utc"], date_col="hour_utc",
                       order_cols=["fetched_at", "fetch_id"])
    _run(_file_stream(spark, folder, WEATHER_PAYLOAD_SCHEMA, glob, files_per_batch), handler, checkpoint)
    return L.read_layer(spark, table, HOURLY_SCHEMA).select("hour_utc", "temperature_c", "pressure_hpa", "fetch_id")


def _utc_day(ts: str):
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def stream_feed_to_origin(spark: SparkSession, folder: str, files: DataFrame, panel: DataFrame, table: str,
                          checkpoint: str, glob: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Add landed sales lines to the history layer, with a high-water mark per day of arrival.

    The stream lands every line once beside the table (the file sink keeps what it has committed). Then the lines
    take effect by the UTC day on which their file was modified, however the micro-batches cut the days: a line counts
    if it is dated after the stored history and after all lines of earlier days; of lines with one key the later file's
    wins. Files that the listing lacks count as the earliest. The rows are upserted, so a repeated run changes nothing.
    """
    landed = f"{table}_lines"
    (_file_stream(spark, folder, LANDED_FEED_SCHEMA, glob, files_per_batch).writeStream.format("parquet")
     .option("path", landed).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    lines = FD.valid_lines(spark.read.schema(LANDED_FEED_SCHEMA).parquet(landed)).join(
        files.select("file_name", _utc_day("modified_at").alias("batch_day")), "file_name", "left")
    earlier = Window.orderBy(F.asc_nulls_first("batch_day")).rowsBetween(Window.unboundedPreceding, -1)
    marks = lines.groupBy("batch_day").agg(F.max("date").alias("last")).select(  # one row for each day
        F.col("batch_day").alias("day"), F.greatest(F.max("last").over(earlier), F.lit(panel.agg(F.max("date")).first()[0])).alias("mark"))
    fresh = lines.join(F.broadcast(marks), F.col("batch_day").eqNullSafe(F.col("day"))).where("mark is null or date > mark")
    L.upsert_layer(spark, FD.pick_winners(fresh, files), table, S.ORIGIN_SCHEMA)
    return L.read_layer(spark, table, S.ORIGIN_SCHEMA)


def _number_lines(batch: DataFrame) -> DataFrame:
    """line_no per file from split start offsets and row order within each split (see read_landed_csv)."""
    df = batch.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    splits = df.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = df.join(F.broadcast(splits), ["file_name", "_block"])
    return numbered.withColumn("line_no", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")) \
        .drop("_block", "_mid", "_first", "_offset")


def stream_landed_csv(spark: SparkSession, landing_dir: str, panel: DataFrame, table: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Load sales CSV files as they land in a folder into the history layer; returns the rows added so far.

    Files need the standard header (date_text, store_id, product_id, then the value columns);
    only lower-case .csv names directly in the folder are read. Each micro-batch numbers its
    files' lines, quarantines bad lines, keeps one winner per key (later modification time, then
    file name, then line) and appends the rows dated after the current high-water mark (the
    stored panel plus rows appended by earlier batches). The file source's checkpoint makes each
    file count once across restarts.
    """
    from shelfcast.sources.feed import FEED_FILE_SCHEMA
    reader = (spark.readStream.schema(FEED_FILE_SCHEMA).option("header", True).option("enforceSchema", False)
              .option("pathGlobFilter", "*.csv"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(landing_dir).select(
        "*", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_block"))
    stored_max = panel.agg(F.max("date")).first()[0]

    def handler(batch: DataFrame, epoch: int) -> None:
        sess = batch.sparkSession
        lines = _number_lines(batch)
        listing = lines.select("file_name", "modified_at").distinct()
        added = L.read_layer(sess, table, S.ORIGIN_SCHEMA).agg(F.max("date")).first()[0]
        hw = max([d for d in (stored_max, added) if d is not None], default=None)
        rows = FD.new_rows(lines.drop("modified_at"), listing, hw).select(*S.ORIGIN_COLUMNS)
        L.append_layer(rows, table)

    _run(stream, handler, checkpoint)
    return L.read_layer(spark, table, S.ORIGIN_SCHEMA)
