"""Landed sales files: listing, reading, date parsing, quarantine and one winner per key.

A load reads every landed line, parses its date in two formats, quarantines lines that
miss a required value, and keeps one line per (date, store_id, product_id): the line of
the latest file (modified time, then file name), then the highest line number.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schema as S
from shelfcast.functions import parse_feed_date

REQUIRED_FILE_COLUMNS = ["date_text", "store_id", "product_id"]

# Schema of one landed CSV file: the text date, then the value columns of the panel.
FEED_FILE_SCHEMA = T.StructType([T.StructField("date_text", T.StringType())]
                                + [f for f in S.ORIGIN_SCHEMA.fields if f.name != "date"])


class MissingColumnsError(ValueError):
    """A landed file lacks the date, store or product column and cannot be loaded."""


def check_feed_columns(columns: list[str], file_name: str = "feed") -> None:
    """Fail the load of a file whose header lacks a required column (metadata only, no scan).

    A file without any sales-like column (a name containing 'sold' or 'sale') only logs a warning.
    """
    missing = [c for c in REQUIRED_FILE_COLUMNS if c not in columns]
    if missing:
        raise MissingColumnsError(f"{file_name}: missing required columns {missing}")
    if not any("sold" in c.lower() or "sale" in c.lower() for c in columns):
        logging.getLogger(__name__).warning("%s: no sales column among %s", file_name, columns)


def list_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files directly in a landing folder with a lower-case .csv suffix: name, size and modification time.

    Uses the binaryFile source with the content column pruned, so only file metadata is read.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(landing_dir)
               .select("path", "length", "modificationTime"))
    return listing.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                          F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def files_by_header(spark: SparkSession, paths: list[str] | str) -> list[list[str]]:
    """The paths of the files, those with the same header line together."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    first = lines.where("block = 0").withColumn("place", F.monotonically_increasing_id()).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    return [r.paths for r in first.groupBy("header").agg(F.sort_array(F.collect_set("path")).alias("paths")).orderBy("header").collect()]


def typed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of CSV files with one header: the columns of FEED_FILE_SCHEMA by name, file_name, and each line's split and place."""
    from shelfcast.sources.tables import rename_source_columns
    raw = rename_source_columns(spark.read.option("header", True).option("inferSchema", False).csv(paths))
    if "date" in raw.columns and "date_text" not in raw.columns:
        raw = raw.withColumnRenamed("date", "date_text")
    check_feed_columns(raw.columns, paths[0])
    typed = [F.col("date_text").cast("string").alias("date_text")]
    for f in FEED_FILE_SCHEMA.fields[1:]:
        src = F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})") if f.name in raw.columns \
            else F.lit(None).cast(f.dataType)
        typed.append(src.alias(f.name))
    return raw.select(*typed, F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                      F.input_file_block_start().alias("_block"), F.monotonically_increasing_id().alias("_mid"))


def read_landed_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed CSV files as feed lines: file_name, line_no (1-based, header excluded) and the typed columns.

    Columns are taken by each file's own header, not by position: headers in the original naming are renamed,
    the date, store and product columns must be present (else MissingColumnsError), other value
    columns default to null, and values are cast with try_cast so a malformed value becomes null
    and the line is quarantined later. Dates stay text here; parse_lines reads the two formats.

    A large file is read in several splits by several tasks; a line's number is the number of
    lines in the file's earlier splits plus its position within its own split. Only a per-split
    count table (one row per split) is aggregated and broadcast, so no file is gathered into one
    task. The numbered rows are checkpointed so split positions are fixed before they are used twice.
    """
    parts = [typed_lines(spark, group) for group in files_by_header(spark, paths)]
    if not parts:
        raise MissingColumnsError(f"{paths}: no file has a header")
    df = functools.reduce(DataFrame.union, parts).checkpoint(eager=True)
    splits = df.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = df.join(F.broadcast(splits), ["file_name", "_block"])
    line_no = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return numbered.withColumn("line_no", line_no).drop("_block", "_mid", "_first", "_offset")


def csv_files(files: DataFrame) -> DataFrame:
    """Rows of a landing listing that are CSV sales files directly in the inbox (suffix is case-sensitive)."""
    return files.where((F.col("folder") == "inbox") & F.col("file_name").endswith(".csv"))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with their parsed date (null when the text is no valid date in either format)."""
    return feed.withColumn("date", parse_feed_date("date_text"))


def has_ids():
    return F.col("store_id").isNotNull() & F.col("product_id").isNotNull()


def has_values():
    cond = F.lit(True)
    for c in S.REQUIRED_VALUE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_valid():
    """A line loads only with a valid date, both ids and every required value."""
    return F.col("date").isNotNull() & has_ids() & has_values()


def valid_lines(feed: DataFrame) -> DataFrame:
    """Parsed lines that pass quarantine."""
    return parse_lines(feed).where(is_valid())


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Parsed lines held back: bad date or a missing id or value."""
    return parse_lines(feed).where(~is_valid())


def pick_winners(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One line per (date, store_id, product_id): latest file by modified time then name, then highest line_no.

    max_by over a struct ordering key is a partial aggregate: no sort, and a hot key is
    combined map-side before the shuffle. The file listing is joined by name; AQE turns it
    into a broadcast when its measured size is small.
    """
    tagged = lines.join(files.select("file_name", "modified_at"), "file_name", "left")
    row = F.struct(*[F.col(c) for c in S.ORIGIN_COLUMNS])
    order = F.struct("modified_at", "file_name", "line_no")
    best = tagged.groupBy(*S.KEY).agg(F.max_by(row, order).alias("r"), F.max_by(F.col("file_name"), order).alias("source_file"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in S.ORIGIN_COLUMNS], "source_file")


def new_rows(feed: DataFrame, files: DataFrame, cutoff) -> DataFrame:
    """Winners dated after the cut-off (the panel's last date before the load); None keeps everything."""
    lines = valid_lines(feed)
    if cutoff is not None:
        lines = lines.where(F.col("date") > F.lit(cutoff))
    return pick_winners(lines, files)
