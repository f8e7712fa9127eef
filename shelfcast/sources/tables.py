"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.session import checkpoint_root

PART_ROWS = 1_000_000  # of a large panel that one task holds

TABLES = ["origin_daily", "landed_feed", "feed_files", "weather_payloads", "model_registry", "forecast_log"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; column pruning and filters reach the scan.

    Also makes sure the session has its checkpoint folder, which the jobs use to cut lineage.
    """
    checkpoint_root(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_panel(spark: SparkSession, base_dir: str, part_rows: int = PART_ROWS, always: bool = False) -> DataFrame:
    """The stored panel; a large one (or any, if always) is dealt by pair, into parts of about part_rows rows.

    Windows over a pair then sort parts of one size, however long the panel is. Left to itself, Spark merges them to about one for
    each core, which grow with the panel.
    """
    panel = read_table(spark, base_dir, "origin_daily")
    parts = -(-panel.count() // part_rows)
    if parts > spark.sparkContext.defaultParallelism:
        return panel.repartition(parts, *S.PAIR)
    return panel.repartition(*S.PAIR) if always else panel


def fetch_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
                where: str | None = None, limit: int | None = None, order_by: list[str] | None = None) -> DataFrame:
    """A table with an optional projection, predicate and row limit; all reach the scan where possible.

    A limit is applied after an explicit order when one is given, so the rows returned are defined.
    """
    df = read_table(spark, base_dir, name)
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = (df.orderBy(*order_by) if order_by else df).limit(limit)
    return df


def rename_source_columns(df: DataFrame) -> DataFrame:
    """Rename columns given in the original (Russian) naming to the names used here; others stay."""
    from shelfcast.schema import SOURCE_COLUMN_NAMES
    return df.withColumnsRenamed({c: SOURCE_COLUMN_NAMES[c] for c in df.columns if c in SOURCE_COLUMN_NAMES})


def scalar(df: DataFrame):
    """Value of a one-row, one-column aggregate (a high-water mark, a cut-off date)."""
    row = df.first()
    return None if row is None else row[0]


def max_date(panel: DataFrame):
    """Last date of a panel, read from the date column only."""
    return scalar(panel.agg(F.max("date")))
