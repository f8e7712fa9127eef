"""Layer tables on shared storage: Parquet partitioned by calendar month, with append and keyed upsert.

A layer is a folder of Parquet files partitioned by `period` (yyyy-MM of the row's date);
files inside a period are clustered by pair. Appends add files; an upsert rewrites only the
periods its rows touch (dynamic partition overwrite), so its cost follows the size of the
load, not of the history. Readers select the layer's own columns, so `period` stays internal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schema as S
from shelfcast.session import stored

PERIOD = "period"


def _period(date_col: str = "date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def layer_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_layer(spark: SparkSession, path: str, schema: T.StructType, periods: list[str] | None = None) -> DataFrame:
    """A layer with its fixed schema; an absent layer reads as empty. With periods, only those months are scanned."""
    if not layer_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(PERIOD, T.StringType())])).parquet(path)
    if periods is not None:
        rows = rows.where(F.col(PERIOD).isin(periods))
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return rows.where("date is not null") if "date" in rows.columns else rows


def create_layer(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty layer if it does not exist yet."""
    if not layer_exists(spark, path):
        spark.createDataFrame([], schema).withColumn(PERIOD, F.lit("")).write.partitionBy(PERIOD).parquet(path)


def _layout(df: DataFrame, date_col: str) -> DataFrame:
    """Sort each task's rows by month, pair and date before the partitioned write.

    No extra shuffle: layers are produced by jobs that already cluster rows by pair, so each
    task writes one file per month it holds, with its pairs in order (tight min/max statistics
    on the ids for later pushed-down filters).
    """
    pair = [c for c in S.PAIR if c in df.columns]
    return df.withColumn(PERIOD, _period(date_col)).sortWithinPartitions(PERIOD, *pair, date_col)


def append_layer(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Append rows to their month periods, clustered by pair and date within each file."""
    _layout(df, date_col).write.mode("append").partitionBy(PERIOD).parquet(path)


def in_order(rows: DataFrame) -> DataFrame:
    """rows with _place, which grows in the order of the rows."""
    return rows.withColumn("_place", F.monotonically_increasing_id())


def keep_latest(rows: DataFrame, key: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the one with the largest order tuple (a partial aggregate, no sort)."""
    others = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def upsert_layer(spark: SparkSession, incoming: DataFrame, path: str, schema: T.StructType,
                 key: list[str] = S.KEY, date_col: str = "date", order_cols: list[str] | None = None, is_unique: bool = False) -> None:
    """Keyed upsert: incoming rows replace stored rows of the same key, other rows stay.

    Of incoming rows that share a key, the later one wins. With order_cols, the row with the
    larger order tuple wins instead, whichever side it is on, so an older row arriving late never
    overwrites a newer stored one. Only the periods touched by incoming rows are read and
    rewritten; the merged rows are stored first so the write never reads the files it replaces.
    is_unique says that incoming rows have one row per key: they become a new layer as they are.
    """
    cols = [f.name for f in schema.fields]
    exists = layer_exists(spark, path)
    if is_unique and not exists:
        return append_layer(incoming.select(*cols), path, date_col)
    merged = in_order(incoming.select(*cols))
    if exists:
        merged = stored(merged)
        touched = [r[0] for r in merged.select(_period(date_col)).distinct().collect()]  # one for each month
        merged = merged.unionByName(read_layer(spark, path, schema, touched).withColumn("_place", F.lit(-1).cast("bigint")))
    merged = stored(keep_latest(merged, key, (order_cols or []) + ["_place"]).select(*cols))
    (_layout(merged, date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PERIOD).parquet(path))


def apply_changes(spark: SparkSession, changes: DataFrame, path: str, schema: T.StructType) -> None:
    """Apply a change set (see operators.changes) to a layer: write 'added' and 'changed' rows, delete 'removed' ones.

    Only the months that it touches are read and rewritten. Each gets one row without a date, which read_layer leaves out,
    so that a month which loses all of its rows is replaced too.
    """
    columns = schema.fieldNames()
    months = [r[0] for r in changes.select(_period()).distinct().collect()]
    kept = read_layer(spark, path, schema, months).join(changes.select(*S.KEY), S.KEY, "left_anti").select(*columns)
    rows = kept.unionByName(changes.where("change <> 'removed'").select(*columns)).withColumn(PERIOD, _period())
    marks = spark.createDataFrame([(m,) for m in months], f"{PERIOD} string")
    rows = stored(rows.unionByName(marks, allowMissingColumns=True))
    (rows.sortWithinPartitions(PERIOD, *S.PAIR, "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PERIOD).parquet(path))


# Optional columns of a layer and the value they take when a source does not provide them.
OPTIONAL_DEFAULTS = {"temp_c": 0.0, "pressure_mmhg": 0.0}


def prepare_for_layer(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows shaped for a layer: required columns checked, optional ones defaulted, every column cast.

    Raises ValueError naming the required columns that are missing.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns and f.name not in OPTIONAL_DEFAULTS]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(OPTIONAL_DEFAULTS[f.name])
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


LAYER_SCHEMAS = {"origin": S.ORIGIN_SCHEMA, "enriched": S.ENRICHED_SCHEMA, "recovery": S.RECOVERY_SCHEMA,
                 "forecast": S.FORECAST_SCHEMA}


def write_layer(spark: SparkSession, df: DataFrame, root: str, layer: str, mode: str = "incremental") -> None:
    """Load rows into one of the layers under root.

    mode 'incremental': only rows dated after the layer's last date are appended (high-water mark), the later
    one of those that share a key;
    'upsert': keyed upsert, later rows win; 'force': upsert without the high-water mark.
    """
    schema = LAYER_SCHEMAS[layer]
    path = f"{root.rstrip('/')}/{layer}"
    rows = prepare_for_layer(df, schema)
    if mode == "incremental":
        last = read_layer(spark, path, schema).agg(F.max("date")).first()[0]
        if last is not None:
            rows = rows.where(F.col("date") > F.lit(last))
        append_layer(keep_latest(in_order(rows), S.KEY, ["_place"]).select(*schema.fieldNames()), path)
    elif mode in ("upsert", "force"):
        upsert_layer(spark, rows, path, schema)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write rows as exactly one headered UTF-8 CSV file in folder `path`; returns the folder.

    coalesce(1) keeps the order of a preceding global sort; callers use it for small
    results such as the forecast export of a few days.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("dateFormat", "yyyy-MM-dd").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
