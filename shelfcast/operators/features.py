"""Per-row history features, the seven-row target, the hold-out split and encoders.

Every feature is a window over the pair in date order with a row frame, so features for
one pair are computed in one sorted pass; several windows with the same partitioning and
order share a single exchange and sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators.assortment import pair_ordered

# Previous-row features: output name -> source measure of the panel.
LAG1_SOURCES = {
    "sold_lag1": "sold_qty", "received_lag1": "received_qty", "stock_lag1": "stock_qty",
    "ordered_lag1": "ordered_qty", "net_sold_lag1": "net_sold_qty", "net_received_lag1": "net_received_qty",
    "net_stock_lag1": "net_stock_qty", "net_receipt_lag1": "net_receipt_count",
}
# Measures whose selling frequency and mean over the previous 3 / 7 / 21 rows are features.
ROLLING_SOURCES = {"sold": "sold_qty", "net_sold": "net_sold_qty"}

# Column order of the lag feature table.
LAG_FEATURE_COLUMNS = list(LAG1_SOURCES) + [
    f"{p}_{kind}_{n}" for p in ROLLING_SOURCES for n in S.FEATURE_WINDOWS for kind in ("freq", "mean")]


def lag_feature_exprs(sources: dict[str, str] | None = None, rolling: dict[str, str] | None = None) -> dict[str, Column]:
    """Previous-row values and 3/7/21-row selling frequency and mean; null until the frame is full."""
    sources = sources or LAG1_SOURCES
    rolling = rolling or ROLLING_SOURCES
    w = pair_ordered()
    out: dict[str, Column] = {name: F.lag(src, 1).over(w) for name, src in sources.items()}
    for prefix, src in rolling.items():
        for n in S.FEATURE_WINDOWS:
            frame = w.rowsBetween(-n, -1)
            full = F.count(F.lit(1)).over(frame) == n
            out[f"{prefix}_freq_{n}"] = F.when(full, F.sum((F.col(src) > 0).cast("int")).over(frame)).cast("int")
            out[f"{prefix}_mean_{n}"] = F.when(full, F.avg(F.col(src).cast("double")).over(frame))
    return out


def add_lag_features(df: DataFrame, sources: dict[str, str] | None = None,
                     rolling: dict[str, str] | None = None) -> DataFrame:
    return df.withColumns(lag_feature_exprs(sources, rolling))


def next_rows_sum(col: str, horizon: int = S.HORIZON) -> Column:
    """Sum of the next `horizon` rows of the pair; null unless all of them exist."""
    frame = pair_ordered().rowsBetween(1, horizon)
    return F.when(F.count(F.lit(1)).over(frame) == horizon, F.sum(col).over(frame)).cast("int")


def add_target(df: DataFrame, col: str = "sold_qty", name: str = "sold_next_7") -> DataFrame:
    return df.withColumn(name, next_rows_sum(col))


def add_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """0-based position of the row within its pair in date order."""
    return df.withColumn(name, (F.row_number().over(pair_ordered()) - 1).cast("int"))


def modelling_rows(df: DataFrame, target: str = "sold_next_7", min_history: int = max(S.FEATURE_WINDOWS)) -> DataFrame:
    """Rows usable for training and evaluation: a full target and at least 21 earlier rows."""
    return df.where(F.col(target).isNotNull() & (F.col("pos") >= min_history))


def split_cutoff(last_date: dt.date, holdout_days: int = S.HOLDOUT_DAYS) -> dt.date:
    return last_date - dt.timedelta(days=holdout_days)


def add_split(df: DataFrame, cutoff: dt.date) -> DataFrame:
    """'train' for dates up to the cut-off, 'test' after it."""
    return df.withColumn("split", F.when(F.col("date") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")))


def split_report(df: DataFrame) -> DataFrame:
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("store_id", "product_id").alias("pairs"),
                                   F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def minmax_fit(train: DataFrame, columns: list[str]) -> DataFrame:
    """Min and max of each feature over the training rows (one aggregate), as one row per feature."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    wide = train.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, min_value, max_value)")


def minmax_params(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The fitted scaler: (min, max) per feature. One row per feature, a fixed and small number."""
    return {r.column_name: (r.min_value, r.max_value) for r in stats.collect()}


def minmax_apply(df: DataFrame, params: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - min) / (max - min), 0 for a constant feature; values outside the fitted range are not clipped."""
    exprs = {}
    for c, (lo, hi) in params.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def dense_codes(values: DataFrame, group_col: str, value_col: str, code_col: str = "code") -> DataFrame:
    """Codes 0, 1, 2, ... for the distinct values of each group in ascending order, computed distributed.

    The distinct values are range-partitioned and sorted; each partition numbers its rows,
    and a per-(partition, group) count table (at most partitions x groups rows, hence a
    broadcast of bounded size) supplies each partition's offset. Nothing passes through a
    single task or the Spark driver. The numbered rows are checkpointed so partition ids and row
    numbers are fixed before they are used twice.
    """
    vals = values.select(group_col, value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = (vals.repartitionByRange(group_col, value_col).sortWithinPartitions(group_col, value_col)
              .withColumn("_pid", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id()))
    ranked = ranked.checkpoint(eager=True)
    stats = ranked.groupBy("_pid", group_col).agg(F.min("_idx").alias("_lo"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    coded = ranked.join(F.broadcast(stats.select("_pid", group_col, "_off", "_lo")), ["_pid", group_col])
    return coded.select(group_col, value_col, (F.col("_off") + F.col("_idx") - F.col("_lo")).cast("int").alias(code_col))


ENCODED_COLUMNS = ["store_id", "product_id", "category", "consumer_group", "inn"]


def label_values(panel: DataFrame) -> DataFrame:
    """(column_name, value) of the five encoded columns, missing labels filled, null category left out."""
    filled = panel.select("store_id", "product_id", "category",
                          F.coalesce("consumer_group", F.lit(S.CONSUMER_GROUP_UNKNOWN)).alias("consumer_group"),
                          F.coalesce("inn", F.lit(S.INN_UNKNOWN)).alias("inn"))
    parts = ", ".join(f"'{c}', `{c}`" for c in ENCODED_COLUMNS)
    return filled.selectExpr(f"stack({len(ENCODED_COLUMNS)}, {parts}) AS (column_name, value)")


def unseen_value_drops(history: DataFrame, new: DataFrame) -> DataFrame:
    """Drop new rows whose store, product, category, consumer group or generic name never occurred in history.

    Columns are checked one after another; the count of rows dropped at each and left after it.
    Each known-value set is a distinct projection of history joined to the new rows.
    """
    def fill(df):
        return df.select("store_id", "product_id", "category",
                         F.coalesce("consumer_group", F.lit(S.CONSUMER_GROUP_UNKNOWN)).alias("consumer_group"),
                         F.coalesce("inn", F.lit(S.INN_UNKNOWN)).alias("inn"))
    hist, rows = fill(history), fill(new)
    for i, c in enumerate(ENCODED_COLUMNS):
        known = hist.select(c).where(F.col(c).isNotNull()).distinct().withColumn(f"_k{i}", F.lit(True))
        rows = rows.join(known, c, "left")
    ok = [F.coalesce(F.col(f"_k{i}"), F.lit(False)) for i in range(len(ENCODED_COLUMNS))]
    aggs = [F.count(F.lit(1)).alias("_n")]
    prefix = F.lit(True)
    for i, c in enumerate(ENCODED_COLUMNS):
        aggs.append(F.count_if(prefix & ~ok[i]).alias(f"d{i}"))
        prefix = prefix & ok[i]
    left, parts = "_n", []
    for i, c in enumerate(ENCODED_COLUMNS):
        left += f" - d{i}"
        parts.append(f"'{c}', d{i}, {left}")
    return rows.agg(*aggs).selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS (column_name, dropped, kept_after)")
