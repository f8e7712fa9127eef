"""How far two samples of the same measures lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def largest_distance(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: values and mean of both samples, and drift, the largest difference between their distribution functions.

    Nulls don't count. drift is null if either sample has no value. The distinct values are dealt by range, so that the running
    counts are taken range by range, from the totals of the ranges before; no task holds a whole column.
    """
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = lambda df, is_new: df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)", f"{is_new} as is_new").where("value is not null")
    counts = long(old, False).union(long(new, True)).groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_new")).alias("old_n"), F.count_if("is_new").alias("new_n"))
    counts = counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    sums = [F.sum(f"{side}_n").alias(f"{side}_part") for side in ("old", "new")]
    parts = counts.groupBy("column_name", "part").agg(*sums)
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("column_name", "part", *(F.coalesce(F.sum(f"{side}_part").over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("old", "new")))
    means = [(F.sum(F.col("value") * F.col(f"{side}_n")) / F.nullif(F.sum(f"{side}_n"), F.lit(0))).alias(f"{side}_mean") for side in ("old", "new")]
    totals = counts.groupBy("column_name").agg(F.sum("old_n").alias("old_values"), F.sum("new_n").alias("new_values"), *means)
    within = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # parts has a row per column and range, totals one per column
    running = counts.join(F.broadcast(parts), ["column_name", "part"]).join(F.broadcast(totals), "column_name")
    share = lambda side: (F.col(f"{side}_before") + F.sum(f"{side}_n").over(within)) / F.nullif(F.col(f"{side}_values"), F.lit(0))
    found = running.select("column_name", F.abs(share("old") - share("new")).alias("d")).groupBy("column_name").agg(F.max("d").alias("drift"))
    names = old.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals.join(found, "column_name"), "column_name", "left").na.fill(0, ["old_values", "new_values"]).select(
        "column_name", "old_values", "new_values", "old_mean", "new_mean", "drift")
