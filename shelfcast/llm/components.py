"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the component's smallest node) for each node of edges, whose two columns are long.

    Large and small star steps in turn: a node first ties its larger, then its smaller neighbours to the smallest
    node it knows, until every edge leads to the smallest node of its component. The edges never grow in number,
    and the steps follow the logarithm of the longest path. Each step is written to the checkpoint folder.
    """
    a, b = edges.columns
    pairs = edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low < high").distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (both.where("other > node").join(smallest, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
                 .where("low < high").distinct())
        down = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(down, "high").select(F.explode(F.array("low", "high")).alias("node"), "least")
        pairs = small.select(F.col("least").alias("low"), F.col("node").alias("high")).where("low < high").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select(F.col("low"), F.col("low")).distinct())
