"""Jobs building model inputs from the history panel: lag features, target, split, encoders, naive baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import round_half_even_int
from shelfcast.operators import features as FT
from shelfcast.operators.assortment import pair_ordered
from shelfcast.sources.tables import read_table, scalar


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "origin_daily")


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous-row values and 3/7/21-row selling frequency and mean, own store and network."""
    return FT.add_lag_features(_panel(spark, base_dir)).select(*S.KEY, *FT.LAG_FEATURE_COLUMNS)


def _lag_sql() -> str:
    w = "PARTITION BY store_id, product_id ORDER BY date"
    cols = [f"LAG({src}) OVER (PARTITION BY store_id, product_id ORDER BY date) AS {name}"
            for name, src in FT.LAG1_SOURCES.items()]
    for p, src in FT.ROLLING_SOURCES.items():
        for n in S.FEATURE_WINDOWS:
            fr = f"OVER ({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
            full = f"COUNT(*) {fr} = {n}"
            cols.append(f"CAST(CASE WHEN {full} THEN SUM(CASE WHEN {src} > 0 THEN 1 ELSE 0 END) {fr} END AS INT) AS {p}_freq_{n}")
            cols.append(f"CASE WHEN {full} THEN AVG({src}) {fr} END AS {p}_mean_{n}")
    return "SELECT date, store_id, product_id, " + ", ".join(cols) + " FROM origin_daily"


LAG_FEATURES_SQL = _lag_sql()


def sales_next_7_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold by the pair over its next seven rows (null unless all seven exist)."""
    return FT.add_target(_panel(spark, base_dir)).select(*S.KEY, "sold_next_7")


_NEXT7 = ("CAST(CASE WHEN COUNT(*) OVER (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) = 7 "
          "THEN SUM(sold_qty) OVER (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) END AS INT)")

SALES_NEXT_7_TARGET_SQL = f"SELECT date, store_id, product_id, {_NEXT7} AS sold_next_7 FROM origin_daily"


def split_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with target, position and 'train'/'test' split (last 30 days of usable rows are test)."""
    rows = FT.modelling_rows(FT.add_position(FT.add_target(panel)))
    last = scalar(rows.agg(F.max("date")))
    return FT.add_split(rows, FT.split_cutoff(last)) if last is not None else rows.withColumn("split", F.lit(None).cast("string"))


def holdout_split_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, pairs and date range of the training split and the last-30-days hold-out."""
    return FT.split_report(split_rows(_panel(spark, base_dir)))


_SPLIT_ROWS_SQL = f"""
r AS (SELECT *, {_NEXT7} AS sold_next_7,
             ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS pos FROM origin_daily),
u AS (SELECT * FROM r WHERE sold_next_7 IS NOT NULL AND pos >= 21),
s AS (SELECT *, CASE WHEN date <= (SELECT MAX(date) FROM u) - 30 THEN 'train' ELSE 'test' END AS split FROM u)"""

HOLDOUT_SPLIT_REPORT_SQL = f"""
WITH {_SPLIT_ROWS_SQL}
SELECT split, COUNT(*) AS rows, COUNT(DISTINCT (store_id, product_id)) AS pairs, MIN(date) AS min_date, MAX(date) AS max_date
FROM s GROUP BY split
"""


def naive_forecast_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out errors of the naive forecast: mean of the previous seven rows times seven."""
    panel = _panel(spark, base_dir)
    prev7 = F.avg(F.col("sold_qty").cast("double")).over(pair_ordered().rowsBetween(-7, -1))
    rows = split_rows(panel.withColumn("_prev7", prev7)).where(F.col("split") == "test")
    naive = round_half_even_int(F.greatest(F.col("_prev7") * 7, F.lit(0.0)))
    scored = rows.select(naive.alias("forecast"), F.col("sold_next_7").alias("actual"))
    from shelfcast.operators.evaluate import error_summary
    return error_summary(scored)


NAIVE_FORECAST_BASELINE_SQL = f"""
WITH p AS (SELECT *, AVG(sold_qty) OVER (PARTITION BY store_id, product_id ORDER BY date
                                         ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prev7 FROM origin_daily),
r AS (SELECT *, {_NEXT7} AS sold_next_7,
             ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS pos FROM p),
u AS (SELECT * FROM r WHERE sold_next_7 IS NOT NULL AND pos >= 21),
t AS (SELECT CAST(round_even(GREATEST(prev7 * 7, 0), 0) AS BIGINT) AS f, sold_next_7 AS a FROM u
      WHERE date > (SELECT MAX(date) FROM u) - 30)
SELECT COUNT(*) AS rows, AVG(ABS(f - a)) AS mae, SQRT(AVG((f - a) * (f - a))) AS rmse,
       CAST(SUM(a) AS BIGINT) AS total_actual, CAST(SUM(f) AS BIGINT) AS total_forecast FROM t
"""


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of store, product, category, consumer group and generic name values, in sorted order."""
    return FT.dense_codes(FT.label_values(_panel(spark, base_dir)), "column_name", "value")


LABEL_ENCODING_SQL = """
WITH v AS (
  SELECT 'store_id' AS column_name, store_id AS value FROM origin_daily
  UNION SELECT 'product_id', product_id FROM origin_daily
  UNION SELECT 'category', category FROM origin_daily WHERE category IS NOT NULL
  UNION SELECT 'consumer_group', COALESCE(consumer_group, 'Не определена') FROM origin_daily
  UNION SELECT 'inn', COALESCE(inn, 'Не определено') FROM origin_daily)
SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE C) - 1 AS INT) AS code FROM v
"""
