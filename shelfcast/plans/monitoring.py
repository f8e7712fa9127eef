"""Monitoring jobs: where stored forecasts drift, and how promotions move sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import clip0, is_lost, season_of
from shelfcast.operators import forecasts as FC
from shelfcast.operators.drift import largest_distance
from shelfcast.plans.assortment import LAST_30_DATES_SLICE_SQL, last_30_dates_slice
from shelfcast.plans.enriched import CLEAN_TRAINING_PANEL_SQL, build_enriched
from shelfcast.plans.feed import INGEST_SALES_FILE_SQL, new_feed_rows
from shelfcast.sources.tables import read_panel, read_table


def forecast_error_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and forecast week (Monday start): evaluated rows, mean absolute error, mean bias and totals.

    Uses the valid stored forecasts and the actual sales of the next seven rows, as the
    stored-forecast accuracy job does; a store-week with a positive bias is over-forecast.
    """
    scored = FC.evaluated_forecasts(FC.valid_forecasts(read_table(spark, base_dir, "forecast_log")),
                                    read_table(spark, base_dir, "origin_daily"))
    e = (F.col("forecast") - F.col("actual")).cast("double")
    return scored.groupBy("store_id", F.to_date(F.date_trunc("week", F.col("date"))).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
        F.sum("actual").cast("bigint").alias("actual_total"), F.sum("forecast").cast("bigint").alias("forecast_total"))


FORECAST_ERROR_BY_STORE_SQL = """
WITH v AS (SELECT date, store_id, product_id, forecast_qty FROM forecast_log
      QUALIFY ROW_NUMBER() OVER (PARTITION BY date, store_id, product_id ORDER BY loaded_at DESC, load_id DESC, forecast_qty DESC) = 1),
a AS (SELECT date, store_id, product_id, CASE WHEN COUNT(*) OVER w7 = 7 THEN SUM(sold_qty) OVER w7 END AS actual FROM origin_daily
      WINDOW w7 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)),
e AS (SELECT v.store_id, v.date, v.forecast_qty AS f, a.actual AS a FROM v JOIN a USING (date, store_id, product_id)
      WHERE a.actual IS NOT NULL)
SELECT store_id, CAST(date_trunc('week', date) AS DATE) AS week_start, COUNT(*) AS rows, AVG(ABS(f - a)) AS mae,
       AVG(f - a) AS bias, CAST(SUM(a) AS BIGINT) AS actual_total, CAST(SUM(f) AS BIGINT) AS forecast_total
FROM e GROUP BY 1, 2
"""


def promo_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product over all stores: rows and mean clipped units sold on promotion days and on other days.

    uplift = promo_mean / regular_mean - 1, null when either side has no rows or regular_mean is 0.
    """
    panel = read_table(spark, base_dir, "origin_daily")
    sold = clip0("sold_qty").cast("double")
    g = panel.groupBy("product_id").agg(
        F.count_if(F.col("is_promo")).alias("promo_rows"), F.count_if(~F.col("is_promo")).alias("regular_rows"),
        F.avg(F.when(F.col("is_promo"), sold)).alias("promo_mean"), F.avg(F.when(~F.col("is_promo"), sold)).alias("regular_mean"))
    return g.withColumn("uplift", F.when(F.col("regular_mean") > 0, F.col("promo_mean") / F.col("regular_mean") - 1))


PROMO_UPLIFT_SQL = """
WITH p AS (SELECT product_id, COUNT(*) FILTER (WHERE is_promo) AS promo_rows, COUNT(*) FILTER (WHERE NOT is_promo) AS regular_rows,
       AVG(GREATEST(sold_qty, 0)) FILTER (WHERE is_promo) AS promo_mean,
       AVG(GREATEST(sold_qty, 0)) FILTER (WHERE NOT is_promo) AS regular_mean FROM origin_daily GROUP BY 1)
SELECT *, CASE WHEN regular_mean > 0 THEN promo_mean / regular_mean - 1 END AS uplift FROM p
"""


def stock_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair at its last row: closing stock, mean daily sales over its last 28 rows, and days of cover.

    cover_days = stock / mean sales (clipped values), null when the pair sold nothing in those rows.
    One sort by pair and date serves both the 28-row mean and the last-row pick.
    """
    from shelfcast.operators.assortment import pair_ordered, pair_window
    panel = read_table(spark, base_dir, "origin_daily")
    w = panel.select("store_id", "product_id", "date", clip0("stock_qty").alias("stock_qty"),
                     F.avg(clip0("sold_qty").cast("double")).over(pair_ordered().rowsBetween(-27, 0)).alias("mean_sold_28"),
                     F.max("date").over(pair_window()).alias("_last"))
    out = w.where(F.col("date") == F.col("_last")).drop("_last").withColumnRenamed("date", "last_date")
    return out.withColumn("cover_days", F.when(F.col("mean_sold_28") > 0, F.col("stock_qty") / F.col("mean_sold_28")))


STOCK_COVER_DAYS_SQL = """
WITH w AS (SELECT store_id, product_id, date, GREATEST(stock_qty, 0) AS stock_qty,
       AVG(GREATEST(sold_qty, 0)) OVER (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS m,
       MAX(date) OVER (PARTITION BY store_id, product_id) AS last FROM origin_daily)
SELECT store_id, product_id, date AS last_date, stock_qty, m AS mean_sold_28, CASE WHEN m > 0 THEN stock_qty / m END AS cover_days
FROM w WHERE date = last
"""


def lost_units_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and month: lost-sales rows and the units the pair-mean stand-in adds on them.

    A missing category forms its own group. Partial aggregation keeps a large category from
    being gathered whole into one task.
    """
    from shelfcast.functions import is_lost
    from shelfcast.operators.recovery import pair_mean_fill
    filled = pair_mean_fill(read_table(spark, base_dir, "origin_daily"))
    lost = filled.where(is_lost())
    return lost.groupBy("category", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lost_rows"), F.sum("sold_adj").cast("bigint").alias("added_units"))


def _lost_units_sql() -> str:
    from shelfcast.plans.recovery import chunk_sql
    return f"""WITH {chunk_sql()}
SELECT category, CAST(date_trunc('month', date) AS DATE) AS month_start, COUNT(*) AS lost_rows,
       CAST(SUM(sold_adj) AS BIGINT) AS added_units FROM pm WHERE lost GROUP BY 1, 2
"""


LOST_UNITS_BY_CATEGORY_SQL = _lost_units_sql()


def promo_uplift_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and weekday (Monday 0): mean clipped units on promotion and on other days, and the uplift.

    Comparing within a weekday keeps weekend effects out of the promotion effect.
    """
    from shelfcast.functions import weekday_mon0
    panel = read_table(spark, base_dir, "origin_daily")
    sold = clip0("sold_qty").cast("double")
    g = panel.groupBy("product_id", weekday_mon0("date").alias("dow")).agg(
        F.count_if(F.col("is_promo")).alias("promo_rows"), F.count_if(~F.col("is_promo")).alias("regular_rows"),
        F.avg(F.when(F.col("is_promo"), sold)).alias("promo_mean"), F.avg(F.when(~F.col("is_promo"), sold)).alias("regular_mean"))
    return g.withColumn("uplift", F.when(F.col("regular_mean") > 0, F.col("promo_mean") / F.col("regular_mean") - 1))


PROMO_UPLIFT_BY_WEEKDAY_SQL = """
WITH p AS (SELECT product_id, CAST(isodow(date) - 1 AS INT) AS dow,
       COUNT(*) FILTER (WHERE is_promo) AS promo_rows, COUNT(*) FILTER (WHERE NOT is_promo) AS regular_rows,
       AVG(GREATEST(sold_qty, 0)) FILTER (WHERE is_promo) AS promo_mean,
       AVG(GREATEST(sold_qty, 0)) FILTER (WHERE NOT is_promo) AS regular_mean FROM origin_daily GROUP BY 1, 2)
SELECT *, CASE WHEN regular_mean > 0 THEN promo_mean / regular_mean - 1 END AS uplift FROM p
"""


def delivery_lag_by_store(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per store over its FIFO receipt/order matches: matches, units, mean lag and an approximate median lag.

    The median is a mergeable percentile sketch (rank error at most matches / accuracy), so a
    store holding a large share of all matches is combined map-side, not gathered into one task.
    """
    from shelfcast.operators.recovery import delivery_matches
    matches = delivery_matches(read_panel(spark, base_dir))
    return matches.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("units").cast("bigint").alias("units"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.percentile_approx("lag_days", 0.5, accuracy).cast("int").alias("approx_median_lag"))


def new_days_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the newly landed days still look like the last 30 days of history, measure by measure; an unknown price (0) doesn't count."""
    known = lambda df: df.withColumn("price", F.nullif("price", F.lit(0.0)))
    found = largest_distance(known(last_30_dates_slice(spark, base_dir)), known(new_feed_rows(spark, base_dir)), ["price", *S.QUANTITY_COLUMNS])
    return found.withColumnsRenamed({"old_values": "history_values", "old_mean": "history_mean"})


NEW_DAYS_DRIFT_SQL = "WITH h AS (%s), n AS (%s)\n" % (LAST_30_DATES_SLICE_SQL, INGEST_SALES_FILE_SQL) + "\nUNION ALL ".join(f"""
SELECT * FROM (
  WITH v AS (SELECT CAST({c} AS DOUBLE) AS v, 1 AS h, 0 AS n FROM h UNION ALL SELECT {c}, 0, 1 FROM n),
  k AS (SELECT * FROM v WHERE v IS NOT NULL {"AND v <> 0" if c == "price" else ""}),
  g AS (SELECT v, SUM(SUM(h)) OVER (ORDER BY v) / NULLIF((SELECT SUM(h) FROM k), 0) AS hs,
               SUM(SUM(n)) OVER (ORDER BY v) / NULLIF((SELECT SUM(n) FROM k), 0) AS ns FROM k GROUP BY v)
  SELECT '{c}' AS column_name, CAST(COALESCE(SUM(h), 0) AS BIGINT) AS history_values, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS new_values,
         AVG(v) FILTER (WHERE h = 1) AS history_mean, AVG(v) FILTER (WHERE n = 1) AS new_mean, (SELECT MAX(ABS(hs - ns)) FROM g) AS drift FROM k)"""
    for c in ["price", *S.QUANTITY_COLUMNS])


def substitute_sales_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair, how much more other products with its generic name sell in the store on days on which it is lost.

    A row's substitutes are counted by taking its own product away from the totals of its store, day and generic name.
    """
    rows = read_table(spark, base_dir, "origin_daily").where("inn is not null").select(*S.KEY, "inn", clip0("sold_qty").alias("sold"), is_lost().alias("is_lost"))
    group = Window.partitionBy("date", "store_id", "inn")
    own = Window.partitionBy("date", "store_id", "inn", "product_id")
    others = F.count("*").over(group) - F.count("*").over(own)
    rows = rows.select(*S.PAIR, "is_lost", others.alias("others"), (F.sum("sold").over(group) - F.sum("sold").over(own)).alias("substitute_sold")).where("others > 0")
    lost, sold = F.col("is_lost"), F.col("substitute_sold")
    pairs = rows.groupBy(*S.PAIR).agg(F.count_if(lost).alias("lost_rows"), F.count_if(~lost).alias("other_rows"),
                                      F.avg(F.when(lost, sold)).alias("lost_mean"), F.avg(F.when(~lost, sold)).alias("other_mean"))
    return pairs.where("lost_rows > 0 and other_rows > 0").withColumn("shift", F.col("lost_mean") - F.col("other_mean"))


SUBSTITUTE_SALES_SHIFT_SQL = """
WITH r AS (SELECT *, GREATEST(sold_qty, 0) AS sold, sold_qty <= 0 AND stock_qty <= 0 AND received_qty = 0 AS lost FROM origin_daily),
s AS (SELECT r.date, r.store_id, r.product_id, ANY_VALUE(r.lost) AS lost, SUM(o.sold) AS sub FROM r JOIN r AS o
      ON r.date = o.date AND r.store_id = o.store_id AND r.inn = o.inn AND r.product_id <> o.product_id GROUP BY ALL),
g AS (SELECT store_id, product_id, COUNT(*) FILTER (WHERE lost) AS lost_rows, COUNT(*) FILTER (WHERE NOT lost) AS other_rows,
             AVG(sub) FILTER (WHERE lost) AS lost_mean, AVG(sub) FILTER (WHERE NOT lost) AS other_mean FROM s GROUP BY ALL)
SELECT *, lost_mean - other_mean AS shift FROM g WHERE lost_rows > 0 AND other_rows > 0
"""


def promo_uplift_by_season_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold on promotion days against other days, per seasonality class and season of the enriched layer."""
    rows = build_enriched(spark, base_dir).groupBy("season_class", season_of("month").alias("season")).agg(
        F.count_if("is_promo").alias("promo_rows"), F.count_if(~F.col("is_promo")).alias("other_rows"),
        F.avg(F.when(F.col("is_promo"), F.col("sold_qty"))).alias("promo_mean"), F.avg(F.when(~F.col("is_promo"), F.col("sold_qty"))).alias("other_mean"))
    return rows.withColumn("uplift", F.col("promo_mean") / F.nullif(F.col("other_mean"), F.lit(0.0)) - 1)


PROMO_UPLIFT_BY_SEASON_CLASS_SQL = f"""
WITH e AS ({CLEAN_TRAINING_PANEL_SQL}),
g AS (SELECT season_class, CASE WHEN month IN (12, 1, 2) THEN 'Зима' WHEN month <= 5 THEN 'Весна' WHEN month <= 8 THEN 'Лето' ELSE 'Осень' END AS season,
        COUNT(*) FILTER (WHERE is_promo) AS promo_rows, COUNT(*) FILTER (WHERE NOT is_promo) AS other_rows,
        AVG(sold_qty) FILTER (WHERE is_promo) AS promo_mean, AVG(sold_qty) FILTER (WHERE NOT is_promo) AS other_mean FROM e GROUP BY ALL)
SELECT *, promo_mean / NULLIF(other_mean, 0) - 1 AS uplift FROM g
"""
