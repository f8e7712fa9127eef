"""Jobs over the history panel: assortment, seasonality, price gaps, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators import assortment as A
from shelfcast.sources.tables import max_date, read_table, scalar


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "origin_daily")


def pair_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, rows and selling days per store-product pair."""
    return A.pair_sales_totals(_panel(spark, base_dir))


PAIR_SALES_TOTALS_SQL = """
SELECT store_id, product_id, CAST(SUM(sold_qty) AS BIGINT) AS total_sold, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE sold_qty > 0) AS days_with_sales
FROM origin_daily GROUP BY store_id, product_id
"""


def active_pairs_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with a sale in the last 365 days of the panel, with their latest selling date."""
    panel = _panel(spark, base_dir)
    return A.active_pairs(panel, max_date(panel))


ACTIVE_PAIRS_LAST_YEAR_SQL = """
WITH m AS (SELECT MAX(date) AS m FROM origin_daily)
SELECT store_id, product_id, MAX(date) FILTER (WHERE sold_qty > 0) AS last_sale_date
FROM origin_daily GROUP BY store_id, product_id
HAVING MAX(date) FILTER (WHERE sold_qty > 0) >= (SELECT m - 365 FROM m)
"""


def assortment_volume_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live assortment: sold within the last 365 days and more than six units in total."""
    panel = _panel(spark, base_dir)
    return A.live_assortment(panel, max_date(panel))


ASSORTMENT_VOLUME_FILTER_SQL = """
WITH m AS (SELECT MAX(date) - 365 AS lo FROM origin_daily),
p AS (
  SELECT store_id, product_id, CAST(SUM(GREATEST(sold_qty, 0)) AS BIGINT) AS total_sold,
         BOOL_OR(date >= (SELECT lo FROM m) AND sold_qty > 0) AS active
  FROM origin_daily GROUP BY store_id, product_id)
SELECT store_id, product_id, total_sold FROM p WHERE active AND total_sold > 6
"""

_SEASON_SQL = """CASE WHEN month(date) IN (12, 1, 2) THEN 'Зима' WHEN month(date) IN (3, 4, 5) THEN 'Весна'
            WHEN month(date) IN (6, 7, 8) THEN 'Лето' ELSE 'Осень' END"""


def season_sales_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped units sold per pair in each season, one wide row per pair."""
    return A.season_sales_pivot(_panel(spark, base_dir))


SEASON_SALES_PIVOT_SQL = f"""
WITH s AS (SELECT store_id, product_id, GREATEST(sold_qty, 0) AS sold, {_SEASON_SQL} AS season FROM origin_daily)
SELECT store_id, product_id,
  CAST(COALESCE(SUM(sold) FILTER (WHERE season = 'Зима'), 0) AS BIGINT) AS winter_sold,
  CAST(COALESCE(SUM(sold) FILTER (WHERE season = 'Весна'), 0) AS BIGINT) AS spring_sold,
  CAST(COALESCE(SUM(sold) FILTER (WHERE season = 'Лето'), 0) AS BIGINT) AS summer_sold,
  CAST(COALESCE(SUM(sold) FILTER (WHERE season = 'Осень'), 0) AS BIGINT) AS autumn_sold,
  CAST(SUM(sold) AS BIGINT) AS total_sold
FROM s GROUP BY store_id, product_id
"""

SEASONALITY_CLASS_SQL = f"""
WITH s AS (SELECT store_id, product_id, GREATEST(sold_qty, 0) AS sold, {_SEASON_SQL} AS season FROM origin_daily),
ps AS (SELECT store_id, product_id, season, SUM(sold) AS ss FROM s GROUP BY ALL),
t AS (SELECT store_id, product_id, SUM(ss) AS total_sold, MAX(ss) AS top, ARG_MAX(season, ss) AS arg FROM ps GROUP BY ALL)
SELECT store_id, product_id, CAST(total_sold AS BIGINT) AS total_sold,
       CASE WHEN total_sold > 0 THEN top / total_sold END AS max_share,
       CASE WHEN total_sold > 0 AND top / total_sold >= 0.51 THEN arg ELSE 'Несезонный' END AS season_class
FROM t
"""


def seasonality_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season class of each pair from its share of clipped sales by season."""
    return A.seasonality_class(_panel(spark, base_dir))


def seasonality_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live-assortment pairs per season class."""
    panel = _panel(spark, base_dir)
    return A.seasonality_class_counts(panel, max_date(panel))


SEASONALITY_CLASS_COUNTS_SQL = f"""
WITH m AS (SELECT MAX(date) - 365 AS lo FROM origin_daily),
s AS (SELECT store_id, product_id, date, GREATEST(sold_qty, 0) AS sold, {_SEASON_SQL} AS season FROM origin_daily),
live AS (SELECT store_id, product_id FROM s GROUP BY ALL
         HAVING BOOL_OR(date >= (SELECT lo FROM m) AND sold > 0) AND SUM(sold) > 6),
ps AS (SELECT store_id, product_id, season, SUM(sold) AS ss FROM s SEMI JOIN live USING (store_id, product_id) GROUP BY ALL),
t AS (SELECT store_id, product_id, SUM(ss) AS total_sold, MAX(ss) AS top, ARG_MAX(season, ss) AS arg FROM ps GROUP BY ALL)
SELECT CASE WHEN top / total_sold >= 0.51 THEN arg ELSE 'Несезонный' END AS season_class, COUNT(*) AS pairs
FROM t GROUP BY 1
"""


def in_season_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every panel row with its pair's season class and whether the row's month is in that season."""
    return A.attach_season_class(_panel(spark, base_dir)).select(*S.KEY, "season_class", "in_season")


IN_SEASON_FLAG_SQL = f"""
WITH c AS ({SEASONALITY_CLASS_SQL})
SELECT o.date, o.store_id, o.product_id, c.season_class,
       (c.season_class <> 'Несезонный' AND c.season_class = {_SEASON_SQL.replace('date', 'o.date')}) AS in_season
FROM origin_daily o JOIN c USING (store_id, product_id)
"""


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday, day, month, year and season of every distinct panel date."""
    return A.date_parts(_panel(spark, base_dir))


DATE_PARTS_SQL = f"""
SELECT date, CAST(isodow(date) - 1 AS INT) AS dow, CAST(day(date) AS INT) AS dom, CAST(month(date) AS INT) AS month,
       CAST(year(date) AS INT) AS year, {_SEASON_SQL} AS season
FROM (SELECT DISTINCT date FROM origin_daily)
"""


def price_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown (zero) prices filled from the pair's next known price, else its last earlier one."""
    panel = _panel(spark, base_dir).select(*S.KEY, "price")
    return A.fill_prices(panel)


PRICE_GAP_FILL_SQL = """
WITH w AS (
  SELECT date, store_id, product_id, price,
    COALESCE(
      FIRST(NULLIF(price, 0) IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY date
                                                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      LAST(NULLIF(price, 0) IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS filled_price
  FROM origin_daily)
SELECT * FROM w WHERE filled_price IS NOT NULL
"""


def clip_and_fill_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative sales and stock clipped to 0; missing generic-name and consumer-group labels filled."""
    return A.clip_and_fill_labels(_panel(spark, base_dir)).select(
        *S.KEY, "sold_qty", "stock_qty", "net_sold_qty", "net_stock_qty", "inn", "consumer_group")


CLIP_AND_FILL_LABELS_SQL = """
SELECT date, store_id, product_id, GREATEST(sold_qty, 0) AS sold_qty, GREATEST(stock_qty, 0) AS stock_qty,
       GREATEST(net_sold_qty, 0) AS net_sold_qty, GREATEST(net_stock_qty, 0) AS net_stock_qty,
       COALESCE(inn, 'Не определено') AS inn, COALESCE(consumer_group, 'Не определена') AS consumer_group
FROM origin_daily
"""


def lost_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where nothing was sold, nothing was in stock and nothing was received."""
    return A.lost_sales_rows(_panel(spark, base_dir))


LOST_SALES_ROWS_SQL = """
SELECT date, store_id, product_id FROM origin_daily
WHERE GREATEST(sold_qty, 0) = 0 AND GREATEST(stock_qty, 0) = 0 AND received_qty = 0
"""


def stockout_days_by_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost-sales days per store and month, with their share of the store's rows."""
    return A.stockout_days_by_store_month(_panel(spark, base_dir))


STOCKOUT_DAYS_BY_STORE_MONTH_SQL = """
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month_start, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE sold_qty <= 0 AND stock_qty <= 0 AND received_qty = 0) AS lost_rows,
       (COUNT(*) FILTER (WHERE sold_qty <= 0 AND stock_qty <= 0 AND received_qty = 0)) / COUNT(*) AS lost_share
FROM origin_daily GROUP BY 1, 2
"""


def network_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported network totals of each product and day against the sum of its store rows."""
    return A.network_totals_check(_panel(spark, base_dir))


NETWORK_TOTALS_CHECK_SQL = """
SELECT date, product_id, COUNT(*) AS stores, CAST(SUM(sold_qty) AS BIGINT) AS sold_sum,
       MIN(net_sold_qty) AS net_sold_min, MAX(net_sold_qty) AS net_sold_max,
       (MIN(net_sold_qty) = MAX(net_sold_qty) AND MAX(net_sold_qty) = SUM(sold_qty)) AS consistent
FROM origin_daily GROUP BY date, product_id
"""


def null_count_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the history panel and of the landed feed."""
    return A.null_count_profile(_panel(spark, base_dir), "origin_daily").unionByName(
        A.null_count_profile(read_table(spark, base_dir, "landed_feed"), "landed_feed"))


def _null_count_sql() -> str:
    from shelfcast.sources.feed import FEED_FILE_SCHEMA
    tables = {"origin_daily": S.ORIGIN_COLUMNS,
              "landed_feed": ["file_name", "line_no"] + [f.name for f in FEED_FILE_SCHEMA.fields]}
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
             f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}"
             for t, cols in tables.items() for c in cols]
    return "\nUNION ALL\n".join(parts)


NULL_COUNT_PROFILE_SQL = _null_count_sql()


def panel_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date, rows and store-product pairs of the panel."""
    return A.panel_date_range(_panel(spark, base_dir))


PANEL_DATE_RANGE_SQL = """
SELECT MIN(date) AS min_date, MAX(date) AS max_date, COUNT(*) AS rows,
       COUNT(DISTINCT (store_id, product_id)) AS pairs FROM origin_daily
"""


def first_row_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category, consumer group and generic name of each pair's earliest row."""
    return A.first_row_per_key(_panel(spark, base_dir))


FIRST_ROW_PER_KEY_SQL = """
SELECT store_id, product_id, date AS first_date, category, consumer_group, inn
FROM origin_daily QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY date) = 1
"""


def last_30_dates_slice(spark: SparkSession, base_dir: str, n_dates: int = 30) -> DataFrame:
    """All panel rows of the 30 most recent dates present (dates, not calendar days)."""
    panel = _panel(spark, base_dir)
    lo = scalar(panel.select("date").distinct().orderBy(F.desc("date")).limit(n_dates).agg(F.min("date")))
    return panel if lo is None else panel.where(F.col("date") >= F.lit(lo))


LAST_30_DATES_SLICE_SQL = """
SELECT * FROM origin_daily
WHERE date >= (SELECT MIN(date) FROM (SELECT DISTINCT date FROM origin_daily ORDER BY date DESC LIMIT 30))
"""


def dispersion_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair: whether daily sales look Poisson (variance near the mean, or almost always zero)."""
    return A.dispersion_class(_panel(spark, base_dir))


DISPERSION_CLASS_SQL = """
WITH p AS (
  SELECT store_id, product_id, AVG(GREATEST(sold_qty, 0)) AS mean_sold, VAR_POP(GREATEST(sold_qty, 0)) AS var_sold,
         AVG(CASE WHEN GREATEST(sold_qty, 0) = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
  FROM origin_daily GROUP BY ALL)
SELECT *, (zero_share >= 0.95 OR ABS(mean_sold - var_sold) / mean_sold <= 0.20) AS is_poisson FROM p
"""


def dispersion_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per dispersion class."""
    return A.dispersion_class(_panel(spark, base_dir)).groupBy("is_poisson").agg(F.count(F.lit(1)).alias("pairs"))


DISPERSION_CLASS_COUNTS_SQL = f"""
SELECT is_poisson, COUNT(*) AS pairs FROM ({DISPERSION_CLASS_SQL}) GROUP BY 1
"""


def approx_active_pairs_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct selling products per store and month (HyperLogLog++, 1% relative standard deviation)."""
    return A.approx_active_products(_panel(spark, base_dir))
