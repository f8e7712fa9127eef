"""Jobs that build the enriched and recovery layers for training and for newly arrived days."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import is_lost
from shelfcast.operators import enrich as EN
from shelfcast.operators import recovery as R
from shelfcast.operators.assortment import dispersion_class
from shelfcast.operators.features import LAG_FEATURE_COLUMNS
from shelfcast.operators.standardize import pair_scaling
from shelfcast.session import new_work_dir, stored
from shelfcast.sources import feed as FD
from shelfcast.sources import layers as L
from shelfcast.sources.tables import max_date, read_panel, read_table
from shelfcast.sources.weather import daily_weather_from_payloads

log = logging.getLogger(__name__)

# The 31 numeric model features over the raw panel: price, weather, own and network measures, lag features.
RAW_NUMERIC_FEATURES = (["price", "temp_c", "pressure_mmhg", "sold_qty", "received_qty", "stock_qty", "ordered_qty",
                         "net_sold_qty", "net_stock_qty", "net_received_qty", "net_receipt_count"]
                        + LAG_FEATURE_COLUMNS)

ENRICHED_SCHEMA = S.ENRICHED_SCHEMA


def build_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched training layer as a lazy plan over the stored panel and weather answers."""
    panel = read_panel(spark, base_dir)
    daily = daily_weather_from_payloads(read_table(spark, base_dir, "weather_payloads"))
    return EN.enrich_history(panel, daily)


def clean_training_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the enriched training layer; log seasonal and non-seasonal pair counts.

    Prices filled, negatives clipped, dead assortment dropped, seasonality classified,
    calendar parts and evening weather added. Returns the layer as written.
    """
    out = new_work_dir(spark, "enriched")
    L.append_layer(build_enriched(spark, base_dir), out)
    enriched = L.read_layer(spark, out, ENRICHED_SCHEMA)
    counts = {r.kind: r.pairs for r in EN.season_class_counts(enriched).collect()}
    log.info("enriched layer: %s seasonal and %s non-seasonal pairs", counts.get("seasonal", 0), counts.get("non_seasonal", 0))
    return enriched


def _new_rows(spark, base_dir):
    feed, files = read_table(spark, base_dir, "landed_feed"), read_table(spark, base_dir, "feed_files")
    panel = read_table(spark, base_dir, "origin_daily")
    return FD.new_rows(feed, files, max_date(panel)).select(*S.ORIGIN_COLUMNS)


def build_new_days(spark: SparkSession, base_dir: str, season_classes: DataFrame | None = None) -> DataFrame:
    """Enriched rows of the new days for pairs with a season class in the history."""
    if season_classes is None:
        season_classes = EN.pair_season_classes(build_enriched(spark, base_dir))
    daily = daily_weather_from_payloads(read_table(spark, base_dir, "weather_payloads"))
    return EN.enrich_new_days(_new_rows(spark, base_dir), season_classes, daily)


def prepare_new_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and enrich newly arrived days of known pairs, reusing each pair's season class; append to the layer.

    The history is reduced to one season class per pair (checkpointed: it is small and read by
    the join and by the pair-count report) instead of keeping the whole enriched history.
    """
    classes = EN.pair_season_classes(build_enriched(spark, base_dir)).checkpoint(eager=True)
    new = build_new_days(spark, base_dir, classes)
    out = new_work_dir(spark, "enriched_new")
    L.append_layer(new, out)
    written = L.read_layer(spark, out, ENRICHED_SCHEMA)
    flags = _new_rows(spark, base_dir).select(*S.PAIR, F.lit(True).alias("n"), F.lit(False).alias("k")).unionByName(
        classes.select(*S.PAIR, F.lit(False).alias("n"), F.lit(True).alias("k")))
    c = flags.groupBy(*S.PAIR).agg(F.max("n").alias("n"), F.max("k").alias("k")).agg(
        F.count_if("n").alias("new"), F.count_if("k").alias("known"), F.count_if(F.col("n") & F.col("k")).alias("common")).first()
    log.info("new days: %d new pairs, %d known pairs, %d common", c.new, c.known, c.common)
    return written


def recovery_attributes(enriched: DataFrame) -> DataFrame:
    """Per pair of an enriched layer: dispersion class and median delivery lag (default 2 days)."""
    disp = dispersion_class(enriched).select(*S.PAIR, "is_poisson")
    lags = R.pair_lags(enriched, R.delivery_matches(enriched)).select(*S.PAIR, "median_lag_days")
    return disp.join(lags, S.PAIR, "inner")


def history_pair_dims(enriched: DataFrame) -> DataFrame:
    """One row per history pair: season class, dispersion class and median lag (small; checkpointed)."""
    base = enriched.repartition(*S.PAIR)
    dims = EN.pair_season_classes(base).join(recovery_attributes(base), S.PAIR, "inner")
    return dims.checkpoint(eager=True)


def prepare_new_days_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """New days as recovery-layer rows: known pairs with their dispersion class and lag, corrections equal to raw.

    The history is enriched once and stored with the columns that the pairs' classes and lags are taken from; each of these
    would otherwise enrich it again.
    """
    history = stored(build_enriched(spark, base_dir).select(*S.KEY, "season_class", "sold_qty", "stock_qty", "received_qty", "ordered_qty"))
    dims = history_pair_dims(history)
    new = build_new_days(spark, base_dir, dims.select(*S.PAIR, "season_class"))
    rows = new.join(dims.select(*S.PAIR, "is_poisson", "median_lag_days"), S.PAIR, "inner")
    rows = rows.select(*S.KEY, "is_poisson", "median_lag_days", F.col("sold_qty").alias("sold_adj"),
                       F.col("ordered_qty").alias("ordered_adj"), F.col("received_qty").alias("received_adj"),
                       F.col("stock_qty").alias("stock_adj"))
    out = new_work_dir(spark, "recovery_new")
    L.append_layer(rows, out)
    return spark.read.parquet(out).select(*S.KEY, "is_poisson", "median_lag_days", "sold_adj", "ordered_adj",
                                          "received_adj", "stock_adj")


def one_hot_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair: mean and population standard deviation of the imputation models' numeric inputs on kept rows."""
    enriched = build_enriched(spark, base_dir)
    return pair_scaling(enriched.where(~is_lost()))


def minmax_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min and max of the 31 numeric model features over the training split (fit once, reused at scoring)."""
    from shelfcast.operators import features as FT
    from shelfcast.plans.features import split_rows
    from shelfcast.sources.weather import attach_daily_weather
    panel = read_table(spark, base_dir, "origin_daily")
    daily = daily_weather_from_payloads(read_table(spark, base_dir, "weather_payloads"))
    rows = split_rows(FT.add_lag_features(attach_daily_weather(panel, daily)))
    return FT.minmax_fit(rows.where(F.col("split") == "train"), RAW_NUMERIC_FEATURES)



def _season_sql(month: str) -> str:
    return (f"CASE WHEN {month} IN (12, 1, 2) THEN 'Зима' WHEN {month} IN (3, 4, 5) THEN 'Весна' "
            f"WHEN {month} IN (6, 7, 8) THEN 'Лето' ELSE 'Осень' END")


def _clean_sql(source: str, name: str) -> str:
    """CTE `name`: price-filled (within source), clipped and label-filled rows of a relation."""
    w = "PARTITION BY store_id, product_id ORDER BY date"
    return f"""
{name}_pf AS (SELECT *, COALESCE(
      FIRST(NULLIF(price, 0) IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      LAST(NULLIF(price, 0) IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS fp FROM {source}),
{name} AS (SELECT date, store_id, product_id, fp AS price, is_promo, is_day_off, category,
      COALESCE(consumer_group, 'Не определена') AS consumer_group, COALESCE(inn, 'Не определено') AS inn,
      GREATEST(sold_qty, 0) AS sold_qty, GREATEST(stock_qty, 0) AS stock_qty, received_qty, ordered_qty, receipt_count,
      GREATEST(net_sold_qty, 0) AS net_sold_qty, GREATEST(net_stock_qty, 0) AS net_stock_qty, net_received_qty,
      net_receipt_count FROM {name}_pf WHERE fp IS NOT NULL)"""


def _enriched_sql() -> str:
    from shelfcast.plans.weather import WEATHER_CTES_SQL
    return f"""{WEATHER_CTES_SQL}, {_clean_sql('origin_daily', 'c1')},
lv AS (SELECT store_id, product_id FROM c1 GROUP BY ALL
       HAVING BOOL_OR(date >= (SELECT MAX(date) - 365 FROM c1) AND sold_qty > 0) AND SUM(sold_qty) > 6),
c2 AS (SELECT * FROM c1 SEMI JOIN lv USING (store_id, product_id)),
ps AS (SELECT store_id, product_id, {_season_sql('month(date)')} AS season, SUM(sold_qty) AS ss FROM c2 GROUP BY ALL),
pt AS (SELECT store_id, product_id, SUM(ss) AS tot, MAX(ss) AS top, ARG_MAX(season, ss) AS arg FROM ps GROUP BY ALL),
cls AS (SELECT store_id, product_id, CASE WHEN tot > 0 AND top / tot >= 0.51 THEN arg ELSE 'Несезонный' END AS season_class FROM pt),
en AS (SELECT c2.*, CAST(isodow(date) - 1 AS INT) AS dow, CAST(day(date) AS INT) AS dom, CAST(month(date) AS INT) AS month,
       CAST(year(date) AS INT) AS year, cls.season_class,
       (cls.season_class <> 'Несезонный' AND cls.season_class = {_season_sql('month(date)')}) AS in_season,
       COALESCE(wd.temp_c, 0.0) AS temp_c, COALESCE(wd.pressure_mmhg, 0.0) AS pressure_mmhg
       FROM c2 JOIN cls USING (store_id, product_id) LEFT JOIN wd USING (date))"""


CLEAN_TRAINING_PANEL_SQL = f"WITH {_enriched_sql()} SELECT * FROM en"


def _new_days_sql() -> str:
    from shelfcast.plans.feed import _WINNERS_SQL
    cols = ", ".join(S.ORIGIN_COLUMNS)
    return f"""{_enriched_sql()}, {_WINNERS_SQL.strip()},
nw AS (SELECT {cols} FROM w WHERE date > (SELECT MAX(date) FROM origin_daily)), {_clean_sql('nw', 'n1')},
nd AS (SELECT n1.*, CAST(isodow(date) - 1 AS INT) AS dow, CAST(day(date) AS INT) AS dom, CAST(month(date) AS INT) AS month,
       CAST(year(date) AS INT) AS year, cls.season_class,
       (cls.season_class <> 'Несезонный' AND cls.season_class = {_season_sql('month(date)')}) AS in_season,
       COALESCE(wd.temp_c, 0.0) AS temp_c, COALESCE(wd.pressure_mmhg, 0.0) AS pressure_mmhg
       FROM n1 JOIN cls USING (store_id, product_id) LEFT JOIN wd USING (date))"""


PREPARE_NEW_DAYS_SQL = f"WITH {_new_days_sql()} SELECT * FROM nd"


def _recovery_attr_sql() -> str:
    from shelfcast.plans.recovery import match_sql
    return f"""{match_sql('en')},
dp AS (SELECT store_id, product_id, AVG(sold_qty) AS mean_sold, VAR_POP(sold_qty) AS var_sold,
       AVG(CASE WHEN sold_qty = 0 THEN 1.0 ELSE 0.0 END) AS zero_share FROM en GROUP BY ALL),
ra0 AS (SELECT dp.store_id, dp.product_id, (zero_share >= 0.95 OR ABS(mean_sold - var_sold) / mean_sold <= 0.20) AS is_poisson,
        al.median_lag_days FROM dp JOIN al USING (store_id, product_id))"""


PREPARE_NEW_DAYS_RECOVERY_SQL = f"""WITH {_new_days_sql()}, {_recovery_attr_sql()}
SELECT nd.date, nd.store_id, nd.product_id, ra0.is_poisson, ra0.median_lag_days, nd.sold_qty AS sold_adj,
       nd.ordered_qty AS ordered_adj, nd.received_qty AS received_adj, nd.stock_qty AS stock_adj
FROM nd JOIN ra0 USING (store_id, product_id)
"""

ONE_HOT_STANDARDIZE_SQL = f"""WITH {_enriched_sql()},
k AS (SELECT * FROM en WHERE NOT (sold_qty = 0 AND stock_qty = 0 AND received_qty = 0))
""" + "\nUNION ALL\n".join(
    f"SELECT store_id, product_id, '{c}' AS column_name, AVG({c}) AS mean, STDDEV_POP({c}) AS std FROM k GROUP BY ALL"
    for c in ["price", "receipt_count", "temp_c", "pressure_mmhg"])


def _minmax_sql() -> str:
    from shelfcast.plans.features import _lag_sql, _NEXT7
    from shelfcast.plans.weather import WEATHER_CTES_SQL
    lag_select = _lag_sql().replace("SELECT date, store_id, product_id, ", "SELECT *, ").replace("FROM origin_daily", "FROM bw")
    mins = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value FROM tr"
        for c in RAW_NUMERIC_FEATURES)
    return f"""WITH {WEATHER_CTES_SQL},
bw AS (SELECT o.*, COALESCE(wd.temp_c, 0.0) AS temp_c, COALESCE(wd.pressure_mmhg, 0.0) AS pressure_mmhg
       FROM origin_daily o LEFT JOIN wd USING (date)),
lf AS ({lag_select}),
r AS (SELECT *, {_NEXT7.replace('sold_qty', 'sold_qty')} AS sold_next_7,
             ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS pos FROM lf),
u AS (SELECT * FROM r WHERE sold_next_7 IS NOT NULL AND pos >= 21),
tr AS (SELECT * FROM u WHERE date <= (SELECT MAX(date) FROM u) - 30)
{mins}"""


MINMAX_SCALING_SQL = _minmax_sql()
