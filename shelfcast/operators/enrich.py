"""Building the enriched layer: the history panel cleaned and joined with calendar, season and weather.

The panel is shuffled once by pair; the price fill (ordered window) and the per-pair sums of
the assortment and season rules (unordered windows over the same partitioning and sort) then
run without another exchange. Daily weather has one row per calendar day and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import in_season
from shelfcast.operators.assortment import (add_date_parts, attach_season_class, clip_and_fill_labels,
                                            fill_prices, pair_window)
from shelfcast.sources.tables import max_date
from shelfcast.sources.weather import attach_daily_weather


def _fill_and_clip(panel: DataFrame) -> DataFrame:
    filled = fill_prices(panel).withColumn("price", F.col("filled_price")).drop("filled_price")
    return clip_and_fill_labels(filled)


def keep_live_pairs(df: DataFrame, last_date: dt.date) -> DataFrame:
    """Rows of pairs with a sale within 365 days of last_date and more than six units in total (windows by pair)."""
    lo = F.date_sub(F.lit(last_date), S.ACTIVE_WINDOW_DAYS)
    w = pair_window()
    active = F.max(((F.col("date") >= lo) & (F.col("sold_qty") > 0)).cast("int")).over(w)
    total = F.sum("sold_qty").over(w)
    flagged = df.withColumn("_live", (active == 1) & (total > S.MIN_TOTAL_SOLD))
    return flagged.where(F.col("_live")).drop("_live")


def priced_last_date(panel: DataFrame):
    """Last date among pairs that have a known price somewhere (the rows that survive the price fill).

    A partial aggregate over three columns instead of running the price-fill windows.
    """
    per_pair = panel.groupBy(*S.PAIR).agg(F.max("date").alias("d"), F.max(F.col("price") != 0).alias("priced"))
    return max_date(per_pair.where(F.col("priced")).select(F.col("d").alias("date")))


def enrich_history(panel: DataFrame, daily_weather: DataFrame, last: dt.date | None = None) -> DataFrame:
    """The enriched training layer (26 columns) from the history panel and daily weather.

    last is the date that the activity rule counts back from, if panel holds only some pairs of a history.
    """
    last = last or priced_last_date(panel)
    df = _fill_and_clip(panel.select(*S.ORIGIN_COLUMNS))
    df = keep_live_pairs(df, last)
    df = attach_season_class(df)
    df = add_date_parts(df)
    df = attach_daily_weather(df, daily_weather)
    return df.select(*S.ENRICHED_COLUMNS)


def enrich_new_days(new_rows: DataFrame, season_classes: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Enriched rows for newly arrived days of known pairs; the season class comes from history.

    Prices are filled within the new rows of each pair only; pairs without a class in the
    history are dropped (no common pair gives an empty result). No activity or volume filter.
    """
    df = _fill_and_clip(new_rows.select(*S.ORIGIN_COLUMNS))
    df = df.join(season_classes.select(*S.PAIR, "season_class"), S.PAIR, "inner")
    df = add_date_parts(df).withColumn("in_season", in_season("season_class", "month"))
    df = attach_daily_weather(df, daily_weather)
    return df.select(*S.ENRICHED_COLUMNS)


def pair_season_classes(enriched: DataFrame) -> DataFrame:
    """Season class of every pair of an enriched layer (one per pair; taken from its earliest row)."""
    return enriched.groupBy(*S.PAIR).agg(F.min_by("season_class", F.col("date")).alias("season_class"))


def season_class_counts(enriched: DataFrame) -> DataFrame:
    """Seasonal and non-seasonal pair counts of an enriched layer."""
    kind = F.when(F.col("season_class") == S.NON_SEASONAL, F.lit("non_seasonal")).otherwise(F.lit("seasonal"))
    return pair_season_classes(enriched).groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("pairs"))
