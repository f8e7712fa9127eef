"""Panel cleaning: price gaps, clipping, live assortment, seasonality, calendar parts.

A pair is (store_id, product_id); its rows are ordered by date and addressed by position.
Per-pair values are attached with windows partitioned by the pair, so a chain of them
shares one exchange and one sort of the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import clip0, in_season, is_lost, season_of, weekday_mon0



def pair_window():
    """All rows of the row's pair."""
    return Window.partitionBy(*S.PAIR)


def pair_ordered(order_col: str = "date"):
    """Rows of the row's pair in date order."""
    return Window.partitionBy(*S.PAIR).orderBy(order_col)


def fill_prices(panel: DataFrame, price_col: str = "price", out_col: str = "filled_price") -> DataFrame:
    """Price 0 is unknown: take the pair's next known price, else its last earlier one.

    Rows of pairs that never have a known price are dropped. Both lookups are running frames
    (the next known price is a running last() in descending date order), so the cost is
    linear in the length of a series; a frame reaching to the end of the partition would be
    re-evaluated for every row.
    """
    known = F.when(F.col(price_col) != 0, F.col(price_col))
    upto_here_desc = Window.partitionBy(*S.PAIR).orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto_here = pair_ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = panel.withColumn("_next_price", F.last(known, ignorenulls=True).over(upto_here_desc))
    filled = F.coalesce(F.col("_next_price"), F.last(known, ignorenulls=True).over(upto_here))
    return nxt.withColumn(out_col, filled).drop("_next_price").where(F.col(out_col).isNotNull())


def clip_and_fill_labels(panel: DataFrame) -> DataFrame:
    """Negative sold / stock (own and network) become 0; missing inn and consumer group get their labels."""
    out = panel
    for c in ["sold_qty", "stock_qty", "net_sold_qty", "net_stock_qty"]:
        out = out.withColumn(c, clip0(c))
    return out.withColumn("inn", F.coalesce(F.col("inn"), F.lit(S.INN_UNKNOWN))).withColumn(
        "consumer_group", F.coalesce(F.col("consumer_group"), F.lit(S.CONSUMER_GROUP_UNKNOWN)))


def add_date_parts(df: DataFrame) -> DataFrame:
    """Weekday (Monday 0), day of month, month and year of the row's date."""
    return df.withColumns({
        "dow": weekday_mon0("date"), "dom": F.dayofmonth("date"),
        "month": F.month("date"), "year": F.year("date"),
    })


def pair_sales_totals(panel: DataFrame) -> DataFrame:
    """Units sold as stored (returns reduce it), rows and selling days per pair."""
    return panel.groupBy(*S.PAIR).agg(
        F.sum("sold_qty").cast("bigint").alias("total_sold"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sold_qty") > 0).alias("days_with_sales"),
    )


def _season_sums(sold: Column, month: Column) -> list[Column]:
    season = season_of(month)
    names = ["winter_sold", "spring_sold", "summer_sold", "autumn_sold"]
    return [F.coalesce(F.sum(F.when(season == F.lit(s), sold)), F.lit(0)).cast("bigint").alias(n)
            for s, n in zip(S.SEASONS, names)]


def season_sales_pivot(panel: DataFrame) -> DataFrame:
    """Clipped units sold per pair in each season as one wide row, plus the total.

    A conditional sum per season in one aggregation: one pass, partial aggregation
    on the map side, and no extra job to discover pivot values.
    """
    sold = clip0("sold_qty")
    wide = panel.groupBy(*S.PAIR).agg(*_season_sums(sold, F.month("date")))
    return wide.withColumn("total_sold", F.col("winter_sold") + F.col("spring_sold")
                           + F.col("summer_sold") + F.col("autumn_sold"))


def classify_season(wide: DataFrame) -> DataFrame:
    """Season class from the four season sums: the dominant season if its share is >= 0.51."""
    cols = ["winter_sold", "spring_sold", "summer_sold", "autumn_sold"]
    top = F.greatest(*[F.col(c) for c in cols])
    share = F.when(F.col("total_sold") > 0, top / F.col("total_sold"))
    arg = F.when(F.col(cols[0]) == top, F.lit(S.WINTER)).when(F.col(cols[1]) == top, F.lit(S.SPRING)) \
        .when(F.col(cols[2]) == top, F.lit(S.SUMMER)).otherwise(F.lit(S.AUTUMN))
    return wide.withColumn("max_share", share).withColumn(
        "season_class",
        F.when(F.col("max_share") >= S.SEASON_SHARE_THRESHOLD, arg).otherwise(F.lit(S.NON_SEASONAL)))


def seasonality_class(panel: DataFrame) -> DataFrame:
    """Per pair: total clipped units, largest season share and the season class."""
    return classify_season(season_sales_pivot(panel)).select(*S.PAIR, "total_sold", "max_share", "season_class")


def live_assortment(panel: DataFrame, last_date: dt.date, window_days: int = S.ACTIVE_WINDOW_DAYS,
                    min_total: int = S.MIN_TOTAL_SOLD) -> DataFrame:
    """Pairs with a sale within window_days of last_date and more than min_total clipped units overall."""
    sold = clip0("sold_qty")
    lo = F.date_sub(F.lit(last_date), window_days)
    agg = panel.groupBy(*S.PAIR).agg(
        F.sum(sold).cast("bigint").alias("total_sold"),
        F.max((F.col("date") >= lo) & (sold > 0)).alias("active"))
    return agg.where(F.col("active") & (F.col("total_sold") > min_total)).select(*S.PAIR, "total_sold")


def active_pairs(panel: DataFrame, last_date: dt.date, window_days: int = S.ACTIVE_WINDOW_DAYS) -> DataFrame:
    """Pairs that sold something within window_days of last_date, with their latest selling date."""
    agg = panel.groupBy(*S.PAIR).agg(F.max(F.when(F.col("sold_qty") > 0, F.col("date"))).alias("last_sale_date"))
    return agg.where(F.col("last_sale_date") >= F.date_sub(F.lit(last_date), window_days))


def seasonality_class_counts(panel: DataFrame, last_date: dt.date) -> DataFrame:
    """Live-assortment pairs per season class, from a single aggregation by pair."""
    sold = clip0("sold_qty")
    lo = F.date_sub(F.lit(last_date), S.ACTIVE_WINDOW_DAYS)
    wide = panel.groupBy(*S.PAIR).agg(
        *_season_sums(sold, F.month("date")),
        F.max((F.col("date") >= lo) & (sold > 0)).alias("active"))
    wide = wide.withColumn("total_sold", F.col("winter_sold") + F.col("spring_sold")
                           + F.col("summer_sold") + F.col("autumn_sold"))
    kept = classify_season(wide.where(F.col("active") & (F.col("total_sold") > S.MIN_TOTAL_SOLD)))
    return kept.groupBy("season_class").agg(F.count(F.lit(1)).alias("pairs"))


def attach_season_class(panel: DataFrame, sold_col: str = "sold_qty") -> DataFrame:
    """Season class of the row's pair and the in-season flag, over all rows of the pair (window, no join)."""
    sold = clip0(sold_col)
    season = season_of(F.month("date"))
    sums = {s: F.coalesce(F.sum(F.when(season == F.lit(s), sold)).over(pair_window()), F.lit(0)) for s in S.SEASONS}
    out = panel.withColumns({"_w": sums[S.WINTER], "_sp": sums[S.SPRING], "_su": sums[S.SUMMER],
                             "_au": sums[S.AUTUMN]}).withColumn("_t", F.col("_w") + F.col("_sp") + F.col("_su") + F.col("_au"))
    top = F.greatest("_w", "_sp", "_su", "_au")
    arg = F.when(F.col("_w") == top, F.lit(S.WINTER)).when(F.col("_sp") == top, F.lit(S.SPRING)) \
        .when(F.col("_su") == top, F.lit(S.SUMMER)).otherwise(F.lit(S.AUTUMN))
    share = F.when(F.col("_t") > 0, top / F.col("_t"))
    out = out.withColumn("season_class", F.when(share >= S.SEASON_SHARE_THRESHOLD, arg).otherwise(F.lit(S.NON_SEASONAL)))
    return out.drop("_w", "_sp", "_su", "_au", "_t").withColumn("in_season", in_season("season_class", F.month("date")))


def date_parts(panel: DataFrame) -> DataFrame:
    """Calendar parts and season name of every distinct panel date."""
    dates = panel.select("date").distinct()
    return add_date_parts(dates).withColumn("season", season_of("month"))


def lost_sales_rows(panel: DataFrame) -> DataFrame:
    """Keys of the rows where nothing was sold, nothing was in stock and nothing was received."""
    return panel.where(is_lost()).select(*S.KEY)


def stockout_days_by_store_month(panel: DataFrame) -> DataFrame:
    """Rows and lost-sales rows per store and month (partial aggregation: a large store is combined map-side)."""
    g = panel.groupBy("store_id", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_lost()).alias("lost_rows"))
    return g.withColumn("lost_share", F.col("lost_rows") / F.col("rows"))


def network_totals_check(panel: DataFrame) -> DataFrame:
    """Per (date, product): store rows, their sales sum and the spread of the reported network total."""
    g = panel.groupBy("date", "product_id").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("sold_qty").cast("bigint").alias("sold_sum"),
        F.min("net_sold_qty").alias("net_sold_min"), F.max("net_sold_qty").alias("net_sold_max"))
    return g.withColumn("consistent", (F.col("net_sold_min") == F.col("net_sold_max"))
                        & (F.col("net_sold_max") == F.col("sold_sum")))


def panel_date_range(panel: DataFrame) -> DataFrame:
    """First and last date, rows and distinct store-product pairs of a panel."""
    return panel.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                     F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("store_id", "product_id").alias("pairs"))


def first_row_per_key(panel: DataFrame) -> DataFrame:
    """Attributes of each pair's earliest row (min_by in one partial aggregation, no sort)."""
    attrs = F.struct("category", "consumer_group", "inn")
    g = panel.groupBy(*S.PAIR).agg(F.min("date").alias("first_date"), F.min_by(attrs, F.col("date")).alias("a"))
    return g.select(*S.PAIR, "first_date", "a.category", "a.consumer_group", "a.inn")


def null_count_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and null count of every column, as one row per column (one scan, one aggregate)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(f"'{table_name}' AS table_name", "__rows AS rows",
                           f"stack({len(cols)}, {pairs}) AS (column_name, nulls)") \
        .select("table_name", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"))


def dispersion_class(panel: DataFrame) -> DataFrame:
    """Per pair: mean, population variance and zero share of clipped sales, and the Poisson flag."""
    sold = clip0("sold_qty").cast("double")
    g = panel.groupBy(*S.PAIR).agg(F.avg(sold).alias("mean_sold"), F.var_pop(sold).alias("var_sold"),
                                   F.avg((sold == 0).cast("double")).alias("zero_share"))
    return g.withColumn("is_poisson", poisson_flag())


def poisson_flag() -> Column:
    """Poisson-like: almost always zero, or |mean - variance| / mean within the tolerance (mean 0 never divides)."""
    m, v, z = F.col("mean_sold"), F.col("var_sold"), F.col("zero_share")
    close = F.coalesce(F.when(m > 0, F.abs(m - v) / m <= S.POISSON_TOLERANCE), F.lit(False))
    return (z >= S.POISSON_ZERO_SHARE) | close


def approx_active_products(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct selling products per store and month, estimated with HyperLogLog++ (mergeable partial sketches)."""
    return panel.groupBy("store_id", F.trunc("date", "month").alias("month_start")).agg(
        F.approx_count_distinct(F.when(F.col("sold_qty") > 0, F.col("product_id")), rsd).alias("approx_products"))
