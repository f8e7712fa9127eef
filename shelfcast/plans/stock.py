"""Jobs that turn forecasts into movements of stock: orders from suppliers and transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import clip0
from shelfcast.operators import recovery as R
from shelfcast.operators.forecasts import valid_forecasts
from shelfcast.plans.feed import INGEST_SALES_FILE_SQL, new_feed_rows
from shelfcast.plans.forecasts import UPSERT_FORECAST_LAYER_SQL
from shelfcast.plans.recovery import ATTACH_DELIVERY_LAG_SQL
from shelfcast.sources.tables import max_date, read_table


def propose_orders(panel: DataFrame, forecasts: DataFrame, lags: DataFrame) -> DataFrame:
    """What to order of each pair on the panel's last date: its forecast less its stock and the units on their way.

    On their way is what the pair ordered in its last rows, as many as its delivery takes days (lags; 2 if it has none).
    Pairs without a panel row or a forecast of that date are left out; those with nothing to order stay.
    """
    last = F.lit(max_date(panel))
    now = forecasts.where(F.col("date") == last).select(*S.PAIR, "forecast_qty")
    rows = panel.join(now, S.PAIR).join(lags.select(*S.PAIR, F.floor("median_lag_days").cast("int").alias("lag")), S.PAIR, "left")
    rows = rows.withColumn("back", F.row_number().over(Window.partitionBy(*S.PAIR).orderBy(F.desc("date"))))
    on_order = F.sum(F.when(F.col("back") <= F.coalesce("lag", F.lit(int(S.DEFAULT_LAG_DAYS))), clip0("ordered_qty")).otherwise(0))
    pairs = rows.groupBy(*S.PAIR).agg(F.first("forecast_qty").alias("forecast_qty"), F.max(F.when(F.col("date") == last, clip0("stock_qty"))).alias("stock_qty"),
                                      on_order.cast("long").alias("on_order_qty"))
    proposed = clip0(F.col("forecast_qty").cast("long") - F.col("stock_qty") - F.col("on_order_qty"))
    return pairs.where("stock_qty is not null").withColumn("proposed_qty", proposed)


def order_proposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that each store should order of each product now, the landed days included."""
    panel = read_table(spark, base_dir, "origin_daily").select(*S.ORIGIN_COLUMNS)
    lags = R.pair_lags(panel, R.delivery_matches(panel))
    return propose_orders(panel.union(new_feed_rows(spark, base_dir)), valid_forecasts(read_table(spark, base_dir, "forecast_log")), lags)


ORDER_PROPOSAL_SQL = f"""
WITH p AS (SELECT * FROM origin_daily UNION ALL BY NAME ({INGEST_SALES_FILE_SQL})),
f AS (SELECT store_id, product_id, forecast_qty FROM ({UPSERT_FORECAST_LAYER_SQL}) WHERE date = (SELECT MAX(date) FROM p)),
l AS (SELECT store_id, product_id, CAST(FLOOR(median_lag_days) AS INT) AS lag FROM ({ATTACH_DELIVERY_LAG_SQL})),
r AS (SELECT p.*, f.forecast_qty, COALESCE(l.lag, 2) AS lag, ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) AS back
      FROM p JOIN f USING (store_id, product_id) LEFT JOIN l USING (store_id, product_id)),
g AS (SELECT store_id, product_id, ANY_VALUE(forecast_qty) AS forecast_qty,
             MAX(GREATEST(stock_qty, 0)) FILTER (WHERE date = (SELECT MAX(date) FROM p)) AS stock_qty,
             CAST(COALESCE(SUM(GREATEST(ordered_qty, 0)) FILTER (WHERE back <= lag), 0) AS BIGINT) AS on_order_qty FROM r GROUP BY ALL)
SELECT *, GREATEST(forecast_qty - stock_qty - on_order_qty, 0) AS proposed_qty FROM g WHERE stock_qty IS NOT NULL
"""


def plan_transfers(pairs: DataFrame) -> DataFrame:
    """Units of each product to move from stores with a surplus to stores in need (product_id, store_id, surplus, need).

    Surplus units are lined up store by store, the largest surplus first, and needed units likewise; the n-th of one line goes
    to the n-th of the other. So both lines are running sums, and every stretch between two of their ends has one sender
    and one receiver: the stores whose units end there or next.
    """
    def line(amount: str, store: str) -> DataFrame:
        order = Window.partitionBy("product_id").orderBy(F.desc(amount), "store_id")
        end = F.sum(F.col(amount).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return pairs.where(F.col(amount) > 0).select("product_id", end.alias("end"), F.col("store_id").alias(store))

    ends = line("surplus", "from_store_id").unionByName(line("need", "to_store_id"), allowMissingColumns=True)
    ahead = Window.partitionBy("product_id").orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("product_id").orderBy("end")
    parts = ends.select("product_id", *(F.last(c, ignorenulls=True).over(ahead).alias(c) for c in ("from_store_id", "to_store_id")),
                        (F.col("end") - F.coalesce(F.lag("end").over(before), F.lit(0))).alias("units"))
    moved = parts.where("units > 0 and from_store_id is not null and to_store_id is not null")
    return moved.groupBy("product_id", "from_store_id", "to_store_id").agg(F.sum("units").alias("transfer_qty"))


def stock_transfer_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers between stores that come before orders from suppliers."""
    surplus = clip0(F.col("stock_qty") - F.col("forecast_qty"))
    return plan_transfers(order_proposal(spark, base_dir).select("product_id", "store_id", surplus.alias("surplus"), F.col("proposed_qty").alias("need")))


STOCK_TRANSFER_PLAN_SQL = f"""
WITH o AS ({ORDER_PROPOSAL_SQL}),
s AS (SELECT product_id, store_id, stock_qty - forecast_qty AS n, SUM(stock_qty - forecast_qty) OVER w AS b FROM o WHERE stock_qty > forecast_qty
      WINDOW w AS (PARTITION BY product_id ORDER BY stock_qty - forecast_qty DESC, store_id ROWS UNBOUNDED PRECEDING)),
d AS (SELECT product_id, store_id, proposed_qty AS n, SUM(proposed_qty) OVER w AS b FROM o WHERE proposed_qty > 0
      WINDOW w AS (PARTITION BY product_id ORDER BY proposed_qty DESC, store_id ROWS UNBOUNDED PRECEDING))
SELECT s.product_id, s.store_id AS from_store_id, d.store_id AS to_store_id,
       CAST(LEAST(s.b, d.b) - GREATEST(s.b - s.n, d.b - d.n) AS BIGINT) AS transfer_qty
FROM s JOIN d ON s.product_id = d.product_id AND LEAST(s.b, d.b) > GREATEST(s.b - s.n, d.b - d.n)
"""
