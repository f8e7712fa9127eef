"""Jobs of demand recovery on the history panel: delivery lags, stock-out chunks, modelled flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import clip0, is_lost
from shelfcast.operators import recovery as R
from shelfcast.sources.tables import read_panel


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_panel(spark, base_dir)


def _panel_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel shuffled once by pair; jobs that read it in several branches reuse this one exchange."""
    cols = [*S.KEY, "sold_qty", "stock_qty", "received_qty", "ordered_qty"]
    return read_panel(spark, base_dir, always=True).select(*cols)


def delivery_lag_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts matched first-in-first-out to open orders per pair, with each delivery lag in days."""
    return R.delivery_matches(_panel(spark, base_dir))


def median_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and mean delivery lag per pair over its matches."""
    return R.median_lags(R.delivery_matches(_panel(spark, base_dir)))


def approx_median_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median delivery lag per pair (percentile sketch), with the exact match count."""
    return R.approx_median_lags(R.delivery_matches(_panel(spark, base_dir)))


def pairs_without_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of the panel and how many of them have no measurable delivery lag."""
    return R.pairs_without_lag(_panel(spark, base_dir))


def attach_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair's median delivery lag, two days where none was measured."""
    panel = _panel_by_pair(spark, base_dir)
    return R.pair_lags(panel, R.delivery_matches(panel))


def deficit_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of stock-out rows per pair cut into chunks of at most 14 rows."""
    return R.deficit_chunks(_panel(spark, base_dir))


def _filled(spark, base_dir):
    return R.pair_mean_fill(_panel(spark, base_dir))


def pair_mean_sales_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost rows filled with the pair's rounded mean sales on its other rows."""
    return _filled(spark, base_dir).select(*S.KEY, "sold_adj")


def modelled_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual receipts plus each stock-out chunk's demand spread over the chunk's rows."""
    marked = R.chunk_quantities(R.mark_chunks(_filled(spark, base_dir)))
    return marked.select(*S.KEY, R.modelled_receipts(marked).alias("received_adj"))


def modelled_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual orders plus each chunk's demand booked back by the pair's delivery lag."""
    panel = _panel_by_pair(spark, base_dir)
    lags = R.pair_lags(panel, R.delivery_matches(panel))
    marked = R.chunk_quantities(R.mark_chunks(R.pair_mean_fill(panel)))
    return R.book_orders(marked, lags).select(*S.KEY, "ordered_adj")


def stock_rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing stock re-simulated from modelled receipts and stand-in demand."""
    marked = R.chunk_quantities(R.mark_chunks(_filled(spark, base_dir)))
    marked = marked.withColumn("received_adj", R.modelled_receipts(marked))
    return R.rebalance_stock(marked).select(*S.KEY, "stock_adj")


def seeded_poisson_draw(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """For every lost row: the pair's mean sales on other rows and a reproducible Poisson draw around it."""
    panel = _panel(spark, base_dir)
    lost = is_lost()
    mu = F.coalesce(F.avg(F.when(~lost, clip0("sold_qty"))).over(R.pair_window()), F.lit(0.0))
    rows = panel.select(*S.KEY, "sold_qty", "stock_qty", "received_qty").withColumn("mu", mu.cast("double")).where(lost)
    return rows.select(*S.KEY, "mu", R.poisson_draw("mu", seed).alias("draw"))


def recovered_vs_raw_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: raw clipped sales, sales with lost rows filled, lost rows and the units added."""
    filled = _filled(spark, base_dir)
    g = filled.groupBy("store_id").agg(F.sum(clip0("sold_qty")).cast("bigint").alias("raw_sold"),
                                       F.sum("sold_adj").cast("bigint").alias("adj_sold"),
                                       F.count_if(is_lost()).alias("lost_rows"))
    return g.withColumn("added", F.col("adj_sold") - F.col("raw_sold"))


_W = "PARTITION BY store_id, product_id ORDER BY date"

def match_sql(source: str = "origin_daily") -> str:
    """CTEs of FIFO matches (mt), median lags (ml) and lags of every pair (al) over a panel relation."""
    return f"""
mb AS (SELECT store_id, product_id, date, GREATEST(ordered_qty, 0) AS o, GREATEST(received_qty, 0) AS r FROM {source}),
mc AS (SELECT *, SUM(o) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS oo, SUM(r) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS rr FROM mb),
md AS (SELECT *, rr - GREATEST(0, MAX(rr - oo) OVER ({_W} ROWS UNBOUNDED PRECEDING)) AS cc FROM mc),
me AS (SELECT *, COALESCE(LAG(cc) OVER ({_W}), 0) AS pc FROM md),
ev AS (SELECT store_id, product_id, oo AS b, date AS od, CAST(NULL AS DATE) AS rd FROM me WHERE o > 0
       UNION ALL SELECT store_id, product_id, cc, NULL, date FROM me WHERE cc > pc),
eg AS (SELECT store_id, product_id, b, MIN(od) AS od, MIN(rd) AS rd FROM ev GROUP BY ALL),
eh AS (SELECT *, MIN(od) OVER f AS od2, MIN(rd) OVER f AS rd2,
              b - COALESCE(LAG(b) OVER (PARTITION BY store_id, product_id ORDER BY b), 0) AS seg FROM eg
       WINDOW f AS (PARTITION BY store_id, product_id ORDER BY b ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
mt AS (SELECT store_id, product_id, od2 AS order_date, rd2 AS receipt_date, CAST(rd2 - od2 AS INT) AS lag_days,
              CAST(SUM(seg) AS BIGINT) AS units FROM eh WHERE rd2 IS NOT NULL AND od2 IS NOT NULL GROUP BY ALL),
ml AS (SELECT store_id, product_id, COUNT(*) AS matches, CAST(MEDIAN(lag_days) AS DOUBLE) AS median_lag_days,
              AVG(lag_days) AS mean_lag_days FROM mt GROUP BY ALL),
al AS (SELECT p.store_id, p.product_id, COALESCE(ml.median_lag_days, 2.0) AS median_lag_days, ml.matches IS NOT NULL AS has_lag
       FROM (SELECT DISTINCT store_id, product_id FROM {source}) p LEFT JOIN ml USING (store_id, product_id))"""


_MATCH_SQL = match_sql()

DELIVERY_LAG_MATCHING_SQL = f"WITH {_MATCH_SQL} SELECT * FROM mt"
MEDIAN_DELIVERY_LAG_SQL = f"WITH {_MATCH_SQL} SELECT * FROM ml"
ATTACH_DELIVERY_LAG_SQL = f"WITH {_MATCH_SQL} SELECT * FROM al"
PAIRS_WITHOUT_LAG_SQL = f"WITH {_MATCH_SQL} SELECT COUNT(*) AS pairs, COUNT(*) FILTER (WHERE NOT has_lag) AS pairs_without_lag FROM al"

def chunk_sql(source: str = "origin_daily", sold_adj_given: bool = False) -> str:
    """CTEs of stock-out chunks (ck, cq), stand-in or given sold_adj (pm) and modelled receipts (ra) over a relation."""
    fill = ("sold_adj" if sold_adj_given else
            "CASE WHEN lost THEN COALESCE(CAST(round_even(AVG(CASE WHEN NOT lost THEN sold END) "
            "OVER (PARTITION BY store_id, product_id), 0) AS INT), 0) ELSE sold END AS sold_adj")
    return f"""
b0 AS (SELECT *, GREATEST(sold_qty, 0) AS sold, GREATEST(stock_qty, 0) AS stock,
              ROW_NUMBER() OVER ({_W}) - 1 AS pos FROM {source}),
f0 AS (SELECT *, (sold = 0 AND stock = 0 AND received_qty = 0) AS lost, (sold = 0 AND stock = 0) AS deficit FROM b0),
pm AS (SELECT * {'' if sold_adj_given else ', ' + fill} FROM f0),
dr AS (SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY pos) AS grp FROM pm WHERE deficit),
dc AS (SELECT *, MIN(pos) OVER (PARTITION BY store_id, product_id, grp) AS run_start FROM dr),
ck AS (SELECT *, run_start + 14 * ((pos - run_start) // 14) AS chunk_start FROM dc),
cq AS (SELECT store_id, product_id, chunk_start, SUM(sold_adj) AS q, COUNT(*) AS n, MIN(date) AS d0, MAX(date) AS d1
       FROM ck GROUP BY ALL),
ra AS (SELECT pm.*, CAST(pm.received_qty + COALESCE(CAST(round_even(cq.q / cq.n, 0) AS INT), 0) AS INT) AS received_adj
       FROM pm LEFT JOIN ck USING (store_id, product_id, pos) LEFT JOIN cq USING (store_id, product_id, chunk_start))"""


_CHUNK_SQL = chunk_sql()


def recovery_steps_sql(source: str) -> str:
    """ordered_adj, received_adj and stock_adj of a relation that carries sold_adj (stock by recursion over rows)."""
    return f"""WITH RECURSIVE {match_sql(source)}, {chunk_sql(source, True)},
bk AS (SELECT cq.store_id, cq.product_id, GREATEST(0, cq.chunk_start - CAST(TRUNC(al.median_lag_days) AS INT)) AS pos,
              SUM(cq.q) AS booked FROM cq JOIN al USING (store_id, product_id) GROUP BY ALL),
oa AS (SELECT ra.*, CAST(ra.ordered_qty + COALESCE(bk.booked, 0) AS INT) AS ordered_adj
       FROM ra LEFT JOIN bk USING (store_id, product_id, pos)),
rec(store_id, product_id, pos, b, seen) AS (
  SELECT store_id, product_id, pos, GREATEST(0, stock + received_adj - sold_adj), NOT deficit FROM oa WHERE pos = 0
  UNION ALL
  SELECT s.store_id, s.product_id, s.pos,
         CASE WHEN s.deficit AND rec.seen THEN 0 ELSE GREATEST(0, rec.b + s.received_adj - s.sold_adj) END,
         rec.seen OR NOT s.deficit
  FROM rec JOIN oa s ON s.store_id = rec.store_id AND s.product_id = rec.product_id AND s.pos = rec.pos + 1)
SELECT oa.date, oa.store_id, oa.product_id, oa.ordered_adj, oa.received_adj, CAST(rec.b AS INT) AS stock_adj
FROM oa JOIN rec USING (store_id, product_id, pos)
"""


DEFICIT_CHUNKS_SQL = f"""WITH {_CHUNK_SQL}
SELECT store_id, product_id, CAST(chunk_start AS INT) AS start_pos, CAST(n AS INT) AS rows, d0 AS start_date, d1 AS end_date FROM cq
"""
PAIR_MEAN_SALES_FILL_SQL = f"WITH {_CHUNK_SQL} SELECT date, store_id, product_id, CAST(sold_adj AS INT) AS sold_adj FROM pm"
MODELLED_RECEIPTS_SQL = f"WITH {_CHUNK_SQL} SELECT date, store_id, product_id, received_adj FROM ra"
MODELLED_ORDERS_SQL = f"""WITH {_MATCH_SQL}, {_CHUNK_SQL},
bk AS (SELECT cq.store_id, cq.product_id, GREATEST(0, cq.chunk_start - CAST(TRUNC(al.median_lag_days) AS INT)) AS pos,
              SUM(cq.q) AS booked FROM cq JOIN al USING (store_id, product_id) GROUP BY ALL)
SELECT pm.date, pm.store_id, pm.product_id, CAST(pm.ordered_qty + COALESCE(bk.booked, 0) AS INT) AS ordered_adj
FROM pm LEFT JOIN bk USING (store_id, product_id, pos)
"""
STOCK_REBALANCE_SQL = f"""WITH RECURSIVE {_CHUNK_SQL},
rec(store_id, product_id, pos, date, b, seen) AS (
  SELECT store_id, product_id, pos, date, GREATEST(0, stock + received_adj - sold_adj), NOT deficit FROM ra WHERE pos = 0
  UNION ALL
  SELECT s.store_id, s.product_id, s.pos, s.date,
         CASE WHEN s.deficit AND rec.seen THEN 0 ELSE GREATEST(0, rec.b + s.received_adj - s.sold_adj) END,
         rec.seen OR NOT s.deficit
  FROM rec JOIN ra s ON s.store_id = rec.store_id AND s.product_id = rec.product_id AND s.pos = rec.pos + 1)
SELECT date, store_id, product_id, CAST(b AS INT) AS stock_adj FROM rec
"""
RECOVERED_VS_RAW_TOTALS_SQL = f"""WITH {_CHUNK_SQL}
SELECT store_id, CAST(SUM(sold) AS BIGINT) AS raw_sold, CAST(SUM(sold_adj) AS BIGINT) AS adj_sold,
       COUNT(*) FILTER (WHERE lost) AS lost_rows, CAST(SUM(sold_adj) - SUM(sold) AS BIGINT) AS added FROM pm GROUP BY 1
"""
