"""Demand recovery: delivery lags, stock-out chunks, modelled orders / receipts and stock.

All steps are windows over the pair in date order (rows, not calendar days), so a panel
shuffled once by pair feeds every step; the later aggregates group by the pair (plus a
position) and reuse that partitioning without another exchange.

FIFO matching as running sums. With O = running ordered units and R = running received
units, receipts arriving while no order is open are discarded, so the units actually
consumed up to a row are C = R - max(0, running max of (R - O)). Order j owns units
(O[j-1], O[j]] and the receipt of row i consumes (C[i-1], C[i]]. Every breakpoint of either
partition closes a segment owned by exactly one (order, receipt) pair: the first order and
the first receipt whose end is at or after it. Summing segment lengths per pair gives the
units of each match, without a queue, a loop or a range join.

Stock re-simulation. The balance b = max(0, b + received - sold) is a reflected running sum:
within a stretch that starts from 0, b = S - min(0, running min of S) for the running sum S.
A stock-out row after the pair's first normal row forces b to 0 and starts a new stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import clip0, is_deficit, is_lost, round_half_even_int
from shelfcast.operators.assortment import pair_ordered, pair_window


def _running():
    return pair_ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_position(df: DataFrame) -> DataFrame:
    return df.withColumn("pos", (F.row_number().over(pair_ordered()) - 1).cast("int"))


def consumed_units(df: DataFrame, ordered: str = "ordered_qty", received: str = "received_qty") -> DataFrame:
    """Running ordered (_O), running consumed (_C) and previous consumed (_Cp) units per pair."""
    o = F.greatest(F.col(ordered), F.lit(0)).cast("bigint")
    r = F.greatest(F.col(received), F.lit(0)).cast("bigint")
    df = df.withColumn("_o", o).withColumn("_O", F.sum("_o").over(_running())) \
           .withColumn("_R", F.sum(r).over(_running()))
    df = df.withColumn("_C", F.col("_R") - F.greatest(F.lit(0), F.max(F.col("_R") - F.col("_O")).over(_running())))
    return df.withColumn("_Cp", F.coalesce(F.lag("_C", 1).over(pair_ordered()), F.lit(0)))


def delivery_matches(panel: DataFrame, ordered: str = "ordered_qty", received: str = "received_qty") -> DataFrame:
    """FIFO matches of receipts to open orders per pair: order_date, receipt_date, lag_days, units."""
    c = consumed_units(panel.select(*S.KEY, ordered, received), ordered, received)
    order_ev = F.when(F.col("_o") > 0, F.struct(F.col("_O").alias("b"), F.col("date").alias("od"),
                                                 F.lit(None).cast("date").alias("rd")))
    receipt_ev = F.when(F.col("_C") > F.col("_Cp"), F.struct(F.col("_C").alias("b"), F.lit(None).cast("date").alias("od"),
                                                               F.col("date").alias("rd")))
    ev = c.select(*S.PAIR, F.explode(F.array(order_ev, receipt_ev)).alias("e")).where(F.col("e").isNotNull()) \
        .select(*S.PAIR, "e.b", "e.od", "e.rd")
    by_b = Window.partitionBy(*S.PAIR).orderBy("b")
    # "First order / receipt ending at or after b" as a running range frame in descending b
    # order (peers with the same b included): linear, where a frame reaching to the end of the
    # partition would be re-evaluated for every row.
    ahead = Window.partitionBy(*S.PAIR).orderBy(F.col("b").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seg = ev.withColumn("order_date", F.min("od").over(ahead)).withColumn("receipt_date", F.min("rd").over(ahead)) \
        .withColumn("seg", F.col("b") - F.coalesce(F.lag("b", 1).over(by_b), F.lit(0)))
    seg = seg.where(F.col("receipt_date").isNotNull() & F.col("order_date").isNotNull() & (F.col("seg") > 0))
    out = seg.groupBy(*S.PAIR, "order_date", "receipt_date").agg(F.sum("seg").cast("bigint").alias("units"))
    return out.select(*S.PAIR, "order_date", "receipt_date",
                      F.datediff("receipt_date", "order_date").cast("int").alias("lag_days"), "units")


def median_lags(matches: DataFrame) -> DataFrame:
    """Per pair with matches: count, exact median (mean of the two middle values when even) and mean lag."""
    return matches.groupBy(*S.PAIR).agg(F.count(F.lit(1)).alias("matches"),
                                        F.median("lag_days").cast("double").alias("median_lag_days"),
                                        F.avg("lag_days").alias("mean_lag_days"))


def approx_median_lags(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pair: exact match count and an approximate median lag (rank error at most n / accuracy)."""
    return matches.groupBy(*S.PAIR).agg(F.count(F.lit(1)).alias("matches"),
                                        F.percentile_approx("lag_days", 0.5, accuracy).cast("int").alias("approx_median_lag"))


def pair_lags(panel: DataFrame, matches: DataFrame, default: float = S.DEFAULT_LAG_DAYS) -> DataFrame:
    """Every pair of the panel with its median lag, or the default where no receipt matched an order."""
    pairs = panel.select(*S.PAIR).distinct()
    med = median_lags(matches).select(*S.PAIR, "median_lag_days")
    out = pairs.join(med, S.PAIR, "left")
    return out.select(*S.PAIR, F.coalesce("median_lag_days", F.lit(float(default))).alias("median_lag_days"),
                      F.col("median_lag_days").isNotNull().alias("has_lag"))


def pairs_without_lag(panel: DataFrame) -> DataFrame:
    """Pairs of the panel, and those where no receipt consumed an open order (no lag measurable)."""
    c = consumed_units(panel.select(*S.KEY, "ordered_qty", "received_qty"))
    per_pair = c.groupBy(*S.PAIR).agg(F.max("_C").alias("_c"))
    return per_pair.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_c") == 0).alias("pairs_without_lag"))


def pair_mean_fill(df: DataFrame, sold: str = "sold_qty", stock: str = "stock_qty", received: str = "received_qty",
                   out: str = "sold_adj") -> DataFrame:
    """Stand-in demand: lost rows take the pair's rounded mean of clipped sales on its other rows (0 if none)."""
    lost = is_lost(sold, stock, received)
    mean = F.avg(F.when(~lost, clip0(sold))).over(pair_window())
    return df.withColumn(out, F.when(lost, F.coalesce(round_half_even_int(mean), F.lit(0))).otherwise(clip0(sold)).cast("int"))


def mark_chunks(df: DataFrame, sold: str = "sold_qty", stock: str = "stock_qty",
                max_chunk: int = S.MAX_DEFICIT_CHUNK) -> DataFrame:
    """Position (pos), stock-out flag (_deficit) and the start position of the row's chunk (chunk_start).

    A run is a maximal sequence of consecutive stock-out rows; it is cut from its start into
    chunks of max_chunk rows. The run start is one after the last normal row so far.
    """
    df = with_position(df).withColumn("_deficit", is_deficit(sold, stock))
    last_ok = F.max(F.when(~F.col("_deficit"), F.col("pos"))).over(_running())
    df = df.withColumn("_run_start", F.coalesce(last_ok, F.lit(-1)) + 1)
    start = F.col("_run_start") + F.floor((F.col("pos") - F.col("_run_start")) / max_chunk).cast("int") * max_chunk
    return df.withColumn("chunk_start", F.when(F.col("_deficit"), start.cast("int")))


def deficit_chunks(panel: DataFrame) -> DataFrame:
    """One row per stock-out chunk: start position, rows, first and last date."""
    ch = mark_chunks(panel.select(*S.KEY, "sold_qty", "stock_qty")).where(F.col("_deficit"))
    return ch.groupBy(*S.PAIR, F.col("chunk_start").alias("start_pos")).agg(
        F.count(F.lit(1)).cast("int").alias("rows"), F.min("date").alias("start_date"), F.max("date").alias("end_date"))


def chunk_quantities(marked: DataFrame, sold_adj: str = "sold_adj") -> DataFrame:
    """Adds chunk demand (_q, sum of sold_adj) and chunk length (_n) to every chunk row."""
    w = Window.partitionBy(*S.PAIR, "chunk_start")
    return marked.withColumn("_q", F.when(F.col("_deficit"), F.sum(sold_adj).over(w))) \
                 .withColumn("_n", F.when(F.col("_deficit"), F.count(F.lit(1)).over(w)))


def modelled_receipts(marked: DataFrame, received: str = "received_qty") -> Column:
    """Receipts plus each chunk's demand spread evenly over its rows, rounded half to even."""
    spread = F.when(F.col("_deficit"), round_half_even_int(F.col("_q") / F.col("_n"))).otherwise(F.lit(0))
    return (F.col(received) + spread).cast("int")


def book_orders(marked: DataFrame, lags: DataFrame | None = None, ordered: str = "ordered_qty") -> DataFrame:
    """Adds ordered_adj: actual orders plus each chunk's demand booked int(lag) rows before the chunk start.

    The lag comes from `lags` (per pair) or, when it is None, from the rows' own
    median_lag_days column. Chunk demand is aggregated per (pair, booking position) and joined
    back on the same key; both sides are partitioned by the pair already.
    """
    starts = marked.where(F.col("_deficit") & (F.col("pos") == F.col("chunk_start")))
    if lags is None:
        starts = starts.select(*S.PAIR, "pos", "_q", "median_lag_days")
    else:
        starts = starts.select(*S.PAIR, "pos", "_q").join(lags.select(*S.PAIR, "median_lag_days"), S.PAIR, "left")
    lag_int = F.coalesce(F.col("median_lag_days"), F.lit(S.DEFAULT_LAG_DAYS)).cast("int")
    booked = starts.groupBy(*S.PAIR, F.greatest(F.lit(0), F.col("pos") - lag_int).alias("pos")) \
        .agg(F.sum("_q").alias("_booked"))
    out = marked.join(booked, S.PAIR + ["pos"], "left")
    return out.withColumn("ordered_adj", (F.col(ordered) + F.coalesce("_booked", F.lit(0))).cast("int")).drop("_booked")


def rebalance_stock(df: DataFrame, stock: str = "stock_qty", received_adj: str = "received_adj",
                    sold_adj: str = "sold_adj") -> DataFrame:
    """Adds stock_adj: closing stock re-simulated from modelled receipts and adjusted sales.

    Needs pos and _deficit. The balance starts at the pair's first (clipped) stock, never goes
    below 0, and is forced to 0 on a stock-out row that follows a normal row.
    """
    seen = F.max((~F.col("_deficit")).cast("int")).over(pair_ordered().rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_reset", F.col("_deficit") & (F.coalesce(seen, F.lit(0)) == 1))
    df = df.withColumn("_seg", F.sum(F.col("_reset").cast("int")).over(_running()))
    x = (F.col(received_adj) - F.col(sold_adj)).cast("bigint") + F.when(F.col("pos") == 0, clip0(stock)).otherwise(0)
    df = df.withColumn("_x", F.when(F.col("_reset"), F.lit(0)).otherwise(x))
    seg_run = Window.partitionBy(*S.PAIR, "_seg").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_S", F.sum("_x").over(seg_run))
    bal = F.col("_S") - F.least(F.lit(0), F.min("_S").over(seg_run))
    return df.withColumn("stock_adj", F.when(F.col("_reset"), F.lit(0)).otherwise(bal).cast("int")) \
        .drop("_reset", "_seg", "_x", "_S")


def recovery_steps(panel: DataFrame, lags: DataFrame | None = None, sold_adj: str = "sold_adj") -> DataFrame:
    """ordered_adj, received_adj and stock_adj for rows that already carry sold_adj (and median_lag_days
    when no lag table is given)."""
    marked = chunk_quantities(mark_chunks(panel), sold_adj)
    marked = marked.withColumn("received_adj", modelled_receipts(marked))
    marked = book_orders(marked, lags)
    return rebalance_stock(marked, sold_adj=sold_adj)


def _uniform(seed: int, cols: list[str]) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the seed and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(0), *[F.col(c) for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(1 << 53)


MOST_UNITS = (1 << 31) - 1  # what an int holds


def log_factorial(k: Column) -> Column:
    """ln k! by Stirling's series for k + 10, less the logarithms of the ten factors in between."""
    x = k + 11.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    factors = F.lit(1.0)
    for i in range(1, 11):
        factors = factors * (k + i)
    return series - F.log(factors)


def poisson_draw(mu: str | Column, seed: int, key_cols: list[str] = S.KEY) -> Column:
    """Reproducible Poisson draw around mu from a hash-derived uniform: same key, same draw, however split.

    Inverts the distribution function. Its sum starts 12 standard deviations below the mean and ends as far above it;
    what lies beyond is negligible. So the work grows with the root of the mean. Means beyond the largest int count as it.
    """
    m = F.least(F.col(mu) if isinstance(mu, str) else mu, F.lit(float(MOST_UNITS)))
    u = _uniform(seed, key_cols)
    reach = F.sqrt(m) * 12 + 12
    first = F.greatest(F.lit(0), F.floor(m - reach)).cast("bigint")
    start = F.struct((first * F.log(m) - m - log_factorial(first.cast("double"))).alias("lp"), F.lit(0.0).alias("cdf"), first.alias("n"))

    def step(acc, k):
        cdf = acc["cdf"] + F.exp(acc["lp"])
        return F.struct((acc["lp"] + F.log(m) - F.log(k + 1.0)).alias("lp"), cdf.alias("cdf"), (acc["n"] + F.when(cdf < u, 1).otherwise(0)).alias("n"))

    draw = F.aggregate(F.sequence(first, F.ceil(m + reach).cast("bigint")), start, step, lambda acc: acc["n"])
    return F.when(m.isNull() | (m <= 0), F.lit(0)).otherwise(F.least(draw, F.lit(MOST_UNITS))).cast("int")
