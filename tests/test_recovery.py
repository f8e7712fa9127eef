import datetime as dt
import math
import random

import pytest

from shelfcast.operators import recovery as R
from shelfcast.plans import recovery as P
from tests.sqlcheck import assert_same

CASES = [
    (P.delivery_lag_matching, P.DELIVERY_LAG_MATCHING_SQL),
    (P.median_delivery_lag, P.MEDIAN_DELIVERY_LAG_SQL),
    (P.attach_delivery_lag, P.ATTACH_DELIVERY_LAG_SQL),
    (P.pairs_without_lag, P.PAIRS_WITHOUT_LAG_SQL),
    (P.deficit_chunks, P.DEFICIT_CHUNKS_SQL),
    (P.pair_mean_sales_fill, P.PAIR_MEAN_SALES_FILL_SQL),
    (P.modelled_receipts, P.MODELLED_RECEIPTS_SQL),
    (P.modelled_orders, P.MODELLED_ORDERS_SQL),
    (P.stock_rebalance, P.STOCK_REBALANCE_SQL),
    (P.recovered_vs_raw_totals, P.RECOVERED_VS_RAW_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = data_root() + "/odd"
    assert_same(job(spark, odd), odd, sql)


def fifo_loop(rows):
    """Straightforward queue walk: the definition the windowed form must reproduce."""
    queue, out = [], {}
    for d, o, r in rows:
        if o > 0:
            queue.append([d, o])
        left = max(r, 0)
        while left > 0 and queue:
            take = min(left, queue[0][1])
            key = (queue[0][0], d)
            out[key] = out.get(key, 0) + take
            queue[0][1] -= take
            left -= take
            if queue[0][1] == 0:
                queue.pop(0)
    return out


def stock_loop(rows):
    b, seen, out = None, False, []
    for i, (stock, recv, sold, deficit) in enumerate(rows):
        b = stock if i == 0 else b
        b = max(0, b + recv - sold)
        if deficit and seen:
            b = 0
        seen = seen or not deficit
        out.append(b)
    return out


def random_panel(seed, pairs=12, days=60):
    rnd = random.Random(seed)
    rows = []
    start = dt.date(2025, 1, 1)
    for p in range(pairs):
        d = start
        for _ in range(days):
            d += dt.timedelta(days=rnd.choice([1, 1, 1, 2]))
            rows.append((d, f"S{p % 3}", f"P{p}", rnd.choice([0, 0, 0, 1, 2, 5]), rnd.choice([0, 0, 3, -1]),
                         rnd.choice([0, 0, 0, 4, 7, -2]), rnd.choice([0, 0, 0, 0, 2, 9])))
    return rows


def test_fifo_matches_queue_walk(spark):
    rows = random_panel(7)
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, sold_qty int, stock_qty int, "
                                     "ordered_qty int, received_qty int")
    got = {(r.store_id, r.product_id, r.order_date, r.receipt_date): r.units for r in R.delivery_matches(df).collect()}
    want = {}
    for s, p in {(r[1], r[2]) for r in rows}:
        series = sorted((r[0], r[5], r[6]) for r in rows if (r[1], r[2]) == (s, p))
        for (od, rd), u in fifo_loop(series).items():
            want[(s, p, od, rd)] = u
    assert got == want


def test_stock_matches_recurrence(spark):
    rows = random_panel(11)
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, sold_qty int, stock_qty int, "
                                     "ordered_qty int, received_qty int")
    marked = R.mark_chunks(df).withColumn("received_adj", df.received_qty).withColumn("sold_adj", df.sold_qty)
    got = {(r.store_id, r.product_id, r.date): r.stock_adj for r in R.rebalance_stock(marked).collect()}
    for s, p in {(r[1], r[2]) for r in rows}:
        series = sorted(r for r in rows if (r[1], r[2]) == (s, p))
        want = stock_loop([(max(r[4], 0), r[6], r[3], max(r[3], 0) == 0 and max(r[4], 0) == 0) for r in series])
        assert [got[(s, p, r[0])] for r in series] == want


def test_edge_cases_of_matching(spark):
    # receipt before any order; one receipt over two orders; one order over two receipts; same day; surplus receipt
    rows = [(dt.date(2025, 1, 1), 0, 5), (dt.date(2025, 1, 2), 3, 0), (dt.date(2025, 1, 3), 2, 0),
            (dt.date(2025, 1, 5), 0, 4), (dt.date(2025, 1, 6), 6, 3), (dt.date(2025, 1, 9), 0, 9)]
    df = spark.createDataFrame([(d, "S", "P", 0, 0, o, r) for d, o, r in rows],
                               "date date, store_id string, product_id string, sold_qty int, stock_qty int, "
                               "ordered_qty int, received_qty int")
    got = {(r.order_date, r.receipt_date): r.units for r in R.delivery_matches(df).collect()}
    assert got == fifo_loop(rows)
    assert got == {(dt.date(2025, 1, 2), dt.date(2025, 1, 5)): 3, (dt.date(2025, 1, 3), dt.date(2025, 1, 5)): 1,
                   (dt.date(2025, 1, 3), dt.date(2025, 1, 6)): 1, (dt.date(2025, 1, 6), dt.date(2025, 1, 6)): 2,
                   (dt.date(2025, 1, 6), dt.date(2025, 1, 9)): 4}


from hypothesis import given, settings
from hypothesis import strategies as st

_series = st.lists(st.tuples(st.integers(0, 6), st.integers(-2, 9), st.integers(0, 3), st.integers(0, 4)),
                   min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(_series)
def test_fifo_property(spark, series):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), "S", "P", sold, stock, o, r)
            for i, (o, r, sold, stock) in enumerate(series)]
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, sold_qty int, stock_qty int, "
                                     "ordered_qty int, received_qty int")
    got = {(r.order_date, r.receipt_date): r.units for r in R.delivery_matches(df).collect()}
    assert got == fifo_loop([(d, o, r) for d, _, _, _, _, o, r in rows])


@settings(max_examples=25, deadline=None)
@given(_series)
def test_stock_property(spark, series):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), "S", "P", sold, stock, o, r)
            for i, (o, r, sold, stock) in enumerate(series)]
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, sold_qty int, stock_qty int, "
                                     "ordered_qty int, received_qty int")
    marked = R.mark_chunks(df).withColumn("received_adj", df.received_qty).withColumn("sold_adj", df.sold_qty)
    got = [r.stock_adj for r in R.rebalance_stock(marked).orderBy("date").collect()]
    want = stock_loop([(max(r[4], 0), r[6], r[3], max(r[3], 0) == 0 and max(r[4], 0) == 0) for r in rows])
    assert got == want


def test_approx_median_within_rank_error(spark, mid_dir):
    matches = P.delivery_lag_matching(spark, mid_dir).collect()
    by_pair = {}
    for m in matches:
        by_pair.setdefault((m.store_id, m.product_id), []).append(m.lag_days)
    for r in P.approx_median_delivery_lag(spark, mid_dir).collect():
        lags = sorted(by_pair[(r.store_id, r.product_id)])
        n = len(lags)
        assert r.matches == n
        ranks = [i + 1 for i, v in enumerate(lags) if v == r.approx_median_lag]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_poisson_draw_statistics_and_reproducibility(spark, mid_dir):
    a = P.seeded_poisson_draw(spark, mid_dir, seed=5)
    rows = a.collect()
    n = len(rows)
    assert n > 1000
    mean_mu = sum(r.mu for r in rows) / n
    mean_draw = sum(r.draw for r in rows) / n
    assert abs(mean_draw - mean_mu) <= 4 * math.sqrt(mean_mu / n)
    zero = sum(1 for r in rows if r.draw == 0) / n
    assert abs(zero - sum(math.exp(-r.mu) for r in rows) / n) <= 0.02 + 4 / math.sqrt(n)
    assert all(r.draw == 0 for r in rows if r.mu == 0)
    again = P.seeded_poisson_draw(spark, mid_dir, seed=5).repartition(3).collect()
    assert sorted(rows) == sorted(again)


@pytest.mark.parametrize("mu", [900.0, 40000.0])
def test_poisson_draw_large_mean(spark, mu):
    df = spark.range(4000).selectExpr("CAST(id AS STRING) AS k", f"{mu} AS mu")
    draws = [r.d for r in df.select(R.poisson_draw("mu", 3, ["k"]).alias("d")).collect()]
    mean = sum(draws) / len(draws)
    var = sum((d - mean) ** 2 for d in draws) / len(draws)
    assert abs(mean - mu) < 4 * math.sqrt(mu / 4000)
    assert 0.9 * mu < var < 1.1 * mu
