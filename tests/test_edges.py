"""Hand-made panels (made up for the tests) at the boundaries of each rule."""

import datetime as dt

import pytest

from shelfcast import schema as S
from shelfcast.operators import assortment as A
from shelfcast.operators import enrich as EN
from shelfcast.operators import features as FT
from shelfcast.operators import recovery as R

D0 = dt.date(2025, 1, 1)


def panel(spark, rows):
    """rows: (day offset, store, product, price, sold, stock, received, ordered); other columns filled."""
    full = [(D0 + dt.timedelta(days=d), s, p, float(price), False, False, "cat", None, None, sold, stock, recv, ordr,
             1, sold, stock, recv, 1) for d, s, p, price, sold, stock, recv, ordr in rows]
    return spark.createDataFrame(full, S.ORIGIN_SCHEMA)


def test_price_fill_start_middle_end_and_all_zero(spark):
    prices = {"A": [0, 5, 0, 0, 7, 0], "B": [0, 0, 0]}
    df = panel(spark, [(i, "S", p, v, 1, 1, 0, 0) for p, vs in prices.items() for i, v in enumerate(vs)])
    got = {(r.product_id, r.date): r.filled_price for r in A.fill_prices(df).collect()}
    want = [5.0, 5.0, 7.0, 7.0, 7.0, 7.0]
    assert [got[("A", D0 + dt.timedelta(days=i))] for i in range(6)] == want
    assert not any(k[0] == "B" for k in got)


def test_volume_and_activity_boundaries(spark):
    last = D0 + dt.timedelta(days=400)
    rows = [(400, "S", "end", 1, 1, 1, 0, 0)]
    rows += [(0, "S", "six", 1, 0, 1, 0, 0), (400, "S", "six", 1, 6, 1, 0, 0)]
    rows += [(0, "S", "seven", 1, 0, 1, 0, 0), (400, "S", "seven", 1, 7, 1, 0, 0)]
    rows += [(400 - 365, "S", "d365", 1, 9, 1, 0, 0), (400, "S", "d365", 1, 0, 1, 0, 0)]
    rows += [(400 - 366, "S", "d366", 1, 9, 1, 0, 0), (400, "S", "d366", 1, 0, 1, 0, 0)]
    df = panel(spark, rows)
    kept = {r.product_id for r in A.live_assortment(df, last).collect()}
    assert kept == {"seven", "d365"}
    active = {r.product_id for r in A.active_pairs(df, last).collect()}
    assert active == {"end", "six", "seven", "d365"}


def test_season_share_threshold(spark):
    # 51 of 100 units in winter -> winter; 50 of 100 -> non-seasonal; only two seasons present
    rows = [(0, "S", "w51", 1, 51, 1, 0, 0), (100, "S", "w51", 1, 49, 1, 0, 0),
            (0, "S", "w50", 1, 50, 1, 0, 0), (100, "S", "w50", 1, 50, 1, 0, 0),
            (0, "S", "none", 1, 0, 1, 0, 0)]
    got = {r.product_id: (r.season_class, r.max_share) for r in A.seasonality_class(panel(spark, rows)).collect()}
    assert got["w51"] == (S.WINTER, 0.51)
    assert got["w50"] == (S.NON_SEASONAL, 0.5)
    assert got["none"] == (S.NON_SEASONAL, None)


def test_dispersion_boundaries(spark):
    zero95 = [0] * 19 + [3]                  # zero share exactly 0.95
    zero90 = [0] * 18 + [5, 5]               # not Poisson by zeros; mean 0.5, var 2.25
    constant = [2] * 20                      # var 0 -> |2 - 0| / 2 = 1 > 0.2
    ratio = [1, 3] * 10                      # mean 2, var 1 -> 0.5
    exact = [0, 2, 3] * 5 + [2] * 5          # mean 1.75, var_pop 1.1875 -> 0.3214
    rows = []
    never = [0] * 20                         # mean 0: Poisson by its zero share, no division
    for name, series in [("z95", zero95), ("z90", zero90), ("const", constant), ("ratio", ratio), ("mix", exact),
                         ("never", never)]:
        rows += [(i, "S", name, 1, v, 1, 0, 0) for i, v in enumerate(series)]
    got = {r.product_id: r.is_poisson for r in A.dispersion_class(panel(spark, rows)).collect()}
    assert got == {"z95": True, "z90": False, "const": False, "ratio": False, "mix": False, "never": True}


def test_deficit_runs_of_14_15_and_29(spark):
    series = [1] + [0] * 14 + [1] + [0] * 15 + [1] + [0] * 29
    rows = [(i, "S", "P", 1, v, 0 if v == 0 else 3, 0, 0) for i, v in enumerate(series)]
    got = sorted((r.start_pos, r.rows) for r in R.deficit_chunks(panel(spark, rows)).collect())
    assert got == [(1, 14), (16, 14), (30, 1), (32, 14), (46, 14), (60, 1)]


def test_chunk_spread_rounds_half_to_even(spark):
    # two lost rows take the pair mean 5 of the other rows; their chunk of 10 units is spread 5 and 5
    rows = [(0, "S", "P", 1, 5, 3, 0, 0), (1, "S", "P", 1, 0, 0, 0, 0), (2, "S", "P", 1, 0, 0, 0, 0),
            (3, "S", "P", 1, 5, 3, 0, 0)]
    marked = R.chunk_quantities(R.mark_chunks(R.pair_mean_fill(panel(spark, rows))))
    got = [r.received_adj for r in marked.select("date", R.modelled_receipts(marked).alias("received_adj"))
           .orderBy("date").collect()]
    assert got == [0, 5, 5, 0]
    halves = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "x double")
    from shelfcast.functions import round_half_even_int
    assert [r.y for r in halves.select(round_half_even_int("x").alias("y")).collect()] == [2, 4, 0]


def test_orders_booked_before_run_start_and_clamped(spark):
    # lag 2 (default): chunk at position 1 books at max(0, 1 - 2) = 0; chunk at position 5 books at 3
    rows = [(0, "S", "P", 1, 4, 3, 0, 0), (1, "S", "P", 1, 0, 0, 0, 0), (2, "S", "P", 1, 4, 3, 0, 0),
            (3, "S", "P", 1, 4, 3, 0, 0), (4, "S", "P", 1, 4, 3, 0, 0), (5, "S", "P", 1, 0, 0, 0, 0)]
    df = R.pair_mean_fill(panel(spark, rows))
    lags = spark.createDataFrame([("S", "P", 2.0)], "store_id string, product_id string, median_lag_days double")
    booked = R.book_orders(R.chunk_quantities(R.mark_chunks(df)), lags).orderBy("date").collect()
    assert [r.ordered_adj for r in booked] == [4, 0, 0, 4, 0, 0]


def test_feature_frames_need_full_history(spark):
    rows = [(i, "S", "P", 1, i, 1, 0, 0) for i in range(30)]
    df = FT.add_target(FT.add_lag_features(panel(spark, rows))).orderBy("date").collect()
    assert df[20].sold_mean_21 is None and df[21].sold_mean_21 == sum(range(21)) / 21
    assert df[21].sold_freq_21 == 20
    assert df[22].sold_next_7 == sum(range(23, 30)) and df[23].sold_next_7 is None
    assert df[0].sold_lag1 is None and df[1].sold_lag1 == 0


def test_new_days_without_common_pair_is_empty(spark):
    hist = EN.pair_season_classes(spark.createDataFrame(
        [("S", "old", D0, S.WINTER)], "store_id string, product_id string, date date, season_class string"))
    new = panel(spark, [(500, "S", "new", 1, 1, 1, 0, 0)])
    weather = spark.createDataFrame([], "date date, temp_c double, pressure_mmhg double")
    assert EN.enrich_new_days(new, hist, weather).count() == 0


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    params = FT.minmax_params(FT.minmax_fit(df, ["a", "b"]))
    out = FT.minmax_apply(df.union(spark.createDataFrame([(5.0, 7.0)], "a double, b double")), params).collect()
    assert [r.a for r in out] == [0.0, 0.5, 1.0, 2.0]
    assert [r.b for r in out] == [0.0, 0.0, 0.0, 0.0]
