import pytest

from shelfcast.plans import assortment as P
from tests.sqlcheck import assert_same

CASES = [
    (P.pair_sales_totals, P.PAIR_SALES_TOTALS_SQL),
    (P.active_pairs_last_year, P.ACTIVE_PAIRS_LAST_YEAR_SQL),
    (P.assortment_volume_filter, P.ASSORTMENT_VOLUME_FILTER_SQL),
    (P.season_sales_pivot, P.SEASON_SALES_PIVOT_SQL),
    (P.seasonality_class, P.SEASONALITY_CLASS_SQL),
    (P.seasonality_class_counts, P.SEASONALITY_CLASS_COUNTS_SQL),
    (P.in_season_flag, P.IN_SEASON_FLAG_SQL),
    (P.date_parts, P.DATE_PARTS_SQL),
    (P.price_gap_fill, P.PRICE_GAP_FILL_SQL),
    (P.clip_and_fill_labels, P.CLIP_AND_FILL_LABELS_SQL),
    (P.lost_sales_rows, P.LOST_SALES_ROWS_SQL),
    (P.stockout_days_by_store_month, P.STOCKOUT_DAYS_BY_STORE_MONTH_SQL),
    (P.network_totals_check, P.NETWORK_TOTALS_CHECK_SQL),
    (P.panel_date_range, P.PANEL_DATE_RANGE_SQL),
    (P.first_row_per_key, P.FIRST_ROW_PER_KEY_SQL),
    (P.last_30_dates_slice, P.LAST_30_DATES_SLICE_SQL),
    (P.dispersion_class, P.DISPERSION_CLASS_SQL),
    (P.dispersion_class_counts, P.DISPERSION_CLASS_COUNTS_SQL),
    (P.null_count_profile, P.NULL_COUNT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = data_root() + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_null_count_profile(spark, small_dir):
    import duckdb
    rows = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in P.null_count_profile(spark, small_dir).collect()}
    for t in ["origin_daily", "landed_feed"]:
        rel = duckdb.sql(f"SELECT * FROM '{small_dir}/{t}.parquet'")
        for c in rel.columns:
            n, k = duckdb.sql(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE \"{c}\" IS NULL) FROM '{small_dir}/{t}.parquet'").fetchall()[0]
            assert rows[(t, c)] == (n, k)


def test_approx_active_pairs_within_error(spark, mid_dir):
    import duckdb
    got = {(r.store_id, r.month_start): r.approx_products for r in P.approx_active_pairs_by_store(spark, mid_dir).collect()}
    exact = duckdb.sql(f"""SELECT store_id, CAST(date_trunc('month', date) AS DATE) m,
        COUNT(DISTINCT product_id) FILTER (WHERE sold_qty > 0) FROM '{mid_dir}/origin_daily.parquet' GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for s, m, n in exact:
        a = got[(s, m)]
        assert abs(a - n) <= (1 if n < 20 else 0.05 * n)
