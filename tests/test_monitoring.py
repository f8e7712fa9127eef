import pytest

from shelfcast.plans import monitoring as P
from tests.sqlcheck import assert_same

CASES = [(P.forecast_error_by_store, P.FORECAST_ERROR_BY_STORE_SQL), (P.promo_uplift, P.PROMO_UPLIFT_SQL),
         (P.stock_cover_days, P.STOCK_COVER_DAYS_SQL), (P.lost_units_by_category, P.LOST_UNITS_BY_CATEGORY_SQL),
         (P.new_days_drift, P.NEW_DAYS_DRIFT_SQL), (P.substitute_sales_shift, P.SUBSTITUTE_SALES_SHIFT_SQL),
         (P.promo_uplift_by_season_class, P.PROMO_UPLIFT_BY_SEASON_CLASS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promo_uplift_by_weekday(spark, folder):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    assert_same(P.promo_uplift_by_weekday(spark, base), base, P.PROMO_UPLIFT_BY_WEEKDAY_SQL)


def test_delivery_lag_by_store(spark, mid_dir):
    from shelfcast.plans.recovery import delivery_lag_matching
    lags = {}
    for m in delivery_lag_matching(spark, mid_dir).collect():
        lags.setdefault(m.store_id, []).append((m.lag_days, m.units))
    for r in P.delivery_lag_by_store(spark, mid_dir).collect():
        values = sorted(v for v, _ in lags[r.store_id])
        n = len(values)
        assert r.matches == n and r.units == sum(u for _, u in lags[r.store_id])
        assert abs(r.mean_lag_days - sum(values) / n) < 1e-9
        ranks = [i + 1 for i, v in enumerate(values) if v == r.approx_median_lag]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)
