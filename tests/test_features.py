import pytest

from shelfcast.plans import features as P
from tests.sqlcheck import assert_same

CASES = [
    (P.lag_features, P.LAG_FEATURES_SQL),
    (P.sales_next_7_target, P.SALES_NEXT_7_TARGET_SQL),
    (P.holdout_split_report, P.HOLDOUT_SPLIT_REPORT_SQL),
    (P.naive_forecast_baseline, P.NAIVE_FORECAST_BASELINE_SQL),
    (P.label_encoding, P.LABEL_ENCODING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = data_root() + "/odd"
    assert_same(job(spark, odd), odd, sql)
