import pytest

from shelfcast.plans import enriched as P
from tests.sqlcheck import assert_same

CASES = [
    (P.clean_training_panel, P.CLEAN_TRAINING_PANEL_SQL),
    (P.prepare_new_days, P.PREPARE_NEW_DAYS_SQL),
    (P.prepare_new_days_recovery, P.PREPARE_NEW_DAYS_RECOVERY_SQL),
    (P.one_hot_standardize, P.ONE_HOT_STANDARDIZE_SQL),
    (P.minmax_scaling, P.MINMAX_SCALING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = data_root() + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_history_is_enriched_once_for_new_recovery_rows(spark, small_dir, monkeypatch):
    given, dims = [], P.history_pair_dims
    monkeypatch.setattr(P, "history_pair_dims", lambda rows: given.append(rows) or dims(rows))
    assert P.prepare_new_days_recovery(spark, small_dir).count() > 0
    assert "Window" not in given[0]._jdf.queryExecution().toString()  # stored rows, which the classes and lags read
