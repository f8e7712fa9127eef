"""Physical-plan properties the jobs rely on at scale: one shuffle by pair, pushed filters, bounded broadcasts."""

import pytest

from shelfcast.plans import assortment, feed, features, recovery, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") \
        + plan.count("Exchange SinglePartition")


@pytest.mark.parametrize("job", [features.lag_features, features.sales_next_7_target, assortment.price_gap_fill,
                                 recovery.delivery_lag_matching, recovery.median_delivery_lag,
                                 recovery.stock_rebalance, recovery.deficit_chunks, assortment.in_season_flag],
                         ids=lambda f: f.__name__)
def test_one_shuffle_by_pair(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert _exchanges(plan) == 1
    assert "hashpartitioning(store_id" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_weather_is_broadcast_to_the_panel(spark, small_dir):
    plan = _plan(weather.attach_daily_weather(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    panel_side = [line for line in plan.splitlines() if "origin_daily" in line]
    assert panel_side


def test_cut_off_dates_reach_the_scan(spark, small_dir):
    plan = _plan(assortment.last_30_dates_slice(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    late = _plan(feed.late_feed_rows(spark, small_dir))
    assert "GreaterThanOrEqual(date" in late


def test_projection_is_pruned(spark, small_dir):
    plan = _plan(assortment.pair_sales_totals(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "sold_qty" in scan and "price" not in scan and "net_stock_qty" not in scan
