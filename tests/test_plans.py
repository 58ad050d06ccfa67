"""Predicates reach the Parquet scan and top-k stays a top-k."""

from compare import plan_text
from martkit.plans import shop
from martkit.sources.tables import read_input
from martkit.streaming import taxi as T


def test_day_batch_filters_reach_the_scan(spark, sf001):
    plan = plan_text(shop.shop_fact_orders_job(spark, sf001))
    assert "EqualTo(load_date,2025-02-03)" in plan and "GreaterThan(quantity,0)" in plan


def test_distance_constraint_reaches_the_scan_and_top_rides_is_top_k(spark, sf001):
    bronze = T.bronze_rows(read_input(spark, sf001, "taxi_trips"))
    plan = plan_text(T.top_rides(T.flag_rides(bronze), T.weekly_stats(bronze)))
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
