"""Web-shop warehouse rules on small landing rows built here (names and emails are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import plan_text
from martkit.plans import shop
from martkit.operators.quality import QualityGateError
from martkit.sources.tables import stored

CUSTOMER_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, signup_date date, "
                   "country string, load_date date")
PRODUCT_SCHEMA = "product_id bigint, product_name string, category string, unit_price decimal(10,2), load_date date"
ORDER_SCHEMA = ("order_id bigint, order_timestamp string, customer_id bigint, product_id bigint, quantity int, "
                "total_amount decimal(10,2), currency string, status string, load_date date")


def d(day):
    return dt.date(2025, 1, day)


def o(order_id, day, qty=1, amount="10.00", currency="USD", status="PLACED", customer=1, product=100,
      ts="day"):
    return (order_id, f"2025-01-{day:02d} 10:00:00" if ts == "day" else ts, customer, product, qty, Decimal(amount), currency,
            status, d(day))


def feeds(spark, orders, days=(1, 2, 3)):
    customers = spark.createDataFrame(
        [(1, "Ana", "Lee", "ana@example.test", d(1), "IN", d(x)) for x in days], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([(100, "Lamp", "Home", Decimal("2.50"), d(x)) for x in days], PRODUCT_SCHEMA)
    return customers, products, spark.createDataFrame(orders, ORDER_SCHEMA)


def facts_of(df):
    return sorted((r["order_id"], r["order_date"], r["status"]) for r in df.collect())


def test_dollar_conversion_and_flag(spark):
    rows = [o(1, 1, amount="3.75", currency="INR"), o(2, 1, amount="3.75", currency="usd"),
            o(3, 1, amount="3.75", currency="USD "), o(4, 1, amount="3.75", currency=None),
            o(5, 1, amount="3.75", currency="USD")]
    _, _, orders = feeds(spark, rows)
    got = {r["order_id"]: (r["total_amount_usd"], r["currency_mismatch_flag"])
           for r in shop.fact_orders_for_day(shop.staged_orders(orders), d(1)).collect()}
    assert got == {1: (Decimal("0.05"), True), 2: (Decimal("0.05"), True), 3: (Decimal("0.05"), True),
                   4: (Decimal("0.05"), False), 5: (Decimal("3.75"), False)}


def test_both_timestamp_forms_parse(spark):
    _, _, orders = feeds(spark, [o(1, 1, ts="2025-01-01 00:17:26"), o(2, 1, ts="2025-01-01T00:17:26"),
                                 o(3, 1, ts=None)])
    got = {r["order_id"]: r["order_timestamp_utc"] for r in
           shop.fact_orders_for_day(shop.staged_orders(orders), d(1)).collect()}
    assert got[1] == got[2] == dt.datetime(2025, 1, 1, 0, 17, 26) and got[3] is None


def test_day_facts_drop_bad_quantities_and_repeats(spark):
    _, _, orders = feeds(spark, [o(1, 1), o(1, 1), o(2, 1, qty=0), o(3, 1, qty=-1), o(4, 1, qty=None)])
    assert facts_of(shop.fact_orders_for_day(shop.staged_orders(orders), d(1))) == [(1, d(1), "PLACED")]


def test_conflicting_order_lines_fail_before_writing(spark):
    _, _, orders = feeds(spark, [o(1, 1), o(1, 1, status="PAID")])
    with pytest.raises(shop.KeyViolationError):
        shop.fact_orders_for_day(shop.staged_orders(orders), d(1))


def test_failed_dimension_check_keeps_previous_dimension(spark, tmp_path):
    root = str(tmp_path)
    good, _, _ = feeds(spark, [])
    shop.refresh_dimension(shop.day_batch(good, d(1)), shop.CUSTOMER_COLUMNS, "customer_id", root, shop.DIM_CUSTOMERS)
    bad = spark.createDataFrame([(2, "Bo", "Ng", "bo@example.test", d(1), "IN", d(2)),
                                 (2, "Bo", "Ng", "BO@example.test", d(1), "IN", d(2))], CUSTOMER_SCHEMA)
    with pytest.raises(shop.KeyViolationError):
        shop.refresh_dimension(bad, shop.CUSTOMER_COLUMNS, "customer_id", root, shop.DIM_CUSTOMERS)
    kept = spark.read.parquet(f"{root}/{shop.DIM_CUSTOMERS}").collect()
    assert [r["customer_id"] for r in kept] == [1]


def test_backfill_equals_successive_daily_loads_and_reruns_unchanged(spark, tmp_path):
    rows = [o(1, 1), o(2, 1), o(1, 3, status="DELIVERED"), o(3, 2), o(4, 2), o(5, 3, qty=0)]
    root = str(tmp_path / "bf")
    # Day 2 holds two different lines for order 4, so nothing of the range is loaded.
    customers, products, orders = feeds(spark, [*rows, o(4, 2, status="PAID")])
    with pytest.raises(shop.KeyViolationError, match=str(d(2))):
        shop.backfill(customers, products, orders, root, d(1), d(3))
    assert not (tmp_path / "bf").exists()
    customers, products, orders = feeds(spark, rows)
    first = facts_of(shop.backfill(customers, products, orders, root, d(1), d(3)))
    assert first == [(1, d(3), "DELIVERED"), (2, d(1), "PLACED"), (3, d(2), "PLACED"), (4, d(2), "PLACED")]
    again = facts_of(shop.backfill(customers, products, orders, root, d(1), d(3)))
    assert again == first
    daily_root = str(tmp_path / "daily")
    path = f"{daily_root}/{shop.FACT_ORDERS}"
    for day in (1, 2, 3):
        batch = shop.fact_orders_for_day(shop.staged_orders(shop.day_batch(orders, d(day))), d(day))
        shop.load_day_facts(batch, path, d(day), str(tmp_path / f"s{day}"), supersede_earlier=True)
    assert facts_of(spark.read.schema(shop.FACT_SCHEMA).parquet(path)) == first


def test_replace_day_rewrites_only_that_day_and_empty_batch_clears_it(spark, tmp_path):
    rows = [o(1, 1), o(2, 2), o(3, 2), o(1, 3, status="DELIVERED")]
    customers, products, orders = feeds(spark, rows)
    root = str(tmp_path)
    shop.backfill(customers, products, orders, root, d(1), d(3))
    path = f"{root}/{shop.FACT_ORDERS}"
    before = facts_of(spark.read.schema(shop.FACT_SCHEMA).parquet(path))
    batch = shop.fact_orders_for_day(shop.staged_orders(shop.day_batch(orders, d(2))), d(2))
    shop.load_day_facts(batch, path, d(2), str(tmp_path / "s1"), supersede_earlier=False)
    assert facts_of(spark.read.schema(shop.FACT_SCHEMA).parquet(path)) == before
    empty = batch.limit(0)
    shop.load_day_facts(empty, path, d(2), str(tmp_path / "s2"), supersede_earlier=False)
    after = facts_of(spark.read.schema(shop.FACT_SCHEMA).parquet(path))
    assert after == [f for f in before if f[1] != d(2)]


def test_finding_ids_loaded_on_other_days_does_not_shuffle_the_history(spark, tmp_path):
    spark.range(50_000).selectExpr("id AS order_id").write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        ids = stored(spark.range(10).selectExpr("id AS order_id").distinct(), "ids")
        plan = plan_text(history.join(ids, "order_id", "left_semi"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_daily_load_needs_all_feeds_and_records_gates(spark, tmp_path):
    customers, products, orders = feeds(spark, [o(1, 1), o(2, 1, customer=None)], days=(1,))
    with pytest.raises(shop.MissingFeedError):
        shop.daily_load(customers, products, orders, d(2), str(tmp_path / "a"))
    root = str(tmp_path / "b")
    with pytest.raises(QualityGateError, match="null_keys"):
        shop.daily_load(customers, products, orders, d(1), root)
    gates = {r["check"]: (r["observed"], r["passed"], r["label"])
             for r in spark.read.parquet(f"{root}/{shop.GATES_TABLE}").collect()}
    assert gates["null_keys"] == (1, False, None)
    assert gates["volume"] == (2, True, "warn_low_volume")
    first = facts_of(spark.read.schema(shop.FACT_SCHEMA).parquet(f"{root}/{shop.FACT_ORDERS}"))
    with pytest.raises(QualityGateError):
        shop.daily_load(customers, products, orders, d(1), root)
    assert facts_of(spark.read.schema(shop.FACT_SCHEMA).parquet(f"{root}/{shop.FACT_ORDERS}")) == first


def test_completeness_lists_every_date(spark):
    customers, products, orders = feeds(spark, [o(1, 1), o(2, 3)], days=(1, 3))
    got = [(r["load_date"], r["customers"], r["orders"], r["complete"]) for r in
           shop.landing_completeness(customers, products, orders, d(1), d(4)).orderBy("load_date").collect()]
    assert got == [(d(1), True, True, True), (d(2), False, False, False), (d(3), True, True, True),
                   (d(4), False, False, False)]


def test_primary_key_check_flags_conflicting_days(spark):
    rows = [(1, "A", "B", "a@example.test", None, "IN", d(1)), (1, "A", "B", "a@example.test", None, "IN", d(1)),
            (1, "A", "B", "x@example.test", None, "IN", d(2)), (1, "A", "B", "a@example.test", None, "IN", d(2)),
            (None, "C", "D", None, None, None, d(2))]
    got = {r["load_date"]: (r["rows"], r["distinct_rows"], r["null_ids"], r["conflicting_ids"], r["passed"])
           for r in shop.primary_key_check(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()}
    assert got == {d(1): (2, 1, 0, 0, True), d(2): (3, 3, 1, 1, False)}


def test_customer_changes_between_days_only(spark):
    row = lambda key, email, country, day: (key, "A", "B", email, d(1), country, d(day))
    rows = [row(1, "a@x.test", "IN", 1), row(1, " A@x.test ", "in", 2),                                # spelling only
            row(2, "a@x.test", "IN", 1), row(2, "b@x.test", "IN", 1), row(2, None, " ", 2),             # within one day
            row(3, "a@x.test", None, 1), row(3, "b@x.test", "DE", 2), row(3, "a@x.test", "DE", 3)]      # there and back
    found = shop.customer_changes(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(3, True, False, ["a@x.test", "b@x.test"], ["de"])]
