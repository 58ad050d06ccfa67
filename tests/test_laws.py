"""Results that must agree with each other, whatever the rows."""

from martkit.plans import export, orders, retail, shop
from martkit.sources.tables import read_input
from pyspark.sql import functions as F


def rows(df):
    return sorted(map(str, df.collect()))


def test_version_comparison_is_symmetric(spark, sf001, tmp_path):
    table = orders.order_table(spark, str(tmp_path), new=True)
    orders.partitioned_write(orders.load_batch(spark, sf001, 1), table)
    first = table.latest_version()
    orders.mark_paid(table, orders.load_batch(spark, sf001, 1).orderBy("order_id").limit(5).select("order_id"))
    orders.add_payment_columns(table, orders.load_batch(spark, sf001, 2))
    last = orders.delete_small(table)
    assert orders.version_diff(table, last, last).count() == 0
    there = {r.order_id: (r.change, r.changed_columns) for r in orders.version_diff(table, first, last).collect()}
    back = {r.order_id: (r.change, r.changed_columns) for r in orders.version_diff(table, last, first).collect()}
    swapped = {"added": "removed", "removed": "added", "updated": "updated"}
    assert back == {k: (swapped[change], columns) for k, (change, columns) in there.items()}
    assert {change for change, _ in there.values()} >= {"added", "removed"}
    # The same comparison over whole versions, without regard to shared files.
    old, new = ({r.order_id: r for r in table.read(v).collect()} for v in (first, last))
    assert {k for k in there if there[k][0] == "removed"} == old.keys() - new.keys()
    assert {k for k in there if there[k][0] == "updated"} == {k for k in old.keys() & new.keys() if old[k].status != new[k].status}


def test_sales_mart_adds_up_to_daily_revenue(spark, sf001, tmp_path):
    customers, products, lines = shop.load_feeds(spark, sf001)
    facts = shop.backfill_facts(lines)
    mart = shop.sales_mart(facts, customers, products, str(tmp_path))
    per_day = mart.groupBy("order_date").agg(F.sum("orders").alias("orders"), F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"))
    assert rows(per_day) == rows(shop.daily_revenue(facts).drop("mismatched_orders"))


def test_growth_points_add_up_to_the_countrys_growth(spark, sf001):
    silver = export.export_silver_frame(*export.load_inputs(spark, sf001))
    points = {(r.Country_Code, r.Year): r.points for r in export.growth_drivers(silver).groupBy("Country_Code", "Year").agg(
        F.sum("Growth_Points").alias("points")).collect()}
    growth = export.country_growth(export.country_performance(silver)).where("Prev_Year_Export IS NOT NULL").collect()
    assert points.keys() == {(r.Country_Code, r.Year) for r in growth}
    assert all(r.YoY_Growth_Percent is None or abs(points[r.Country_Code, r.Year] - r.YoY_Growth_Percent) < 1e-6 for r in growth)


def test_rejected_records_explain_the_losses_of_each_stage(spark, sf001, tmp_path):
    tables = export.load_inputs(spark, sf001)
    lost = {r.reason: r["count"] for r in export.export_rejected_records(*tables, str(tmp_path)).groupBy("reason").count().collect()}
    left = {r.stage: r["rows"] for r in export.stage_row_counts(*tables).collect()}
    assert lost == {"missing_value": left["loaded"] - left["non_null"], "invalid_value": left["non_null"] - left["valid_value"],
                    "unknown_code": left["valid_value"] - left["standardized"]}


def test_customer_versions_hold_each_days_dimension(spark, sf001, tmp_path):
    customers = read_input(spark, sf001, "landing_customers")
    history = shop.customer_history(customers, str(tmp_path))
    day = F.lit(shop.DEFAULT_DAY).cast("date")
    valid = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
    today = shop.dimension_rows(shop.day_batch(customers, shop.DEFAULT_DAY), shop.CUSTOMER_COLUMNS)
    assert today.count() > 0 and today.exceptAll(valid.select(*shop.CUSTOMER_COLUMNS)).count() == 0


def test_filled_transactions_stay_as_they_are(spark, odd):
    filled = retail.fill_gaps(retail.load_transactions(spark, odd))
    assert rows(retail.fill_gaps(filled)) == rows(filled)
