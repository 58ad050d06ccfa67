"""Every job whose result SQL can state is compared with that SQL run by DuckDB over the same
input tables (smallest scale and the folder of odd rows)."""

import pytest

from compare import assert_same_rows
from martkit.plans import export, export_sql, orders, retail, shop, taxi
from martkit.streaming import exports

CASES = {
    "export_bronze": (export.export_bronze_job, export_sql.BRONZE_REPORT_SQL),
    "export_silver": (export.export_silver_job, export_sql.SILVER_SQL),
    "export_gold": (export.export_gold_job, export_sql.GOLD_REPORT_SQL),
    "export_kpis": (export.export_kpis_job, export_sql.EXPORT_KPIS_SQL),
    "export_full_refresh": (export.export_full_refresh_job, export_sql.FULL_REFRESH_SQL),
    "export_orphan_keys": (export.export_orphan_keys_job, export_sql.ORPHAN_KEYS_SQL),
    "export_stage_row_counts": (export.export_stage_row_counts_job, export_sql.STAGE_ROW_COUNTS_SQL),
    "export_duplicate_key_groups": (export.export_duplicate_key_groups_job, export_sql.DUPLICATE_KEY_GROUPS_SQL),
    "export_rows_with_nulls": (export.export_rows_with_nulls_job, export_sql.ROWS_WITH_NULLS_SQL),
    "export_negative_values": (export.export_negative_values_job, export_sql.NEGATIVE_VALUES_SQL),
    "export_silver_checks": (export.export_silver_checks_job, export_sql.SILVER_CHECKS_SQL),
    "country_performance": (export.country_performance_job, export_sql.COUNTRY_PERFORMANCE_SQL),
    "country_growth": (export.country_growth_job, export_sql.COUNTRY_GROWTH_SQL),
    "product_performance": (export.product_performance_job, export_sql.PRODUCT_PERFORMANCE_SQL),
    "product_growth": (export.product_growth_job, export_sql.PRODUCT_GROWTH_SQL),
    "region_performance": (export.region_performance_job, export_sql.REGION_PERFORMANCE_SQL),
    "region_product_matrix": (export.region_product_matrix_job, export_sql.REGION_PRODUCT_MATRIX_SQL),
    "emerging_markets": (export.emerging_markets_job, export_sql.EMERGING_MARKETS_SQL),
    "total_export_value": (export.total_export_value_job, export_sql.TOTAL_EXPORT_VALUE_SQL),
    "exporting_country_count": (export.exporting_country_count_job, export_sql.EXPORTING_COUNTRY_COUNT_SQL),
    "emerging_market_count": (export.emerging_market_count_job, export_sql.EMERGING_MARKET_COUNT_SQL),
    "top_region": (export.top_region_job, export_sql.TOP_REGION_SQL),
    "top_country": (export.top_country_job, export_sql.TOP_COUNTRY_SQL),
    "retail_etl": (retail.retail_etl_job, retail.RETAIL_ETL_SQL),
    "retail_store_window_filter": (retail.retail_store_window_filter_job, retail.STORE_WINDOW_FILTER_SQL),
    "retail_describe": (retail.retail_describe_job, retail.DESCRIBE_SQL),
    "retail_store_totals": (retail.retail_store_totals_job, retail.STORE_TOTALS_SQL),
    "retail_store_avg_basket": (retail.retail_store_avg_basket_job, retail.STORE_AVG_BASKET_SQL),
    "retail_store_summary": (retail.retail_store_summary_job, retail.STORE_SUMMARY_SQL),
    "retail_null_counts": (retail.retail_null_counts_job, retail.NULL_COUNTS_SQL),
    "retail_schema_report": (retail.retail_schema_report_job, retail.SCHEMA_REPORT_SQL),
    "retail_duplicate_rows": (retail.retail_duplicate_rows_job, retail.DUPLICATE_ROWS_SQL),
    "orders_partitioned_write": (orders.orders_partitioned_write_job, orders.BATCH1_SQL),
    "orders_partition_scan": (orders.orders_partition_scan_job, orders.PARTITION_SCAN_SQL),
    "orders_customer_lookup": (orders.orders_customer_lookup_job, orders.CUSTOMER_LOOKUP_SQL),
    "orders_add_payment_columns": (orders.orders_add_payment_columns_job, orders.BOTH_BATCHES_SQL),
    "orders_cancel_small": (orders.orders_cancel_small_job, orders.CANCEL_SMALL_SQL),
    "orders_delete_small": (orders.orders_delete_small_job, orders.DELETE_SMALL_SQL),
    "orders_history": (orders.orders_history_job, orders.HISTORY_SQL),
    "orders_version_read": (orders.orders_version_read_job, orders.BATCH1_SQL),
    "orders_compact_files": (orders.orders_compact_files_job, orders.BOTH_BATCHES_SQL),
    "orders_cluster": (orders.orders_cluster_job, orders.BOTH_BATCHES_SQL),
    "orders_post_change_checks": (orders.orders_post_change_checks_job, orders.POST_CHANGE_CHECKS_SQL),
    "orders_preview": (orders.orders_preview_job, orders.PREVIEW_SQL),
    "orders_schema_report": (orders.orders_schema_report_job, orders.SCHEMA_REPORT_SQL),
    "shop_stage_feeds": (shop.shop_stage_feeds_job, shop.STAGE_FEEDS_SQL),
    "shop_dim_customers": (shop.shop_dim_customers_job, shop.DIM_CUSTOMERS_SQL),
    "shop_dim_products": (shop.shop_dim_products_job, shop.DIM_PRODUCTS_SQL),
    "shop_fact_orders": (shop.shop_fact_orders_job, shop.FACT_ORDERS_SQL),
    "shop_daily_load": (shop.shop_daily_load_job, shop.DAILY_LOAD_SQL),
    "shop_backfill": (shop.shop_backfill_job, shop.BACKFILL_SQL),
    "shop_quality_gates": (shop.shop_quality_gates_job, shop.QUALITY_GATES_SQL),
    "shop_customer_changes": (shop.shop_customer_changes_job, shop.CUSTOMER_CHANGES_SQL),
    "shop_landing_completeness": (shop.shop_landing_completeness_job, shop.LANDING_COMPLETENESS_SQL),
    "shop_order_volume": (shop.shop_order_volume_job, shop.ORDER_VOLUME_SQL),
    "shop_primary_key_check": (shop.shop_primary_key_check_job, shop.PRIMARY_KEY_CHECK_SQL),
    "shop_null_key_check": (shop.shop_null_key_check_job, shop.NULL_KEY_CHECK_SQL),
    "shop_replace_day": (shop.shop_replace_day_job, shop.BACKFILL_SQL),
    "shop_daily_revenue": (shop.shop_daily_revenue_job, shop.DAILY_REVENUE_SQL),
    "shop_currency_mismatch_report": (shop.shop_currency_mismatch_report_job, shop.CURRENCY_MISMATCH_REPORT_SQL),
    "taxi_bronze_stream": (taxi.taxi_bronze_stream_job, taxi.BRONZE_SQL),
    "taxi_flagged_stream": (taxi.taxi_flagged_stream_job, taxi.FLAGGED_SQL),
    "taxi_weekly_stats": (taxi.taxi_weekly_stats_job, taxi.WEEKLY_STATS_SQL),
    "taxi_weekly_stats_stream": (taxi.taxi_weekly_stats_stream_job, taxi.WEEKLY_STATS_SQL),
    "taxi_top_rides": (taxi.taxi_top_rides_job, taxi.TOP_RIDES_SQL),
    "taxi_refresh": (taxi.taxi_refresh_job, taxi.REFRESH_SQL),
    "taxi_expectation_report": (taxi.taxi_expectation_report_job, taxi.EXPECTATION_REPORT_SQL),
    "taxi_first_weeks": (taxi.taxi_first_weeks_job, taxi.FIRST_WEEKS_SQL),
    "export_rejected_records": (export.export_rejected_records_job, export_sql.REJECTED_RECORDS_SQL),
    "export_growth_drivers": (export.export_growth_drivers_job, export_sql.GROWTH_DRIVERS_SQL),
    "export_marts_stream": (exports.export_marts_stream_job, export_sql.CATEGORY_TOTALS_SQL),
    "shop_sales_mart": (shop.shop_sales_mart_job, shop.SALES_MART_SQL),
    "orders_version_diff": (orders.orders_version_diff_job, orders.VERSION_DIFF_SQL),
    "shop_customer_history": (shop.shop_customer_history_job, shop.CUSTOMER_HISTORY_SQL),
    "shop_customer_retention": (shop.shop_customer_retention_job, shop.CUSTOMER_RETENTION_SQL),
    "taxi_overcharged_rides": (taxi.taxi_overcharged_rides_job, taxi.OVERCHARGED_RIDES_SQL),
    "retail_fill_gaps": (retail.retail_fill_gaps_job, retail.FILL_GAPS_SQL),
    "export_region_share": (export.export_region_share_job, export_sql.REGION_SHARE_SQL),
    "taxi_late_arrivals": (taxi.taxi_late_arrivals_job, taxi.LATE_ARRIVALS_SQL),
}

# Jobs that must refuse the odd folder's default day: its batches hold keys with two
# different rows, and these jobs fail before writing in that case.
FAIL_ON_ODD = {"shop_dim_products", "shop_fact_orders", "shop_daily_load", "shop_replace_day", "shop_backfill",
               "shop_quality_gates", "shop_order_volume", "shop_null_key_check", "shop_daily_revenue",
               "shop_currency_mismatch_report", "shop_sales_mart",
               "shop_customer_retention"}

# The lifecycle replays are slow; one scale is enough for them.
LIFECYCLE = {"orders_history", "orders_post_change_checks", "orders_version_read"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_smallest_scale(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(set(CASES) - LIFECYCLE))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    if name in FAIL_ON_ODD:
        with pytest.raises(shop.KeyViolationError):
            job(spark, odd)
        return
    assert_same_rows(job(spark, odd), odd, sql)
