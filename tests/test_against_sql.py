"""Each query equals its DuckDB statement on the sample and odd-rows tables."""

import pytest

from orderlens import jobs
from orderlens.operators import audits, cleanse, customers, delivery, products, retention, stock, suppliers, tracks

from sql_compare import assert_same

CASES = {
    "duplicate_customer_ids": audits.DUPLICATE_CUSTOMER_IDS_SQL,
    "duplicate_order_ids": audits.DUPLICATE_ORDER_IDS_SQL,
    "duplicate_supplier_emails": audits.DUPLICATE_SUPPLIER_EMAILS_SQL,
    "duplicate_product_ids": audits.DUPLICATE_PRODUCT_IDS_SQL,
    "untrimmed_values": audits.UNTRIMMED_VALUES_SQL,
    "value_domains": audits.VALUE_DOMAINS_SQL,
    "preview_status_mappings": audits.PREVIEW_STATUS_MAPPINGS_SQL,
    "preview_phone_cleaning": audits.PREVIEW_PHONE_CLEANING_SQL,
    "preview_date_parsing": audits.PREVIEW_DATE_PARSING_SQL,
    "orphan_orders": audits.ORPHAN_ORDERS_SQL,
    "orphan_products": audits.ORPHAN_PRODUCTS_SQL,
    "order_date_format_violations": audits.ORDER_DATE_FORMAT_VIOLATIONS_SQL,
    "slash_launch_dates": audits.SLASH_LAUNCH_DATES_SQL,
    "negative_price_products": audits.NEGATIVE_PRICE_PRODUCTS_SQL,
    "invalid_quantity_items": audits.INVALID_QUANTITY_ITEMS_SQL,
    "line_total_mismatches": audits.LINE_TOTAL_MISMATCHES_SQL,
    "orders_with_invalid_items": audits.ORDERS_WITH_INVALID_ITEMS_SQL,
    "empty_completed_returns": audits.EMPTY_COMPLETED_RETURNS_SQL,
    "reconcile_order_totals": audits.RECONCILE_ORDER_TOTALS_SQL,
    "top_demand_cancelled_products": products.TOP_DEMAND_CANCELLED_PRODUCTS_SQL,
    "product_cancellation_ranking": products.PRODUCT_CANCELLATION_RANKING_SQL,
    "late_threshold": customers.LATE_THRESHOLD_SQL,
    "classify_deliveries": customers.CLASSIFY_DELIVERIES_SQL,
    "cohort_behavior": customers.COHORT_BEHAVIOR_SQL,
    "cohort_behavior_all_markets": customers.COHORT_BEHAVIOR_ALL_MARKETS_SQL,
    "cohort_behavior_by_city": customers.COHORT_BEHAVIOR_BY_CITY_SQL,
    "customer_repeat_profile": customers.CUSTOMER_REPEAT_PROFILE_SQL,
    "cohort_delay_profile": customers.COHORT_DELAY_PROFILE_SQL,
    "monthly_market_trend": customers.MONTHLY_MARKET_TREND_SQL,
    "supplier_fulfillment": suppliers.SUPPLIER_FULFILLMENT_SQL,
    "supplier_fulfillment_all_markets": suppliers.SUPPLIER_FULFILLMENT_ALL_MARKETS_SQL,
    "city_fulfillment_summary": delivery.CITY_FULFILLMENT_SUMMARY_SQL,
    "supplier_return_rates": suppliers.SUPPLIER_RETURN_RATES_SQL,
    "category_delay_profile": delivery.CATEGORY_DELAY_PROFILE_SQL,
    "customer_lifetime_orders": customers.CUSTOMER_LIFETIME_ORDERS_SQL,
    "supplier_delay_scorecard": delivery.SUPPLIER_DELAY_SCORECARD_SQL,
    "carrier_delay_by_city": delivery.CARRIER_DELAY_BY_CITY_SQL,
    "cancellations_by_stock_at_order": stock.CANCELLATIONS_BY_STOCK_AT_ORDER_SQL,
    "first_order_retention": retention.FIRST_ORDER_RETENTION_SQL,
    "track_reconciliation": tracks.TRACK_RECONCILIATION_SQL,
}

SILVER = {
    "silver_customers": cleanse.SILVER_CUSTOMERS_SQL,
    "silver_orders": cleanse.SILVER_ORDERS_SQL,
    "silver_suppliers": cleanse.SILVER_SUPPLIERS_SQL,
    "silver_products": cleanse.SILVER_PRODUCTS_SQL,
    "silver_order_items": cleanse.SILVER_ORDER_ITEMS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_sample(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), CASES[name], small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), CASES[name], odd)


@pytest.mark.parametrize("name", sorted(SILVER))
def test_silver_table_matches_sql(spark, odd, name):
    assert assert_same(getattr(jobs, name)(spark, odd), SILVER[name], odd, ignore=("ingestion_time",)) > 0


def test_view_form_of_top_demand_matches_sql(spark, small):
    from orderlens.sources.raw import read_raw

    o = cleanse.silver_orders(read_raw(spark, small, "raw_orders"))
    i = cleanse.silver_order_items(read_raw(spark, small, "raw_order_items"))
    p = cleanse.silver_products(read_raw(spark, small, "raw_products"))
    view = products.top_demand_cancelled_products(o, i, p, checkpoint=False)
    assert assert_same(view, products.TOP_DEMAND_CANCELLED_PRODUCTS_SQL, small) > 0
