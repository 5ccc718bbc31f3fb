"""Physical plans of the reports: no Python UDFs, no pair-forming joins, scans read only needed columns."""

import pytest

from orderlens import jobs

REPORTS = [
    "duplicate_customer_ids", "untrimmed_values", "value_domains", "preview_status_mappings", "preview_phone_cleaning",
    "preview_date_parsing", "orphan_orders", "orphan_products", "order_date_format_violations", "negative_price_products",
    "line_total_mismatches", "orders_with_invalid_items", "reconcile_order_totals", "silver_orders", "silver_customers",
    "silver_products", "silver_order_items", "silver_suppliers", "top_demand_cancelled_products", "product_cancellation_ranking",
    "late_threshold", "classify_deliveries", "cohort_behavior", "cohort_behavior_all_markets", "cohort_behavior_by_city",
    "customer_repeat_profile", "cohort_delay_profile", "monthly_market_trend", "supplier_fulfillment",
    "supplier_fulfillment_all_markets", "supplier_return_rates", "category_delay_profile", "customer_lifetime_orders", "supplier_delay_scorecard", "city_fulfillment_summary",
    "approx_delay_percentiles", "approx_monthly_active_customers", "stockout_frequency_top_sellers", "typed_orders",
    "constraint_violations", "missing_delivery_dates", "undated_cancellations", "bad_stock_products", "out_of_stock_products",
    "stockout_cancellations", "market_order_totals", "average_market_stock", "new_customer_count", "delay_by_shipping_method",
    "new_customer_cancellation_rate", "delay_buckets", "delay_histogram", "trimmed_delay_by_shipping_method",
    "repeat_rate_by_delay", "supplier_constraints_new_customers", "category_cancellation_summary",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_pairs_and_no_python(spark, small, name):
    plan = physical_plan(getattr(jobs, name)(spark, small))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_market_filter_reaches_the_scan(spark, small):
    plan = physical_plan(jobs.market_order_totals(spark, small))
    assert "PushedFilters" in plan or "DataFilters" in plan
    order_plan = physical_plan(jobs.supplier_fulfillment(spark, small))
    assert "shippingcity" in order_plan and "Port Harcourt" in order_plan


def test_scans_prune_columns(spark, small):
    plan = physical_plan(jobs.late_threshold(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("shippingaddress" not in line and "paymentmethod" not in line for line in scans)
