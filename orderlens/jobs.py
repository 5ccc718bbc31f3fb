"""Every report and job bound to a source folder of raw extracts.

Each function takes ``(spark, source)``, where ``source`` is a folder with
``raw_customers.parquet``, ``raw_orders.parquet``, ``raw_order_items.parquet``,
``raw_products.parquet`` and ``raw_suppliers.parquet``, and returns a
DataFrame.  Jobs that publish tables (loads, exports, streams) write under
the session's shared folder (``spark.checkpoint.dir``) in a sub-folder
derived from the source, and return their count reports.  Audits and reports
read the raw extracts that they name and cleanse them on the way, a narrow projection
without a shuffle, so they always show the source as it is.  To cleanse once for many
reports, use the jobs that load tables first (``refresh_all``, ``typed_report_run``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import audits, cleanse, customers, delivery, products, retention, stock, suppliers, tracks, trends, typed_reports
from orderlens.operators import typed_tables as typed_rules
from orderlens.plans import audit_report, extracts, gold, refresh, typed_track
from orderlens.session import workspace
from orderlens.sources.raw import read_raw, read_stock_snapshots
from orderlens.sources.typed import TYPED_PARSERS
from orderlens.streaming import orders as order_streams


def _raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_raw(spark, source, name)


def _silver(spark: SparkSession, source: str, table: str) -> DataFrame:
    raw_name, build = cleanse.SILVER_BUILDERS[table]
    return build(read_raw(spark, source, raw_name))


def _loaded_silver(spark: SparkSession, source: str) -> str:
    """Publish the silver tables of ``source`` as it is now; the publication's folder."""
    silver_root = workspace(spark, source, "silver")
    refresh.load_silver(spark, source, silver_root)
    return silver_root


def _silver_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    """Silver tables of ``source`` for the gold reports, cleansed from the raw extracts."""
    return [_silver(spark, source, table) for table in tables]


def _typed(spark: SparkSession, source: str, table: str) -> DataFrame:
    raw_name, parse = TYPED_PARSERS[table]
    return parse(read_raw(spark, source, raw_name))


# Raw-data audits -----------------------------------------------------------------


def duplicate_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    return audits.duplicate_keys(_raw(spark, source, "raw_customers"), "customerid")


def duplicate_order_ids(spark: SparkSession, source: str) -> DataFrame:
    return audits.duplicate_keys(_raw(spark, source, "raw_orders"), "orderid")


def duplicate_supplier_emails(spark: SparkSession, source: str) -> DataFrame:
    return audits.duplicate_keys(_raw(spark, source, "raw_suppliers"), "contactemail")


def duplicate_product_ids(spark: SparkSession, source: str) -> DataFrame:
    return audits.duplicate_keys(_raw(spark, source, "raw_products"), "productid")


def untrimmed_values(spark: SparkSession, source: str) -> DataFrame:
    return audits.untrimmed_values([(_raw(spark, source, r), t, c) for r, t, c in audit_report.UNTRIMMED_COLUMNS])


def value_domains(spark: SparkSession, source: str) -> DataFrame:
    return audits.value_domains(
        [
            (_raw(spark, source, "raw_customers"), "customers.customersegment"),
            (_raw(spark, source, "raw_orders"), "orders.orderstatus"),
            (_raw(spark, source, "raw_products"), "products.productstatus"),
            (_raw(spark, source, "raw_order_items"), "order_items.returnstatus"),
        ]
    )


def preview_status_mappings(spark: SparkSession, source: str) -> DataFrame:
    return audits.preview_status_mappings(_raw(spark, source, "raw_customers"), _raw(spark, source, "raw_orders"))


def preview_phone_cleaning(spark: SparkSession, source: str) -> DataFrame:
    return audits.preview_phone_cleaning(_raw(spark, source, "raw_customers"), _raw(spark, source, "raw_suppliers"))


def preview_date_parsing(spark: SparkSession, source: str) -> DataFrame:
    return audits.preview_date_parsing(_raw(spark, source, "raw_orders"))


def orphan_orders(spark: SparkSession, source: str) -> DataFrame:
    return audits.orphan_orders(_raw(spark, source, "raw_orders"), *_silver_tables(spark, source, "customers"))


def orphan_products(spark: SparkSession, source: str) -> DataFrame:
    return audits.orphan_products(_raw(spark, source, "raw_products"), _raw(spark, source, "raw_suppliers"))


def order_date_format_violations(spark: SparkSession, source: str) -> DataFrame:
    return audits.order_date_format_violations(_raw(spark, source, "raw_orders"))


def slash_launch_dates(spark: SparkSession, source: str) -> DataFrame:
    return audits.slash_launch_dates(_raw(spark, source, "raw_products"))


def negative_price_products(spark: SparkSession, source: str) -> DataFrame:
    return audits.negative_price_products(_raw(spark, source, "raw_products"))


def invalid_quantity_items(spark: SparkSession, source: str) -> DataFrame:
    return audits.invalid_quantity_items(_raw(spark, source, "raw_order_items"))


def line_total_mismatches(spark: SparkSession, source: str) -> DataFrame:
    return audits.line_total_mismatches(_raw(spark, source, "raw_order_items"))


def orders_with_invalid_items(spark: SparkSession, source: str) -> DataFrame:
    return audits.orders_with_invalid_items(*_silver_tables(spark, source, "orders"), _raw(spark, source, "raw_order_items"))


def empty_completed_returns(spark: SparkSession, source: str) -> DataFrame:
    return audits.empty_completed_returns(_raw(spark, source, "raw_order_items"))


def reconcile_order_totals(spark: SparkSession, source: str) -> DataFrame:
    return audits.reconcile_order_totals(*_silver_tables(spark, source, "orders", "order_items"))


def bronze_audit_report(spark: SparkSession, source: str) -> DataFrame:
    return audit_report.bronze_audit_report(spark, source, workspace(spark, source, "audits"))


# Silver tables and the full refresh ----------------------------------------------


def silver_customers(spark: SparkSession, source: str) -> DataFrame:
    return _silver(spark, source, "customers")


def silver_orders(spark: SparkSession, source: str) -> DataFrame:
    return _silver(spark, source, "orders")


def silver_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return _silver(spark, source, "suppliers")


def silver_products(spark: SparkSession, source: str) -> DataFrame:
    return _silver(spark, source, "products")


def silver_order_items(spark: SparkSession, source: str) -> DataFrame:
    return _silver(spark, source, "order_items")


def load_csv_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Load the raw extracts from ``raw_customers.csv`` and so on, files or folders of part files, and profile every column."""
    return extracts.load_csv_extracts(spark, source, workspace(spark, source, "extracts"))


def load_bronze(spark: SparkSession, source: str) -> DataFrame:
    return refresh.load_bronze(spark, source, workspace(spark, source, "bronze"))


def load_silver(spark: SparkSession, source: str) -> DataFrame:
    return refresh.load_silver(spark, source, workspace(spark, source, "silver"))


def publish_gold_views(spark: SparkSession, source: str) -> DataFrame:
    """Load the silver tables of ``source`` and create the gold views over them."""
    return gold.publish_gold_views(spark, _loaded_silver(spark, source))


def export_gold_csv(spark: SparkSession, source: str) -> DataFrame:
    """Load the silver tables of ``source``, create the gold views over them and export all views of its gold database as CSV."""
    silver_root = _loaded_silver(spark, source)
    gold.publish_gold_views(spark, silver_root)
    return gold.export_gold_csv(spark, silver_root, workspace(spark, source, "export"))


def refresh_all(spark: SparkSession, source: str) -> DataFrame:
    return refresh.refresh_all(spark, source, workspace(spark, source))


# Gold reports over the silver tables ----------------------------------------------


def top_demand_cancelled_products(spark: SparkSession, source: str) -> DataFrame:
    return products.top_demand_cancelled_products(*_silver_tables(spark, source, "orders", "order_items", "products"))


def product_cancellation_ranking(spark: SparkSession, source: str) -> DataFrame:
    return products.product_cancellation_ranking(*_silver_tables(spark, source, "orders", "order_items", "products"))


def late_threshold(spark: SparkSession, source: str) -> DataFrame:
    return customers.late_threshold(*_silver_tables(spark, source, "orders"))


def classify_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return customers.classify_deliveries(*_silver_tables(spark, source, "orders", "customers"))


def cohort_behavior(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_behavior(*_silver_tables(spark, source, "orders", "customers"))


def cohort_behavior_all_markets(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_behavior_all_markets(*_silver_tables(spark, source, "orders", "customers"))


def cohort_behavior_by_city(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_behavior_by_city(*_silver_tables(spark, source, "orders", "customers"))


def customer_repeat_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_repeat_profile(*_silver_tables(spark, source, "orders", "customers"))


def cohort_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_delay_profile(*_silver_tables(spark, source, "orders", "customers"))


def customer_lifetime_orders(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_lifetime_orders(*_silver_tables(spark, source, "orders", "customers"))


def monthly_market_trend(spark: SparkSession, source: str) -> DataFrame:
    return customers.monthly_market_trend(*_silver_tables(spark, source, "orders", "customers"))


def supplier_fulfillment(spark: SparkSession, source: str) -> DataFrame:
    return suppliers.supplier_fulfillment(*_silver_tables(spark, source, "orders", "order_items", "products", "suppliers"))


def supplier_fulfillment_all_markets(spark: SparkSession, source: str) -> DataFrame:
    return suppliers.supplier_fulfillment_all_markets(*_silver_tables(spark, source, "orders", "order_items", "products", "suppliers"))


def supplier_return_rates(spark: SparkSession, source: str) -> DataFrame:
    return suppliers.supplier_return_rates(*_silver_tables(spark, source, "orders", "order_items", "products", "suppliers"))


def supplier_delay_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return delivery.supplier_delay_scorecard(*_silver_tables(spark, source, "orders", "order_items", "products", "suppliers"))


def category_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    return delivery.category_delay_profile(*_silver_tables(spark, source, "orders", "order_items", "products"))


def city_fulfillment_summary(spark: SparkSession, source: str) -> DataFrame:
    return delivery.city_fulfillment_summary(*_silver_tables(spark, source, "orders"))


def approx_delay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return delivery.approx_delay_percentiles(*_silver_tables(spark, source, "orders"))


def approx_monthly_active_customers(spark: SparkSession, source: str) -> DataFrame:
    return delivery.approx_monthly_active_customers(*_silver_tables(spark, source, "orders"))


def stockout_frequency_top_sellers(spark: SparkSession, source: str) -> DataFrame:
    return trends.stockout_frequency_top_sellers(*_silver_tables(spark, source, "orders", "order_items", "products"))


def carrier_delay_by_city(spark: SparkSession, source: str) -> DataFrame:
    return delivery.carrier_delay_by_city(*_silver_tables(spark, source, "orders"))


def cancellations_by_stock_at_order(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver_tables(spark, source, "orders", "order_items")
    return stock.cancellations_by_stock_at_order(*silver, _raw(spark, source, "raw_products"), read_stock_snapshots(spark, source))


def first_order_retention(spark: SparkSession, source: str) -> DataFrame:
    return retention.first_order_retention(*_silver_tables(spark, source, "orders", "customers"))


def track_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    silver = {table: _silver(spark, source, table) for table in ("customers", "orders", "products", "order_items")}
    return tracks.track_reconciliation(silver, typed_track.repaired_typed(spark, source))


# The typed track ------------------------------------------------------------------


def typed_customers(spark: SparkSession, source: str) -> DataFrame:
    return _typed(spark, source, "customers")


def typed_orders(spark: SparkSession, source: str) -> DataFrame:
    return _typed(spark, source, "orders")


def typed_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return _typed(spark, source, "supplier")


def typed_products(spark: SparkSession, source: str) -> DataFrame:
    return _typed(spark, source, "products")


def typed_order_items(spark: SparkSession, source: str) -> DataFrame:
    return _typed(spark, source, "order_items")


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    return typed_rules.constraint_violations(typed_track.parse_typed(spark, source))


def load_typed_tables(spark: SparkSession, source: str) -> DataFrame:
    return typed_track.load_typed_tables(spark, source, workspace(spark, source, "typed"))


def repair_typed_tables(spark: SparkSession, source: str) -> DataFrame:
    """Repair the typed tables loaded from ``source``, which are loaded first if they are missing or ``source`` has changed."""
    root = workspace(spark, source, "typed")
    typed_track.load_changed_source(spark, source, root)
    return typed_track.repair_typed_tables(spark, root)


def typed_report_run(spark: SparkSession, source: str) -> DataFrame:
    return typed_track.typed_report_run(spark, source, workspace(spark, source, "typed_reports"))


def _typed_report(spark: SparkSession, source: str, name: str) -> DataFrame:
    return typed_track.typed_report(spark, source, name)


def missing_delivery_dates(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "missing_delivery_dates")


def undated_cancellations(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "undated_cancellations")


def bad_stock_products(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "bad_stock_products")


def out_of_stock_products(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "out_of_stock_products")


def stockout_cancellations(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "stockout_cancellations")


def market_order_totals(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "market_order_totals")


def average_market_stock(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "average_market_stock")


def new_customer_count(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "new_customer_count")


def delay_by_shipping_method(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "delay_by_shipping_method")


def new_customer_cancellation_rate(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "new_customer_cancellation_rate")


def delay_buckets(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "delay_buckets")


def delay_histogram(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "delay_histogram")


def trimmed_delay_by_shipping_method(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "trimmed_delay_by_shipping_method")


def repeat_rate_by_delay(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "repeat_rate_by_delay")


def supplier_constraints_new_customers(spark: SparkSession, source: str) -> DataFrame:
    return _typed_report(spark, source, "supplier_constraints_new_customers")


def category_cancellation_summary(spark: SparkSession, source: str) -> DataFrame:
    t = typed_track.repaired_typed(spark, source, ("orders", "order_items", "products"))
    return typed_reports.category_cancellation_summary(t["orders"], t["order_items"], t["products"])


# Streams --------------------------------------------------------------------------


def incremental_order_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream the raw order files of ``source`` into a silver order table and read it back."""
    target = workspace(spark, source, "stream", "silver_orders")
    order_streams.incremental_order_ingest(spark, source, target, workspace(spark, source, "stream", "silver_orders_checkpoint"))
    return spark.read.parquet(target)


def streaming_city_daily_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stream the raw order files of ``source`` into running per-city, per-day counts."""
    target = workspace(spark, source, "stream", "city_daily")
    order_streams.streaming_city_daily_orders(spark, source, target, workspace(spark, source, "stream", "city_daily_checkpoint"))
    return order_streams.current_city_daily_orders(spark, target)
