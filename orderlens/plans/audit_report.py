"""All raw-data audits in one job, each audit's rows saved under its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import audits, cleanse
from orderlens.plans.publish import Publication, new_run_id, row_counts, run_concurrently
from orderlens.sources.raw import read_raw

UNTRIMMED_COLUMNS = (
    ("raw_customers", "customers", "address"),
    ("raw_orders", "orders", "shippingmethod"),
    ("raw_orders", "orders", "paymentmethod"),
    ("raw_orders", "orders", "shippingstate"),
    ("raw_suppliers", "suppliers", "region"),
    ("raw_products", "products", "category"),
)
"""Raw columns that cleansing trims or matches on: (raw extract, table name, column)."""


def audit_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Every raw-data audit over one source, by name."""
    raw = {name: read_raw(spark, source, name) for name in ("raw_customers", "raw_orders", "raw_suppliers", "raw_products", "raw_order_items")}
    silver_customers = cleanse.silver_customers(raw["raw_customers"])
    silver_orders = cleanse.silver_orders(raw["raw_orders"])
    return {
        "duplicate_customer_ids": audits.duplicate_keys(raw["raw_customers"], "customerid"),
        "duplicate_order_ids": audits.duplicate_keys(raw["raw_orders"], "orderid"),
        "duplicate_supplier_emails": audits.duplicate_keys(raw["raw_suppliers"], "contactemail"),
        "duplicate_product_ids": audits.duplicate_keys(raw["raw_products"], "productid"),
        "untrimmed_values": audits.untrimmed_values([(raw[r], t, c) for r, t, c in UNTRIMMED_COLUMNS]),
        "orphan_orders": audits.orphan_orders(raw["raw_orders"], silver_customers),
        "orphan_products": audits.orphan_products(raw["raw_products"], raw["raw_suppliers"]),
        "order_date_format_violations": audits.order_date_format_violations(raw["raw_orders"]),
        "slash_launch_dates": audits.slash_launch_dates(raw["raw_products"]),
        "negative_price_products": audits.negative_price_products(raw["raw_products"]),
        "invalid_quantity_items": audits.invalid_quantity_items(raw["raw_order_items"]),
        "line_total_mismatches": audits.line_total_mismatches(raw["raw_order_items"]),
        "empty_completed_returns": audits.empty_completed_returns(raw["raw_order_items"]),
        "orders_with_invalid_items": audits.orders_with_invalid_items(silver_orders, raw["raw_order_items"]),
    }


def bronze_audit_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run every audit, save its offending rows under its name, and count them."""
    pub = Publication(spark, target)
    run_id = new_run_id()
    frames = audit_frames(spark, source)
    paths = {name: pub.run_path(run_id, name) for name in frames}
    run_concurrently({name: (lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path)) for name, df in frames.items()})
    pub.commit(run_id)
    return row_counts(spark, paths, "check_name").withColumnRenamed("row_count", "offending")
