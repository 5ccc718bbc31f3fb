"""The typed track (parsing, loading, repairs and reports) equals its DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import typed_reports, typed_tables
from orderlens.plans import typed_track
from orderlens.sources import typed

from sql_compare import assert_same
from test_fresh_sources import halve
from test_jobs import copy_source

PARSED = {
    "typed_customers": typed.TYPED_CUSTOMERS_SQL,
    "typed_orders": typed.TYPED_ORDERS_SQL,
    "typed_suppliers": typed.TYPED_SUPPLIERS_SQL,
    "typed_products": typed.TYPED_PRODUCTS_SQL,
    "typed_order_items": typed.TYPED_ORDER_ITEMS_SQL,
}

REPORTS = {
    "constraint_violations": typed_tables.CONSTRAINT_VIOLATIONS_SQL,
    "missing_delivery_dates": typed_reports.MISSING_DELIVERY_DATES_SQL,
    "undated_cancellations": typed_reports.UNDATED_CANCELLATIONS_SQL,
    "bad_stock_products": typed_reports.BAD_STOCK_PRODUCTS_SQL,
    "out_of_stock_products": typed_reports.OUT_OF_STOCK_PRODUCTS_SQL,
    "stockout_cancellations": typed_reports.STOCKOUT_CANCELLATIONS_SQL,
    "market_order_totals": typed_reports.MARKET_ORDER_TOTALS_SQL,
    "average_market_stock": typed_reports.AVERAGE_MARKET_STOCK_SQL,
    "new_customer_count": typed_reports.NEW_CUSTOMER_COUNT_SQL,
    "delay_by_shipping_method": typed_reports.DELAY_BY_SHIPPING_METHOD_SQL,
    "trimmed_delay_by_shipping_method": typed_reports.TRIMMED_DELAY_BY_SHIPPING_METHOD_SQL,
    "new_customer_cancellation_rate": typed_reports.NEW_CUSTOMER_CANCELLATION_RATE_SQL,
    "delay_buckets": typed_reports.DELAY_BUCKETS_SQL,
    "delay_histogram": typed_reports.DELAY_HISTOGRAM_SQL,
    "repeat_rate_by_delay": typed_reports.REPEAT_RATE_BY_DELAY_SQL,
    "supplier_constraints_new_customers": typed_reports.SUPPLIER_CONSTRAINTS_NEW_CUSTOMERS_SQL,
    "category_cancellation_summary": typed_reports.CATEGORY_CANCELLATION_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(PARSED))
def test_typed_parse_matches_sql(spark, odd, name):
    assert assert_same(getattr(jobs, name)(spark, odd), PARSED[name], odd) > 0


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_typed_report_matches_sql_on_sample(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), REPORTS[name], small)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_typed_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), REPORTS[name], odd)


def test_load_counts_match_sql(spark, odd):
    assert_same(jobs.load_typed_tables(spark, odd), typed_tables.LOAD_TYPED_TABLES_SQL, odd)


def test_first_repair_counts_match_sql_and_second_changes_nothing(spark, odd):
    jobs.load_typed_tables(spark, odd).collect()
    assert_same(jobs.repair_typed_tables(spark, odd), typed_tables.REPAIR_TYPED_TABLES_SQL, odd)
    again = {r["repair"]: r["rows_changed"] for r in jobs.repair_typed_tables(spark, odd).collect()}
    assert again == {"line_total_backfill": 0, "rating_default": 0, "category_trim": 0, "category_merge": 0}


@pytest.mark.parametrize("name", ["supplier_constraints_new_customers", "delay_histogram", "average_market_stock"])
def test_lazy_typed_reports_match_sql(spark, odd, name):
    frames = typed_track.typed_report_frames(typed_track.repaired_typed(spark, odd))
    assert_same(frames[name], REPORTS[name], odd)


def test_a_changed_source_is_loaded_again_before_the_repair(spark, odd):
    source = copy_source(odd)
    first = {r.repair: r.rows_changed for r in jobs.repair_typed_tables(spark, source).collect()}
    assert first["line_total_backfill"] > 0
    assert not any(r.rows_changed for r in jobs.repair_typed_tables(spark, source).collect())
    halve(source, "raw_order_items")
    again = {r.repair: r.rows_changed for r in jobs.repair_typed_tables(spark, source).collect()}
    assert 0 < again["line_total_backfill"] < first["line_total_backfill"]


def test_rows_that_differ_only_in_where_a_null_stands_are_two_versions(spark):
    rows = spark.createDataFrame([("c", "x", None), ("c", None, "x"), ("d", "x", "x"), ("d", "x", "x"), (None, "x", "x")], "customerid string, city string, customersegment string")
    assert typed_tables.loaded_rows("customers", rows, {}).collect() == [("d", "x", "x")]


def _lines_and_parents(spark):
    """Made-up order lines, one or two for each load rule, with their orders and products."""
    lines = [("I1", "O1", "P1", 1), ("I1", "O1", "P1", 1), ("I2", "O1", "P1", 1), ("I2", "O2", "P1", 1), ("I3", "O9", "P1", 1),
             ("I4", "O1", "P9", 1), ("I5", "O1", None, 1), (None, "O1", "P1", 1), (None, "O1", "P1", 1)]
    rows = spark.createDataFrame(lines, "orderitemid string, orderid string, productid string, quantity int")
    rows = rows.withColumn("unitpriceatpurchase_ngn", F.lit(2).cast("decimal(10,2)"))
    return rows, {"orders": spark.createDataFrame([("O1",), ("O2",)], "orderid string"), "products": spark.createDataFrame([("P1",)], "productid string")}


def test_checked_rows_name_the_failed_rule_and_pass_the_loaded_rows(spark):
    rows, parents = _lines_and_parents(spark)
    checked = typed_tables.checked_rows("order_items", rows, parents)
    reference = "reference:orderid,productid"
    assert sorted((r.orderitemid or "", r.reason or "") for r in checked.collect()) == [
        ("", "key_null"), ("I1", ""), ("I2", "key_repeat"), ("I2", "key_repeat"), ("I3", reference), ("I4", reference), ("I5", "not_null:productid")]
    assert typed_tables.passed(checked).collect() == typed_tables.loaded_rows("order_items", rows, parents).collect()


def test_checking_rows_shuffles_them_once_by_key(spark):
    checked = typed_tables.checked_rows("order_items", *_lines_and_parents(spark))
    plan = checked._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(orderitemid#" in line]
    assert len(moved) == 1 and "REPARTITION_BY_COL" in moved[0], plan


@pytest.fixture
def no_small_tables(spark):
    """Spark takes every table for a large one, and broadcasts none by itself."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_lines_are_not_shuffled_to_a_large_parent(spark, no_small_tables):
    plan = _plan(typed_tables.checked_rows("order_items", *_lines_and_parents(spark)))
    assert "Exchange hashpartitioning(orderid#" not in plan and "Exchange hashpartitioning(productid#" not in plan, plan


def test_many_failing_keys_are_joined_by_a_shuffle_with_the_same_result(spark, no_small_tables, monkeypatch):
    few = typed_tables.checked_rows("order_items", *_lines_and_parents(spark)).collect()
    monkeypatch.setattr(typed_tables, "BROADCAST_KEYS", 0)
    many = typed_tables.checked_rows("order_items", *_lines_and_parents(spark))
    assert "Exchange hashpartitioning(orderid#" in _plan(many)
    assert sorted(map(str, many.collect())) == sorted(map(str, few))
