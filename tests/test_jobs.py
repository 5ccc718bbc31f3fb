"""Jobs that publish tables: loads, gold views, CSV export, streams and the audit report."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import cleanse
from orderlens.plans import audit_report, gold, refresh, typed_track
from orderlens.plans.publish import Publication
from orderlens.schemas import RAW_TABLES
from orderlens.sources.raw import read_raw, read_raw_csv, write_csv
from orderlens.streaming import orders as streams


def scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlens-test-", dir="/tmp")


def copy_source(src: str) -> str:
    """A private copy of the raw tables, so a test can add or change files."""
    dst = scratch()
    for name in RAW_TABLES:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def test_load_silver_publishes_all_tables_with_one_time(spark, odd):
    target = scratch()
    counts = {r.table_name: r.row_count for r in refresh.load_silver(spark, odd, target).collect()}
    for table, (raw_name, build) in cleanse.SILVER_BUILDERS.items():
        assert counts[table] == build(read_raw(spark, odd, raw_name)).count()
    pub = Publication(spark, target)
    times = set()
    for table in counts:
        times |= {r[0] for r in pub.read(table).select("ingestion_time").distinct().collect()}
    assert len(times) == 1


def test_failed_silver_load_keeps_previous_publication(spark, odd):
    target = scratch()
    refresh.load_silver(spark, odd, target).collect()
    good = Publication(spark, target).current_run()
    broken = copy_source(odd)
    table = pq.read_table(os.path.join(broken, "raw_order_items.parquet")).to_pandas()
    table.loc[0, "quantity"] = "two"  # made-up unparseable quantity
    pq.write_table(pa.Table.from_pandas(table, preserve_index=False), os.path.join(broken, "raw_order_items.parquet"))
    with pytest.raises(Exception):
        refresh.load_silver(spark, broken, target)
    assert Publication(spark, target).current_run() == good


def test_load_bronze_types_and_counts(spark, odd):
    target = scratch()
    counts = {r.table_name: r.row_count for r in refresh.load_bronze(spark, odd, target).collect()}
    assert counts["order_items"] == read_raw(spark, odd, "raw_order_items").count()
    orders = Publication(spark, target).read("orders")
    assert "shippingtype" not in orders.columns and len(orders.columns) == 19
    assert dict(orders.dtypes)["totalamount_ngn"] == "decimal(18,4)"
    assert dict(Publication(spark, target).read("order_items").dtypes)["quantity"] == "int"
    again = {r.table_name: r.row_count for r in refresh.load_bronze(spark, odd, target).collect()}
    assert again == counts


@pytest.mark.parametrize("quantity", ["2.5", "2.0", "two", ""])
def test_bronze_refuses_quantities_that_are_not_whole(spark, odd, quantity):
    rows = read_raw(spark, odd, "raw_order_items").limit(3)
    assert refresh.bronze_table(rows.withColumn("quantity", F.lit(" -2 ")), "order_items").first().quantity == -2
    with pytest.raises(Exception):  # made-up quantity
        refresh.bronze_table(rows.withColumn("quantity", F.lit(quantity)), "order_items").collect()


def test_gold_views_equal_the_reports_and_their_export(spark, small):
    root = scratch()
    refresh.load_silver(spark, small, f"{root}/silver").collect()
    views = {r.view_name: r.row_count for r in gold.publish_gold_views(spark, f"{root}/silver").collect()}
    manifest = {r.view_name: (r.row_count, r.path) for r in gold.export_gold_csv(spark, f"{root}/silver", f"{root}/export").collect()}
    reports = {
        "top_demand_cancelled_products": jobs.top_demand_cancelled_products,
        "customer_behavior_metrics_cohort_view": jobs.cohort_behavior,
        "supplier_fulfillment_metrics_portharcourt_view": jobs.supplier_fulfillment,
    }
    assert set(views) == set(manifest) == set(reports)
    for name, report in reports.items():
        view, expected = spark.table(f"{gold.databases(f'{root}/silver')[1]}.{name}"), report(spark, small)
        assert view.dtypes == expected.dtypes
        assert view.exceptAll(expected).count() == 0 and expected.exceptAll(view).count() == 0
        back = spark.read.schema(view.schema).option("header", True).option("escape", '"').option("nullValue", "").csv(manifest[name][1])
        assert manifest[name][0] == views[name] == expected.count()
        assert back.exceptAll(view).count() == 0 and view.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_nulls_empty_text_commas_and_spaces(spark):
    # Made-up supplier rows with awkward text.
    rows = [("S1", 'Ade, "Big" Ltd', " padded ", None, "", "x", "7", "4")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in
                                               ("supplierid", "suppliername", "country", "region", "contactemail", "phone", "yearsinbusiness", "supplierrating")))
    path = os.path.join(scratch(), "suppliers")
    write_csv(df, path)
    back = read_raw_csv(spark, path, "raw_suppliers")
    assert back.collect() == df.collect()


def test_refresh_all_reports_every_stage(spark, small):
    out = jobs.refresh_all(spark, small).collect()
    stages = {r.stage for r in out}
    assert stages == {"bronze", "silver", "gold", "export"}
    silver = {r.object_name: r.row_count for r in out if r.stage == "silver"}
    assert silver["orders"] == read_raw(spark, small, "raw_orders").count()
    gold = {r.object_name: r.row_count for r in out if r.stage == "gold"}
    export = {r.object_name: r.row_count for r in out if r.stage == "export"}
    assert gold == export


def test_audit_report_counts_each_audit(spark, odd):
    target = scratch()
    report = {r.check_name: r.offending for r in audit_report.bronze_audit_report(spark, odd, target).collect()}
    frames = audit_report.audit_frames(spark, odd)
    assert set(report) == set(frames)
    for name, df in frames.items():
        assert report[name] == df.count(), name
        assert Publication(spark, target).read(name).count() == report[name]


def test_typed_report_run_saves_every_report(spark, small):
    target = scratch()
    out = {r.report_name: r.row_count for r in typed_track.typed_report_run(spark, small, target).collect()}
    assert len(out) == 15
    assert out["market_order_totals"] == 1
    assert out["delay_histogram"] == jobs.delay_histogram(spark, small).count()


def _landing_with_parts(spark, src: str, parts: int) -> tuple[str, list]:
    """Split raw orders into row-number ranges and return a landing folder and the slices."""
    landing = scratch()
    table = pq.read_table(os.path.join(src, "raw_orders.parquet"))
    step = (table.num_rows + parts - 1) // parts
    return landing, [table.slice(i * step, step) for i in range(parts)]


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, odd):
    landing, slices = _landing_with_parts(spark, odd, 3)
    target, checkpoint = scratch(), scratch()
    pq.write_table(slices[0], os.path.join(landing, "raw_orders_0.parquet"))
    streams.incremental_order_ingest(spark, landing, target, checkpoint)
    first = spark.read.parquet(target).count()
    assert first == slices[0].num_rows
    for i in (1, 2):
        pq.write_table(slices[i], os.path.join(landing, f"raw_orders_{i}.parquet"))
    streams.incremental_order_ingest(spark, landing, target, checkpoint)
    streams.incremental_order_ingest(spark, landing, target, checkpoint)
    streamed = spark.read.parquet(target).drop("ingestion_time")
    batch = cleanse.silver_orders(read_raw(spark, odd, "raw_orders")).drop("ingestion_time")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_city_daily_counts_survive_restart(spark, odd):
    landing, slices = _landing_with_parts(spark, odd, 2)
    target, checkpoint = scratch(), scratch()
    pq.write_table(slices[0], os.path.join(landing, "raw_orders_0.parquet"))
    streams.streaming_city_daily_orders(spark, landing, target, checkpoint)
    pq.write_table(slices[1], os.path.join(landing, "raw_orders_1.parquet"))
    streams.streaming_city_daily_orders(spark, landing, target, checkpoint)
    got = streams.current_city_daily_orders(spark, target)
    orders = cleanse.silver_orders(read_raw(spark, odd, "raw_orders"))
    expected = orders.groupBy("shippingcity", F.to_date("orderdate").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("orderstatus") == "CANCELLED").alias("cancelled_orders"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.agg(F.sum("orders")).first()[0] == orders.count()


def test_csv_extracts_load_like_parquet(spark, odd):
    csv_source = scratch()
    for name in RAW_TABLES:
        write_csv(read_raw(spark, odd, name), os.path.join(csv_source, f"{name}.csv"))
    for name in RAW_TABLES:
        back = read_raw(spark, csv_source, name, fmt="csv")
        original = read_raw(spark, odd, name)
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    from_csv = {r.table_name: r.row_count for r in refresh.load_silver(spark, csv_source, scratch(), fmt="csv").collect()}
    from_parquet = {r.table_name: r.row_count for r in refresh.load_silver(spark, odd, scratch()).collect()}
    assert from_csv == from_parquet
