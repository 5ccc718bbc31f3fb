"""Reports, views, exports and streams follow their source, whatever its form."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import gold, refresh, typed_track
from orderlens.plans.publish import Publication
from orderlens.schemas import TYPED_KEYS
from orderlens.session import workspace
from orderlens.sources.csv_records import read_csv
from orderlens.sources.raw import read_raw, read_raw_csv
from orderlens.sources.typed import TYPED_PARSERS
from orderlens.streaming import orders as streams
from test_jobs import copy_source, scratch


def halve(source: str, table: str) -> None:
    """Keep the first half of a raw table."""
    path = os.path.join(source, f"{table}.parquet")
    rows = pq.read_table(path)
    pq.write_table(rows.slice(0, rows.num_rows // 2), path)


def test_reports_show_a_changed_source(spark, odd):
    source = copy_source(odd)
    before = jobs.city_fulfillment_summary(spark, source).collect(), jobs.market_order_totals(spark, source).collect()
    halve(source, "raw_orders")
    after = jobs.city_fulfillment_summary(spark, source).collect(), jobs.market_order_totals(spark, source).collect()
    assert before[0] != after[0] and before[1] != after[1]


def test_views_follow_every_later_load(spark, odd):
    source = copy_source(odd)
    silver_root = workspace(spark, source, "silver")
    jobs.publish_gold_views(spark, source)
    view = f"{gold.databases(silver_root)[1]}.customer_behavior_metrics_cohort_view"
    seen = [spark.table(view).collect()]
    halve(source, "raw_orders")
    refresh.load_silver(spark.newSession(), source, silver_root)
    seen.append(spark.table(view).collect())
    halve(source, "raw_orders")
    jobs.refresh_all(spark, source)
    seen.append(spark.table(view).collect())
    assert seen[0] != seen[1] and seen[1] != seen[2] and seen[0] != seen[2]


def test_export_takes_every_view_of_its_own_gold_database_and_survives_a_failure(spark, odd):
    source, target = copy_source(odd), scratch()
    silver_root = workspace(spark, source, "silver")
    jobs.publish_gold_views(spark, source)
    database = gold.databases(silver_root)[1]
    # Made up: a view by plain SQL with a line break inside a field, an empty one, a stored table and a temporary view.
    spark.sql(f"CREATE VIEW {database}.made_up_view AS SELECT * FROM VALUES ('a\\nb', 1), (' c,', 2), (NULL, 3) AS t(name, n)")
    spark.sql(f"CREATE VIEW {database}.empty_view AS SELECT 1 AS n WHERE false")
    spark.sql(f"CREATE TABLE {database}.stored USING parquet AS SELECT 1 AS n")
    spark.range(1).createOrReplaceTempView("made_up_temporary_view")
    other = copy_source(odd)
    jobs.publish_gold_views(spark, other)
    rows = {r.view_name: r for r in gold.export_gold_csv(spark, silver_root, target).collect()}
    assert set(rows) == {*gold.GOLD_VIEWS, "made_up_view", "empty_view"}
    assert (rows["made_up_view"].row_count, rows["empty_view"].row_count) == (3, 0)
    assert sorted(read_csv(spark, rows["made_up_view"].path, ("name", "n")).collect(), key=lambda r: r.n) == [("a\nb", "1"), (" c,", "2"), (None, "3")]
    good = Publication(spark, target).current_run()
    spark.sql(f"CREATE OR REPLACE VIEW {database}.made_up_view AS SELECT raise_error('broken on purpose') AS x")
    with pytest.raises(Exception):
        gold.export_gold_csv(spark, silver_root, target)
    assert Publication(spark, target).current_run() == good


def test_typed_track_without_rejected_rows_and_with_a_huge_line(spark, odd):
    source, target = scratch(), scratch()
    loaded = typed_track.loaded_typed(spark, odd)
    for table, (raw_name, _) in TYPED_PARSERS.items():
        key = TYPED_KEYS[table]
        rows = read_raw(spark, odd, raw_name).join(loaded[table].select(key), key, "left_semi").dropDuplicates()
        if table == "order_items":  # made-up prices, whose totals don't fit the column
            rows = rows.withColumns({"quantity": F.lit("2"), "unitpriceatpurchase_ngn": F.lit("60000000"), "totalitemprice_ngn": F.lit(None).cast("string")})
        rows.write.parquet(os.path.join(source, f"{raw_name}.parquet"))
    assert {r.rejected_rows for r in typed_track.load_typed_tables(spark, source, target).collect()} == {0}
    assert {r.repair: r.rows_changed for r in typed_track.repair_typed_tables(spark, target).collect()}["line_total_backfill"] == 0


def test_streams_read_a_table_stored_as_a_folder(spark, odd):
    landing = scratch()
    orders = read_raw(spark, odd, "raw_orders")
    orders.repartition(3).write.parquet(os.path.join(landing, "raw_orders.parquet"))
    target = scratch()
    streams.incremental_order_ingest(spark, landing, target, scratch())
    assert spark.read.parquet(target).count() == orders.count()


def test_csv_fields_may_hold_line_breaks(spark):
    path = os.path.join(scratch(), "raw_suppliers.csv")
    with open(path, "w") as out:  # made-up supplier
        out.write('supplierid,suppliername,country,region,contactemail,phone,yearsinbusiness,supplierrating\nS1,"Ade\nLtd",NG,,a@b.c,1,7,4\n')
    assert [r.suppliername for r in read_raw_csv(spark, path, "raw_suppliers").collect()] == ["Ade\nLtd"]
