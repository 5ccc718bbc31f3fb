"""The full refresh: bronze load, silver load, gold views and CSV export.

Each stage publishes through :class:`~orderlens.plans.publish.Publication`,
so a failed stage leaves the previous publication readable, and the next
stage starts only after the previous one has committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import parse_decimal, parse_int
from orderlens.operators import cleanse
from orderlens.plans.gold import export_gold_csv, point_to_current_run, publish_gold_views
from orderlens.plans.publish import Publication, new_run_id, row_counts, run_concurrently
from orderlens.schemas import BRONZE_COLUMNS, BRONZE_TYPES, ENTITY_OF_RAW, RAW_TABLES
from orderlens.sources.raw import read_raw


def _writer(df: DataFrame, path: str):
    return lambda: df.write.mode("overwrite").parquet(path)


def bronze_table(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows in the fixed bronze schema; unparseable numeric text fails the job."""
    cols = []
    for name in BRONZE_COLUMNS[entity]:
        target = BRONZE_TYPES[entity].get(name)
        if target is None:
            cols.append(F.col(name))
            continue
        parse = parse_int if target.typeName() == "integer" else parse_decimal
        cols.append(parse(F.col(name), "raise", f"{entity}.{name}").cast(target).alias(name))
    return raw.select(*cols)


def load_bronze(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the five bronze tables from the raw extracts; one row count per table.

    ``fmt='csv'`` reads headed CSV extracts by position instead of Parquet.
    """
    pub = Publication(spark, target)
    run_id = new_run_id()
    paths, writes = {}, {}
    for raw_name in RAW_TABLES:
        entity = ENTITY_OF_RAW[raw_name]
        paths[entity] = pub.run_path(run_id, entity)
        df = bronze_table(read_raw(spark, source, raw_name, fmt), entity)
        writes[entity] = _writer(df, paths[entity])
    run_concurrently(writes)
    pub.commit(run_id)
    return row_counts(spark, paths)


SILVER_ORDER = ("customers", "orders", "suppliers", "products", "order_items")


def load_silver(
    spark: SparkSession, source: str, target: str, run_ts: dt.datetime | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Rebuild all five silver tables with one ingestion time and publish them together."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pub = Publication(spark, target)
    run_id = new_run_id()
    paths, writes = {}, {}
    for table in SILVER_ORDER:
        raw_name, build = cleanse.SILVER_BUILDERS[table]
        paths[table] = pub.run_path(run_id, table)
        writes[table] = _writer(build(read_raw(spark, source, raw_name, fmt), run_ts), paths[table])
    run_concurrently(writes)
    pub.commit(run_id)
    point_to_current_run(spark, pub.root)
    return row_counts(spark, paths)


def refresh_all(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Bronze load, silver load, gold publication and CSV export, in order; row counts per stage.

    Each stage's counts are taken before the next stage starts, and an
    exception in any stage stops the run with earlier publications intact.
    """
    root = target.rstrip("/")
    reports = []
    stages = (
        ("bronze", lambda: load_bronze(spark, source, f"{root}/bronze", fmt)),
        ("silver", lambda: load_silver(spark, source, f"{root}/silver", fmt=fmt)),
        ("gold", lambda: publish_gold_views(spark, f"{root}/silver")),
        ("export", lambda: export_gold_csv(spark, f"{root}/silver", f"{root}/export").drop("path")),
    )
    for stage, run in stages:
        report = run()
        name = "table_name" if "table_name" in report.columns else "view_name"
        rows = report.select(F.lit(stage).alias("stage"), F.col(name).alias("object_name"), "row_count")
        reports.append(spark.createDataFrame(rows.collect(), rows.schema))
    out = reports[0]
    for frame in reports[1:]:
        out = out.unionByName(frame)
    return out
