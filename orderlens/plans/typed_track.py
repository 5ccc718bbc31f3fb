"""The second reporting track: load the typed tables, repair them, run the reports.

Loading checks each table's distinct rows against the rules and writes those
that pass.  Tables are written before their children, whose references
are checked against the written parents; tables that do not depend on each
other are written side by side.  Rejected rows go to a quarantine table with
their table and reason.  Repairs read the current typed publication
and publish the repaired tables as a new run, so repeating them changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import typed_reports as reports
from orderlens.operators import typed_tables
from orderlens.plans.publish import Publication, fingerprint, new_run_id, row_counts, run_concurrently
from orderlens.schemas import TYPED_TABLES
from orderlens.sources.raw import raw_path, read_raw
from orderlens.sources.typed import TYPED_PARSERS

QUARANTINE = "_rejected"


def parse_typed(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The five typed tables parsed from the raw extracts, before any rule."""
    return {table: parse(read_raw(spark, source, raw_name)) for table, (raw_name, parse) in TYPED_PARSERS.items()}


def loaded_typed(spark: SparkSession, source: str, tables: tuple[str, ...] = TYPED_TABLES) -> dict[str, DataFrame]:
    """The named typed tables and all that they refer to, loaded lazily without writing anything."""
    loaded: dict[str, DataFrame] = {}
    for table in typed_tables.with_parents(tables):
        raw_name, parse = TYPED_PARSERS[table]
        loaded[table] = typed_tables.loaded_rows(table, parse(read_raw(spark, source, raw_name)), loaded)
    return loaded


def repaired_typed(spark: SparkSession, source: str, tables: tuple[str, ...] = TYPED_TABLES) -> dict[str, DataFrame]:
    """Loaded and repaired typed tables, computed lazily without writing anything."""
    return typed_tables.repair(loaded_typed(spark, source, tables))


def load_typed_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the typed tables with their rules, parents first; quarantine rejects; count both.

    The rows are checked and written level by level (customers and suppliers,
    then orders and products, then lines), the tables of one level side by side.
    """
    pub = Publication(spark, target)
    run_id = new_run_id()
    made_from = source_fingerprint(spark, source)
    typed = parse_typed(spark, source)
    loaded: dict[str, DataFrame] = {}
    checked: dict[str, DataFrame] = {}

    def load(table: str) -> None:
        checked[table] = typed_tables.checked_rows(table, typed[table], loaded)
        typed_tables.passed(checked[table]).write.mode("overwrite").parquet(pub.run_path(run_id, table))

    for level in typed_tables.load_levels():
        run_concurrently({t: (lambda t=t: load(t)) for t in level})
        loaded.update({t: spark.read.parquet(pub.run_path(run_id, t)) for t in level})
    quarantine = pub.run_path(run_id, QUARANTINE)
    rejected = reduce(DataFrame.unionByName, [typed_tables.rejected(t, checked[t]) for t in TYPED_TABLES])
    rejected.write.mode("overwrite").partitionBy("table_name").parquet(quarantine)
    counts = row_counts(spark, {t: pub.run_path(run_id, t) for t in TYPED_TABLES}).withColumnRenamed("row_count", "loaded_rows")
    rejects = _quarantined(spark, quarantine).groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
    report = counts.join(rejects, "table_name", "left").select("table_name", "loaded_rows", F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))
    pub.commit(run_id, made_from)
    return report


def _quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows at ``path``; a run without any has left no file to take the columns from."""
    return spark.read.schema("reason string, row string, table_name string").parquet(path)


def source_fingerprint(spark: SparkSession, source: str) -> str:
    return fingerprint(spark, [raw_path(source, raw_name) for raw_name, _ in TYPED_PARSERS.values()])


def load_changed_source(spark: SparkSession, source: str, target: str) -> None:
    """Load the typed tables unless those under ``target`` come from the source as it is now."""
    if Publication(spark, target).current_source() != source_fingerprint(spark, source):
        load_typed_tables(spark, source, target)


def repair_typed_tables(spark: SparkSession, target: str) -> DataFrame:
    """Repair the current typed publication and publish the result; rows changed per repair.

    Tables that need no repair are left as they are, so a second run writes nothing.
    """
    pub = Publication(spark, target)
    current = pub.current_run()
    if current is None:
        raise FileNotFoundError(f"no typed tables loaded under {target}")
    loaded = {t: pub.read(t, current) for t in TYPED_TABLES}
    counts = typed_tables.repair_counts(loaded)
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    if not counts.where("rows_changed > 0").take(1):
        return counts
    made_from = pub.current_source()
    run_id = new_run_id()
    writes = {
        table: (lambda df=df, path=pub.run_path(run_id, table): df.write.mode("overwrite").parquet(path))
        for table, df in typed_tables.repair(loaded).items()
    }
    quarantine = _quarantined(spark, pub.run_path(current, QUARANTINE))
    writes[QUARANTINE] = lambda: quarantine.write.mode("overwrite").partitionBy("table_name").parquet(pub.run_path(run_id, QUARANTINE))
    run_concurrently(writes)
    pub.commit(run_id, made_from)
    return counts


REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "missing_delivery_dates": (reports.missing_delivery_dates, ("orders",)),
    "undated_cancellations": (reports.undated_cancellations, ("orders",)),
    "bad_stock_products": (reports.bad_stock_products, ("products",)),
    "out_of_stock_products": (reports.out_of_stock_products, ("products",)),
    "stockout_cancellations": (reports.stockout_cancellations, ("orders", "order_items", "products")),
    "market_order_totals": (reports.market_order_totals, ("orders",)),
    "average_market_stock": (reports.average_market_stock, ("orders", "order_items", "products")),
    "new_customer_count": (reports.new_customer_count, ("customers",)),
    "delay_by_shipping_method": (reports.delay_by_shipping_method, ("orders",)),
    "new_customer_cancellation_rate": (reports.new_customer_cancellation_rate, ("orders", "customers")),
    "delay_buckets": (reports.delay_buckets, ("orders", "customers")),
    "delay_histogram": (reports.delay_histogram, ("orders",)),
    "trimmed_delay_by_shipping_method": (reports.trimmed_delay_by_shipping_method, ("orders",)),
    "repeat_rate_by_delay": (reports.repeat_rate_by_delay, ("orders", "customers")),
    "supplier_constraints_new_customers": (reports.supplier_constraints_new_customers, ("supplier", "products", "order_items", "orders", "customers")),
}
"""Every typed report with the loaded and repaired tables it reads, in the order of its arguments."""


def typed_report(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One report with its defaults, computed from the raw extracts; only the tables behind it are loaded."""
    report, tables = REPORTS[name]
    typed = repaired_typed(spark, source, tables)
    return report(*[typed[table] for table in tables])


def typed_report_frames(typed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every report with its defaults, over loaded and repaired tables."""
    return {name: report(*[typed[table] for table in tables]) for name, (report, tables) in REPORTS.items()}


def typed_report_run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load, repair, then run and save every report under its name; rows per report.

    A failure while loading or repairing raises before any report runs.
    """
    root = target.rstrip("/")
    load_typed_tables(spark, source, f"{root}/typed").collect()
    repair_typed_tables(spark, f"{root}/typed")
    typed = Publication(spark, f"{root}/typed")
    run_id = typed.current_run()
    tables = {t: typed.read(t, run_id) for t in TYPED_TABLES}
    out = Publication(spark, f"{root}/reports")
    report_run = new_run_id()
    frames = typed_report_frames(tables)
    paths = {name: out.run_path(report_run, name) for name in frames}
    run_concurrently({name: (lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path)) for name, df in frames.items()})
    out.commit(report_run)
    return row_counts(spark, paths, "report_name")
