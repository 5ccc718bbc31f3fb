"""Loading the raw extracts from the CSV files they are delivered as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.publish import Publication, new_run_id, run_concurrently
from orderlens.schemas import ENTITY_OF_RAW, RAW_TABLES
from orderlens.sources.raw import read_raw


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, empty values, values with a line feed, and characters in all.  Reads the table once."""

    def measures(name: str) -> list:
        value = F.col(name)
        return [
            F.count_if(value.isNull()).alias("null_fields"),
            F.count_if(value == "").alias("empty_fields"),
            F.count_if(value.contains("\n")).alias("multiline_fields"),
            F.coalesce(F.sum(F.length(value)), F.lit(0)).cast("long").alias("characters"),
        ]

    counted = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.struct(F.lit(c).alias("column_name"), *measures(c)).alias(c) for c in df.columns])
    rows = counted.select("row_count", F.explode(F.array(*df.columns)).alias("c"))
    return rows.select(F.lit(table_name).alias("table_name"), "c.column_name", "row_count", "c.null_fields", "c.empty_fields", "c.multiline_fields", "c.characters")


def load_csv_extracts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the five text tables under ``target`` by the CSV extracts in ``source``; a profile of every loaded column.

    The tables are published together once all are written, so a malformed record leaves the last good load in place.
    """
    pub = Publication(spark, target)
    run_id = new_run_id()
    paths = {raw: pub.run_path(run_id, ENTITY_OF_RAW[raw]) for raw in RAW_TABLES}
    run_concurrently({raw: (lambda raw=raw, path=path: read_raw(spark, source, raw, "csv").write.parquet(path)) for raw, path in paths.items()})
    pub.commit(run_id)
    profiles = [column_profile(spark.read.parquet(path), ENTITY_OF_RAW[raw]) for raw, path in paths.items()]
    out = profiles[0]
    for profile in profiles[1:]:
        out = out.unionByName(profile)
    return out
