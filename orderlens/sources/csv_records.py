"""Reading CSV files whose quoted fields hold line breaks, with many tasks to a file.

A line break ends a record only outside quotes, which depends on all quotes before it.  Spark splits a file into
blocks of lines; a first pass counts each block's lines with an odd number of quotes, and a running sum over the blocks
says whether a block starts inside a field.  From there every block finds its own records, and only
lines of records with line breaks are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+),'
"""A quoted or bare field with the comma after it"""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (quotes % 2).alias("odd"),
        "value",
    )


def _is_header(record: Column, columns: tuple[str, ...]) -> Column:
    return F.regexp_replace(record, '^﻿|["\r]', "") == ",".join(columns)


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Whole records as ``value``; lines of a record with line breaks are those between two odd ones."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = blocks.select("file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before_block"))
    above = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.join(started, ["file", "block"]).withColumn("before", F.col("before_block") + F.coalesce(F.sum("odd").over(above), F.lit(0)))
    single = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where(~single).groupBy("file", F.expr("before div 2")).agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    return placed.where(single).select("value").unionByName(joined.select("value"))


def read_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """All records of a headed CSV file, or folder of such files, as text columns.

    A bare empty field is NULL and a quoted one is ``''``.  Quotes inside quoted fields are doubled; everything else is kept as it is, but for
    a CR before the line break that ends a record.  Blank lines between records are skipped.  A file without this header, or one that ends inside a quoted
    field, is refused at once; a record with too few or too many fields, or with a quote inside a bare field, fails the job that reads it.
    """
    lines = _lines(spark, path)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"), F.count_if(_is_header(F.col("value"), columns)).alias("headers"))
    files = blocks.groupBy("file").agg(F.sum("odd").alias("odd"), F.sum("headers").alias("headers"))
    seen = files.agg(
        F.sum("odd").alias("odd"), F.min(F.when(F.col("odd") % 2 == 1, F.col("file"))).alias("open"), F.min(F.when(F.col("headers") == 0, F.col("file"))).alias("bare")
    ).first()
    if seen["bare"]:
        raise ValueError(f"{seen['bare']} has no header {','.join(columns)}")
    if seen["open"]:
        raise ValueError(f"{seen['open']} ends inside a quoted field")
    records = _records(lines, blocks) if seen["odd"] else lines.select("value")
    kept = records.select(F.regexp_replace("value", "\r\\z", "").alias("record")).where((F.col("record") != "") & ~_is_header(F.col("record"), columns))
    closed = F.concat("record", F.lit(","))
    found = kept.select("record", F.regexp_extract_all(closed, F.lit(FIELD), F.lit(0)).alias("fields"))
    whole = (F.size("fields") == len(columns)) & (F.array_join("fields", "") == F.concat("record", F.lit(",")))
    wrong = F.raise_error(F.concat(F.lit(f"{path}: not a record of {len(columns)} fields: "), F.left("record", F.lit(200))))
    fields = found.select(F.when(whole, F.col("fields")).otherwise(wrong).alias("fields"))

    def value(i: int) -> Column:
        field = F.col("fields")[i]
        bare = F.left(field, F.length(field) - 1)
        quoted = F.replace(F.substring(field, F.lit(2), F.length(field) - 3), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), quoted).when(field != ",", bare)

    return fields.select(*[value(i).alias(name) for i, name in enumerate(columns)])
