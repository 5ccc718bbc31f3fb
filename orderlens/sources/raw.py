"""Reading the raw extracts.

A source is a folder holding one Parquet table per raw extract
(``raw_orders.parquet`` and so on), every column text.  The same extracts
delivered as CSV files are read as text too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import RAW_COLUMNS
from orderlens.sources.csv_records import read_csv

FORMATS = ("parquet", "csv")


def raw_path(source: str, table: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract from a source folder: ``<table>.parquet``, or ``<table>.csv`` with ``fmt='csv'``.

    A CSV extract may be one file or a folder of part files.
    """
    if table not in RAW_COLUMNS:
        raise ValueError(f"unknown raw table {table!r}")
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}, not {fmt!r}")
    if fmt == "csv":
        return read_raw_csv(spark, raw_path(source, table, fmt), table)
    return spark.read.parquet(raw_path(source, table))


def read_stock_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """What the warehouse counted of each product on each day: ``productid``, ``snapshotdate``, ``stockquantity``, all text."""
    return spark.read.parquet(raw_path(source, "raw_stock_snapshots"))


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw extract delivered as headed CSV files; see :func:`~orderlens.sources.csv_records.read_csv`."""
    return read_csv(spark, path, RAW_COLUMNS[table])


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV that :func:`read_raw_csv`-style readers give back exactly.

    NULL is an empty field, ``''`` is a quoted empty field, fields with
    commas or quotes are quoted with doubled quotes, and spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
