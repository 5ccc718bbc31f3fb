"""Joins that one key with a large share of the rows cannot slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE = 1000


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has each key once.

    Keys that hold over a thousandth of the rows, of which there are under a thousand, are
    sent to the rows; all others are shuffled as usual.  Both inputs are read twice.
    """
    held = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_held"))
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    heavy = F.broadcast(held.where(F.col("_held") * _SHARE > total).drop("_held").join(facts, keys))
    often = F.broadcast(held.where(F.col("_held") * _SHARE > total).drop("_held"))
    return rows.join(heavy, keys).unionByName(rows.join(often, keys, "left_anti").join(facts, keys))
