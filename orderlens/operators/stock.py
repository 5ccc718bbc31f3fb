"""Which cancellations do stock-outs explain?  Orders are set beside the stock counted on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.numbers import parse_int, pct, pct_sql
from orderlens.operators import cleanse


def lowest_daily_stock(snapshots: DataFrame) -> DataFrame:
    """Per product and day, the lowest stock counted; NULL where only NULLs were."""
    counted = snapshots.select("productid", F.col("snapshotdate").cast("date").alias("day"), parse_int("stockquantity", what="stock").alias("stock"))
    return counted.groupBy("productid", "day").agg(F.min("stock").alias("stock"))


def cancellations_by_stock_at_order(
    silver_orders: DataFrame, silver_items: DataFrame, raw_products: DataFrame, snapshots: DataFrame, market: str = MARKET
) -> DataFrame:
    """Per supplier and stock on the order day: market lines, cancelled ones, their share and value.

    Lines are added up per product and day before they meet stock and suppliers, so a product on
    a tenth of all lines is a few hundred rows there.  A product that is listed under several suppliers counts for each.
    """
    cancelled = F.col("orderstatus") == "CANCELLED"
    orders = silver_orders.where(F.col("shippingcity") == market).select("orderid", F.col("orderdate").cast("date").alias("day"), cancelled.alias("cancelled"))
    lines = silver_items.select("orderid", "productid", "totalitemprice_ngn").join(orders, "orderid")
    per_day = lines.groupBy("productid", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("cancelled").alias("cancelled"), F.sum(F.when(F.col("cancelled"), F.col("totalitemprice_ngn"))).alias("value")
    )
    state = F.when(F.col("stock") <= 0, "Out of stock").when(F.col("stock") > 0, "In stock").otherwise("Unknown")
    known = per_day.join(lowest_daily_stock(snapshots), ["productid", "day"], "left").withColumn("stock_state", state)
    summary = known.join(raw_products.select("productid", "supplierid").distinct(), "productid").groupBy("supplierid", "stock_state").agg(
        F.sum("lines").alias("market_lines"), F.sum("cancelled").alias("cancelled_lines"), F.sum("value").alias("value")
    )
    return summary.select(
        "supplierid",
        "stock_state",
        "market_lines",
        "cancelled_lines",
        pct(F.col("cancelled_lines"), F.col("market_lines")).alias("cancel_rate"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("cancelled_value"),
    )


CANCELLATIONS_BY_STOCK_AT_ORDER_SQL = f"""WITH {cleanse.SILVER_CTES_SQL},
stock AS (
    SELECT productid, snapshotdate::DATE AS day, min(trim(stockquantity, ' ')::INTEGER) AS stock FROM raw_stock_snapshots GROUP BY ALL
)
SELECT p.supplierid,
       CASE WHEN s.stock <= 0 THEN 'Out of stock' WHEN s.stock > 0 THEN 'In stock' ELSE 'Unknown' END AS stock_state,
       count(*) AS market_lines, count(*) FILTER (o.orderstatus = 'CANCELLED') AS cancelled_lines,
       {pct_sql("count(*) FILTER (o.orderstatus = 'CANCELLED')", 'count(*)')} AS cancel_rate,
       coalesce(sum(i.totalitemprice_ngn) FILTER (o.orderstatus = 'CANCELLED'), 0) AS cancelled_value
FROM silver_orders o
JOIN silver_order_items i USING (orderid)
JOIN (SELECT DISTINCT productid, supplierid FROM raw_products) p USING (productid)
LEFT JOIN stock s ON s.productid = i.productid AND s.day = o.orderdate::DATE
WHERE o.shippingcity = 'Port Harcourt'
GROUP BY ALL
"""
