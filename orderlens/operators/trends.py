"""How often the market's top-selling products run into stock-outs over time.

There is no stock history, only each product's current stock record, so a
stock-out shows in the order lines: a market line is a stock-out line when
its order was cancelled while the product stands out of stock or without
positive stock.  Per month, for each of the market's best sellers, the
report gives its lines, cancelled lines and stock-out lines; the share of
months with any stock-out line tells how often a top seller goes out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.numbers import pct
from orderlens.operators.products import with_sales_rank
from orderlens.session import materialize

TOP_SELLERS = 10
"""How many best-selling products the report follows (ties at the cut are kept)."""


def stockout_frequency_top_sellers(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, market: str = MARKET, top: int = TOP_SELLERS
) -> DataFrame:
    """Per month and top-selling market product: lines, cancelled lines, stock-out lines and their share.

    Lines are counted per (month, product) first, which Spark pre-aggregates
    map-side; these counts (small: months times products) are checkpointed
    once because both the ranking and the output read them.  Products enter as one row per id (a product listed twice is
    out of stock if any of its rows says so, and takes its first name in
    sort order).  Best sellers are ranked on
    a histogram of the per-product totals, so no window sees every product.
    """
    orders = silver_orders.filter(F.col("shippingcity") == market).select(
        "orderid", F.trunc(F.col("orderdate"), "month").alias("order_month"), (F.col("orderstatus") == "CANCELLED").alias("cancelled")
    )
    lines = silver_items.select("orderid", "productid").join(orders, "orderid")
    monthly = materialize(
        lines.groupBy("order_month", "productid").agg(F.count(F.lit(1)).alias("lines"), F.count_if("cancelled").alias("cancelled_lines"))
    )
    stock = silver_products.groupBy("productid").agg(
        F.min("productname").alias("productname"),
        F.max((F.col("productstatus") == "OUTOFSTOCK") | (F.col("stockquantity") <= 0)).alias("stocked_out"),
    )
    totals = monthly.groupBy("productid").agg(F.sum("lines").alias("product_lines"))
    sellers = with_sales_rank(totals, "product_lines").filter(F.col("sales_rank") <= top)
    rows = monthly.join(sellers, "productid").join(stock, "productid", "left")
    stockout_lines = F.when(F.coalesce(F.col("stocked_out"), F.lit(False)), F.col("cancelled_lines")).otherwise(F.lit(0))
    per_month = rows.select(
        "order_month",
        "productid",
        "productname",
        "sales_rank",
        "lines",
        "cancelled_lines",
        stockout_lines.alias("stockout_lines"),
    )
    months = Window.partitionBy("productid")
    return per_month.select(
        "*",
        pct(F.col("stockout_lines"), F.col("lines")).alias("stockout_share"),
        F.count_if(F.col("stockout_lines") > 0).over(months).alias("months_with_stockouts"),
        F.count(F.lit(1)).over(months).alias("months_sold"),
    ).orderBy("sales_rank", "productid", "order_month")
