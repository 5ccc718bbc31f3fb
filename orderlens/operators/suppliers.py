"""Supplier scorecard of stock-outs, cancellations by cause and returns.

Every measure counts joined market lines.  Lines are first reduced to
counts per product id (and city), pre-aggregated map-side; only these
counts meet the product and supplier tables, where repeated rows multiply
the counts as a line-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.dates import delay_days
from orderlens.functions.numbers import pct, pct_sql
from orderlens.operators import cleanse
from orderlens.operators.products import market_lines

SCORECARD_COLUMNS = (
    "products_supplied",
    "products_outofstock_count",
    "total_cancelled_products",
    "cancel_dueto_outofstock",
    "cancel_dueto_notpaid",
    "due_to_delays_cancel",
    "total_returned",
    "total_return_approved",
    "total_invalid_stocks",
)


def _scorecard(lines: DataFrame, silver_products: DataFrame, silver_suppliers: DataFrame, by: tuple[str, ...]) -> DataFrame:
    cancelled = F.col("orderstatus") == "CANCELLED"
    delayed = delay_days(F.col("expecteddeliverydate"), F.col("actualdeliverydate")) > 0
    per_product = lines.groupBy(*by, "productid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cancelled).alias("c"),
        F.count_if(cancelled & (F.col("paymentstatus") != "PAID")).alias("c_unpaid"),
        F.count_if(cancelled & delayed).alias("c_delayed"),
        F.count_if(F.col("returnstatus") == "Completed").alias("completed"),
        F.count_if(F.col("returnstatus") == "Approved").alias("approved"),
    )
    products = silver_products.select("productid", "supplierid", "productstatus", "stockhealth")
    suppliers = silver_suppliers.select("supplierid")
    joined = per_product.join(products, "productid").join(suppliers, "supplierid")

    def where(cond, measure: str):
        return F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0)))

    out_of_stock = F.col("productstatus") == "OUTOFSTOCK"
    active = F.col("productstatus") == "ACTIVE"
    return joined.groupBy(*by, "supplierid").agg(
        F.sum("n").alias("products_supplied"),
        where(out_of_stock, "n").alias("products_outofstock_count"),
        F.sum("c").alias("total_cancelled_products"),
        where(out_of_stock, "c").alias("cancel_dueto_outofstock"),
        where(active, "c_unpaid").alias("cancel_dueto_notpaid"),
        where(active, "c_delayed").alias("due_to_delays_cancel"),
        F.sum("completed").alias("total_returned"),
        F.sum("approved").alias("total_return_approved"),
        where(F.col("stockhealth") == "Negative Stock", "n").alias("total_invalid_stocks"),
    )


def supplier_fulfillment(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, silver_suppliers: DataFrame, market: str = MARKET
) -> DataFrame:
    """Scorecard per supplier over the market's lines, by lines supplied and stock-outs descending."""
    lines = market_lines(silver_orders, silver_items, market)
    card = _scorecard(lines, silver_products, silver_suppliers, ())
    return card.orderBy(F.col("products_supplied").desc(), F.col("products_outofstock_count").desc(), "supplierid").select(
        "supplierid", *SCORECARD_COLUMNS
    )


def supplier_fulfillment_all_markets(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, silver_suppliers: DataFrame
) -> DataFrame:
    """The scorecard for every shipping city at once (NULL city left out)."""
    lines = market_lines(silver_orders.filter(F.col("shippingcity").isNotNull()), silver_items, None)
    return _scorecard(lines, silver_products, silver_suppliers, ("shippingcity",)).select("shippingcity", "supplierid", *SCORECARD_COLUMNS)


def supplier_return_rates(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, silver_suppliers: DataFrame, market: str = MARKET
) -> DataFrame:
    """Per supplier and month of order: market lines, completed and approved returns, and the return rate.

    Follows return problems over time.  Lines are counted per (month,
    product) before meeting products and suppliers, as in the scorecard.
    """
    orders = silver_orders.filter(F.col("shippingcity") == market).select(
        "orderid", F.trunc(F.col("orderdate"), "month").alias("order_month")
    )
    lines = silver_items.select("orderid", "productid", "returnstatus").join(orders, "orderid")
    per_product = lines.groupBy("order_month", "productid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("returnstatus") == "Completed").alias("completed"),
        F.count_if(F.col("returnstatus") == "Approved").alias("approved"),
    )
    joined = per_product.join(silver_products.select("productid", "supplierid"), "productid").join(
        silver_suppliers.select("supplierid"), "supplierid"
    )
    summary = joined.groupBy("supplierid", "order_month").agg(
        F.sum("n").alias("market_lines"), F.sum("completed").alias("completed_returns"), F.sum("approved").alias("approved_returns")
    )
    return summary.select(
        "supplierid",
        "order_month",
        "market_lines",
        "completed_returns",
        "approved_returns",
        pct(F.col("completed_returns") + F.col("approved_returns"), F.col("market_lines")).alias("return_rate"),
    )


# DuckDB statements of what these reports return, over views named like the
# raw extracts; the tests compare each report with its statement.

def _scorecard_sql(where: str, by: str) -> str:
    keys = f"{by}, " if by else ""
    return f"""WITH {cleanse.SILVER_CTES_SQL},
joined AS (
    SELECT o.shippingcity, o.orderstatus, o.paymentstatus, i.returnstatus, p.supplierid, p.productstatus, p.stockhealth,
           date_diff('day', o.expecteddeliverydate, o.actualdeliverydate::DATE) AS delay
    FROM silver_orders o
    JOIN silver_order_items i USING (orderid)
    JOIN silver_products p USING (productid)
    JOIN silver_suppliers s USING (supplierid)
    WHERE {where}
)
SELECT {keys}supplierid,
       count(*) AS products_supplied,
       count(*) FILTER (WHERE productstatus = 'OUTOFSTOCK') AS products_outofstock_count,
       count(*) FILTER (WHERE orderstatus = 'CANCELLED') AS total_cancelled_products,
       count(*) FILTER (WHERE orderstatus = 'CANCELLED' AND productstatus = 'OUTOFSTOCK') AS cancel_dueto_outofstock,
       count(*) FILTER (WHERE orderstatus = 'CANCELLED' AND productstatus = 'ACTIVE' AND paymentstatus <> 'PAID') AS cancel_dueto_notpaid,
       count(*) FILTER (WHERE orderstatus = 'CANCELLED' AND productstatus = 'ACTIVE' AND delay > 0) AS due_to_delays_cancel,
       count(*) FILTER (WHERE returnstatus = 'Completed') AS total_returned,
       count(*) FILTER (WHERE returnstatus = 'Approved') AS total_return_approved,
       count(*) FILTER (WHERE stockhealth = 'Negative Stock') AS total_invalid_stocks
FROM joined GROUP BY ALL
"""


SUPPLIER_FULFILLMENT_SQL = _scorecard_sql("o.shippingcity = 'Port Harcourt'", "")
SUPPLIER_FULFILLMENT_ALL_MARKETS_SQL = _scorecard_sql("o.shippingcity IS NOT NULL", "shippingcity")

SUPPLIER_RETURN_RATES_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}
SELECT p.supplierid, date_trunc('month', o.orderdate)::DATE AS order_month, count(*) AS market_lines,
       count(*) FILTER (WHERE i.returnstatus = 'Completed') AS completed_returns,
       count(*) FILTER (WHERE i.returnstatus = 'Approved') AS approved_returns,
       {pct_sql("count(*) FILTER (WHERE i.returnstatus IN ('Completed', 'Approved'))", 'count(*)')} AS return_rate
FROM silver_orders o
JOIN silver_order_items i USING (orderid)
JOIN silver_products p USING (productid)
JOIN silver_suppliers s USING (supplierid)
WHERE o.shippingcity = 'Port Harcourt'
GROUP BY ALL
"""
