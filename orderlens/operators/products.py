"""Which high-demand market products get cancelled, and why.

Market lines are the silver lines of orders shipped to the market.  Lines
are first counted per product id (a shuffle that Spark pre-aggregates
map-side, so a product on a tenth of all lines is no hot spot); only those
per-product counts meet the product table, whose repeated rows multiply
them exactly as a line-level join would.  The per-product counts, one row
per product, are checkpointed once and then feed the demand rank, the
market total and the output, so the lines are read a single time (views,
which must recompute on every read, skip the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.numbers import pct, pct_sql
from orderlens.operators import cleanse
from orderlens.session import materialize

DEMAND_SHARE = 0.20
"""Products whose demand rank is within this top share count as high demand."""
MIN_CANCEL_RATE = 20
"""Products need a rounded cancellation rate above this percentage."""


def market_lines(silver_orders: DataFrame, silver_items: DataFrame, market: str | None = MARKET) -> DataFrame:
    """One row per (market order row, line row) pair joined on order id, with order status fields."""
    orders = silver_orders.select("orderid", "shippingcity", "orderstatus", "paymentstatus", "expecteddeliverydate", "actualdeliverydate")
    if market is not None:
        orders = orders.filter(F.col("shippingcity") == market)
    return orders.join(silver_items.select("orderid", "productid", "returnstatus"), "orderid")


def product_demand(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, market: str = MARKET, checkpoint: bool = True
) -> DataFrame:
    """Per (productid, productname): line counts, rates and cancellation causes.

    With ``checkpoint`` the per-product counts are computed once, written
    to the shared checkpoint folder and read by every branch.  Without it
    (for views, which must recompute on each read) each branch counts the
    lines itself, which spreads over the cluster as a window over all products wouldn't.
    """
    lines = market_lines(silver_orders, silver_items, market)
    cancelled = F.col("orderstatus") == "CANCELLED"
    per_id = lines.groupBy("productid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cancelled).alias("c"),
        F.count_if(cancelled & (F.col("paymentstatus") != "PAID")).alias("c_unpaid"),
    )
    if checkpoint:
        per_id = materialize(per_id)
    all_lines = per_id.agg(F.sum("n")).scalar()
    products = silver_products.select("productid", "productname", "productstatus", "stockhealth")
    joined = per_id.join(products, "productid")

    def when_product(cond, measure: str):
        return F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0)))

    grouped = joined.groupBy("productid", "productname").agg(
        F.sum("n").alias("total_orders"),
        F.sum("c").alias("cancelled_lines"),
        when_product(F.col("productstatus") == "OUTOFSTOCK", "c").alias("outofstock_cancels"),
        when_product(F.col("stockhealth") == "Null Stock", "c").alias("missing_stock_cancels"),
        when_product(F.col("stockhealth") == "Negative Stock", "c").alias("invalid_stock_cancels"),
        when_product(F.col("productstatus") == "ACTIVE", "c_unpaid").alias("payment_issue_cancels"),
    )
    return grouped.select(
        "productid",
        "productname",
        "total_orders",
        pct(F.col("total_orders"), all_lines).alias("total_orders_percent"),
        pct(F.col("cancelled_lines"), F.col("total_orders")).alias("cancel_rate_percent"),
        "outofstock_cancels",
        pct(F.col("outofstock_cancels"), F.col("total_orders")).alias("outofstock_cancels_rate_percent"),
        "missing_stock_cancels",
        "invalid_stock_cancels",
        "payment_issue_cancels",
        "cancelled_lines",
    )


def with_demand_rank(groups: DataFrame, measure: str = "total_orders") -> DataFrame:
    """Add ``demand_rank``: the share of groups whose ``measure`` is at least this group's.

    This is ``cume_dist`` over the measure in descending order.  It is
    computed on a histogram of the measure (one row per distinct value), so
    the window that needs a single partition only sees distinct values,
    never the groups themselves.
    """
    hist = groups.groupBy(measure).agg(F.count(F.lit(1)).alias("_groups"))
    running = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranks = hist.select(
        measure,
        (F.sum("_groups").over(running) / F.sum("_groups").over(everything)).alias("demand_rank"),
    )
    return groups.join(ranks, measure)


def with_sales_rank(groups: DataFrame, measure: str, name: str = "sales_rank") -> DataFrame:
    """Add ``name``: 1 + the number of groups whose ``measure`` is strictly greater (SQL ``rank``).

    Like :func:`with_demand_rank`, the ordered window runs over a histogram
    of the measure, not over the groups.
    """
    hist = groups.groupBy(measure).agg(F.count(F.lit(1)).alias("_groups"))
    before = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(measure, (F.coalesce(F.sum("_groups").over(before), F.lit(0)) + 1).alias(name))
    return groups.join(ranks, measure)


def _high_demand_cancelled(
    silver_orders: DataFrame,
    silver_items: DataFrame,
    silver_products: DataFrame,
    market: str,
    top: float,
    min_rate: float,
    checkpoint: bool = True,
) -> DataFrame:
    demand = product_demand(silver_orders, silver_items, silver_products, market, checkpoint)
    return with_demand_rank(demand).filter((F.col("demand_rank") <= top) & (F.col("cancel_rate_percent") > min_rate))


def top_demand_cancelled_products(
    silver_orders: DataFrame,
    silver_items: DataFrame,
    silver_products: DataFrame,
    market: str = MARKET,
    top: float = DEMAND_SHARE,
    min_rate: float = MIN_CANCEL_RATE,
    checkpoint: bool = True,
) -> DataFrame:
    """High-demand market products with a high cancellation rate, split by cause.

    Sorted by cancelled lines, rate and payment cancellations, descending.
    """
    rows = _high_demand_cancelled(silver_orders, silver_items, silver_products, market, top, min_rate, checkpoint)
    return rows.orderBy(
        F.col("cancelled_lines").desc(), F.col("cancel_rate_percent").desc(), F.col("payment_issue_cancels").desc(), "productid"
    ).select(
        "productid",
        "productname",
        "total_orders",
        "total_orders_percent",
        "cancel_rate_percent",
        "outofstock_cancels",
        "outofstock_cancels_rate_percent",
        "missing_stock_cancels",
        "invalid_stock_cancels",
        "payment_issue_cancels",
    )


def product_cancellation_ranking(
    silver_orders: DataFrame,
    silver_items: DataFrame,
    silver_products: DataFrame,
    market: str = MARKET,
    top: float = DEMAND_SHARE,
    min_rate: float = MIN_CANCEL_RATE,
    checkpoint: bool = True,
) -> DataFrame:
    """The same products, by rate descending and then cancelled lines ascending."""
    rows = _high_demand_cancelled(silver_orders, silver_items, silver_products, market, top, min_rate, checkpoint)
    return rows.orderBy(F.col("cancel_rate_percent").desc(), F.col("cancelled_lines").asc(), "productid").select(
        "productid",
        "productname",
        "total_orders",
        "cancel_rate_percent",
        "outofstock_cancels",
        "outofstock_cancels_rate_percent",
        "missing_stock_cancels",
        "invalid_stock_cancels",
    )


# DuckDB statements of what these reports return, over views named like the
# raw extracts; the tests compare each report with its statement.

_PRODUCT_GROUPS_SQL = f"""
WITH {cleanse.SILVER_CTES_SQL},
lines AS (
    SELECT o.orderstatus, o.paymentstatus, i.productid
    FROM silver_orders o JOIN silver_order_items i USING (orderid)
    WHERE o.shippingcity = 'Port Harcourt'
),
groups AS (
    SELECT p.productid, p.productname, count(*) AS total_orders,
           count(*) FILTER (WHERE l.orderstatus = 'CANCELLED') AS cancelled_lines,
           count(*) FILTER (WHERE l.orderstatus = 'CANCELLED' AND p.productstatus = 'OUTOFSTOCK') AS outofstock_cancels,
           count(*) FILTER (WHERE l.orderstatus = 'CANCELLED' AND p.stockhealth = 'Null Stock') AS missing_stock_cancels,
           count(*) FILTER (WHERE l.orderstatus = 'CANCELLED' AND p.stockhealth = 'Negative Stock') AS invalid_stock_cancels,
           count(*) FILTER (WHERE l.orderstatus = 'CANCELLED' AND p.productstatus = 'ACTIVE' AND l.paymentstatus <> 'PAID')
               AS payment_issue_cancels
    FROM lines l JOIN silver_products p USING (productid)
    GROUP BY p.productid, p.productname
),
ranked AS (
    SELECT *, cume_dist() OVER (ORDER BY total_orders DESC) AS demand_rank,
           {pct_sql('cancelled_lines', 'total_orders')} AS cancel_rate_percent
    FROM groups
)
"""

TOP_DEMAND_CANCELLED_PRODUCTS_SQL = f"""{_PRODUCT_GROUPS_SQL}
SELECT productid, productname, total_orders,
       {pct_sql('total_orders', '(SELECT count(*) FROM lines)')} AS total_orders_percent,
       cancel_rate_percent, outofstock_cancels,
       {pct_sql('outofstock_cancels', 'total_orders')} AS outofstock_cancels_rate_percent,
       missing_stock_cancels, invalid_stock_cancels, payment_issue_cancels
FROM ranked
WHERE demand_rank <= 0.2 AND cancel_rate_percent > 20
"""

PRODUCT_CANCELLATION_RANKING_SQL = f"""{_PRODUCT_GROUPS_SQL}
SELECT productid, productname, total_orders, cancel_rate_percent, outofstock_cancels,
       {pct_sql('outofstock_cancels', 'total_orders')} AS outofstock_cancels_rate_percent,
       missing_stock_cancels, invalid_stock_cancels
FROM ranked
WHERE demand_rank <= 0.2 AND cancel_rate_percent > 20
ORDER BY cancel_rate_percent DESC, cancelled_lines ASC, productid
"""
