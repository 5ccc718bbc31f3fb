"""Reports of the second track, over the loaded and repaired typed tables.

Text in this track compares without regard to case: statuses, methods and
cities are lower-cased before they are compared or grouped, but never
trimmed.  Customers are new when registered on or after the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.dates import delay_days
from orderlens.functions.numbers import exact_mean, mean_sql, pct, pct_sql, population_stddev
from orderlens.operators import typed_tables

NEW_CUSTOMER_CUTOFF = dt.datetime(2024, 3, 1)
LATE_DAYS = 3
MAX_ABS_DELAY = 30
MIN_STOCKOUT_ORDERS = 100


def _lower(c: str) -> Column:
    return F.lower(F.col(c))


def _market(orders: DataFrame, market: str = MARKET) -> DataFrame:
    """Orders whose lower-cased shipping city is the lower-cased market (no trimming)."""
    return orders.filter(_lower("shippingcity") == market.lower())


def _delay() -> Column:
    return delay_days(F.col("expecteddeliverydate"), F.col("actualdeliverydate"))


def _dated(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("actualdeliverydate").isNotNull() & F.col("expecteddeliverydate").isNotNull())


def _new_customers(customers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return customers.filter(F.col("registrationdate") >= F.lit(cutoff).cast("timestamp_ntz")).select("customerid")


def missing_delivery_dates(orders: DataFrame) -> DataFrame:
    """Per lower-cased status, orders lacking the actual or the expected delivery date."""
    missing = F.col("actualdeliverydate").isNull() | F.col("expecteddeliverydate").isNull()
    return orders.filter(missing).groupBy(_lower("orderstatus").alias("orderstatus")).agg(F.count(F.lit(1)).alias("missing_delivery_dates"))


def undated_cancellations(orders: DataFrame) -> DataFrame:
    """Cancelled orders with none of the four dates, with their payment status."""
    dates = ("orderdate", "shipdate", "expecteddeliverydate", "actualdeliverydate")
    cond = _lower("orderstatus") == "cancelled"
    for d in dates:
        cond = cond & F.col(d).isNull()
    return orders.filter(cond).select("orderid", *dates, "paymentstatus")


def bad_stock_products(products: DataFrame) -> DataFrame:
    stock = F.col("stockquantity")
    return products.filter(stock.isNull() | (stock <= 0)).select("productid", "productname", "stockquantity")


def out_of_stock_products(products: DataFrame) -> DataFrame:
    """Products whose source status says out of stock, by stock descending."""
    rows = products.filter(_lower("productstatus") == "outofstock")
    return rows.orderBy(F.col("stockquantity").desc_nulls_last(), "productid").select(
        "productid", "productname", "category", F.col("stockquantity").alias("outofstockcount")
    )


def stockout_cancellations(
    orders: DataFrame, items: DataFrame, products: DataFrame, min_orders: int = MIN_STOCKOUT_ORDERS, market: str = MARKET
) -> DataFrame:
    """Distinct cancelled market orders per name and category of out-of-stock products."""
    stocked_out = products.filter(_lower("productstatus") == "outofstock").select("productid", "productname", "category")
    cancelled = _market(orders, market).filter(_lower("orderstatus") == "cancelled").select("orderid")
    lines = items.select("orderid", "productid").join(cancelled, "orderid").join(stocked_out, "productid")
    counted = lines.groupBy("productname", "category").agg(F.count_distinct("orderid").alias("cancelledorders"))
    return counted.filter(F.col("cancelledorders") > min_orders).orderBy(F.col("cancelledorders").desc(), "productname", "category")


def market_order_totals(orders: DataFrame, market: str = MARKET) -> DataFrame:
    return _market(orders, market).agg(
        F.count(F.lit(1)).alias("totalorders"),
        F.count_if(_lower("orderstatus") == "cancelled").alias("cancelledorders"),
    )


def average_market_stock(orders: DataFrame, items: DataFrame, products: DataFrame, market: str = MARKET) -> DataFrame:
    """Mean stock of the products on market lines, so weighted by demand.

    Lines are counted per product first; the mean is then the count-weighted
    mean over the product rows they join.
    """
    market_ids = _market(orders, market).select("orderid")
    per_product = items.select("orderid", "productid").join(market_ids, "orderid").groupBy("productid").agg(F.count(F.lit(1)).alias("n"))
    joined = per_product.join(products.select("productid", "stockquantity"), "productid")
    stocked = F.col("stockquantity").isNotNull()
    summary = joined.agg(
        F.sum(F.when(stocked, F.col("n") * F.col("stockquantity"))).alias("s"),
        F.sum(F.when(stocked, F.col("n"))).alias("n"),
    )
    return summary.select(exact_mean(F.col("s"), F.col("n")).alias("avg_stock"))


def new_customer_count(customers: DataFrame, cutoff: dt.datetime = NEW_CUSTOMER_CUTOFF) -> DataFrame:
    return _new_customers(customers, cutoff).agg(F.count(F.lit(1)).alias("customer_acquired_2024"))


def _delay_stats(orders: DataFrame, keep: Column | None, avg_name: str, std_name: str) -> DataFrame:
    dated = _dated(orders).select(_lower("shippingmethod").alias("shippingmethod"), _delay().alias("delay"))
    value = F.col("delay") if keep is None else F.when(keep, F.col("delay"))
    summary = dated.groupBy("shippingmethod").agg(
        F.count(value).alias("n"),
        F.sum(value).alias("s"),
        F.sum(value.cast("long") * value).alias("ss"),
    )
    return summary.select(
        "shippingmethod",
        exact_mean(F.col("s"), F.col("n")).alias(avg_name),
        F.when(F.col("n") > 0, population_stddev(F.col("n"), F.col("s"), F.col("ss"))).alias(std_name),
    )


def delay_by_shipping_method(orders: DataFrame) -> DataFrame:
    """Mean and population deviation of delay per lower-cased method, orders with both dates."""
    return _delay_stats(orders, None, "avg_delivery_delay", "stddev_delivery_delay")


def trimmed_delay_by_shipping_method(orders: DataFrame, max_abs: int = MAX_ABS_DELAY) -> DataFrame:
    """As :func:`delay_by_shipping_method`, ignoring delays beyond ``max_abs`` days either way."""
    return _delay_stats(orders, F.abs(F.col("delay")) <= max_abs, "avg_delay_capped", "stddev_delay_capped")


def _new_market_orders(orders: DataFrame, customers: DataFrame, cutoff: dt.datetime, market: str = MARKET) -> DataFrame:
    return _market(orders, market).join(_new_customers(customers, cutoff), "customerid")


def new_customer_cancellation_rate(
    orders: DataFrame, customers: DataFrame, cutoff: dt.datetime = NEW_CUSTOMER_CUTOFF, market: str = MARKET
) -> DataFrame:
    """Percentage of new customers' market orders that were cancelled; orders are counted per customer before the join."""
    per_customer = _market(orders, market).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_lower("orderstatus") == "cancelled").alias("c")
    )
    summary = per_customer.join(_new_customers(customers, cutoff), "customerid").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    return summary.select(pct(F.col("c"), F.col("n")).alias("cancellation_rate"))


def delay_bucket(delay: Column) -> Column:
    return (
        F.when(delay <= 0, F.lit("On time / Early"))
        .when(delay <= 3, F.lit("0-3 days late"))
        .when(delay <= 7, F.lit("4-7 days late"))
        .otherwise(F.lit("8+ days late"))
    )


def delay_buckets(
    orders: DataFrame, customers: DataFrame, cutoff: dt.datetime = NEW_CUSTOMER_CUTOFF, market: str = MARKET
) -> DataFrame:
    """New customers' dated market orders per delay bucket and lower-cased status; counted per customer before the join."""
    per_customer = _dated(_market(orders, market)).groupBy(
        "customerid", delay_bucket(_delay()).alias("delay_bucket"), _lower("orderstatus").alias("orderstatus")
    ).agg(F.count(F.lit(1)).alias("n"))
    kept = per_customer.join(_new_customers(customers, cutoff), "customerid")
    return kept.groupBy("delay_bucket", "orderstatus").agg(F.sum("n").alias("total_orders"))


def delay_histogram(orders: DataFrame) -> DataFrame:
    """How many dated orders have each delay, most frequent first."""
    counted = _dated(orders).groupBy(_delay().alias("delivery_delay")).agg(F.count(F.lit(1)).alias("frequency"))
    return counted.orderBy(F.col("frequency").desc(), "delivery_delay")


def repeat_rate_by_delay(
    orders: DataFrame,
    customers: DataFrame,
    cutoff: dt.datetime = NEW_CUSTOMER_CUTOFF,
    late_days: int = LATE_DAYS,
    market: str = MARKET,
) -> DataFrame:
    """Repeat-purchase rate of new customers with and without a delivery over ``late_days`` late.

    Both per-customer measures are aggregates over orders grouped by
    customer; only customers with both meet in the final join.
    """
    new = _new_customers(customers, cutoff)
    market_counts = _market(orders, market).groupBy("customerid").agg(F.count(F.lit(1)).alias("total_orders"))
    delivered = _dated(orders.filter(_lower("orderstatus").isin("delivered", "shipped")))
    delays = delivered.groupBy("customerid").agg(F.max(F.when(_delay() > late_days, 1).otherwise(0)).alias("had_delay"))
    joined = new.join(market_counts, "customerid").join(delays, "customerid")
    summary = joined.groupBy("had_delay").agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("total_orders") > 1).alias("repeat_customers")
    )
    return summary.select(
        F.col("had_delay").cast("int").alias("had_delay"),
        "total_customers",
        "repeat_customers",
        pct(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_purchase_rate"),
    )


def supplier_constraints_new_customers(
    suppliers: DataFrame,
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    cutoff: dt.datetime = NEW_CUSTOMER_CUTOFF,
    market: str = MARKET,
) -> DataFrame:
    """Supplier scorecard over new customers' market lines: distinct products, stock-outs, cancellations, returns.

    Lines are reduced to counts per product before meeting products and
    suppliers; the distinct-product count is exact.
    """
    kept_orders = _new_market_orders(orders, customers, cutoff, market)
    cancelled = _lower("orderstatus") == "cancelled"
    late = F.col("actualdeliverydate") > F.col("expecteddeliverydate")
    returns = F.lower(F.col("returnstatus"))
    lines = items.select("orderid", "productid", "returnstatus").join(
        kept_orders.select("orderid", "orderstatus", "actualdeliverydate", "expecteddeliverydate"), "orderid"
    )
    per_product = lines.groupBy("productid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cancelled).alias("c"),
        F.count_if(cancelled & late).alias("c_late"),
        F.count_if(returns.isin("approved", "completed")).alias("ret"),
        F.count_if(returns == "approved").alias("approved"),
        F.count_if(returns == "completed").alias("completed"),
    )
    joined = per_product.join(products.select("productid", "supplierid", "productstatus", "stockquantity"), "productid").join(
        suppliers.select("supplierid", "suppliername"), "supplierid"
    )
    out_of_stock = _lower("productstatus") == "outofstock"

    def where(cond, measure):
        return F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0)))

    card = joined.groupBy("supplierid", "suppliername").agg(
        F.count_distinct("productid").alias("productssupplied"),
        where(out_of_stock, "n").alias("productsoutofstock"),
        where(F.col("stockquantity") < 0, "n").alias("negativestockcases"),
        F.sum("c").alias("cancelledorders"),
        where(out_of_stock, "c").alias("cancelledduetostockout"),
        F.sum("c_late").alias("cancelledduetodelay"),
        F.sum("ret").alias("totalreturns"),
        F.sum("approved").alias("approvedreturns"),
        F.sum("completed").alias("completedreturns"),
    )
    return card.orderBy(F.col("cancelledduetostockout").desc(), F.col("productsoutofstock").desc(), "supplierid")


def category_cancellation_summary(orders: DataFrame, items: DataFrame, products: DataFrame, market: str = MARKET) -> DataFrame:
    """Per standardized category: market lines, cancelled and stock-out lines, distinct products, cancel rate."""
    market_orders = _market(orders, market).select("orderid", (_lower("orderstatus") == "cancelled").alias("cancelled"))
    per_product = items.select("orderid", "productid").join(market_orders, "orderid").groupBy("productid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("cancelled").alias("c")
    )
    joined = per_product.join(products.select("productid", "category", "productstatus"), "productid")
    out_of_stock = _lower("productstatus") == "outofstock"

    def where(cond, measure):
        return F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0)))

    summary = joined.groupBy("category").agg(
        F.sum("n").alias("market_lines"),
        F.sum("c").alias("cancelled_lines"),
        where(out_of_stock, "n").alias("outofstock_lines"),
        where(out_of_stock, "c").alias("cancelled_outofstock_lines"),
        F.count_distinct("productid").alias("distinct_products"),
    )
    return summary.select(
        "category",
        "market_lines",
        "cancelled_lines",
        "outofstock_lines",
        "cancelled_outofstock_lines",
        "distinct_products",
        pct(F.col("cancelled_lines"), F.col("market_lines")).alias("cancel_rate"),
    )


# DuckDB statements of what these reports return, over views named like the
# raw extracts; the tests compare each report with its statement.  They read
# the repaired typed tables.

_WITH = f"WITH {typed_tables.LOADED_TYPED_CTES_SQL}"
_D = "date_diff('day', expecteddeliverydate::DATE, actualdeliverydate::DATE)"
_MARKET = "lower(shippingcity) = 'port harcourt'"
_NEW = "registrationdate >= TIMESTAMP '2024-03-01 00:00:00'"
_BOTH = "actualdeliverydate IS NOT NULL AND expecteddeliverydate IS NOT NULL"

MISSING_DELIVERY_DATES_SQL = f"""{_WITH}
SELECT lower(orderstatus) AS orderstatus, count(*) AS missing_delivery_dates FROM repaired_orders
WHERE actualdeliverydate IS NULL OR expecteddeliverydate IS NULL GROUP BY 1
"""

UNDATED_CANCELLATIONS_SQL = f"""{_WITH}
SELECT orderid, orderdate, shipdate, expecteddeliverydate, actualdeliverydate, paymentstatus FROM repaired_orders
WHERE lower(orderstatus) = 'cancelled' AND orderdate IS NULL AND shipdate IS NULL
  AND expecteddeliverydate IS NULL AND actualdeliverydate IS NULL
"""

BAD_STOCK_PRODUCTS_SQL = f"""{_WITH}
SELECT productid, productname, stockquantity FROM repaired_products WHERE stockquantity IS NULL OR stockquantity <= 0
"""

OUT_OF_STOCK_PRODUCTS_SQL = f"""{_WITH}
SELECT productid, productname, category, stockquantity AS outofstockcount FROM repaired_products
WHERE lower(productstatus) = 'outofstock' ORDER BY outofstockcount DESC NULLS LAST, productid
"""


def _stockout_cancellations_sql(min_orders: int) -> str:
    return f"""{_WITH}
SELECT p.productname, p.category, count(DISTINCT o.orderid) AS cancelledorders
FROM repaired_products p JOIN repaired_order_items i USING (productid) JOIN repaired_orders o USING (orderid)
WHERE lower(p.productstatus) = 'outofstock' AND lower(o.orderstatus) = 'cancelled' AND lower(o.shippingcity) = 'port harcourt'
GROUP BY p.productname, p.category HAVING count(DISTINCT o.orderid) > {min_orders}
"""


STOCKOUT_CANCELLATIONS_SQL = _stockout_cancellations_sql(MIN_STOCKOUT_ORDERS)

MARKET_ORDER_TOTALS_SQL = f"""{_WITH}
SELECT count(*) AS totalorders, count(*) FILTER (WHERE lower(orderstatus) = 'cancelled') AS cancelledorders
FROM repaired_orders WHERE {_MARKET}
"""

AVERAGE_MARKET_STOCK_SQL = f"""{_WITH}
SELECT {mean_sql('sum(p.stockquantity)', 'count(p.stockquantity)')} AS avg_stock
FROM repaired_order_items i JOIN repaired_products p USING (productid) JOIN repaired_orders o USING (orderid)
WHERE lower(o.shippingcity) = 'port harcourt'
"""

NEW_CUSTOMER_COUNT_SQL = f"""{_WITH}
SELECT count(*) AS customer_acquired_2024 FROM repaired_customers WHERE {_NEW}
"""

DELAY_BY_SHIPPING_METHOD_SQL = f"""{_WITH}
SELECT lower(shippingmethod) AS shippingmethod, {mean_sql('sum(d)', 'count(d)')} AS avg_delivery_delay,
       round(stddev_pop(d), 2) AS stddev_delivery_delay
FROM (SELECT *, {_D} AS d FROM repaired_orders WHERE {_BOTH}) GROUP BY 1
"""

TRIMMED_DELAY_BY_SHIPPING_METHOD_SQL = f"""{_WITH}
SELECT lower(shippingmethod) AS shippingmethod,
       {mean_sql('sum(d) FILTER (WHERE abs(d) <= 30)', 'count(d) FILTER (WHERE abs(d) <= 30)')} AS avg_delay_capped,
       round(stddev_pop(d) FILTER (WHERE abs(d) <= 30), 2) AS stddev_delay_capped
FROM (SELECT *, {_D} AS d FROM repaired_orders WHERE {_BOTH}) GROUP BY 1
"""

NEW_CUSTOMER_CANCELLATION_RATE_SQL = f"""{_WITH}
SELECT {pct_sql("count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled')", 'count(*)')} AS cancellation_rate
FROM repaired_orders o JOIN repaired_customers c USING (customerid)
WHERE lower(o.shippingcity) = 'port harcourt' AND c.{_NEW}
"""

DELAY_BUCKETS_SQL = f"""{_WITH}
SELECT CASE WHEN d <= 0 THEN 'On time / Early' WHEN d <= 3 THEN '0-3 days late' WHEN d <= 7 THEN '4-7 days late'
            ELSE '8+ days late' END AS delay_bucket,
       lower(orderstatus) AS orderstatus, count(*) AS total_orders
FROM (
    SELECT o.*, date_diff('day', o.expecteddeliverydate::DATE, o.actualdeliverydate::DATE) AS d
    FROM repaired_orders o JOIN repaired_customers c USING (customerid)
    WHERE lower(o.shippingcity) = 'port harcourt' AND c.{_NEW}
      AND o.actualdeliverydate IS NOT NULL AND o.expecteddeliverydate IS NOT NULL
)
GROUP BY 1, 2
"""

DELAY_HISTOGRAM_SQL = f"""{_WITH}
SELECT {_D}::INTEGER AS delivery_delay, count(*) AS frequency FROM repaired_orders WHERE {_BOTH}
GROUP BY 1 ORDER BY frequency DESC, delivery_delay
"""

REPEAT_RATE_BY_DELAY_SQL = f"""{_WITH},
new_customers AS (SELECT customerid FROM repaired_customers WHERE {_NEW}),
totals AS (SELECT customerid, count(*) AS n FROM repaired_orders WHERE {_MARKET} GROUP BY 1),
delays AS (
    SELECT customerid, max(CASE WHEN {_D} > 3 THEN 1 ELSE 0 END) AS had_delay FROM repaired_orders
    WHERE lower(orderstatus) IN ('delivered', 'shipped') AND {_BOTH} GROUP BY 1
)
SELECT had_delay, count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       {pct_sql('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeat_purchase_rate
FROM new_customers JOIN totals USING (customerid) JOIN delays USING (customerid)
GROUP BY had_delay
"""

SUPPLIER_CONSTRAINTS_NEW_CUSTOMERS_SQL = f"""{_WITH}
SELECT s.supplierid, s.suppliername,
       count(DISTINCT p.productid) AS productssupplied,
       count(*) FILTER (WHERE lower(p.productstatus) = 'outofstock') AS productsoutofstock,
       count(*) FILTER (WHERE p.stockquantity < 0) AS negativestockcases,
       count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled') AS cancelledorders,
       count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled' AND lower(p.productstatus) = 'outofstock') AS cancelledduetostockout,
       count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled' AND o.actualdeliverydate > o.expecteddeliverydate) AS cancelledduetodelay,
       count(*) FILTER (WHERE lower(i.returnstatus) IN ('approved', 'completed')) AS totalreturns,
       count(*) FILTER (WHERE lower(i.returnstatus) = 'approved') AS approvedreturns,
       count(*) FILTER (WHERE lower(i.returnstatus) = 'completed') AS completedreturns
FROM repaired_supplier s
JOIN repaired_products p USING (supplierid)
JOIN repaired_order_items i USING (productid)
JOIN repaired_orders o USING (orderid)
JOIN repaired_customers c USING (customerid)
WHERE lower(o.shippingcity) = 'port harcourt' AND c.{_NEW}
GROUP BY s.supplierid, s.suppliername
"""

CATEGORY_CANCELLATION_SUMMARY_SQL = f"""{_WITH}
SELECT p.category, count(*) AS market_lines,
       count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled') AS cancelled_lines,
       count(*) FILTER (WHERE lower(p.productstatus) = 'outofstock') AS outofstock_lines,
       count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled' AND lower(p.productstatus) = 'outofstock') AS cancelled_outofstock_lines,
       count(DISTINCT p.productid) AS distinct_products,
       {pct_sql("count(*) FILTER (WHERE lower(o.orderstatus) = 'cancelled')", 'count(*)')} AS cancel_rate
FROM repaired_order_items i JOIN repaired_products p USING (productid) JOIN repaired_orders o USING (orderid)
WHERE lower(o.shippingcity) = 'port harcourt'
GROUP BY p.category
"""
