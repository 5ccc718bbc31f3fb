"""Delivery and ordering summaries per city, method and month.

The approximate reports are for order volumes where exact distinct counts
and exact percentiles would need every value of a group in one place:
``percentile_approx`` and ``approx_count_distinct`` keep a small sketch per
group that Spark merges across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.numbers import exact_mean, mean_sql, pct, pct_sql, population_stddev
from orderlens.operators import cleanse
from orderlens.operators.customers import order_delay, threshold_value

PERCENTILES = (0.5, 0.9, 0.99)
# Rank error of 1/20000 per percentile, well inside one percent.
PERCENTILE_ACCURACY = 20000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def city_fulfillment_summary(silver_orders: DataFrame) -> DataFrame:
    """Per shipping city (NULL is a group): orders, cancellations, dated orders, mean delay, late orders."""
    delay = order_delay()
    threshold = threshold_value(silver_orders)
    summary = silver_orders.groupBy("shippingcity").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("orderstatus") == "CANCELLED").alias("cancelled_orders"),
        F.count(delay).alias("dated_orders"),
        F.sum(delay).alias("delay_sum"),
        F.count_if(delay > threshold).alias("late_orders"),
    )
    return summary.select(
        "shippingcity",
        "total_orders",
        "cancelled_orders",
        pct(F.col("cancelled_orders"), F.col("total_orders")).alias("cancel_rate"),
        "dated_orders",
        exact_mean(F.col("delay_sum"), F.col("dated_orders")).alias("avg_delay"),
        "late_orders",
    )


def carrier_delay_by_city(silver_orders: DataFrame, market: str = MARKET) -> DataFrame:
    """Per shipping method and city: delay, late share, and mean days before and after dispatch, over orders with both delivery dates.

    Long days to ship point at suppliers, long days in transit at the carrier.
    """
    delay = order_delay()
    to_ship, in_transit = F.date_diff("shipdate", "orderdate"), F.date_diff("actualdeliverydate", "shipdate")
    summary = silver_orders.where(delay.isNotNull()).groupBy("shippingmethod", "shippingcity").agg(
        F.count(F.lit(1)).alias("dated_orders"),
        F.sum(delay).alias("delay_sum"),
        F.count_if(delay > threshold_value(silver_orders)).alias("late_orders"),
        F.sum(to_ship).alias("ship_sum"),
        F.count(to_ship).alias("shipped"),
        F.sum(in_transit).alias("transit_sum"),
        F.count(in_transit).alias("moved"),
    )
    return summary.select(
        "shippingmethod",
        "shippingcity",
        F.coalesce(F.col("shippingcity") == market, F.lit(False)).alias("in_market"),
        "dated_orders",
        exact_mean(F.col("delay_sum"), F.col("dated_orders")).alias("avg_delay"),
        "late_orders",
        pct(F.col("late_orders"), F.col("dated_orders")).alias("late_share"),
        exact_mean(F.col("ship_sum"), F.col("shipped")).alias("avg_days_to_ship"),
        exact_mean(F.col("transit_sum"), F.col("moved")).alias("avg_days_in_transit"),
    )


def approx_delay_percentiles(silver_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per shipping method and city."""
    delay = order_delay()
    dated = silver_orders.select("shippingmethod", "shippingcity", delay.alias("delay")).filter(F.col("delay").isNotNull())
    summary = dated.groupBy("shippingmethod", "shippingcity").agg(
        F.count(F.lit(1)).alias("dated_orders"),
        F.percentile_approx("delay", list(PERCENTILES), PERCENTILE_ACCURACY).alias("p"),
    )
    return summary.select(
        "shippingmethod",
        "shippingcity",
        "dated_orders",
        *[F.col("p")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_monthly_active_customers(silver_orders: DataFrame) -> DataFrame:
    """Per shipping city and month: exact order count and an estimate of distinct customers."""
    rows = silver_orders.filter(F.col("customerid").isNotNull() & F.col("orderdate").isNotNull())
    summary = rows.groupBy("shippingcity", F.trunc(F.col("orderdate"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customerid", DISTINCT_RSD).alias("estimate"),
    )
    bounded = F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("orders"))
    return summary.select("shippingcity", "order_month", "orders", bounded.cast("long").alias("approx_customers"))


def _delay_profile(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, market: str, group: str, suppliers: DataFrame | None
) -> DataFrame:
    delay = order_delay()
    threshold = threshold_value(silver_orders)
    orders = silver_orders.filter(F.col("shippingcity") == market).select("orderid", delay.alias("delay"), (delay > threshold).alias("late"))
    lines = silver_items.select("orderid", "productid").join(orders, "orderid")
    per_product = lines.groupBy("productid").agg(
        F.count("delay").alias("dated"),
        F.sum("delay").alias("s"),
        F.sum(F.col("delay").cast("long") * F.col("delay")).alias("ss"),
        F.count_if("late").alias("late"),
    )
    joined = per_product.join(silver_products.select("productid", group), "productid")
    if suppliers is not None:
        joined = joined.join(suppliers.select("supplierid"), "supplierid")
    summary = joined.groupBy(group).agg(
        F.sum("dated").alias("dated_lines"), F.sum("s").alias("s"), F.sum("ss").alias("ss"), F.sum("late").alias("late_lines")
    )
    return summary.select(
        group,
        "dated_lines",
        exact_mean(F.col("s"), F.col("dated_lines")).alias("avg_delay"),
        F.when(F.col("dated_lines") > 0, population_stddev(F.col("dated_lines"), F.col("s"), F.col("ss"))).alias("stddev_delay"),
        "late_lines",
        pct(F.col("late_lines"), F.col("dated_lines")).alias("late_share"),
    )


def category_delay_profile(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, market: str = MARKET
) -> DataFrame:
    """Per product category: dated market lines, mean and population deviation of delay, late lines and share.

    Finds the categories whose deliveries run late.  A line is late when its
    order's delay exceeds the global lateness threshold.  Delay counts,
    sums and sums of squares are taken per product first and add up
    exactly after the product join.
    """
    return _delay_profile(silver_orders, silver_items, silver_products, market, "category", None)


def supplier_delay_scorecard(
    silver_orders: DataFrame, silver_items: DataFrame, silver_products: DataFrame, silver_suppliers: DataFrame, market: str = MARKET
) -> DataFrame:
    """Per supplier: dated market lines, mean and population deviation of delay, late lines and share.

    Separates suppliers whose goods arrive late from the rest, with the
    same definitions as :func:`category_delay_profile`; the supplier join
    only filters, and repeated supplier rows multiply the lines as in the
    fulfilment scorecard.
    """
    return _delay_profile(silver_orders, silver_items, silver_products, market, "supplierid", silver_suppliers)


# DuckDB statements of what these reports return, over views named like the
# raw extracts; the tests compare each report with its statement.

CITY_FULFILLMENT_SUMMARY_SQL = f"""WITH {cleanse.SILVER_CTES_SQL},
dated AS (SELECT *, date_diff('day', expecteddeliverydate, actualdeliverydate::DATE) AS d FROM silver_orders),
threshold AS (SELECT {mean_sql('sum(d)', 'count(d)', 1)} AS t FROM dated WHERE d >= 0)
SELECT shippingcity, count(*) AS total_orders,
       count(*) FILTER (WHERE orderstatus = 'CANCELLED') AS cancelled_orders,
       {pct_sql("count(*) FILTER (WHERE orderstatus = 'CANCELLED')", 'count(*)')} AS cancel_rate,
       count(d) AS dated_orders,
       {mean_sql('sum(d)', 'count(d)')} AS avg_delay,
       count(*) FILTER (WHERE d > (SELECT t FROM threshold)) AS late_orders
FROM dated GROUP BY shippingcity
"""

CATEGORY_DELAY_PROFILE_SQL = f"""WITH {cleanse.SILVER_CTES_SQL},
dated AS (SELECT *, date_diff('day', expecteddeliverydate, actualdeliverydate::DATE) AS d FROM silver_orders),
threshold AS (SELECT {mean_sql('sum(d)', 'count(d)', 1)} AS t FROM dated WHERE d >= 0)
SELECT p.category, count(o.d) AS dated_lines, {mean_sql('sum(o.d)', 'count(o.d)')} AS avg_delay,
       round(stddev_pop(o.d), 2) AS stddev_delay,
       count(*) FILTER (WHERE o.d > (SELECT t FROM threshold)) AS late_lines,
       {pct_sql("count(*) FILTER (WHERE o.d > (SELECT t FROM threshold))", 'count(o.d)')} AS late_share
FROM dated o JOIN silver_order_items i USING (orderid) JOIN silver_products p USING (productid)
WHERE o.shippingcity = 'Port Harcourt'
GROUP BY p.category
"""

SUPPLIER_DELAY_SCORECARD_SQL = f"""WITH {cleanse.SILVER_CTES_SQL},
dated AS (SELECT *, date_diff('day', expecteddeliverydate, actualdeliverydate::DATE) AS d FROM silver_orders),
threshold AS (SELECT {mean_sql('sum(d)', 'count(d)', 1)} AS t FROM dated WHERE d >= 0)
SELECT p.supplierid, count(o.d) AS dated_lines, {mean_sql('sum(o.d)', 'count(o.d)')} AS avg_delay,
       round(stddev_pop(o.d), 2) AS stddev_delay,
       count(*) FILTER (WHERE o.d > (SELECT t FROM threshold)) AS late_lines,
       {pct_sql("count(*) FILTER (WHERE o.d > (SELECT t FROM threshold))", 'count(o.d)')} AS late_share
FROM dated o JOIN silver_order_items i USING (orderid) JOIN silver_products p USING (productid)
JOIN silver_suppliers s USING (supplierid)
WHERE o.shippingcity = 'Port Harcourt'
GROUP BY p.supplierid
"""

CARRIER_DELAY_BY_CITY_SQL = f"""WITH {cleanse.SILVER_CTES_SQL},
dated AS (
    SELECT *, date_diff('day', expecteddeliverydate, actualdeliverydate::DATE) AS delay,
           date_diff('day', orderdate::DATE, shipdate::DATE) AS to_ship, date_diff('day', shipdate::DATE, actualdeliverydate::DATE) AS in_transit
    FROM silver_orders WHERE expecteddeliverydate IS NOT NULL AND actualdeliverydate IS NOT NULL
),
threshold AS (SELECT {mean_sql('sum(delay)', 'count(delay)', 1)} AS t FROM dated WHERE delay >= 0)
SELECT shippingmethod, shippingcity, coalesce(shippingcity = 'Port Harcourt', false) AS in_market, count(*) AS dated_orders,
       {mean_sql('sum(delay)', 'count(delay)')} AS avg_delay,
       count(*) FILTER (delay > (SELECT t FROM threshold)) AS late_orders,
       {pct_sql('count(*) FILTER (delay > (SELECT t FROM threshold))', 'count(*)')} AS late_share,
       {mean_sql('sum(to_ship)', 'count(to_ship)')} AS avg_days_to_ship,
       {mean_sql('sum(in_transit)', 'count(in_transit)')} AS avg_days_in_transit
FROM dated GROUP BY ALL
"""
