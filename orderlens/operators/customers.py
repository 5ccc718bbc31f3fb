"""Do late deliveries and cancellations hit new customers harder?

Orders are labelled with a delivery status against one global lateness
threshold, and customers are split into cohorts by registration date.

The cohort reports never join orders to customers row by row.  Orders are
first reduced to per-customer counts (Spark combines them map-side, so a
customer holding a third of all orders is one partial row per task); only
these counts meet the customer table.  Repeated customer rows still
multiply the counts exactly as the row-level join would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.dates import delay_days
from orderlens.functions.numbers import exact_mean, mean_sql, pct, pct_sql, population_stddev
from orderlens.operators import cleanse

COHORT_CUTOFF = dt.date(2024, 3, 1)
"""Customers registered after this day are the new cohort."""

LATE = "Late delivery"


def order_delay() -> Column:
    return delay_days(F.col("expecteddeliverydate"), F.col("actualdeliverydate"))


def late_threshold(silver_orders: DataFrame) -> DataFrame:
    """Mean of the non-negative delays over all orders, rounded half up to 1 place, and how many there are."""
    delay = order_delay()
    counted = silver_orders.filter(delay >= 0).select(delay.alias("delay"))
    return counted.agg(
        exact_mean(F.sum("delay"), F.count("delay"), 1).alias("threshold"),
        F.count("delay").alias("counted_orders"),
    )


def threshold_value(silver_orders: DataFrame) -> Column:
    """The lateness threshold as a scalar subquery, computed once per query."""
    return late_threshold(silver_orders).select("threshold").scalar()


def delivery_status(threshold: Column) -> Column:
    """Late above the threshold; else not delivered, cancelled (no dates) or in time."""
    expected, actual = F.col("expecteddeliverydate"), F.col("actualdeliverydate")
    return (
        F.when(order_delay() > threshold, F.lit(LATE))
        .when(actual.isNull() & expected.isNotNull(), F.lit("Not delivered"))
        .when(actual.isNull() & expected.isNull(), F.lit("Cancelled"))
        .otherwise(F.lit("In time"))
    )


def cohort(cutoff: dt.date = COHORT_CUTOFF) -> Column:
    return F.when(F.col("registrationdate") > F.lit(cutoff), F.lit("New")).otherwise(F.lit("Existing"))


def labelled_orders(silver_orders: DataFrame, market: str | None, threshold: Column) -> DataFrame:
    """Market orders (all orders when ``market`` is None) with cancellation, lateness and delay."""
    orders = silver_orders
    if market is not None:
        orders = orders.filter(F.col("shippingcity") == market)
    return orders.withColumns(
        {
            "is_cancelled": F.when(F.col("orderstatus") == "CANCELLED", F.lit(1)).otherwise(F.lit(0)),
            "delivery_status": delivery_status(threshold),
            "delay": order_delay(),
        }
    )


def classify_deliveries(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str = MARKET, cutoff: dt.date = COHORT_CUTOFF
) -> DataFrame:
    """Each market order with its customer's cohort, a cancellation flag and a delivery status."""
    orders = labelled_orders(silver_orders, market, threshold_value(silver_orders))
    customers = silver_customers.select("customerid", "registrationdate")
    return orders.join(customers, "customerid").select(
        "orderid",
        "customerid",
        "registrationdate",
        cohort(cutoff).alias("cohort"),
        "orderstatus",
        "expecteddeliverydate",
        "actualdeliverydate",
        "is_cancelled",
        "delivery_status",
    )


def customer_counts(
    silver_orders: DataFrame,
    silver_customers: DataFrame,
    market: str | None,
    cutoff: dt.date,
    by: tuple[str, ...] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Per customer, cohort and ``by`` columns: order, cancellation and late counts, delay sums.

    The lateness threshold is taken over all of ``silver_orders``; ``keep``
    then selects the orders to count.  Orders are counted per
    (customerid, *by) first; the counts then meet the customers, one joined
    row per customer row.
    """
    orders = labelled_orders(silver_orders, market, threshold_value(silver_orders))
    if keep is not None:
        orders = orders.filter(keep)
    dated = F.col("delay").isNotNull()
    per_customer = orders.groupBy("customerid", *by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_cancelled").alias("cancelled"),
        F.count_if(F.col("delivery_status") == LATE).alias("late"),
        F.count_if(dated).alias("dated"),
        F.sum("delay").alias("delay_sum"),
        F.sum(F.col("delay").cast("long") * F.col("delay")).alias("delay_squares"),
        F.max("delay").alias("delay_max"),
        F.min("orderdate").alias("first_order"),
    )
    customers = silver_customers.select("customerid", cohort(cutoff).alias("cohort"))
    return per_customer.join(customers, "customerid")


def _cohort_summary(counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    per_customer = counts.groupBy("customerid", "cohort", *by).agg(
        F.sum("orders").alias("orders"), F.sum("cancelled").alias("cancelled"), F.sum("late").alias("late")
    )
    summary = per_customer.groupBy(*by, "cohort").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("repeated_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("cancelled").alias("cancelled_orders"),
        F.sum("late").alias("late_orders"),
    )
    return summary.select(
        *by,
        "cohort",
        "total_customers",
        "repeated_customers",
        pct(F.col("repeated_customers"), F.col("total_customers")).alias("repeated_customers_percent"),
        "total_orders",
        "cancelled_orders",
        pct(F.col("cancelled_orders"), F.col("total_orders")).alias("cancel_rate"),
        F.when(F.col("late_orders") > 0, pct(F.col("late_orders"), F.col("total_orders"))).alias("late_delivery_rate"),
    )


def cohort_behavior(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str | None = MARKET, cutoff: dt.date = COHORT_CUTOFF
) -> DataFrame:
    """Repeat, cancellation and late rates of new and existing market customers.

    With ``market=None`` every city's orders count.
    """
    return _cohort_summary(customer_counts(silver_orders, silver_customers, market, cutoff), ())


def cohort_behavior_all_markets(silver_orders: DataFrame, silver_customers: DataFrame, cutoff: dt.date = COHORT_CUTOFF) -> DataFrame:
    return cohort_behavior(silver_orders, silver_customers, None, cutoff)


def cohort_behavior_by_city(silver_orders: DataFrame, silver_customers: DataFrame, cutoff: dt.date = COHORT_CUTOFF) -> DataFrame:
    """The cohort comparison for every shipping city at once (NULL city left out)."""
    counts = customer_counts(silver_orders, silver_customers, None, cutoff, by=("shippingcity",), keep=F.col("shippingcity").isNotNull())
    return _cohort_summary(counts, ("shippingcity",))


def customer_repeat_profile(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str = MARKET, cutoff: dt.date = COHORT_CUTOFF
) -> DataFrame:
    """Per market customer and cohort: orders, cancellations, late deliveries, repeat flag, first order."""
    counts = customer_counts(silver_orders, silver_customers, market, cutoff)
    per_customer = counts.groupBy("customerid", "cohort").agg(
        F.sum("orders").alias("market_orders"),
        F.sum("cancelled").alias("cancelled_orders"),
        F.sum("late").alias("late_orders"),
        F.min("first_order").alias("first_order_date"),
    )
    return per_customer.select(
        "customerid",
        "cohort",
        "market_orders",
        "cancelled_orders",
        "late_orders",
        F.when(F.col("market_orders") > 1, F.lit(1)).otherwise(F.lit(0)).alias("is_repeat"),
        "first_order_date",
    )


def cohort_delay_profile(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str = MARKET, cutoff: dt.date = COHORT_CUTOFF
) -> DataFrame:
    """Delay count, mean, population deviation, maximum and late share per cohort of market orders.

    Per-customer sums of delays and squared delays add up exactly, so the
    deviation needs no second pass over the orders.
    """
    counts = customer_counts(silver_orders, silver_customers, market, cutoff)
    summary = counts.groupBy("cohort").agg(
        F.sum("dated").alias("dated_orders"),
        F.sum("delay_sum").alias("s"),
        F.sum("delay_squares").alias("ss"),
        F.max("delay_max").alias("max_delay"),
        F.sum("late").alias("late"),
    )
    return summary.select(
        "cohort",
        "dated_orders",
        exact_mean(F.col("s"), F.col("dated_orders")).alias("avg_delay"),
        F.when(F.col("dated_orders") > 0, population_stddev(F.col("dated_orders"), F.col("s"), F.col("ss"))).alias("stddev_delay"),
        F.col("max_delay").cast("int").alias("max_delay"),
        F.when(F.col("dated_orders") > 0, pct(F.col("late"), F.col("dated_orders"))).alias("late_share"),
    )


def monthly_market_trend(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str = MARKET, cutoff: dt.date = COHORT_CUTOFF
) -> DataFrame:
    """Per month of order date: market orders, new-customer orders, cancellations, late orders, customers."""
    orders = silver_orders.withColumn("order_month", F.trunc(F.col("orderdate"), "month"))
    counts = customer_counts(orders, silver_customers, market, cutoff, by=("order_month",))
    summary = counts.groupBy("order_month").agg(
        F.sum("orders").alias("total_orders"),
        F.sum(F.when(F.col("cohort") == "New", F.col("orders")).otherwise(F.lit(0))).alias("new_customer_orders"),
        F.sum("cancelled").alias("cancelled_orders"),
        F.sum("late").alias("late_orders"),
        F.count_distinct("customerid").alias("distinct_customers"),
    )
    return summary.select(
        "order_month",
        "total_orders",
        "new_customer_orders",
        "cancelled_orders",
        "late_orders",
        "distinct_customers",
        pct(F.col("cancelled_orders"), F.col("total_orders")).alias("cancel_rate"),
    )


def customer_lifetime_orders(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str = MARKET, cutoff: dt.date = COHORT_CUTOFF
) -> DataFrame:
    """Market orders per cohort and month of customer life, to see how long each cohort keeps buying.

    ``months_since_registration`` counts calendar months from the
    registration month to the order month (negative for orders dated before
    the registration).  Orders without an order date and customers without
    a registration date are left out.  Orders are counted per customer and
    month first; the counts then meet the customers.
    """
    orders = labelled_orders(silver_orders, market, threshold_value(silver_orders)).filter(F.col("orderdate").isNotNull())
    per_month = orders.groupBy("customerid", F.trunc(F.col("orderdate"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_cancelled").alias("cancelled"),
        F.count_if(F.col("delivery_status") == LATE).alias("late"),
    )
    people = silver_customers.filter(F.col("registrationdate").isNotNull()).select(
        "customerid", cohort(cutoff).alias("cohort"), F.trunc(F.col("registrationdate"), "month").alias("registration_month")
    )
    months = F.months_between(F.col("order_month"), F.col("registration_month")).cast("int")
    joined = per_month.join(people, "customerid").withColumn("months_since_registration", months)
    return joined.groupBy("cohort", "months_since_registration").agg(
        F.sum("orders").alias("orders"),
        F.count_distinct("customerid").alias("customers"),
        F.sum("cancelled").alias("cancelled_orders"),
        F.sum("late").alias("late_orders"),
    )


# DuckDB statements of what these reports return, over views named like the
# raw extracts; the tests compare each report with its statement.

_DELAY_SQL = "date_diff('day', o.expecteddeliverydate, o.actualdeliverydate::DATE)"


def _classified_sql(where: str) -> str:
    """CTEs ``threshold`` and ``classified`` (labelled order rows with city and order date)."""
    return f"""
threshold AS (
    SELECT {mean_sql('sum(d)', 'count(d)', 1)} AS threshold, count(d) AS counted_orders
    FROM (SELECT date_diff('day', expecteddeliverydate, actualdeliverydate::DATE) AS d FROM silver_orders) WHERE d >= 0
),
classified AS (
    SELECT o.orderid, o.customerid, c.registrationdate,
           CASE WHEN c.registrationdate > DATE '2024-03-01' THEN 'New' ELSE 'Existing' END AS cohort,
           o.orderstatus, o.expecteddeliverydate, o.actualdeliverydate,
           CASE WHEN o.orderstatus = 'CANCELLED' THEN 1 ELSE 0 END AS is_cancelled,
           CASE
               WHEN {_DELAY_SQL} > (SELECT threshold FROM threshold) THEN 'Late delivery'
               WHEN o.actualdeliverydate IS NULL AND o.expecteddeliverydate IS NOT NULL THEN 'Not delivered'
               WHEN o.actualdeliverydate IS NULL AND o.expecteddeliverydate IS NULL THEN 'Cancelled'
               ELSE 'In time'
           END AS delivery_status,
           {_DELAY_SQL} AS delay, o.shippingcity, o.orderdate
    FROM silver_orders o JOIN silver_customers c USING (customerid)
    WHERE {where}
)"""


LATE_THRESHOLD_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql("o.shippingcity = 'Port Harcourt'")}
SELECT threshold, counted_orders FROM threshold
"""

CLASSIFY_DELIVERIES_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql("o.shippingcity = 'Port Harcourt'")}
SELECT orderid, customerid, registrationdate, cohort, orderstatus, expecteddeliverydate, actualdeliverydate,
       is_cancelled, delivery_status
FROM classified
"""


def _cohort_sql(where: str, by: str) -> str:
    keys = f"{by}, " if by else ""
    return f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql(where)},
per_customer AS (
    SELECT {keys}customerid, cohort, count(*) AS n,
           count(*) FILTER (WHERE is_cancelled = 1) AS c,
           count(*) FILTER (WHERE delivery_status = 'Late delivery') AS l
    FROM classified GROUP BY ALL
)
SELECT {keys}cohort, count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeated_customers,
       {pct_sql('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeated_customers_percent,
       sum(n)::BIGINT AS total_orders, sum(c)::BIGINT AS cancelled_orders,
       {pct_sql('sum(c)', 'sum(n)')} AS cancel_rate,
       CASE WHEN sum(l) > 0 THEN {pct_sql('sum(l)', 'sum(n)')} END AS late_delivery_rate
FROM per_customer GROUP BY ALL
"""


COHORT_BEHAVIOR_SQL = _cohort_sql("o.shippingcity = 'Port Harcourt'", "")
COHORT_BEHAVIOR_ALL_MARKETS_SQL = _cohort_sql("TRUE", "")
COHORT_BEHAVIOR_BY_CITY_SQL = _cohort_sql("o.shippingcity IS NOT NULL", "shippingcity")

CUSTOMER_REPEAT_PROFILE_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql("o.shippingcity = 'Port Harcourt'")}
SELECT customerid, cohort, count(*) AS market_orders,
       count(*) FILTER (WHERE is_cancelled = 1) AS cancelled_orders,
       count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late_orders,
       CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS is_repeat,
       min(orderdate) AS first_order_date
FROM classified GROUP BY customerid, cohort
"""

COHORT_DELAY_PROFILE_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql("o.shippingcity = 'Port Harcourt'")}
SELECT cohort, count(delay) AS dated_orders,
       {mean_sql('sum(delay)', 'count(delay)')} AS avg_delay,
       round(stddev_pop(delay), 2) AS stddev_delay,
       max(delay)::INTEGER AS max_delay,
       {pct_sql("count(*) FILTER (WHERE delivery_status = 'Late delivery')", 'count(delay)')} AS late_share
FROM classified GROUP BY cohort
"""

MONTHLY_MARKET_TREND_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql("o.shippingcity = 'Port Harcourt'")}
SELECT date_trunc('month', orderdate)::DATE AS order_month, count(*) AS total_orders,
       count(*) FILTER (WHERE cohort = 'New') AS new_customer_orders,
       count(*) FILTER (WHERE is_cancelled = 1) AS cancelled_orders,
       count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late_orders,
       count(DISTINCT customerid) AS distinct_customers,
       {pct_sql('count(*) FILTER (WHERE is_cancelled = 1)', 'count(*)')} AS cancel_rate
FROM classified GROUP BY ALL
"""

CUSTOMER_LIFETIME_ORDERS_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {_classified_sql("o.shippingcity = 'Port Harcourt'")}
SELECT cohort,
       date_diff('month', date_trunc('month', registrationdate), date_trunc('month', orderdate))::INTEGER AS months_since_registration,
       count(*) AS orders, count(DISTINCT customerid) AS customers,
       count(*) FILTER (WHERE is_cancelled = 1) AS cancelled_orders,
       count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late_orders
FROM classified
WHERE orderdate IS NOT NULL AND registrationdate IS NOT NULL
GROUP BY ALL
"""
