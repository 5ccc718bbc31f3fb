"""Does a bad first order keep customers from coming back?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.functions.numbers import mean_sql, pct, pct_sql
from orderlens.operators import cleanse
from orderlens.operators.customers import COHORT_CUTOFF, order_delay, threshold_value

RETURN_DAYS = 90
"""A customer comes back by ordering again at most this many days after the first order."""


def first_order_retention(
    silver_orders: DataFrame, silver_customers: DataFrame, market: str = MARKET, cutoff: dt.date = COHORT_CUTOFF, days: int = RETURN_DAYS
) -> DataFrame:
    """Per cohort and outcome of the first order: market customers, and those who ordered again in time.

    Rows of one order are put together first, then the orders of a customer's day, then the customer's days, of which the calendar holds few.
    So even a customer with a third of all orders is combined before each shuffle.
    Customers whose first order is too recent to tell are left out.
    """
    rows = silver_orders.where("customerid IS NOT NULL AND orderdate IS NOT NULL")
    outcome = (
        F.when(F.max(F.col("orderstatus") == "CANCELLED"), "Cancelled")
        .when(F.max(order_delay() > threshold_value(silver_orders)), "Late")
        .when(F.count("actualdeliverydate") == 0, "Not delivered")
        .otherwise("In time")
    )
    orders = rows.groupBy("customerid", "orderid").agg(
        F.min(F.col("orderdate").cast("date")).alias("day"), outcome.alias("first_outcome"), F.coalesce(F.max(F.col("shippingcity") == market), F.lit(False)).alias("in_market")
    )
    by_day = orders.groupBy("customerid", "day").agg(F.count(F.lit(1)).alias("orders"), F.min(F.struct("orderid", "first_outcome", "in_market")).alias("first"))
    per_customer = by_day.groupBy("customerid").agg(F.min(F.struct("day", "orders", "first")).alias("start"), F.collect_set("day").alias("days"))
    latest = rows.agg(F.max(F.col("orderdate").cast("date"))).scalar()
    told = per_customer.where(F.col("start.first.in_market") & (F.date_add("start.day", days) <= latest))
    again = (F.col("start.orders") > 1) | F.exists("days", lambda d: (d > F.col("start.day")) & (d <= F.date_add("start.day", days)))
    people = silver_customers.groupBy("customerid").agg(F.max("registrationdate").alias("registered"))
    cohort = F.when(F.col("registered") > F.lit(cutoff), "New").otherwise("Existing")
    summary = told.join(people, "customerid").groupBy(cohort.alias("cohort"), F.col("start.first.first_outcome").alias("first_outcome")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(again).alias("repeat_customers")
    )
    return summary.withColumn("repeat_rate", pct(F.col("repeat_customers"), F.col("customers")))


FIRST_ORDER_RETENTION_SQL = f"""WITH {cleanse.SILVER_CTES_SQL},
delays AS (SELECT *, date_diff('day', expecteddeliverydate, actualdeliverydate::DATE) AS delay FROM silver_orders),
threshold AS (SELECT {mean_sql('sum(delay)', 'count(delay)', 1)} AS t FROM delays WHERE delay >= 0),
orders AS (
    SELECT customerid, orderid, min(orderdate::DATE) AS day, coalesce(bool_or(shippingcity = 'Port Harcourt'), false) AS in_market,
           CASE WHEN bool_or(orderstatus = 'CANCELLED') THEN 'Cancelled'
                WHEN bool_or(delay > (SELECT t FROM threshold)) THEN 'Late'
                WHEN count(actualdeliverydate) = 0 THEN 'Not delivered' ELSE 'In time' END AS first_outcome
    FROM delays WHERE customerid IS NOT NULL AND orderdate IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT * FROM orders QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY day, orderid) = 1),
told AS (
    SELECT f.*, c.cohort,
           EXISTS (SELECT 1 FROM orders o WHERE o.customerid = f.customerid AND o.orderid <> f.orderid AND o.day <= f.day + 90) AS again
    FROM firsts f
    JOIN (SELECT customerid, CASE WHEN max(registrationdate) > DATE '2024-03-01' THEN 'New' ELSE 'Existing' END AS cohort
          FROM silver_customers GROUP BY customerid) c USING (customerid)
    WHERE in_market AND f.day + 90 <= (SELECT max(day) FROM orders)
)
SELECT cohort, first_outcome, count(*) AS customers, count(*) FILTER (again) AS repeat_customers,
       {pct_sql('count(*) FILTER (again)', 'count(*)')} AS repeat_rate
FROM told GROUP BY ALL
"""
