"""The gold views: stored queries over the silver tables, which the catalog holds for every session.

Each silver publication has two databases, named after its folder.  In the silver one, a view per table points to the
run that is current; loading silver tables moves them on.  The gold one holds the standard views below and any that users add with
``CREATE VIEW``.  Views are read anew each time, so all of them follow the next load.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.operators.customers import COHORT_CUTOFF
from orderlens.operators.products import DEMAND_SHARE, MIN_CANCEL_RATE
from orderlens.plans.publish import Publication, new_run_id, run_concurrently
from orderlens.sources.csv_records import read_csv
from orderlens.sources.raw import write_csv


def _pct(part: str, whole: str) -> str:
    return f"CAST(round(try_divide(CAST({part} AS DECIMAL(18,0)) * CAST(100 AS DECIMAL(3,0)), CAST({whole} AS DECIMAL(18,0))), 2) AS DOUBLE)"


TOP_DEMAND_CANCELLED_PRODUCTS = f"""
WITH per_id AS (
    SELECT i.productid, count(*) AS n, count_if(o.orderstatus = 'CANCELLED') AS c,
           count_if(o.orderstatus = 'CANCELLED' AND o.paymentstatus <> 'PAID') AS c_unpaid
    FROM {{silver}}.orders o JOIN {{silver}}.order_items i ON i.orderid = o.orderid
    WHERE o.shippingcity = '{MARKET}'
    GROUP BY i.productid
),
demand AS (
    SELECT p.productid, p.productname, sum(n) AS total_orders, sum(c) AS cancelled_lines,
           sum(if(p.productstatus = 'OUTOFSTOCK', c, 0)) AS outofstock_cancels,
           sum(if(p.stockhealth = 'Null Stock', c, 0)) AS missing_stock_cancels,
           sum(if(p.stockhealth = 'Negative Stock', c, 0)) AS invalid_stock_cancels,
           sum(if(p.productstatus = 'ACTIVE', c_unpaid, 0)) AS payment_issue_cancels
    FROM per_id JOIN {{silver}}.products p ON p.productid = per_id.productid
    GROUP BY p.productid, p.productname
),
ranks AS (
    SELECT total_orders, sum(products) OVER (ORDER BY total_orders DESC) / sum(products) OVER () AS demand_rank
    FROM (SELECT total_orders, count(*) AS products FROM demand GROUP BY total_orders)
),
rated AS (SELECT *, {_pct("cancelled_lines", "total_orders")} AS cancel_rate_percent FROM demand)
SELECT productid, productname, rated.total_orders, {_pct("rated.total_orders", "(SELECT sum(n) FROM per_id)")} AS total_orders_percent,
       cancel_rate_percent, outofstock_cancels, {_pct("outofstock_cancels", "rated.total_orders")} AS outofstock_cancels_rate_percent,
       missing_stock_cancels, invalid_stock_cancels, payment_issue_cancels
FROM rated JOIN ranks ON ranks.total_orders = rated.total_orders
WHERE demand_rank <= {DEMAND_SHARE}D AND cancel_rate_percent > {MIN_CANCEL_RATE}
"""

COHORT_BEHAVIOR = f"""
WITH delays AS (SELECT *, date_diff(actualdeliverydate, expecteddeliverydate) AS delay FROM {{silver}}.orders),
threshold AS (SELECT CAST(round(try_divide(CAST(sum(delay) AS DECIMAL(18,0)), CAST(count(*) AS DECIMAL(18,0))), 1) AS DOUBLE) AS days FROM delays WHERE delay >= 0),
per_customer AS (
    SELECT customerid, count(*) AS orders, count_if(orderstatus = 'CANCELLED') AS cancelled, count_if(delay > (SELECT days FROM threshold)) AS late
    FROM delays WHERE shippingcity = '{MARKET}' GROUP BY customerid
),
per_cohort AS (
    SELECT c.customerid, if(c.registrationdate > DATE'{COHORT_CUTOFF}', 'New', 'Existing') AS cohort,
           sum(orders) AS orders, sum(cancelled) AS cancelled, sum(late) AS late
    FROM per_customer p JOIN {{silver}}.customers c ON c.customerid = p.customerid
    GROUP BY 1, 2
)
SELECT cohort, count(*) AS total_customers, count_if(orders > 1) AS repeated_customers,
       {_pct("count_if(orders > 1)", "count(*)")} AS repeated_customers_percent,
       sum(orders) AS total_orders, sum(cancelled) AS cancelled_orders, {_pct("sum(cancelled)", "sum(orders)")} AS cancel_rate,
       if(sum(late) > 0, {_pct("sum(late)", "sum(orders)")}, NULL) AS late_delivery_rate
FROM per_cohort GROUP BY cohort
"""

SUPPLIER_FULFILLMENT = f"""
WITH per_product AS (
    SELECT i.productid, count(*) AS n, count_if(o.orderstatus = 'CANCELLED') AS c,
           count_if(o.orderstatus = 'CANCELLED' AND o.paymentstatus <> 'PAID') AS c_unpaid,
           count_if(o.orderstatus = 'CANCELLED' AND date_diff(o.actualdeliverydate, o.expecteddeliverydate) > 0) AS c_delayed,
           count_if(i.returnstatus = 'Completed') AS completed, count_if(i.returnstatus = 'Approved') AS approved
    FROM {{silver}}.orders o JOIN {{silver}}.order_items i ON i.orderid = o.orderid
    WHERE o.shippingcity = '{MARKET}'
    GROUP BY i.productid
)
SELECT s.supplierid, sum(n) AS products_supplied, sum(if(p.productstatus = 'OUTOFSTOCK', n, 0)) AS products_outofstock_count,
       sum(c) AS total_cancelled_products, sum(if(p.productstatus = 'OUTOFSTOCK', c, 0)) AS cancel_dueto_outofstock,
       sum(if(p.productstatus = 'ACTIVE', c_unpaid, 0)) AS cancel_dueto_notpaid,
       sum(if(p.productstatus = 'ACTIVE', c_delayed, 0)) AS due_to_delays_cancel,
       sum(completed) AS total_returned, sum(approved) AS total_return_approved,
       sum(if(p.stockhealth = 'Negative Stock', n, 0)) AS total_invalid_stocks
FROM per_product l
JOIN {{silver}}.products p ON p.productid = l.productid
JOIN {{silver}}.suppliers s ON s.supplierid = p.supplierid
GROUP BY s.supplierid
"""

GOLD_VIEWS = {
    "top_demand_cancelled_products": TOP_DEMAND_CANCELLED_PRODUCTS,
    "customer_behavior_metrics_cohort_view": COHORT_BEHAVIOR,
    "supplier_fulfillment_metrics_portharcourt_view": SUPPLIER_FULFILLMENT,
}
"""The standard gold views; ``{silver}`` stands for the silver database."""


def databases(silver_root: str) -> tuple[str, str]:
    """Names of the silver and the gold database of a silver publication."""
    tag = hashlib.sha1(silver_root.rstrip("/").encode()).hexdigest()[:12]
    return f"silver_{tag}", f"gold_{tag}"


def point_to_current_run(spark: SparkSession, silver_root: str) -> None:
    """Let the silver views read the tables of the latest run."""
    pub = Publication(spark, silver_root)
    run_id = pub.current_run()
    if run_id is None:
        raise FileNotFoundError(f"no silver tables published under {silver_root}")
    silver, _ = databases(silver_root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {silver}")
    for table in ("customers", "orders", "suppliers", "products", "order_items"):
        spark.sql(f"CREATE OR REPLACE VIEW {silver}.{table} AS SELECT * FROM parquet.`{pub.run_path(run_id, table)}`")


def publish_gold_views(spark: SparkSession, silver_root: str) -> DataFrame:
    """Create or replace the standard gold views of a silver publication; the rows each yields now."""
    point_to_current_run(spark, silver_root)
    silver, gold = databases(silver_root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {gold}")
    for name, query in GOLD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {gold}.{name} AS {query.format(silver=silver)}")
    counts = [f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {gold}.{name}" for name in GOLD_VIEWS]
    return spark.sql(" UNION ALL ".join(counts))


def export_gold_csv(spark: SparkSession, silver_root: str, target: str) -> DataFrame:
    """Write every view in the gold database as a headed CSV folder named after it; return a manifest.

    Stored tables there are skipped.  An export goes to a folder of its own
    and is published when complete, so a failed one leaves the last good export as it was.
    """
    _, gold = databases(silver_root)
    pub = Publication(spark, target)
    run_id = new_run_id()
    names = [row.viewName for row in spark.sql(f"SHOW VIEWS IN {gold}").where("NOT isTemporary").collect()]
    views = {name: spark.table(f"{gold}.`{name}`") for name in names}
    run_concurrently({name: (lambda df=df, path=pub.run_path(run_id, name): write_csv(df, path)) for name, df in views.items()})
    pub.commit(run_id)
    manifest = spark.createDataFrame([], "view_name string, row_count bigint, path string")
    for name, df in views.items():
        path = pub.run_path(run_id, name)
        rows = read_csv(spark, path, tuple(df.columns)).agg(F.count(F.lit(1)).alias("row_count"))
        manifest = manifest.unionByName(rows.select(F.lit(name).alias("view_name"), "row_count", F.lit(path).alias("path")))
    return manifest
