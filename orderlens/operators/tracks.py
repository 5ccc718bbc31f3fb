"""Why the silver and the typed track disagree: their key figures side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import MARKET
from orderlens.operators import cleanse, typed_reports
from orderlens.operators.customers import COHORT_CUTOFF
from orderlens.operators.typed_tables import LOADED_TYPED_CTES_SQL

_AMOUNT = "decimal(38,2)"


def _figures(counted: DataFrame, track: str, metrics: dict[str, str]) -> DataFrame:
    """The columns of a one-row table as rows (metric, silver, typed)."""
    values = [F.struct(F.lit(metric).alias("metric"), F.coalesce(F.col(column), F.lit(0)).cast(_AMOUNT).alias("value")) for metric, column in metrics.items()]
    rows = counted.select(F.explode(F.array(*values)).alias("f"))
    return rows.select("f.metric", *[(F.col("f.value") if name == track else F.lit(0).cast(_AMOUNT)).alias(name) for name in ("silver", "typed")])


def track_reconciliation(silver: dict[str, DataFrame], typed: dict[str, DataFrame], market: str = MARKET) -> DataFrame:
    """Each key figure under the definitions of either track, and the difference.

    Silver tables keep repeated rows and count spelling variants together; the typed track loads each key once and
    drops what breaks its rules.
    """
    here = F.col("shippingcity") == market
    lines = (F.count(F.lit(1)).alias("n"), F.sum("totalitemprice_ngn").alias("total"))
    frames = [
        _figures(silver["customers"].agg(F.count_if(F.col("registrationdate") > F.lit(COHORT_CUTOFF)).alias("n")), "silver", {"new_customers": "n"}),
        _figures(typed_reports.new_customer_count(typed["customers"]), "typed", {"new_customers": "customer_acquired_2024"}),
        _figures(
            silver["orders"].agg(F.count_if(here).alias("n"), F.count_if(here & (F.col("orderstatus") == "CANCELLED")).alias("cancelled")),
            "silver",
            {"market_orders": "n", "cancelled_market_orders": "cancelled"},
        ),
        _figures(typed_reports.market_order_totals(typed["orders"], market), "typed", {"market_orders": "totalorders", "cancelled_market_orders": "cancelledorders"}),
        _figures(silver["products"].agg(F.count_if(F.col("productstatus") == "OUTOFSTOCK").alias("n")), "silver", {"outofstock_products": "n"}),
        _figures(typed_reports.out_of_stock_products(typed["products"]).agg(F.count(F.lit(1)).alias("n")), "typed", {"outofstock_products": "n"}),
        _figures(silver["order_items"].agg(*lines), "silver", {"order_lines": "n", "lines_total": "total"}),
        _figures(typed["order_items"].agg(*lines), "typed", {"order_lines": "n", "lines_total": "total"}),
    ]
    every = frames[0]
    for frame in frames[1:]:
        every = every.unionByName(frame)
    both = every.groupBy("metric").agg(F.sum("silver").cast(_AMOUNT).alias("silver_value"), F.sum("typed").cast(_AMOUNT).alias("typed_value"))
    return both.withColumn("difference", (F.col("silver_value") - F.col("typed_value")).cast(_AMOUNT))


TRACK_RECONCILIATION_SQL = f"""WITH {cleanse.SILVER_CTES_SQL}, {LOADED_TYPED_CTES_SQL},
figures AS (
    SELECT 'new_customers' AS metric, (SELECT count(*) FROM silver_customers WHERE registrationdate > DATE '2024-03-01') AS s,
           (SELECT count(*) FROM repaired_customers WHERE registrationdate >= TIMESTAMP '2024-03-01') AS t
    UNION ALL SELECT 'market_orders', (SELECT count(*) FROM silver_orders WHERE shippingcity = 'Port Harcourt'),
           (SELECT count(*) FROM repaired_orders WHERE lower(shippingcity) = 'port harcourt')
    UNION ALL SELECT 'cancelled_market_orders',
           (SELECT count(*) FROM silver_orders WHERE shippingcity = 'Port Harcourt' AND orderstatus = 'CANCELLED'),
           (SELECT count(*) FROM repaired_orders WHERE lower(shippingcity) = 'port harcourt' AND lower(orderstatus) = 'cancelled')
    UNION ALL SELECT 'outofstock_products', (SELECT count(*) FROM silver_products WHERE productstatus = 'OUTOFSTOCK'),
           (SELECT count(*) FROM repaired_products WHERE lower(productstatus) = 'outofstock')
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM silver_order_items), (SELECT count(*) FROM repaired_order_items)
    UNION ALL SELECT 'lines_total', (SELECT coalesce(sum(totalitemprice_ngn), 0) FROM silver_order_items),
           (SELECT coalesce(sum(totalitemprice_ngn), 0) FROM repaired_order_items)
)
SELECT metric, s AS silver_value, t AS typed_value, s - t AS difference FROM figures
"""
