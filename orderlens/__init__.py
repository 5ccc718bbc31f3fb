"""orderlens: order-fulfilment analytics on Spark.

Raw extracts of an online retailer's customers, orders, order lines,
products and suppliers are audited, cleansed into typed tables and
summarized into reports about cancellations, stock-outs, late deliveries
and repeat purchases.  Every operator is a function from DataFrames to a
DataFrame built from native Spark expressions; jobs in :mod:`orderlens.jobs`
bind them to a folder of raw tables.
"""

__version__ = "0.1.0"

MARKET = "Port Harcourt"
"""The market the reports focus on, as spelled in the shipping city column."""
