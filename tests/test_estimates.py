"""Approximate and open-ended reports checked against brute-force answers."""

import pandas as pd

from orderlens import jobs
from orderlens.operators.customers import order_delay
from orderlens.sources.raw import read_raw
from orderlens.operators import cleanse


def silver_orders_pd(spark, source):
    return cleanse.silver_orders(read_raw(spark, source, "raw_orders")).withColumn("delay", order_delay()).toPandas()


def test_delay_percentiles_within_one_percent_of_rank(spark, small):
    orders = silver_orders_pd(spark, small)
    dated = orders[orders["delay"].notna()]
    got = jobs.approx_delay_percentiles(spark, small).toPandas()
    assert len(got) == dated.groupby(["shippingmethod", "shippingcity"], dropna=False).ngroups
    for _, row in got.iterrows():
        method = "<null>" if pd.isna(row.shippingmethod) else row.shippingmethod
        city = "<null>" if pd.isna(row.shippingcity) else row.shippingcity
        sel = dated[(dated["shippingmethod"].fillna("<null>") == method) & (dated["shippingcity"].fillna("<null>") == city)]["delay"]
        assert row.dated_orders == len(sel)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(sel)
            assert (sel < v).mean() <= q + 0.01
            assert (sel <= v).mean() >= q - 0.01


def test_monthly_active_customers_within_five_percent(spark, small):
    orders = silver_orders_pd(spark, small)
    rows = orders[orders["customerid"].notna() & orders["orderdate"].notna()].copy()
    rows["order_month"] = pd.to_datetime(rows["orderdate"]).dt.to_period("M").dt.to_timestamp().dt.date
    exact = rows.groupby([rows["shippingcity"].fillna("<null>"), "order_month"]).agg(orders=("orderid", "size"), customers=("customerid", "nunique"))
    got = jobs.approx_monthly_active_customers(spark, small).toPandas()
    got["shippingcity"] = got["shippingcity"].fillna("<null>")
    merged = got.merge(exact.reset_index(), on=["shippingcity", "order_month"], how="outer", suffixes=("", "_exact"))
    assert merged["orders"].notna().all() and merged["customers"].notna().all()
    assert (merged["orders"] == merged["orders_exact"]).all()
    close = (merged["approx_customers"] - merged["customers"]).abs() <= 0.05 * merged["customers"]
    assert close.mean() >= 0.95
    assert ((merged["approx_customers"] >= 1) & (merged["approx_customers"] <= merged["orders"])).all()


def test_stockout_frequency_matches_brute_force(spark, small):
    o = cleanse.silver_orders(read_raw(spark, small, "raw_orders")).toPandas()
    i = cleanse.silver_order_items(read_raw(spark, small, "raw_order_items")).toPandas()
    p = cleanse.silver_products(read_raw(spark, small, "raw_products")).toPandas()
    lines = i.merge(o[o["shippingcity"] == "Port Harcourt"], on="orderid")
    totals = lines.groupby("productid").size().sort_values(ascending=False)
    cutoff = totals.iloc[min(9, len(totals) - 1)]
    top = set(totals[totals >= cutoff].index)
    stocked_out = p.assign(out=(p["productstatus"] == "OUTOFSTOCK") | (p["stockquantity"] <= 0)).groupby("productid")["out"].any()
    got = jobs.stockout_frequency_top_sellers(spark, small).toPandas()
    assert set(got["productid"]) == top
    lines["month_key"] = pd.to_datetime(lines["orderdate"]).dt.strftime("%Y-%m").fillna("<null>")
    for _, row in got.iterrows():
        month_key = "<null>" if pd.isna(row.order_month) else row.order_month.strftime("%Y-%m")
        sel = lines[(lines["productid"] == row.productid) & (lines["month_key"] == month_key)]
        assert row.lines == len(sel)
        cancelled = int((sel["orderstatus"] == "CANCELLED").sum())
        assert row.cancelled_lines == cancelled
        assert row.stockout_lines == (cancelled if stocked_out.get(row.productid, False) else 0)
    assert got.groupby("productid")["lines"].sum().to_dict() == {k: totals[k] for k in top if k in totals}
