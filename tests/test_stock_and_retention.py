"""Hand-worked cases; all rows are made up."""

import datetime as dt

from orderlens.operators.retention import first_order_retention
from orderlens.operators.stock import cancellations_by_stock_at_order

ORDER = "customerid string, orderid string, orderdate timestamp_ntz, shippingcity string, orderstatus string, expecteddeliverydate date, actualdeliverydate timestamp_ntz"


def day(number: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=number)


def test_stock_on_the_order_day(spark):
    orders = spark.createDataFrame(
        [("o1", day(0, 23), "CANCELLED"), ("o2", day(1), "CANCELLED"), ("o3", day(2), "DELIVERED"), ("o4", None, "CANCELLED")],
        "orderid string, orderdate timestamp_ntz, orderstatus string",
    ).selectExpr("*", "'Port Harcourt' AS shippingcity")
    items = spark.createDataFrame([(f"o{i}", "p", i * 1.5) for i in range(1, 5)] + [("o1", "p", None)], "orderid string, productid string, price double")
    items = items.selectExpr("orderid", "productid", "cast(price AS decimal(18,2)) AS totalitemprice_ngn")
    products = spark.createDataFrame([("p", "s"), ("p", "s"), ("p", None)], "productid string, supplierid string")
    # Two counts on the first day, of which the lower holds; only a NULL on the second; one on the third.
    snapshots = spark.createDataFrame(
        [("p", "2024-01-01", " 5 "), ("p", "2024-01-01", "0"), ("p", "2024-01-02", None), ("p", "2024-01-03", "7")], "productid string, snapshotdate string, stockquantity string"
    )
    got = cancellations_by_stock_at_order(orders, items, products, snapshots).collect()
    expected = {("Out of stock", 2, 2, 100.0, 1.5), ("Unknown", 2, 2, 100.0, 9.0), ("In stock", 1, 0, 0.0, 0.0)}
    assert {(r.supplierid, *(*r[1:5], float(r[5]))) for r in got} == {(supplier, *row) for supplier in ("s", None) for row in expected}


def test_first_orders_and_returns(spark):
    here, away = "Port Harcourt", "Lagos"
    rows = [
        ("tie", "b", day(0), here, "CANCELLED", None, None),
        ("tie", "a", day(0, 20), here, "DELIVERED", day(3), day(3)),  # the same day: the smaller id is first, the other a return
        ("border", "c", day(0), here, "DELIVERED", day(3), day(30)),
        ("border", "d", day(90), away, "DELIVERED", day(95), day(95)),  # just in time
        ("too late", "e", day(0), here, "SHIPPED", day(3), None),
        ("too late", "f", day(91), here, "SHIPPED", day(99), None),
        ("resent", "g", day(0), here, "SHIPPED", day(3), None),
        ("resent", "g", day(5), away, "CANCELLED", day(3), None),  # a row of the same order
        ("elsewhere", "h", day(0), away, "DELIVERED", day(3), day(3)),
        ("elsewhere", "i", day(1), here, "DELIVERED", day(3), day(3)),
        ("recent", "j", day(11), here, "DELIVERED", day(12), day(12)),
        ("last to tell", "k", day(10), here, "DELIVERED", day(12), day(12)),
        ("no date", "l", None, here, "DELIVERED", day(12), day(12)),
        ("unknown", "m", day(100), here, "DELIVERED", day(101), day(101)),
    ]
    orders = spark.createDataFrame(rows, ORDER)
    people = [(c, dt.date(2024, 3, 1)) for c in ("tie", "too late", "resent", "elsewhere", "recent", "last to tell", "no date")]
    customers = spark.createDataFrame([*people, ("border", None), ("border", dt.date(2024, 3, 2))], "customerid string, registrationdate date")
    got = {tuple(r) for r in first_order_retention(orders, customers).collect()}
    assert got == {
        ("Existing", "In time", 2, 1, 50.0),
        ("New", "Late", 1, 1, 100.0),
        ("Existing", "Not delivered", 1, 0, 0.0),
        ("Existing", "Cancelled", 1, 0, 0.0),
    }
