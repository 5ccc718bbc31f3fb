"""Cleansing and audit rules on small hand-built rows, one case per rule branch.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlens.operators import audits, cleanse, customers, products, suppliers, typed_reports, typed_tables
from orderlens.schemas import RAW_COLUMNS
from orderlens.sources import typed


def raw(spark, table, rows):
    """A raw extract with the given columns filled and every other column NULL."""
    cols = RAW_COLUMNS[table]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def test_marked_duplicates_are_dropped(spark):
    df = raw(spark, "raw_customers", [{"customerid": i} for i in ("C001", "C001d", "C001D", "DC001", None)])
    kept = [r.customerid for r in cleanse.silver_customers(df).collect()]
    assert sorted(kept) == ["C001", "C001d"]


@pytest.mark.parametrize(
    "segment, expected",
    [("vip_x", "VIP"), ("Platinum Member", "PLATINUM"), ("std.", "STANDARD"), ("std", "STD"), (" standard ", "STANDARD"),
     (None, "UNCLASSIFIED"), ("Regular", "REGULAR"), ("new", "NEW")],
)
def test_customer_segment(spark, segment, expected):
    df = raw(spark, "raw_customers", [{"customerid": "C1", "customersegment": segment}])
    assert cleanse.silver_customers(df).first().customersegment == expected


@pytest.mark.parametrize(
    "phone, number, extension",
    [
        ("(555)123-4567", "5551234567", " "),
        ("555.123.4567x12", "5551234567", "12"),
        ("+1-555-123-4567x89", "+11555123456", "789"),
        ("001-555-123-4567x89", "+15551234567", "89"),
        ("001-555-123-4567", "+15551234567", ""),
        ("123-4567", None, " "),
        (None, None, " "),
    ],
)
def test_customer_phone(spark, phone, number, extension):
    df = raw(spark, "raw_customers", [{"customerid": "C1", "phone": phone}])
    row = cleanse.silver_customers(df).first()
    assert (row.phone, row.phone_extension) == (number, extension)


@pytest.mark.parametrize(
    "phone, expected",
    [("+1-555-123-4567x89", "+1 5551234567"), ("001-555-123-4567", "0155512345"), ("123-4567", "1234567"), (None, None)],
)
def test_supplier_phone(spark, phone, expected):
    df = raw(spark, "raw_suppliers", [{"supplierid": "S1", "phone": phone}])
    assert cleanse.silver_suppliers(df).first().phone == expected


@pytest.mark.parametrize(
    "rating, years, expected_rating, expected_years",
    [("4.5 stars", "7.5", Decimal("4.5"), 8), ("10", None, Decimal("1.0"), 0), ("n/a", "3", Decimal("0.0"), 3),
     (None, " 12 ", Decimal("0.0"), 12), ("", "7", Decimal("0.0"), 7), (" 3 ", "0", Decimal("3.0"), 0)],
)
def test_supplier_metrics(spark, rating, years, expected_rating, expected_years):
    df = raw(spark, "raw_suppliers", [{"supplierid": "S1", "supplierrating": rating, "yearsinbusiness": years}])
    row = cleanse.silver_suppliers(df).first()
    assert (row.supplierrating, row.yearsinbusiness) == (expected_rating, expected_years)


@pytest.mark.parametrize(
    "text",
    ["03/05/2024 14:07", "05-Mar-2024 02:07PM", "20240305140700", "2024-03-05 14:07:00"],
)
def test_order_timestamp_shapes(spark, text):
    df = raw(spark, "raw_orders", [{"orderid": "O1", "orderdate": text}])
    assert cleanse.silver_orders(df).first().orderdate == dt.datetime(2024, 3, 5, 14, 7)


def test_invalid_date_string_is_null_and_garbage_fails(spark):
    ok = raw(spark, "raw_orders", [{"orderid": "O1", "actualdeliverydate": "Invalid Date String"}])
    assert cleanse.silver_orders(ok).first().actualdeliverydate is None
    bad = raw(spark, "raw_orders", [{"orderid": "O1", "orderdate": "soon"}])
    with pytest.raises(Exception, match="cannot parse order timestamp"):
        cleanse.silver_orders(bad).collect()


@pytest.mark.parametrize(
    "status, expected",
    [("canceled", "CANCELLED"), ("Cancelled - customer request", "CANCELLED"), ("Partially Shipped", "PARTIALLY SHIPPED"),
     (" delivered ", "DELIVERED"), ("lost", None), (None, None)],
)
def test_order_status(spark, status, expected):
    df = raw(spark, "raw_orders", [{"orderid": "O1", "orderstatus": status}])
    assert cleanse.silver_orders(df).first().orderstatus == expected


@pytest.mark.parametrize(
    "method, payment, paystatus, exp_method, exp_payment, exp_status",
    [
        ("Std.", "card", "pending", "STANDARD", "CARD(PAYSTACK/FLUTTERWAVE)", "PENDING PAYMENT"),
        ("STANDARD Delivery", "Cash", "PAID ", "STANDARD", "CASH ON DELIVERY (PH ONLY)", "PAID"),
        ("Local Pickup (PH Only)", None, "unpaid", "LOCAL PICKUP (PH ONLY)", "UNKNOWN", "UNKNOWN"),
        ("drone", "bank transfer", None, "DRONE", "BANK TRANSFER", "UNKNOWN"),
        (None, "ussd", "Authorized", None, "USSD", "AUTHORIZED"),
    ],
)
def test_order_codes(spark, method, payment, paystatus, exp_method, exp_payment, exp_status):
    df = raw(spark, "raw_orders", [{"orderid": "O1", "shippingmethod": method, "paymentmethod": payment, "paymentstatus": paystatus}])
    row = cleanse.silver_orders(df).first()
    assert (row.shippingmethod, row.paymentmethod, row.paymentstatus) == (exp_method, exp_payment, exp_status)


def test_order_amounts_default_and_round(spark):
    df = raw(spark, "raw_orders", [{"orderid": "O1", "totalamount_ngn": "10.005", "shippingcost_ngn": None, "discountamount_ngn": " 2.5 "}])
    row = cleanse.silver_orders(df).first()
    assert (row.totalamount_ngn, row.shippingcost_ngn, row.discountamount_ngn, row.discountcode) == (
        Decimal("10.01"), Decimal("0.00"), Decimal("2.50"), "UNAVAILABLE")


@pytest.mark.parametrize(
    "stock, status, supplier, expected",
    [
        ("9", "outofstock", "S001", (9, "ACTIVE", "Healthy Stock", "Valid")),
        ("0", "active", "S001", (0, "OUTOFSTOCK", "Zero Stock", "Valid")),
        ("-3", "active", "S002", (0, "OUTOFSTOCK", "Negative Stock", "Supplier-specific Negative Stock")),
        ("-3", "active", "S003", (0, "OUTOFSTOCK", "Negative Stock", "Unexpected Negative stock")),
        (None, "active", "S001", (0, "ACTIVE", "Null Stock", "Missing")),
        (" 5 ", None, "S001", (5, None, "Healthy Stock", "Valid")),
    ],
)
def test_stock_reconciliation(spark, stock, status, supplier, expected):
    df = raw(spark, "raw_products", [{"productid": "P1", "stockquantity": stock, "productstatus": status, "supplierid": supplier}])
    row = cleanse.silver_products(df).first()
    assert (row.stockquantity, row.productstatus, row.stockhealth, row.stockanomalyflag) == expected


def test_launch_dates_and_prices(spark):
    df = raw(
        spark,
        "raw_products",
        [
            {"productid": "P1", "launchdate": "03/05/2024", "unitprice": "-12.345", "weight_kg": "1.5e1"},
            {"productid": "P2", "launchdate": "2024/03/05", "unitprice": "7", "weight_kg": None},
        ],
    )
    rows = {r.productid: r for r in cleanse.silver_products(df).collect()}
    assert rows["P1"].launchdate == dt.date(2024, 5, 3)
    assert rows["P2"].launchdate == dt.date(2024, 3, 5)
    assert (rows["P1"].unitprice, rows["P1"].weight_kg) == (Decimal("12.35"), Decimal("15.00"))
    assert rows["P2"].weight_kg is None


@pytest.mark.parametrize(
    "q, p, t, expected_q, expected_t",
    [("2", "10", "25", 2, Decimal("20.00")), ("2", "10", None, 2, Decimal("20.00")), ("-2", "10", "20", 0, Decimal("-20.00")),
     (None, "10", "7", None, Decimal("7.00")), ("2", None, None, 2, None), ("3", "1.005", "3.015", 3, Decimal("3.02"))],
)
def test_line_repair(spark, q, p, t, expected_q, expected_t):
    df = raw(spark, "raw_order_items", [{"orderitemid": "I1", "quantity": q, "unitpriceatpurchase_ngn": p, "totalitemprice_ngn": t}])
    row = cleanse.silver_order_items(df).first()
    assert (row.quantity, row.totalitemprice_ngn, row.returnstatus) == (expected_q, expected_t, "Unknown")


def test_one_ingestion_time_per_table(spark):
    df = raw(spark, "raw_order_items", [{"orderitemid": f"I{i}", "quantity": "1"} for i in range(50)])
    assert cleanse.silver_order_items(df).select("ingestion_time").distinct().count() == 1


@pytest.mark.parametrize(
    "children, parents, expected",
    [(["1", "2", None], ["1"], ["2"]), (["1", "2", None], ["1", None], []), (["1", "2", None], [], ["1", "2", None])],
)
def test_not_in_follows_sql_null_rules(spark, children, parents, expected):
    child = spark.createDataFrame([(c,) for c in children], "k string")
    parent = spark.createDataFrame([(p,) for p in parents], "pk string")
    got = [r.k for r in audits.not_in(child, parent, "k", "pk").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_negative_price_products_keep_all_rows_of_the_id(spark):
    df = raw(spark, "raw_products", [
        {"productid": "P1", "unitprice": "-5"}, {"productid": "P1", "unitprice": "5"}, {"productid": "P2", "unitprice": "5"}])
    assert sorted(r.unitprice for r in audits.negative_price_products(df).collect()) == ["-5", "5"]


def _demand_inputs(spark, counts, cancelled_first=3):
    """One market order per line; product i has counts[i] lines, the first ``cancelled_first`` of each cancelled."""
    orders, items, prods = [], [], []
    n = 0
    for i, c in enumerate(counts):
        prods.append((f"P{i}", f"name{i}", "ACTIVE", "Healthy Stock"))
        for j in range(c):
            n += 1
            status = "CANCELLED" if j < cancelled_first else "DELIVERED"
            orders.append((f"O{n}", "Port Harcourt", status, "PAID", None, None))
            items.append((f"O{n}", f"P{i}", None))
    o = spark.createDataFrame(orders, "orderid string, shippingcity string, orderstatus string, paymentstatus string, "
                                      "expecteddeliverydate date, actualdeliverydate timestamp_ntz")
    it = spark.createDataFrame(items, "orderid string, productid string, returnstatus string")
    p = spark.createDataFrame(prods, "productid string, productname string, productstatus string, stockhealth string")
    return o, it, p


def test_demand_rank_keeps_top_fifth_and_drops_straddling_ties(spark):
    got = products.top_demand_cancelled_products(*_demand_inputs(spark, [9, 8, 7, 6, 5]))
    assert [r.productid for r in got.collect()] == ["P0"]
    tied = products.top_demand_cancelled_products(*_demand_inputs(spark, [9, 9, 7, 6, 5]))
    assert tied.count() == 0


def test_rate_of_exactly_twenty_fails(spark):
    got = products.top_demand_cancelled_products(*_demand_inputs(spark, [10, 1, 1, 1, 1], cancelled_first=2))
    assert got.count() == 0


def test_late_threshold_and_labels(spark):
    rows = [(f"O{i}", "C1", dt.date(2024, 1, 10), dt.datetime(2024, 1, 10) + dt.timedelta(days=d, hours=10)) for i, d in enumerate([-5, 0, 2, 4])]
    rows += [("O8", "C1", dt.date(2024, 1, 10), None), ("O9", "C1", None, None), ("O10", "C1", None, dt.datetime(2024, 1, 30))]
    orders = spark.createDataFrame(rows, "orderid string, customerid string, expecteddeliverydate date, actualdeliverydate timestamp_ntz")
    orders = orders.withColumns({"shippingcity": F.lit("Port Harcourt"), "orderstatus": F.lit("DELIVERED"), "orderdate": F.lit(None).cast("timestamp_ntz")})
    assert customers.late_threshold(orders).first().threshold == 2.0
    cust = spark.createDataFrame([("C1", dt.date(2024, 3, 1))], "customerid string, registrationdate date")
    labels = {r.orderid: (r.delivery_status, r.cohort) for r in customers.classify_deliveries(orders, cust).collect()}
    assert labels["O3"] == ("Late delivery", "Existing")
    assert labels["O2"][0] == "In time"
    assert labels["O8"][0] == "Not delivered"
    assert labels["O9"][0] == "Cancelled"
    assert labels["O10"][0] == "In time"


def test_cohort_without_late_orders_has_null_late_rate(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", "Port Harcourt", "DELIVERED", dt.date(2024, 5, 1), dt.datetime(2024, 5, 1), None)],
        "orderid string, customerid string, shippingcity string, orderstatus string, expecteddeliverydate date, "
        "actualdeliverydate timestamp_ntz, orderdate timestamp_ntz",
    )
    cust = spark.createDataFrame([("C1", dt.date(2024, 3, 2))], "customerid string, registrationdate date")
    row = customers.cohort_behavior(orders, cust).first()
    assert (row.cohort, row.total_orders, row.late_delivery_rate) == ("New", 1, None)


def _typed_orders(spark, rows):
    schema = ("orderid string, customerid string, orderdate timestamp_ntz, shipdate timestamp_ntz, expecteddeliverydate timestamp_ntz, "
              "actualdeliverydate timestamp_ntz, orderstatus string, shippingmethod string, shippingcost_ngn decimal(15,4), "
              "shippingcity string, paymentstatus string, totalamount_ngn decimal(15,4), shippingtype string")
    full = [(r["orderid"], r.get("customerid", "C1"), None, None, r.get("expected"), r.get("actual"), r.get("status", "delivered"),
             r.get("method", "Standard"), None, r.get("city", "Port Harcourt"), None, Decimal("1"), None) for r in rows]
    return spark.createDataFrame(full, schema)


def test_delay_statistics_ignore_outliers_beyond_thirty_days(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [{"orderid": f"O{i}", "expected": base, "actual": base + dt.timedelta(days=d)} for i, d in enumerate([1, 3])]
    plain = typed_reports.delay_by_shipping_method(_typed_orders(spark, rows)).first()
    assert (plain.avg_delivery_delay, plain.stddev_delivery_delay) == (2.0, 1.0)
    with_31 = rows + [{"orderid": "O9", "expected": base, "actual": base + dt.timedelta(days=31)}]
    capped = typed_reports.trimmed_delay_by_shipping_method(_typed_orders(spark, with_31)).first()
    assert (capped.avg_delay_capped, capped.stddev_delay_capped) == (2.0, 1.0)
    with_30 = rows + [{"orderid": "O9", "expected": base, "actual": base + dt.timedelta(days=30)}]
    assert typed_reports.trimmed_delay_by_shipping_method(_typed_orders(spark, with_30)).first().avg_delay_capped == 11.33


def test_delay_buckets_split_as_documented(spark):
    base = dt.datetime(2024, 6, 1)
    rows = [{"orderid": f"O{i}", "expected": base, "actual": base + dt.timedelta(days=d)} for i, d in enumerate([0, 1, 3, 4, 7, 8])]
    cust = spark.createDataFrame([("C1", dt.datetime(2024, 3, 1))], "customerid string, registrationdate timestamp_ntz")
    got = {r.delay_bucket: r.total_orders for r in typed_reports.delay_buckets(_typed_orders(spark, rows), cust).collect()}
    assert got == {"On time / Early": 1, "0-3 days late": 2, "4-7 days late": 2, "8+ days late": 1}


def test_new_customer_cancellation_rate_weighs_orders_not_customers(spark):
    rows = [{"orderid": f"O{i}", "status": "Cancelled" if i == 0 else "delivered"} for i in range(3)]
    rows += [{"orderid": "O8", "customerid": "C2", "status": "cancelled"}, {"orderid": "O9", "customerid": "C3", "status": "cancelled"}]
    cust = spark.createDataFrame(
        [("C1", dt.datetime(2024, 3, 1)), ("C2", dt.datetime(2024, 5, 1)), ("C3", dt.datetime(2023, 1, 1))],
        "customerid string, registrationdate timestamp_ntz",
    )
    assert typed_reports.new_customer_cancellation_rate(_typed_orders(spark, rows), cust).first().cancellation_rate == 50.0
    assert typed_reports.new_customer_cancellation_rate(_typed_orders(spark, rows), cust.limit(0)).first().cancellation_rate is None


def test_stockout_cancellations_count_each_order_once(spark):
    # O1 has two lines of one product and one of another with the same name; O3 was delivered and O4 went elsewhere.
    orders = _typed_orders(spark, [{"orderid": "O1", "status": "Cancelled"}, {"orderid": "O2", "status": "cancelled"}, {"orderid": "O3"},
                                   {"orderid": "O4", "status": "cancelled", "city": "Lagos"}])
    lines = [("O1", "P1"), ("O1", "P1"), ("O1", "P2"), ("O2", "P2"), ("O3", "P1"), ("O4", "P1"), ("O1", "P3"), ("O2", "P3"), ("O1", "P4")]
    items = spark.createDataFrame(lines, "orderid string, productid string")
    prod = spark.createDataFrame(
        [("P1", "Soap", "Home", "OutOfStock"), ("P2", "Soap", "Home", "outofstock"), ("P3", "Lamp", "Home", "Active"), ("P4", "Rug", "Home", "OutOfStock")],
        "productid string, productname string, category string, productstatus string",
    )
    got = typed_reports.stockout_cancellations(orders, items, prod, min_orders=1).collect()
    assert [tuple(r) for r in got] == [("Soap", "Home", 2)]
    assert [r.productname for r in typed_reports.stockout_cancellations(orders, items, prod, min_orders=0).collect()] == ["Soap", "Rug"]


def test_repeat_rate_uses_delays_from_any_city(spark):
    base = dt.datetime(2024, 6, 1)
    rows = [{"orderid": "O1"}, {"orderid": "O2", "city": "Lagos", "expected": base, "actual": base + dt.timedelta(days=4)}]
    cust = spark.createDataFrame([("C1", dt.datetime(2024, 4, 1))], "customerid string, registrationdate timestamp_ntz")
    row = typed_reports.repeat_rate_by_delay(_typed_orders(spark, rows), cust).first()
    assert (row.had_delay, row.total_customers, row.repeat_customers) == (1, 1, 0)


def test_typed_parsers_are_strict(spark):
    df = raw(spark, "raw_products", [
        {"productid": "P1", "weight_kg": "1.5e1", "launchdate": "2024/3/5", "stockquantity": " 7 ", "productstatus": " "},
        {"productid": "P2", "weight_kg": " -2.345 ", "launchdate": "05/03/2024", "stockquantity": "", "productstatus": "Active"},
    ])
    rows = {r.productid: r for r in typed.typed_products(df).collect()}
    assert (rows["P1"].weight_kg, rows["P1"].launchdate, rows["P1"].stockquantity, rows["P1"].productstatus) == (
        None, dt.datetime(2024, 3, 5), 7, None)
    assert (rows["P2"].weight_kg, rows["P2"].launchdate, rows["P2"].stockquantity) == (Decimal("-2.35"), None, None)
    sup = raw(spark, "raw_suppliers", [{"supplierid": "S1", "supplierrating": r} for r in ("10", " 3 ", "4.5", "n/a", "", None)])
    assert [r.supplierrating for r in typed.typed_suppliers(sup).collect()] == [10, 3, None, None, None, None]


def test_load_rules_reject_repeated_keys_missing_columns_and_orphans(spark):
    # A made-up typed layout: C2 has two different rows, O2 names C2, O3 lacks a city.
    cust = spark.createDataFrame([("C1", "x"), ("C1", "x"), ("C2", "a"), ("C2", "b"), (None, "y")], "customerid string, city string")
    cust = cust.withColumns({"registrationdate": F.lit(None).cast("timestamp_ntz"), "lastlogindate": F.lit(None).cast("timestamp_ntz"),
                             "customersegment": F.lit(None).cast("string")})
    orders = _typed_orders(spark, [{"orderid": "O1"}, {"orderid": "O2", "customerid": "C2"}, {"orderid": "O3", "city": None}])
    sup = spark.createDataFrame([("S1", "n", 1)], "supplierid string, suppliername string, supplierrating int")
    prod = typed.typed_products(raw(spark, "raw_products", [{"productid": "P1", "productname": "n", "category": "c", "supplierid": "S1",
                                                              "unitprice": "1", "launchdate": "2024/1/1"}]))
    items = typed.typed_order_items(raw(spark, "raw_order_items", [
        {"orderitemid": "I1", "orderid": "O1", "productid": "P1", "quantity": "1", "unitpriceatpurchase_ngn": "1"},
        {"orderitemid": "I2", "orderid": "O2", "productid": "P1", "quantity": "1", "unitpriceatpurchase_ngn": "1"}]))
    result = typed_tables.apply_load_rules({"customers": cust.select("customerid", "city", "registrationdate", "lastlogindate", "customersegment"),
                                            "orders": orders, "supplier": sup, "products": prod, "order_items": items})
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in typed_tables.load_counts(result).collect()}
    assert counts == {"customers": (1, 3), "orders": (1, 2), "supplier": (1, 0), "products": (1, 0), "order_items": (1, 1)}
    reasons = {json_row: reason for _, reason, json_row in result["customers"][1].collect()}
    assert sorted(reasons.values()) == ["key_null", "key_repeat", "key_repeat"]
    order_reasons = sorted(r.reason for r in result["orders"][1].collect())
    assert order_reasons == ["not_null:shippingcity", "reference:customerid"]


def test_category_repairs(spark):
    prod = spark.createDataFrame(
        [("P1", " local crafts "), ("P2", "HEALTH & BEAUTY"), ("P3", "Automotive Parts (old)"), ("P4", "Books")],
        "productid string, category string",
    )
    loaded = {"products": prod, "order_items": spark.createDataFrame([], "totalitemprice_ngn decimal(10,2), quantity int, unitpriceatpurchase_ngn decimal(10,2)"),
              "supplier": spark.createDataFrame([], "supplierrating int")}
    repaired = {r.productid: r.category for r in typed_tables.repair(loaded)["products"].collect()}
    assert repaired == {"P1": "Local Crafts", "P2": "Health & Beauty", "P3": "Automotive Parts", "P4": "Books"}
    counts = {r.repair: r.rows_changed for r in typed_tables.repair_counts(loaded).collect()}
    assert (counts["category_trim"], counts["category_merge"]) == (1, 3)


def test_unknown_raw_table_is_refused(spark):
    from orderlens.sources.raw import read_raw
    with pytest.raises(ValueError):
        read_raw(spark, "/nowhere", "raw_everything")
    with pytest.raises(AnalysisException):
        read_raw(spark, "/nowhere", "raw_orders")


def test_reconcile_can_focus_on_given_orders(spark):
    orders = raw(spark, "raw_orders", [{"orderid": "O1", "totalamount_ngn": "30"}, {"orderid": "O2", "totalamount_ngn": "5"}])
    items = raw(spark, "raw_order_items", [
        {"orderitemid": "I1", "orderid": "O1", "quantity": "1", "unitpriceatpurchase_ngn": "10", "totalitemprice_ngn": "10"},
        {"orderitemid": "I2", "orderid": "O1", "quantity": "2", "unitpriceatpurchase_ngn": "10", "totalitemprice_ngn": None}])
    got = audits.reconcile_order_totals(cleanse.silver_orders(orders), cleanse.silver_order_items(items), order_ids=["O1"]).collect()
    assert [(r.orderid, r.lines_total, r.difference) for r in got] == [("O1", Decimal("30.00"), Decimal("0.00"))]


def test_typed_reports_take_another_market(spark):
    orders = _typed_orders(spark, [{"orderid": "O1", "city": "LAGOS", "status": "Cancelled"}, {"orderid": "O2"}])
    lagos = typed_reports.market_order_totals(orders, market="Lagos").first()
    assert (lagos.totalorders, lagos.cancelledorders) == (1, 1)


def test_cutoff_day_is_existing_in_gold_and_new_in_typed_track(spark):
    cust = spark.createDataFrame([("C1", dt.date(2024, 3, 1))], "customerid string, registrationdate date")
    orders = spark.createDataFrame(
        [("O1", "C1", "Port Harcourt", "DELIVERED", None, None, None)],
        "orderid string, customerid string, shippingcity string, orderstatus string, expecteddeliverydate date, "
        "actualdeliverydate timestamp_ntz, orderdate timestamp_ntz",
    )
    assert customers.cohort_behavior(orders, cust).first().cohort == "Existing"
    typed_cust = spark.createDataFrame([("C1", dt.datetime(2024, 3, 1, 9, 30))], "customerid string, registrationdate timestamp_ntz")
    assert typed_reports.new_customer_count(typed_cust).first().customer_acquired_2024 == 1


def test_delivery_on_the_expected_day_is_a_delay_only_in_the_typed_scorecard(spark):
    # A made-up cancelled order expected on 5 March and delivered that day at 10:00.
    expected, actual = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 10)
    typed_orders = _typed_orders(spark, [{"orderid": "O1", "status": "cancelled", "expected": expected, "actual": actual}])
    cust = spark.createDataFrame([("C1", dt.datetime(2024, 3, 2))], "customerid string, registrationdate timestamp_ntz")
    sup = spark.createDataFrame([("S1", "Supplier One")], "supplierid string, suppliername string")
    prod = spark.createDataFrame([("P1", "S1", "active", 5)], "productid string, supplierid string, productstatus string, stockquantity int")
    items = spark.createDataFrame([("O1", "P1", None)], "orderid string, productid string, returnstatus string")
    typed_row = typed_reports.supplier_constraints_new_customers(sup, prod, items, typed_orders, cust).first()
    assert (typed_row.cancelledorders, typed_row.cancelledduetodelay) == (1, 1)

    silver_orders = spark.createDataFrame(
        [("O1", "Port Harcourt", "CANCELLED", "PAID", expected.date(), actual)],
        "orderid string, shippingcity string, orderstatus string, paymentstatus string, expecteddeliverydate date, "
        "actualdeliverydate timestamp_ntz",
    )
    silver_products = spark.createDataFrame([("P1", "S1", "ACTIVE", "Healthy Stock")], "productid string, supplierid string, productstatus string, stockhealth string")
    silver_suppliers = spark.createDataFrame([("S1",)], "supplierid string")
    gold_row = suppliers.supplier_fulfillment(silver_orders, items, silver_products, silver_suppliers).first()
    assert (gold_row.total_cancelled_products, gold_row.due_to_delays_cancel) == (1, 0)


@pytest.mark.parametrize("checkpoint", [True, False])
def test_demand_rank_is_the_same_with_or_without_checkpoint(spark, checkpoint):
    o, it, p = _demand_inputs(spark, [9, 8, 7, 6, 5, 9, 2, 1, 1, 1])
    got = products.top_demand_cancelled_products(o, it, p, checkpoint=checkpoint)
    assert sorted((r.productid, r.total_orders, r.total_orders_percent) for r in got.collect()) == [
        ("P0", 9, 18.37), ("P5", 9, 18.37)]
