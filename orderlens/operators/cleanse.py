"""Cleansing of the raw extracts into the silver tables.

Each function takes one raw DataFrame and returns its silver table.  All are
narrow projections (plus one filter for customers): no shuffle, and every
rule is a native column expression, so a whole table is one code-generated
stage.  ``run_ts`` stamps ``ingestion_time``; a load passes one value to all
five tables, and by default the query's own start time is used.

Rules that compute several outputs from one raw value (stock, line totals,
phones) read the raw value in a single projection, so no output sees an
already-replaced value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import dates, phones, text
from orderlens.functions.numbers import parse_decimal, parse_int, round_money, times_price

# Shapes of order, ship and delivery timestamps: (regex, pattern), first match wins.
ORDER_TIMESTAMP_SHAPES: tuple[tuple[str, str], ...] = (
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", "MM/dd/yyyy HH:mm"),
    (r"^\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}[AP]M\z", "dd-MMM-yyyy hh:mma"),
    (r"^\d{14}\z", "yyyyMMddHHmmss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
)
MISSING_DATE_MARKER = "Invalid Date String"

# Shapes of the expected delivery date.
EXPECTED_DATE_SHAPES: tuple[tuple[str, str], ...] = (
    (r"^\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
)

# Launch dates: day-first when the text starts with nn/nn/nnnn, else year-first.
LAUNCH_DATE_SHAPES: tuple[tuple[str, str], ...] = (
    (r"^\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"),
    (r"", "yyyy/M/d"),
)

# Suppliers whose negative stock is a known supplier-side problem.
NEGATIVE_STOCK_WATCHLIST: tuple[str, ...] = ("S002", "S004", "S005", "S006", "S007")

# First digit of a rating, with one optional decimal.
RATING_PATTERN = r"\d(\.\d)?"

DUPLICATE_MARKER = "D"


def _ingestion_time(run_ts: dt.datetime | None) -> Column:
    if run_ts is None:
        return F.localtimestamp().alias("ingestion_time")
    return F.lit(run_ts).cast("timestamp_ntz").alias("ingestion_time")


def order_timestamp(raw: Column, on_error: str = "raise") -> Column:
    """Order, ship or delivery text as timestamp_ntz by the four accepted shapes."""
    return dates.timestamp_by_shape(raw, ORDER_TIMESTAMP_SHAPES, MISSING_DATE_MARKER, on_error, "order timestamp")


def expected_date(raw: Column, on_error: str = "raise") -> Column:
    return dates.date_by_shape(raw, EXPECTED_DATE_SHAPES, on_error, "expected delivery date")


def launch_date(raw: Column, on_error: str = "raise") -> Column:
    return dates.date_by_shape(raw, LAUNCH_DATE_SHAPES, on_error, "launch date")


def login_timestamp(raw: Column, on_error: str = "raise") -> Column:
    """``M/d/yyyy H:mm``; NULL and ``''`` give NULL."""
    return dates.timestamp_by_shape(
        text.blank_to_null(raw), [(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z", "M/d/yyyy H:mm")], None, on_error, "last login"
    )


def drop_marked_duplicates(customers: DataFrame, marker: str = DUPLICATE_MARKER) -> DataFrame:
    """Drop rows whose id is NULL or carries the duplicate marker anywhere."""
    cid = F.col("customerid")
    return customers.filter(cid.isNotNull() & ~cid.contains(marker))


def silver_customers(raw_customers: DataFrame, run_ts: dt.datetime | None = None, on_error: str = "raise") -> DataFrame:
    kept = drop_marked_duplicates(raw_customers).withColumn("_digits", phones.phone_digits(F.col("phone")))
    d = F.col("_digits")
    return kept.select(
        "customerid",
        "firstname",
        "lastname",
        "email",
        F.trim("address").alias("address"),
        "city",
        F.coalesce(F.col("postalcode"), F.lit("NA")).alias("postalcode"),
        dates.month_first_date(F.col("registrationdate"), on_error, "registration date").alias("registrationdate"),
        login_timestamp(F.col("lastlogindate"), on_error).alias("lastlogindate"),
        text.customer_segment(F.col("customersegment")).alias("customersegment"),
        dates.month_first_date(F.col("dateofbirth"), on_error, "date of birth").alias("dateofbirth"),
        phones.customer_phone(d).alias("phone"),
        phones.customer_phone_extension(d).alias("phone_extension"),
        _ingestion_time(run_ts),
    )


def silver_orders(raw_orders: DataFrame, run_ts: dt.datetime | None = None, on_error: str = "raise") -> DataFrame:
    def money(c: str) -> Column:
        return round_money(parse_decimal(F.col(c), on_error, c))

    return raw_orders.select(
        "orderid",
        "customerid",
        order_timestamp(F.col("orderdate"), on_error).alias("orderdate"),
        order_timestamp(F.col("shipdate"), on_error).alias("shipdate"),
        expected_date(F.col("expecteddeliverydate"), on_error).alias("expecteddeliverydate"),
        order_timestamp(F.col("actualdeliverydate"), on_error).alias("actualdeliverydate"),
        text.order_status(F.col("orderstatus")).alias("orderstatus"),
        text.shipping_method(F.col("shippingmethod")).alias("shippingmethod"),
        F.coalesce(money("shippingcost_ngn"), F.lit(0).cast("decimal(18,2)")).alias("shippingcost_ngn"),
        F.trim("shippingaddress").alias("shippingaddress"),
        "shippingcity",
        "shippingstate",
        "shippingpostalcode",
        "shippingcountry",
        text.payment_method(F.col("paymentmethod")).alias("paymentmethod"),
        text.payment_status(F.col("paymentstatus")).alias("paymentstatus"),
        F.coalesce(F.col("discountcode"), F.lit("UNAVAILABLE")).alias("discountcode"),
        F.coalesce(money("discountamount_ngn"), F.lit(0).cast("decimal(18,2)")).alias("discountamount_ngn"),
        money("totalamount_ngn").alias("totalamount_ngn"),
        _ingestion_time(run_ts),
    )


def supplier_rating(raw: Column) -> Column:
    """The first digit with an optional following '.digit'; none gives 0."""
    found = F.regexp_substr(raw, F.lit(RATING_PATTERN))
    return F.coalesce(found.cast("decimal(2,1)"), F.lit(0).cast("decimal(2,1)"))


def silver_suppliers(raw_suppliers: DataFrame, run_ts: dt.datetime | None = None, on_error: str = "raise") -> DataFrame:
    d = phones.phone_digits(F.col("phone"))
    years = F.round(parse_decimal(F.col("yearsinbusiness"), on_error, "years in business"), 0).cast("int")
    return raw_suppliers.select(
        "supplierid",
        "suppliername",
        "country",
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        "contactemail",
        phones.supplier_phone(d).alias("phone"),
        F.coalesce(years, F.lit(0)).alias("yearsinbusiness"),
        supplier_rating(F.col("supplierrating")).alias("supplierrating"),
        _ingestion_time(run_ts),
    )


def reconcile_stock(q: Column, status: Column, supplierid: Column) -> dict[str, Column]:
    """Stock, status, health and anomaly flag, all from the raw stock ``q``."""
    st = F.upper(status)
    return {
        "stockquantity": F.when(q.isNull() | (q < 0), F.lit(0)).otherwise(F.round(q, 0)).cast("int"),
        "productstatus": F.when((q > 0) & (st == "OUTOFSTOCK"), F.lit("ACTIVE")).when(q <= 0, F.lit("OUTOFSTOCK")).otherwise(st),
        "stockhealth": F.when(q < 0, F.lit("Negative Stock"))
        .when(q == 0, F.lit("Zero Stock"))
        .when(q.isNull(), F.lit("Null Stock"))
        .otherwise(F.lit("Healthy Stock")),
        "stockanomalyflag": F.when((q < 0) & supplierid.isin(*NEGATIVE_STOCK_WATCHLIST), F.lit("Supplier-specific Negative Stock"))
        .when(q < 0, F.lit("Unexpected Negative stock"))
        .when(q.isNull(), F.lit("Missing"))
        .otherwise(F.lit("Valid")),
    }


def silver_products(raw_products: DataFrame, run_ts: dt.datetime | None = None, on_error: str = "raise") -> DataFrame:
    parsed = raw_products.withColumn("_q", parse_decimal(F.col("stockquantity"), on_error, "stock quantity"))
    stock = reconcile_stock(F.col("_q"), F.col("productstatus"), F.col("supplierid"))
    return parsed.select(
        "productid",
        "productname",
        F.trim("category").alias("category"),
        "supplierid",
        round_money(F.abs(parse_decimal(F.col("unitprice"), on_error, "unit price"))).alias("unitprice"),
        stock["stockquantity"].alias("stockquantity"),
        stock["productstatus"].alias("productstatus"),
        stock["stockhealth"].alias("stockhealth"),
        stock["stockanomalyflag"].alias("stockanomalyflag"),
        launch_date(F.col("launchdate"), on_error).alias("launchdate"),
        round_money(parse_decimal(F.col("weight_kg"), on_error, "weight")).alias("weight_kg"),
        _ingestion_time(run_ts),
    )


def repaired_line_total(q: Column, product: Column, t: Column) -> Column:
    """Quantity times price, rounded; the stated total where one of the two is missing.  A right total is the product, so it needs no case of its own."""
    return round_money(F.when(t.isNull() & q.isNotNull(), product).otherwise(F.coalesce(product, t)))


def silver_order_items(raw_items: DataFrame, run_ts: dt.datetime | None = None, on_error: str = "raise") -> DataFrame:
    parsed = raw_items.select(
        "orderitemid",
        "orderid",
        "productid",
        "returnstatus",
        parse_int(F.col("quantity"), on_error, "quantity").alias("_q"),
        parse_decimal(F.col("unitpriceatpurchase_ngn"), on_error, "unit price").alias("_p"),
        parse_decimal(F.col("totalitemprice_ngn"), on_error, "line total").alias("_t"),
        times_price(parse_int(F.col("quantity"), on_error, "quantity"), F.col("unitpriceatpurchase_ngn")).alias("_product"),
    )
    q, p, t = F.col("_q"), F.col("_p"), F.col("_t")
    return parsed.select(
        "orderitemid",
        "orderid",
        "productid",
        F.when(q < 0, F.lit(0)).otherwise(q).alias("quantity"),
        round_money(p).alias("unitpriceatpurchase_ngn"),
        repaired_line_total(q, F.col("_product"), t).alias("totalitemprice_ngn"),
        F.coalesce(F.col("returnstatus"), F.lit("Unknown")).alias("returnstatus"),
        _ingestion_time(run_ts),
    )


SILVER_BUILDERS = {
    "customers": ("raw_customers", silver_customers),
    "orders": ("raw_orders", silver_orders),
    "suppliers": ("raw_suppliers", silver_suppliers),
    "products": ("raw_products", silver_products),
    "order_items": ("raw_order_items", silver_order_items),
}
"""Silver table name -> (raw extract it reads, cleansing function)."""


# DuckDB statements of the silver tables, over views named like the raw
# extracts; the tests compare each table with its statement.  ingestion_time
# is NULL there.

def _fold_sql(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _order_timestamp_sql(c: str) -> str:
    return f"""CASE
        WHEN contains({c}, 'Invalid Date String') THEN NULL
        WHEN regexp_matches({c}, '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}$') THEN try_strptime({c}, '%m/%d/%Y %H:%M')
        WHEN regexp_matches({c}, '^\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}} \\d{{2}}:\\d{{2}}[AP]M$') THEN try_strptime({c}, '%d-%b-%Y %I:%M%p')
        WHEN regexp_matches({c}, '^\\d{{14}}$') THEN try_strptime({c}, '%Y%m%d%H%M%S')
        WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
    END"""


def _expected_date_sql(c: str) -> str:
    return f"""CASE
        WHEN regexp_matches({c}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try_strptime({c}, '%m/%d/%Y')::DATE
        WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')::DATE
    END"""


def _money_sql(c: str) -> str:
    return f"round(try_cast(trim({c}, ' ') AS DECIMAL(24,8)), 2)::DECIMAL(18,2)"


def _segment_sql(raw: str) -> str:
    s = _fold_sql(raw)
    return f"""CASE
           WHEN starts_with({s}, 'VIP') THEN 'VIP'
           WHEN starts_with({s}, 'PLATINUM') THEN 'PLATINUM'
           WHEN starts_with({s}, 'GOLD') THEN 'GOLD'
           WHEN starts_with({s}, 'NEW') THEN 'NEW'
           WHEN starts_with({s}, 'STANDARD') OR {s} = 'STD.' THEN 'STANDARD'
           WHEN starts_with({s}, 'SILVER') THEN 'SILVER'
           WHEN starts_with({s}, 'BRONZE') THEN 'BRONZE'
           WHEN {raw} IS NULL THEN 'UNCLASSIFIED'
           ELSE {s}
       END"""


def _order_status_sql(raw: str) -> str:
    st = _fold_sql(raw)
    return f"""CASE
           WHEN starts_with({st}, 'CANCEL') THEN 'CANCELLED'
           WHEN starts_with({st}, 'DELIVERED') THEN 'DELIVERED'
           WHEN starts_with({st}, 'PENDING') THEN 'PENDING'
           WHEN starts_with({st}, 'RETURNED') THEN 'RETURNED'
           WHEN starts_with({st}, 'SHIPPED') THEN 'SHIPPED'
           WHEN starts_with({st}, 'PARTIALLY SHIPPED') THEN 'PARTIALLY SHIPPED'
           WHEN starts_with({st}, 'PROCESSING') THEN 'PROCESSING'
       END"""


def _shipping_method_sql(raw: str) -> str:
    sm = _fold_sql(raw)
    return f"""CASE
           WHEN starts_with({sm}, 'STANDARD') OR {sm} = 'STD.' THEN 'STANDARD'
           WHEN starts_with({sm}, 'INTERSTATE BUS') THEN 'INTERSTATE BUS'
           WHEN starts_with({sm}, 'EXPRESS') THEN 'EXPRESS'
           WHEN starts_with({sm}, 'LOCAL PICKUP (PH ONLY)') THEN 'LOCAL PICKUP (PH ONLY)'
           ELSE {sm}
       END"""


def _payment_method_sql(raw: str) -> str:
    pm = _fold_sql(raw)
    return f"""CASE
           WHEN starts_with({pm}, 'CREDIT') THEN 'CREDIT CARD'
           WHEN starts_with({pm}, 'CASH') THEN 'CASH ON DELIVERY (PH ONLY)'
           WHEN starts_with({pm}, 'BANK') THEN 'BANK TRANSFER'
           WHEN starts_with({pm}, 'CARD') THEN 'CARD(PAYSTACK/FLUTTERWAVE)'
           WHEN starts_with({pm}, 'USSD') THEN 'USSD'
           WHEN starts_with({pm}, 'PAYPAL') THEN 'PAYPAL'
           ELSE 'UNKNOWN'
       END"""


def _payment_status_sql(raw: str) -> str:
    ps = _fold_sql(raw)
    return f"""CASE
           WHEN starts_with({ps}, 'AUTHORIZED') THEN 'AUTHORIZED'
           WHEN starts_with({ps}, 'PAID') THEN 'PAID'
           WHEN starts_with({ps}, 'FAILED') THEN 'FAILED'
           WHEN starts_with({ps}, 'REFUNDED') THEN 'REFUNDED'
           WHEN starts_with({ps}, 'PENDING') THEN 'PENDING PAYMENT'
           ELSE 'UNKNOWN'
       END"""


SILVER_CUSTOMERS_SQL = f"""
SELECT customerid, firstname, lastname, email, trim(address, ' ') AS address, city,
       coalesce(postalcode, 'NA') AS postalcode,
       try_strptime(nullif(regexp_extract(registrationdate, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), ''), '%m/%d/%Y')::DATE AS registrationdate,
       try_strptime(nullif(lastlogindate, ''), '%m/%d/%Y %H:%M') AS lastlogindate,
       {_segment_sql('customersegment')} AS customersegment,
       try_strptime(nullif(regexp_extract(dateofbirth, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), ''), '%m/%d/%Y')::DATE AS dateofbirth,
       CASE
           WHEN length(d) < 10 THEN NULL
           WHEN starts_with(d, '1') THEN '+1' || substr(d, 1, 10)
           WHEN starts_with(d, '001') THEN '+1' || substr(d, 4, 10)
           ELSE substr(d, 1, 10)
       END AS phone,
       CASE
           WHEN length(d) > 10 AND starts_with(d, '001') THEN substr(d, 14)
           WHEN length(d) > 10 THEN substr(d, 11)
           ELSE ' '
       END AS phone_extension,
       NULL::TIMESTAMP AS ingestion_time
FROM (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d
    FROM raw_customers
    WHERE customerid IS NOT NULL AND NOT contains(customerid, 'D')
)
"""

SILVER_ORDERS_SQL = f"""
SELECT orderid, customerid,
       {_order_timestamp_sql('orderdate')} AS orderdate,
       {_order_timestamp_sql('shipdate')} AS shipdate,
       {_expected_date_sql('expecteddeliverydate')} AS expecteddeliverydate,
       {_order_timestamp_sql('actualdeliverydate')} AS actualdeliverydate,
       {_order_status_sql('orderstatus')} AS orderstatus,
       {_shipping_method_sql('shippingmethod')} AS shippingmethod,
       coalesce({_money_sql('shippingcost_ngn')}, 0) AS shippingcost_ngn,
       trim(shippingaddress, ' ') AS shippingaddress, shippingcity, shippingstate, shippingpostalcode, shippingcountry,
       {_payment_method_sql('paymentmethod')} AS paymentmethod,
       {_payment_status_sql('paymentstatus')} AS paymentstatus,
       coalesce(discountcode, 'UNAVAILABLE') AS discountcode,
       coalesce({_money_sql('discountamount_ngn')}, 0) AS discountamount_ngn,
       {_money_sql('totalamount_ngn')} AS totalamount_ngn,
       NULL::TIMESTAMP AS ingestion_time
FROM raw_orders
"""

SILVER_SUPPLIERS_SQL = """
SELECT supplierid, suppliername, country, coalesce(region, 'Unknown') AS region, contactemail,
       CASE
           WHEN length(d) > 10 AND starts_with(d, '1') THEN '+1 ' || substr(d, 2, 10)
           WHEN length(d) > 10 AND starts_with(d, '0') THEN substr(d, 2, 10)
           ELSE substr(d, 1, 10)
       END AS phone,
       coalesce(round(try_cast(trim(yearsinbusiness, ' ') AS DECIMAL(24,8)), 0)::INTEGER, 0) AS yearsinbusiness,
       coalesce(nullif(regexp_extract(supplierrating, '\\d(\\.\\d)?', 0), '')::DECIMAL(2,1), 0)::DECIMAL(2,1) AS supplierrating,
       NULL::TIMESTAMP AS ingestion_time
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM raw_suppliers)
"""

SILVER_PRODUCTS_SQL = """
SELECT productid, productname, trim(category, ' ') AS category, supplierid,
       round(abs(try_cast(trim(unitprice, ' ') AS DECIMAL(24,8))), 2)::DECIMAL(18,2) AS unitprice,
       CASE WHEN q IS NULL OR q < 0 THEN 0 ELSE round(q, 0)::INTEGER END AS stockquantity,
       CASE WHEN q > 0 AND st = 'OUTOFSTOCK' THEN 'ACTIVE' WHEN q <= 0 THEN 'OUTOFSTOCK' ELSE st END AS productstatus,
       CASE WHEN q < 0 THEN 'Negative Stock' WHEN q = 0 THEN 'Zero Stock' WHEN q IS NULL THEN 'Null Stock' ELSE 'Healthy Stock' END
           AS stockhealth,
       CASE
           WHEN q < 0 AND supplierid IN ('S002', 'S004', 'S005', 'S006', 'S007') THEN 'Supplier-specific Negative Stock'
           WHEN q < 0 THEN 'Unexpected Negative stock'
           WHEN q IS NULL THEN 'Missing'
           ELSE 'Valid'
       END AS stockanomalyflag,
       CASE
           WHEN regexp_matches(launchdate, '^\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(launchdate, '%d/%m/%Y')::DATE
           ELSE try_strptime(launchdate, '%Y/%m/%d')::DATE
       END AS launchdate,
       round(try_cast(trim(weight_kg, ' ') AS DECIMAL(24,8)), 2)::DECIMAL(18,2) AS weight_kg,
       NULL::TIMESTAMP AS ingestion_time
FROM (
    SELECT *, try_cast(trim(stockquantity, ' ') AS DECIMAL(24,8)) AS q, upper(productstatus) AS st
    FROM raw_products
)
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT orderitemid, orderid, productid,
       CASE WHEN q < 0 THEN 0 ELSE q END AS quantity,
       round(p, 2)::DECIMAL(18,2) AS unitpriceatpurchase_ngn,
       (CASE WHEN q * p <> t OR (t IS NULL AND q IS NOT NULL) THEN round(q * p, 2) ELSE round(t, 2) END)::DECIMAL(18,2)
           AS totalitemprice_ngn,
       coalesce(returnstatus, 'Unknown') AS returnstatus,
       NULL::TIMESTAMP AS ingestion_time
FROM (
    SELECT *,
           CASE WHEN regexp_matches(trim(quantity, ' '), '^[+-]?\\d+$') THEN trim(quantity, ' ')::INTEGER END AS q,
           try_cast(trim(unitpriceatpurchase_ngn, ' ') AS DECIMAL(24,8)) AS p,
           try_cast(trim(totalitemprice_ngn, ' ') AS DECIMAL(24,8)) AS t
    FROM raw_order_items
)
"""

SILVER_CTES_SQL = f"""silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_orders AS ({SILVER_ORDERS_SQL}),
silver_suppliers AS ({SILVER_SUPPLIERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL})"""
"""The five silver tables as DuckDB common table expressions, for a ``WITH`` clause."""
