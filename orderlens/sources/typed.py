"""Parsing the raw extracts into the typed layout of the second reporting track.

This layout is narrower than the silver one and parses strictly: a field
of the wrong shape becomes NULL instead of failing the job, and key and
reference rules are applied afterwards when the tables are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import dates
from orderlens.functions.numbers import exact_decimal, plain_decimal_text
from orderlens.functions.text import blank_to_null

# Month-first timestamps with one or two digits for month, day and hour.
MONTH_FIRST_TIMESTAMP = (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z", "M/d/yyyy H:mm")
MONTH_FIRST_DATE = (r"^\d{1,2}/\d{1,2}/\d{4}\z", "M/d/yyyy")
YEAR_FIRST_SLASH_DATE = (r"^\d{4}/\d{1,2}/\d{1,2}\z", "yyyy/M/d")


def _timestamp(raw: Column, shape: tuple[str, str]) -> Column:
    return dates.timestamp_by_shape(raw, [shape], on_error="null")


def _midnight(raw: Column, shape: tuple[str, str]) -> Column:
    return dates.date_by_shape(raw, [shape], on_error="null").cast("timestamp_ntz")


def guarded_decimal(raw: Column, precision: int, scale: int) -> Column:
    """Trimmed text that is a plain signed decimal, rounded half up; anything else NULL."""
    return F.when(plain_decimal_text(raw), F.round(exact_decimal(raw), scale).try_cast(f"decimal({precision},{scale})"))


def typed_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        "customerid",
        "city",
        _timestamp(F.col("registrationdate"), MONTH_FIRST_TIMESTAMP).alias("registrationdate"),
        _timestamp(F.col("lastlogindate"), MONTH_FIRST_TIMESTAMP).alias("lastlogindate"),
        "customersegment",
    )


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    def amount(c: str) -> Column:
        return F.trim(blank_to_null(F.col(c))).try_cast("decimal(15,4)")

    return raw_orders.select(
        "orderid",
        "customerid",
        _timestamp(F.col("orderdate"), MONTH_FIRST_TIMESTAMP).alias("orderdate"),
        _timestamp(F.col("shipdate"), MONTH_FIRST_TIMESTAMP).alias("shipdate"),
        _midnight(F.col("expecteddeliverydate"), MONTH_FIRST_DATE).alias("expecteddeliverydate"),
        _timestamp(F.col("actualdeliverydate"), MONTH_FIRST_TIMESTAMP).alias("actualdeliverydate"),
        "orderstatus",
        "shippingmethod",
        amount("shippingcost_ngn").alias("shippingcost_ngn"),
        "shippingcity",
        blank_to_null(F.col("paymentstatus")).alias("paymentstatus"),
        amount("totalamount_ngn").alias("totalamount_ngn"),
        blank_to_null(F.col("shippingtype")).alias("shippingtype"),
    )


def typed_suppliers(raw_suppliers: DataFrame) -> DataFrame:
    """Suppliers with the rating kept only when its trimmed text is all digits."""
    rating = F.trim(F.col("supplierrating"))
    return raw_suppliers.select(
        "supplierid",
        "suppliername",
        F.when(rating.rlike(r"^[0-9]+\z"), rating.try_cast("int")).alias("supplierrating"),
    )


def typed_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        "productid",
        "productname",
        "category",
        "supplierid",
        F.trim(F.col("unitprice")).try_cast("decimal(15,4)").alias("unitprice_ngn"),
        blank_to_null(F.trim(F.col("stockquantity"))).try_cast("int").alias("stockquantity"),
        blank_to_null(F.trim(F.col("productstatus"))).alias("productstatus"),
        _midnight(F.trim(F.col("launchdate")), YEAR_FIRST_SLASH_DATE).alias("launchdate"),
        guarded_decimal(F.col("weight_kg"), 10, 2).alias("weight_kg"),
    )


def typed_order_items(raw_items: DataFrame) -> DataFrame:
    return raw_items.select(
        "orderitemid",
        "orderid",
        "productid",
        F.trim(F.col("quantity")).try_cast("int").alias("quantity"),
        guarded_decimal(F.col("unitpriceatpurchase_ngn"), 10, 2).alias("unitpriceatpurchase_ngn"),
        guarded_decimal(F.col("totalitemprice_ngn"), 10, 2).alias("totalitemprice_ngn"),
        blank_to_null(F.trim(F.col("returnstatus"))).alias("returnstatus"),
    )


TYPED_PARSERS = {
    "customers": ("raw_customers", typed_customers),
    "orders": ("raw_orders", typed_orders),
    "supplier": ("raw_suppliers", typed_suppliers),
    "products": ("raw_products", typed_products),
    "order_items": ("raw_order_items", typed_order_items),
}
"""Typed table name -> (raw extract it reads, parser)."""


# DuckDB statements of the typed tables, over views named like the raw
# extracts; the tests compare each table with its statement.

def _ts_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') THEN try_strptime({c}, '%m/%d/%Y %H:%M') END"


def _guarded_sql(c: str, precision: int, scale: int) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN round(try_cast({t} AS DECIMAL(24,8)), {scale})::DECIMAL({precision},{scale}) END"
    )


def _int_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN try_cast({t} AS INTEGER) END"


TYPED_CUSTOMERS_SQL = f"""
SELECT customerid, city, {_ts_sql('registrationdate')} AS registrationdate, {_ts_sql('lastlogindate')} AS lastlogindate,
       customersegment
FROM raw_customers
"""

TYPED_ORDERS_SQL = f"""
SELECT orderid, customerid, {_ts_sql('orderdate')} AS orderdate, {_ts_sql('shipdate')} AS shipdate,
       CASE WHEN regexp_matches(expecteddeliverydate, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$')
            THEN try_strptime(expecteddeliverydate, '%m/%d/%Y') END AS expecteddeliverydate,
       {_ts_sql('actualdeliverydate')} AS actualdeliverydate,
       orderstatus, shippingmethod,
       try_cast(trim(nullif(shippingcost_ngn, ''), ' ') AS DECIMAL(15,4)) AS shippingcost_ngn,
       shippingcity, nullif(paymentstatus, '') AS paymentstatus,
       try_cast(trim(nullif(totalamount_ngn, ''), ' ') AS DECIMAL(15,4)) AS totalamount_ngn,
       nullif(shippingtype, '') AS shippingtype
FROM raw_orders
"""

TYPED_SUPPLIERS_SQL = """
SELECT supplierid, suppliername,
       CASE WHEN regexp_matches(trim(supplierrating, ' '), '^[0-9]+$') THEN try_cast(trim(supplierrating, ' ') AS INTEGER) END
           AS supplierrating
FROM raw_suppliers
"""

TYPED_PRODUCTS_SQL = f"""
SELECT productid, productname, category, supplierid,
       try_cast(trim(unitprice, ' ') AS DECIMAL(15,4)) AS unitprice_ngn,
       {_int_sql('stockquantity')} AS stockquantity,
       nullif(trim(productstatus, ' '), '') AS productstatus,
       CASE WHEN regexp_matches(trim(launchdate, ' '), '^\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}$')
            THEN try_strptime(trim(launchdate, ' '), '%Y/%m/%d') END AS launchdate,
       {_guarded_sql('weight_kg', 10, 2)} AS weight_kg
FROM raw_products
"""

TYPED_ORDER_ITEMS_SQL = f"""
SELECT orderitemid, orderid, productid, {_int_sql('quantity')} AS quantity,
       {_guarded_sql('unitpriceatpurchase_ngn', 10, 2)} AS unitpriceatpurchase_ngn,
       {_guarded_sql('totalitemprice_ngn', 10, 2)} AS totalitemprice_ngn,
       nullif(trim(returnstatus, ' '), '') AS returnstatus
FROM raw_order_items
"""
