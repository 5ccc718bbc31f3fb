"""Data-quality audits over the raw extracts, and previews of cleansing rules.

Audits return the offending rows (or one row per offending value with a
count).  Previews show a raw value beside what a cleansing rule makes of it,
so the rules can be reviewed before a load.  Counting audits group once and
let Spark combine partial counts map-side, so a value held by a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import phones, text
from orderlens.functions.numbers import exact_decimal, is_total
from orderlens.operators import cleanse


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``key`` held by two or more rows, with ``row_count``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _stack(parts: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """One (table_name, column_name, value) row per input row and column."""
    frames = [
        df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
        for df, table, column in parts
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def untrimmed_values(columns: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Distinct values with leading or trailing spaces, per (frame, table name, column).

    Only U+0020 counts as a space.  Rows are filtered before they are
    stacked and counted, so the shuffle carries offending values only.
    """
    pruned = [(df.select(c).filter(F.col(c) != F.trim(F.col(c))), t, c) for df, t, c in columns]
    return _stack(pruned).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def value_domains(columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct raw values (NULL included) of coded columns, with their folded form and row count.

    ``columns`` holds (frame, 'table.column') pairs.
    """
    frames = []
    for df, name in columns:
        col = name.split(".", 1)[1]
        frames.append(df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).withColumn("column_name", F.lit(name)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select("column_name", "value", text.fold(F.col("value")).alias("folded"), "row_count")


def preview_mapping(columns: Sequence[tuple[DataFrame, str, Callable[[Column], Column]]]) -> DataFrame:
    """Each distinct raw value (NULL included) beside what ``rule`` makes of it, with row counts.

    Values are counted first and the rule runs once per distinct value.
    """
    frames = []
    for df, name, rule in columns:
        col = name.split(".", 1)[1]
        counted = df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counted.select(F.lit(name).alias("column_name"), "raw_value", rule(F.col("raw_value")).alias("cleaned_value"), "row_count"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def preview_status_mappings(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    return preview_mapping(
        [
            (raw_customers, "customers.customersegment", text.customer_segment),
            (raw_orders, "orders.orderstatus", text.order_status),
            (raw_orders, "orders.shippingmethod", text.shipping_method),
            (raw_orders, "orders.paymentmethod", text.payment_method),
            (raw_orders, "orders.paymentstatus", text.payment_status),
        ]
    )


def preview_phone_cleaning(raw_customers: DataFrame, raw_suppliers: DataFrame) -> DataFrame:
    """Raw phones of customers and suppliers beside the cleaned number and extension."""
    def counted(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy(F.col("phone").alias("raw_phone")).agg(F.count(F.lit(1)).alias("row_count")).withColumn("source", F.lit(source))

    d = phones.phone_digits(F.col("raw_phone"))
    customers = counted(raw_customers, "customers").select(
        "source", "raw_phone", phones.customer_phone(d).alias("phone"), phones.customer_phone_extension(d).alias("phone_extension"), "row_count"
    )
    suppliers = counted(raw_suppliers, "suppliers").select(
        "source", "raw_phone", phones.supplier_phone(d).alias("phone"), F.lit(None).cast("string").alias("phone_extension"), "row_count"
    )
    return customers.unionByName(suppliers)


ORDER_DATE_COLUMNS = ("orderdate", "shipdate", "actualdeliverydate", "expecteddeliverydate")


def preview_date_parsing(raw_orders: DataFrame) -> DataFrame:
    """Distinct non-NULL order date texts beside the timestamp cleansing gives them.

    Text no rule accepts is shown with a NULL timestamp instead of failing.
    """
    frames = []
    for column in ORDER_DATE_COLUMNS:
        counted = (
            raw_orders.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        raw = F.col("raw_value")
        if column == "expecteddeliverydate":
            parsed = cleanse.expected_date(raw, on_error="null").cast("timestamp_ntz")
        else:
            parsed = cleanse.order_timestamp(raw, on_error="null")
        frames.append(counted.select(F.lit(column).alias("column_name"), "raw_value", parsed.alias("parsed"), "row_count"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def not_in(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key is NOT IN the parent's keys, with SQL's NULL rules.

    An empty parent keeps every child row; a NULL parent key keeps none;
    otherwise NULL child keys are dropped and the rest anti-joined.  The
    parent is reduced to distinct keys before the join, and its emptiness
    and NULLs are two scalar subqueries, so no row pairs are formed.
    """
    summary = parent.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(parent_key).isNull()).alias("nulls"))
    parent_rows = summary.select("n").scalar()
    parent_nulls = summary.select("nulls").scalar()
    keys = parent.filter(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_parent_key")).distinct()
    # Rows without a key stay out of the join, which would send them all to one task.
    named, unnamed = child.filter(F.col(child_key).isNotNull()), child.filter(F.col(child_key).isNull())
    flagged = named.join(keys.withColumn("_matched", F.lit(True)), F.col(child_key) == F.col("_parent_key"), "left")
    keep = (parent_rows == 0) | ((parent_nulls == 0) & F.col("_matched").isNull())
    return flagged.filter(keep).drop("_parent_key", "_matched").unionByName(unnamed.filter(parent_rows == 0))


def orphan_orders(raw_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Raw orders whose customer id is NOT IN the silver customers' ids."""
    cols = ["orderid", "customerid", "orderdate", "orderstatus", "shippingcity"]
    return not_in(raw_orders.select(*cols), silver_customers.select("customerid"), "customerid", "customerid").select(*cols)


def orphan_products(raw_products: DataFrame, raw_suppliers: DataFrame) -> DataFrame:
    """Raw products whose supplier id is NOT IN the raw suppliers' ids."""
    cols = ["productid", "productname", "supplierid"]
    return not_in(raw_products.select(*cols), raw_suppliers.select(F.col("supplierid").alias("sid")), "supplierid", "sid").select(*cols)


# Required ISO shapes of the raw order dates.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ORDER_DATE_SHAPES: dict[str, str] = {
    "orderdate": ISO_TIMESTAMP,
    "shipdate": ISO_TIMESTAMP,
    "actualdeliverydate": ISO_TIMESTAMP,
    "expecteddeliverydate": ISO_DATE,
}


def format_violations(df: DataFrame, key: str, shapes: dict[str, str]) -> DataFrame:
    """One (key, column_name, value) row per non-NULL value that fails its column's regex."""
    frames = [
        df.filter(F.col(c).isNotNull() & ~F.col(c).rlike(regex)).select(F.col(key), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c, regex in shapes.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def order_date_format_violations(raw_orders: DataFrame) -> DataFrame:
    return format_violations(raw_orders, "orderid", ORDER_DATE_SHAPES)


def slash_launch_dates(raw_products: DataFrame) -> DataFrame:
    """Products whose launch date is still written with slashes."""
    return raw_products.filter(F.col("launchdate").contains("/")).select("productid", "launchdate")


def _number(c: str) -> Column:
    return exact_decimal(F.col(c))


def _quantity() -> Column:
    return F.trim(F.col("quantity")).try_cast("int")


def negative_price_products(raw_products: DataFrame) -> DataFrame:
    """Every raw row of each product id that has a negative price on any row."""
    cols = ["productid", "productname", "supplierid", "unitprice"]
    bad_ids = raw_products.filter(_number("unitprice") < 0).select("productid")
    return raw_products.select(*cols).join(bad_ids, "productid", "left_semi").select(*cols)


ITEM_COLUMNS = ("orderitemid", "orderid", "productid", "quantity", "unitpriceatpurchase_ngn", "totalitemprice_ngn", "returnstatus")


def invalid_quantity_items(raw_items: DataFrame) -> DataFrame:
    return raw_items.filter(_quantity() < 1).select(*ITEM_COLUMNS)


def line_total_mismatches(raw_items: DataFrame) -> DataFrame:
    """Lines whose total is not quantity times price (exactly), or is missing for a quantity of 1 or more."""
    q, p, t = _quantity(), _number("unitpriceatpurchase_ngn"), _number("totalitemprice_ngn")
    wrong = q.isNotNull() & p.isNotNull() & t.isNotNull() & ~is_total(q, F.col("unitpriceatpurchase_ngn"), F.col("totalitemprice_ngn"))
    missing = t.isNull() & (q >= 1)
    return raw_items.filter(wrong | missing).select(*ITEM_COLUMNS)


def orders_with_invalid_items(silver_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Silver orders with at least one raw line of quantity below one, each order row once."""
    bad = raw_items.filter(_quantity() < 1).select("orderid")
    return silver_orders.join(bad, "orderid", "left_semi").select(
        "orderid", "customerid", "orderdate", "orderstatus", "paymentstatus", "totalamount_ngn"
    )


def empty_completed_returns(raw_items: DataFrame) -> DataFrame:
    q = _quantity()
    cond = (F.col("returnstatus") == "Completed") & (q.isNull() | (q <= 0)) & F.col("totalitemprice_ngn").isNull()
    return raw_items.filter(cond).select(*ITEM_COLUMNS)


def reconcile_order_totals(silver_orders: DataFrame, silver_items: DataFrame, order_ids: list[str] | None = None) -> DataFrame:
    """Each order's stated total beside the sum of its line totals, and their difference.

    ``order_ids`` limits the check to a few orders under review; the filter
    reaches both scans.  Lines are summed per order before the join.  Headers are partitioned by
    order id once; that partitioning serves both their de-duplication (a
    grouping on order id and more) and the join, so they shuffle only once.
    """
    keys = ["orderid", "paymentstatus", "discountamount_ngn", "totalamount_ngn"]
    if order_ids is not None:
        silver_orders = silver_orders.filter(F.col("orderid").isin(list(order_ids)))
        silver_items = silver_items.filter(F.col("orderid").isin(list(order_ids)))
    headers = silver_orders.select(*keys).repartition("orderid").dropDuplicates()
    sums = silver_items.groupBy("orderid").agg(F.sum("totalitemprice_ngn").cast("decimal(38,2)").alias("lines_total"))
    joined = headers.join(sums, "orderid", "left")
    return joined.select(*keys, "lines_total", (F.col("totalamount_ngn") - F.col("lines_total")).cast("decimal(38,2)").alias("difference"))


# DuckDB statements of what the audits return, over views named like the raw
# extracts; the tests compare each audit with its statement.

def _duplicates_sql(table: str, key: str) -> str:
    return f"SELECT {key}, count(*) AS row_count FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"


DUPLICATE_CUSTOMER_IDS_SQL = _duplicates_sql("raw_customers", "customerid")
DUPLICATE_ORDER_IDS_SQL = _duplicates_sql("raw_orders", "orderid")
DUPLICATE_SUPPLIER_EMAILS_SQL = _duplicates_sql("raw_suppliers", "contactemail")
DUPLICATE_PRODUCT_IDS_SQL = _duplicates_sql("raw_products", "productid")

UNTRIMMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {r} WHERE {c} <> trim({c}, ' ') GROUP BY {c}"
    for r, t, c in (
        ("raw_customers", "customers", "address"),
        ("raw_orders", "orders", "shippingmethod"),
        ("raw_orders", "orders", "paymentmethod"),
        ("raw_orders", "orders", "shippingstate"),
        ("raw_suppliers", "suppliers", "region"),
        ("raw_products", "products", "category"),
    )
)

VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, upper(trim({c}, ' ')) AS folded, count(*) AS row_count FROM {r} GROUP BY {c}"
    for r, t, c in (
        ("raw_customers", "customers", "customersegment"),
        ("raw_orders", "orders", "orderstatus"),
        ("raw_products", "products", "productstatus"),
        ("raw_order_items", "order_items", "returnstatus"),
    )
)

PREVIEW_STATUS_MAPPINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {c} AS raw_value, {rule(c)} AS cleaned_value, count(*) AS row_count FROM {r} GROUP BY {c}"
    for r, name, c, rule in (
        ("raw_customers", "customers.customersegment", "customersegment", cleanse._segment_sql),
        ("raw_orders", "orders.orderstatus", "orderstatus", cleanse._order_status_sql),
        ("raw_orders", "orders.shippingmethod", "shippingmethod", cleanse._shipping_method_sql),
        ("raw_orders", "orders.paymentmethod", "paymentmethod", cleanse._payment_method_sql),
        ("raw_orders", "orders.paymentstatus", "paymentstatus", cleanse._payment_status_sql),
    )
)

PREVIEW_PHONE_CLEANING_SQL = """
SELECT 'customers' AS source, phone AS raw_phone,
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
       count(*) AS row_count
FROM (SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM raw_customers)
GROUP BY phone, d
UNION ALL
SELECT 'suppliers', phone,
       CASE
           WHEN length(d) > 10 AND starts_with(d, '1') THEN '+1 ' || substr(d, 2, 10)
           WHEN length(d) > 10 AND starts_with(d, '0') THEN substr(d, 2, 10)
           ELSE substr(d, 1, 10)
       END,
       NULL,
       count(*)
FROM (SELECT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM raw_suppliers)
GROUP BY phone, d
"""

PREVIEW_DATE_PARSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {parse(c)}::TIMESTAMP AS parsed, count(*) AS row_count "
    f"FROM raw_orders WHERE {c} IS NOT NULL GROUP BY {c}"
    for c, parse in (
        ("orderdate", cleanse._order_timestamp_sql),
        ("shipdate", cleanse._order_timestamp_sql),
        ("actualdeliverydate", cleanse._order_timestamp_sql),
        ("expecteddeliverydate", cleanse._expected_date_sql),
    )
)

ORPHAN_ORDERS_SQL = f"""
WITH {cleanse.SILVER_CTES_SQL}
SELECT orderid, customerid, orderdate, orderstatus, shippingcity
FROM raw_orders
WHERE customerid NOT IN (SELECT customerid FROM silver_customers)
"""

ORPHAN_PRODUCTS_SQL = """
SELECT productid, productname, supplierid FROM raw_products
WHERE supplierid NOT IN (SELECT supplierid FROM raw_suppliers)
"""

ORDER_DATE_FORMAT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT orderid, '{c}' AS column_name, {c} AS value FROM raw_orders WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{p}')"
    for c, p in (
        ("orderdate", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        ("shipdate", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        ("actualdeliverydate", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        ("expecteddeliverydate", r"^\d{4}-\d{2}-\d{2}$"),
    )
)

SLASH_LAUNCH_DATES_SQL = "SELECT productid, launchdate FROM raw_products WHERE contains(launchdate, '/')"

NEGATIVE_PRICE_PRODUCTS_SQL = """
SELECT productid, productname, supplierid, unitprice FROM raw_products
WHERE productid IN (SELECT productid FROM raw_products WHERE try_cast(trim(unitprice, ' ') AS DECIMAL(24,8)) < 0)
"""

_ITEM_COLS = "orderitemid, orderid, productid, quantity, unitpriceatpurchase_ngn, totalitemprice_ngn, returnstatus"
_QTY = "CASE WHEN regexp_matches(trim(quantity, ' '), '^[+-]?\\d+$') THEN trim(quantity, ' ')::INTEGER END"

INVALID_QUANTITY_ITEMS_SQL = f"SELECT {_ITEM_COLS} FROM raw_order_items WHERE {_QTY} < 1"

LINE_TOTAL_MISMATCHES_SQL = f"""
SELECT {_ITEM_COLS} FROM (
    SELECT *, {_QTY} AS q,
           try_cast(trim(unitpriceatpurchase_ngn, ' ') AS DECIMAL(24,8)) AS p,
           try_cast(trim(totalitemprice_ngn, ' ') AS DECIMAL(24,8)) AS t
    FROM raw_order_items
)
WHERE (q IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL AND q * p <> t) OR (t IS NULL AND q >= 1)
"""

ORDERS_WITH_INVALID_ITEMS_SQL = f"""
WITH {cleanse.SILVER_CTES_SQL}
SELECT orderid, customerid, orderdate, orderstatus, paymentstatus, totalamount_ngn FROM silver_orders
WHERE orderid IN (SELECT orderid FROM raw_order_items WHERE {_QTY} < 1)
"""

EMPTY_COMPLETED_RETURNS_SQL = f"""
SELECT {_ITEM_COLS} FROM raw_order_items
WHERE returnstatus = 'Completed' AND ({_QTY} IS NULL OR {_QTY} <= 0) AND totalitemprice_ngn IS NULL
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH {cleanse.SILVER_CTES_SQL},
sums AS (SELECT orderid, sum(totalitemprice_ngn) AS lines_total FROM silver_order_items GROUP BY orderid)
SELECT h.orderid, h.paymentstatus, h.discountamount_ngn, h.totalamount_ngn,
       s.lines_total::DECIMAL(38,2) AS lines_total, (h.totalamount_ngn - s.lines_total)::DECIMAL(38,2) AS difference
FROM (SELECT DISTINCT orderid, paymentstatus, discountamount_ngn, totalamount_ngn FROM silver_orders) h
LEFT JOIN sums s USING (orderid)
"""
