"""Column layouts of the raw extracts and the typed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extracts: every column is text, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_suppliers": (
        "supplierid", "suppliername", "country", "region", "contactemail", "phone",
        "yearsinbusiness", "supplierrating",
    ),
    "raw_products": (
        "productid", "productname", "category", "supplierid", "unitprice", "stockquantity",
        "productstatus", "launchdate", "weight_kg",
    ),
    "raw_customers": (
        "customerid", "firstname", "lastname", "email", "address", "city", "postalcode",
        "registrationdate", "lastlogindate", "customersegment", "dateofbirth", "phone",
    ),
    "raw_orders": (
        "orderid", "customerid", "orderdate", "shipdate", "expecteddeliverydate",
        "actualdeliverydate", "orderstatus", "shippingmethod", "shippingcost_ngn",
        "shippingaddress", "shippingcity", "shippingstate", "shippingpostalcode",
        "shippingcountry", "paymentmethod", "paymentstatus", "discountcode",
        "discountamount_ngn", "totalamount_ngn", "shippingtype",
    ),
    "raw_order_items": (
        "orderitemid", "orderid", "productid", "quantity", "unitpriceatpurchase_ngn",
        "totalitemprice_ngn", "returnstatus",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Short entity names used for bronze and silver tables, in load order.
ENTITY_OF_RAW: dict[str, str] = {
    "raw_suppliers": "suppliers",
    "raw_products": "products",
    "raw_customers": "customers",
    "raw_orders": "orders",
    "raw_order_items": "order_items",
}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw extract, for reading CSV files by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


BRONZE_DECIMAL = T.DecimalType(18, 4)

# Bronze columns that are not text; all other bronze columns stay text.
BRONZE_TYPES: dict[str, dict[str, T.DataType]] = {
    "suppliers": {},
    "products": {"unitprice": BRONZE_DECIMAL, "stockquantity": BRONZE_DECIMAL, "weight_kg": BRONZE_DECIMAL},
    "customers": {},
    "orders": {
        "shippingcost_ngn": BRONZE_DECIMAL,
        "discountamount_ngn": BRONZE_DECIMAL,
        "totalamount_ngn": BRONZE_DECIMAL,
    },
    "order_items": {
        "quantity": T.IntegerType(),
        "unitpriceatpurchase_ngn": BRONZE_DECIMAL,
        "totalitemprice_ngn": BRONZE_DECIMAL,
    },
}

# Bronze orders keep the first 19 raw columns; shipping type is not loaded.
BRONZE_COLUMNS: dict[str, tuple[str, ...]] = {
    ENTITY_OF_RAW[t]: (cols[:19] if t == "raw_orders" else cols) for t, cols in RAW_COLUMNS.items()
}

# Typed layout of the second reporting track: table name, key, required
# columns, references to parent tables and text widths.
TYPED_TABLES: tuple[str, ...] = ("customers", "orders", "supplier", "products", "order_items")

TYPED_KEYS: dict[str, str] = {
    "customers": "customerid",
    "orders": "orderid",
    "supplier": "supplierid",
    "products": "productid",
    "order_items": "orderitemid",
}

TYPED_REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": (),
    "orders": ("customerid", "orderstatus", "shippingmethod", "shippingcity", "totalamount_ngn"),
    "supplier": ("suppliername",),
    "products": ("productname", "category", "supplierid", "unitprice_ngn", "launchdate"),
    "order_items": ("orderid", "productid", "quantity", "unitpriceatpurchase_ngn"),
}

# (child table, child column, parent table); the parent column is the parent's key.
TYPED_REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("orders", "customerid", "customers"),
    ("products", "supplierid", "supplier"),
    ("order_items", "orderid", "orders"),
    ("order_items", "productid", "products"),
)

# Declared widths of the typed text columns, in characters.
TYPED_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"customerid": 50, "city": 50, "customersegment": 50},
    "orders": {
        "orderid": 20, "customerid": 20, "orderstatus": 50, "shippingmethod": 50,
        "shippingcity": 50, "paymentstatus": 50, "shippingtype": 50,
    },
    "supplier": {"supplierid": 20, "suppliername": 100},
    "products": {
        "productid": 20, "productname": 255, "category": 100, "supplierid": 20, "productstatus": 50,
    },
    "order_items": {"orderitemid": 20, "orderid": 20, "productid": 20, "returnstatus": 50},
}
