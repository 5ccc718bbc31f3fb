"""Key, required-column and reference rules of the typed layout, and its repairs.

Loading keeps a typed row when its key is present and held by no other
distinct row, its required columns are filled, and its references find a
loaded parent.  Parents are decided before children.  Every check is a
grouping or an equi-join on keys, which Spark shuffles by key; adaptive
execution splits a key that holds an outsized share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import standard_category
from orderlens.sources import typed
from orderlens.schemas import TYPED_KEYS, TYPED_REFERENCES, TYPED_REQUIRED, TYPED_TABLES, TYPED_WIDTHS
from orderlens.session import materialize

BROADCAST_KEYS = 500_000
"""Keys that fail a load rule are broadcast up to this many (some tens of MB); more are joined by a shuffle."""


def _unique_rows(table: str, rows: DataFrame) -> DataFrame:
    """Rows whose key is present and held by no other distinct row; exact repeats count once.

    One narrow grouping by key finds the few keys that occur repeatedly, whether their rows are all alike (by a
    hash of all columns) and the first of them.  All other rows pass without being shuffled or sorted as a whole.
    """
    key = TYPED_KEYS[table]
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).filter(F.col(key).isNotNull())
    content = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    held = numbered.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.min(content).alias("_low"), F.max(content).alias("_high"))
    repeated = held.filter(F.col("_n") > 1).select(key, F.when(F.col("_low") == F.col("_high"), F.col("_first")).alias("_kept"), F.lit(True).alias("_repeated"))
    return numbered.join(repeated, key, "left").filter(F.col("_repeated").isNull() | (F.col("_row") == F.col("_kept"))).select(*rows.columns)


def load_levels() -> list[tuple[str, ...]]:
    """The typed tables grouped so that every table comes after all tables it refers to."""
    level: dict[str, int] = {}
    for table in TYPED_TABLES:
        parents = [parent for child, _, parent in TYPED_REFERENCES if child == table]
        level[table] = 1 + max((level[p] for p in parents), default=-1)
    return [tuple(t for t in TYPED_TABLES if level[t] == n) for n in range(max(level.values()) + 1)]


def with_parents(tables: tuple[str, ...]) -> list[str]:
    """The named tables and all that they refer to, parents first."""
    needed = set(tables)
    for table in reversed(TYPED_TABLES):
        if table in needed:
            needed |= {parent for child, _, parent in TYPED_REFERENCES if child == table}
    return [table for level in load_levels() for table in level if table in needed]


def loaded_rows(table: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """The rows that load, given the already loaded parent tables."""
    kept = _unique_rows(table, rows)
    for column in TYPED_REQUIRED[table]:
        kept = kept.filter(F.col(column).isNotNull())
    for child, column, parent in TYPED_REFERENCES:
        if child == table:
            parent_keys = loaded[parent].select(F.col(TYPED_KEYS[parent]).alias(column))
            kept = kept.join(parent_keys, column, "left_semi")
    return kept.select(*rows.columns)


def _few(keys: DataFrame) -> DataFrame:
    """Keys computed once, to be broadcast if there are few enough."""
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def checked_rows(table: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows, with the first rule that each one fails as ``reason``; rows that load have none.

    Serves jobs that need loaded and rejected rows alike.  Repeated keys and references without a parent are found
    first, by shuffling these columns alone.  As long as they are few, only rows with a repeated key, or none, are
    shuffled whole; all others are checked where they are read.  Otherwise whole rows are shuffled once by key, and
    once for each reference with many unknown parents.
    """
    key = TYPED_KEYS[table]
    named = rows.filter(F.col(key).isNotNull())
    alone = rows.filter(F.col(key).isNull()).dropDuplicates()
    repeated = materialize(named.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key))
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
        alone = alone.unionByName(named.join(repeated, key, "left_anti"))
        named = named.join(repeated, key, "left_semi")
    versions = named.repartition(key).dropDuplicates().withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
    checked = versions.unionByName(alone.withColumn("_versions", F.lit(1).cast("long")))
    reason = F.when(F.col(key).isNull(), F.lit("key_null")).when(F.col("_versions") > 1, F.lit("key_repeat"))
    for column in TYPED_REQUIRED[table]:
        reason = reason.when(F.col(column).isNull(), F.lit(f"not_null:{column}"))
    references = [(column, parent) for child, column, parent in TYPED_REFERENCES if child == table]
    for column, parent in references:
        parent_keys = loaded[parent].select(F.col(TYPED_KEYS[parent]).alias(column))
        named_parents = rows.select(column).filter(F.col(column).isNotNull()).distinct()
        unknown = _few(named_parents.join(parent_keys, column, "left_anti").withColumn(f"_unknown_{column}", F.lit(True)))
        checked = checked.join(unknown, column, "left")
        reason = reason.when(F.col(column).isNull() | F.col(f"_unknown_{column}"), F.lit("reference:" + ",".join(c for c, _ in references)))
    return checked.select(*rows.columns, reason.alias("reason"))


def passed(checked: DataFrame) -> DataFrame:
    """The loaded rows among checked ones."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def rejected(table: str, checked: DataFrame) -> DataFrame:
    """The rejected rows among checked ones, with ``table_name``, ``reason`` and the row as JSON."""
    row = F.to_json(F.struct(*[c for c in checked.columns if c != "reason"]))
    return checked.filter(F.col("reason").isNotNull()).select(F.lit(table).alias("table_name"), "reason", row.alias("row"))


def apply_load_rules(typed: dict[str, DataFrame], stage=None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Loaded and rejected rows per typed table, parents first.

    A row is loaded when its key is present and no other distinct row has
    it, its required columns are filled and its references find a loaded
    parent; exact repeats count once.  Rejected rows carry ``table_name``
    and ``reason``.  ``stage``, when given, is called with (table, checked
    rows) and returns the DataFrame that loaded and rejected rows are drawn
    from and children check against, so a job can write each table once.
    """
    out: dict[str, tuple[DataFrame, DataFrame]] = {}
    for table in TYPED_TABLES:
        checked = checked_rows(table, typed[table], {t: loaded for t, (loaded, _) in out.items()})
        if stage is not None:
            checked = stage(table, checked)
        out[table] = (passed(checked), rejected(table, checked))
    return out


def load_counts(result: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per typed table: loaded_rows and rejected_rows."""
    zero = F.lit(0).cast("long")
    frames = []
    for table, (loaded, rejected) in result.items():
        frames.append(loaded.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.col("n").alias("loaded_rows"), zero.alias("rejected_rows")))
        frames.append(rejected.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), zero.alias("loaded_rows"), F.col("n").alias("rejected_rows")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.groupBy("table_name").agg(F.sum("loaded_rows").alias("loaded_rows"), F.sum("rejected_rows").alias("rejected_rows"))


REPAIRS = ("line_total_backfill", "rating_default", "category_trim", "category_merge")


def _line_total():
    """Quantity times price; NULL where it doesn't fit the column, so one huge line doesn't stop the repair of all others."""
    return (F.col("quantity") * F.col("unitpriceatpurchase_ngn")).try_cast("decimal(10,2)")


def repair(loaded: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The given loaded tables after the three repairs: line totals, ratings, categories."""
    repairs = {
        "order_items": ("totalitemprice_ngn", lambda: F.coalesce(F.col("totalitemprice_ngn"), _line_total())),
        "supplier": ("supplierrating", lambda: F.coalesce(F.col("supplierrating"), F.lit(0))),
        "products": ("category", lambda: standard_category(F.trim(F.col("category")))),
    }
    return {t: df.withColumn(repairs[t][0], repairs[t][1]()) if t in repairs else df for t, df in loaded.items()}


def repair_counts(loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows each repair actually changes; zero on already repaired tables."""
    items = loaded["order_items"].agg(
        F.count_if(F.col("totalitemprice_ngn").isNull() & _line_total().isNotNull()).alias("n")
    )
    ratings = loaded["supplier"].agg(F.count_if(F.col("supplierrating").isNull()).alias("n"))
    category = F.col("category")
    trimmed = F.trim(category)
    products = loaded["products"].agg(
        F.count_if(category != trimmed).alias("trim"),
        F.count_if(standard_category(trimmed) != trimmed).alias("merge"),
    )
    return (
        items.select(F.lit("line_total_backfill").alias("repair"), F.col("n").alias("rows_changed"))
        .unionByName(ratings.select(F.lit("rating_default").alias("repair"), F.col("n").alias("rows_changed")))
        .unionByName(products.select(F.lit("category_trim").alias("repair"), F.col("trim").alias("rows_changed")))
        .unionByName(products.select(F.lit("category_merge").alias("repair"), F.col("merge").alias("rows_changed")))
    )


def constraint_violations(typed: dict[str, DataFrame]) -> DataFrame:
    """Violations of declared keys, required columns, references and widths, per table, rule and column.

    Each table is read once for its own rules: one grouping by key counts
    the rows of every key together with their row-local violations, and a
    second, tiny aggregation adds the groups up (NULL keys form one group,
    keys on two or more rows are the repeats).  Partial aggregation keeps
    a key held by a large share of the rows cheap.  References are counted
    per value, then anti-joined with the parent's distinct keys.  Zero counts are kept.
    """
    frames = []
    for table in TYPED_TABLES:
        df = typed[table]
        key = TYPED_KEYS[table]
        checks: list[tuple[str, str, object]] = [("not_null", c, F.col(c).isNull()) for c in TYPED_REQUIRED[table]]
        checks += [("width", c, F.length(F.col(c)) > limit) for c, limit in TYPED_WIDTHS[table].items()]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("key_null"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("long").alias("key_repeat"),
            *[F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("long").alias(f"c{i}") for i in range(len(checks))],
        )
        entries = [("key_null", key, "key_null"), ("key_repeat", key, "key_repeat")]
        entries += [(rule, column, f"c{i}") for i, (rule, column, _) in enumerate(checks)]
        frames.append(
            totals.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(measure).alias("violations"))
                            for rule, column, measure in entries
                        ]
                    )
                ).alias("v")
            ).select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "v.violations")
        )
        for child, column, parent in TYPED_REFERENCES:
            if child != table:
                continue
            parent_keys = typed[parent].select(F.col(TYPED_KEYS[parent]).alias(column)).filter(F.col(column).isNotNull()).distinct()
            named = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
            missing = named.join(parent_keys, column, "left_anti")
            frames.append(
                missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
                    F.lit(table).alias("table_name"), F.lit("reference").alias("rule"), F.lit(column).alias("column_name"), "violations"
                )
            )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# DuckDB statements of what these reports return, over views named like the
# raw extracts; the tests compare each report with its statement.

def _loaded_sql(name: str, key: str, required: tuple[str, ...], refs: tuple[tuple[str, str, str], ...]) -> str:
    conds = [f"{key} IS NOT NULL", f"{key} IN (SELECT {key} FROM distinct_{name} GROUP BY {key} HAVING count(*) = 1)"]
    conds += [f"{c} IS NOT NULL" for c in required]
    conds += [f"{c} IN (SELECT {pk} FROM loaded_{parent})" for c, parent, pk in refs]
    return f"""distinct_{name} AS (SELECT DISTINCT * FROM typed_{name}),
loaded_{name} AS (SELECT * FROM distinct_{name} WHERE {' AND '.join(conds)})"""


LOADED_TYPED_CTES_SQL = f"""typed_customers AS ({typed.TYPED_CUSTOMERS_SQL}),
typed_orders AS ({typed.TYPED_ORDERS_SQL}),
typed_supplier AS ({typed.TYPED_SUPPLIERS_SQL}),
typed_products AS ({typed.TYPED_PRODUCTS_SQL}),
typed_order_items AS ({typed.TYPED_ORDER_ITEMS_SQL}),
{_loaded_sql("customers", "customerid", (), ())},
{_loaded_sql("orders", "orderid", ("customerid", "orderstatus", "shippingmethod", "shippingcity", "totalamount_ngn"),
             (("customerid", "customers", "customerid"),))},
{_loaded_sql("supplier", "supplierid", ("suppliername",), ())},
{_loaded_sql("products", "productid", ("productname", "category", "supplierid", "unitprice_ngn", "launchdate"),
             (("supplierid", "supplier", "supplierid"),))},
{_loaded_sql("order_items", "orderitemid", ("orderid", "productid", "quantity", "unitpriceatpurchase_ngn"),
             (("orderid", "orders", "orderid"), ("productid", "products", "productid")))},
repaired_customers AS (SELECT * FROM loaded_customers),
repaired_orders AS (SELECT * FROM loaded_orders),
repaired_supplier AS (SELECT * REPLACE (coalesce(supplierrating, 0) AS supplierrating) FROM loaded_supplier),
repaired_products AS (
    SELECT * REPLACE (CASE
        WHEN lower(trim(category, ' ')) = 'local crafts' THEN 'Local Crafts'
        WHEN lower(trim(category, ' ')) = 'health & beauty' THEN 'Health & Beauty'
        WHEN trim(category, ' ') = 'Automotive Parts (old)' THEN 'Automotive Parts'
        ELSE trim(category, ' ')
    END AS category)
    FROM loaded_products
),
repaired_order_items AS (
    SELECT * REPLACE (coalesce(totalitemprice_ngn, (quantity * unitpriceatpurchase_ngn)::DECIMAL(10,2)) AS totalitemprice_ngn)
    FROM loaded_order_items
)"""
"""Typed, loaded (``loaded_<table>``) and repaired (``repaired_<table>``) tables as DuckDB CTEs."""

LOAD_TYPED_TABLES_SQL = f"""WITH {LOADED_TYPED_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM loaded_{t}) AS loaded_rows, "
    f"(SELECT count(*) FROM distinct_{t}) - (SELECT count(*) FROM loaded_{t}) AS rejected_rows"
    for t in TYPED_TABLES
)

REPAIR_TYPED_TABLES_SQL = f"""WITH {LOADED_TYPED_CTES_SQL}
SELECT 'line_total_backfill' AS repair,
       (SELECT count(*) FROM loaded_order_items WHERE totalitemprice_ngn IS NULL AND quantity * unitpriceatpurchase_ngn IS NOT NULL)
           AS rows_changed
UNION ALL SELECT 'rating_default', (SELECT count(*) FROM loaded_supplier WHERE supplierrating IS NULL)
UNION ALL SELECT 'category_trim', (SELECT count(*) FROM loaded_products WHERE category <> trim(category, ' '))
UNION ALL SELECT 'category_merge', (SELECT count(*) FROM loaded_products p JOIN repaired_products r USING (productid)
                                    WHERE r.category <> trim(p.category, ' '))
"""


def _violations_sql() -> str:
    parts = []
    for table in TYPED_TABLES:
        key = TYPED_KEYS[table]
        parts.append(f"SELECT '{table}' AS table_name, 'key_null' AS rule, '{key}' AS column_name, "
                     f"(SELECT count(*) FROM typed_{table} WHERE {key} IS NULL) AS violations")
        parts.append(f"SELECT '{table}', 'key_repeat', '{key}', (SELECT coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM typed_{table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))")
        for c in TYPED_REQUIRED[table]:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', (SELECT count(*) FROM typed_{table} WHERE {c} IS NULL)")
        for child, c, parent in TYPED_REFERENCES:
            if child == table:
                parts.append(f"SELECT '{table}', 'reference', '{c}', (SELECT count(*) FROM typed_{table} WHERE {c} IS NOT NULL "
                             f"AND {c} NOT IN (SELECT {TYPED_KEYS[parent]} FROM typed_{parent} WHERE {TYPED_KEYS[parent]} IS NOT NULL))")
        for c, limit in TYPED_WIDTHS[table].items():
            parts.append(f"SELECT '{table}', 'width', '{c}', (SELECT count(*) FROM typed_{table} WHERE length({c}) > {limit})")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = f"""WITH {LOADED_TYPED_CTES_SQL}
{_violations_sql()}
"""
