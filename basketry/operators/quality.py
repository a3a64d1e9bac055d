"""Integrity checks for the shop tables.

Parquet tables enforce no ``NOT NULL``, ``CHECK``, ``UNIQUE`` or foreign
key, so the schema's constraints are jobs that report violations as
``table_name, row_id, rule`` (``row_id`` is the row's first column).

* Row-local rules (required values, ranges, the email shape, declared
  widths) are declared once in ``ROW_RULES``; all rules of a table are
  evaluated in one scan, producing an array of failed rules per row that
  is exploded.
* Uniqueness is a grouped count (partial-aggregated, so a repeated key is
  folded map-side); repeated emails compare under the case- and
  accent-blind collation.
* Foreign keys are anti joins of the non-NULL references against the
  parent keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import fold
from basketry.operators.tasks import dealt_out
from basketry.sources.tables import ROW_ID

# Valid email shape of the shop schema, as an SQL LIKE pattern.
EMAIL_PATTERN = "%_@__%.__%"

# Columns that must not be NULL.
REQUIRED = {
    "shop_categories": ["category_name"],
    "shop_products": ["name", "price", "stock_quantity"],
    "shop_customers": ["first_name", "last_name", "email", "password"],
    "shop_orders": ["order_date", "total_amount"],
    "order_details": ["quantity", "unit_price"],
}

# Declared string widths, in characters.
MAX_LENGTH = {
    "shop_categories": {"category_name": 30},
    "shop_products": {"name": 50, "description": 100},
    "shop_customers": {"first_name": 20, "last_name": 20, "email": 100, "password": 225},
    "userinfo": {
        "name": 64,
        "email": 64,
        "password": 64,
        "address": 255,
        "city": 64,
        "zip": 8,
        "account_type": 32,
        "closest_airport": 3,
    },
}

# Unsigned small-integer columns and their range.
UNSIGNED_RANGE = {"userinfo": {"state_id": (0, 65535), "country_id": (0, 65535)}}

# Foreign keys: child table, child column, parent table, parent column.
FOREIGN_KEYS = [
    ("shop_products", "category_id", "shop_categories", "category_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_details", "order_id", "shop_orders", "order_id"),
    ("order_details", "product_id", "shop_products", "product_id"),
]

# References that a large part of the rows may share: Spark splits such a group itself.
SHARED_REFERENCES = {"category_id", "product_id"}

# Tables whose email must be unique, ignoring case and accents.
UNIQUE_EMAIL = ["shop_customers", "userinfo"]


@dataclass(frozen=True)
class RowRule:
    """A rule judged on one row: ``fails`` is true when the row breaks it."""

    family: str
    name: str
    fails: Callable[[], Column]


def _range_rules() -> dict[str, list[RowRule]]:
    def below_zero(col: str) -> Callable[[], Column]:
        return lambda: F.col(col) < 0

    def outside(col: str, lo: int, hi: int) -> Callable[[], Column]:
        return lambda: ~F.col(col).between(lo, hi)

    return {
        "shop_categories": [
            RowRule("ranges", "range:category_name", lambda: F.col("category_name") == "")
        ],
        "shop_products": [
            RowRule("ranges", "range:price", below_zero("price")),
            RowRule("ranges", "range:stock_quantity", outside("stock_quantity", 0, 1000)),
        ],
        "shop_orders": [RowRule("ranges", "range:total_amount", below_zero("total_amount"))],
        "order_details": [
            RowRule("ranges", "range:quantity", outside("quantity", 0, 2000)),
            RowRule("ranges", "range:unit_price", below_zero("unit_price")),
        ],
    }


def _row_rules() -> dict[str, list[RowRule]]:
    rules: dict[str, list[RowRule]] = {}

    def add(table: str, rule: RowRule) -> None:
        rules.setdefault(table, []).append(rule)

    for table, cols in REQUIRED.items():
        for col in cols:
            add(table, RowRule("not_null", f"not_null:{col}", lambda c=col: F.col(c).isNull()))
    for table, table_rules in _range_rules().items():
        for rule in table_rules:
            add(table, rule)
    add(
        "shop_customers",
        RowRule("email", "email_format", lambda: ~F.col("email").like(EMAIL_PATTERN)),
    )
    for table, widths in MAX_LENGTH.items():
        for col, width in widths.items():
            add(
                table,
                RowRule(
                    "types",
                    f"length:{col}",
                    lambda c=col, w=width: F.char_length(F.col(c)) > w,
                ),
            )
    for table, ranges in UNSIGNED_RANGE.items():
        for col, (lo, hi) in ranges.items():
            add(
                table,
                RowRule("types", f"range:{col}", lambda c=col, a=lo, b=hi: ~F.col(c).between(a, b)),
            )
    return rules


ROW_RULES = _row_rules()


def row_rule_violations(table: str, df: DataFrame, families: set[str]) -> DataFrame | None:
    """Violations of the row-local rules of ``families`` in one scan of ``df``."""
    rules = [r for r in ROW_RULES.get(table, []) if r.family in families]
    if not rules:
        return None
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(r.fails(), F.lit(False)), F.lit(r.name)) for r in rules])
    )
    return (
        df.select(F.col(ROW_ID[table]).alias("row_id"), F.explode(failed).alias("rule"))
        .select(F.lit(table).alias("table_name"), "row_id", "rule")
        .distinct()
    )


def _union(parts: list[DataFrame | None]) -> DataFrame:
    present = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, present).distinct()


def _row_check(tables: dict[str, DataFrame], families: set[str]) -> DataFrame:
    return _union([row_rule_violations(t, df, families) for t, df in tables.items()])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows missing a required value; rule ``not_null:<column>``."""
    return _row_check(tables, {"not_null"})


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the allowed ranges; rule ``range:<column>``."""
    return _row_check(tables, {"ranges"})


def check_email(customers: DataFrame) -> DataFrame:
    """Customer emails not shaped like ``something@xx.xx``."""
    return _row_check({"shop_customers": customers}, {"email"})


def check_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Strings over their declared width and unsigned values out of range."""
    return _row_check(tables, {"types"})


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated first-column keys and repeated emails (case and accents ignored)."""
    parts = []
    for table, df in tables.items():
        key = ROW_ID[table]
        parts.append(
            dealt_out(df.select(F.col(key).alias("row_id")), "row_id")
            .groupBy("row_id")
            .count()
            .filter(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), "row_id", F.lit(f"unique:{key}").alias("rule"))
        )
        if table in UNIQUE_EMAIL:
            emails = df.filter(F.col("email").isNotNull()).select(
                F.col(key).alias("row_id"), fold("email").alias("email_key")
            )
            shared = emails.groupBy("email_key").count().filter(F.col("count") > 1).select("email_key")
            parts.append(
                emails.join(shared, "email_key", "left_semi").select(
                    F.lit(table).alias("table_name"), "row_id", F.lit("unique:email").alias("rule")
                )
            )
    return _union(parts)


def missing_references(
    child: str, df: DataFrame, links: list[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` matches no parent key.

    ``links`` lists ``(column, parent table, parent key column)``.
    """
    parts = []
    for col, parent, parent_col in links:
        refs = df.filter(F.col(col).isNotNull()).select(
            F.col(ROW_ID[child]).alias("row_id"), F.col(col).alias("ref")
        )
        keys = parent.select(F.col(parent_col).alias("ref"))
        if col not in SHARED_REFERENCES:
            refs = dealt_out(refs, "ref", counted=df)
        parts.append(
            refs.join(keys, "ref", "left_anti").select(
                F.lit(child).alias("table_name"), "row_id", F.lit(f"fk:{col}").alias("rule")
            )
        )
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references to no existing parent; rule ``fk:<column>``."""
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child in tables and parent in tables:
            parts.append(missing_references(child, tables[child], [(col, tables[parent], parent_col)]))
    return _union(parts)


def check_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule over every table given, one row per table, row and rule."""
    row_local = _row_check(tables, {"not_null", "ranges", "email", "types"})
    return _union([row_local, check_unique(tables), check_foreign_keys(tables)])


def with_status(table: str, df: DataFrame, violations: DataFrame) -> DataFrame:
    """Rows of ``table`` with ``status`` (``clean`` or ``quarantine``) and their ``rules``.

    One left join against the violations (at most one row per row id, so
    a repeated id still joins to a single row of rules); clean rows carry no
    rules.
    """
    key = ROW_ID[table]
    rules = (
        violations.filter(F.col("table_name") == table)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
        .withColumnRenamed("row_id", key)
    )
    status = F.when(F.col("rules").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return df.join(rules, key, "left").withColumn("status", status)


def breaks_row_rule(table: str) -> Column:
    """Whether a row breaks one of its table's row rules."""
    return reduce(Column.__or__, [F.coalesce(rule.fails(), F.lit(False)) for rule in ROW_RULES[table]])


def parent_tables(children: Iterable[str]) -> set[str]:
    """Tables that rows of ``children`` refer to."""
    return {parent for child, _, parent, _ in FOREIGN_KEYS if child in children}


def with_rejection(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``reason``: why a constrained table would reject the row, or ``accepted``.

    The first that applies of ``rule`` (a row rule is broken), ``email`` (an
    accepted customer with a smaller id has it, ignoring case and accents)
    and ``parent`` (a reference to no row of ``parents``, the accepted rows
    of the tables before this one).
    """
    judged = df.withColumn("reason", F.when(breaks_row_rule(table), "rule"))
    if table in UNIQUE_EMAIL:
        key = ROW_ID[table]
        judged = judged.withColumn("_email", fold("email"))
        valid = judged.filter(F.col("reason").isNull())
        first = valid.groupBy("_email").agg(F.min(key).alias("_first"))
        taken = F.col("_first") < F.col(key)
        judged = judged.join(first, "_email", "left").withColumn("reason", F.coalesce("reason", F.when(taken, "email")))
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            keys = parents[parent].select(F.col(key).alias(column)).distinct().withColumn("_known", F.lit(True))
            missing = F.col(column).isNotNull() & F.col("_known").isNull()
            judged = judged.join(keys, column, "left").withColumn("reason", F.coalesce("reason", F.when(missing, "parent")))
            judged = judged.drop("_known")
    return judged.select(*df.columns, F.coalesce("reason", F.lit("accepted")).alias("reason"))


# Expected results as DuckDB SQL over the shop tables.
CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_categories' AS table_name, category_id AS row_id, 'not_null:category_name' AS rule
    FROM shop_categories WHERE category_name IS NULL
  UNION ALL SELECT 'shop_products', product_id, 'not_null:name' FROM shop_products WHERE name IS NULL
  UNION ALL SELECT 'shop_products', product_id, 'not_null:price' FROM shop_products WHERE price IS NULL
  UNION ALL SELECT 'shop_products', product_id, 'not_null:stock_quantity' FROM shop_products
    WHERE stock_quantity IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:first_name' FROM shop_customers
    WHERE first_name IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:last_name' FROM shop_customers
    WHERE last_name IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:email' FROM shop_customers WHERE email IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:password' FROM shop_customers
    WHERE password IS NULL
  UNION ALL SELECT 'shop_orders', order_id, 'not_null:order_date' FROM shop_orders WHERE order_date IS NULL
  UNION ALL SELECT 'shop_orders', order_id, 'not_null:total_amount' FROM shop_orders
    WHERE total_amount IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'not_null:quantity' FROM order_details
    WHERE quantity IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'not_null:unit_price' FROM order_details
    WHERE unit_price IS NULL)
"""

CHECK_RANGES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_categories' AS table_name, category_id AS row_id, 'range:category_name' AS rule
    FROM shop_categories WHERE category_name = ''
  UNION ALL SELECT 'shop_products', product_id, 'range:price' FROM shop_products WHERE price < 0
  UNION ALL SELECT 'shop_products', product_id, 'range:stock_quantity' FROM shop_products
    WHERE stock_quantity NOT BETWEEN 0 AND 1000
  UNION ALL SELECT 'shop_orders', order_id, 'range:total_amount' FROM shop_orders WHERE total_amount < 0
  UNION ALL SELECT 'order_details', order_detail_id, 'range:quantity' FROM order_details
    WHERE quantity NOT BETWEEN 0 AND 2000
  UNION ALL SELECT 'order_details', order_detail_id, 'range:unit_price' FROM order_details
    WHERE unit_price < 0)
"""

CHECK_EMAIL_SQL = """
SELECT DISTINCT 'shop_customers' AS table_name, customer_id AS row_id, 'email_format' AS rule
FROM shop_customers WHERE email NOT LIKE '%_@__%.__%'
"""

CHECK_UNIQUE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_categories' AS table_name, category_id AS row_id, 'unique:category_id' AS rule
    FROM shop_categories GROUP BY category_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_products', product_id, 'unique:product_id' FROM shop_products
    GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_customers', customer_id, 'unique:customer_id' FROM shop_customers
    GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', order_id, 'unique:order_id' FROM shop_orders
    GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'order_details', order_detail_id, 'unique:order_detail_id' FROM order_details
    GROUP BY order_detail_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'userinfo', id, 'unique:id' FROM userinfo GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_customers', customer_id, 'unique:email' FROM shop_customers
    WHERE strip_accents(lower(email)) IN (
      SELECT strip_accents(lower(email)) FROM shop_customers WHERE email IS NOT NULL
      GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'userinfo', id, 'unique:email' FROM userinfo
    WHERE strip_accents(lower(email)) IN (
      SELECT strip_accents(lower(email)) FROM userinfo WHERE email IS NOT NULL
      GROUP BY 1 HAVING COUNT(*) > 1))
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_products' AS table_name, product_id AS row_id, 'fk:category_id' AS rule
    FROM shop_products WHERE category_id IS NOT NULL
    AND category_id NOT IN (SELECT category_id FROM shop_categories WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'shop_orders', order_id, 'fk:customer_id' FROM shop_orders
    WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_details', order_detail_id, 'fk:order_id' FROM order_details
    WHERE order_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_details', order_detail_id, 'fk:product_id' FROM order_details
    WHERE product_id IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))
"""

CHECK_TYPES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_categories' AS table_name, category_id AS row_id, 'length:category_name' AS rule
    FROM shop_categories WHERE length(category_name) > 30
  UNION ALL SELECT 'shop_products', product_id, 'length:name' FROM shop_products WHERE length(name) > 50
  UNION ALL SELECT 'shop_products', product_id, 'length:description' FROM shop_products
    WHERE length(description) > 100
  UNION ALL SELECT 'shop_customers', customer_id, 'length:first_name' FROM shop_customers
    WHERE length(first_name) > 20
  UNION ALL SELECT 'shop_customers', customer_id, 'length:last_name' FROM shop_customers
    WHERE length(last_name) > 20
  UNION ALL SELECT 'shop_customers', customer_id, 'length:email' FROM shop_customers
    WHERE length(email) > 100
  UNION ALL SELECT 'shop_customers', customer_id, 'length:password' FROM shop_customers
    WHERE length(password) > 225
  UNION ALL SELECT 'userinfo', id, 'length:name' FROM userinfo WHERE length(name) > 64
  UNION ALL SELECT 'userinfo', id, 'length:email' FROM userinfo WHERE length(email) > 64
  UNION ALL SELECT 'userinfo', id, 'length:password' FROM userinfo WHERE length(password) > 64
  UNION ALL SELECT 'userinfo', id, 'length:address' FROM userinfo WHERE length(address) > 255
  UNION ALL SELECT 'userinfo', id, 'length:city' FROM userinfo WHERE length(city) > 64
  UNION ALL SELECT 'userinfo', id, 'length:zip' FROM userinfo WHERE length(zip) > 8
  UNION ALL SELECT 'userinfo', id, 'length:account_type' FROM userinfo WHERE length(account_type) > 32
  UNION ALL SELECT 'userinfo', id, 'length:closest_airport' FROM userinfo
    WHERE length(closest_airport) > 3
  UNION ALL SELECT 'userinfo', id, 'range:state_id' FROM userinfo WHERE state_id NOT BETWEEN 0 AND 65535
  UNION ALL SELECT 'userinfo', id, 'range:country_id' FROM userinfo
    WHERE country_id NOT BETWEEN 0 AND 65535)
"""

CHECK_SHOP_INTEGRITY_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in [
        CHECK_NOT_NULL_SQL,
        CHECK_RANGES_SQL,
        CHECK_EMAIL_SQL,
        CHECK_UNIQUE_SQL,
        CHECK_FOREIGN_KEYS_SQL,
        CHECK_TYPES_SQL,
    ]
) + ")"

# Expected results as DuckDB SQL: every rule's violations among the order lines.
ORDER_DETAILS_CHECKS_SQL = (
    "SELECT * FROM (" + CHECK_SHOP_INTEGRITY_SQL + ") WHERE table_name = 'order_details'"
)

LOAD_CONSTRAINED_SHOP_TABLES_SQL = f"""
WITH r AS (
  SELECT DISTINCT table_name, row_id FROM (
    SELECT * FROM ({CHECK_NOT_NULL_SQL}) UNION ALL SELECT * FROM ({CHECK_RANGES_SQL})
    UNION ALL SELECT * FROM ({CHECK_EMAIL_SQL}) UNION ALL SELECT * FROM ({CHECK_TYPES_SQL}))
  WHERE table_name <> 'userinfo'),
valid AS (SELECT customer_id, strip_accents(lower(email)) AS email FROM shop_customers
          WHERE customer_id NOT IN (SELECT row_id FROM r WHERE table_name = 'shop_customers')),
taken AS (SELECT customer_id FROM valid QUALIFY customer_id > MIN(customer_id) OVER (PARTITION BY email)),
products AS (SELECT * FROM shop_products WHERE product_id NOT IN (SELECT row_id FROM r WHERE table_name = 'shop_products')),
lost_products AS (SELECT product_id FROM products WHERE category_id NOT IN (
  SELECT category_id FROM shop_categories
  WHERE category_id NOT IN (SELECT row_id FROM r WHERE table_name = 'shop_categories'))),
orders AS (SELECT * FROM shop_orders WHERE order_id NOT IN (SELECT row_id FROM r WHERE table_name = 'shop_orders')),
lost_orders AS (SELECT order_id FROM orders WHERE customer_id NOT IN (
  SELECT customer_id FROM valid WHERE customer_id NOT IN (SELECT customer_id FROM taken))),
lost_lines AS (
  SELECT order_detail_id FROM order_details
  WHERE order_detail_id NOT IN (SELECT row_id FROM r WHERE table_name = 'order_details')
    AND (order_id NOT IN (SELECT order_id FROM orders WHERE order_id NOT IN (SELECT order_id FROM lost_orders))
      OR product_id NOT IN (SELECT product_id FROM products WHERE product_id NOT IN (SELECT product_id FROM lost_products))))
SELECT table_name, row_id, 'rule' AS reason FROM r
UNION SELECT 'shop_customers', customer_id, 'email' FROM taken
UNION SELECT 'shop_products', product_id, 'parent' FROM lost_products
UNION SELECT 'shop_orders', order_id, 'parent' FROM lost_orders
UNION SELECT 'order_details', order_detail_id, 'parent' FROM lost_lines
"""
