"""Declared schemas of the shop tables and their typed readers.

Every shop table has a fixed schema; nothing is inferred.  ``read_table``
projects a table onto its declared columns so later filters and projections
prune the Parquet scan, and ``read_checked`` refuses a file whose columns or
types differ from the declaration.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from basketry.sources import batches


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_CATEGORIES = _schema(("category_id", LongType()), ("category_name", StringType()))

CATEGORY_NODES = _schema(
    ("category_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("parent_category_id", LongType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("category_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("price", DecimalType(6, 2)),
    ("stock_quantity", IntegerType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("password", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", TimestampNTZType()),
    ("total_amount", DecimalType(8, 2)),
)

ORDER_DETAILS = _schema(
    ("order_detail_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DecimalType(6, 2)),
)

USERINFO = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("password", StringType()),
    ("dob", DateType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state_id", IntegerType()),
    ("zip", StringType()),
    ("country_id", IntegerType()),
    ("account_type", StringType()),
    ("closest_airport", StringType()),
)

STOCK_UPDATES = _schema(
    ("update_id", LongType()),
    ("product_id", LongType()),
    ("stock_quantity", IntegerType()),
    ("price", DecimalType(6, 2)),
    ("requested_at", TimestampNTZType()),
    ("source", StringType()),
)

ORDER_CHANGES = _schema(
    ("order_id", LongType()),
    ("old_customer_id", LongType()),
    ("old_order_date", TimestampNTZType()),
    ("old_total_amount", DecimalType(8, 2)),
    ("new_customer_id", LongType()),
    ("new_order_date", TimestampNTZType()),
    ("new_total_amount", DecimalType(8, 2)),
)

FEED_STATEMENTS = _schema(
    ("stmt_id", LongType()), ("file_name", StringType()), ("statement", StringType())
)

# The products table once the quantity_lock flag has been added to it.
LOCKABLE_PRODUCTS = StructType(
    SHOP_PRODUCTS.fields + [StructField("quantity_lock", ByteType(), True)]
)

SCHEMAS: dict[str, StructType] = {
    "shop_categories": SHOP_CATEGORIES,
    "category_nodes": CATEGORY_NODES,
    "shop_products": SHOP_PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
    "userinfo": USERINFO,
    "stock_updates": STOCK_UPDATES,
    "feed_statements": FEED_STATEMENTS,
    "order_changes": ORDER_CHANGES,
}

# Shop table that each dump file's rows belong to, by the name of the loaded rows.
FEED_TABLES = {
    "categories": "shop_categories",
    "products": "shop_products",
    "customers": "shop_customers",
    "orders": "shop_orders",
    "order_lines": "order_details",
}

# First column of each table: the id a check reports a row by.
ROW_ID = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


# Values a column takes when a row is written without it, per the shop
# schema: money and counts 0, order dates the load time, contact strings ''.
# Columns not listed default to NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "shop_products": {"price": "0.00", "stock_quantity": 0},
    "shop_orders": {"order_date": "LOAD_TIME", "total_amount": "0.00"},
    "order_details": {"quantity": 0, "unit_price": "0.00"},
    "userinfo": {
        "name": "",
        "email": "",
        "password": "",
        "address": "",
        "city": "",
        "state_id": 0,
        "zip": "",
        "country_id": 0,
        "account_type": "",
        "closest_airport": "",
    },
}


def apply_defaults(df: DataFrame, table: str, load_time: str | None = None) -> DataFrame:
    """``df`` with every declared column of ``table``, missing ones defaulted.

    Columns ``df`` lacks take the schema default (``LOAD_TIME`` is
    ``load_time``, or the session's local time); present columns are cast to
    their declared type and an explicit NULL stays NULL.
    """
    defaults = DEFAULTS.get(table, {})
    present = {c.lower(): c for c in df.columns}
    out = []
    for field in SCHEMAS[table].fields:
        if field.name.lower() in present:
            value = F.col(present[field.name.lower()])
        elif defaults.get(field.name) == "LOAD_TIME":
            value = F.expr(f"TIMESTAMP_NTZ '{load_time}'") if load_time else F.localtimestamp()
        else:
            value = F.lit(defaults.get(field.name))
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a directory of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a shop table, projected onto its declared columns.

    If batches were appended to the shop, their rows are part of the table.
    """
    schema = SCHEMAS[name]
    entries = [e for e in batches.logged(spark, source_dir) if e.table_name == name]
    base = next((e.path for e in entries if e.batch_id == batches.BASE), table_path(source_dir, name))
    df = spark.read.parquet(base).select(*schema.names)
    added = [e for e in entries if e.batch_id != batches.BASE]
    return df.unionByName(batches.read_batches(spark, added, schema)) if added else df


def schema_differences(found: StructType, declared: StructType) -> list[str]:
    """Declared columns that are missing or typed differently in ``found``."""
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(
                f"column {field.name} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with ``schema``; raise ``SchemaMismatch`` if any of its files differs.

    Only the Parquet footers are read to compare schemas, so the check costs
    no scan of the data.
    """
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    for file, own in zip(files, found):
        if problems := schema_differences(own, schema):
            raise SchemaMismatch(f"{file}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)
