"""Orders and order lines stored in buckets by order, and reports over them.

Both tables are cut into the same buckets by ``order_id`` once, when they are
written.  A report that joins them and drops re-sent lines then reads bucket
beside bucket: its lines are never shuffled by order again, however many
reports follow.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import customers, sales
from basketry.plans.reports import DEFAULT_AS_OF, DEFAULT_MONTH
from basketry.sources.storage import job_dir, list_children
from basketry.sources.tables import SCHEMAS, read_table

BUCKETED = ("shop_orders", "order_details")


def _table(spark: SparkSession, path: str, name: str, buckets: int) -> str:
    """Catalog name of the bucketed files of table ``name`` in ``path``; known to Spark from then on."""
    catalog_name = f"{name}_{hashlib.sha1(path.encode()).hexdigest()[:12]}_{buckets}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog_name} ({columns}) USING parquet "
        f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{path}/buckets={buckets}/{name}'"
    )
    return catalog_name


def write_buckets(spark: SparkSession, source_dir: str, path: str, buckets: int | None = None) -> None:
    """Write orders and lines to ``path``, one file per bucket and table.

    Without ``buckets`` there are as many as shuffle partitions; size those
    to the data first (``plans.tuning``).
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in BUCKETED:
        rows = read_table(spark, source_dir, name).repartition(buckets, "order_id")
        rows.write.insertInto(_table(spark, path, name, buckets), overwrite=True)


def read_buckets(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` from the buckets in ``path``."""
    (folder,) = list_children(spark, path)
    return spark.table(_table(spark, path, name, int(folder.removeprefix("buckets="))))


def _written(spark: SparkSession, source_dir: str, output_dir: str | None) -> list[DataFrame]:
    buckets = spark.conf.get("spark.sql.shuffle.partitions")
    path = job_dir(spark, f"order_buckets_{buckets}", source_dir, output_dir)
    write_buckets(spark, source_dir, path)
    return [read_buckets(spark, path, name) for name in BUCKETED]


def run_monthly_top_products_from_buckets(
    spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH, k: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Write the buckets, then find the month's best sellers from them."""
    products = read_table(spark, source_dir, "shop_products")
    return sales.monthly_top_products(*_written(spark, source_dir, output_dir), products, month, k)


def run_high_value_customers_from_buckets(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    threshold: float = 500,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the buckets, then find the customers with the largest recent spend from them."""
    known = read_table(spark, source_dir, "shop_customers")
    return customers.high_value_customers(*_written(spark, source_dir, output_dir), known, as_of, threshold)


def run_product_order_value_from_buckets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the buckets, then sum the orders' totals per product from them."""
    products = read_table(spark, source_dir, "shop_products")
    return sales.product_order_value(*_written(spark, source_dir, output_dir), products)
