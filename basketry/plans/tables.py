"""Table maintenance jobs: typed loads, atomic reloads, added columns, updates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import updates
from basketry.plans.concurrency import run_all
from basketry.sources.storage import job_dir, read_current, write_new_version
from basketry.sources.tables import SCHEMAS, read_checked, read_table, table_path

LOADED = [
    "shop_categories",
    "category_nodes",
    "shop_products",
    "shop_customers",
    "shop_orders",
    "order_details",
    "userinfo",
    "stock_updates",
]


def load_shop_tables(
    spark: SparkSession, source_dir: str, target_dir: str, names: list[str] = LOADED
) -> DataFrame:
    """Read each table with its declared schema and write it as a typed table.

    Fails with ``SchemaMismatch`` before writing anything if any file lacks
    a declared column or types it differently.  Returns ``table_name,
    row_count`` counted on the written tables.
    """
    typed = {name: read_checked(spark, table_path(source_dir, name), SCHEMAS[name]) for name in names}
    run_all(
        [
            lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{target_dir}/{name}")
            for name, df in typed.items()
        ]
    )
    counts = [
        spark.read.parquet(f"{target_dir}/{name}")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in typed
    ]
    return reduce(DataFrame.unionByName, counts)


def run_load_shop_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "typed_tables", source_dir, output_dir)
    return load_shop_tables(spark, source_dir, out)


def reload_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace a versioned table's content with ``df`` in one step.

    The new rows become visible only once their write has committed; an
    interrupted reload leaves the previous version current.
    """
    write_new_version(df, table_dir)
    return read_current(df.sparkSession, table_dir)


def run_reload_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    out = job_dir(spark, "products_table", source_dir, output_dir)
    return reload_table(read_table(spark, source_dir, "shop_products"), out)


def run_add_quantity_lock_column(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store products with the new flag, then read them with the flag's default."""
    out = job_dir(spark, "products_with_lock", source_dir, output_dir)
    flagged = updates.add_quantity_lock_column(read_table(spark, source_dir, "shop_products"))
    write_new_version(flagged, out)
    return updates.with_lock_default(read_current(spark, out))


def run_apply_protected_updates(
    spark: SparkSession,
    source_dir: str,
    protected_ids: tuple[int, ...] = (211,),
    column: str = "stock_quantity",
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the requests, record their status, write the new snapshot.

    With ``strict`` the job fails while writing the statuses if any request
    was rejected, and no new snapshot is written.
    """
    out = job_dir(spark, "protected_updates", source_dir, output_dir)
    products = read_table(spark, source_dir, "shop_products")
    requests = updates.classify_requests(
        products, read_table(spark, source_dir, "stock_updates"), list(protected_ids), column
    )
    if strict:
        requests = updates.fail_on_rejected(requests)
    write_new_version(requests, f"{out}/request_status")
    statuses = read_current(spark, f"{out}/request_status")
    snapshot = updates.apply_protected_updates(products, statuses)
    write_new_version(snapshot, f"{out}/products")
    return read_current(spark, f"{out}/products").select(
        "product_id", "price", "stock_quantity", "rejected_requests"
    )


def run_apply_stock_updates_once(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """First stock request per product wins and locks it; written as a new version."""
    out = job_dir(spark, "stock_once", source_dir, output_dir)
    products = updates.add_quantity_lock_column(read_table(spark, source_dir, "shop_products"))
    snapshot = updates.apply_stock_updates_once(products, read_table(spark, source_dir, "stock_updates"))
    write_new_version(snapshot, out)
    return read_current(spark, out).select("product_id", "stock_quantity", "quantity_lock", "status")


# Expected results as DuckDB SQL: a reload leaves exactly the new rows.
RELOAD_TABLE_SQL = "SELECT * FROM shop_products"

# Expected results as DuckDB SQL: row counts of the typed tables.
LOAD_SHOP_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in LOADED
)
