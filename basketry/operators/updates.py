"""Guarded batch updates of products: a protected column and first-write-wins.

Parquet tables have no ``UPDATE`` or triggers, so an update is a join of the
requests onto the products that yields a new snapshot; the snapshot is then
written as a new table version (see ``sources.storage``).

"Last accepted request" and "first request" are ``max``/``min`` of a struct
whose leading fields are the ordering keys.  Both are partial aggregates, so
a product that receives a large share of all requests is folded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPLIED, REJECTED, IGNORED, UNCHANGED = "applied", "rejected", "ignored", "unchanged"


def add_column(df: DataFrame, name: str, dtype: str, default: object) -> DataFrame:
    """``df`` plus column ``name`` of type ``dtype``, back-filled with ``default``."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def read_with_default(df: DataFrame, name: str, dtype: str, default: object) -> DataFrame:
    """Read side of an added column: rows written without it get ``default``."""
    if name not in df.columns:
        return add_column(df, name, dtype, default)
    return df.withColumn(name, F.coalesce(F.col(name), F.lit(default)).cast(dtype))


def add_quantity_lock_column(products: DataFrame) -> DataFrame:
    """Products plus the ``quantity_lock`` flag, back-filled with 0."""
    return add_column(products, "quantity_lock", "tinyint", 0)


def read_lockable_products(spark, path: str) -> DataFrame:
    """Products stored at ``path``, files with and without the flag alike.

    The schema is merged across files, so rows written before the flag was
    added (or later without it) are read too and get its default 0.
    """
    return with_lock_default(spark.read.option("mergeSchema", "true").parquet(path))


def with_lock_default(products: DataFrame) -> DataFrame:
    """Read side of the flag: rows written without it read as 0."""
    return read_with_default(products, "quantity_lock", "tinyint", 0)


def classify_requests(
    products: DataFrame,
    updates: DataFrame,
    protected_ids: list[int],
    column: str = "stock_quantity",
) -> DataFrame:
    """Each request with its status: ``applied``, ``rejected`` or ``ignored``.

    A request is rejected when its product is protected and it would change
    the protected column; unknown products are ignored.
    """
    stored = products.select(
        F.col("product_id").alias("known_id"), F.col(column).alias("stored_value")
    )
    joined = updates.join(stored, F.col("product_id") == F.col("known_id"), "left")
    protected = F.col("product_id").isin(list(protected_ids))
    changes = F.col(column).isNotNull() & (
        F.col("stored_value").isNull() | (F.col(column) != F.col("stored_value"))
    )
    status = (
        F.when(F.col("known_id").isNull(), F.lit(IGNORED))
        .when(protected & changes, F.lit(REJECTED))
        .otherwise(F.lit(APPLIED))
    )
    return joined.select(*updates.columns, status.alias("status"))


def apply_protected_updates(
    products: DataFrame,
    requests: DataFrame,
    columns: tuple[str, ...] = ("price", "stock_quantity"),
) -> DataFrame:
    """New product snapshot from classified requests.

    Each column takes the value of the last applied request (by
    ``requested_at``, then ``update_id``) that sets it; ``rejected_requests``
    counts the product's rejected requests.
    """
    order = [F.col("requested_at"), F.col("update_id")]
    applied = F.col("status") == APPLIED
    aggs = [
        F.max(F.when(applied & F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(
            f"last_{c}"
        )
        for c in columns
    ]
    aggs.append(F.count_if(F.col("status") == REJECTED).alias("rejected_requests"))
    per_product = requests.filter(F.col("status") != IGNORED).groupBy("product_id").agg(*aggs)
    merged = products.join(per_product, "product_id", "left")
    out = []
    for c in products.columns:
        if c in columns:
            latest = F.coalesce(F.col(f"last_{c}.v"), F.col(c))
            out.append(latest.cast(products.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    rejected = F.coalesce(F.col("rejected_requests"), F.lit(0)).cast("bigint")
    out.append(rejected.alias("rejected_requests"))
    return merged.select(*out)


def fail_on_rejected(requests: DataFrame) -> DataFrame:
    """``requests`` that raise an error when evaluated if any was rejected."""
    return requests.withColumn(
        "status",
        F.when(
            F.col("status") == REJECTED,
            F.raise_error(
                F.concat(
                    F.lit("update rejected for protected product "),
                    F.col("product_id").cast("string"),
                )
            ),
        ).otherwise(F.col("status")),
    )


def apply_stock_updates_once(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Stock from each unlocked product's first request, which also locks it.

    Only requests with a stock value for a known, unlocked product take
    part; the one with the smallest ``update_id`` wins, even when its value
    equals the stored one.  Locked products keep their row.
    """
    products = with_lock_default(products)
    first = (
        updates.filter(F.col("stock_quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.min(F.struct("update_id", "stock_quantity")).alias("first"))
    )
    merged = products.join(first, "product_id", "left")
    takes = (F.col("quantity_lock") == 0) & F.col("first").isNotNull()
    out = []
    for c in products.columns:
        if c == "stock_quantity":
            out.append(F.when(takes, F.col("first.stock_quantity")).otherwise(F.col(c)).alias(c))
        elif c == "quantity_lock":
            out.append(F.when(takes, F.lit(1)).otherwise(F.col(c)).cast("tinyint").alias(c))
        else:
            out.append(F.col(c))
    out.append(F.when(takes, F.lit(APPLIED)).otherwise(F.lit(UNCHANGED)).alias("status"))
    return merged.select(*out)


# Expected results as DuckDB SQL for the default parameters.
APPLY_PROTECTED_UPDATES_SQL = """
WITH r AS (
  SELECT u.*, p.stock_quantity AS stored,
         CASE WHEN u.product_id = 211 AND u.stock_quantity IS NOT NULL
                   AND u.stock_quantity <> p.stock_quantity THEN 'rejected' ELSE 'applied' END AS status
  FROM stock_updates u JOIN shop_products p USING (product_id)),
lp AS (SELECT DISTINCT ON (product_id) product_id, price FROM r
       WHERE status = 'applied' AND price IS NOT NULL
       ORDER BY product_id, requested_at DESC, update_id DESC),
ls AS (SELECT DISTINCT ON (product_id) product_id, stock_quantity FROM r
       WHERE status = 'applied' AND stock_quantity IS NOT NULL
       ORDER BY product_id, requested_at DESC, update_id DESC),
rj AS (SELECT product_id, COUNT(*) AS n FROM r WHERE status = 'rejected' GROUP BY product_id)
SELECT p.product_id, COALESCE(lp.price, p.price) AS price,
       COALESCE(ls.stock_quantity, p.stock_quantity) AS stock_quantity,
       CAST(COALESCE(rj.n, 0) AS BIGINT) AS rejected_requests
FROM shop_products p LEFT JOIN lp USING (product_id) LEFT JOIN ls USING (product_id)
LEFT JOIN rj USING (product_id)
"""

APPLY_STOCK_UPDATES_ONCE_SQL = """
WITH f AS (SELECT DISTINCT ON (product_id) product_id, stock_quantity FROM stock_updates
           WHERE stock_quantity IS NOT NULL ORDER BY product_id, update_id)
SELECT p.product_id, COALESCE(f.stock_quantity, p.stock_quantity) AS stock_quantity,
       CAST(CASE WHEN f.product_id IS NULL THEN 0 ELSE 1 END AS TINYINT) AS quantity_lock,
       CASE WHEN f.product_id IS NULL THEN 'unchanged' ELSE 'applied' END AS status
FROM shop_products p LEFT JOIN f USING (product_id)
"""

ADD_QUANTITY_LOCK_COLUMN_SQL = """
SELECT *, CAST(0 AS TINYINT) AS quantity_lock FROM shop_products
"""
