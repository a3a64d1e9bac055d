"""Catalogue lookups: stock, single products, category counts, text search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import folded_contains, folded_startswith


def low_stock_products(
    products: DataFrame, threshold: int = 10, columns: list[str] | None = None
) -> DataFrame:
    """Products with stock strictly below ``threshold`` (negative stock included)."""
    columns = columns or ["product_id", "name", "stock_quantity"]
    return products.filter(F.col("stock_quantity") < F.lit(threshold)).select(*columns)


def product_by_id(products: DataFrame, product_id: int) -> DataFrame:
    """Every product row with the given id (a key lookup)."""
    return products.filter(F.col("product_id") == F.lit(product_id))


def products_per_category(products: DataFrame) -> DataFrame:
    """Products per category id; uncategorised products form the NULL group."""
    return products.groupBy("category_id").agg(F.count("*").alias("count_products"))


def search_contains(products: DataFrame, term: str) -> DataFrame:
    """Products whose name or description contains ``term``, ignoring case and accents.

    The term is literal text.  A NULL field never matches; the other field
    still can.
    """
    hit = F.coalesce(folded_contains("name", term), F.lit(False)) | F.coalesce(
        folded_contains("description", term), F.lit(False)
    )
    return products.filter(hit)


def search_prefix(products: DataFrame, term: str) -> DataFrame:
    """Products whose whole name or description starts with ``term``."""
    hit = F.coalesce(folded_startswith("name", term), F.lit(False)) | F.coalesce(
        folded_startswith("description", term), F.lit(False)
    )
    return products.filter(hit)


# Expected results as DuckDB SQL for the default parameters of each lookup.
LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, name, stock_quantity FROM shop_products WHERE stock_quantity < 10
"""

PRODUCT_BY_ID_SQL = "SELECT * FROM shop_products WHERE product_id = 211"

PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_id, CAST(COUNT(*) AS BIGINT) AS count_products
FROM shop_products GROUP BY category_id
"""

SEARCH_CONTAINS_SQL = """
SELECT * FROM shop_products
WHERE contains(strip_accents(lower(name)), 'camera')
   OR contains(strip_accents(lower(description)), 'camera')
"""

SEARCH_PREFIX_SQL = """
SELECT * FROM shop_products
WHERE starts_with(strip_accents(lower(name)), 'camera')
   OR starts_with(strip_accents(lower(description)), 'camera')
"""
