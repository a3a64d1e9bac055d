"""Best sellers and product revenue.

Unit and revenue sums are grouped by product.  Product popularity is heavily
skewed (one product can carry a large share of all lines), so every sum is a
partial aggregate before its shuffle: a hot product becomes one row per map
task, never a whole partition.  Whether a product is known is checked on those
sums, not on the lines.  Top-k results are ``orderBy().limit()``,
which Spark runs as a per-partition bounded sort and a k-row merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import line_total, money_sum, parse_day
from basketry.functions.dates import orders_between, orders_in
from basketry.operators.revenue import distinct_lines, lines_by_order
from basketry.operators.tasks import dealt_out
from basketry.sources.storage import ensure_checkpoint_dir

#: Tasks that the orders of one product are dealt to.
SHARES = 16


def orders_in_month(orders: DataFrame, month: str | dt.date) -> DataFrame:
    """Ids of the orders placed in the calendar month (guest orders included)."""
    return orders_in(orders, month).select("order_id")


def _month_lines(orders: DataFrame, lines: DataFrame, month: str | dt.date) -> DataFrame:
    month_orders = orders_in_month(orders, month)
    return lines.select("order_detail_id", "order_id", "product_id", "quantity").join(
        month_orders, "order_id", "left_semi"
    )


def monthly_top_product_ids(
    orders: DataFrame, lines: DataFrame, month: str | dt.date, k: int = 1
) -> DataFrame:
    """The k product ids with most units sold in the month.

    Lines without a product form one NULL group, and unknown ids are kept;
    ties go to the smaller id, the NULL group first.
    """
    totals = (
        distinct_lines(_month_lines(orders, lines, month))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_qty"))
    )
    return totals.orderBy(F.desc("total_qty"), F.asc_nulls_first("product_id")).limit(k)


def monthly_top_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, month: str | dt.date, k: int = 1
) -> DataFrame:
    """Best-selling known products of the month by units, with their names."""
    totals = (
        distinct_lines(_month_lines(orders, lines, month))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("product_total_quantity"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    top = totals.orderBy(F.desc("product_total_quantity"), "product_id").limit(k)
    return (
        top.join(products.select("product_id", F.col("name").alias("top_selling_product")), "product_id")
        .orderBy(F.desc("product_total_quantity"), "product_id")
        .select("product_id", "top_selling_product", "product_total_quantity")
    )


def monthly_top_products_all_months(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """The k best-selling known products of every calendar month.

    The ``row_number() <= k`` filter lets Spark keep only k rows per month
    in each map task before the shuffle, so a month is never gathered whole.
    """
    return best_of_each_month(monthly_units(orders, lines), products, k)


def monthly_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold per calendar month and product id (copies once)."""
    months = orders.select("order_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
    return (
        lines_by_order(lines.select("order_detail_id", "order_id", "product_id", "quantity"))
        .join(months, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )


def best_of_each_month(totals: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The k known products with the most units per month of ``totals`` (``month, product_id, total_quantity``)."""
    totals = totals.join(products.select("product_id"), "product_id", "left_semi")
    rank = Window.partitionBy("month").orderBy(F.desc("total_quantity"), "product_id")
    top = totals.withColumn("place", F.row_number().over(rank)).filter(F.col("place") <= k)
    return top.join(
        products.select("product_id", F.col("name").alias("product_name")), "product_id"
    ).select(
        "month", F.col("place").cast("int"), "product_id", "product_name", "total_quantity"
    )


def product_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per known product over all lines (copies once)."""
    return (
        distinct_lines(lines.select("order_detail_id", "product_id", "quantity"))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )


def popular_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """All-time top k products by units, shop-wide, ties to the smaller id."""
    top = product_units(lines, products).orderBy(F.desc("total_quantity"), "product_id").limit(k)
    return (
        top.join(products.select("product_id", "category_id", "name"), "product_id")
        .orderBy(F.desc("total_quantity"), "product_id")
        .select("product_id", "category_id", "name", "total_quantity")
    )


def approx_popular_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by units with an error bound of 0.001 × all units.

    Exact re-sent copies must count once, which already forces one shuffle
    of the lines on ``order_detail_id``; after it, the per-product totals are
    a partial aggregate bounded by the catalogue size.  Exact totals cost no
    more than a mergeable frequency sketch here and meet the bound with zero
    error, so the estimate is the exact total.
    """
    top = product_units(lines, products).orderBy(F.desc("total_quantity"), "product_id").limit(k)
    return top.select("product_id", F.col("total_quantity").alias("est_quantity"))


def approx_monthly_active_customers(orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct ordering customers per month, estimated with HyperLogLog++.

    A relative standard deviation of 0.5% keeps almost every month within
    2% and all within 5%; the sketch is merged map-side, so a month's orders
    are never gathered in one task.  Guest orders do not count.
    """
    return orders.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers")
    )


def product_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Σ quantity × unit_price per known product, largest first."""
    totals = (
        distinct_lines(lines.select("order_detail_id", "product_id", "quantity", "unit_price"))
        .groupBy("product_id")
        .agg(money_sum(line_total()).alias("product_revenue"))
    )
    return (
        totals.join(products.select("product_id", "name"), "product_id")
        .orderBy(F.desc("product_revenue"), "product_id")
        .select("product_id", "name", "product_revenue")
    )


def product_order_value(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, Σ of the whole order's recorded total, once per line."""
    counted = lines.select("order_detail_id", "order_id", "product_id").join(
        orders.select("order_id", "total_amount"), "order_id"
    )
    totals = (
        distinct_lines(counted)
        .groupBy("product_id")
        .agg(money_sum("total_amount").alias("product_revenue"))
    )
    return (
        totals.join(products.select("product_id", "name"), "product_id")
        .orderBy(F.desc("product_revenue"), "product_id")
        .select("product_id", "name", "product_revenue")
    )


def bought_together_products(
    lines: DataFrame, products: DataFrame, min_orders: int = 5, block: int = 1024
) -> DataFrame:
    """Pairs of known products found together in at least ``min_orders`` orders.

    1. One row per (order, product); quantities and copies do not matter.
    2. A pair can reach ``min_orders`` only if both products can, so products
       in fewer orders are dropped before any pair is formed.
    3. An order holding many products is cut into blocks of at most
       ``block`` products; block pair (i, j) of an order is its own join
       key, so a huge order is spread over many tasks instead of one.
    4. Pair counts are partial-aggregated before their shuffle.

    The baskets are checkpointed once, since steps 2 and 3 read them three
    times, and so are their blocks.  Every join gets tasks of a fixed number
    of rows.  The baskets of one product are looked up in ``SHARES`` tasks, as
    a best seller may be in a large part of the orders.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    baskets = (
        dealt_out(lines.filter(F.col("order_id").isNotNull()).select("order_id", "product_id"), "order_id", counted=lines)
        .distinct()
        .checkpoint()
    )
    frequent = (
        baskets.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_orders)
        .select("product_id")
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    shares = frequent.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = baskets.withColumn("share", F.pmod(F.xxhash64("order_id"), F.lit(SHARES)).cast("int"))
    kept = dealt_out(shared, "product_id", "share", counted=baskets).join(shares, ["product_id", "share"])
    kept = dealt_out(kept.select("order_id", "product_id"), "order_id", counted=baskets)
    sizes = kept.groupBy("order_id").agg(F.count("*").alias("n"))
    blocked = kept.join(sizes, "order_id").select(
        "order_id",
        "product_id",
        F.ceil(F.col("n") / F.lit(block)).cast("int").alias("blocks"),
    ).checkpoint()
    blocked = blocked.withColumn(
        "blk", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    )
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = blocked.select(
        "order_id",
        F.col("blk").alias("bi"),
        F.explode(others).alias("bj"),
        F.col("product_id").alias("product_a"),
    )
    right = blocked.select(
        "order_id",
        F.explode(others).alias("bi"),
        F.col("blk").alias("bj"),
        F.col("product_id").alias("product_b"),
    )
    keys = ["order_id", "bi", "bj"]
    pairs = dealt_out(left, *keys).join(right, keys).filter(
        F.col("product_a") < F.col("product_b")
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )


def products_to_restock(
    products: DataFrame, orders: DataFrame, lines: DataFrame, as_of: str | dt.date, days: int = 30
) -> DataFrame:
    """Products that sold more in the ``days`` before ``as_of`` than they have in stock.

    Units are summed per product before the products join, so a best seller's
    lines are folded in the tasks that read them.
    """
    end = parse_day(as_of)
    recent = orders_between(orders, end - dt.timedelta(days=days), end).select("order_id")
    sold = distinct_lines(lines.filter(F.col("product_id").isNotNull()).join(recent, "order_id", "left_semi"))
    units = sold.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    shortfall = (F.col("units_sold") - F.col("stock_quantity")).alias("shortfall")
    return (
        products.join(units, "product_id")
        .filter((F.col("units_sold") > 0) & (F.col("units_sold") > F.col("stock_quantity")))
        .select("product_id", "name", "stock_quantity", "units_sold", shortfall)
        .orderBy(F.desc("shortfall"), "product_id")
    )


# Expected results as DuckDB SQL for the default parameters of each report.
ORDERS_IN_MONTH_SQL = """
SELECT order_id FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-03-01' AND order_date < TIMESTAMP '2024-04-01'
"""

MONTHLY_TOP_PRODUCT_IDS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_qty
FROM lines WHERE order_id IN (
  SELECT order_id FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-03-01' AND order_date < TIMESTAMP '2024-04-01')
GROUP BY product_id ORDER BY total_qty DESC, product_id ASC NULLS FIRST LIMIT 1
"""

MONTHLY_TOP_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
t AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS product_total_quantity
  FROM lines WHERE order_id IN (
    SELECT order_id FROM shop_orders
    WHERE order_date >= TIMESTAMP '2024-03-01' AND order_date < TIMESTAMP '2024-04-01')
  AND product_id IN (SELECT product_id FROM shop_products)
  GROUP BY product_id ORDER BY product_total_quantity DESC, product_id LIMIT 1)
SELECT t.product_id, p.name AS top_selling_product, t.product_total_quantity
FROM t JOIN shop_products p USING (product_id)
ORDER BY product_total_quantity DESC, product_id
"""

MONTHLY_TOP_PRODUCTS_ALL_MONTHS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
t AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, l.product_id,
         CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
  FROM lines l JOIN shop_orders o USING (order_id)
  WHERE l.product_id IN (SELECT product_id FROM shop_products)
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month
        ORDER BY total_quantity DESC, product_id) AS INTEGER) AS place FROM t)
SELECT month, place, product_id, p.name AS product_name, total_quantity
FROM r JOIN shop_products p USING (product_id) WHERE place <= 3
"""

MONTHLY_TOP_PRODUCTS_FROM_SUMMARY_SQL = f"""
SELECT t.*, month IN (
  SELECT date_trunc('month', old_order_date)::DATE FROM order_changes WHERE old_order_date IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', order_date)::DATE FROM shop_orders
  WHERE order_date IS NOT NULL AND order_id IN (SELECT order_id FROM order_changes)) AS refreshed
FROM ({MONTHLY_TOP_PRODUCTS_ALL_MONTHS_SQL}) t
"""

POPULAR_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
t AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM lines
      WHERE product_id IN (SELECT product_id FROM shop_products)
      GROUP BY product_id ORDER BY total_quantity DESC, product_id LIMIT 10)
SELECT t.product_id, p.category_id, p.name, t.total_quantity
FROM t JOIN shop_products p USING (product_id) ORDER BY total_quantity DESC, product_id
"""

APPROX_POPULAR_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS est_quantity FROM lines
WHERE product_id IN (SELECT product_id FROM shop_products)
GROUP BY product_id ORDER BY est_quantity DESC, product_id LIMIT 10
"""

PRODUCT_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT l.product_id, p.name, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(18,2)) AS product_revenue
FROM lines l JOIN shop_products p USING (product_id)
GROUP BY l.product_id, p.name ORDER BY product_revenue DESC, product_id
"""

PRODUCT_ORDER_VALUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT l.product_id, p.name, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS product_revenue
FROM lines l JOIN shop_orders o USING (order_id) JOIN shop_products p USING (product_id)
GROUP BY l.product_id, p.name ORDER BY product_revenue DESC, product_id
"""

BOUGHT_TOGETHER_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM shop_products))
SELECT x.product_id AS product_a, y.product_id AS product_b,
       CAST(COUNT(*) AS BIGINT) AS orders_together
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

PRODUCTS_TO_RESTOCK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
s AS (SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM l JOIN shop_orders USING (order_id)
      WHERE order_date >= TIMESTAMP '2024-10-16' AND order_date < TIMESTAMP '2024-11-15' GROUP BY 1)
SELECT product_id, name, stock_quantity, units_sold, units_sold - stock_quantity AS shortfall
FROM shop_products JOIN s USING (product_id) WHERE units_sold > 0 AND units_sold > stock_quantity
ORDER BY shortfall DESC, product_id
"""
