"""Derived tables: the wide order-line table and the monthly customer summary.

The monthly summary is stored partitioned by ``month``.  A refresh
recomputes only the months that changed orders touch (by their old or new
date) and replaces just those partitions with Spark's dynamic partition
overwrite, so other months are not rewritten.  A touched month that has no
orders left is written as a single marker row with ``order_count = 0``,
which replaces the month's old rows; readers drop marker rows.  Because the
new content of a month depends only on the orders, a repeated or restarted
refresh writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import line_total, money_sum, parse_month
from basketry.operators.revenue import lines_by_order
from basketry.operators.tasks import dealt_out


def order_lines_wide(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """One wide row per order line whose order, customer and product all exist."""
    with_orders = (
        lines_by_order(
            lines.select("order_detail_id", "order_id", "product_id", "quantity", "unit_price")
        )
        .join(orders.select("order_id", "customer_id", "order_date"), "order_id")
        .filter(F.col("customer_id").isNotNull())
    )
    return (
        dealt_out(with_orders, "customer_id", counted=lines)
        .join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .select(
            "order_detail_id",
            "customer_id",
            "first_name",
            "last_name",
            "order_id",
            "order_date",
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
            line_total().alias("product_total"),
        )
    )


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Wide lines that differ between two states, with what happened to each.

    ``change`` is ``added``, ``removed`` or ``altered``; the order's columns
    are those after the change, for removed lines those before.
    ``old_date`` and ``new_date`` tell which months the change touches.
    """
    key = "order_detail_id"
    pack = lambda df, name: df.select(key, F.struct(*[c for c in after.columns if c != key]).alias(name))
    both = pack(before, "old").join(pack(after, "new"), key, "full")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "altered")
    )
    now = F.coalesce("new", "old")
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        key,
        "change",
        *[now[c].alias(c) for c in ("order_id", "customer_id", "order_date")],
        F.col("old.order_date").alias("old_date"),
        F.col("new.order_date").alias("new_date"),
    )


def order_month(column: str = "order_date") -> F.Column:
    return F.trunc(F.to_date(F.col(column)), "month")


def month_fingerprints(orders: DataFrame) -> DataFrame:
    """Per calendar month: number of orders and a fingerprint of their rows, whatever their order.

    The fingerprint is the sum of a hash of every row, so each task adds up
    its own rows.  A row that is added, removed or altered changes it.
    """
    columns = [c for name in sorted(orders.columns) for c in (F.col(name), F.col(name).isNull())]
    return orders.groupBy(order_month().alias("month")).agg(
        F.count("*").alias("orders"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("fingerprint")
    )


def differing_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose fingerprints differ, or that only one side has."""
    old, new = (df.select("month", F.struct("orders", "fingerprint").alias(side)) for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, "month", "full").filter("month IS NOT NULL")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("month")


def monthly_customer_summary(orders: DataFrame) -> DataFrame:
    """Σ total_amount per calendar month and customer (guests as NULL)."""
    return orders.groupBy(order_month().alias("month"), "customer_id").agg(
        money_sum("total_amount").alias("total_spent")
    )


def summary_rows(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Stored form of the summary for ``months``: live rows plus empty-month markers.

    ``orders`` is read only for the months given (a semi join on the month,
    which prunes a month-partitioned source).  Guests are summed apart: they
    are one group a month, however many orders they place.
    """
    # At most one row for each calendar month.
    in_months = orders.withColumn("month", order_month()).join(F.broadcast(months), "month", "left_semi")
    known = in_months.filter(F.col("customer_id").isNotNull())
    guests = in_months.filter(F.col("customer_id").isNull())
    sums = [money_sum("total_amount").alias("total_spent"), F.count("*").alias("order_count")]
    live = (
        dealt_out(known, "month", "customer_id", counted=orders)
        .groupBy("month", "customer_id")
        .agg(*sums)
        .unionByName(guests.groupBy("month", "customer_id").agg(*sums))
    )
    empty = months.join(in_months.select("month").distinct(), "month", "left_anti").select(
        "month",
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("decimal(18,2)").alias("total_spent"),
        F.lit(0).cast("bigint").alias("order_count"),
    )
    return live.unionByName(empty)


def orders_before(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The orders as they were before ``changes``, the log of changed orders."""
    old = changes.filter(F.col("old_order_date").isNotNull()).select(
        "order_id",
        F.col("old_customer_id").alias("customer_id"),
        F.col("old_order_date").alias("order_date"),
        F.col("old_total_amount").alias("total_amount"),
    )
    same = orders.join(changes.select("order_id"), "order_id", "left_anti")
    return same.select(*old.columns).unionByName(old)


def changed_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_id`` and ``order_date`` of every changed order, before and after."""
    old = changes.filter(F.col("old_order_date").isNotNull()).select(
        "order_id", F.col("old_order_date").alias("order_date")
    )
    now = orders.join(changes.select("order_id"), "order_id", "left_semi")
    return old.unionByName(now.select("order_id", "order_date"))


def touched_months(changed: DataFrame) -> DataFrame:
    """Distinct months of the changed orders' dates (old and new rows alike)."""
    dated = changed.filter(F.col("order_date").isNotNull())
    return dated.select(order_month().alias("month")).distinct()


def read_summary(stored: DataFrame) -> DataFrame:
    """The summary as reports see it: marker rows of empty months dropped."""
    return stored.filter(F.col("order_count") > 0).select("month", "customer_id", "total_spent")


def big_spenders_from_summary(
    summary: DataFrame, month: str | dt.date, threshold: float = 500
) -> DataFrame:
    """Known customers whose summary total for the month exceeds ``threshold``.

    A filter on the partition column, so only that month's files are read.
    """
    first_day = parse_month(month)
    return summary.filter(
        (F.col("month") == F.lit(first_day))
        & F.col("customer_id").isNotNull()
        & (F.col("total_spent") > F.lit(threshold))
    ).select("customer_id", "total_spent")


def orders_with_calendar(orders: DataFrame) -> DataFrame:
    """Orders plus ``order_day`` and ``order_month`` for partition pruning."""
    return orders.withColumns(
        {"order_day": F.to_date("order_date"), "order_month": order_month()}
    )


# Expected results as DuckDB SQL for the default parameters.
REFRESH_ORDER_LINES_WIDE_SQL = """
WITH lines AS (
  SELECT DISTINCT order_detail_id, order_id FROM order_details
  WHERE product_id IN (SELECT product_id FROM shop_products)),
earlier AS (
  SELECT order_id, customer_id, order_date FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes)
  UNION ALL
  SELECT order_id, old_customer_id, old_order_date FROM order_changes WHERE old_order_date IS NOT NULL),
a AS (SELECT * FROM lines JOIN earlier USING (order_id) WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
b AS (SELECT order_detail_id, order_id, customer_id, order_date FROM lines JOIN shop_orders USING (order_id)
      WHERE customer_id IN (SELECT customer_id FROM shop_customers))
SELECT order_detail_id,
       CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed' ELSE 'altered' END AS change,
       coalesce(b.order_id, a.order_id) AS order_id,
       coalesce(b.customer_id, a.customer_id) AS customer_id,
       coalesce(b.order_date, a.order_date) AS order_date
FROM a FULL JOIN b USING (order_detail_id)
WHERE a.customer_id IS DISTINCT FROM b.customer_id OR a.order_date IS DISTINCT FROM b.order_date
"""

BUILD_ORDER_LINES_WIDE_SQL = """
SELECT l.order_detail_id, o.customer_id, c.first_name, c.last_name, l.order_id, o.order_date,
       l.product_id, p.name AS product_name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS product_total
FROM (SELECT DISTINCT * FROM order_details) l
JOIN shop_orders o USING (order_id)
JOIN shop_customers c ON c.customer_id = o.customer_id
JOIN shop_products p ON p.product_id = l.product_id
"""

MONTHLY_CUSTOMER_SUMMARY_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, customer_id,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_spent
FROM shop_orders GROUP BY 1, 2
"""

BIG_SPENDERS_FROM_SUMMARY_SQL = """
SELECT customer_id, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_spent
FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-10-01' AND order_date < TIMESTAMP '2024-11-01'
  AND customer_id IS NOT NULL
GROUP BY customer_id HAVING SUM(total_amount) > 500
"""

WRITE_ORDERS_BY_MONTH_SQL = """
SELECT order_id, customer_id, order_date, total_amount, CAST(order_date AS DATE) AS order_day,
       date_trunc('month', order_date)::DATE AS order_month
FROM shop_orders
"""

WRITE_ORDERS_DATE_LOOKUP_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, order_date, total_amount, customer_id, order_id
FROM shop_orders
"""

WRITE_USERINFO_STATE_LOOKUP_SQL = "SELECT id, name, state_id, city, address FROM userinfo"

WRITE_PRODUCTS_STOCK_LOOKUP_SQL = (
    "SELECT stock_quantity, name, price, product_id FROM shop_products"
)

WRITE_ORDER_LINES_PRODUCT_LOOKUP_SQL = (
    "SELECT product_id, quantity, unit_price, order_id, order_detail_id FROM order_details"
)
