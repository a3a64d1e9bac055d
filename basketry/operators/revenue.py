"""Revenue reports: per day from order lines, from order headers, and both.

Order lines may be re-sent: rows with the same ``order_detail_id`` are exact
copies and count once.  Each report drops copies after the lines have met
their orders: both steps go by order, so they share one shuffle.  Sums are partial-aggregated before every shuffle, which keeps a hot
day or product from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import MONEY, line_total, money_sum, parse_day
from basketry.functions.dates import orders_between, orders_on
from basketry.operators.tasks import dealt_out


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with re-sent copies removed (one row per order_detail_id).

    Copies belong to the same order.  If the lines carry their ``order_id``,
    copies are looked for within it, so lines that are already dealt out by
    order (joined to the orders, or bucketed) stay where they are.
    """
    return lines.dropDuplicates([c for c in ("order_id", "order_detail_id") if c in lines.columns])


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Distinct lines that name an order, dealt out by order for what follows."""
    named = lines.filter(F.col("order_id").isNotNull())
    return distinct_lines(dealt_out(named, "order_id", counted=lines))


def _line_revenue_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Σ quantity × unit_price per calendar day of the lines' orders."""
    order_days = orders.select("order_id", F.to_date("order_date").alias("report_date"))
    matched = lines.select("order_detail_id", "order_id", "quantity", "unit_price").join(
        order_days, "order_id"
    )
    return (
        distinct_lines(matched)
        .groupBy("report_date")
        .agg(money_sum(line_total()).alias("total_revenue"))
    )


def daily_revenue(orders: DataFrame, lines: DataFrame, day: str | dt.date) -> DataFrame:
    """Line revenue of one calendar day; no row when nothing was sold.

    A line belongs to the day when its order was placed that day; lines
    without a known order never count.
    """
    day_orders = orders_on(orders, day)
    return _line_revenue_by_day(day_orders, lines)


def daily_revenue_range(
    orders: DataFrame,
    lines: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    limit: int = 1000,
) -> DataFrame:
    """Line revenue per day over ``[start, end)``, in date order, first ``limit`` days."""
    in_range = orders_between(orders, parse_day(start), parse_day(end))
    return _line_revenue_by_day(in_range, lines).orderBy("report_date").limit(limit)


def daily_revenue_headers(orders: DataFrame, day: str | dt.date) -> DataFrame:
    """Σ of the recorded order totals of one day, without reading any line."""
    return (
        orders_on(orders, day)
        .groupBy(F.to_date("order_date").alias("report_date"))
        .agg(money_sum("total_amount").alias("total_revenue"))
    )


def daily_revenue_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per day: header totals against line totals, and orders without lines.

    Lines are first summed per order (partial aggregation keeps the shuffle
    at one row per order and task), then attached to their orders with a left
    join so that orders without lines still count, then rolled up per day.
    """
    per_order = (
        lines_by_order(lines.select("order_detail_id", "order_id", "quantity", "unit_price"))
        .groupBy("order_id")
        .agg(F.sum(line_total()).alias("order_line_total"))
    )
    joined = orders.select(
        "order_id", F.to_date("order_date").alias("report_date"), "total_amount"
    ).join(per_order, "order_id", "left")
    line_revenue = F.coalesce(F.sum("order_line_total"), F.lit(0)).cast(MONEY)
    header_revenue = money_sum("total_amount")
    return (
        joined.groupBy("report_date")
        .agg(
            header_revenue.alias("header_revenue"),
            line_revenue.alias("line_revenue"),
            F.count_if(F.col("order_line_total").isNull()).alias("orders_without_lines"),
        )
        .select(
            "report_date",
            "header_revenue",
            "line_revenue",
            (F.col("header_revenue") - F.col("line_revenue")).cast(MONEY).alias("difference"),
            F.col("orders_without_lines").cast("bigint"),
        )
    )


# Expected results as DuckDB SQL for the default parameters of each report.
DAILY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
day_orders AS (
  SELECT order_id, CAST(order_date AS DATE) AS report_date FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-03-15' AND order_date < TIMESTAMP '2024-03-16')
SELECT report_date, CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS total_revenue
FROM lines JOIN day_orders USING (order_id)
GROUP BY report_date
"""

DAILY_REVENUE_RANGE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
range_orders AS (
  SELECT order_id, CAST(order_date AS DATE) AS report_date FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-03-01' AND order_date < TIMESTAMP '2024-04-01')
SELECT report_date, CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS total_revenue
FROM lines JOIN range_orders USING (order_id)
GROUP BY report_date ORDER BY report_date LIMIT 1000
"""

DAILY_REVENUE_HEADERS_SQL = """
SELECT CAST(order_date AS DATE) AS report_date,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue
FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-03-15' AND order_date < TIMESTAMP '2024-03-16'
GROUP BY 1
"""

DAILY_REVENUE_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details WHERE order_id IS NOT NULL),
per_order AS (SELECT order_id, SUM(quantity * unit_price) AS t FROM lines GROUP BY order_id),
j AS (SELECT CAST(o.order_date AS DATE) AS report_date, o.total_amount, p.t
      FROM shop_orders o LEFT JOIN per_order p USING (order_id))
SELECT report_date,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS header_revenue,
       CAST(COALESCE(SUM(t), 0) AS DECIMAL(18,2)) AS line_revenue,
       CAST(SUM(total_amount) - COALESCE(SUM(t), 0) AS DECIMAL(18,2)) AS difference,
       CAST(COUNT(*) FILTER (WHERE t IS NULL) AS BIGINT) AS orders_without_lines
FROM j GROUP BY report_date
"""

# Expected results as DuckDB SQL: line revenue of every day that has a line.
ALL_DAYS_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT CAST(o.order_date AS DATE) AS report_date,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(18,2)) AS total_revenue
FROM lines l JOIN shop_orders o USING (order_id)
GROUP BY 1
"""
