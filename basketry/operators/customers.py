"""Customer reports: big spenders, orders by amount, newest orders.

Spend is summed per customer id before the customer table is joined, so the
join sees one row per customer rather than one per order; the reseller
account that places a large share of all orders is folded map-side by the
partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import full_name, line_total, money_sum, months_before, parse_day
from basketry.functions.dates import orders_between
from basketry.operators.revenue import distinct_lines
from basketry.sources.storage import ensure_checkpoint_dir


def _named(customers: DataFrame, name_column: str = "customer_name") -> DataFrame:
    return customers.select("customer_id", full_name("first_name", "last_name").alias(name_column))


def _orders_since(orders: DataFrame, as_of: str | dt.date, until: str | dt.date | None) -> DataFrame:
    since = months_before(parse_day(as_of), 1)
    recent = orders_between(orders, since, None if until is None else parse_day(until))
    return recent.filter(F.col("customer_id").isNotNull())


def high_value_customers(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    as_of: str | dt.date,
    threshold: float = 500,
    until: str | dt.date | None = None,
) -> DataFrame:
    """Known customers whose line spend since ``as_of`` − 1 month exceeds ``threshold``.

    There is no upper bound unless ``until`` is given.
    """
    recent = _orders_since(orders, as_of, until).select("order_id", "customer_id")
    spend = (
        distinct_lines(
            lines.select("order_detail_id", "order_id", "quantity", "unit_price").join(
                recent, "order_id"
            )
        )
        .groupBy("customer_id")
        .agg(money_sum(line_total()).alias("order_price"))
        .filter(F.col("order_price") > F.lit(threshold))
    )
    return spend.join(_named(customers), "customer_id").select(
        "customer_id", "customer_name", "order_price"
    )


def high_value_customers_headers(
    orders: DataFrame,
    customers: DataFrame,
    as_of: str | dt.date,
    threshold: float = 500,
    until: str | dt.date | None = None,
) -> DataFrame:
    """The same selection on recorded order totals instead of lines."""
    spend = (
        _orders_since(orders, as_of, until)
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias("order_price"))
        .filter(F.col("order_price") > F.lit(threshold))
    )
    return spend.join(_named(customers), "customer_id").select(
        "customer_id", "customer_name", "order_price"
    )


def orders_by_amount(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order of a known customer, largest recorded total first."""
    return (
        orders.select("order_id", "customer_id", "total_amount")
        .join(_named(customers, "full_name"), "customer_id")
        .orderBy(F.desc("total_amount"), "order_id")
        .select("order_id", "customer_id", "full_name")
    )


def top_k_of_known_customers(
    orders: DataFrame, contact: DataFrame, order: list, k: int, oversample: int = 4
) -> DataFrame:
    """The first k orders by ``order`` among orders of known customers, with ``contact``.

    ``contact`` holds ``customer_id`` (unique) and the customer columns to
    attach.  Joining every order to the customers would shuffle the whole
    orders table.  Instead the first ``oversample × k`` orders that name a
    customer are taken with a bounded sort and only they are joined to the
    customers, in the same join that attaches the contact columns.  If at
    least k of them are known, the answer is among them: every other order
    comes later in ``order``.  Otherwise the full join is used.  Candidates
    and their matches are checkpointed, so each is computed once.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    named = orders.filter(F.col("customer_id").isNotNull())
    candidates = named.orderBy(*order).limit(oversample * k).checkpoint()
    known = candidates.join(contact, "customer_id").checkpoint()
    if known.count() < k and candidates.count() == oversample * k:
        known = named.join(contact, "customer_id")
    return known.orderBy(*order).limit(k)


def top_orders_by_amount(orders: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The k largest orders of known customers, with their names."""
    order = [F.desc("total_amount"), F.asc("order_id")]
    top = top_k_of_known_customers(
        orders.select("order_id", "customer_id", "total_amount"),
        _named(customers, "full_name"),
        order,
        k,
    )
    return top.orderBy(*order).select("order_id", "customer_id", "full_name")


def customers_by_total_spend(
    orders: DataFrame, customers: DataFrame, k: int | None = None
) -> DataFrame:
    """Known customers ranked by the sum of their recorded order totals."""
    spend = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias("total_spent"))
    )
    ranked = (
        spend.join(_named(customers, "full_name"), "customer_id")
        .select("customer_id", "full_name", "total_spent")
        .orderBy(F.desc("total_spent"), "customer_id")
    )
    return ranked.limit(k) if k is not None else ranked


def _contact(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "email"
    )


def _newest_first() -> list:
    return [F.desc("order_date"), F.asc("order_id")]


def recent_orders(orders: DataFrame, customers: DataFrame, k: int = 1000) -> DataFrame:
    """The k newest orders of known customers, with name and email."""
    top = top_k_of_known_customers(
        orders.select("order_id", "customer_id", "order_date"), _contact(customers), _newest_first(), k
    )
    return top.orderBy(*_newest_first()).select("order_id", "full_name", "email")


def recent_orders_limit_first(orders: DataFrame, customers: DataFrame, k: int = 1000) -> DataFrame:
    """The k newest orders of all, then only those with a known customer."""
    top = orders.select("order_id", "customer_id", "order_date").orderBy(*_newest_first()).limit(k)
    return (
        top.join(_contact(customers), "customer_id")
        .orderBy(*_newest_first())
        .select("order_id", "full_name", "email")
    )


def orders_of_customer(orders: DataFrame, customer_id: int) -> DataFrame:
    """Every order of one customer, newest first."""
    own = orders.filter(F.col("customer_id") == customer_id).select("order_id", "order_date", "total_amount")
    return own.orderBy(F.desc("order_date"), "order_id")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many customers ordered in each month since.

    Orders shrink to one row per customer and month before anything else, and
    to one row per pair of months before the cohort sizes join.
    """
    months = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "customer_id").groupBy("cohort_month", since).agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_customers")


# Expected results as DuckDB SQL for the default parameters of each report.
HIGH_VALUE_CUSTOMERS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
s AS (SELECT o.customer_id, SUM(l.quantity * l.unit_price) AS spend
      FROM lines l JOIN shop_orders o USING (order_id)
      WHERE o.order_date >= TIMESTAMP '2024-10-15' AND o.customer_id IS NOT NULL
      GROUP BY o.customer_id HAVING SUM(l.quantity * l.unit_price) > 500)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(s.spend AS DECIMAL(18,2)) AS order_price
FROM s JOIN shop_customers c USING (customer_id)
"""

HIGH_VALUE_CUSTOMERS_HEADERS_SQL = """
WITH s AS (SELECT customer_id, SUM(total_amount) AS spend FROM shop_orders
           WHERE order_date >= TIMESTAMP '2024-10-15' AND customer_id IS NOT NULL
           GROUP BY customer_id HAVING SUM(total_amount) > 500)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(s.spend AS DECIMAL(18,2)) AS order_price
FROM s JOIN shop_customers c USING (customer_id)
"""

ORDERS_BY_AMOUNT_SQL = """
SELECT o.order_id, o.customer_id, c.first_name || ' ' || c.last_name AS full_name
FROM shop_orders o JOIN shop_customers c USING (customer_id)
ORDER BY o.total_amount DESC, o.order_id
"""

TOP_ORDERS_BY_AMOUNT_SQL = ORDERS_BY_AMOUNT_SQL.rstrip() + " LIMIT 100\n"

CUSTOMERS_BY_TOTAL_SPEND_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_spent
FROM shop_orders o JOIN shop_customers c USING (customer_id)
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spent DESC, customer_id
"""

RECENT_ORDERS_SQL = """
SELECT o.order_id, c.first_name || ' ' || c.last_name AS full_name, c.email
FROM shop_orders o JOIN shop_customers c USING (customer_id)
ORDER BY o.order_date DESC, o.order_id LIMIT 1000
"""

RECENT_ORDERS_LIMIT_FIRST_SQL = """
WITH t AS (SELECT * FROM shop_orders ORDER BY order_date DESC, order_id LIMIT 1000)
SELECT t.order_id, c.first_name || ' ' || c.last_name AS full_name, c.email
FROM t JOIN shop_customers c USING (customer_id)
ORDER BY t.order_date DESC, t.order_id
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       (SELECT count(*) FROM f g WHERE g.cohort_month = f.cohort_month) AS cohort_size,
       count(*) AS active_customers
FROM m JOIN f USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_ORDERS_NEWEST_FIRST_SQL = """
SELECT order_id, order_date, total_amount FROM shop_orders
WHERE customer_id = 1 ORDER BY order_date DESC, order_id
"""
