"""Hand-built rows for the cases the shop tables may not show on their own.

Every customer, email, order and product below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from itertools import combinations

from pyspark.sql import functions as F

from basketry.operators import catalog, customers, hierarchy, quality, revenue, sales, textindex, updates
from basketry.sources.tables import CATEGORY_NODES, ORDER_DETAILS, SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def orders_df(spark, rows):
    return spark.createDataFrame(
        [(i, c, ts(d), D(a)) for i, c, d, a in rows], SHOP_ORDERS
    )


def lines_df(spark, rows):
    return spark.createDataFrame([(i, o, p, q, D(u)) for i, o, p, q, u in rows], ORDER_DETAILS)


def products_df(spark, rows):
    return spark.createDataFrame(
        [(i, c, n, d, D(p), s) for i, c, n, d, p, s in rows], SHOP_PRODUCTS
    )


# --- revenue --------------------------------------------------------------------


def test_daily_revenue_day_bounds_copies_and_missing_orders(spark):
    orders = orders_df(
        spark,
        [
            (1, 10, "2024-03-15 00:00:00", "5.00"),
            (2, None, "2024-03-15 23:59:59.999999", "7.00"),
            (3, 10, "2024-03-16 00:00:00", "9.00"),
        ],
    )
    lines = lines_df(
        spark,
        [
            (100, 1, 7, 2, "1.50"),
            (100, 1, 7, 2, "1.50"),  # re-sent copy of line 100
            (101, 2, None, 1, "4.25"),  # no product: still counts
            (102, 3, 7, 1, "100.00"),  # next day
            (103, None, 7, 1, "50.00"),  # no order
            (104, 99, 7, 1, "60.00"),  # unknown order
        ],
    )
    got = revenue.daily_revenue(orders, lines, "2024-03-15").collect()
    assert [(r.report_date, r.total_revenue) for r in got] == [(dt.date(2024, 3, 15), D("7.25"))]
    assert revenue.daily_revenue(orders, lines, "2024-03-17").count() == 0
    headers = revenue.daily_revenue_headers(orders, "2024-03-15").collect()
    assert headers[0].total_revenue == D("12.00")


def test_reconciliation_counts_orders_without_lines(spark):
    orders = orders_df(
        spark,
        [(1, 1, "2024-01-01 10:00:00", "10.00"), (2, 1, "2024-01-01 11:00:00", "-3.00")],
    )
    lines = lines_df(spark, [(1, 1, 5, 2, "2.00"), (1, 1, 5, 2, "2.00")])
    row = revenue.daily_revenue_reconciliation(orders, lines).collect()[0]
    assert (row.header_revenue, row.line_revenue, row.difference, row.orders_without_lines) == (
        D("7.00"),
        D("4.00"),
        D("3.00"),
        1,
    )


# --- customers --------------------------------------------------------------------


def test_high_value_customers_month_end_threshold_and_names(spark):
    cust = spark.createDataFrame(
        [
            (1, "Ann", "Lee", "a@x.com", "p"),
            (2, "Ann", "Lee", "b@x.com", "p"),
            (3, "Bo", None, "c@x.com", "p"),
        ],
        SHOP_CUSTOMERS,
    )
    orders = orders_df(
        spark,
        [
            (1, 1, "2024-02-28 23:59:59", "900.00"),  # before 29 February: out
            (2, 1, "2024-02-29 00:00:00", "500.00"),  # exactly the threshold: out
            (3, 2, "2024-02-29 00:00:00", "500.01"),  # above: in
            (4, 3, "2024-05-01 00:00:00", "600.00"),  # after as_of still counts
            (5, None, "2024-03-01 00:00:00", "999.00"),  # guest
            (6, 42, "2024-03-01 00:00:00", "999.00"),  # unknown customer
        ],
    )
    got = customers.high_value_customers_headers(orders, cust, "2024-03-31", 500).collect()
    assert sorted((r.customer_id, r.customer_name, r.order_price) for r in got) == [
        (2, "Ann Lee", D("500.01")),
        (3, None, D("600.00")),
    ]


def test_recent_orders_skip_guests_and_limit_first_may_return_fewer(spark):
    cust = spark.createDataFrame([(1, "A", "B", "a@b.cd", "p")], SHOP_CUSTOMERS)
    orders = orders_df(
        spark,
        [
            (1, None, "2024-05-03 00:00:00", "1.00"),
            (2, 1, "2024-05-02 00:00:00", "1.00"),
            (3, 1, "2024-05-02 00:00:00", "1.00"),
            (4, 1, "2024-05-01 00:00:00", "1.00"),
        ],
    )
    assert [r.order_id for r in customers.recent_orders(orders, cust, 2).collect()] == [2, 3]
    assert [r.order_id for r in customers.recent_orders_limit_first(orders, cust, 2).collect()] == [2]


# --- best sellers ----------------------------------------------------------------


def test_monthly_top_product_ids_ties_and_null_group(spark):
    orders = orders_df(spark, [(1, 1, "2024-03-10 00:00:00", "1.00")])
    lines = lines_df(
        spark,
        [
            (1, 1, 9, 3, "1.00"),
            (2, 1, 4, 3, "1.00"),
            (3, 1, None, 3, "1.00"),
            (4, 1, 5, 1, "1.00"),
        ],
    )
    got = sales.monthly_top_product_ids(orders, lines, "2024-03", 3).collect()
    assert [(r.product_id, r.total_qty) for r in got] == [(None, 3), (4, 3), (9, 3)]
    products = products_df(spark, [(4, 1, "four", None, "1.00", 1), (9, 1, "nine", None, "1.00", 1)])
    top = sales.monthly_top_products(orders, lines, products, "2024-03", 1).collect()
    assert [(r.product_id, r.top_selling_product) for r in top] == [(4, "four")]


def test_bought_together_matches_brute_force_with_split_orders(spark):
    rng = random.Random(7)
    rows, next_id = [], 1
    for order in range(1, 40):
        size = 60 if order == 1 else rng.randint(1, 4)  # order 1 is a huge basket
        for _ in range(size):
            rows.append((next_id, order, rng.randint(1, 25), 1, "1.00"))
            next_id += 1
    rows.append((next_id, None, 3, 1, "1.00"))
    lines = lines_df(spark, rows)
    products = products_df(spark, [(p, 1, f"p{p}", None, "1.00", 1) for p in range(1, 24)])
    baskets = {}
    for _, order, product, _, _ in rows:
        if order is not None and product <= 23:
            baskets.setdefault(order, set()).add(product)
    counts = {}
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] = counts.get(pair, 0) + 1
    want = sorted((a, b, n) for (a, b), n in counts.items() if n >= 3)
    got = sales.bought_together_products(lines, products, min_orders=3, block=8).collect()
    assert sorted((r.product_a, r.product_b, r.orders_together) for r in got) == want


# --- search ---------------------------------------------------------------------------


def test_search_ignores_case_and_accents_and_treats_term_literally(spark):
    products = products_df(
        spark,
        [
            (1, 1, "Camera X", None, "1.00", 1),
            (2, 1, "Lens", "a CAMÉRA bag", "1.00", 1),
            (3, 1, "cameras pack", "x", "1.00", 1),
            (4, 1, "Tripod", None, "1.00", 1),
            (5, 1, "50% off", "deal", "1.00", 1),
            (6, 1, "500 off", "deal", "1.00", 1),
            (7, 1, " camera", None, "1.00", 1),
        ],
    )
    contains = {r.product_id for r in catalog.search_contains(products, "camera").collect()}
    assert contains == {1, 2, 3, 7}
    prefix = {r.product_id for r in catalog.search_prefix(products, "camera").collect()}
    assert prefix == {1, 3}
    assert {r.product_id for r in catalog.search_contains(products, "0%").collect()} == {5}
    assert prefix <= contains


def test_fulltext_whole_words_and_score(spark):
    products = products_df(
        spark,
        [
            (1, 1, "Camera camera", None, "1.00", 1),
            (2, 1, "Caméra", "cameras", "1.00", 1),
            (3, 1, "old lens", "a camera", "1.00", 1),
            (4, 1, "tv", None, "1.00", 1),
        ],
    )
    got = textindex.search_fulltext(products, "camera the").collect()
    import math

    weight = math.log10(4 / 2) ** 2
    assert [(r.product_id, round(r.score, 9)) for r in got] == [
        (1, round(2 * weight, 9)),
        (3, round(weight, 9)),
    ]
    index = textindex.build_text_index(products)
    assert {(r.term, r.product_id, r.tf, r.df) for r in index.filter("term = 'camera'").collect()} == {
        ("camera", 1, 2, 2),
        ("camera", 3, 1, 2),
    }
    assert index.filter(F.col("term") == "tv").count() == 0


# --- category tree ---------------------------------------------------------------------


def tree(spark):
    rows = [
        (1, "Root A", None, None),
        (2, "Root b", None, None),
        (3, "Child", None, 1),
        (4, "Child", "same name, other parent", 2),
        (5, "Grand", None, 3),
        (6, "Great", None, 5),
        (7, "Orphan", None, 99),
        (8, "Under orphan", None, 7),
        (9, "Cycle x", None, 10),
        (10, "Cycle y", None, 9),
        (11, "Below cycle", None, 10),
        (12, "Self", None, 12),
    ]
    return spark.createDataFrame(rows, CATEGORY_NODES)


def test_hierarchy_paths_levels_and_order(spark):
    got = hierarchy.category_hierarchy(tree(spark)).collect()
    assert [(r.category_id, r.level, r.path) for r in got] == [
        (1, 0, "Root A"),
        (3, 1, "Root A > Child"),
        (5, 2, "Root A > Child > Grand"),
        (6, 3, "Root A > Child > Grand > Great"),
        (2, 0, "Root b"),
        (4, 1, "Root b > Child"),
    ]


def test_ancestors_and_unreachable_reasons(spark):
    anc = {r.category_id: (r.root_id, r.depth, list(r.ancestor_ids)) for r in hierarchy.category_ancestors(tree(spark)).collect()}
    assert anc[6] == (1, 3, [1, 3, 5]) and anc[1] == (1, 0, [])
    unreachable = {r.category_id: r.reason for r in hierarchy.unreachable_categories(tree(spark)).collect()}
    assert unreachable == {7: "orphan", 8: "orphan", 9: "cycle", 10: "cycle", 11: "cycle", 12: "cycle"}


def test_revenue_rollup_over_subtrees(spark):
    products = products_df(spark, [(1, 5, "p", None, "1.00", 1), (2, 1, "q", None, "1.00", 1), (3, 7, "r", None, "1.00", 1)])
    lines = lines_df(spark, [(1, None, 1, 2, "10.00"), (2, 1, 2, 1, "1.00"), (2, 1, 2, 1, "1.00"), (3, 1, 3, 1, "5.00")])
    got = {r.category_id: (r.own_revenue, r.subtree_revenue) for r in hierarchy.category_revenue_rollup(tree(spark), products, lines).collect()}
    assert got[1] == (D("1.00"), D("21.00"))
    assert got[3] == (D("0.00"), D("20.00"))
    assert got[6] == (D("0.00"), D("0.00"))
    assert 7 not in got


# --- checks ---------------------------------------------------------------------------------


def test_checks_find_every_injected_violation(spark):
    # Made-up rows for the test, each breaking or just passing one rule.
    products = products_df(
        spark,
        [
            (1, 1, "ok", None, "0.00", 1000),
            (2, 1, "bad stock", None, "1.00", 1001),
            (3, 50, "bad price", None, "-0.01", 0),
            (3, None, "x" * 51, None, "1.00", -1),
        ],
    )
    cats = spark.createDataFrame([(1, ""), (2, " ")], "category_id bigint, category_name string")
    cust = spark.createDataFrame(
        [
            (1, "A", "B", "a@b.de", "p"),
            (2, "A", "B", "a b@@cd.de", "p"),
            (3, "A", None, "Ab@cd.ef", "p"),
            (4, "A", "B", "ab@cd.ef", "p"),
        ],
        SHOP_CUSTOMERS,
    )
    lines = lines_df(spark, [(1, None, 1, 2000, "1.00"), (2, 5, None, 2001, "1.00")])
    orders = orders_df(spark, [(5, 77, "2024-01-01 00:00:00", "1.00")])
    tables = {
        "shop_categories": cats,
        "shop_products": products,
        "shop_customers": cust,
        "shop_orders": orders,
        "order_details": lines,
    }
    got = {(r.table_name, r.row_id, r.rule) for r in quality.check_all(tables).collect()}
    expected = {
        ("shop_categories", 1, "range:category_name"),
        ("shop_products", 2, "range:stock_quantity"),
        ("shop_products", 3, "range:price"),
        ("shop_products", 3, "range:stock_quantity"),
        ("shop_products", 3, "length:name"),
        ("shop_products", 3, "unique:product_id"),
        ("shop_products", 3, "fk:category_id"),
        ("shop_customers", 1, "email_format"),
        ("shop_customers", 3, "not_null:last_name"),
        ("shop_customers", 3, "unique:email"),
        ("shop_customers", 4, "unique:email"),
        ("shop_orders", 5, "fk:customer_id"),
        ("order_details", 2, "range:quantity"),
    }
    assert got == expected


# --- guarded updates -----------------------------------------------------------------------


def stock_updates(spark, rows):
    return spark.createDataFrame(
        [(u, p, s, None if pr is None else D(pr), ts(t), "api") for u, p, s, pr, t in rows],
        "update_id bigint, product_id bigint, stock_quantity int, price decimal(6,2), "
        "requested_at timestamp_ntz, source string",
    )


def test_protected_updates(spark):
    products = products_df(spark, [(211, 1, "kept", None, "5.00", 10), (7, 1, "free", None, "5.00", 10)])
    reqs = stock_updates(
        spark,
        [
            (1, 211, 99, "6.00", "2024-01-01 00:00:00"),  # changes protected stock: rejected
            (2, 211, 10, "7.00", "2024-01-02 00:00:00"),  # same value: applied
            (3, 211, None, "8.00", "2024-01-03 00:00:00"),  # price only: applied
            (5, 7, 20, None, "2024-01-02 00:00:00"),
            (4, 7, 30, None, "2024-01-02 00:00:00"),  # same time, smaller id: earlier
            (6, 555, 1, None, "2024-01-02 00:00:00"),  # unknown product: ignored
        ],
    )
    classified = updates.classify_requests(products, reqs, [211])
    status = {r.update_id: r.status for r in classified.collect()}
    assert status == {1: "rejected", 2: "applied", 3: "applied", 4: "applied", 5: "applied", 6: "ignored"}
    got = {r.product_id: (r.price, r.stock_quantity, r.rejected_requests) for r in updates.apply_protected_updates(products, classified).collect()}
    assert got == {211: (D("8.00"), 10, 1), 7: (D("5.00"), 20, 0)}


def test_first_stock_update_wins_and_rerun_changes_nothing(spark):
    products = updates.add_quantity_lock_column(
        products_df(spark, [(1, 1, "a", None, "1.00", 5), (2, 1, "b", None, "1.00", 5), (3, 1, "c", None, "1.00", 5)])
    )
    reqs = stock_updates(
        spark,
        [
            (9, 1, 50, None, "2024-01-01 00:00:00"),
            (4, 1, 5, None, "2024-02-01 00:00:00"),  # smallest id wins even with the same value
            (3, 2, None, "1.00", "2024-01-01 00:00:00"),  # no stock value: takes no part
        ],
    )
    first = updates.apply_stock_updates_once(products, reqs)
    got = {r.product_id: (r.stock_quantity, r.quantity_lock, r.status) for r in first.collect()}
    assert got == {1: (5, 1, "applied"), 2: (5, 0, "unchanged"), 3: (5, 0, "unchanged")}
    again = updates.apply_stock_updates_once(first.drop("status"), stock_updates(spark, [(1, 1, 77, None, "2024-03-01 00:00:00")]))
    assert {r.product_id: (r.stock_quantity, r.status) for r in again.collect()}[1] == (5, "unchanged")


# --- dense ids ------------------------------------------------------------------------------


def test_top_k_of_known_customers_falls_back_when_candidates_are_unknown(spark):
    cust = spark.createDataFrame([(1, "A", "B", "a@b.cd", "p")], SHOP_CUSTOMERS)
    orders = orders_df(
        spark,
        [(i, 99, f"2024-05-{30 - i:02d} 00:00:00", "1.00") for i in range(1, 9)]
        + [(20, 1, "2024-04-01 00:00:00", "1.00"), (21, 1, "2024-03-01 00:00:00", "1.00")],
    )
    order = [F.desc("order_date"), F.asc("order_id")]
    top = customers.top_k_of_known_customers(orders, cust, order, 2, oversample=2)
    assert [r.order_id for r in top.collect()] == [20, 21]
