"""Batches become part of the shop as a whole and once, with the ids and checks of its schema."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from basketry.plans import appends, reports
from basketry.plans import feeds as feed_jobs
from basketry.sources import batches
from basketry.sources.tables import FEED_TABLES, ROW_ID, read_table

LIMITS = {"category_name": 30, "name": 50, "description": 100, "first_name": 20, "last_name": 20, "email": 100, "password": 225}
RANGES = {"stock_quantity": (0, 1000), "quantity": (0, 2000), "price": (0, 10**9), "unit_price": (0, 10**9), "total_amount": (0, 10**9)}
LINKS = {"category_id": "categories", "customer_id": "customers", "order_id": "orders", "product_id": "products"}
OPTIONAL = {"description", *LINKS}


def test_append_order_batch_is_safe_to_rerun(spark, odd, scratch_dir):
    first = appends.run_append_order_batch(spark, odd, output_dir=scratch_dir)
    before = sorted(tuple(r) for r in first.collect())
    again = appends.run_append_order_batch(spark, odd, output_dir=scratch_dir)
    after = sorted(tuple(r) for r in again.collect())
    assert before == after
    top = read_table(spark, odd, "shop_orders").agg({"order_id": "max"}).first()[0]
    assert [r[1] for r in sorted(after)] == list(range(top + 1, top + 1 + len(after)))
    assert all(r[4] is not None and r[4] >= 0 and r[3] is not None for r in after)


def folded(text):
    plain = unicodedata.normalize("NFD", text.casefold())
    return "".join(c for c in plain if not unicodedata.combining(c))


def plain_append(spark, source, loaded):
    """Accepted lines with their ids, decided line by line."""
    known, ids, emails = {}, {}, set()
    for name, table in FEED_TABLES.items():
        stored, key = read_table(spark, source, table).collect(), ROW_ID[table]
        known[name] = {r[key] for r in stored}
        if name == "customers":
            emails = {folded(r.email) for r in stored if r.email is not None}
        top = max((i for i in known[name] if i is not None), default=0)
        for row in sorted(loaded[name], key=lambda r: r.stmt_id):
            values = {c: v for c, v in row.asDict().items() if c not in (key, "stmt_id")}
            bad = any(v is None and c not in OPTIONAL for c, v in values.items())
            bad |= any(v is not None and len(v) > LIMITS[c] for c, v in values.items() if c in LIMITS)
            bad |= any(v is not None and not RANGES[c][0] <= v <= RANGES[c][1] for c, v in values.items() if c in RANGES)
            bad |= any(v is not None and v not in known[LINKS[c]] for c, v in values.items() if c in LINKS)
            bad |= values.get("category_name") == ""
            if name == "customers" and not bad:
                mail = folded(row.email)
                at = row.email.find("@", 1)  # something@xx.xx
                bad = at < 0 or row.email.find(".", at + 3, -2) < 0
                bad |= row.customer_id in known[name] or mail in emails
            if bad:
                continue
            if name == "customers":
                emails.add(mail)
                new = row.customer_id
            else:
                top = new = top + 1
            known[name].add(new)
            ids[row.stmt_id] = (name, row.stmt_id, new)
    return sorted(ids.values())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_appended_feeds_equal_line_by_line_decisions(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    got = sorted(map(tuple, appends.run_append_shop_feeds(spark, source, output_dir=f"{scratch_dir}/shop").collect()))
    feed_jobs.run_load_insert_feeds(spark, source, output_dir=f"{scratch_dir}/loaded")
    loaded = {name: spark.read.parquet(f"{scratch_dir}/loaded/{name}").collect() for name in FEED_TABLES}
    assert got == plain_append(spark, source, loaded) and len({r[0] for r in got}) == 5


def test_stopped_job_leaves_nothing_and_runs_again(spark, odd, scratch_dir, monkeypatch):
    shop, judge = f"{scratch_dir}/shop", appends.quality.with_rejection

    def stop_at_orders(table, *rest):
        if table == "shop_orders":
            raise RuntimeError("stopped")
        return judge(table, *rest)

    sizes = lambda folder: {t: read_table(spark, folder, t).count() for t in FEED_TABLES.values()}
    before = sizes(odd)
    monkeypatch.setattr(appends.quality, "with_rejection", stop_at_orders)
    with pytest.raises(RuntimeError, match="stopped"):
        appends.run_append_shop_feeds(spark, odd, output_dir=shop)
    assert sizes(shop) == before
    monkeypatch.undo()
    first = appends.run_append_shop_feeds(spark, odd, output_dir=shop).collect()
    again = appends.run_append_shop_feeds(spark, odd, output_dir=shop).collect()
    assert sorted(first) == sorted(again)
    grown = sizes(shop)
    for name, table in FEED_TABLES.items():
        new = {r.row_id for r in first if r.table_name == name}
        assert grown[table] == before[table] + len(new)
        assert new <= {r[0] for r in read_table(spark, shop, table).select(ROW_ID[table]).collect()}


def test_reports_read_the_grown_shop(spark, odd, scratch_dir):
    added = appends.run_append_order_batch(spark, odd, output_dir=scratch_dir)
    with_customer = {r.order_id for r in added.collect() if r.customer_id is not None}
    listed = lambda folder: {r.order_id for r in reports.run_orders_by_amount(spark, folder).collect()}
    assert with_customer and listed(scratch_dir) - listed(odd) == with_customer


def test_order_batches_keep_their_ids(spark, scratch_dir):
    shop, source = f"{scratch_dir}/shop", f"{scratch_dir}/source"
    day = dt.datetime(2024, 1, 1)
    orders = "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(8,2)"
    spark.createDataFrame([(100, 1, day, Decimal(1))], orders).write.parquet(f"{source}/shop_orders.parquet")
    customers = "customer_id bigint, first_name string, last_name string, email string, password string"
    spark.createDataFrame([(1, "a", "b", "c", "d")], customers).write.parquet(f"{source}/shop_customers.parquet")
    appends.start_shop(spark, source, shop)

    def append(name, n, amount=5):
        batch = spark.createDataFrame([(i, 9, 1, day, Decimal(amount)) for i in range(n)], f"stmt_id bigint, {orders}")
        found = appends.append_batch(spark, shop, {"shop_orders": batch}, name)["shop_orders"]
        return sorted(r.order_id for r in found.collect())

    assert append("refused", 2, amount=-1) == []
    assert append("a", 2) == [101, 102]
    assert append("b", 3) == [103, 104, 105]
    assert append("a", 2) == [101, 102]
    assert append("empty", 0) == []
    assert append("c", 1) == [106]
    assert read_table(spark, shop, "shop_orders").count() == 7
    with pytest.raises(ValueError, match="already part"):
        batches.add_batch(spark, shop, "a", {})
