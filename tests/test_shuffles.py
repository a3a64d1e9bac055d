"""Reports over order lines shuffle them once, and not at all where they are stored by order."""

from __future__ import annotations

from pathlib import Path

import pytest

from basketry.operators import customers, derived, quality, revenue, sales, tasks
from basketry.plans import buckets, reports, streams
from basketry.plans import derived as derived_jobs
from basketry.sources.tables import read_table
from basketry.streaming import jobs
from conftest import assert_same_rows, rows_of, sql_rows


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    # As with tables too large to be sent to every task.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def shuffles(df, keys):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and keys in line]


REPORTS = {
    reports.run_daily_revenue: 2,
    reports.run_daily_revenue_range: 2,
    reports.run_daily_revenue_reconciliation: 2,
    reports.run_monthly_top_products: 2,
    reports.run_monthly_top_product_ids: 2,
    reports.run_high_value_customers: 2,
    reports.run_product_order_value: 2,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_lines_and_orders_are_shuffled_once_each(spark, odd, report):
    found = report(spark, odd)
    assert len(shuffles(found, "(order_id#")) == REPORTS[report]
    assert not shuffles(found, "order_detail_id#")


STORED = {
    buckets.run_monthly_top_products_from_buckets: sales.MONTHLY_TOP_PRODUCTS_SQL,
    buckets.run_high_value_customers_from_buckets: customers.HIGH_VALUE_CUSTOMERS_SQL,
    buckets.run_product_order_value_from_buckets: sales.PRODUCT_ORDER_VALUE_SQL,
}


@pytest.mark.parametrize("report", STORED, ids=lambda r: r.__name__)
def test_stored_buckets_need_no_shuffle_of_lines(spark, odd, scratch_dir, report):
    found = report(spark, odd, output_dir=scratch_dir)
    assert not shuffles(found, "order_id#") and not shuffles(found, "order_detail_id#")
    assert_same_rows(rows_of(found), sql_rows(odd, STORED[report]))
    again = report(spark, odd, output_dir=scratch_dir)  # replaces the buckets
    assert_same_rows(rows_of(again), sql_rows(odd, STORED[report]))


def summary(spark, source_dir):
    orders = read_table(spark, source_dir, "shop_orders")
    return derived.summary_rows(orders, orders.select(derived.order_month().alias("month")).distinct())


def repeated_line_ids(spark, source_dir):
    return quality.check_unique({"order_details": read_table(spark, source_dir, "order_details")})


def lines_without_order(spark, source_dir):
    return quality.check_foreign_keys({t: read_table(spark, source_dir, t) for t in ("order_details", "shop_orders")})


LARGE = {
    summary: "shop_orders",
    repeated_line_ids: "order_details",
    lines_without_order: "order_details",
    reports.run_daily_revenue_reconciliation: "order_details",
    reports.run_monthly_top_products_all_months: "order_details",
    reports.run_product_order_value: "order_details",
}


@pytest.mark.parametrize("report", LARGE, ids=lambda r: r.__name__)
def test_tasks_grow_in_number_not_in_size(spark, odd, monkeypatch, report):
    want = rows_of(report(spark, odd))
    n = read_table(spark, odd, LARGE[report]).count()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", n // 40)
    found = report(spark, odd)
    parts = -(-n // (n // 40))
    assert [line for line in shuffles(found, f", {parts})") if "REPARTITION_BY_NUM" in line]
    assert_same_rows(rows_of(found), want)


def test_wide_lines_meet_customers_in_tasks_of_fixed_size(spark, odd, monkeypatch):
    names = ("shop_customers", "shop_orders", "order_details", "shop_products")
    tables = [read_table(spark, odd, name) for name in names]
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", tables[2].count() // 40)
    by_customer = shuffles(derived.order_lines_wide(*tables), "(customer_id#")
    assert [line for line in by_customer if "REPARTITION_BY_NUM" in line]


def test_orders_are_not_gathered_by_month(spark, odd):
    plan = summary(spark, odd)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_streamed_revenue_deals_lines_out_by_order(spark, odd, scratch_dir, monkeypatch):
    keys = []

    def dealt_out(df, *by):
        keys.append(by)
        return df.repartition(5, *by)

    monkeypatch.setattr(jobs, "dealt_out", dealt_out)
    found = streams.run_stream_daily_revenue(spark, odd, output_dir=scratch_dir)
    assert_same_rows(rows_of(found), sql_rows(odd, revenue.ALL_DAYS_REVENUE_SQL))
    assert keys and set(keys) == {("order_id",)}


def written_by(folder):
    """Numbers of the tasks that wrote files under ``folder``."""
    return {path.name.split("-")[1] for path in Path(folder).rglob("part-*.parquet")}


# The stored table of each job, with the rows its tasks are sized by and the expected result.
STORES = {
    derived_jobs.run_refresh_monthly_customer_summary: ("", "shop_orders", derived.MONTHLY_CUSTOMER_SUMMARY_SQL),
    derived_jobs.run_refresh_summary_by_fingerprints: ("summary", "shop_orders", derived.MONTHLY_CUSTOMER_SUMMARY_SQL),
    streams.run_stream_monthly_customer_summary: ("orders", "shop_orders", derived.MONTHLY_CUSTOMER_SUMMARY_SQL),
    derived_jobs.run_refresh_order_lines_wide: ("lines", "order_details", derived.REFRESH_ORDER_LINES_WIDE_SQL),
}


@pytest.mark.parametrize("job", STORES, ids=lambda j: j.__name__)
def test_tables_are_written_by_tasks_of_fixed_size(spark, odd, scratch_dir, monkeypatch, job):
    folder, table, sql = STORES[job]
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", read_table(spark, odd, table).count() // 40)
    found = job(spark, odd, output_dir=scratch_dir)
    assert len(written_by(f"{scratch_dir}/{folder}")) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(rows_of(found), sql_rows(odd, sql))


def test_monthly_units_are_written_by_tasks_of_fixed_size(spark, odd, scratch_dir, monkeypatch):
    orders, lines = (read_table(spark, odd, name) for name in ("shop_orders", "order_details"))
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", sales.monthly_units(orders, lines).count() // 20)
    derived_jobs.write_monthly_units(orders, lines, scratch_dir)
    assert len(written_by(scratch_dir)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
