"""Streaming jobs fed in several out-of-order files equal their batch results.

Tables are split into files that arrive in a shuffled order, one file per
micro-batch; a job is stopped after part of the input and restarted, and
must end where the batch job does.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from basketry.operators import derived, revenue, updates
from basketry.plans import derived as derived_jobs
from basketry.plans import quality as quality_jobs
from basketry.sources.tables import SCHEMAS, read_table
from basketry.streaming import jobs

from conftest import assert_same_rows, rows_of


def split_into_files(spark, df, folder, parts, key):
    """Write ``df`` as ``parts`` files, the later-id files first (late arrival)."""
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for i in reversed(range(parts)):
        part = bucketed.filter(F.col("_part") == i).drop("_part", "_n")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i:02d}")


def stream_of(spark, folder, name, files_per_batch=1):
    return jobs.read_stream(spark, folder, SCHEMAS[name], "part_*", files_per_batch)


def test_monthly_summary_stream_with_restart(spark, odd, scratch_dir):
    src = f"{scratch_dir}/orders_in"
    orders = read_table(spark, odd, "shop_orders")
    split_into_files(spark, orders, src, 4, "order_id")
    out = f"{scratch_dir}/out"
    first = jobs.stream_monthly_customer_summary(stream_of(spark, src, "shop_orders"), out)
    again = jobs.stream_monthly_customer_summary(stream_of(spark, src, "shop_orders"), out)
    want = rows_of(derived.monthly_customer_summary(orders))
    assert_same_rows(rows_of(first), want)
    assert_same_rows(rows_of(again), want)


def test_daily_revenue_stream_lines_before_orders(spark, odd, scratch_dir):
    orders = read_table(spark, odd, "shop_orders")
    lines = read_table(spark, odd, "order_details")
    split_into_files(spark, orders, f"{scratch_dir}/orders_in", 3, "order_id")
    split_into_files(spark, lines, f"{scratch_dir}/lines_in", 3, "order_detail_id")
    got = jobs.stream_daily_revenue(
        stream_of(spark, f"{scratch_dir}/orders_in", "shop_orders"),
        stream_of(spark, f"{scratch_dir}/lines_in", "order_details", 2),
        f"{scratch_dir}/out",
    )
    everything = revenue.daily_revenue_range(orders, lines, "2000-01-01", "2100-01-01", 100_000)
    assert_same_rows(rows_of(got), rows_of(everything))


def test_daily_revenue_counts_late_and_repeated_lines_once(spark, scratch_dir, monkeypatch):
    """Made-up batches: lines before and after their order, copies in a later batch, a far order id."""
    monkeypatch.setattr(jobs, "ORDERS_PER_RANGE", 10)
    order = lambda i, day: (i, 1, dt.datetime(2024, 1, day), None)
    line = lambda i, of, price: (i, of, 1, 1, Decimal(price))
    batches = [
        ([order(1, 1)], [line(1, 1, 5), line(2, 2, 7), line(3, None, 1)]),
        ([order(2, 1), order(3, 2)], [line(1, 1, 5), line(4, 1, 2), line(4, 1, 2)]),
        ([order(500, 31)], [line(2, 2, 7), line(5, 3, 1), line(6, 500, 9), line(7, 77, 3)]),
        ([], [line(8, 3, 0), line(6, 500, 9)]),
    ]
    want = [{1: 5}, {1: 14}, {1: 14, 2: 1, 31: 9}, {1: 14, 2: 1, 31: 9}]
    for i, ((orders, lines), days) in enumerate(zip(batches, want)):
        spark.createDataFrame(orders, SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{scratch_dir}/orders/part_{i}")
        spark.createDataFrame(lines, SCHEMAS["order_details"]).coalesce(1).write.parquet(f"{scratch_dir}/lines/part_{i}")
        streams = [stream_of(spark, f"{scratch_dir}/{f}", t) for f, t in (("orders", "shop_orders"), ("lines", "order_details"))]
        found = jobs.stream_daily_revenue(*streams, f"{scratch_dir}/out").collect()
        assert {r.report_date.day: r.total_revenue for r in found} == days


def test_order_lines_wide_stream(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "order_details")
    split_into_files(spark, lines, f"{scratch_dir}/lines_in", 3, "order_detail_id")
    got = jobs.stream_order_lines_wide(
        stream_of(spark, f"{scratch_dir}/lines_in", "order_details"),
        read_table(spark, odd, "shop_customers"),
        read_table(spark, odd, "shop_orders"),
        read_table(spark, odd, "shop_products"),
        f"{scratch_dir}/out",
    )
    want = derived_jobs.run_build_order_lines_wide(spark, odd, output_dir=f"{scratch_dir}/batch")
    assert_same_rows(rows_of(got), rows_of(want))


def test_check_stream_finds_copies_across_batches(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "order_details")
    # Copies of a line land in different files, so only state across batches finds them.
    numbered = lines.withColumn("_n", F.monotonically_increasing_id())
    split_into_files(spark, numbered, f"{scratch_dir}/lines_in", 3, "_n")
    got = jobs.stream_check_order_details(
        stream_of(spark, f"{scratch_dir}/lines_in", "order_details"),
        read_table(spark, odd, "shop_orders"),
        read_table(spark, odd, "shop_products"),
        f"{scratch_dir}/out",
    )
    batch = quality_jobs.run_check_shop_integrity(spark, odd, output_dir=f"{scratch_dir}/batch")
    want = batch.filter(F.col("table_name") == "order_details")
    assert_same_rows(rows_of(got), rows_of(want))


def test_stock_updates_stream_out_of_order(spark, odd, scratch_dir):
    reqs = read_table(spark, odd, "stock_updates")
    split_into_files(spark, reqs, f"{scratch_dir}/req_in", 4, "update_id")
    products = read_table(spark, odd, "shop_products")
    got = jobs.stream_stock_updates_once(
        products, stream_of(spark, f"{scratch_dir}/req_in", "stock_updates"), f"{scratch_dir}/out"
    )
    want = updates.apply_stock_updates_once(updates.add_quantity_lock_column(products), reqs).select(
        "product_id", "stock_quantity", "quantity_lock", "status"
    )
    assert_same_rows(rows_of(got), rows_of(want))
    assert os.path.isdir(f"{scratch_dir}/out/products")


def test_empty_streams_give_empty_results_with_their_columns(spark, odd, scratch_dir):
    empty = f"{scratch_dir}/nothing"
    os.makedirs(empty)
    summary = jobs.stream_monthly_customer_summary(stream_of(spark, empty, "shop_orders"), f"{scratch_dir}/a")
    assert summary.columns == ["month", "customer_id", "total_spent"] and summary.count() == 0
    wide = jobs.stream_order_lines_wide(
        stream_of(spark, empty, "order_details"),
        read_table(spark, odd, "shop_customers"),
        read_table(spark, odd, "shop_orders"),
        read_table(spark, odd, "shop_products"),
        f"{scratch_dir}/b",
    )
    assert wide.count() == 0 and len(wide.columns) == 11
    revenue_out = jobs.stream_daily_revenue(
        stream_of(spark, empty, "shop_orders"), stream_of(spark, empty, "order_details"), f"{scratch_dir}/c"
    )
    assert revenue_out.columns == ["report_date", "total_revenue"] and revenue_out.count() == 0


def test_lines_before_any_order_and_price_only_requests(spark, odd, scratch_dir):
    orders, lines = read_table(spark, odd, "shop_orders"), read_table(spark, odd, "order_details")
    tables = [read_table(spark, odd, t) for t in ("shop_customers", "shop_orders", "shop_products")]
    split_into_files(spark, lines.limit(50), f"{scratch_dir}/lines_in", 1, "order_detail_id")
    split_into_files(spark, orders.limit(0), f"{scratch_dir}/orders_in", 1, "order_id")
    streams = [stream_of(spark, f"{scratch_dir}/{f}_in", t) for f, t in (("orders", "shop_orders"), ("lines", "order_details"))]
    assert jobs.stream_daily_revenue(*streams, f"{scratch_dir}/a").count() == 0
    wide = jobs.stream_order_lines_wide(streams[1], tables[0], orders.limit(0), tables[2], f"{scratch_dir}/b")
    assert wide.count() == 0
    requests = read_table(spark, odd, "stock_updates").withColumn("stock_quantity", F.lit(None).cast("int"))
    split_into_files(spark, requests, f"{scratch_dir}/requests_in", 1, "update_id")
    got = jobs.stream_stock_updates_once(tables[2], stream_of(spark, f"{scratch_dir}/requests_in", "stock_updates"), f"{scratch_dir}/c")
    assert got.count() == tables[2].count()


def test_clean_lines_only(spark, scratch_dir):
    lines = spark.createDataFrame([(1, 1, 1, 2, None)], SCHEMAS["order_details"]).withColumn("unit_price", F.lit(5).cast("decimal(6,2)"))
    split_into_files(spark, lines, f"{scratch_dir}/lines_in", 1, "order_detail_id")
    known = spark.createDataFrame([(1, 1)], "order_id long, product_id long")
    got = jobs.stream_check_order_details(stream_of(spark, f"{scratch_dir}/lines_in", "order_details"), known, known, f"{scratch_dir}/a")
    assert got.count() == 0


def test_late_parents_and_copies(spark, scratch_dir):
    """Made-up lines: 1 is fine, 2 comes twice, the order of 3 arrives after the last line."""
    rows = [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 9, 1)]
    lines = spark.createDataFrame(rows, "order_detail_id long, order_id long, product_id long").selectExpr(
        "*", "2 AS quantity", "CAST(5 AS DECIMAL(6,2)) AS unit_price"
    )
    split_into_files(spark, lines, f"{scratch_dir}/lines_in", 1, "order_detail_id")
    orders = spark.sql("SELECT id AS order_id, 1L AS customer_id, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS order_date FROM VALUES (1L), (9L) AS t(id)")
    products = spark.sql("SELECT 1L AS product_id, 'cup' AS name")
    customers = spark.sql("SELECT 1L AS customer_id, 'A' AS first_name, 'B' AS last_name")
    for known, rules, clean, wide in [
        (orders.filter("order_id = 1"), {(2, "unique:order_detail_id"), (3, "fk:order_id")}, [1], [1, 2]),
        (orders, {(2, "unique:order_detail_id")}, [1, 3], [1, 2, 3]),
        (orders, {(2, "unique:order_detail_id")}, [1, 3], [1, 2, 3]),
    ]:
        stream = stream_of(spark, f"{scratch_dir}/lines_in", "order_details")
        found = jobs.stream_check_order_details(stream, known, products, f"{scratch_dir}/a")
        assert {(r.row_id, r.rule) for r in found.collect()} == rules
        assert sorted(r.order_detail_id for r in spark.read.parquet(f"{scratch_dir}/a/clean").collect()) == clean
        got = jobs.stream_order_lines_wide(stream, customers, known, products, f"{scratch_dir}/b")
        assert sorted(r.order_detail_id for r in got.collect()) == wide
    # A further line arrives: lines that were late before are not written again.
    more = lines.limit(1).withColumn("order_detail_id", F.lit(4).cast("long"))
    more.coalesce(1).write.parquet(f"{scratch_dir}/lines_in/part_77")
    stream = stream_of(spark, f"{scratch_dir}/lines_in", "order_details")
    got = jobs.stream_order_lines_wide(stream, customers, orders, products, f"{scratch_dir}/b")
    assert sorted(r.order_detail_id for r in got.collect()) == [1, 2, 3, 4]
    jobs.stream_check_order_details(stream, orders, products, f"{scratch_dir}/a")
    assert sorted(r.order_detail_id for r in spark.read.parquet(f"{scratch_dir}/a/clean").collect()) == [1, 3, 4]
