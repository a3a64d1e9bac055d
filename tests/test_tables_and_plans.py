"""Table maintenance semantics and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from basketry.operators import derived
from basketry.plans import derived as derived_jobs
from basketry.plans import reports as R
from basketry.plans import tables as table_jobs
from basketry.sources.storage import committed_versions, read_current, write_new_version
from basketry.sources.tables import SHOP_ORDERS, SchemaMismatch, read_table

from conftest import assert_same_rows, rows_of


def orders_df(spark, rows):
    return spark.createDataFrame(
        [(i, c, dt.datetime.fromisoformat(d), D(a)) for i, c, d, a in rows], SHOP_ORDERS
    )


def _month_files(path, month):
    return sorted(glob.glob(f"{path}/month={month}/*.parquet"))


def test_refresh_rewrites_only_touched_months_and_clears_empty_ones(spark, scratch_dir):
    path = f"{scratch_dir}/summary"
    before = orders_df(
        spark,
        [
            (1, 1, "2024-01-05 00:00:00", "10.00"),
            (2, 2, "2024-02-05 00:00:00", "20.00"),
            (3, None, "2024-03-05 00:00:00", "30.00"),
        ],
    )
    derived_jobs.write_monthly_summary(before, path)
    january = _month_files(path, "2024-01-01")
    # Order 2 moves from February to March, order 4 arrives late for March.
    now = orders_df(
        spark,
        [
            (1, 1, "2024-01-05 00:00:00", "10.00"),
            (2, 2, "2024-03-06 00:00:00", "20.00"),
            (3, None, "2024-03-05 00:00:00", "30.00"),
            (4, None, "2024-03-07 00:00:00", "5.00"),
        ],
    )
    changed = orders_df(
        spark,
        [(2, 2, "2024-02-05 00:00:00", "20.00"), (2, 2, "2024-03-06 00:00:00", "20.00"), (4, None, "2024-03-07 00:00:00", "5.00")],
    )
    derived_jobs.refresh_monthly_summary(now, changed, path)
    result = derived_jobs.refresh_monthly_summary(now, changed, path)
    assert_same_rows(rows_of(result), rows_of(derived.monthly_customer_summary(now)))
    assert _month_files(path, "2024-01-01") == january
    assert _month_files(path, "2024-02-01") != []


def test_versioned_table_keeps_readers_on_complete_versions(spark, scratch_dir):
    table = f"{scratch_dir}/products"
    first = spark.createDataFrame([(1,)], "x int")
    write_new_version(first, table)
    os.makedirs(f"{table}/v00000002")  # an interrupted write: no _SUCCESS marker
    assert committed_versions(spark, table) == [1]
    assert [r.x for r in read_current(spark, table).collect()] == [1]
    write_new_version(spark.createDataFrame([(2,)], "x int"), table)
    assert committed_versions(spark, table) == [1, 3]
    assert [r.x for r in read_current(spark, table).collect()] == [2]


def test_load_refuses_mismatched_schema(spark, scratch_dir, odd):
    bad = f"{scratch_dir}/bad"
    os.makedirs(bad)
    read_table(spark, odd, "shop_orders").withColumn("total_amount", F.col("total_amount").cast("double")).write.parquet(
        f"{bad}/shop_orders.parquet"
    )
    with pytest.raises(SchemaMismatch):
        table_jobs.load_shop_tables(spark, bad, f"{scratch_dir}/typed", ["shop_orders"])


def test_load_refuses_a_table_with_one_odd_file(spark, scratch_dir, odd):
    table = f"{scratch_dir}/bad/shop_orders.parquet"
    orders = read_table(spark, odd, "shop_orders")
    orders.repartition(3).write.parquet(table)
    table_jobs.load_shop_tables(spark, f"{scratch_dir}/bad", f"{scratch_dir}/typed", ["shop_orders"])
    orders.limit(5).drop("total_amount").write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="missing column total_amount"):
        table_jobs.load_shop_tables(spark, f"{scratch_dir}/bad", f"{scratch_dir}/typed", ["shop_orders"])


def test_rebuilt_summary_drops_old_months(spark, odd, scratch_dir):
    orders = read_table(spark, odd, "shop_orders")
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        derived_jobs.write_monthly_summary(orders, scratch_dir)
        rebuilt = derived_jobs.write_monthly_summary(orders.filter("order_date < '2023-04-01'"), scratch_dir)
        assert {str(r.month) for r in rebuilt.select("month").distinct().collect()} == {"2023-01-01", "2023-02-01", "2023-03-01"}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def test_fingerprints_find_exactly_the_changed_months(spark, scratch_dir):
    day = lambda month, d=1: dt.datetime(2024, month, d)
    rows = [(i, i % 5 or None, day(1 + i % 6, 1 + i % 20), D(i)) for i in range(60)]
    schema = "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(8,2)"

    def refresh(rows):
        found = derived_jobs.refresh_summary_by_fingerprints(spark.createDataFrame(rows, schema).repartition(3), scratch_dir)
        summary = {}
        for order in rows:
            key = (order[2].date().replace(day=1), order[1])
            summary[key] = summary.get(key, 0) + order[3]
        stored = derived.read_summary(spark.read.parquet(f"{scratch_dir}/summary")).collect()
        assert {(r.month, r.customer_id): r.total_spent for r in stored} == summary
        return {r.month.month for r in found.collect()}

    assert refresh(rows) == {1, 2, 3, 4, 5, 6}
    assert refresh(rows[::-1]) == set()
    rows[0] = (0, None, day(1), D(7))  # altered
    del rows[1]  # removed from February
    assert refresh(rows) == {1, 2}
    rows = [r for r in rows if r[2].month != 3] + [(99, 3, day(8), D(1)), (99, 3, day(8), D(1))]
    assert refresh(rows) == {3, 8}
    rows[2] = (rows[2][0], rows[2][1], day(6), rows[2][3])  # moved to another month
    assert refresh(rows) == {5, 6}


def test_strict_protected_updates_fail(spark, odd, scratch_dir):
    with pytest.raises(Exception, match="update rejected"):
        table_jobs.run_apply_protected_updates(spark, odd, strict=True, output_dir=scratch_dir)


def test_date_lookup_copy_skips_other_days(spark, sf001, scratch_dir):
    lookup = derived_jobs.run_write_orders_date_lookup(spark, sf001, output_dir=scratch_dir)
    day = derived_jobs.orders_on_day(lookup, "2024-03-15")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_day), EqualTo(order_day" in plan
    assert day.count() == lookup.filter(F.col("order_day") == dt.date(2024, 3, 15)).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        R.run_daily_revenue,
        R.run_monthly_top_products,
        R.run_high_value_customers,
        R.run_recommend_pairs,
        R.run_recommend_products,
        R.run_bought_together_products,
        R.run_search_fulltext,
        R.run_category_revenue_rollup,
        R.run_product_revenue,
    ],
    ids=lambda f: f.__name__,
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(R.run_daily_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_totals_agree_across_reports(spark, sf001):
    # Without NULL or unknown links these would all be the same sum; here the
    # line revenue of known products equals the product revenue report's total.
    by_product = R.run_product_revenue(spark, sf001).agg(F.sum("product_revenue")).first()[0]
    lines = read_table(spark, sf001, "order_details").dropDuplicates(["order_detail_id"])
    known = lines.join(read_table(spark, sf001, "shop_products").select("product_id"), "product_id", "left_semi")
    assert by_product == known.agg(F.sum(F.col("quantity") * F.col("unit_price"))).first()[0]


def test_prefix_matches_are_contained_in_substring_matches(spark, sf001):
    prefix = {r.product_id for r in R.run_search_prefix(spark, sf001).collect()}
    contains = {r.product_id for r in R.run_search_contains(spark, sf001).collect()}
    assert prefix <= contains


def test_scale_settings_grow_with_input():
    from basketry.plans.tuning import MB, scale_settings

    small = scale_settings(10 * MB)
    big = scale_settings(10 * 1024 * 1024 * MB)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert big["spark.sql.shuffle.partitions"] == str(10 * 1024 * 1024 // 256)
    # No upper cap: a partition stays at 256 MB at any size.
    assert scale_settings(1024**5)["spark.sql.shuffle.partitions"] == str(1024**5 // (256 * MB))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_approximate_reports_meet_their_bounds(spark, sf001):
    exact = {
        r.month: r.n
        for r in read_table(spark, sf001, "shop_orders")
        .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.month: r.est_customers for r in R.run_approx_monthly_active_customers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m] - exact[m]) / max(exact[m], 1) for m in exact]
    assert all(e <= 0.05 for e in errors)
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
    top = [(r.product_id, r.est_quantity) for r in R.run_approx_popular_products(spark, sf001).collect()]
    exact_top = [(r.product_id, r.total_quantity) for r in R.run_popular_products(spark, sf001).collect()]
    assert top == exact_top


def test_lock_flag_defaults_for_rows_written_without_it(spark, scratch_dir):
    from basketry.operators import updates

    products = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "shop_products")
    updates.add_quantity_lock_column(products.limit(5)).write.parquet(f"{scratch_dir}/p")
    products.limit(3).write.mode("append").parquet(f"{scratch_dir}/p")
    flags = [r.quantity_lock for r in updates.read_lockable_products(spark, f"{scratch_dir}/p").collect()]
    assert flags == [0] * 8


def test_apply_defaults_fills_only_missing_columns(spark):
    from basketry.sources.tables import apply_defaults

    rows = spark.createDataFrame([(1, None)], "customer_id bigint, total_amount decimal(8,2)")
    got = apply_defaults(rows, "shop_orders", "2025-01-01 00:00:00").first()
    assert got.order_id is None and got.total_amount is None
    assert got.order_date == dt.datetime(2025, 1, 1)
    users = apply_defaults(spark.createDataFrame([(7,)], "id bigint"), "userinfo").first()
    assert (users.name, users.state_id, users.dob) == ("", 0, None)


def test_library_imports_without_a_session():
    import subprocess
    import sys

    code = (
        "import importlib, pkgutil, basketry\n"
        "for m in pkgutil.walk_packages(basketry.__path__, 'basketry.'):\n"
        "    importlib.import_module(m.name)\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root)


def test_newest_orders_read_only_the_newest_months(spark, sf001, scratch_dir):
    layout = f"{scratch_dir}/by_month"
    derived_jobs.run_write_orders_by_month(spark, sf001, output_dir=layout)
    all_months = derived_jobs.partition_values(spark, layout, "order_month")
    chosen = derived_jobs.newest_months_holding(spark, layout, read_table(spark, sf001, "shop_customers"), 100)
    assert chosen == list(reversed(all_months))[: len(chosen)]
    assert len(chosen) < len(all_months) / 4


def test_stock_lookup_pushes_the_threshold_into_the_scan(spark, sf001, scratch_dir):
    low = derived_jobs.run_low_stock_from_lookup(spark, sf001, output_dir=scratch_dir)
    assert "PushedFilters: [IsNotNull(stock_quantity), LessThan(stock_quantity,10)]" in _plan(low)


def test_integrity_job_splits_every_row_into_clean_or_quarantine(spark, odd, scratch_dir):
    from basketry.plans import quality as quality_jobs

    violations = quality_jobs.run_check_shop_integrity(spark, odd, output_dir=scratch_dir)
    for table in quality_jobs.SIX:
        source = read_table(spark, odd, table)
        clean = quality_jobs.clean_rows(spark, scratch_dir, table)
        held = quality_jobs.quarantined_rows(spark, scratch_dir, table)
        assert clean.count() + held.count() == source.count()
        assert clean.columns == source.columns
        bad = {r.row_id for r in violations.filter(F.col("table_name") == table).collect()}
        key = source.columns[0]
        assert {r[key] for r in held.collect()} == bad
        assert not ({r[key] for r in clean.collect()} & bad)


def _scan_output_rows(df) -> int:
    """Rows the Parquet scans produced for ``df`` (after row-group skipping)."""
    df.collect()
    total, stack = 0, [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        if kind == "FileSourceScanExec":
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return total


def test_one_day_read_from_the_date_copy_skips_row_groups(spark, sf001, scratch_dir):
    lookup = derived_jobs.run_write_orders_date_lookup(spark, sf001, output_dir=scratch_dir, files=16)
    total = lookup.count()
    day = derived_jobs.orders_on_day(lookup, "2024-03-15")
    scanned = _scan_output_rows(day)
    assert 0 < scanned < total / 4


def test_one_state_read_from_the_state_copy_skips_row_groups(spark, sf001, scratch_dir):
    from basketry.operators import contacts

    lookup = derived_jobs.run_write_userinfo_state_lookup(spark, sf001, output_dir=scratch_dir, files=16)
    total = lookup.count()
    one_state = contacts.user_addresses_by_state(lookup, 30)
    scanned = _scan_output_rows(one_state)
    assert one_state.count() <= scanned < total / 4


def test_apply_scale_settings_reads_the_input_size(spark, sf001):
    from basketry.plans.tuning import apply_scale_settings, input_bytes

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, sf001)
        assert size > 1_000_000
        settings = apply_scale_settings(spark, sf001, target_partition_bytes=1_000_000)
        assert spark.conf.get("spark.sql.shuffle.partitions") == settings["spark.sql.shuffle.partitions"]
        assert int(settings["spark.sql.shuffle.partitions"]) >= size // 1_000_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_refreshed_wide_lines_equal_a_rebuild(spark, odd, scratch_dir):
    derived_jobs.run_refresh_order_lines_wide(spark, odd, output_dir=f"{scratch_dir}/a")
    want = derived_jobs.run_build_order_lines_wide(spark, odd, output_dir=f"{scratch_dir}/b")
    stored = spark.read.parquet(f"{scratch_dir}/a/lines").filter("order_detail_id IS NOT NULL")
    assert_same_rows(rows_of(stored.select(*want.columns)), rows_of(want))


def test_key_lookup_skips_files_without_the_key(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("id * 2 AS product_id", "CAST(id AS STRING) AS name").repartition(8)
    derived_jobs.write_key_lookup(rows, scratch_dir, "product_id", rows_per_file=1000)
    stored = spark.read.parquet(scratch_dir)
    find = lambda key: stored.filter(F.col("product_id") == key)
    # Every file's range of ids includes these, so only the filters can rule them out.
    assert sum(_scan_output_rows(find(key)) for key in (10_001, 20_001, 30_001)) <= 3000
    assert find(20_000).count() == 1 and 0 < _scan_output_rows(find(20_000)) <= 3000
