"""Every job with DuckDB SQL equals it, on the smallest tables and the odd ones.

The odd tables carry NULL links, repeated rows and repeated keys.  Reports
with a defined row order are compared in order.
"""

from __future__ import annotations

import pytest

from basketry.operators import (
    catalog,
    customers,
    derived,
    quality,
    revenue,
    sales,
    textindex,
    updates,
)
from basketry.plans import derived as derived_jobs
from basketry.plans import nightly
from basketry.plans import quality as quality_jobs
from basketry.plans import tables as table_jobs

from conftest import assert_same_rows, rows_of, sql_rows

WRITING = [
    (quality_jobs.run_check_shop_integrity, quality.CHECK_SHOP_INTEGRITY_SQL, False),
    (derived_jobs.run_build_order_lines_wide, derived.BUILD_ORDER_LINES_WIDE_SQL, False),
    (derived_jobs.run_monthly_customer_summary, derived.MONTHLY_CUSTOMER_SUMMARY_SQL, False),
    (derived_jobs.run_big_spenders_from_summary, derived.BIG_SPENDERS_FROM_SUMMARY_SQL, False),
    (derived_jobs.run_snapshot_customer_spend, customers.CUSTOMERS_BY_TOTAL_SPEND_SQL, True),
    (derived_jobs.run_write_orders_by_month, derived.WRITE_ORDERS_BY_MONTH_SQL, False),
    (derived_jobs.run_write_orders_date_lookup, derived.WRITE_ORDERS_DATE_LOOKUP_SQL, False),
    (derived_jobs.run_write_userinfo_state_lookup, derived.WRITE_USERINFO_STATE_LOOKUP_SQL, False),
    (derived_jobs.run_write_products_stock_lookup, derived.WRITE_PRODUCTS_STOCK_LOOKUP_SQL, False),
    (derived_jobs.run_write_order_lines_product_lookup, derived.WRITE_ORDER_LINES_PRODUCT_LOOKUP_SQL, False),
    (derived_jobs.run_recent_orders_from_layout, customers.RECENT_ORDERS_SQL, True),
    (derived_jobs.run_customer_orders_newest_first, customers.CUSTOMER_ORDERS_NEWEST_FIRST_SQL, True),
    (derived_jobs.run_daily_revenue_headers_from_lookup, revenue.DAILY_REVENUE_HEADERS_SQL, False),
    (derived_jobs.run_refresh_monthly_customer_summary, derived.MONTHLY_CUSTOMER_SUMMARY_SQL, False),
    (derived_jobs.run_monthly_top_products_from_summary, sales.MONTHLY_TOP_PRODUCTS_FROM_SUMMARY_SQL, False),
    (derived_jobs.run_search_fulltext, textindex.SEARCH_FULLTEXT_SQL, True),
    (derived_jobs.run_refresh_order_lines_wide, derived.REFRESH_ORDER_LINES_WIDE_SQL, False),
    (quality_jobs.run_load_constrained_shop_tables, quality.LOAD_CONSTRAINED_SHOP_TABLES_SQL, False),
    (derived_jobs.run_low_stock_from_lookup, catalog.LOW_STOCK_PRODUCTS_SQL, False),
    (derived_jobs.run_build_product_text_index, textindex.BUILD_PRODUCT_TEXT_INDEX_SQL, False),
    (table_jobs.run_reload_table, table_jobs.RELOAD_TABLE_SQL, False),
    (table_jobs.run_add_quantity_lock_column, updates.ADD_QUANTITY_LOCK_COLUMN_SQL, False),
    (table_jobs.run_apply_protected_updates, updates.APPLY_PROTECTED_UPDATES_SQL, False),
    (table_jobs.run_apply_stock_updates_once, updates.APPLY_STOCK_UPDATES_ONCE_SQL, False),
    (table_jobs.run_load_shop_tables, table_jobs.LOAD_SHOP_TABLES_SQL, False),
    (nightly.run_nightly_report_pack, nightly.NIGHTLY_REPORT_PACK_SQL, False),
]


def _id(case):
    return case[0].__name__.removeprefix("run_")


@pytest.mark.parametrize("case", WRITING, ids=_id)
def test_written_table_equals_duckdb(spark, odd, scratch_dir, case):
    run, sql, ordered = case
    got = rows_of(run(spark, odd, output_dir=scratch_dir))
    assert_same_rows(got, sql_rows(odd, sql), ordered)
