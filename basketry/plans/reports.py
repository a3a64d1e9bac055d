"""Standing reports run over a folder of shop tables.

Each ``run_*`` function takes the session and the folder holding the shop's
Parquet tables, reads only the tables the report needs, and returns the
report as a lazy DataFrame.  Parameters default to the values the shop's
nightly job uses; pass others to run the report for another day, month or
term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import (
    catalog,
    contacts,
    customers,
    hierarchy,
    recommend,
    revenue,
    sales,
    textindex,
)
from basketry.operators.tasks import dealt_out
from basketry.sources.tables import read_table

DEFAULT_DAY = "2024-03-15"
DEFAULT_MONTH = "2024-03"
DEFAULT_AS_OF = "2024-11-15"
DEFAULT_TERM = "camera"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def run_daily_revenue(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return revenue.daily_revenue(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_details"), day
    )


def run_daily_revenue_range(
    spark: SparkSession,
    source_dir: str,
    start: str = "2024-03-01",
    end: str = "2024-04-01",
    limit: int = 1000,
) -> DataFrame:
    return revenue.daily_revenue_range(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        start,
        end,
        limit,
    )


def run_daily_revenue_headers(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    return revenue.daily_revenue_headers(_t(spark, source_dir, "shop_orders"), day)


def run_daily_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.daily_revenue_reconciliation(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_details")
    )


def run_orders_in_month(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return sales.orders_in_month(_t(spark, source_dir, "shop_orders"), month)


def run_monthly_top_product_ids(
    spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH, k: int = 1
) -> DataFrame:
    return sales.monthly_top_product_ids(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_details"), month, k
    )


def run_monthly_top_products(
    spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH, k: int = 1
) -> DataFrame:
    return sales.monthly_top_products(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
        month,
        k,
    )


def run_monthly_top_products_all_months(
    spark: SparkSession, source_dir: str, k: int = 3
) -> DataFrame:
    return sales.monthly_top_products_all_months(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
        k,
    )


def run_popular_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return sales.popular_products(
        _t(spark, source_dir, "order_details"), _t(spark, source_dir, "shop_products"), k
    )


def run_approx_popular_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return sales.approx_popular_products(
        _t(spark, source_dir, "order_details"), _t(spark, source_dir, "shop_products"), k
    )


def run_approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_monthly_active_customers(_t(spark, source_dir, "shop_orders"))


def run_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_revenue(
        _t(spark, source_dir, "order_details"), _t(spark, source_dir, "shop_products")
    )


def run_product_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_order_value(
        _t(spark, source_dir, "shop_orders"),
        dealt_out(_t(spark, source_dir, "order_details"), "order_id"),
        _t(spark, source_dir, "shop_products"),
    )


def run_bought_together_products(
    spark: SparkSession, source_dir: str, min_orders: int = 5
) -> DataFrame:
    return sales.bought_together_products(
        _t(spark, source_dir, "order_details"), _t(spark, source_dir, "shop_products"), min_orders
    )


def run_high_value_customers(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, threshold: float = 500
) -> DataFrame:
    return customers.high_value_customers(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_customers"),
        as_of,
        threshold,
    )


def run_high_value_customers_headers(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, threshold: float = 500
) -> DataFrame:
    return customers.high_value_customers_headers(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers"), as_of, threshold
    )


def run_orders_by_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.orders_by_amount(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers")
    )


def run_top_orders_by_amount(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return customers.top_orders_by_amount(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers"), k
    )


def run_customers_by_total_spend(
    spark: SparkSession, source_dir: str, k: int | None = None
) -> DataFrame:
    return customers.customers_by_total_spend(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers"), k
    )


def run_recent_orders(spark: SparkSession, source_dir: str, k: int = 1000) -> DataFrame:
    return customers.recent_orders(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers"), k
    )


def run_recent_orders_limit_first(spark: SparkSession, source_dir: str, k: int = 1000) -> DataFrame:
    return customers.recent_orders_limit_first(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers"), k
    )


def run_low_stock_products(spark: SparkSession, source_dir: str, threshold: int = 10) -> DataFrame:
    return catalog.low_stock_products(_t(spark, source_dir, "shop_products"), threshold)


def run_product_by_id(spark: SparkSession, source_dir: str, product_id: int = 211) -> DataFrame:
    return catalog.product_by_id(_t(spark, source_dir, "shop_products"), product_id)


def run_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.products_per_category(_t(spark, source_dir, "shop_products"))


def run_search_contains(spark: SparkSession, source_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return catalog.search_contains(_t(spark, source_dir, "shop_products"), term)


def run_search_prefix(spark: SparkSession, source_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return catalog.search_prefix(_t(spark, source_dir, "shop_products"), term)


def run_search_fulltext(spark: SparkSession, source_dir: str, query: str = DEFAULT_TERM) -> DataFrame:
    return textindex.search_fulltext(_t(spark, source_dir, "shop_products"), query)


def run_recommend_bought_together(
    spark: SparkSession, source_dir: str, k: int = 10, min_orders: int = 5
) -> DataFrame:
    names = ("shop_customers", "shop_orders", "order_details", "shop_products")
    return recommend.recommend_bought_together(*(_t(spark, source_dir, name) for name in names), k, min_orders)


def run_purchased_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.purchased_products(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
    )


def run_purchased_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.purchased_categories(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
    )


def run_recommend_pairs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return recommend.recommend_pairs(
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
        k,
    )


def run_recommend_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return recommend.recommend_products(
        _t(spark, source_dir, "shop_customers"),
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
        k,
    )


def run_recommend_products_not_in(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return recommend.recommend_products_not_in(
        _t(spark, source_dir, "shop_customers"),
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
        k,
    )


def run_category_hierarchy(spark: SparkSession, source_dir: str, sep: str = " > ") -> DataFrame:
    return hierarchy.category_hierarchy(_t(spark, source_dir, "category_nodes"), sep)


def run_category_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.category_ancestors(_t(spark, source_dir, "category_nodes"))


def run_unreachable_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.unreachable_categories(_t(spark, source_dir, "category_nodes"))


def run_category_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.category_revenue_rollup(
        _t(spark, source_dir, "category_nodes"),
        _t(spark, source_dir, "shop_products"),
        _t(spark, source_dir, "order_details"),
    )


def run_count_users_by_name_state(
    spark: SparkSession, source_dir: str, name: str = "Vela Quorn", state_id: int = 12
) -> DataFrame:
    return contacts.count_users_by_name_state(_t(spark, source_dir, "userinfo"), name, state_id)


def run_count_users_by_state(spark: SparkSession, source_dir: str, state_id: int = 12) -> DataFrame:
    return contacts.count_users_by_state(_t(spark, source_dir, "userinfo"), state_id)


def run_user_addresses_by_state(
    spark: SparkSession, source_dir: str, state_id: int = 12
) -> DataFrame:
    return contacts.user_addresses_by_state(_t(spark, source_dir, "userinfo"), state_id)


def run_users_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return contacts.users_per_state(_t(spark, source_dir, "userinfo"))


def run_count_loaded_users(spark: SparkSession, source_dir: str, prefix: str = "ka") -> DataFrame:
    return contacts.count_loaded_users(_t(spark, source_dir, "userinfo"), prefix)


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(_t(spark, source_dir, "shop_orders"))


def run_products_to_restock(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    tables = [_t(spark, source_dir, t) for t in ("shop_products", "shop_orders", "order_details")]
    return sales.products_to_restock(*tables, as_of, days)
