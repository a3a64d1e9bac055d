"""The nightly report pack: run the standing reports and store each one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import catalog, customers, recommend, revenue, sales
from basketry.plans.concurrency import run_all
from basketry.sources.storage import job_dir
from basketry.sources.tables import read_table


def nightly_report_pack(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    day: str = "2024-03-15",
    month: str = "2024-03",
    as_of: str = "2024-11-15",
    threshold: float = 500,
    term: str = "camera",
    k: int = 10,
    parallel: bool = True,
) -> DataFrame:
    """Write each standing report as ``target_dir/<report>``; one count row per report.

    Each table is overwritten, so a rerun replaces the previous night's
    tables.  The shop tables are read once per report; Spark prunes each
    scan to the columns that report needs.
    """

    def t(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    reports = {
        "daily_revenue": lambda: revenue.daily_revenue(t("shop_orders"), t("order_details"), day),
        "monthly_top_products": lambda: sales.monthly_top_products(
            t("shop_orders"), t("order_details"), t("shop_products"), month, 1
        ),
        "high_value_customers": lambda: customers.high_value_customers(
            t("shop_orders"), t("order_details"), t("shop_customers"), as_of, threshold
        ),
        "search_contains": lambda: catalog.search_contains(t("shop_products"), term),
        "recommend_pairs": lambda: recommend.recommend_pairs(
            t("shop_orders"), t("order_details"), t("shop_products"), k
        ),
    }
    def store(name: str) -> None:
        reports[name]().write.mode("overwrite").parquet(f"{target_dir}/{name}")

    run_all([lambda name=name: store(name) for name in reports], parallel)
    counts = [
        spark.read.parquet(f"{target_dir}/{name}")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name in reports
    ]
    return reduce(DataFrame.unionByName, counts)


def run_nightly_report_pack(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "nightly_reports", source_dir, output_dir)
    return nightly_report_pack(spark, source_dir, out)


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"


# Expected results as DuckDB SQL: row counts of the default nightly reports.
NIGHTLY_REPORT_PACK_SQL = "\nUNION ALL ".join(
    [
        _count_of("daily_revenue", revenue.DAILY_REVENUE_SQL),
        _count_of("monthly_top_products", sales.MONTHLY_TOP_PRODUCTS_SQL),
        _count_of("high_value_customers", customers.HIGH_VALUE_CUSTOMERS_SQL),
        _count_of("search_contains", catalog.SEARCH_CONTAINS_SQL),
        _count_of("recommend_pairs", recommend.RECOMMEND_PAIRS_SQL),
    ]
)
