"""Streaming jobs over a folder of shop tables.

The shop's tables are read as file streams from ``source_dir``: every
Parquet file of the table that the job has not seen yet is new input.  Each
run processes what is there and stops (``availableNow``); running it again
after more files arrive continues from its checkpoint.  Outputs and
checkpoints live under ``output_dir`` or the job's folder in the shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.storage import job_dir
from basketry.sources.tables import SCHEMAS, read_table
from basketry.streaming import jobs


def table_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the files of table ``name`` in ``source_dir``."""
    return jobs.read_stream(
        spark, source_dir, SCHEMAS[name], f"{name}.parquet*", max_files_per_trigger
    )


def run_stream_monthly_customer_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "stream_monthly_customer_summary", source_dir, output_dir)
    return jobs.stream_monthly_customer_summary(table_stream(spark, source_dir, "shop_orders"), out)


def run_stream_daily_revenue(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "stream_daily_revenue", source_dir, output_dir)
    return jobs.stream_daily_revenue(
        table_stream(spark, source_dir, "shop_orders"),
        table_stream(spark, source_dir, "order_details"),
        out,
    )


def run_stream_order_lines_wide(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "stream_order_lines_wide", source_dir, output_dir)
    return jobs.stream_order_lines_wide(
        table_stream(spark, source_dir, "order_details"),
        read_table(spark, source_dir, "shop_customers"),
        read_table(spark, source_dir, "shop_orders"),
        read_table(spark, source_dir, "shop_products"),
        out,
    )


def run_stream_check_order_details(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "stream_check_order_details", source_dir, output_dir)
    return jobs.stream_check_order_details(
        table_stream(spark, source_dir, "order_details"),
        read_table(spark, source_dir, "shop_orders"),
        read_table(spark, source_dir, "shop_products"),
        out,
    )


def run_stream_stock_updates_once(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "stream_stock_updates_once", source_dir, output_dir)
    return jobs.stream_stock_updates_once(
        read_table(spark, source_dir, "shop_products"),
        table_stream(spark, source_dir, "stock_updates"),
        out,
    )
