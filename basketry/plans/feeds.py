"""Dump-loading jobs: parse INSERT-statement files into typed shop tables.

Each job writes its typed rows and its rejected lines (``stmt_id``,
``file_name``, ``statement``, ``reason``) and overwrites them on a rerun, so
repeating a load never doubles a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.concurrency import run_all
from basketry.sources import feeds
from basketry.sources.storage import ensure_checkpoint_dir, job_dir
from basketry.sources.tables import read_table

# Load time used for omitted order dates when none is given.
DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"


def load_feed(
    feed: DataFrame, spec: feeds.FeedSpec, out: str, load_time: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Parse one dump file, write its typed table and rejects, read the table back."""
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    parsed = feeds.parse_feed(feed, spec, load_time).checkpoint()
    rejected = feeds.rejected_lines(parsed)
    if spec.file_name == "customer_feed.sql":
        rows, repeats = feeds.load_customers(parsed)
        rejected = rejected.unionByName(repeats)
    else:
        rows = feeds.accepted_rows(parsed, spec)
    rows.write.mode("overwrite").parquet(f"{out}/{spec.output}")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected/{spec.output}")
    return spark.read.parquet(f"{out}/{spec.output}")


def _run(spark: SparkSession, source_dir: str, file_name: str, load_time: str, output_dir: str | None):
    out = job_dir(spark, f"loaded_{file_name.removesuffix('.sql')}", source_dir, output_dir)
    feed = read_table(spark, source_dir, "feed_statements")
    return load_feed(feed, feeds.SPECS[file_name], out, load_time)


def run_load_order_feed(
    spark: SparkSession,
    source_dir: str,
    load_time: str = DEFAULT_LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    return _run(spark, source_dir, "order_feed.sql", load_time, output_dir).select(
        "stmt_id", "order_id", "customer_id", "order_date", "total_amount"
    )


def run_load_product_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    return _run(spark, source_dir, "product_feed.sql", DEFAULT_LOAD_TIME, output_dir).select(
        "stmt_id", "product_id", "category_id", "name", "description", "price", "stock_quantity"
    )


def run_load_customer_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    return _run(spark, source_dir, "customer_feed.sql", DEFAULT_LOAD_TIME, output_dir).select(
        "stmt_id", "customer_id", "first_name", "last_name", "email", "password"
    )


def run_load_order_details_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    return _run(spark, source_dir, "order_details_feed.sql", DEFAULT_LOAD_TIME, output_dir).select(
        "stmt_id", "order_detail_id", "order_id", "product_id", "quantity", "unit_price"
    )


def load_all_feeds(feed: DataFrame, out: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load all five dump files of ``feed``; one row per table with loaded and rejected lines."""
    line_counts = feed.groupBy("file_name").agg(F.count("*").alias("lines"))
    specs = list(feeds.SPECS.values())
    loaded = run_all([lambda spec=spec: load_feed(feed, spec, out, load_time) for spec in specs])
    parts = [
        table.agg(F.count("*").alias("rows_loaded")).select(
            F.lit(spec.output).alias("table_name"),
            F.lit(spec.file_name).alias("file_name"),
            "rows_loaded",
        )
        for spec, table in zip(specs, loaded)
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .join(line_counts, "file_name", "left")
        .select(
            "table_name",
            "rows_loaded",
            (F.coalesce(F.col("lines"), F.lit(0)) - F.col("rows_loaded")).alias("lines_rejected"),
        )
    )


def run_load_insert_feeds(
    spark: SparkSession,
    source_dir: str,
    load_time: str = DEFAULT_LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the five dump files kept in the ``feed_statements`` table."""
    out = job_dir(spark, "loaded_feeds", source_dir, output_dir)
    return load_all_feeds(read_table(spark, source_dir, "feed_statements"), out, load_time)


def load_dump_folder(
    spark: SparkSession, dump_dir: str, output_dir: str, load_time: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load the ``*.sql`` dump files of a folder, read as text with line positions."""
    return load_all_feeds(feeds.read_dump_files(spark, dump_dir), output_dir, load_time)
