"""Integrity-check jobs over a folder of shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import quality
from basketry.plans.concurrency import run_all
from basketry.sources.storage import job_dir, replace_table
from basketry.sources.tables import ROW_ID, read_table

FIVE = ["shop_categories", "shop_products", "shop_customers", "shop_orders", "order_details"]
SIX = FIVE + ["userinfo"]


def _tables(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, source_dir, FIVE))


def run_check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["shop_categories", "shop_products", "shop_orders", "order_details"]
    return quality.check_ranges(_tables(spark, source_dir, names))


def run_check_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_email(read_table(spark, source_dir, "shop_customers"))


def run_check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(_tables(spark, source_dir, SIX))


def run_check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, source_dir, FIVE))


def run_check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["shop_categories", "shop_products", "shop_customers", "userinfo"]
    return quality.check_types(_tables(spark, source_dir, names))


def run_check_shop_integrity(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whole validation job.

    Writes ``violations``, then every table once, partitioned by ``status``:
    ``rows/<table>/status=clean`` holds the rows without violations and
    ``rows/<table>/status=quarantine`` the others with their rules.  Every
    output is overwritten, so a rerun replaces it.  Returns the violations
    read back.
    """
    out = job_dir(spark, "check_shop_integrity", source_dir, output_dir)
    tables = _tables(spark, source_dir, SIX)
    violations = replace_table(quality.check_all(tables), f"{out}/violations")
    def split(name: str) -> None:
        checked = quality.with_status(name, tables[name], violations)
        checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(f"{out}/rows/{name}")

    run_all([lambda name=name: split(name) for name in tables])
    return violations


def run_load_constrained_shop_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the shop tables with every constraint enforced, parents before children.

    ``<table>/reason=accepted`` holds the loaded rows, the other folders of a
    table the rejected ones.  Rows whose parent was rejected are rejected
    too; an order line that is repeated exactly is loaded once; a rerun
    replaces everything.  Returns the rejected rows.
    """
    out = job_dir(spark, "constrained_tables", source_dir, output_dir)
    accepted: dict[str, DataFrame] = {}
    rejected = []
    for name in FIVE:
        rows = read_table(spark, source_dir, name)
        judged = quality.with_rejection(name, rows.distinct() if name == "order_details" else rows, accepted)
        judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("reason").parquet(f"{out}/{name}")
        stored = spark.read.schema(judged.schema).parquet(f"{out}/{name}")
        accepted[name] = stored.filter(F.col("reason") == "accepted")
        refused = stored.filter(F.col("reason") != "accepted")
        rejected.append(refused.select(F.lit(name).alias("table_name"), F.col(ROW_ID[name]).alias("row_id"), "reason"))
    return reduce(DataFrame.union, rejected).distinct()


def clean_rows(spark: SparkSession, integrity_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` without violations, as written by the validation job."""
    rows = spark.read.parquet(f"{integrity_dir}/rows/{table}")
    return rows.filter(F.col("status") == "clean").drop("rules", "status")


def quarantined_rows(spark: SparkSession, integrity_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` with violations and their rules."""
    rows = spark.read.parquet(f"{integrity_dir}/rows/{table}")
    return rows.filter(F.col("status") == "quarantine").drop("status")
