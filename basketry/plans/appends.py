"""Appending batches of rows to a shop, checked as its schema demands.

Tables are taken parents before children, so rows of a batch may refer to
each other.  Accepted rows, rejected rows and the log entry that makes the
accepted ones part of the shop are written in this order; a stopped job can
simply run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketry.functions import fold
from basketry.operators import quality
from basketry.operators.ids import dense_ids
from basketry.plans.concurrency import run_all
from basketry.plans.feeds import DEFAULT_LOAD_TIME, load_feed
from basketry.plans.quality import FIVE
from basketry.sources import batches, feeds
from basketry.sources.storage import ensure_checkpoint_dir, job_dir
from basketry.sources.tables import FEED_TABLES, ROW_ID, SCHEMAS, read_table, table_path

LINE = StructField("stmt_id", LongType())


def judge_customers(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` plus ``reason``: ``rule``, ``repeated`` or ``accepted``.

    A customer is repeated if its id or its email (ignoring case and accents)
    belongs to a stored customer or to an accepted earlier line.
    """
    rows = rows.withColumn("_email", fold("email")).withColumn("_broken", quality.breaks_row_rule("shop_customers"))
    judged = rows
    for key, known in (("customer_id", F.col("customer_id")), ("_email", fold("email"))):
        keys = stored.select(known.alias(key)).distinct().withColumn(f"_stored_{key}", F.lit(True))
        judged = judged.join(keys, key, "left")
    judged = judged.withColumn(
        "reason", F.when(F.col("_broken"), "rule").when(F.coalesce("_stored_customer_id", "_stored__email"), "repeated")
    ).select(*rows.columns, "reason").checkpoint()
    new = feeds.first_wins(judged.filter("reason IS NULL").drop("reason"), ["customer_id", "_email"])
    new = new.withColumn("reason", F.when(F.col("accepted"), "accepted").otherwise("repeated")).drop("accepted")
    return judged.filter("reason IS NOT NULL").unionByName(new).drop("_email", "_broken")


def appended(spark: SparkSession, shop_dir: str, batch_id: str) -> dict[str, DataFrame]:
    """Rows of a batch by table, each with its ``stmt_id``; empty if the shop does not have the batch."""
    own = [e for e in batches.logged(spark, shop_dir) if e.batch_id == batch_id]
    return {e.table_name: batches.read_batches(spark, [e], _with_line(e.table_name)) for e in own}


def _with_line(table: str) -> StructType:
    return StructType([LINE, *SCHEMAS[table].fields])


def append_batch(
    spark: SparkSession, shop_dir: str, rows: dict[str, DataFrame], batch_id: str
) -> dict[str, DataFrame]:
    """Append ``rows`` (by table, each with its ``stmt_id``) to the shop and return the accepted ones.

    A row is rejected if it breaks a row rule of its table or refers to a
    parent that neither the shop nor this batch has; customers also if they
    repeat one.  Customers keep their ids; other rows take ids after the
    table's largest, in the order of ``stmt_id``.  A batch that is part of
    the shop already stays as it is.  Rejected rows are kept beside the
    accepted ones, with the reason.
    """
    if found := appended(spark, shop_dir, batch_id):
        return found
    ensure_checkpoint_dir(spark)
    attempt = f"{shop_dir.rstrip('/')}/appended/{uuid.uuid4()}"
    parents = {table: read_table(spark, shop_dir, table) for table in quality.parent_tables(rows)}
    paths = {}
    for table in sorted(rows, key=FIVE.index):
        key, columns = ROW_ID[table], _with_line(table).names
        stored = read_table(spark, shop_dir, table)
        if table == "shop_customers":
            judged = judge_customers(rows[table], stored)
        else:
            judged = quality.with_rejection(table, rows[table].drop(key), parents)
        judged = judged.checkpoint()
        accepted = judged.filter("reason = 'accepted'")
        if key not in accepted.columns:
            largest = stored.agg(F.max(key)).first()[0] or 0
            accepted = dense_ids(accepted, "stmt_id", key, start=largest + 1)
        judged.filter("reason <> 'accepted'").write.parquet(f"{attempt}/rejected/{table}")
        accepted.select(*columns).write.parquet(f"{attempt}/{table}")
        paths[table] = f"{attempt}/{table}"
        if table in parents:
            added = spark.read.schema(SCHEMAS[table]).parquet(paths[table])
            parents[table] = parents[table].unionByName(added)
    batches.add_batch(spark, shop_dir, batch_id, paths)
    return appended(spark, shop_dir, batch_id)


def start_shop(spark: SparkSession, source_dir: str, shop_dir: str) -> None:
    """Let ``shop_dir`` start from the five tables in ``source_dir``, which is only read."""
    if not batches.logged(spark, shop_dir):
        batches.add_batch(spark, shop_dir, batches.BASE, {t: table_path(source_dir, t) for t in FIVE})


def run_append_shop_feeds(
    spark: SparkSession,
    source_dir: str,
    load_time: str = DEFAULT_LOAD_TIME,
    batch_id: str = "insert_feeds",
    output_dir: str | None = None,
) -> DataFrame:
    """Append the five dump files to the shop tables; one row per accepted line.

    The grown shop can be read by every report: pass it ``output_dir`` as its
    folder of tables.
    """
    out = job_dir(spark, "appended_feeds", source_dir, output_dir)
    start_shop(spark, source_dir, out)
    found = appended(spark, out, batch_id)
    if not found:
        feed = read_table(spark, source_dir, "feed_statements")
        specs = feeds.SPECS.values()
        loaded = run_all([lambda s=s: load_feed(feed, s, f"{out}/loaded", load_time) for s in specs])
        found = append_batch(spark, out, {FEED_TABLES[s.output]: rows for s, rows in zip(specs, loaded)}, batch_id)
    names = {table: name for name, table in FEED_TABLES.items()}
    parts = [
        rows.select(F.lit(names[table]).alias("table_name"), "stmt_id", F.col(ROW_ID[table]).alias("row_id"))
        for table, rows in found.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_append_order_batch(
    spark: SparkSession,
    source_dir: str,
    load_time: str = DEFAULT_LOAD_TIME,
    batch_id: str = "order_feed",
    output_dir: str | None = None,
) -> DataFrame:
    """Append the order dump to the orders; the accepted rows with their new ids."""
    out = job_dir(spark, "appended_orders", source_dir, output_dir)
    start_shop(spark, source_dir, out)
    found = appended(spark, out, batch_id)
    if not found:
        feed = read_table(spark, source_dir, "feed_statements")
        orders = load_feed(feed, feeds.order_feed_spec(), f"{out}/loaded", load_time)
        found = append_batch(spark, out, {"shop_orders": orders}, batch_id)
    return found["shop_orders"]
