"""Streaming jobs: keep shop tables current as new rows arrive as files.

Every job reads its input with ``readStream`` (new Parquet files in a
folder), processes each micro-batch with ``foreachBatch`` and keeps its
result in written tables.  Restarts are safe because of two rules:

* Spark's checkpoint records which files each batch covered, so after a
  stop the unfinished batch is replayed with exactly the same rows;
* everything a batch writes goes to a partition or version named after its
  batch id and is written with overwrite, so a replayed batch replaces what
  its failed attempt wrote instead of adding to it.

Per-key state that must outlive a batch (how often an id was seen, the
first request per product) is kept by Spark's own state store through a
streaming aggregation in update mode.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from basketry.functions import line_total, money_sum
from basketry.operators import derived, quality, updates
from basketry.operators.tasks import dealt_out, ranged_out
from basketry.sources.storage import list_children, path_exists, write_new_version
from basketry.sources.tables import ORDER_DETAILS, SHOP_ORDERS

# Order ids per folder of the stored orders and lines; a batch reads only the
# folders of the orders it touches.
ORDERS_PER_RANGE = 1_000_000


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files under ``folder`` matching ``pattern``, as a stream."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_until_caught_up(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column, to prune partitions by.

    Only used for calendar months and ranges of ids, of which a batch holds
    few, whatever the data volume.
    """
    return [row[0] for row in df.select(column).distinct().collect()]


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``batch_id`` folders under ``path``."""
    names = [n for n in list_children(spark, path) if n.startswith("batch_id=")]
    return [int(n.removeprefix("batch_id=")) for n in names]


def _read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The stored rows; a store that no batch has written a row to yet is empty."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# --- monthly customer summary ------------------------------------------------


def stream_monthly_customer_summary(orders_stream: DataFrame, out: str) -> DataFrame:
    """Keep the monthly summary at ``out/summary`` current from a stream of orders.

    Each batch stores its orders under ``out/orders`` (partitioned by month
    and batch), then recomputes only the months the batch touched from the
    stored orders and replaces those month partitions of the summary.  No
    month is ever closed, so a late order updates its own month.
    """
    spark = orders_stream.sparkSession
    store, summary = f"{out}/orders", f"{out}/summary"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "order_id",
            "customer_id",
            "order_date",
            "total_amount",
            derived.order_month().alias("month"),
            F.lit(batch_id).alias("batch_id"),
        )
        # A writing task sorts its rows by folder, and one file of a batch may hold many millions.
        _overwrite_partitions(ranged_out(rows, "month", "order_date", "order_id", counted=batch), store, ["month", "batch_id"])
        touched = _distinct_values(rows, "month")
        months = spark.createDataFrame([(m,) for m in touched], "month date")
        stored = spark.read.parquet(store).filter(F.col("month").isin(touched))
        _overwrite_partitions(
            derived.summary_rows(stored.drop("batch_id", "month"), months), summary, ["month"]
        )

    run_until_caught_up(orders_stream, handle, f"{out}/_checkpoint")
    if not path_exists(spark, summary):
        return derived.monthly_customer_summary(spark.createDataFrame([], SHOP_ORDERS))
    return derived.read_summary(spark.read.parquet(summary))


# --- daily line revenue from two streams -------------------------------------


def _tagged_union(orders_stream: DataFrame, lines_stream: DataFrame) -> DataFrame:
    orders = orders_stream.select(
        F.lit("order").alias("kind"),
        "order_id",
        F.to_date("order_date").alias("order_day"),
        F.lit(None).cast("bigint").alias("order_detail_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(6,2)").alias("unit_price"),
    )
    lines = lines_stream.select(
        F.lit("line").alias("kind"),
        "order_id",
        F.lit(None).cast("date").alias("order_day"),
        "order_detail_id",
        "quantity",
        "unit_price",
    )
    return orders.unionByName(lines)


def stream_daily_revenue(orders_stream: DataFrame, lines_stream: DataFrame, out: str) -> DataFrame:
    """Per-day line revenue kept current from streams of orders and lines.

    A line counts in the batch that completes it: the later of the first
    batches that brought the line and its order.  Each batch finds the lines
    it completes, stores what they add to each day, and sums these changes
    anew for the months it touched.

    Orders and lines are stored by ranges of order ids.  New ids are close
    together, so a batch reads only the ranges of its own orders, and of
    these only its own orders' lines.
    """
    spark = orders_stream.sparkSession
    order_store, line_store, changes, result = (f"{out}/{name}" for name in ("orders", "lines", "changes", "daily_revenue"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("order_id").isNotNull()).withColumns(
            {"id_range": F.floor(F.col("order_id") / ORDERS_PER_RANGE), "batch_id": F.lit(batch_id).cast("bigint")}
        ).persist()
        place = ["id_range", "batch_id"]
        new_orders = batch.filter("kind = 'order'").select("order_id", "order_day", *place)
        new_lines = batch.filter("kind = 'line'").select("order_id", "order_detail_id", "quantity", "unit_price", *place)
        _overwrite_partitions(new_orders, order_store, place)
        _overwrite_partitions(new_lines, line_store, place)

        ranges = _distinct_values(batch, "id_range")
        own_ids = batch.select("order_id").distinct()

        def own(store: str, schema: StructType) -> DataFrame:
            """Stored rows of this batch's orders, each with the first batch that brought it."""
            stored = _read_or_empty(spark, store, schema).filter(F.col("id_range").isin(ranges) & (F.col("batch_id") <= batch_id))
            row = [c for c in schema.names if c not in place]
            return dealt_out(stored, "order_id").join(own_ids, "order_id", "left_semi").groupBy(*row).agg(F.min("batch_id").alias("since"))

        orders = own(order_store, new_orders.schema).withColumnRenamed("since", "order_since")
        completed = own(line_store, new_lines.schema).join(orders, "order_id").filter(
            F.greatest("since", "order_since") == batch_id
        )
        added = completed.groupBy(F.col("order_day").alias("report_date")).agg(money_sum(line_total()).alias("added"))
        month = F.trunc("report_date", "month").alias("order_month")
        _overwrite_partitions(added.select("*", month, F.lit(batch_id).alias("batch_id")), changes, ["order_month", "batch_id"])

        stored = _read_or_empty(spark, changes, "report_date date, added decimal(18,2), order_month date, batch_id bigint")
        months = _distinct_values(stored.filter(F.col("batch_id") == batch_id), "order_month")
        totals = stored.filter(F.col("order_month").isin(months)).groupBy("order_month", "report_date")
        _overwrite_partitions(totals.agg(money_sum("added").alias("total_revenue")), result, ["order_month"])
        batch.unpersist()

    run_until_caught_up(
        _tagged_union(orders_stream, lines_stream), handle, f"{out}/_checkpoint"
    )
    return _read_or_empty(spark, result, "report_date date, total_revenue decimal(18,2)").select(
        "report_date", "total_revenue"
    )


# --- wide order lines ---------------------------------------------------------


def stream_order_lines_wide(
    lines_stream: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    out: str,
) -> DataFrame:
    """Append each new line, joined to its order, customer and product.

    Repeated copies of a line are dropped by a streaming de-duplication on
    ``order_detail_id`` (its seen ids live in the state store).  A line
    whose order, customer or product is not there yet is parked in
    ``pending/batch_id=<n>``.  Every run tries the parked lines again at its
    end, with or without new lines, so a line is written once its links
    exist.  What the parked lines of batch n gave is stored as batch -(n + 2).
    """
    spark = lines_stream.sparkSession
    wide, pending = f"{out}/order_lines_wide", f"{out}/pending"
    columns = ["order_detail_id", "order_id", "product_id", "quantity", "unit_price"]
    schema = derived.order_lines_wide(customers, orders, spark.createDataFrame([], ORDER_DETAILS), products).schema
    stored_schema = StructType([*schema.fields, StructField("batch_id", IntegerType())])

    def parked(batch_id: int) -> DataFrame:
        return _read_or_empty(spark, f"{pending}/batch_id={batch_id}", ORDER_DETAILS).select(*columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = _read_or_empty(spark, wide, stored_schema).filter(F.col("batch_id") == -(batch_id + 1))
        waiting = parked(batch_id - 1).join(late.select("order_detail_id"), "order_detail_id", "left_anti")
        candidates = batch.select(*columns).unionByName(waiting.select(*columns)).persist()
        joined = derived.order_lines_wide(customers, orders, candidates, products)
        _overwrite_partitions(joined.withColumn("batch_id", F.lit(batch_id)), wide, ["batch_id"])
        still = candidates.join(joined.select("order_detail_id"), "order_detail_id", "left_anti")
        still.write.mode("overwrite").parquet(f"{pending}/batch_id={batch_id}")
        candidates.unpersist()

    deduped = lines_stream.dropDuplicates(["order_detail_id"])
    run_until_caught_up(deduped, handle, f"{out}/_checkpoint")
    last = max(_batches(spark, pending), default=-1)
    if last >= 0:
        found = derived.order_lines_wide(customers, orders, parked(last), products)
        _overwrite_partitions(found.withColumn("batch_id", F.lit(-(last + 2))), wide, ["batch_id"])
    return _read_or_empty(spark, wide, schema).select(*schema.names)


# --- order-line validation ------------------------------------------------------


def stream_check_order_details(
    lines_stream: DataFrame, orders: DataFrame, products: DataFrame, out: str
) -> DataFrame:
    """Validate streamed order lines; violations and clean lines are written.

    Row rules are judged batch by batch.  Lines with an unknown order or
    product are set aside as ``open`` and judged again at the end of every
    run, as their order may come later.  A repeated ``order_detail_id`` is
    found by a streaming count per id kept in the state store, which reports
    the id as soon as its second copy arrives.

    Lines without any violation go to ``clean`` at the end of a run, under
    the run's last batch.  A copy that arrives in a later run stays out; the
    line itself has been passed on by then.
    """
    spark = lines_stream.sparkSession
    row_dir, unique_dir, clean_dir = f"{out}/row_violations", f"{out}/unique_violations", f"{out}/clean"
    lines_dir, open_dir = f"{out}/lines", f"{out}/open"
    links = [("order_id", orders, "order_id"), ("product_id", products, "product_id")]
    stored_lines = StructType([*ORDER_DETAILS.fields, StructField("batch_id", IntegerType())])

    def handle_rows(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        found = quality.row_rule_violations("order_details", batch, {"not_null", "ranges"})
        _overwrite_partitions(found.withColumn("batch_id", F.lit(batch_id)), row_dir, ["batch_id"])
        refs = quality.missing_references("order_details", batch, links)
        ids = lambda violations: violations.select(F.col("row_id").alias("order_detail_id"))
        marked = batch.withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(marked.join(ids(found), "order_detail_id", "left_anti"), lines_dir, ["batch_id"])
        _overwrite_partitions(marked.join(ids(refs), "order_detail_id", "left_semi"), open_dir, ["batch_id"])
        batch.unpersist()

    def pass_on_clean_lines(missing: DataFrame, repeated: DataFrame) -> None:
        last = max(_batches(spark, lines_dir), default=-1)
        if last < 0:
            return
        earlier = max((n for n in _batches(spark, clean_dir) if n < last), default=-1)
        passed = _read_or_empty(spark, clean_dir, stored_lines).filter(F.col("batch_id") <= earlier)
        lines = _read_or_empty(spark, lines_dir, stored_lines)
        was_open = _read_or_empty(spark, open_dir, stored_lines).filter(F.col("batch_id") <= earlier)
        settled = was_open.select("order_detail_id").join(passed, "order_detail_id", "left_anti")
        late = lines.filter(F.col("batch_id") <= earlier).join(settled, "order_detail_id", "left_semi")
        bad = missing.select("row_id").union(repeated.select("row_id")).withColumnRenamed("row_id", "order_detail_id")
        clean = lines.filter(F.col("batch_id") > earlier).unionByName(late).join(bad, "order_detail_id", "left_anti")
        clean.select(*ORDER_DETAILS.names).write.mode("overwrite").parquet(f"{clean_dir}/batch_id={last}")

    def handle_counts(batch: DataFrame, batch_id: int) -> None:
        repeated = batch.filter(F.col("copies") > 1).select(
            F.lit("order_details").alias("table_name"),
            F.col("order_detail_id").alias("row_id"),
            F.lit("unique:order_detail_id").alias("rule"),
            F.lit(batch_id).alias("batch_id"),
        )
        _overwrite_partitions(repeated, unique_dir, ["batch_id"])

    run_until_caught_up(lines_stream, handle_rows, f"{out}/_checkpoint_rows")
    counts = lines_stream.groupBy("order_detail_id").agg(F.count("*").alias("copies"))
    run_until_caught_up(counts, handle_counts, f"{out}/_checkpoint_unique", "update")
    schema = "table_name string, row_id bigint, rule string, batch_id int"
    repeated = _read_or_empty(spark, unique_dir, schema)
    missing = quality.missing_references("order_details", _read_or_empty(spark, open_dir, ORDER_DETAILS), links)
    pass_on_clean_lines(missing, repeated)
    parts = [_read_or_empty(spark, row_dir, schema), repeated, missing]
    return reduce(DataFrame.unionByName, [p.select("table_name", "row_id", "rule") for p in parts]).distinct()


# --- first stock request wins ---------------------------------------------------


def stream_stock_updates_once(products: DataFrame, updates_stream: DataFrame, out: str) -> DataFrame:
    """Apply streamed stock requests so each product's first request wins.

    "First" is the smallest ``update_id``, whatever the arrival order: the
    smallest id per product is streaming state (a running ``min``), each
    batch stores the products it changed, and the product snapshot is
    rewritten as a new version (``storage.read_current`` of ``out/products``
    finds the latest) from the products and all stored minima.
    """
    spark = updates_stream.sparkSession
    firsts_dir, snapshot_dir = f"{out}/first_requests", f"{out}/products"
    products = updates.add_quantity_lock_column(products.drop("quantity_lock"))
    known = products.select("product_id")
    first_columns = "product_id bigint, update_id bigint, stock_quantity int"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "product_id",
            F.col("first.update_id").alias("update_id"),
            F.col("first.stock_quantity").alias("stock_quantity"),
            F.lit(batch_id).alias("batch_id"),
        )
        _overwrite_partitions(changed, firsts_dir, ["batch_id"])
        snapshot = updates.apply_stock_updates_once(products, _read_or_empty(spark, firsts_dir, first_columns))
        write_new_version(snapshot, snapshot_dir)

    eligible = updates_stream.filter(F.col("stock_quantity").isNotNull()).join(
        known, "product_id", "left_semi"
    )
    firsts = eligible.groupBy("product_id").agg(
        F.min(F.struct("update_id", "stock_quantity")).alias("first")
    )
    run_until_caught_up(firsts, handle, f"{out}/_checkpoint", "update")
    firsts_all = _read_or_empty(spark, firsts_dir, first_columns)
    return updates.apply_stock_updates_once(products, firsts_all).select(
        "product_id", "stock_quantity", "quantity_lock", "status"
    )
