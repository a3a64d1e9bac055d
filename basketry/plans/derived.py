"""Jobs that write derived tables and data layouts, and read them back.

Outputs go to ``output_dir`` when given, else to a folder per job and
source under the session's shared checkpoint folder (``storage.job_dir``).
Reruns over the same source replace their earlier output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import parse_day
from basketry.operators import catalog, customers, derived, revenue, sales, substrings, textindex
from basketry.operators.tasks import dealt_out, ranged_out
from basketry.sources.storage import (
    current_version_path,
    job_dir,
    list_children,
    read_current,
    replace_table,
    saved,
    write_new_version,
)
from basketry.sources.tables import read_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def run_build_order_lines_wide(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide order-line table (overwriting any earlier run) and read it back."""
    out = job_dir(spark, "order_lines_wide", source_dir, output_dir)
    wide = derived.order_lines_wide(
        _t(spark, source_dir, "shop_customers"),
        _t(spark, source_dir, "shop_orders"),
        _t(spark, source_dir, "order_details"),
        _t(spark, source_dir, "shop_products"),
    )
    return replace_table(wide, out)


def refresh_order_lines_wide(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, changes: DataFrame, out: str
) -> DataFrame:
    """Bring the wide lines at ``out/lines`` up to date after ``changes`` and return the lines that changed.

    Only lines of changed orders are compared, and only the months they touch
    are rewritten.  Every rewritten month also gets one row without an
    ``order_detail_id``, which replaces the rows of a month that has become
    empty; readers leave it out.
    """
    spark = orders.sparkSession
    ids = changes.select("order_id").distinct()
    own = lambda df: df.join(ids, "order_id", "left_semi")
    after = derived.order_lines_wide(customers, own(orders), own(lines), products)
    stored = spark.read.parquet(f"{out}/lines").filter(F.col("order_detail_id").isNotNull())
    changed = replace_table(derived.changed_lines(own(stored).select(*after.columns), after), f"{out}/changed")
    dates = changed.select(F.explode(F.array("old_date", "new_date")).alias("order_date"))
    months = derived.touched_months(dates)
    # At most one row for each calendar month.
    current = orders.withColumn("month", derived.order_month()).join(F.broadcast(months), "month", "left_semi")
    _write_wide_by_month(derived.order_lines_wide(customers, current, lines, products), months, lines, f"{out}/lines", "dynamic")
    return changed.drop("old_date", "new_date")


def _write_wide_by_month(wide: DataFrame, months: DataFrame, lines: DataFrame, path: str, overwrite: str) -> None:
    rows = wide.withColumn("month", derived.order_month()).unionByName(months, allowMissingColumns=True)
    rows = ranged_out(rows, "month", "order_detail_id", counted=lines)
    rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("month").parquet(path)


def run_refresh_order_lines_wide(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the wide lines of the orders before the logged changes, then refresh them."""
    out = job_dir(spark, "refreshed_order_lines_wide", source_dir, output_dir)
    names = ("shop_customers", "shop_orders", "order_details", "shop_products", "order_changes")
    customers_df, orders, lines, products, changes = (_t(spark, source_dir, name) for name in names)
    before = derived.orders_before(orders, changes)
    wide = derived.order_lines_wide(customers_df, before, lines, products)
    _write_wide_by_month(wide, derived.touched_months(before), lines, f"{out}/lines", "static")
    return refresh_order_lines_wide(customers_df, orders, lines, products, changes, out)


def write_monthly_summary(orders: DataFrame, path: str) -> DataFrame:
    """Build the whole monthly summary at ``path`` (partitioned by month).

    Rows are range-partitioned by month first, so each task writes into few
    month folders.
    """
    months = orders.select(derived.order_month().alias("month")).distinct()
    rows = ranged_out(derived.summary_rows(orders, months), "month", "customer_id", counted=orders)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)
    return derived.read_summary(orders.sparkSession.read.parquet(path))


def refresh_monthly_summary(orders: DataFrame, changed: DataFrame, path: str) -> DataFrame:
    """Recompute the months touched by ``changed`` and replace only those.

    ``changed`` holds the old and the new rows of every added, altered or
    removed order (at least ``order_date``).  Months no change touches are
    neither read from ``orders`` nor rewritten.
    """
    months = derived.touched_months(changed)
    rows = ranged_out(derived.summary_rows(orders, months), "month", "customer_id", counted=orders)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return derived.read_summary(orders.sparkSession.read.parquet(path))


def run_refresh_monthly_customer_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the summary of the orders before the logged changes up to date with the orders now."""
    out = job_dir(spark, "refreshed_customer_summary", source_dir, output_dir)
    orders, changes = (_t(spark, source_dir, name) for name in ("shop_orders", "order_changes"))
    write_monthly_summary(derived.orders_before(orders, changes), out)
    return refresh_monthly_summary(orders, derived.changed_orders(orders, changes), out)


def refresh_summary_by_fingerprints(orders: DataFrame, path: str) -> DataFrame:
    """Bring the summary at ``path`` up to date with ``orders``, without being told what changed.

    Fingerprints stored with the summary show which months have changed since;
    only those are computed and written again.  New fingerprints are stored
    last, so a refresh that stopped is repeated by the next one.  The first
    call builds the summary.  Returns the months refreshed.
    """
    spark = orders.sparkSession
    now = saved(derived.month_fingerprints(orders))
    stored = current_version_path(spark, f"{path}/fingerprints")
    before = spark.read.schema(now.schema).parquet(stored) if stored else now.limit(0)
    months = saved(derived.differing_months(before, now))
    if not months.isEmpty():
        rows = ranged_out(derived.summary_rows(orders, months), "month", "customer_id", counted=orders)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(f"{path}/summary")
        write_new_version(now, f"{path}/fingerprints")
    return months


def run_refresh_summary_by_fingerprints(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the summary of the orders before the logged changes; refresh it without the log."""
    out = job_dir(spark, "fingerprinted_customer_summary", source_dir, output_dir)
    orders, changes = (_t(spark, source_dir, name) for name in ("shop_orders", "order_changes"))
    refresh_summary_by_fingerprints(derived.orders_before(orders, changes).select(*orders.columns), out)
    refresh_summary_by_fingerprints(orders, out)
    return derived.read_summary(spark.read.parquet(f"{out}/summary"))


def write_monthly_units(
    orders: DataFrame, lines: DataFrame, path: str, months: DataFrame | None = None
) -> DataFrame:
    """Store the units sold per month and product at ``path``, or only replace ``months`` there.

    Every month also gets one row without product and units.  It replaces the
    rows of a month that has become empty; reports on known products never
    see it.
    """
    overwrite = "static" if months is None else "dynamic"
    if months is None:
        months = orders.select(derived.order_month().alias("month")).distinct()
    else:  # at most one row for each calendar month
        orders = orders.withColumn("month", derived.order_month()).join(F.broadcast(months), "month", "left_semi")
    none = months.select("month", F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("bigint").alias("total_quantity"))
    units = saved(sales.monthly_units(orders, lines))  # counted, sampled for its ranges and written
    rows = ranged_out(units.unionByName(none), "month", "product_id", counted=units)
    rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("month").parquet(path)
    return orders.sparkSession.read.schema("product_id bigint, total_quantity bigint, month date").parquet(path)


def run_monthly_top_products_from_summary(
    spark: SparkSession, source_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly product summary for the logged changes, then read each month's best sellers.

    ``refreshed`` marks the months that a changed order had or has its date in.
    """
    out = job_dir(spark, "monthly_product_summary", source_dir, output_dir)
    names = ("shop_orders", "order_details", "shop_products", "order_changes")
    orders, lines, products, changes = (_t(spark, source_dir, name) for name in names)
    write_monthly_units(derived.orders_before(orders, changes), lines, out)
    touched = derived.touched_months(derived.changed_orders(orders, changes))
    stored = write_monthly_units(orders, lines, out, touched)
    # Ranking sorts what a task reads, and a few narrow files hold many millions of rows.
    best = sales.best_of_each_month(dealt_out(stored, "product_id"), products, k)
    marked = best.join(F.broadcast(touched.withColumn("refreshed", F.lit(True))), "month", "left")
    return marked.withColumn("refreshed", F.coalesce("refreshed", F.lit(False)))


def run_monthly_customer_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    out = job_dir(spark, "monthly_customer_summary", source_dir, output_dir)
    return write_monthly_summary(_t(spark, source_dir, "shop_orders"), out)


def run_big_spenders_from_summary(
    spark: SparkSession,
    source_dir: str,
    month: str = "2024-10",
    threshold: float = 500,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the summary, then read one month's big spenders from it."""
    out = job_dir(spark, "summary_for_big_spenders", source_dir, output_dir)
    summary = write_monthly_summary(_t(spark, source_dir, "shop_orders"), out)
    return derived.big_spenders_from_summary(summary, month, threshold)


def run_snapshot_customer_spend(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the spend ranking as a new version and read the newest version."""
    out = job_dir(spark, "customer_spend_snapshots", source_dir, output_dir)
    ranking = customers.customers_by_total_spend(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers")
    )
    write_new_version(ranking, out)
    return read_current(spark, out).orderBy(F.desc("total_spent"), "customer_id")


def run_write_orders_by_month(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Orders partitioned by ``order_month``; a month filter reads one folder."""
    out = job_dir(spark, "orders_by_month", source_dir, output_dir)
    orders = derived.orders_with_calendar(_t(spark, source_dir, "shop_orders"))
    # Each task takes a contiguous date range, so it writes into one or two
    # month folders instead of a small file into every month.
    orders.repartitionByRange("order_date").sortWithinPartitions("order_date").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "static").partitionBy("order_month").parquet(out)
    return spark.read.parquet(out).select(
        "order_id", "customer_id", "order_date", "total_amount", "order_day", "order_month"
    )


def write_sorted_copy(
    df: DataFrame,
    path: str,
    range_keys: list[str],
    sort_keys: list[str],
    files: int | None = None,
) -> None:
    """Range-partition on ``range_keys``, then ``sort_keys``, and sort each file by ``sort_keys``.

    The further keys split a leading value that a large part of the rows
    share, such as one day's orders, over several files.  Each file then covers a narrow key range and its row groups carry tight
    min/max statistics, so an equality or range filter on the leading key
    skips every row group outside it.  Without ``files``, adaptive execution
    sizes the ranges from the data.
    """
    keys = list(dict.fromkeys([*range_keys, *sort_keys]))
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*sort_keys).write.mode("overwrite").parquet(path)


def run_write_orders_date_lookup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, files: int | None = None
) -> DataFrame:
    out = job_dir(spark, "orders_date_lookup", source_dir, output_dir)
    narrow = _t(spark, source_dir, "shop_orders").select(
        F.to_date("order_date").alias("order_day"),
        "order_date",
        "total_amount",
        "customer_id",
        "order_id",
    )
    write_sorted_copy(
        narrow, out, ["order_day"], ["order_day", "order_date", "total_amount", "order_id"], files
    )
    return spark.read.parquet(out)


def orders_on_day(lookup: DataFrame, day: str | dt.date) -> DataFrame:
    """One day's orders from the date lookup copy (skips other days' files)."""
    return lookup.filter(F.col("order_day") == F.lit(parse_day(day)))


def run_daily_revenue_headers_from_lookup(
    spark: SparkSession, source_dir: str, day: str = "2024-03-15", output_dir: str | None = None
) -> DataFrame:
    """Write the date-sorted orders, then sum one day's header totals from them."""
    lookup = run_write_orders_date_lookup(spark, source_dir, output_dir)
    return revenue.daily_revenue_headers(lookup, day)


def run_customer_orders_newest_first(
    spark: SparkSession, source_dir: str, customer_id: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Write the orders sorted by customer, newest first, then read one customer's from them."""
    out = job_dir(spark, "customer_orders_lookup", source_dir, output_dir)
    orders = _t(spark, source_dir, "shop_orders").select("customer_id", "order_date", "order_id", "total_amount")
    newest = [F.col("customer_id"), F.desc("order_date"), F.col("order_id")]
    orders.repartitionByRange(*newest).sortWithinPartitions(*newest).write.mode("overwrite").parquet(out)
    return customers.orders_of_customer(spark.read.parquet(out), customer_id)


def run_write_userinfo_state_lookup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, files: int | None = None
) -> DataFrame:
    out = job_dir(spark, "userinfo_state_lookup", source_dir, output_dir)
    narrow = _t(spark, source_dir, "userinfo").select("id", "name", "state_id", "city", "address")
    write_sorted_copy(
        narrow, out, ["state_id", "name"], ["state_id", "name", "city", "address"], files
    )
    return spark.read.parquet(out)


def run_build_product_text_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word postings of the catalogue, sorted by term, and read them back.

    Sorted by term, a search for a few words reads only the files and row
    groups whose term range holds them.
    """
    out = job_dir(spark, "product_text_index", source_dir, output_dir)
    postings = textindex.build_text_index(_t(spark, source_dir, "shop_products"))
    write_sorted_copy(postings, out, ["term"], ["term", "product_id"])
    return spark.read.parquet(out)


def run_search_fulltext(
    spark: SparkSession, source_dir: str, query: str = "camera", output_dir: str | None = None
) -> DataFrame:
    """Write the word postings, then rank the products for ``query`` from them."""
    index = run_build_product_text_index(spark, source_dir, output_dir)
    return textindex.search_fulltext(_t(spark, source_dir, "shop_products"), query, index)


def run_search_contains_from_index(
    spark: SparkSession, source_dir: str, term: str = "camera", output_dir: str | None = None
) -> DataFrame:
    """Write the index of three-letter sequences, then find the products that contain ``term`` with it."""
    out = job_dir(spark, "product_substring_index", source_dir, output_dir)
    products = _t(spark, source_dir, "shop_products")
    write_sorted_copy(substrings.build_substring_index(products), out, ["sequence"], ["sequence", "product_id"])
    return substrings.search_contains_indexed(products, spark.read.parquet(out), term)


def write_key_lookup(df: DataFrame, path: str, key: str, rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` with a Bloom filter of ``key`` in every row group.

    The rows need no order: a lookup of one key skips every row group whose
    filter rules the key out, although its range of keys includes it.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    for setting, value in (
        ("parquet.bloom.filter.enabled", "true"),
        ("parquet.bloom.filter.expected.ndv", str(rows_per_file)),
        ("parquet.enable.dictionary", "false"),  # a dictionary would take the filter's place
    ):
        writer = writer.option(f"{setting}#{key}", value)
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").parquet(path)


def run_product_by_id_from_lookup(
    spark: SparkSession, source_dir: str, product_id: int = 211, output_dir: str | None = None
) -> DataFrame:
    """Write the products with Bloom filters of their ids, then look one up."""
    out = job_dir(spark, "products_key_lookup", source_dir, output_dir)
    write_key_lookup(_t(spark, source_dir, "shop_products"), out, "product_id")
    return catalog.product_by_id(spark.read.parquet(out), product_id)


def run_write_products_stock_lookup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Narrow copy of products sorted by stock, name and price.

    Stands in for a covering stock index: the low-stock report reads only
    the files and row groups whose stock range lies below its threshold.
    """
    out = job_dir(spark, "products_stock_lookup", source_dir, output_dir)
    narrow = _t(spark, source_dir, "shop_products").select(
        "stock_quantity", "name", "price", "product_id"
    )
    write_sorted_copy(narrow, out, ["stock_quantity"], ["stock_quantity", "name", "price"])
    return spark.read.parquet(out)


def run_write_order_lines_product_lookup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Narrow copy of order lines sorted by product, quantity and price.

    Stands in for a covering (product, quantity, price) index: a report on
    a few products reads only their part of the copy.
    """
    out = job_dir(spark, "order_lines_product_lookup", source_dir, output_dir)
    narrow = _t(spark, source_dir, "order_details").select(
        "product_id", "quantity", "unit_price", "order_id", "order_detail_id"
    )
    write_sorted_copy(narrow, out, ["product_id"], ["product_id", "quantity", "unit_price"])
    return spark.read.parquet(out)


def partition_values(spark: SparkSession, table_dir: str, column: str) -> list[str]:
    """Values of a partition column, read from the folder names (no data scan)."""
    prefix = f"{column}="
    return sorted(
        name[len(prefix):] for name in list_children(spark, table_dir) if name.startswith(prefix)
    )


def newest_months_holding(
    spark: SparkSession, layout_dir: str, customers_df: DataFrame, k: int
) -> list[str]:
    """Newest ``order_month`` partitions that together hold k known-customer orders.

    One small count per month, newest first; all months if there are fewer
    than k such orders.
    """
    orders = spark.read.parquet(layout_dir)
    known_ids = customers_df.select("customer_id")
    chosen, found = [], 0
    for month in reversed(partition_values(spark, layout_dir, "order_month")):
        chosen.append(month)
        in_month = orders.filter(F.col("order_month") == F.lit(month).cast("date"))
        found += (
            in_month.filter(F.col("customer_id").isNotNull())
            .join(known_ids, "customer_id", "left_semi")
            .count()
        )
        if found >= k:
            break
    return chosen


def recent_orders_by_month(
    spark: SparkSession, layout_dir: str, customers_df: DataFrame, k: int = 1000
) -> DataFrame:
    """The k newest orders of known customers, read newest month first.

    ``layout_dir`` holds orders partitioned by ``order_month``.  Every order
    of an older month is older than every order of a newer one, so the
    answer lies in the newest months that together hold k orders of known
    customers (``newest_months_holding``); no other month is read.
    """
    chosen = newest_months_holding(spark, layout_dir, customers_df, k)
    months = [F.lit(m).cast("date") for m in chosen]
    orders = spark.read.parquet(layout_dir)
    recent = orders.filter(F.col("order_month").isin(*months)) if months else orders.limit(0)
    return customers.recent_orders(recent, customers_df, k)


def run_recent_orders_from_layout(
    spark: SparkSession, source_dir: str, k: int = 1000, output_dir: str | None = None
) -> DataFrame:
    """Write the month-partitioned orders, then read the newest orders from them."""
    out = job_dir(spark, "recent_orders_layout", source_dir, output_dir)
    run_write_orders_by_month(spark, source_dir, output_dir=out)
    return recent_orders_by_month(spark, out, _t(spark, source_dir, "shop_customers"), k)


def low_stock_from_lookup(lookup: DataFrame, threshold: int = 10) -> DataFrame:
    """Low-stock products from the stock-sorted copy.

    The filter is pushed into the scan; since the copy is sorted by stock,
    only the files and row groups whose stock range starts below the
    threshold are read.
    """
    return catalog.low_stock_products(lookup, threshold)


def run_low_stock_from_lookup(
    spark: SparkSession, source_dir: str, threshold: int = 10, output_dir: str | None = None
) -> DataFrame:
    lookup = run_write_products_stock_lookup(spark, source_dir, output_dir)
    return low_stock_from_lookup(lookup, threshold)
