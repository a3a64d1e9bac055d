"""Shop folders that grow by whole batches.

A batch adds rows to several tables.  Its files are written first, each try
into a folder of its own; then one log entry per table makes all of them part
of the shop at once.  Readers take only logged files, so a batch that stopped
halfway leaves nothing behind, and a batch that is logged is never added
again.

The log is a small versioned table, ``batches``, inside the shop folder.  The
tables a shop starts from may lie elsewhere, also where nothing can be
written; they are the log's first entries.  One job appends at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from basketry.sources.storage import committed_versions, write_new_version

ENTRY = "batch_id string, table_name string, path string"
#: Batch under which the tables that a shop starts from are logged.
BASE = ""


def _log_dir(shop_dir: str) -> str:
    return f"{shop_dir.rstrip('/')}/batches"


def logged(spark: SparkSession, shop_dir: str) -> list[Row]:
    """Entries of the shop's log, oldest first; none if it has no log."""
    versions = committed_versions(spark, _log_dir(shop_dir))
    if not versions:
        return []
    return spark.read.schema(ENTRY).parquet(f"{_log_dir(shop_dir)}/v{versions[-1]:08d}").collect()


def add_batch(spark: SparkSession, shop_dir: str, batch_id: str, paths: dict[str, str]) -> None:
    """Make the files in ``paths`` (by table) part of the shop, all at once."""
    entries = logged(spark, shop_dir)
    if any(e.batch_id == batch_id for e in entries):
        raise ValueError(f"batch {batch_id!r} is already part of {shop_dir}")
    entries += [Row(batch_id=batch_id, table_name=table, path=path) for table, path in paths.items()]
    write_new_version(spark.createDataFrame(entries, ENTRY).coalesce(1), _log_dir(shop_dir))


def read_batches(spark: SparkSession, entries: list[Row], schema) -> DataFrame:
    """Rows of logged files, with the columns of ``schema``; files without such a column give null."""
    if not entries:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[e.path for e in entries])
