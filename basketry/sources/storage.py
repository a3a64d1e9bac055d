"""Where jobs write, and how a table is replaced without disturbing readers.

Tables are plain Parquet directories.  A table that readers must always see
whole (a snapshot, a reloaded table, a product snapshot after updates) is
kept as numbered versions ``v00000001``, ``v00000002``, ...; a version counts
only once Spark's job commit has written its ``_SUCCESS`` marker, so readers
switch to a new version only after it is complete, and a failed or
interrupted write leaves the previous version in charge.

File-system calls go through Hadoop's ``FileSystem`` API so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry import __version__

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if absent)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    This is the cluster's ``spark.checkpoint.dir``; where the session has
    none, its warehouse folder.  On a cluster that folder must not be a local
    one, which other machines cannot read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_cluster = not spark.sparkContext.master.startswith("local")
        if on_cluster and _fs(spark, root)[0].getScheme() == "file":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return str(root).rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, output_dir: str | None = None) -> str:
    """Stable output folder of ``job`` run over ``source``.

    A rerun over the same source lands in the same folder, so it replaces
    its earlier output instead of adding to it.
    """
    if output_dir:
        return output_dir.rstrip("/")
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/basketry/{__version__}/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared output root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{output_root(spark)}/basketry/_lineage"
    spark.sparkContext.setCheckpointDir(root)
    return root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder for lineage cuts, and read back.

    Loops that join their own earlier results use this instead of
    ``checkpoint``, which keeps Spark's estimate of the result's size.  An
    estimate is squared by every such join, until planning with it takes
    longer than the work.  Written files have their real size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/saved/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of ``table_dir`` whose write completed, ascending."""
    found = []
    for name in list_children(spark, table_dir):
        match = _VERSION.match(name)
        if match and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            found.append(int(match.group(1)))
    return sorted(found)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or None if there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return f"{table_dir}/v{versions[-1]:08d}"


def write_new_version(
    df: DataFrame, table_dir: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as the next version of ``table_dir`` and return its path.

    Readers keep using the previous version until this write has committed.
    The new version number is one past every folder present, complete or
    not, so a retried write never lands in a half-written folder.
    """
    spark = df.sparkSession
    numbers = [
        int(m.group(1))
        for m in (_VERSION.match(n) for n in list_children(spark, table_dir))
        if m
    ]
    path = f"{table_dir}/v{(max(numbers) + 1 if numbers else 1):08d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    path = current_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it read back.

    ``df`` must not read from ``path`` itself; use versioned tables for that.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
