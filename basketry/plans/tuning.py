"""Session settings sized to the data a job will read.

The jobs never change session settings on their own.  A caller that runs
them over a very large folder can size the shuffle from the input first:

    apply_scale_settings(spark, "/data/shop")

Shuffle partitions are set so that each holds about
``target_partition_bytes`` of input (adaptive execution then merges the small
ones and splits skewed ones), input splits are capped at
``max_split_bytes``, and adaptive execution's skew join and partition
coalescing are switched on.  Only runtime SQL settings are touched.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (via Hadoop's content summary)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return int(fs.getContentSummary(hpath).getLength())


def scale_settings(
    total_bytes: int,
    min_partitions: int = 8,
    target_partition_bytes: int = 256 * MB,
    max_split_bytes: int = 256 * MB,
) -> dict[str, str]:
    """Runtime SQL settings for a job reading ``total_bytes`` of Parquet."""
    partitions = max(min_partitions, math.ceil(total_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def apply_scale_settings(spark: SparkSession, source_dir: str, **kwargs) -> dict[str, str]:
    """Size the session's shuffle to the tables under ``source_dir``."""
    kwargs.setdefault("min_partitions", spark.sparkContext.defaultParallelism)
    settings = scale_settings(input_bytes(spark, source_dir), **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
