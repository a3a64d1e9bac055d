"""Writing a corpus in random order as training shards.

A corpus larger than memory is shuffled in two passes.  The first scatters
records over buckets that fit into a task's memory, by a seeded hash.  The
second shuffles each bucket (Fisher and Yates) and writes it behind the
buckets before it.  Every order of the records is as likely as any other, and
the same seed gives the same order again, however the input is split.

Which shard a record belongs to depends on its key alone: each shard draws a
number for the key, and the highest wins.  A further shard then only takes
records, and none move between the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shard_of(key: str, n_shards: int, seed: int = 0) -> Column:
    """Shard of ``key`` among ``n_shards``; null keys share one."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), F.col(key)).alias("draw"), F.lit(i).alias("shard")) for i in range(n_shards)]
    return (F.greatest(*draws) if n_shards > 1 else draws[0])["shard"]


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int = 8,
    seed: int = 0,
    bucket_bytes: int = 32_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` to ``path`` as ``n_shards`` folders and return them read back.

    The new columns ``shard`` and ``slot`` (replacing any of that name) say
    where a record stands: slots count from 0 in each shard without gaps, and
    files hold their rows by slot.  Null and empty texts are records like any
    other; repeated rows each get a slot.  ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)).first()[0] or 0
    per_shard = max(1, math.ceil(total / n_shards / bucket_bytes))
    record = F.struct(*docs.columns).alias("record")
    placed = docs.select(
        shard_of(id_col, n_shards, seed).alias("shard"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
        record,
    ).withColumn("bucket", F.pmod("draw", F.lit(per_shard)).cast("int"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    begins = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))

    def shuffle(bucket: pa.Table, begin: pa.Table) -> pa.Table:
        by_key = pc.sort_indices(bucket, sort_keys=[("draw", "ascending"), ("id", "ascending")]).to_numpy().copy()
        shard, number = (begin[c][0].as_py() for c in ("shard", "bucket"))
        np.random.default_rng([seed, shard, number]).shuffle(by_key)  # Fisher-Yates
        slots = np.arange(len(by_key), dtype=np.int64) + begin["begin"][0].as_py()
        parts = [  # small pieces: a bucket is never copied as a whole
            pa.table({"shard": bucket["shard"].take(own), "slot": pa.array(slots[i : i + 1000]), "record": bucket["record"].take(own)})
            for i in range(0, len(by_key), 1000)
            for own in [pa.array(by_key[i : i + 1000])]
        ]
        return pa.concat_tables(parts)

    schema = T.StructType(
        [T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType()), T.StructField("record", docs.schema)]
    )
    keys = ["shard", "bucket"]
    shuffled = placed.groupBy(*keys).cogroup(begins.groupBy(*keys)).applyInArrow(shuffle, schema)
    rows = shuffled.sortWithinPartitions("shard", "slot").select("record.*", "shard", "slot")
    rows.write.partitionBy("shard").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
