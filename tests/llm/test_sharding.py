"""Every record gets one slot; shards grow by taking only; order is reproducible and even."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketry.llm import sharding


def test_slots_and_rows(spark, scratch_dir):
    texts = [None, "", "same", "same", "x" * 200_000]
    rows = [(i // 2 if i < 40 else i, texts[i % 5], "old", i) for i in range(2000)] + [(None, "no id", "old", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, record int")
    got = sharding.write_shards(docs.repartition(3), f"{scratch_dir}/a", bucket_bytes=3_000_000).collect()
    assert Counter((r.doc_id, r.text, r.record) for r in got) == Counter((a, b, d) for a, b, _, d in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 150 < len(slots) < 350
    again = sharding.write_shards(docs.repartition(7), f"{scratch_dir}/b", bucket_bytes=3_000_000).collect()
    places = lambda found: {(r.shard, r.slot): (r.doc_id, r.text) for r in found}
    assert places(got) == places(again)


def test_one_more_shard_only_takes(spark):
    rows = spark.range(5000).withColumnsRenamed({"id": "doc_id"})
    moves = rows.select(sharding.shard_of("doc_id", 8).alias("a"), sharding.shard_of("doc_id", 9).alias("b")).collect()
    assert {r.b for r in moves if r.a != r.b} == {8}
    assert 400 < sum(r.a != r.b for r in moves) < 720


def test_order_is_independent_of_id(spark, scratch_dir):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    got = sharding.write_shards(docs, f"{scratch_dir}/a", n_shards=1)
    assert abs(got.agg(F.corr("doc_id", "slot")).first()[0]) < 0.06


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, f"{scratch_dir}/a").count() == 0
