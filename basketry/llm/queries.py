"""Corpus jobs over a folder of tables, each returning one row per record judged.

Every function takes the session and the folder that holds
``documents.parquet`` and the other tables.  Token ranks come from the folder
in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    byte_bpe,
    decontaminate,
    language_id,
    line_dedup,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    topk_search,
    url_filter,
    vector_clusters,
)
from basketry.sources.storage import ensure_checkpoint_dir, output_root

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, per document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.token_digests(_table(spark, sf_dir, "documents"), ranks)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language per document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that learning never sees, so the share of
    right answers among them is the accuracy on new text.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.learn(docs.filter("not held_out"))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates, per document."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontaminate.find_benchmark(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def leaked_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every credential in the documents, with its place and how sure the forest is."""
    return secret_scan.scan(_table(spark, sf_dir, "documents"))


def related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth one."""
    docs = _table(spark, sf_dir, "documents")
    return topk_search.similar_documents(docs, docs.filter("doc_id % 50 = 0"), k=10)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share, with the number of lines removed."""
    return line_dedup.remove_shared_lines(_table(spark, sf_dir, "documents")).select("doc_id", "text", "lines_removed")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page is kept, by its address.

    The last number in a page's path is the id of the document it shows.  A
    page is good if that document is labelled as of quality and not toxic.
    """
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_filter.host_and_path("url")[1], "([0-9]{1,18})[^0-9/]*/?$", 1)
    pages = pages.withColumn("doc_id", F.when(number != "", number.cast("long")))
    labels = _table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    found = url_filter.judge_urls(
        pages.join(labels, "doc_id", "left"),
        block=["net/", "example.com/de/"],
        allow=["example.net/en/", "org/fr/"],
    )
    return found.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document stands in eight shuffled training shards, read back from the shards."""
    docs = _table(spark, sf_dir, "documents")
    shards = sharding.write_shards(docs, f"{output_root(spark)}/shards/{uuid.uuid4()}", n_shards=8)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of("doc_id", 9).alias("grown_shard"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every usable embedding among forty, and how tight the clusters are."""
    found = vector_clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))
    centroid = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer, limit=2048)
