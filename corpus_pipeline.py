"""From raw documents to packed training tokens.

``STAGES`` names each step with its function of the session, the documents so
far and the folder of the source tables.  ``run`` applies them in order; each
stage's result is written as Parquet and read again, so a lost executor costs
at most the work of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, decontaminate, language_id, line_dedup, simhash
from basketry.llm.queries import RANK_FILE
from basketry.sources.storage import ensure_checkpoint_dir, output_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of no language (null, or without a letter); fill in missing languages."""
    ensure_checkpoint_dir(spark)
    model = language_id.learn(docs)
    found = language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out lines that many sources share."""
    ensure_checkpoint_dir(spark)
    return line_dedup.remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ensure_checkpoint_dir(spark)
    return simhash.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again."""
    ensure_checkpoint_dir(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    about = docs.select(F.struct("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).alias("about"), "text")
    # Saved in between, so that a task holds either what encoding needs or what decoding needs.
    encoded = byte_bpe.encode(about, ranks, id_col="about").checkpoint()
    decoded = byte_bpe.decode(encoded.withColumn("packed", F.col("tokens")), ranks)
    same = (F.sha2("decoded", 256) == F.col("about.digest")).alias("decodes_to_text")
    return decoded.select("about.doc_id", "about.lang", "about.source", "n_tokens", F.col("packed").alias("tokens"), same)


STAGES = [
    ("identify_language", identify_language),
    ("remove_boilerplate", remove_boilerplate),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmarks", remove_benchmarks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each run writes to a folder of its own."""
    target = f"{output_root(spark)}/corpus/{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
