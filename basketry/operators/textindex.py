"""Full-text search over product names and descriptions.

``build_text_index`` turns the catalogue into word postings
``(term, product_id, tf, df)``; ``search_fulltext`` ranks products for a
query with a TF-IDF weight, tf × log10(N / df)².

Only the query's own terms are ever looked at when searching: the handful of
query words is broadcast (its size is bounded by the query text), the
postings are semi-joined to it, and document frequencies are counted for
those words only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import tokens


def product_words(products: DataFrame) -> DataFrame:
    """One row per word occurrence: ``product_id, term`` (name, then description)."""
    words = F.concat(tokens("name"), tokens("description"))
    return products.select("product_id", F.explode(words).alias("term"))


def build_text_index(products: DataFrame) -> DataFrame:
    """Postings: per term and product, ``tf``; per term, ``df``.

    The document frequency is a second aggregate joined back on the term; a
    very common word is a hot join key, which adaptive execution splits.
    """
    postings = product_words(products).groupBy("term", "product_id").agg(
        F.count("*").alias("tf")
    )
    df_per_term = postings.groupBy("term").agg(F.count("*").alias("df"))
    return postings.join(df_per_term, "term").select("term", "product_id", "tf", "df")


def query_terms(spark: SparkSession, query: str) -> DataFrame:
    """Distinct words of the query text, cut like the indexed text."""
    text = spark.createDataFrame([(query,)], "q string")
    return text.select(F.explode(F.array_distinct(tokens("q"))).alias("term"))


def search_fulltext(
    products: DataFrame, query: str, index: DataFrame | None = None
) -> DataFrame:
    """Products holding any query word as a whole word, best match first.

    ``index`` may be postings written earlier by ``build_text_index``; without
    it the query's words are looked up in the products directly.
    """
    spark = products.sparkSession
    terms = F.broadcast(query_terms(spark, query))
    if index is None:
        hits = (
            product_words(products)
            .join(terms, "term", "left_semi")
            .groupBy("term", "product_id")
            .agg(F.count("*").alias("tf"))
        )
        doc_freq = hits.groupBy("term").agg(F.count("*").alias("df"))
        hits = hits.join(doc_freq, "term")
    else:
        # Named in the filter, the few words reach the scan, which skips all others.
        words = [row.term for row in terms.collect()]
        hits = index.filter(F.col("term").isin(words))
    n_docs = products.agg(F.count("*")).scalar()
    weight = F.col("tf") * F.pow(F.log10(n_docs / F.col("df")), 2)
    scores = hits.groupBy("product_id").agg(F.sum(weight).alias("score"))
    return (
        products.join(scores, "product_id")
        .orderBy(F.desc("score"), "product_id")
        .select(*products.columns, "score")
    )


# Expected results as DuckDB SQL: postings with the same word rule.
BUILD_PRODUCT_TEXT_INDEX_SQL = r"""
WITH w AS (
  SELECT product_id, unnest(list_concat(
    regexp_extract_all(lower(coalesce(name, '')), '[\p{L}\p{Nd}_]+'),
    regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{Nd}_]+'))) AS term
  FROM shop_products),
p AS (SELECT term, product_id, CAST(COUNT(*) AS BIGINT) AS tf FROM w
      WHERE length(term) >= 3 GROUP BY term, product_id)
SELECT term, product_id, tf, CAST(COUNT(*) OVER (PARTITION BY term) AS BIGINT) AS df FROM p
"""

SEARCH_FULLTEXT_SQL = r"""
WITH w AS (
  SELECT product_id, unnest(list_concat(
    regexp_extract_all(lower(coalesce(name, '')), '[\p{L}\p{Nd}_]+'),
    regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{Nd}_]+'))) AS term
  FROM shop_products),
p AS (SELECT term, product_id, COUNT(*) AS tf FROM w
      WHERE term = 'camera' GROUP BY term, product_id),
d AS (SELECT term, COUNT(*) AS df FROM p GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM shop_products),
s AS (SELECT product_id, SUM(tf * pow(log10(n.n / d.df), 2)) AS score
      FROM p JOIN d USING (term), n GROUP BY product_id)
SELECT sp.*, s.score FROM shop_products sp JOIN s USING (product_id)
ORDER BY score DESC, product_id
"""
