"""Substring search over products from an index of three-letter sequences.

A text can only contain ``camera`` if it contains ``cam``, ``ame``, ``mer``
and ``era``.  The index lists the products of every such sequence, so a search
reads the lists of its term's sequences and compares the term with the few
products that are on all of them.

Sequences are taken from folded text: lower case, without the accents in
``ACCENTED``.  Products with any other character (letters that may equal two
others, combining marks, other scripts) are listed under ``ANY`` and always
compared, so nothing is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.catalog import search_contains

# Accented letters, and below each the letter that it equals when accents are ignored.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"
#: Folded text that consists of printable ASCII only can be searched by its sequences.
PLAIN = "^[ -~]*$"
#: List of the products that every search compares.
ANY = ""
LENGTH = 3


def _folded(text: Column) -> Column:
    return F.translate(F.lower(text), ACCENTED, UNACCENTED)


def _sequences(text: Column) -> Column:
    """Distinct sequences of three characters in folded text; ``ANY`` if it is not plain."""
    last = F.char_length(text) - LENGTH + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    cut = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(LENGTH))))
    return F.when(text.rlike(PLAIN), cut).otherwise(F.array(F.lit(ANY)))


def build_substring_index(products: DataFrame) -> DataFrame:
    """``sequence, product_id``: which products have which sequences in name or description."""
    texts = products.select("product_id", F.explode(F.array("name", "description")).alias("text")).filter("text IS NOT NULL")
    return texts.select(F.explode(_sequences(_folded(F.col("text")))).alias("sequence"), "product_id").distinct()


def search_contains_indexed(products: DataFrame, index: DataFrame, term: str) -> DataFrame:
    """As ``search_contains``, comparing only products that the index does not rule out.

    Terms under three characters, or with characters that the index does not
    cover, are compared with all products.
    """
    row = products.sparkSession.createDataFrame([(term,)], "term string")
    wanted = row.select(_sequences(_folded(F.col("term")))).first()[0]
    if not wanted or ANY in wanted:
        return search_contains(products, term)
    listed = index.filter(F.col("sequence").isin([ANY, *wanted])).groupBy("product_id").agg(
        F.count_if(F.col("sequence") != ANY).alias("n"), F.bool_or(F.col("sequence") == ANY).alias("always")
    )
    candidates = listed.filter((F.col("n") == len(wanted)) | F.col("always")).select("product_id")
    return search_contains(products.join(candidates, "product_id", "left_semi"), term)
