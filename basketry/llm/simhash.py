"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most two bits have a half of
32 bits that differs in at most one.  So each half is indexed 32 times, each
time with another bit left out, and two linked fingerprints have an entry in
common.  Equal entries are joined and the candidates' bits compared.

Documents with equal fingerprints are one row in all of this.  An entry that
many fingerprints share would still give pairs in the square of their number.
The fingerprints of such crowded entries are linked by points instead: two
fingerprints within two bits of each other are both within one bit of some
third value, so each is listed under itself and its 64 neighbours, and no
value has more than 65 fingerprints around it.  Both ways are exact.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.columns import fresh
from basketry.llm.components import connected_components

#: Most fingerprints of one index entry that are compared pair by pair.
CROWDED = 16
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space
    if not words:
        return 0
    ways = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*ways)), repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed 64-bit integer, per row."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("bits", T.LongType())])

    def compute(batches):
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["id", "bits"])

    return docs.select(id_col, text_col).mapInArrow(compute, schema).withColumnRenamed("id", id_col)


def _left_out(bits, half: int, bit: int):
    """Index entry of one half of ``bits`` with ``bit`` of it cleared; the entry's kind sits in the other half."""
    mask = ((1 << 32) - 1) & ~(1 << bit)
    own = (F.shiftrightunsigned(bits, 32) if half else bits).bitwiseAND(F.lit(mask))
    return own.bitwiseOR(F.lit((half * 32 + bit) << 32))


def shared_entries(distinct: DataFrame) -> DataFrame:
    """``entry``, ``bits`` and ``n`` for index entries that ``n`` > 1 of the distinct ``bits`` have."""
    # Each value becomes 64 entries, so the few small partitions are spread first.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = distinct.repartition(parts, "bits").select(
        "bits", F.explode(F.array(*[_left_out(F.col("bits"), half, bit) for half in (0, 1) for bit in range(32)])).alias("entry")
    )
    sizes = entries.groupBy("entry").agg(F.count("*").alias("n")).filter("n > 1")
    # Size estimates do not count what explode adds: without the hint, the whole index could be broadcast.
    return entries.join(sizes.hint("merge"), "entry")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all ``bits`` at most two bits apart.

    ``distinct`` has each value of ``bits`` once.  Two linked values may be
    connected through a third that is linked to both.
    """
    bits = F.col("bits")
    shared = shared_entries(distinct).checkpoint()
    few = shared.filter(F.col("n") <= CROWDED).select("entry", "bits")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    pairs = (
        few.select("entry", bits.alias("a"))
        .join(few.select("entry", bits.alias("b")), "entry")
        .filter((F.col("a") < F.col("b")) & close)
        .select("a", "b")
    )
    around = F.array(bits, *[bits.bitwiseXOR(F.lit((1 << i) - ((i == 63) << 64))) for i in range(64)])
    crowded = shared.filter(F.col("n") > CROWDED).select("bits").distinct()
    points = crowded.select("bits", F.explode(around).alias("point"))
    hubs = points.groupBy("point").agg(F.min("bits").alias("a"), F.collect_list("bits").alias("all")).filter(F.size("all") > 1)
    spokes = hubs.select("a", F.explode("all").alias("b")).filter("a <> b")
    return pairs.union(spokes).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``bits`` and ``component_id`` for every row of ``docs``.

    Fingerprints of ``shingle_words``-word shingles link at two or fewer
    differing bits; ``component_id`` is the smallest ``id_col`` (an integer)
    that links lead to.  Null and empty texts have fingerprint 0 and link like
    any other; repeated rows share a component; rows whose id is null take
    part, and alone have a null component.
    """
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(distinct))
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_bits = named.join(least, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(id_col, "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat an id and its text count as one; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, id_col, text_col)
    gone = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    same_text = fresh(docs, "same_text")
    kept = docs.join(gone, id_col, "left_anti").withColumn(same_text, F.xxhash64(text_col))
    return kept.dropDuplicates([id_col, same_text]).select(*docs.columns)
