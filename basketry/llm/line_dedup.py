"""Removal of boilerplate lines that many sites share.

A menu, a licence or a cookie notice stands on many sites; a line that one
site repeats a thousand times does not tell against it.  So the measure of a
line is its number of distinct sites, kept in a HyperLogLog sketch per line
hash.  Sketches merge, so a line on a third of all pages costs one small
sketch per task.  Only lines whose estimate is close to the threshold get an
exact count.

Whole copies of a document on many sites also make its lines look shared.
They are the business of document deduplication, so a shared line must also
stand in as many different texts.  Copies with small changes pass that test.
What tells their lines from a menu is the company they keep: a menu also
stands on pages that are mostly something else.  A line that does not is cut
from all documents but one, so that no text is lost with its last copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.columns import fresh

#: 2**LG_K registers give a standard error of 1.04 / 2**(LG_K / 2).
LG_K = 10
NEAR = 3 * 1.04 / 2 ** (LG_K / 2)


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The values of ``line`` that occur with at least ``min_sites`` values of ``site`` and as many of ``text``."""
    often = lines.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_sites).select("line")
    sketch = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(LG_K)))
    spread = lines.join(often, "line").groupBy("line").agg(F.least(sketch("site"), sketch("text")).alias("sites")).checkpoint()
    near = spread.filter(F.col("sites").between(min_sites * (1 - NEAR), min_sites * (1 + NEAR))).select("line")
    exact = lines.join(near, "line").groupBy("line").agg(F.least(F.count_distinct("site"), F.count_distinct("text")).alias("sites"))
    sure = spread.filter(F.col("sites") > min_sites * (1 + NEAR))
    return sure.select("line").union(exact.filter(F.col("sites") >= min_sites).select("line"))


def lines_to_cut(lines: DataFrame, min_sites: int, copy_share: float) -> DataFrame:
    """``id`` and ``shared``, the lines to cut from it.

    ``lines`` has the ``row``, ``id``, ``site`` and ``text`` each ``line`` is
    from, and its ``part`` of that text.
    """
    found = lines.join(shared_lines(lines, min_sites), "line")
    own = [F.first(c).alias(c) for c in ("id", "site", "text")]
    rows = found.groupBy("row").agg(*own, F.sum("part").alias("part"), F.collect_set("line").alias("lines")).checkpoint()
    held = rows.select("id", "site", "text", (F.col("part") > copy_share).alias("mostly"), F.explode("lines").alias("line"))
    boilerplate = shared_lines(held.filter("not mostly"), min_sites)
    keepers = held.filter("mostly").join(boilerplate, "line", "left_anti").groupBy("line").agg(F.min("id").alias("keeper"))
    marked = held.join(keepers.withColumn("kept", F.lit(True)), "line", "left")
    cut = marked.filter(F.col("kept").isNull() | ~F.col("id").eqNullSafe(F.col("keeper")))
    return cut.groupBy("id").agg(F.collect_set("line").alias("shared"))


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 10,
    copy_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites and texts have, plus ``lines_removed``.

    Lines compare without white space at their ends; blank lines never count
    as shared.  Lines that are shared only, or nearly so, among documents with
    over ``copy_share`` of their characters in shared lines stay in the one of
    these with the smallest id.  Rows without a site count as one site
    together.  Null texts stay null and empty ones empty; repeated rows and
    ids all stay; an existing ``lines_removed`` column is replaced.
    """
    docs = docs.drop("lines_removed")
    key = lambda line: F.xxhash64(F.trim(line, F.lit(" \t\r")))
    lines = (
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(text_col).alias("text"),
            F.length(text_col).alias("length"),
            F.split(text_col, "\n").alias("all"),
        )
        .select("row", "id", "site", "text", "length", F.explode("all").alias("words"))  # after the rows have their numbers
        .filter(F.trim("words", F.lit(" \t\r")) != "")
        .select("row", "id", "site", "text", (F.length("words") / F.col("length")).alias("part"), key(F.col("words")).alias("line"))
        .checkpoint()
    )
    found = lines_to_cut(lines, min_sites, copy_share)
    shared, row_id = fresh(docs, "shared"), fresh(docs, "id_of_shared")
    marks = found.select(F.col("id").alias(row_id), F.col("shared").alias(shared))
    joined = docs.join(marks, docs[id_col].eqNullSafe(F.col(row_id)), "left")
    all_lines = F.split(text_col, "\n")
    kept = F.filter(all_lines, lambda line: ~F.array_contains(F.col(shared), key(line)))
    left, count = fresh(joined, "left"), fresh(joined, "count")
    changes = F.col(left).isNotNull()
    result = joined.withColumn(left, F.when(F.col(shared).isNotNull(), F.array_join(kept, "\n"))).withColumn(
        count, F.when(changes, F.size(all_lines) - F.size(kept)).otherwise(0)
    )
    return result.select(
        *(F.when(changes, F.col(left)).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns),
        F.col(count).alias("lines_removed"),
    )
