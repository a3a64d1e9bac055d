"""Manifest of a dataset as a Merkle tree, and proofs that records belong to it.

Every record has a digest, a leaf of the tree.  Leaves of one group stand in
order; runs of three neighbouring digests are hashed into one, again and
again, until one is left: the group's subroot.  The subroots form the root the
same way.  Whoever trusts the root can check any single record with the few
digests beside its way up.

The tree is stored as node rows that link to their parents.  To keep ways
short, a row links to the node ``LEVELS`` levels up and holds the siblings of
all levels between.  A recursive query takes every record up to the root,
collecting siblings and folding the record's digest into them.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.storage import ensure_checkpoint_dir

#: Digests hashed into one, and levels that one stored row spans.
RUN, LEVELS = 3, 6
BLOCK = RUN**LEVELS
#: Records that meet one copy of a node.  Nodes above more are stored in several copies.
RECORDS_PER_COPY = 500_000
RECORDS_PER_RANGE = 500_000
#: Number of the first stored step that joins groups; steps within groups count from 0.
TOP = 32

#: Folds the digests beside a stored way into the digest that climbs it, and collects them.
FOLD_SQL = "aggregate(steps, folded, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256))"
COLLECT_SQL = "aggregate(steps, siblings, (found, s) -> concat(found, s.before, s.after))"
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT row, about, parent, copies, CAST(NULL AS STRING) AS subroot, {FOLD_SQL} AS folded, {COLLECT_SQL} AS siblings
    FROM (SELECT *, X'' AS siblings FROM {{leaves}})
    UNION ALL
    SELECT row, about, parent, copies, subroot, {FOLD_SQL}, {COLLECT_SQL}
    FROM (
        SELECT c.row, c.about, c.folded, c.siblings, n.steps, n.parent, n.copies,
            CASE WHEN n.node.step = {TOP} THEN n.digest ELSE c.subroot END AS subroot
        FROM climb c JOIN {{nodes}} n ON n.node = c.parent AND n.copy = pmod(c.row, c.copies)
    )
)
SELECT about, subroot, folded, siblings FROM climb WHERE parent IS NULL
"""
#: What one recursive query may return in all; without a limit, as it returns a few rows per record.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) over values of any simple type, each with its length; null differs from empty."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _in_order(records: DataFrame) -> DataFrame:
    """``records`` (``tree``, ``place``, ``digest``, ``tie``, ...) with ``pos`` in its tree, the tree's ``total`` and a unique ``at``.

    Ranges of the order are counted on their own and then shifted, so a tree
    of any size is spread over many tasks.
    """
    spark = records.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(records.count() / RECORDS_PER_RANGE))
    order = ["tree", "place", "digest", "tie"]
    ranged = records.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    runs = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return ranged.join(runs, ["tree", "range"]).withColumn("pos", F.col("at") + F.col("shift")).drop("shift", "range", "tie", "place")


def _levels(digests: Column, alone: Column) -> Column:
    """Digests of a block and of the levels above it; a block that is a whole tree ends with its root."""

    def above(level: Column) -> Column:
        run = lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, RUN), ""), 256)
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int")), run)

    def add(found: Column, _: Column) -> Column:
        last = F.element_at(found, -1)
        return F.when(alone & (F.size(last) == 1), found).otherwise(F.concat(found, F.array(above(last))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(digests), add)


def _siblings(levels: Column, member: Column) -> Column:
    """Digests left and right of a block's member on each level up to the block's top."""

    def beside(level: Column, height: Column) -> Column:
        at = F.floor(member / F.pow(F.lit(RUN), height)).cast("int")
        joined = lambda start, length: F.unhex(F.array_join(F.slice(level, start, length), ""))
        left = at % RUN
        return F.struct(joined(at - left + 1, left).alias("before"), joined(at + 2, RUN - 1 - left).alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _copies(weight: str) -> Column:
    return F.ceil(F.col(weight) / RECORDS_PER_COPY).cast("int")


def _store(nodes: DataFrame, path: str, first_step: int, above: int | None) -> DataFrame:
    """Write the trees over ``nodes`` and return their roots, which link to step ``above``.

    Each pass takes blocks of neighbouring nodes ``LEVELS`` levels up and
    stores them with the way there.
    """
    spark, step, roots = nodes.sparkSession, first_step, []
    alone = F.col("total") <= BLOCK
    while True:
        blocks = nodes.groupBy("tree", "total", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("pos", "row", "digest", "weight", "about"))).alias("members"),
            F.sum("weight").alias("weight"),
            F.min("row").alias("first"),
        )
        blocks = blocks.withColumn("levels", _levels(F.col("members.digest"), alone))
        up = F.when(~alone, F.lit(step + 1)).otherwise(F.lit(above).cast("int"))
        top = F.struct(
            "tree",
            F.col("block").alias("pos"),
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("first").alias("row"),
            F.element_at(F.element_at("levels", -1), 1).alias("digest"),
            "weight",
            alone.alias("is_root"),
        )
        ways = F.transform("members", lambda m, i: F.struct(m.alias("member"), _siblings(F.col("levels"), i).alias("steps")))
        rows = blocks.select(
            F.when(up.isNotNull(), F.struct(up.alias("step"), F.col("first").alias("row"))).alias("parent"),
            _copies("weight").alias("copies"),
            top.alias("top"),
            F.inline(ways),
        )
        is_first = F.col("member.row") == F.col("top.row")  # one row of each block carries its top
        rows = rows.select("member.*", "steps", "parent", "copies", F.when(is_first, F.col("top")).alias("top"))
        rows.write.parquet(f"{path}/step={step}")
        tops = spark.read.schema(rows.schema).parquet(f"{path}/step={step}").filter("top IS NOT NULL").select("top.*")
        roots.append(tops.filter("is_root").select("tree", "row", "digest", "weight"))
        nodes = tops.filter("NOT is_root").withColumn("about", F.lit(None).cast("string"))
        if nodes.isEmpty():
            return functools.reduce(DataFrame.union, roots)
        step += 1


def build_tree(records: DataFrame, path: str, digest_col: str = "digest", group_col: str = "source", order_col: str = "doc_id") -> None:
    """Store the tree over ``records`` in the new folder ``path``.

    Leaves are the digests in ``digest_col``.  Groups stand in the order of
    ``group_col`` (null first, then by UTF-8 bytes) and their records in that
    of ``order_col`` (null first), equal ones by digest.  All columns of
    ``records`` are stored with their leaves, so keep texts out of them.
    """
    ensure_checkpoint_dir(records.sparkSession)
    leaves = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(order_col).alias("place"),
        F.col(digest_col).alias("digest"),
        F.monotonically_increasing_id().alias("tie"),
        F.lit(1).cast("bigint").alias("weight"),
        F.struct(*records.columns).alias("about"),
    )
    leaves = _in_order(leaves.checkpoint()).withColumnRenamed("at", "row")
    subroots = _store(leaves, path, 0, TOP)
    none = F.lit(None).cast("string").alias("about")
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "row", "digest", "weight", F.col("row").alias("tie"), none)
    _store(_in_order(subroots), path, TOP, None)


def climb(spark: SparkSession, path: str, digest_col: str = "digest") -> DataFrame:
    """The way of every record from its leaf to the root of the tree in ``path``.

    Returns the columns stored with the record, and: ``subroot`` of its group
    and ``root`` as stored; ``siblings``, the digests (32 bytes each) beside
    its way, from the leaf to the root and from left to right;
    ``folded_root``, which follows from ``digest_col`` and the siblings; and
    ``verified``, whether that equals the root.
    """
    ensure_checkpoint_dir(spark)
    way = "row bigint, digest string, weight bigint, steps array<struct<before binary, after binary>>"
    link = "parent struct<step int, row bigint>, copies int, top struct<digest string, is_root boolean>, step int"
    nodes = spark.read.schema(f"{way}, {link}").parquet(path).filter("step > 0")
    root = nodes.filter(f"step >= {TOP} AND top.is_root").select("top.digest").first()
    copy = F.explode(F.sequence(F.lit(0), _copies("weight") - 1)).alias("copy")
    nodes = nodes.select(F.struct("step", "row").alias("node"), "digest", "steps", "parent", "copies", copy)
    leaves = spark.read.parquet(f"{path}/step=0").withColumn("folded", F.col("about")[digest_col])
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        found = spark.sql(CLIMB_SQL, leaves=leaves, nodes=nodes).checkpoint()
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    root = F.lit(root.digest if root else None).cast("string")
    return found.select("about.*", "subroot", root.alias("root"), "siblings", F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))


def check_copy(
    docs: DataFrame,
    path: str,
    fields: list[str],
    received: dict[str, str],
    group_col: str = "source",
    order_col: str = "doc_id",
) -> DataFrame:
    """Build the manifest of ``docs`` in ``path`` and prove for every row whether its copy is unchanged.

    A row's digest covers ``fields``.  ``received`` names, for the fields that
    came back from elsewhere, the columns that hold them.  Returns
    ``order_col``, ``leaf`` (digest of the original) and what ``climb`` adds
    for the received version.  Null and empty values differ; repeated rows get
    a leaf each; other columns are not read.
    """
    leaf = record_digest(*(F.col(c) for c in fields))
    copy = record_digest(*(F.col(received.get(c, c)) for c in fields))
    build_tree(docs.select(group_col, order_col, leaf.alias("leaf"), copy.alias("copy")), path, "leaf", group_col, order_col)
    return climb(docs.sparkSession, path, "copy").drop("copy", group_col)
