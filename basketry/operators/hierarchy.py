"""Category tree: expansion from the roots, ancestors, unreachable nodes, roll-ups.

The tree is a table of parent pointers.  Instead of walking it one level per
join (as many joins as the tree is deep), every node resolves its ancestry
by pointer doubling: in each round a node jumps to its current target's
target and prepends the target's known ancestor segment to its own, so a
chain of length d is resolved in about log2(d) + 1 rounds, each one
distributed join.

A node ends in one of three states:

* ``reached``  its walk ended at a root (a row with a NULL parent);
* ``orphan``   its walk ended at a parent id no row has;
* ``cycle``    its walk came back to a node it had visited.

Only reports that return ancestors carry them along (``resolve_ancestry``).
The others double bare pointers: ``reachability`` finds each node's state and
level, ``subtree_totals`` sums over everything below a node.  Both need memory
in proportion to the nodes, however deep the tree or long a cycle is.

Each round writes only the nodes still open (finished ones are kept as
they were), which keeps the lineage flat and the per-round writes shrinking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import MONEY, fold, line_total
from basketry.operators.revenue import distinct_lines
from basketry.sources.storage import saved

REACHED, ORPHAN, CYCLE, OPEN = "reached", "orphan", "cycle", "open"
#: Rounds after which the nodes still open are checked for long cycles, whose
#: ancestors would otherwise pile up.  No tree of fewer levels than 2^6 gets there.
ROUNDS_BEFORE_CYCLE_CHECK = 6


def reachability(nodes: DataFrame) -> DataFrame:
    """``category_id``, ``parent_category_id``, ``status`` and ``level`` (of reached nodes) per node.

    In round r every node jumps 2^r levels up.  A walk that ends does so in
    some round; once a round ends no walk, the ones left run in circles.
    """
    base = nodes.select("category_id", "parent_category_id")
    known = base.select(F.col("category_id").alias("known_id"))
    level = lambda n: F.lit(n).cast("bigint").alias("level")
    roots = base.filter("parent_category_id IS NULL")
    children = base.filter("parent_category_id IS NOT NULL").join(
        known, F.col("parent_category_id") == F.col("known_id"), "left"
    )
    status = F.when(F.col("known_id").isNull(), ORPHAN).otherwise(OPEN).alias("status")
    state = saved(children.select(*base.columns, status, level(1), F.col("parent_category_id").alias("ptr")))
    done = [
        roots.select(*base.columns, F.lit(REACHED).alias("status"), level(0), F.lit(None).cast("bigint").alias("ptr")),
        state.filter(F.col("status") != OPEN),
    ]
    walking = state.filter(F.col("status") == OPEN)
    n_walking = walking.count()
    while n_walking:
        everyone = reduce(DataFrame.unionByName, [*done, walking])
        target = everyone.select(*[F.col(c).alias(f"t_{c}") for c in ("category_id", "status", "level", "ptr")])
        joined = walking.join(target, F.col("ptr") == F.col("t_category_id")).select(
            *base.columns,
            F.col("t_status").alias("status"),
            (F.col("level") + F.col("t_level")).alias("level"),
            F.col("t_ptr").alias("ptr"),
        )
        advanced = saved(joined)
        walking, before = advanced.filter(F.col("status") == OPEN), n_walking
        n_walking = walking.count()
        if n_walking == before:
            walking = walking.withColumn("status", F.lit(CYCLE))
            done.append(walking)
            break
        done.append(advanced.filter(F.col("status") != OPEN))
    return reduce(DataFrame.unionByName, done).select(
        "category_id", "parent_category_id", "status", F.when(F.col("status") == REACHED, F.col("level")).alias("level")
    )


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``category_id`` and ``total``: ``amount`` summed over the node and everything below it.

    ``tree`` has ``category_id, parent_category_id, amount`` and no cycles.
    After round r a node's total covers 2^r levels.  The next 2^r levels are
    the totals of the nodes 2^r below it, which point to it by then.
    """
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)")
    state = saved(
        tree.select("category_id", F.col("parent_category_id").alias("ptr"), amount(F.col("amount")).alias("total"))
    )
    while not (open_rows := state.filter("ptr IS NOT NULL")).isEmpty():
        below = open_rows.groupBy(F.col("ptr").alias("category_id")).agg(F.sum("total").alias("below"))
        up = state.select(F.col("category_id").alias("ptr"), F.col("ptr").alias("up"))
        jumps = open_rows.select("category_id", "ptr").join(up, "ptr").select("category_id", "up")
        joined = state.join(below, "category_id", "left").join(jumps, "category_id", "left")
        total = amount(F.col("total") + amount(F.col("below")))
        state = saved(joined.select("category_id", F.col("up").alias("ptr"), total.alias("total")))
    return state.select("category_id", "total")


def resolve_ancestry(nodes: DataFrame) -> DataFrame:
    """Per node: ``status`` and, when reached, the ancestors root first.

    Returns ``category_id, name, description, parent_category_id, status,
    anc_ids, anc_names`` where ``anc_ids``/``anc_names`` list the ancestors
    from the root down to the parent (empty for a root).
    """
    base = nodes.select("category_id", "name", "description", "parent_category_id")
    parents = base.select(
        F.col("category_id").alias("p_id"),
        F.col("name").alias("p_name"),
        F.col("parent_category_id").alias("p_parent"),
    )
    first = base.join(parents, F.col("parent_category_id") == F.col("p_id"), "left")
    is_root = F.col("parent_category_id").isNull()
    status = (
        F.when(is_root, F.lit(REACHED))
        .when(F.col("p_id").isNull(), F.lit(ORPHAN))
        .when(F.col("p_parent").isNull(), F.lit(REACHED))
        .when(F.col("p_id") == F.col("category_id"), F.lit(CYCLE))
        .otherwise(F.lit(OPEN))
    )
    empty_ids = F.array().cast("array<bigint>")
    empty_names = F.array().cast("array<string>")
    start = first.select(
        "category_id",
        "name",
        "description",
        "parent_category_id",
        status.alias("status"),
        F.when(is_root, F.lit(None).cast("bigint")).otherwise(F.col("p_id")).alias("ptr"),
        F.when(is_root | F.col("p_id").isNull(), empty_ids)
        .otherwise(F.array(F.col("p_id")))
        .alias("anc_ids"),
        F.when(is_root | F.col("p_id").isNull(), empty_names)
        .otherwise(F.array(F.col("p_name")))
        .alias("anc_names"),
    )
    state = saved(start)

    # Finished nodes never change again: they are kept in written parts
    # and only the open nodes are rewritten each round.
    done_parts = [state.filter(F.col("status") != OPEN)]
    open_rows = state.filter(F.col("status") == OPEN)
    rounds = 0
    while not open_rows.isEmpty():  # a short cycle ends once an id repeats
        rounds += 1
        if rounds == ROUNDS_BEFORE_CYCLE_CHECK:
            cyclic = reachability(base).filter(F.col("status") == CYCLE).select("category_id")
            done_parts.append(
                open_rows.join(cyclic, "category_id", "left_semi").withColumn("status", F.lit(CYCLE))
            )
            open_rows = saved(open_rows.join(cyclic, "category_id", "left_anti"))
            continue
        everyone = reduce(DataFrame.unionByName, done_parts + [open_rows])
        target = everyone.select(
            F.col("category_id").alias("t_id"),
            F.col("status").alias("t_status"),
            F.col("ptr").alias("t_ptr"),
            F.col("anc_ids").alias("t_ids"),
            F.col("anc_names").alias("t_names"),
        )
        # Every open node's target exists: a missing parent is an orphan
        # from the start, and a target's own target exists by the same rule.
        joined = open_rows.join(target, F.col("ptr") == F.col("t_id"))
        merged_ids = F.concat("t_ids", "anc_ids")
        repeated = F.size(F.array_distinct(merged_ids)) < F.size(merged_ids)
        loops = repeated | F.array_contains(merged_ids, F.col("category_id"))
        new_status = (
            F.when(F.col("t_status") == ORPHAN, F.lit(ORPHAN))
            .when(F.col("t_status") == CYCLE, F.lit(CYCLE))
            .when(loops, F.lit(CYCLE))
            .when(F.col("t_status") == REACHED, F.lit(REACHED))
            .otherwise(F.lit(OPEN))
        )
        stepped = joined.select(
            "category_id",
            "name",
            "description",
            "parent_category_id",
            new_status.alias("status"),
            F.col("t_ptr").alias("ptr"),
            merged_ids.alias("anc_ids"),
            F.concat("t_names", "anc_names").alias("anc_names"),
        )
        advanced = saved(stepped)
        done_parts.append(advanced.filter(F.col("status") != OPEN))
        open_rows = advanced.filter(F.col("status") == OPEN)
    state = reduce(DataFrame.unionByName, done_parts)
    return state.select(
        "category_id",
        "name",
        "description",
        "parent_category_id",
        "status",
        F.when(F.col("status") == REACHED, F.col("anc_ids")).alias("anc_ids"),
        F.when(F.col("status") == REACHED, F.col("anc_names")).alias("anc_names"),
    )


def category_hierarchy(nodes: DataFrame, sep: str = " > ") -> DataFrame:
    """Every node reachable from a root, with its level and path of names.

    Sorted by path ignoring case and accents, then by id.
    """
    reached = resolve_ancestry(nodes).filter(F.col("status") == REACHED)
    path = F.array_join(F.concat("anc_names", F.array("name")), sep)
    return (
        reached.select(
            "category_id",
            "name",
            "description",
            "parent_category_id",
            F.size("anc_ids").cast("int").alias("level"),
            path.alias("path"),
        )
        .orderBy(fold("path"), "category_id")
    )


def category_ancestors(nodes: DataFrame) -> DataFrame:
    """Per reachable node: its root, depth and ancestor ids root first."""
    reached = resolve_ancestry(nodes).filter(F.col("status") == REACHED)
    return reached.select(
        "category_id",
        F.coalesce(F.try_element_at("anc_ids", F.lit(1)), F.col("category_id")).alias("root_id"),
        F.size("anc_ids").cast("int").alias("depth"),
        F.col("anc_ids").alias("ancestor_ids"),
    )


def unreachable_categories(nodes: DataFrame) -> DataFrame:
    """Nodes no root reaches, with the reason: ``orphan`` or ``cycle``."""
    return (
        reachability(nodes)
        .filter(F.col("status") != REACHED)
        .select("category_id", F.col("status").alias("reason"))
    )


def category_revenue_rollup(
    nodes: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Line revenue per reachable node, own and over its whole subtree.

    Revenue is summed per category first; the tree then needs one row per
    node (``subtree_totals``).
    """
    reached = reachability(nodes).filter(F.col("status") == REACHED)
    per_product = (
        distinct_lines(lines.select("order_detail_id", "product_id", "quantity", "unit_price"))
        .groupBy("product_id")
        .agg(F.sum(line_total()).alias("revenue"))
    )
    own = (
        products.filter(F.col("category_id").isNotNull())
        .select("product_id", "category_id")
        .join(per_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("own"))
    )
    with_own = reached.join(own, "category_id", "left").withColumnRenamed("own", "amount")
    with_own = saved(with_own)
    return with_own.join(subtree_totals(with_own), "category_id").select(
        "category_id",
        F.col("level").cast("int"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("own_revenue"),
        F.col("total").cast(MONEY).alias("subtree_revenue"),
    )


# Expected results as DuckDB SQL: the same expansion as a recursive query.
CATEGORY_HIERARCHY_SQL = """
WITH RECURSIVE t AS (
  SELECT category_id, name, description, parent_category_id, 0 AS level,
         CAST(name AS VARCHAR) AS path
  FROM category_nodes WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, c.name, c.description, c.parent_category_id, t.level + 1,
         t.path || ' > ' || c.name
  FROM category_nodes c JOIN t ON c.parent_category_id = t.category_id)
SELECT category_id, name, description, parent_category_id, CAST(level AS INTEGER) AS level, path
FROM t
"""

CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE t AS (
  SELECT category_id, category_id AS root_id, 0 AS depth, CAST([] AS BIGINT[]) AS ancestor_ids
  FROM category_nodes WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, t.root_id, t.depth + 1, list_append(t.ancestor_ids, t.category_id)
  FROM category_nodes c JOIN t ON c.parent_category_id = t.category_id)
SELECT category_id, root_id, CAST(depth AS INTEGER) AS depth, ancestor_ids FROM t
"""

CATEGORY_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE t AS (
  SELECT category_id, 0 AS level, [category_id] AS chain
  FROM category_nodes WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, t.level + 1, list_append(t.chain, c.category_id)
  FROM category_nodes c JOIN t ON c.parent_category_id = t.category_id),
own AS (
  SELECT p.category_id, SUM(l.quantity * l.unit_price) AS own
  FROM (SELECT DISTINCT * FROM order_details) l JOIN shop_products p USING (product_id)
  WHERE p.category_id IS NOT NULL GROUP BY p.category_id),
spread AS (SELECT unnest(t.chain) AS category_id, own.own
           FROM t JOIN own USING (category_id)),
sub AS (SELECT category_id, SUM(own) AS subtree FROM spread GROUP BY category_id)
SELECT t.category_id, CAST(t.level AS INTEGER) AS level,
       CAST(COALESCE(own.own, 0) AS DECIMAL(18,2)) AS own_revenue,
       CAST(COALESCE(sub.subtree, 0) AS DECIMAL(18,2)) AS subtree_revenue
FROM t LEFT JOIN own USING (category_id) LEFT JOIN sub USING (category_id)
"""

UNREACHABLE_CATEGORIES_SQL = """
WITH RECURSIVE up AS (
  SELECT category_id AS start, parent_category_id AS cur, [category_id] AS seen
  FROM category_nodes
  UNION ALL
  SELECT up.start, n.parent_category_id, list_append(up.seen, n.category_id)
  FROM up JOIN category_nodes n ON n.category_id = up.cur
  WHERE NOT list_contains(up.seen, n.category_id)),
last AS (SELECT start, cur, row_number() OVER (PARTITION BY start ORDER BY len(seen) DESC) AS rn
         FROM up)
SELECT start AS category_id,
       CASE WHEN cur IN (SELECT category_id FROM category_nodes) THEN 'cycle' ELSE 'orphan' END
         AS reason
FROM last WHERE rn = 1 AND cur IS NOT NULL
"""
