"""Round-based jobs against plain sequential versions on random inputs."""

from __future__ import annotations

import random

import pytest

from basketry.operators import hierarchy
from basketry.sources.feeds import first_wins
from basketry.sources.tables import CATEGORY_NODES


def sequential_first_wins(rows):
    taken_ids, taken_emails, accepted = set(), set(), set()
    for stmt_id, cid, email in sorted(rows):
        if cid in taken_ids or email in taken_emails:
            continue
        accepted.add(stmt_id)
        taken_ids.add(cid)
        taken_emails.add(email)
    return accepted


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_wins_equals_reading_line_by_line(spark, seed):
    rng = random.Random(seed)
    # Few ids and emails, so lines collide often and in chains.
    rows = [(i, rng.randint(1, 12), f"e{rng.randint(1, 12)}") for i in range(1, 80)]
    df = spark.createDataFrame(rows, "stmt_id bigint, customer_id bigint, email string")
    got = {r.stmt_id for r in first_wins(df, ["customer_id", "email"]).filter("accepted").collect()}
    assert got == sequential_first_wins(rows)


def walk(parent, node):
    """Follow parent pointers one step at a time: (status, ancestors root first)."""
    seen, path, current = {node}, [], node
    while True:
        p = parent[current]
        if p is None:
            return "reached", list(reversed(path))
        if p not in parent:
            return "orphan", None
        if p in seen:
            return "cycle", None
        seen.add(p)
        path.append(p)
        current = p


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_pointer_doubling_equals_walking_up(spark, seed):
    rng = random.Random(seed)
    n = 300
    parent = {}
    for node in range(1, n + 1):
        roll = rng.random()
        if roll < 0.03 or node == 1:
            parent[node] = None
        elif roll < 0.06:
            parent[node] = n + 1000 + node  # a parent id no row has
        elif roll < 0.10:
            parent[node] = rng.randint(1, n)  # may close a cycle
        else:
            parent[node] = rng.randint(max(1, node - 5), node - 1)  # deep chains
    rows = [(node, f"n{node % 17}", None, p) for node, p in parent.items()]
    nodes = spark.createDataFrame(rows, CATEGORY_NODES)
    resolved = {r.category_id: r for r in hierarchy.resolve_ancestry(nodes).collect()}
    depths = [len(walk(parent, node)[1] or []) for node in parent]
    assert max(depths) > 20
    for node in parent:
        status, ancestors = walk(parent, node)
        assert resolved[node].status == status
        if status == "reached":
            assert list(resolved[node].anc_ids) == ancestors


@pytest.mark.parametrize("seed", [7, 8])
def test_subtree_totals_and_levels_equal_walking_up(spark, seed):
    rng = random.Random(seed)
    parent = {i: rng.choice([None, -1, rng.randint(max(1, i - 3), i)]) if i % 40 == 0 else max(1, i - rng.randint(1, 3)) for i in range(2, 250)}
    parent[1] = None
    parent |= {1000 + i: 1000 + (i + 1) % 70 for i in range(70)}  # a long cycle with a tail
    parent |= {2000 + i: 1999 + i for i in range(1, 100)} | {2000: 1000}
    nodes = spark.createDataFrame(list(parent.items()), "category_id bigint, parent_category_id bigint")
    found = {r.category_id: r for r in hierarchy.reachability(nodes).collect()}
    totals = dict.fromkeys(parent, 0)
    for node in parent:
        status, ancestors = walk(parent, node)
        assert (found[node].status, found[node].level) == (status, None if ancestors is None else len(ancestors))
        for above in [*(ancestors or []), node]:
            totals[above] += node
    tree = hierarchy.reachability(nodes).filter("status = 'reached'").selectExpr("*", "category_id AS amount")
    assert {r.category_id: int(r.total) for r in hierarchy.subtree_totals(tree).collect()} == {
        node: total for node, total in totals.items() if found[node].status == "reached"
    }


def test_long_cycle_beside_a_deep_chain(spark):
    parent = {i: i - 1 or None for i in range(1, 151)} | {10_000 + i: 10_000 + (i + 1) % 3000 for i in range(3000)}
    rows = [(i, f"n{i}", None, up) for i, up in parent.items()]
    found = hierarchy.category_ancestors(spark.createDataFrame(rows, CATEGORY_NODES)).collect()
    assert {r.category_id: r.ancestor_ids for r in found} == {i: list(range(1, i)) for i in range(1, 151)}
