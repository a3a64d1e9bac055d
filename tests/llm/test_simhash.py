"""Fingerprints equal the plain definition; groups equal comparing all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from basketry.llm import simhash
from basketry.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, linked):
    """Smallest member of each value's group, by merging all linked pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint():
    for text in [None, "", " \n", "One", "one TWO", "É a É a É a É a", "a b c d e f " * 40, "x\x1cy z\x0bq", " nbsp here now"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_links_equal_all_pairs(spark):
    draw = random.Random(3)
    signed = lambda v: v - (v >> 63 << 64)
    values = {draw.getrandbits(64) for _ in range(10)}
    for base in list(values):  # sparse neighbours, chains, and one crowd around a single value
        for _ in range(60 if base == min(values) else 4):
            values.add(base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    values |= {0, 1 << 63, 3 << 62, 7 << 61, (1 << 64) - 1}
    values = [signed(v) for v in values]
    rows = spark.createDataFrame([(v,) for v in values], "bits long").repartition(4)
    got = {v: v for v in values}
    got |= {r.node: r.component for r in connected_components(simhash.fingerprint_links(rows)).collect()}
    want = groups_of(values, lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 2)
    assert got == want


def test_index_is_never_broadcast(spark):
    # 64 entries per value: the index is far larger than the values that size estimates go by.
    rows = spark.createDataFrame([(v,) for v in range(100)], "bits long").repartition(4).checkpoint()
    plan = simhash.shared_entries(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_documents(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    texts = [None, "", "Hello big world", "hello  BIG world", long, long + " more", long, "other words entirely", "short", "short"]
    docs = spark.createDataFrame([(10 * (i // 9) + i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    want = groups_of(list(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 2)
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(docs.filter(F.lit(False))).count() == 0


def test_long_chain_of_edges(spark):
    draw = random.Random(1)
    names = draw.sample(range(10_000), 300)
    edges = [(a, b) for a, b in zip(names, names[1:])] + [(20_000, 20_001), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: min(names) for n in names} | {20_000: 20_000, 20_001: 20_000}


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d", 1), (2, "A b c d", 2), (2, "A b c d", 2), (3, "something else here", 3), (3, "something else here", 3), (None, "a b c d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same_text int")
    got = sorted(((r.doc_id, r.same_text) for r in simhash.keep_one_of_each(docs).collect()), key=str)
    assert got == [(1, 1), (3, 3), (None, 4)]
