"""Roots, proofs and verdicts equal those of a tree built record by record."""

from __future__ import annotations

import hashlib

import pytest

from basketry.llm import merkle

FIELDS = ["doc_id", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root over ``nodes`` and, per node, the digests left and right of its way on each level."""
    at, ways = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            begin = i - i % 3
            way.append((nodes[begin:i], nodes[i + 1 : begin + 3]))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_check(rows):
    groups = {}
    for doc_id, source, text, received in rows:
        key = (source is not None, (source or "").encode())
        groups.setdefault(key, []).append(((doc_id is not None, doc_id or 0), leaf(doc_id, text), doc_id, leaf(doc_id, received)))
    members = [sorted(groups[k], key=lambda r: r[:2]) for k in sorted(groups)]
    trees = [plain_tree([r[1] for r in own]) for own in members]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    for own, (subroot, ways), above in zip(members, trees, upper):
        for (_, original, doc_id, folded), way in zip(own, ways):
            siblings = ""
            for left, right in way + above:
                folded = digest(*left, folded, *right)
                siblings += "".join(left + right)
            yield doc_id, original, subroot, root, siblings, folded, folded == root


def rows_of(found):
    return sorted(
        ((r.doc_id, r.leaf, r.subroot, r.root, r.siblings.hex(), r.folded_root, r.verified) for r in found.collect()), key=str
    )


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_plain_tree(spark, scratch_dir, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    monkeypatch.setattr(merkle, "RECORDS_PER_COPY", 7)
    sizes = {None: 2, "": 1, "é": 3, "big": 95, "z": 10, "Z": 9, "a/b": 4, "=": 1}
    rows = [(i, source, f"text {i % 7}\n", f"text {i % 7}") for source, n in sizes.items() for i in range(n)]
    rows += [(i, "same", None, None) for i in (None, None, 5, 5)] + [(i, "z", "", None) for i in (3, 4)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, other string, leaf string")
    found = merkle.check_copy(docs.repartition(5), f"{scratch_dir}/tree", FIELDS, received={"text": "other"})
    assert rows_of(found) == sorted(plain_check(rows), key=str)


def test_one_and_no_record(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "s", "t")], "doc_id long, source string, text string")
    (one,) = merkle.check_copy(docs, f"{scratch_dir}/one", FIELDS, received={}).collect()
    assert one.verified and one.root == one.leaf == leaf(1, "t") and one.siblings == b""
    assert merkle.check_copy(docs.limit(0), f"{scratch_dir}/none", FIELDS, received={}).collect() == []
