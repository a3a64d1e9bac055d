"""The search finds what a plain scan over all windows finds."""

from __future__ import annotations

import random
import re

from basketry.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def plain(docs, items, window):
    out = []
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        hit, ids = set(), set()
        for item_id, item in items:
            own = WORD.findall(lower(item))
            for i in range(max(1, len(own) - window + 1) if own else 0):
                part = own[i : i + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        ids.add(item_id)
        out.append((doc_id, len(words), len(hit), sorted(i for i in ids if i is not None)))
    return sorted(out, key=str)


def found(spark, docs, items, window=10):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.find_benchmark(d, b, window).collect()
    assert all(sum(b - a for a, b in r.hit_spans) == r.n_hit for r in rows)
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows), key=str)


def test_equals_plain_scan(spark):
    draw = random.Random(5)
    vocabulary = ["a", "B", "the", "Über", "x1", "longerword", "and", "漢字"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 9, 10, 14, 40]))) for i in range(12)] + [(99, None), (98, ""), (None, text(12))]
    docs = [(i, text(60)) for i in range(30)]
    docs += [(100 + i, text(20) + item + text(5)) for i, (_, item) in enumerate(items) if item]
    docs += [(7, None), (8, ""), (9, "?!"), (10, items[5][1]), (10, items[5][1]), (11, text(3000) + items[4][1])]
    assert found(spark, docs, items) == plain(docs, items, 10)
    longer = [x for x in items if len(WORD.findall(x[1] or "")) > 9]
    assert found(spark, docs, longer) == plain(docs, longer, 10)


def test_several_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BLOCK_CHARS", 30)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(6)]
    docs = [(i, "start " + items[i][1] + " end") for i in range(6)] + [(6, "clean text")]
    assert found(spark, docs, items) == plain(docs, items, 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_clean_rows_stay_as_they_are(spark):
    item = " ".join(f"word{i}" for i in range(12))
    rows = [(1, "x " + item, "a"), (None, item, "b"), (None, None, "c"), (2, item[:40], None), (2, item[:40], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = [tuple(r) for r in decontaminate.drop_contaminated(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(rows[2:], key=str)
