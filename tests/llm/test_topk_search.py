"""Search equals scoring every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from basketry.llm import topk_search
from basketry.llm.decontaminate import words_of


def test_wand_equals_full_scoring():
    draw = random.Random(8)
    for _ in range(300):
        n = draw.choice([5, 300, 2000])
        lists = []
        for _ in range(draw.randint(1, 6)):
            docs = sorted(draw.sample(range(n), draw.randint(1, n // draw.choice([1, 2, 5]))))
            lists.append((np.array(docs), np.array([draw.choice([0.25, 0.5, draw.random() * 3]) for _ in docs])))
        totals = Counter()
        for docs, scores in lists:
            for d, s in zip(docs.tolist(), scores.tolist()):
                totals[d] += s
        want = sorted(totals.items(), key=lambda x: (-round(x[1], 9), x[0]))[:7]
        got = topk_search.best_in_shard([topk_search.with_bounds(d, s, n) for d, s in lists], 7, n)
        got = sorted(got, key=lambda x: (-round(x[1], 9), x[0]))
        assert [(d, round(s, 9)) for d, s in got] == [(d, round(s, 9)) for d, s in want]


def test_long_queries_score_few_documents_exactly(monkeypatch):
    draw = np.random.default_rng(3)
    n_docs, n_words = 3000, 400
    held = draw.random((n_words, n_docs)) < (0.9 / np.arange(1, n_words + 1) ** 0.6)[:, None]
    words, docs = np.nonzero(held)
    counts = draw.integers(1, 9, len(docs)).astype(np.uint32)
    names = pa.array([b"w%d" % i for i in range(n_words)], pa.binary())
    sizes, lengths = held.sum(axis=1).astype(np.uint32), np.bincount(docs, counts, n_docs).astype(np.uint32)
    postings = topk_search.pack([pa.array(range(n_docs)), lengths, sizes, docs.astype(np.uint32), counts])
    shard = topk_search.Shard(topk_search.pack([names, sizes]), postings, float(lengths.mean()))
    scored = []
    exact = shard.exact
    monkeypatch.setattr(shard, "exact", lambda docs, *query: scored.append(len(docs)) or exact(docs, *query))
    idf = draw.random(n_words) + 0.1
    asked = [draw.choice(n_words, 180, replace=False).tolist() for _ in range(30)]
    best = [[] for _ in asked]
    shard.improve(pa.array([[{"word": b"w%d" % i, "idf": idf[i]} for i in query] for query in asked], pa.list_(pa.struct({"word": pa.binary(), "idf": pa.float64()}))), best, 10)
    scores = np.zeros(held.shape)
    scores[words, docs] = counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths[docs] / lengths.mean()))
    for query, hits in zip(asked, best):
        totals = np.round(idf[query] @ scores[query], 9)
        want = np.lexsort((np.arange(n_docs), -totals))[:10]
        assert [doc for _, doc in hits] == want.tolist()
        np.testing.assert_allclose([score for score, _ in hits], totals[want], atol=2e-9)
    assert len(scored) == 30 and max(scored) < 20


def test_search_equals_plain_bm25(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_CHARS", 3000)
    monkeypatch.setattr(topk_search, "TEXTS_AT_ONCE", 20)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 5)
    draw = random.Random(9)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randint(1, 80))) for _ in range(400)]
    texts[3:6] = [None, "", "w1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    queries = docs.filter("doc_id % 20 = 0")
    queries = queries.union(queries.filter("doc_id < 100"))  # some come twice
    index = topk_search.build_index(docs).checkpoint()
    assert index.count() > 3
    words = [Counter(words_of(t)) for t in texts]
    n, total = len(texts), sum(sum(w.values()) for w in words)
    frequency = Counter(w for ws in words for w in ws)
    want = {}
    assert max(len(words[query]) for query in range(0, n, 20)) > 30
    for query in (q for q in range(0, n, 20) if words[q]):
        idf = {w: math.log(1 + (n - frequency[w] + 0.5) / (frequency[w] + 0.5)) for w in words[query]}
        scores = []
        for i, own in enumerate(words):
            norm = 1.2 * (0.25 + 0.75 * sum(own.values()) / (total / n))
            score = sum(v * own[w] * 2.2 / (own[w] + norm) for w, v in idf.items() if w in own)
            if score:
                scores.append((-round(score, 9), i))
        want[query] = sorted(scores)[:10]
    got = {}
    for r in topk_search.similar_documents(docs, queries).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((-round(r.score, 9), r.doc_id))
    assert got == want
    assert topk_search.similar_documents(docs.filter("false"), queries).count() == 0
