"""Exact top-k search with BM25 over shards of an inverted index.

Every task indexes the documents it reads as one shard.  Document frequencies
and the mean length are summed over all shards, so a document scores the same
wherever it lies and the best of all shards are the best overall.

Within a shard, block-max pruning finds the best documents without scoring all
exactly.  One matrix product weighs the words that many documents have for a
batch of queries, and the few postings of rarer words are added.  This comes so
close to the scores that blocks of documents whose highest value cannot reach
the k-th best so far are ruled out.  What is left is scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.blobs import pack, unpack
from basketry.llm.decontaminate import words_of

K1, B = 1.2, 0.75
BLOCK = 64  # postings that share an upper bound
SHARD_CHARS = 32_000_000
TEXTS_AT_ONCE = 200  # texts cut into words at a time
QUERY_BLOCK = 20_000  # queries that a task holds at a time
LANES = 16  # tasks that share the shards for one block of queries
FREQUENT = 32  # words that one document in so many has are weighed by a matrix product
CELLS = 4_000_000  # documents times queries weighed at a time


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard: ``shard``, ``n_docs``, ``n_words``, ``words`` and ``postings`` (packed).

    Words are runs of letters and digits, ASCII letters in lower case.  Null
    and empty texts are documents without words; repeated rows are documents
    of their own.
    """

    def shard_row(shard: int, ids: list, lengths: list, coded: list) -> pa.RecordBatch:
        chunks = pa.chunked_array(coded).unify_dictionaries().chunks
        words, lengths = chunks[-1].dictionary, np.array(lengths, np.uint32)
        code = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in chunks]).astype(np.int64)
        code = code * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
        code, counts = np.unique(code, return_counts=True)
        sizes = np.bincount(code // len(lengths), minlength=len(words)).astype(np.uint32)
        postings = pack([pa.concat_arrays(ids), lengths, sizes, (code % len(lengths)).astype(np.uint32), counts.astype(np.uint32)])
        return pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.array([len(lengths)]), pa.array([int(lengths.sum())]), pa.array([pack([words, sizes])], pa.binary()), pa.array([postings], pa.binary())],
            names=["shard", "n_docs", "n_words", "words", "postings"],
        )

    def index(batches):
        shard, ids, lengths, coded, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):  # words are kept as numbers, not as objects
                part = batch.slice(begin, TEXTS_AT_ONCE)
                texts = [words_of(t.as_py()) for t in part.column(1)]
                ids.append(part.column(0))
                lengths += map(len, texts)
                coded.append(pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode())
                size += part.column(1).nbytes
                if size >= SHARD_CHARS:
                    yield shard_row(shard, ids, lengths, coded)
                    shard, ids, lengths, coded, size = shard + 1, [], [], [], 0
        if ids:
            yield shard_row(shard, ids, lengths, coded)
        pa.default_memory_pool().release_unused()

    return docs.select(id_col, text_col).mapInArrow(index, "shard long, n_docs long, n_words long, words binary, postings binary")


def document_frequencies(index: DataFrame) -> DataFrame:
    """``word`` and the number of documents that have it, over all shards."""

    def counts(batches):
        for batch in batches:
            for blob in batch.column(0):
                words, sizes = unpack(blob.as_py())
                for i in range(0, len(words), 50_000):
                    part = pa.array(sizes[i : i + 50_000].astype(np.int64))
                    yield pa.RecordBatch.from_arrays([words.slice(i, 50_000), part], names=["word", "n"])

    return index.select("words").mapInArrow(counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def telling_words(queries: DataFrame, frequencies: DataFrame, n_docs: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text as a query of all its distinct words that documents have, with how telling each is (``idf``)."""

    def split(batches):
        for batch in batches:
            for query, text in zip(batch.column(0), batch.column(1)):
                words = list(set(words_of(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array([query.as_py()] * len(words), batch.schema.field(0).type), pa.array(words, pa.binary())], names=["query", "word"])

    schema = T.StructType([T.StructField("query", queries.schema[id_col].dataType), T.StructField("word", T.BinaryType())])
    terms = queries.select(id_col, text_col).mapInArrow(split, schema).join(frequencies, "word")
    return terms.select("query", "word", F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))


def with_bounds(docs: np.ndarray, scores: np.ndarray, n_docs: int) -> tuple:
    """Postings (documents and their scores) with the block of each, and each block's highest score."""
    blocks = docs // BLOCK
    tops = np.zeros(-(-n_docs // BLOCK))
    np.maximum.at(tops, blocks, scores)
    return docs, scores, blocks, tops


def best_in_shard(lists: list[tuple], k: int, n_docs: int, floor: float = 0.0) -> list[tuple[int, float]]:
    """Block-max pruning: the ``k`` best documents and scores over postings ``with_bounds``.

    A block can score no more than the sum of its words' highest scores.  The
    most promising blocks are scored first; of the others only those whose sum
    reaches the k-th best score so far.  Where these are most blocks, as with
    long queries, all are scored without picking.  Documents under ``floor``
    are left out.  Ties go to the smaller document.
    """
    bound = np.sum([tops for *_, tops in lists], axis=0)
    if bound.max() < floor - 1e-9:
        return []
    first = np.zeros(len(bound), bool)
    first[np.argsort(-bound)[:k]] = True
    totals = np.zeros(n_docs)

    def score(chosen):
        for docs, scores, blocks, _ in lists:
            own = chosen[blocks]
            totals[docs[own]] += scores[own]

    score(first)
    reached = np.partition(totals, -k)[-k] if n_docs > k else 0.0
    rest = ~first & (bound > 0) & (bound >= max(reached, floor) - 1e-9)
    if 2 * np.count_nonzero(rest) > len(rest):
        totals[:] = 0
        for docs, scores, *_ in lists:
            totals[docs] += scores
    else:
        score(rest)
    totals = np.round(totals, 9)  # the order of adding must not decide ties
    last = np.partition(totals, -k)[-k] if n_docs > k else 0.0
    found = np.flatnonzero((totals > 0) & (totals >= max(last, floor)))
    found = found[np.lexsort((found, -totals[found]))][:k]
    return list(zip(found.tolist(), totals[found].tolist()))


def positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def within_reach(near: np.ndarray, k: int, floor: float, n_words: int) -> np.ndarray:
    """Documents that can be among the ``k`` best and reach ``floor``, by their scores in single precision.

    ``near`` holds whole blocks.  Adding up ``n_words`` values of zero or more
    errs by a known share at most, and every document within it is kept.
    """
    share = max(0.0, 1 - 3 * (n_words + 8) * 2.0**-23)
    blocks = near.reshape(-1, BLOCK)
    tops = blocks.max(axis=1)
    reached = np.partition(tops, -k)[-k] if len(tops) > k else 0.0  # k blocks have a document as good
    chosen = np.flatnonzero((tops > 0) & (tops >= max(reached, floor) * share - 1e-8))
    scores = blocks[chosen].ravel()
    reached = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
    kept = np.flatnonzero((scores > 0) & (scores >= max(reached, floor) * share - 1e-8))
    return chosen[kept // BLOCK] * BLOCK + kept % BLOCK


class Shard:
    """One shard of the index, opened for searching."""

    def __init__(self, words: bytes, postings: bytes, mean: float):
        self.words, _ = unpack(words)
        self.ids, lengths, sizes, docs, counts = unpack(postings)
        self.order = np.argsort(self.ids.to_numpy(zero_copy_only=False), kind="stable")  # ties by id
        n_docs = len(self.order)
        rank = np.empty(n_docs, np.uint16 if n_docs < 1 << 16 else np.uint32)
        rank[self.order] = np.arange(n_docs)
        norm = K1 * (1 - B + B * lengths / max(mean, 1e-9))
        self.sizes = sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.docs, self.scores = rank[docs], counts * (K1 + 1) / (counts + norm[docs])
        # The same postings by document, for exact scores.
        by_doc = np.argsort(self.docs, kind="stable")
        self.doc_words = np.repeat(np.arange(len(sizes), dtype=np.uint32), self.sizes)[by_doc]
        self.doc_scores = self.scores[by_doc]
        self.doc_sizes = np.bincount(self.docs, minlength=n_docs)
        self.doc_starts = np.cumsum(self.doc_sizes) - self.doc_sizes
        # Scores of frequent words, a row per word, filled up to whole blocks of documents.
        width = -(-n_docs // BLOCK) * BLOCK
        frequent = np.argsort(-self.sizes, kind="stable")[: 8 * CELLS // width]
        frequent = frequent[self.sizes[frequent] * FREQUENT >= width]
        self.row = np.full(len(sizes), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), width), np.float32)
        for row, word in enumerate(frequent.tolist()):
            own = slice(self.starts[word], self.starts[word] + self.sizes[word])
            self.table[row, self.docs[own]] = self.scores[own]
        self.idf = np.zeros(len(sizes))

    def add_rare(self, near: np.ndarray, words: np.ndarray, idf: np.ndarray) -> None:
        """Add what ``words`` give to each document to ``near``."""
        at = positions(self.starts[words], self.sizes[words])
        near += np.bincount(self.docs[at], self.scores[at] * np.repeat(idf, self.sizes[words]), len(near))

    def exact(self, docs: np.ndarray, words: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """The scores of ``docs`` for a query of ``words``."""
        self.idf[words] = idf
        at = positions(self.doc_starts[docs], self.doc_sizes[docs])
        owner = np.repeat(np.arange(len(docs)), self.doc_sizes[docs])
        totals = np.bincount(owner, self.idf[self.doc_words[at]] * self.doc_scores[at], len(docs))
        self.idf[words] = 0
        return totals

    def improve(self, terms: pa.Array, best: list[list], k: int) -> None:
        """Merge this shard's hits into ``best``, which has the ``k`` best (score, id) so far per query of ``terms``."""
        flat = terms.flatten()
        place = pc.fill_null(pc.index_in(flat.field("word"), value_set=self.words), -1).to_numpy()
        idf = flat.field("idf").to_numpy()
        ends = np.cumsum(pc.list_value_length(terms).to_numpy())
        step = max(1, CELLS // max(self.table.shape))
        for first in range(0, len(terms), step):
            asked = []
            weights = np.zeros((min(step, len(terms) - first), len(self.table)), np.float32)
            for query in range(first, first + len(weights)):
                own = slice(ends[query - 1] if query else 0, ends[query])
                known = place[own] >= 0
                words, values = place[own][known], idf[own][known]
                rows = self.row[words]
                weights[query - first, rows[rows >= 0]] = values[rows >= 0]
                asked.append((words, values, rows < 0))
            for query, (near, (words, values, rare)) in enumerate(zip(weights @ self.table, asked), first):
                self.add_rare(near, words[rare], values[rare])
                floor = best[query][-1][0] if len(best[query]) == k else 0.0
                docs = within_reach(near, k, floor, len(words))
                if len(docs):
                    found = best_in_shard([with_bounds(np.arange(len(docs)), self.exact(docs, words, values), len(docs))], k, len(docs), floor)
                    hits = [(score, self.ids[int(self.order[docs[i]])].as_py()) for i, score in found]
                    best[query] = sorted(best[query] + hits, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[:k]


def search(index: DataFrame, queries: DataFrame, n_docs: int, n_words: int, k: int = 10, id_type: T.DataType = T.LongType()) -> DataFrame:
    """The ``k`` best documents per query: ``query``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``queries`` has a row per ``query`` and ``word`` with its ``idf``.  Ties go
    to the smaller document id.  The shards are dealt into ``LANES`` lanes.  A
    task takes one block of queries through the shards of one lane, one after
    the other, and keeps the best so far: the later shards have to beat them,
    and the number of hits handed on does not grow with the number of shards.
    """
    total = queries.select("query").distinct().count()
    blocks = max(1, math.ceil(total / QUERY_BLOCK))
    mean = n_words / max(1, n_docs)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (
        queries.groupBy("query")
        .agg(F.collect_set(F.struct("word", "idf")).alias("terms"))
        .select(F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), every(LANES).alias("lane"), "query", "terms")
    )
    # Shards are numbered by the task that made them and within it: neighbours go to different lanes.
    lane = F.pmod(F.shiftright("shard", 32) + F.col("shard").bitwiseAND(0xFFFFFFFF), F.lit(LANES)).cast("int")
    shards = index.select(every(blocks).alias("block"), lane.alias("lane"), "shard", "words", "postings")
    # A block's queries come before its shards: their shard is null.
    together = asked.unionByName(shards, allowMissingColumns=True).repartitionById(blocks * LANES, F.col("block") * LANES + F.col("lane"))
    together = together.sortWithinPartitions("block", "lane", F.asc_nulls_first("shard"))

    def find(batches):
        now, names, terms, best = None, [], [], []

        def results():
            rows = [(query, doc, score) for query, hits in zip(names, best) for score, doc in hits]
            columns = list(zip(*rows)) or [[], [], []]
            kinds = [id_arrow, id_arrow, pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["query", "doc_id", "score"])

        for batch in batches:
            id_arrow = batch.schema.field("query").type
            keys = list(zip(batch["block"].to_pylist(), batch["lane"].to_pylist()))
            is_query = batch["shard"].is_null().to_pylist()
            row = 0
            while row < len(keys):
                if keys[row] != now:
                    if best:
                        yield results()
                    now, names, terms, best = keys[row], [], [], []
                if is_query[row]:
                    end = row
                    while end < len(keys) and keys[end] == now and is_query[end]:
                        end += 1
                    names += batch["query"].slice(row, end - row).to_pylist()
                    terms.append(batch["terms"].slice(row, end - row))
                    best += [[] for _ in range(end - row)]
                    row = end
                else:
                    if names:
                        terms = [pa.concat_arrays(terms)]
                        Shard(batch["words"][row].as_py(), batch["postings"][row].as_py(), mean).improve(terms[0], best, k)
                    row += 1
        if best:
            yield results()
        pa.default_memory_pool().release_unused()

    schema = T.StructType([T.StructField("query", id_type), T.StructField("doc_id", id_type), T.StructField("score", T.DoubleType())])
    hits = together.mapInArrow(find, schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def similar_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each text in ``queries``, the ``k`` documents with the highest BM25 score over all its words.

    Null and empty texts have no words: they find nothing and are not found.
    Texts under one id are one query, so a repeated row changes nothing.  Ties
    go to the smaller document id.
    """
    index = build_index(docs).checkpoint()
    n_docs, n_words = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    terms = telling_words(queries, document_frequencies(index), n_docs).checkpoint()
    return search(index, terms, n_docs, n_words, k, docs.schema["doc_id"].dataType)
