"""Byte-level BPE encoding and decoding of whole corpora.

A word of text is merged into tokens the same way wherever it stands, and a
corpus has far fewer distinct words than words.  So each distinct word is
encoded once:

1. Every task cuts its texts into pre-tokens (words with their leading space,
   numbers, punctuation, white space) and replaces them by positions in a
   dictionary of the block of texts it read.  A block sends each of its words
   once, however often it repeats, so no word is hot.
2. A shuffle by word hash brings equal words of all blocks together; there
   each distinct word is encoded once.
3. A second shuffle brings the token ids back to their block, where the
   positions put them in text order.

Decoding joins token ids with the table of token bytes, whose size is the
vocabulary's.
"""

from __future__ import annotations

import base64
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.blobs import pack, unpack

LETTER, NUMBER, SPACE = 1, 2, 3
#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Characters that one task cuts at a time, and that share one dictionary.
SLICE_CHARS, BLOCK_CHARS = 2_000_000, 32_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token, space, id)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_classes() -> np.ndarray:
    """For every code point: letter, number, white space, or 0 for the rest."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def pre_token_starts(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each code point of texts laid end to end.

    Equals matching, text by text, the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(points)
    kind = np.zeros(n + 3, np.uint8)
    kind[:n] = classes[points]
    first = np.zeros(n + 4, bool)
    first[text_starts[text_starts < n]] = True
    first[n:] = True
    start = first.copy()
    start[1 : n + 1] |= kind[1 : n + 1] != kind[:n]
    # The last white space before other text stands alone; a plain space joins what follows.
    last = np.flatnonzero((kind[:n] == SPACE) & (kind[1 : n + 1] != SPACE) & ~first[1 : n + 1])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    # English contractions: a lone apostrophe and the letters right after it.
    quote = np.flatnonzero((points == 0x27) & start[:n])
    quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
    after = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = after[quote + 1], np.where(first[quote + 2], 0, after[np.minimum(quote + 2, n + 1)])
    short = quote[np.isin(one, [ord(c) for c in "stmd"])]
    long = quote[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]
    start[short + 1] = False
    start[short + 2] = True
    start[long + 1] = start[long + 2] = False
    start[long + 3] = True
    return start[:n]


def _cut(texts: list[str], classes: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokens of ``texts`` in order, and how many each text has."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    starts = np.flatnonzero(pre_token_starts(points, begins[:-1], classes))
    width = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    ends = np.cumsum(width, dtype=np.int64)
    offsets = np.append((ends - width)[starts], ends[-1] if len(ends) else 0).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, begins))


def _slices(batches, chars: int) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
        begin = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= chars or i + 1 == len(texts):
                yield batch.column(0).slice(begin, i + 1 - begin), texts[begin : i + 1]
                begin, size = i + 1, 0


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``tokens`` for every row of ``docs``.

    ``tokens`` holds the token ids as little-endian unsigned 32-bit integers,
    the packed form that training loaders map into memory.  Whole texts are
    encoded, without special tokens.  A null text counts as empty and has no
    tokens; repeated rows and ids keep one result each; other columns are not
    read.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = character_classes()
    id_field = T.StructField("id", docs.schema[id_col].dataType)
    pieces = "target long, block long, bucket int, payload binary"

    def block_rows(block: int, ids: list, counts: list, cuts: list) -> pa.RecordBatch:
        chunks = pa.chunked_array(cuts).unify_dictionaries().chunks
        words = chunks[-1].dictionary
        order = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in chunks]).astype(np.uint32)
        # Frequent words get small positions, which compress best.
        by_count = np.argsort(-np.bincount(order, minlength=len(words)), kind="stable")
        place = np.empty(len(words), np.uint32)
        place[by_count] = np.arange(len(words), dtype=np.uint32)
        words = words.take(pa.array(by_count)).to_pylist()
        home = np.fromiter((zlib.crc32(w) % buckets for w in words), np.uint32, len(words))
        rows = [(block, block, -1, pack([pa.concat_arrays(ids), np.concatenate(counts), home, place[order]]))]
        sorted_by_home = np.argsort(home, kind="stable")
        edges = np.searchsorted(home[sorted_by_home], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(edges)):
            own = [words[i] for i in sorted_by_home[edges[b] : edges[b + 1]]]
            sizes = np.fromiter(map(len, own), np.uint32, len(own))
            rows.append((int(b), block, int(b), pack([sizes, b"".join(own)])))
        target, blocks, homes, payload = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(target, pa.int64()), pa.array(blocks, pa.int64()), pa.array(homes, pa.int32()), pa.array(payload, pa.binary())],
            names=["target", "block", "bucket", "payload"],
        )

    def cut(batches):
        block = TaskContext.get().partitionId() << 32
        ids, counts, cuts, size = [], [], [], 0
        for own_ids, texts in _slices(batches, SLICE_CHARS):
            words, per_text = _cut(texts, classes)
            ids.append(own_ids)
            counts.append(per_text.astype(np.uint32))
            cuts.append(words)
            size += sum(map(len, texts))
            if size >= BLOCK_CHARS:
                yield block_rows(block, ids, counts, cuts)
                block, ids, counts, cuts, size = block + 1, [], [], [], 0
        if ids:
            yield block_rows(block, ids, counts, cuts)
        pa.default_memory_pool().release_unused()

    def encode_words(batches):
        merge = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            payloads = []
            for bucket, payload in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if bucket >= 0:
                    sizes, joined = unpack(payload)
                    tokens, begin = [], 0
                    for end in np.cumsum(sizes, dtype=np.int64).tolist():
                        word = joined[begin:end]
                        found = known.get(word)
                        if found is None:
                            found = known[word] = merge.encode_ordinary(word.decode())
                        tokens.append(found)
                        begin = end
                    sizes = np.fromiter(map(len, tokens), np.uint32, len(tokens))
                    payload = pack([sizes, np.fromiter((t for w in tokens for t in w), np.uint32, int(sizes.sum()))])
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(payloads, pa.binary())], names=batch.schema.names)

    def reassemble(table: pa.Table) -> pa.Table:
        found = dict(zip(table["bucket"].to_pylist(), table["payload"].to_pylist()))
        ids, counts, home, order = unpack(found.pop(-1))
        words = [unpack(found[b]) for b in sorted(found)]
        sizes, begins = np.zeros(len(home), np.int64), np.zeros(len(home), np.int64)
        if words:
            by_home = np.argsort(home, kind="stable")
            sizes[by_home] = np.concatenate([w[0] for w in words])
            begins[by_home] = np.cumsum(sizes[by_home]) - sizes[by_home]
        tokens = np.concatenate([w[1] for w in words]) if words else np.zeros(0, np.uint32)
        texts_end = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        columns = [[], []]
        step = max(1, len(ids) // max(1, len(order) // 1_000_000))
        for i in range(0, len(ids), step):
            ends = texts_end[i : i + step + 1]
            own = order[ends[0] : ends[-1]]
            lengths = sizes[own]
            stops = np.concatenate([[0], np.cumsum(lengths)])
            flat = tokens[np.repeat(begins[own] - stops[:-1], lengths) + np.arange(stops[-1])].astype("<u4")
            offsets = stops[ends - ends[0]]
            columns[0].append(pa.array(np.diff(offsets), pa.int64()))
            columns[1].append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(flat)]))
        return pa.table({"id": ids, "n_tokens": pa.chunked_array(columns[0], pa.int64()), "tokens": pa.chunked_array(columns[1], pa.binary())})

    schema = T.StructType([id_field, T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
    return (
        docs.select(id_col, text_col)
        .mapInArrow(cut, pieces)
        .repartition(buckets, "target")
        .mapInArrow(encode_words, pieces)
        .groupBy("block")
        .applyInArrow(reassemble, schema)
        .withColumnRenamed("id", id_col)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with the bytes that its tokens stand for, ``decoded``, in place of the tokens.

    Null tokens decode to null, no tokens to no bytes.  An id that the
    vocabulary lacks fails the job.  A column ``decoded`` is replaced.
    """
    by_id = sorted((rank, token) for token, rank in ranks.items())
    kept = [c for c in encoded.columns if c not in ("decoded", tokens_col)]
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.BinaryType())])

    def join_bytes(batches):
        table = pa.array([token for _, token in by_id], pa.large_binary())
        row = np.full(by_id[-1][0] + 1 if by_id else 1, len(by_id), np.int64)
        row[[rank for rank, _ in by_id]] = np.arange(len(by_id))
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                packed = batch.column(len(kept)).to_pylist()
                ids = np.frombuffer(b"".join(p or b"" for p in packed), "<u4")
                found = table.take(pa.array(row[ids]))
                ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset : found.offset + len(found) + 1]
                data = memoryview(found.buffers()[2]) if found.buffers()[2] else b""
                stops = np.concatenate([[0], np.cumsum([len(p or b"") // 4 for p in packed], dtype=np.int64)])
                edges = ends[stops].tolist() if len(ids) else [0] * len(stops)
                texts = [None if p is None else bytes(data[a:b]) for p, a, b in zip(packed, edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=[*kept, "decoded"])

    return encoded.select(*kept, tokens_col).mapInArrow(join_bytes, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the decoded text."""
    ranks = read_ranks(ranks_path)
    encoded = encode(docs, ranks).withColumn("ids_sha256", F.sha2("tokens", 256))
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
