"""Finding benchmark passages in a corpus by multi-pattern search.

Every run of ``window`` words of a benchmark item is a search pattern.  Texts
and patterns are brought to the same form (lower-case words, one space
between), so a pattern occurs exactly where its bytes do.

The search is Wu and Manber's.  A table tells for each block of bytes how far
the search may skip when it meets the block at the end of its window, which
is almost the whole window for blocks that no pattern holds.  Where the skip
is zero, the block selects the few patterns that end in it there, and those
are compared byte by byte.  Many places of a batch of texts move on at once.

Documents are read once and never shuffled.  The benchmark is handed to the
tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of benchmark text that tasks search for at a time.
BENCHMARK_BLOCK_CHARS = 20_000_000
#: Bytes of text searched at a time, and the bytes that one place of the search walks through.
SLICE_BYTES, LANE = 4_000_000, 1024
#: Upper case to lower case; all ASCII but letters and digits to a space.
NORMAL_FORM = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text``: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode().translate(NORMAL_FORM).split()


def windows_of(items: list[tuple], window: int) -> dict[bytes, list]:
    """Each search pattern, a space before and after it, with the ids of the items that hold it."""
    found = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[b" " + b" ".join(words[i : i + window]) + b" "].add(item_id)
    return {pattern: sorted(i for i in ids if i is not None) for pattern, ids in found.items()}


class _Patterns:
    """Patterns of similar length with their shift table."""

    def __init__(self, patterns: list[bytes]):
        self.least = min(map(len, patterns))
        self.block = min(16, max(1, self.least // 2))
        self.bits = max(12, (8 * len(patterns) * self.least).bit_length())
        text = np.frombuffer(b"".join(p[: self.least] for p in patterns) + bytes(16), np.uint8)
        starts = np.arange(len(patterns)) * self.least
        furthest = self.least - self.block
        self.shift = np.full(1 << self.bits, furthest + 1, np.uint16)
        for at in range(furthest + 1):  # later blocks allow shorter skips only
            self.shift[self._slots(text, starts + at)] = furthest - at
        self.ending = defaultdict(list)
        for slot, pattern in zip(self._slots(text, starts + furthest).tolist(), patterns):
            self.ending[slot].append(pattern)

    def _slots(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Table slots of the blocks that begin at ``at``."""
        longs = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        keep = lambda size: np.uint64((1 << 8 * size) - 1)
        slot = (longs[at] & keep(min(8, self.block))) * np.uint64(0x9E3779B97F4A7C15)
        if self.block > 8:
            slot ^= slot >> np.uint64(29)
            slot = (slot + (longs[at + 8] & keep(self.block - 8))) * np.uint64(0xBF58476D1CE4E5B9)
        return slot >> np.uint64(64 - self.bits)

    def search(self, text: bytes, padded: np.ndarray) -> list[tuple[int, bytes]]:
        """Every place in ``text`` where a pattern begins, with the pattern."""
        end = len(text) - self.least + 1
        at = np.arange(0, max(0, end), LANE)
        stop = np.minimum(at + LANE, end)
        found = []
        while len(at):
            slots = self._slots(padded, at + (self.least - self.block))
            skip = self.shift[slots]
            for i in np.flatnonzero(skip == 0):
                place = int(at[i])
                found += [(place, p) for p in self.ending[int(slots[i])] if text.startswith(p, place)]
            at = at + np.maximum(skip, 1)
            alive = at < stop
            at, stop = at[alive], stop[alive]
        return found


def _by_length(patterns) -> list[_Patterns]:
    """One short pattern would shorten every skip, so each doubling of length is searched on its own."""
    groups = defaultdict(list)
    for p in patterns:
        groups[len(p).bit_length()].append(p)
    return [_Patterns(group) for _, group in sorted(groups.items())]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each row of ``docs`` repeats ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit`` (words inside a window of ``window`` words
    that an item also has), ``item_ids`` (those items, ascending) and
    ``hit_spans`` (ranges of hit words, the end exclusive) to ``id_col``.  An
    item of fewer words is one window.  Null and empty texts have no words;
    repeated rows each get their result; item ids that are null are left out
    of ``item_ids``.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(chars / BENCHMARK_BLOCK_CHARS))
    blocks = []
    for b in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b)
        blocks.append(spark.sparkContext.broadcast(windows_of([tuple(r) for r in own.collect()], window)))
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("item_ids", T.ArrayType(items.schema["item_id"].dataType)),
            T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
        ]
    )

    def judge(texts: list[list[bytes]], searches) -> list[tuple[int, int, list, list]]:
        parts = [b" " + b" ".join(words) + b" " for words in texts]
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        joined = b"\n".join(parts)
        padded = np.frombuffer(joined + bytes(16), np.uint8)
        hits = defaultdict(list)
        for windows, groups in searches:
            for group in groups:
                for place, pattern in group.search(joined, padded):
                    hits[int(np.searchsorted(begins, place, "right")) - 1].append((place, pattern, windows[pattern]))
        rows = []
        for i, words in enumerate(texts):
            if i not in hits:
                rows.append((len(words), 0, [], []))
                continue
            spaces = np.flatnonzero(np.frombuffer(parts[i], np.uint8) == 0x20)
            first = np.searchsorted(spaces, [place - begins[i] for place, _, _ in hits[i]])
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + [pattern.count(b" ") - 1 for _, pattern, _ in hits[i]], -1)
            hit = np.cumsum(edges) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
            rows.append((len(words), int(hit.sum()), sorted({x for _, _, ids in hits[i] for x in ids}), turns.reshape(-1, 2).tolist()))
        return rows

    def search(batches):
        searches = [(b.value, _by_length(b.value)) for b in blocks] if len(blocks) == 1 else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            begin = size = 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size < SLICE_BYTES and i + 1 < len(texts):
                    continue
                words = [words_of(t) for t in texts[begin : i + 1]]
                rows = judge(words, searches or ((b.value, _by_length(b.value)) for b in blocks))
                ids = batch.column(0).slice(begin, i + 1 - begin)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_words", "n_hit", "item_ids", "hit_spans"])
                begin, size = i + 1, 0

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in schema.fields[1:]]
    return docs.select(id_col, text_col).mapInArrow(search, schema).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat a window of ``benchmark``; all others stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return find_benchmark(rows, benchmark, window, id_col="row").filter("n_hit = 0").select("row.*")
