"""Token counts of whole corpora, however long a single text is.

A tokenizer holds far more memory than the text it encodes, so a huge text is
encoded in overlapping chunks.  Both chunks know where their words begin in
the text.  A place in the overlap where a word begins in both is a safe
boundary: what the tokenizer does after it no longer depends on what came
before.  The counts are spliced there.  If an overlap has no such place (one
endless word), it is widened until it has.

Ordinary texts are counted from their pieces between blanks, which the
tokenizer treats independently of each other; each task encodes a piece once
and looks it up from then on.
"""

from __future__ import annotations

import os
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Distinct pieces that a task remembers; then it starts anew.
KNOWN_PIECES = 500_000
#: Characters at a chunk's end whose words may look different with the rest of
#: the text: longer than any special token or contraction.
MARGIN = 64


def word_starts(tokenizer: Tokenizer, text: str) -> tuple[dict[int, int], int]:
    """Places in ``text`` where a word begins, with the number of tokens before, and the tokens in all."""
    found = tokenizer.encode(text, add_special_tokens=False)
    words = found.word_ids
    starts = {}
    for i, (begin, _) in enumerate(found.offsets):
        if i == 0 or words[i] != words[i - 1]:
            starts[begin] = i
    return starts, len(found)


def _stands_alone(char: str) -> bool:
    """Whether ``char`` never merges with the character before it when text is normalised."""
    return unicodedata.category(char)[0] != "M" and not 0x1160 <= ord(char) <= 0x11FF


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time.

    Chunks overlap by ``overlap`` characters, or more where that holds no
    common word start.
    """
    total = begin = skipped = 0  # tokens of the current chunk that the one before has counted
    end, shared = min(chunk, len(text)), overlap
    starts, n = word_starts(tokenizer, text[:end])
    while end < len(text):
        next_begin = end - shared
        if next_begin <= begin:  # one word fills the chunk: widen the chunk itself
            end = min(len(text), begin + 2 * (end - begin))
            starts, n = word_starts(tokenizer, text[begin:end])
            shared = overlap
            continue
        next_end = min(len(text), next_begin + max(chunk, 2 * shared))
        next_starts, next_n = word_starts(tokenizer, text[next_begin:next_end])
        common = (
            p
            for p in range(end - MARGIN, next_begin, -1)
            if p - begin in starts and p - next_begin in next_starts and starts[p - begin] >= skipped and _stands_alone(text[p])
        )
        place = next(common, None)
        if place is None:
            shared *= 2
            continue
        total += starts[place - begin] - skipped
        skipped = next_starts[place - next_begin]
        begin, end, shared, starts, n = next_begin, next_end, overlap, next_starts, next_n
    return total + n - skipped


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    chunk: int = 100_000,
    overlap: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Size of every text in bytes (UTF-8) and tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file whose words never contain
    blanks.  No tokens are added at the ends; special tokens spelled out in a
    text count as such.  A null text counts as empty.  Repeated rows and ids
    keep a row each; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    id_field = T.StructField("id", docs.schema[id_col].dataType)
    schema = T.StructType([id_field, T.StructField("n_tokens", T.LongType()), T.StructField("n_bytes", T.LongType())])

    def count(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(definition)
        known: dict[str, int] = {"": 0}

        def tokens_of(text: str) -> int:
            if len(text) > chunk:
                return count_in_chunks(tokenizer, text, chunk, overlap)
            pieces = text.replace("\n", " ").split(" ")
            new = list({p for p in pieces if p not in known})
            if new:
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            n = sum(map(known.__getitem__, pieces))
            if len(known) > KNOWN_PIECES:
                known.clear()
                known[""] = 0
            return n

        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            counts = pa.array(map(tokens_of, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, batch.column(2)], names=["id", "n_tokens", "n_bytes"])

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), n_bytes.alias("n_bytes")).mapInArrow(count, schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
