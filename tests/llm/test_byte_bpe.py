"""Encoding equals the tokenizer library's own, and decoding gives the text back."""

from __future__ import annotations

import os

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLASSES = byte_bpe.character_classes()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet="aestrvlmd' \n\t 　é19!漢😀'", max_size=12), max_size=5))
def test_cut_equals_pattern(texts):
    words, counts = byte_bpe._cut(texts, CLASSES)
    want = [regex.findall(PATTERN, t) for t in texts]
    assert [w.decode() for w in words.to_pylist()] == [w for ws in want for w in ws]
    assert counts.tolist() == [len(w) for w in want]


def test_equals_library_on_odd_rows(spark, ranks):
    texts = ["It's we'll 'sx ''s I'D", "", None, "  a  b\n\n c \n", "ab" * 100_000, "漢字 😀 é", "same", "same", " " * 5000, "<|endoftext|>"]
    rows = [(i // 2, t, "x", "y") for i, t in enumerate(texts)]  # repeated ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, block string").repartition(3)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks).withColumn("packed", F.col("tokens")), ranks).collect()
    want = sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _, _ in rows)
    assert sorted((r.doc_id, np.frombuffer(r.packed, "<u4").tolist(), bytes(r.decoded)) for r in got) == want
    assert all(r.n_tokens == len(r.packed) // 4 for r in got)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == 0


def test_stored_documents(spark, sf0001, ranks):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in byte_bpe.encode(docs, ranks).collect()}
    assert got == {r.doc_id: library.encode_ordinary(r.text or "") for r in docs.select("doc_id", "text").collect()}
