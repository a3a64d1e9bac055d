"""Counts equal those of the tokenizer over whole texts, however they are cut."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from basketry.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Pieces that interact: marks that join the letter before, contractions, special tokens and their halves.
PARTS = ["a", "Word", "é", "́", "̧", " ", "\n", "　", "\x1c", "'", "'s", "'ll", "1", "23", "!?", "<|", "|>"]
PARTS += ["<|endoftext|>", "<|startoftext|>", "漢字", "각", "ᅡ", "İ", "≠", "\U0001f600", "কে", "া"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def plain_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_chunks_of_any_text(tokenizer):
    draw = random.Random(3)
    for _ in range(600):
        parts = draw.sample(PARTS, draw.choice([1, 2, 5, 20]))
        text = "".join(draw.choice(parts) for _ in range(draw.choice([90, 400, 1000])))
        assert token_counts.count_in_chunks(tokenizer, text, 150, 80) == plain_count(tokenizer, text), repr(text)


def test_overlap_widens_over_one_endless_word(tokenizer):
    text = "a b " + "x" * 30_000 + " c " + "y" * 3000 + "5"
    assert token_counts.count_in_chunks(tokenizer, text, 500, 100) == plain_count(tokenizer, text)


def test_rows_of_a_table(spark, tokenizer):
    draw = random.Random(4)
    texts = [None, "", " \n", "it's <|endoftext|>", "é" * 2047 + " é", "1" * 2048, "1" * 2049]
    texts += ["".join(draw.choice(PARTS) for _ in range(3000)) for _ in range(20)]
    rows = [(i % 9 or None, t, "x") for i, t in enumerate(texts + texts[:4])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    found = token_counts.count_tokens(docs.repartition(3), PATH, chunk=2000, overlap=100)
    want = [(i, len((t or "").encode()), plain_count(tokenizer, t)) for i, t, _ in rows]
    want = sorted(((*w, w[2] > 2048) for w in want), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert token_counts.count_tokens(docs.limit(0), PATH).collect() == []
