"""Formatting can be read back, whatever the turns contain.  All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from basketry.llm import chat_format

ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
    (1, 2, "assistant", r"<\|im_end|> <\\| <| \| <||> $1 \n"),
    (1, 3, "user", ""),
    (1, 4, "assistant", "Bye &amp; 漢😀"),
    (1, 5, "user", "unanswered"),
    (2, 0, "user", None),
    (3, 0, "assistant", "first"),
    (3, 0, "assistant", "first"),
    (4, None, None, "no role"),
    (4, 1, "odd\nrole & <|x|> &br;", "a\nb\n"),
    (None, 1, "assistant", "no conversation"),
] + [(5, i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(3000)]


def table(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, piece string").repartition(3)


def by_conversation():
    found = defaultdict(list)
    for conv, _, role, text in ROWS:
        found[conv].append((role or "", text or ""))
    return found


def test_digests(spark):
    got = {r.conv_id: r for r in chat_format.conversation_digests(table(spark)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == by_conversation().keys()
    for conv, turns in by_conversation().items():
        loss = "".join(text for role, text in turns if role == "assistant")
        want = (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha(loss))
        assert got[conv][1:5] == want
    assert chat_format.conversation_digests(table(spark, [])).count() == 0


def test_examples_hold_context_and_reply(spark):
    pieces = chat_format.prefix_targets(table(spark, [r for r in ROWS if r[0] != 5]))
    got = {(r.conv_id, r.example): r for r in chat_format.example_texts(pieces).collect()}
    assert set(got) == {(1, 0), (1, 1), (3, 0), (3, 1), (None, 0)}
    last = got[1, 1]
    assert last.text.count("<|im_start|>") == 5 and last.text.count("<|im_end|>") == 5
    assert last.text[last.loss_begin : last.loss_end] == "Bye &amp; 漢😀"
    assert last.text.startswith(got[1, 0].text) and last.text.endswith("漢😀<|im_end|>\n")


def test_digests_read_whole_examples(spark, monkeypatch):
    # Without the examples' texts there is nothing to read back.
    whole = chat_format._texts_so_far

    def shouted(pieces):
        return whole(pieces).withColumn("text", F.replace("text", F.lit("first"), F.lit("FIRST")))

    monkeypatch.setattr(chat_format, "_texts_so_far", shouted)
    got = chat_format.conversation_digests(table(spark, [r for r in ROWS if r[0] == 3])).first()
    assert got.loss_sha256 == hashlib.sha256(b"FIRSTFIRST").hexdigest()
