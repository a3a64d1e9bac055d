"""Conversations as training examples, one for every assistant reply.

Each turn is written with control strings around it.  An example is an
assistant turn with all turns before it as context, and only the text of that
reply is trained on.

The examples of a conversation are prefixes of one text.  They are therefore
stored as that text in pieces, one per turn, with each reply's position: the
table grows with the number of turns, not with its square.  ``example_texts``
spells out whole examples for a trainer that wants them so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without ``<|``, the start of every control string: a backslash goes in between.

    Where backslashes stand there already, one more is added, so that
    ``unescaped`` gives back any text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def prefix_targets(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as pieces of formatted text.

    ``position`` counts the turns of a conversation from 0 and ``begin`` the
    characters before the piece.  Every assistant turn is an example: its
    number is ``example`` and ``loss_begin`` to ``loss_end`` are the characters
    of the conversation's formatted text that are trained on; the context is
    all before.  For other turns these are null.  Turns go by ``turn``, nulls
    first, ties by role and text; a null role or text counts as empty;
    repeated rows are turns of their own; further columns are left out.
    """
    role = F.coalesce("role", F.lit(""))
    text = escape(F.coalesce("text", F.lit("")))
    # A line break ends the role, so one inside a role is spelled out.
    name = F.replace(F.replace(escape(role), F.lit("&"), F.lit("&amp;")), F.lit("\n"), F.lit("&br;"))
    order = Window.partitionBy("conv_id").orderBy("turn", role, "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reply = role == "assistant"
    head = F.concat(F.lit(TURN_START), name, F.lit("\n"))
    pieces = turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        F.concat(head, text, F.lit(f"{TURN_END}\n")).alias("piece"),
        F.when(reply, F.coalesce(F.count_if(reply).over(before), F.lit(0))).alias("example"),
        F.coalesce(F.sum(F.length(head) + F.length(text) + len(TURN_END) + 1).over(before), F.lit(0)).alias("begin"),
        F.when(reply, F.length(head)).alias("to_loss"),
        F.length(text).alias("chars"),
    )
    loss_begin = F.col("begin") + F.col("to_loss")
    return pieces.select(
        "conv_id", "position", "begin", "piece", "example", loss_begin.alias("loss_begin"), (loss_begin + F.col("chars")).alias("loss_end")
    )


def _texts_so_far(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``text``, the conversation up to and including the piece, where a reply or the conversation ends."""
    order = Window.partitionBy("conv_id").orderBy("position")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    texts = pieces.withColumns(
        {"last": F.lead("position").over(order).isNull(), "text": F.array_join(F.collect_list("piece").over(so_far), "")}
    )
    return texts.filter("example IS NOT NULL OR last").drop("piece")


def example_texts(pieces: DataFrame) -> DataFrame:
    """One row per example with its whole ``text``: all pieces up to the reply."""
    return _texts_so_far(pieces).filter("example is not null").select("conv_id", "example", "text", "loss_begin", "loss_end")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    begin = 0
    while begin < len(text):
        end = text.index(TURN_END, begin)
        name, _, body = text[begin + len(TURN_START) : end].partition("\n")
        yield unescaped(name.replace("&br;", "\n").replace("&amp;", "&")), unescaped(body)
        begin = end + len(TURN_END) + 1


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of its turns and trained text, read back from its examples.

    The trained text comes from every example's own range.  The turns come
    from the longest text: the last example, or the whole conversation if
    turns without a reply follow.  Examples stream through their task in
    order, a few at a time.
    """
    read = _texts_so_far(prefix_targets(turns)).select("conv_id", "last", "text", "loss_begin", "loss_end")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    long, string = T.LongType(), T.StringType()
    kinds = [turns.schema["conv_id"].dataType, long, string, long, string, long]

    def digest(batches):
        loss_chars, loss_hash = 0, hashlib.sha256()
        for batch in batches:
            done = []
            for conv, last, text, begin, end in zip(*batch.columns):
                text = text.as_py()
                if begin.is_valid:
                    loss = unescaped(text[begin.as_py() : end.as_py()])
                    loss_chars += len(loss)
                    loss_hash.update(loss.encode())
                if last.as_py():
                    n, turns_hash = 0, hashlib.sha256()
                    for role, said in read_turns(text):
                        n += 1
                        turns_hash.update(f"{role}\n{said}\n".encode())
                    done.append([conv.as_py(), n, turns_hash, loss_chars, loss_hash, len(text)])
                    loss_chars, loss_hash = 0, hashlib.sha256()
            yield rows(done, batch.schema.field(0).type)

    def rows(found, id_type):
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in found]
        columns = list(zip(*values)) or [[]] * len(names)
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    return read.mapInArrow(digest, schema)
