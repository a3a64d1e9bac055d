"""Language identification with a string kernel.

Two texts are alike as far as they share character n-grams of one to three
characters: the kernel is the number of distinct n-grams that both have, over
the geometric mean of how many each has.  A few texts per language serve as
landmarks (Nystroem's method), so a text is described by its similarity to
these.  One ridge regression per language then tells that language from the
rest.

Learning takes a bounded sample; only the n-grams of the sampled texts, not
the texts, come to Spark's driver.  Prediction is a pass over the documents in
which each batch is two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: N-grams are told apart by a hash of so many bits.
SLOT_BITS = 20
UNDETERMINED = "und"
BATCH_TEXTS, BATCH_CHARS = 256, 1_000_000


@dataclass
class LanguageModel:
    languages: list[str]
    slots: np.ndarray  # the n-grams that landmarks have
    landmarks: np.ndarray  # landmark x n-gram, 1 if present, scaled to length 1
    weights: np.ndarray  # landmark x language


def _gram_slots(texts: list[str]):
    """For n = 1, 2, 3: the slot of the n-gram at each character of ``texts``; and each character's text."""
    joined = "\n\n".join(t.lower() for t in texts) + "\n\n"
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    lengths = [len(t.lower()) + 2 for t in texts]
    owner = np.repeat(np.arange(len(texts)), lengths)
    code = np.zeros(len(points), np.uint32)
    for n in (1, 2, 3):
        code = code[: len(points) - n + 1] * np.uint32(0x01000193) + (points[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        yield owner[: len(code)], (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - SLOT_BITS)


def _presence(texts: list[str], column_of: np.ndarray, n_columns: int) -> np.ndarray:
    """Text x n-gram, 1 if present, scaled to length 1; n-grams without a column are left out."""
    found = np.zeros((len(texts), n_columns + 1), np.float32)
    flat = found.reshape(-1)
    for owner, slots in _gram_slots(texts):
        flat[owner * (n_columns + 1) + column_of[slots]] = 1
    found = found[:, :n_columns]
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _columns(slots: np.ndarray) -> np.ndarray:
    table = np.full(1 << SLOT_BITS, len(slots), np.int32)
    table[slots] = np.arange(len(slots))
    return table


def learn(
    labelled: DataFrame,
    texts_per_language: int = 250,
    landmarks_per_language: int = 40,
    ridge: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn from ``texts_per_language`` whole texts of each language in ``labelled``.

    Rows without text or language are left out.  The sample is the same
    however the rows are ordered or split.
    """
    usable = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    by_hash = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    picked = usable.select(id_col, lang_col).withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= texts_per_language)
    picked = picked.select(F.col(id_col).alias("picked")).distinct()
    # The picked ids are few whatever the input: a fixed number per language.
    sample = usable.join(F.broadcast(picked), usable[id_col] == picked["picked"], "left_semi").select(id_col, lang_col, text_col)

    def grams(batches):
        for batch in batches:
            slots = [np.unique(np.concatenate([s for _, s in _gram_slots([t])])).astype(np.int32) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slots, pa.list_(pa.int32()))], names=["id", "lang", "slots"]
            )

    schema = T.StructType(
        [
            T.StructField("id", labelled.schema[id_col].dataType),
            T.StructField("lang", T.StringType()),
            T.StructField("slots", T.ArrayType(T.IntegerType())),
        ]
    )
    rows = sorted(sample.mapInArrow(grams, schema).collect(), key=lambda r: (r.lang, r.id is None, r.id, r.slots))
    languages = sorted({r.lang for r in rows})
    marks = [r for lang in languages for r in [r for r in rows if r.lang == lang][:landmarks_per_language]]
    slots = np.unique(np.concatenate([np.array(r.slots) for r in marks])) if marks else np.zeros(0, np.int64)
    column_of = _columns(slots)

    def matrix(of):
        found = np.zeros((len(of), len(slots) + 1), np.float32)
        for i, r in enumerate(of):
            found[i, column_of[r.slots]] = 1
        found = found[:, : len(slots)]
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    if not rows:
        return LanguageModel([], slots, np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    landmarks = matrix(marks)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = (matrix(rows) @ landmarks.T) @ to_features
    targets = np.array([[1.0 if r.lang == lang else 0.0 for lang in languages] for r in rows])
    own = features.T @ features + ridge * len(rows) * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(own, features.T @ targets)
    return LanguageModel(languages, slots, landmarks, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``lang_score`` (0 to 1), replacing such columns.

    Only the text counts.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if the model has no languages.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    schema = T.StructType(
        [*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]
    )
    at = kept.index(text_col)
    letter = regex.compile(r"\p{L}")

    def predict(batches):
        column_of = _columns(model.slots)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            group, size = [], 0
            for i, text in enumerate([*texts, None]):
                if text and model.languages and letter.search(text):
                    group.append(i)
                    size += len(text)
                if group and (len(group) == BATCH_TEXTS or size >= BATCH_CHARS or i == len(texts)):
                    kernel = _presence([texts[j] for j in group], column_of, len(model.slots)) @ model.landmarks.T
                    found = kernel @ model.weights
                    best = found.argmax(axis=1)
                    for j, b, score in zip(group, best.tolist(), np.clip(found.max(axis=1), 0, 1).tolist()):
                        names[j], scores[j] = model.languages[b], score
                    group, size = [], 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(scores)], names=schema.names)

    return docs.select(*kept).mapInArrow(predict, schema)
