"""Language identification with string kernels.

Texts are read in windows. The kernel of two windows is the share of n-grams of one to three letters
(hashed to buckets) that are present in both, their blended spectrum. A fixed number of landmark
windows approximates the kernel matrix (Nyström), and one ridge regression for each language learns
to tell it from the rest. Whole texts are scored: every window, in batched matrix products, and the
mean of its windows decides for a document.

Null texts and texts without a letter are ``und`` with score 0, as is everything if there was nothing
to learn from. Labelled rows without a text, letter or language are not learned from. Repeated rows
score alike. Equal scores go to the language that sorts first.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from starload._shipping import ship_by_value
from starload.llm.rows import slices

ship_by_value(__name__)

UNKNOWN = "und"
WINDOW_CHARS = 4_096
BUCKET_BITS = 13
LONGEST_GRAM = 3
#: Bounds of what is learned from: documents of each language, and landmarks among their windows.
DOCUMENTS_PER_LANGUAGE = 500
LANDMARKS = 256
RIDGE = 1e-3
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # windows x buckets, of unit length
    weights: np.ndarray  # landmarks x languages


def letter_table() -> np.ndarray:
    return np.array([unicodedata.category(chr(point))[0] == "L" for point in range(sys.maxunicode + 1)])


def presence(text: str, letters: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams in each window; nothing for a text without letters.

    All that is not a letter counts as one kind of space.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = letters[points]
    if not is_letter.any():
        return []
    points = np.where(is_letter, points, np.uint32(32))
    windows = []
    for start in range(0, len(points), WINDOW_CHARS):
        if not is_letter[start:start + WINDOW_CHARS].any():
            continue
        part = points[start:start + WINDOW_CHARS]
        grams, found = part * _MULTIPLIERS[0], []
        for length in range(1, LONGEST_GRAM + 1):
            if length > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> 15)) * _MULTIPLIERS[length - 1] + part[length - 1:]
            found.append((grams * _MULTIPLIERS[0]) >> np.uint32(32 - BUCKET_BITS))
        windows.append(np.concatenate(found))
    return windows


def unit_rows(windows: list[np.ndarray]) -> np.ndarray:
    """Presence vectors of unit length, so that their products are normalised kernels."""
    out = np.zeros((len(windows), 1 << BUCKET_BITS), dtype=np.float32)
    for row, buckets in enumerate(windows):
        out[row, buckets] = 1
    return out / np.sqrt(out.sum(axis=1, keepdims=True))


def choose(keys: DataFrame, per_language: int) -> DataFrame:
    """The ids with the smallest hashes of each language, at most ``per_language`` of them.

    Columns ``id`` and ``language``. Hashes spread evenly, so those to choose lie in a share of their
    range that the language's count gives; only about twice as many as needed are then ranked.
    """
    keys = keys.where("id is not null and language is not null").withColumn("hash", F.xxhash64("id"))
    counts = keys.groupBy("language").agg(F.count(F.lit(1)).alias("documents"))
    share = F.col("hash") / F.lit(2.0 ** 64) + 0.5
    order = Window.partitionBy("language").orderBy("hash", "id")
    # One row for each language, as the model has them too; without the hint all ids are shuffled.
    return (keys.join(F.broadcast(counts), "language")
            .where(share * F.col("documents") <= 2 * per_language + 20)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
            .select("id").distinct())


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          language_col: str = "lang", documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
          landmarks: int = LANDMARKS) -> Model:
    """Learn from at most ``documents_per_language`` documents of each language.

    They are chosen by a hash of their ids. Of each, one window is learned from.
    """
    chosen = choose(labelled.select(F.col(id_col).alias("id"), F.col(language_col).alias("language")),
                    documents_per_language)
    texts = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             F.col(language_col).alias("language"))
             .where("text is not null and language is not null").join(F.broadcast(chosen), "id"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in slices(batches, "text"):
            found = [(language, windows[len(text) % len(windows)].astype(np.int32))
                     for language, text in zip(batch.column("language").to_pylist(),
                                               batch.column("text").to_pylist())
                     if (windows := presence(text, letters))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language for language, _ in found], pa.string()),
                 pa.array([np.unique(window) for _, window in found], pa.list_(pa.int32()))],
                names=["language", "buckets"])

    sample = sorted((row.language, row.buckets) for row in texts.mapInArrow(
        rows, "language string, buckets array<int>").collect())
    if not sample:
        return Model([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros((0, 0)))
    languages = sorted({language for language, _ in sample})
    vectors = unit_rows([np.array(buckets) for _, buckets in sample])
    marks = vectors[np.random.default_rng(0).permutation(len(sample))[:landmarks]]
    values, basis = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    to_features = basis[:, strong] / np.sqrt(values[strong])
    features = (vectors @ marks.T) @ to_features
    targets = np.array([[1.0 if language == own else -1.0 for language in languages]
                        for own, _ in sample])
    # Languages count alike, however many documents each has.
    share = np.sqrt(1 / np.array([np.sum(targets[:, languages.index(own)] > 0) for own, _ in sample]))
    features_w, targets_w = features * share[:, None], targets * share[:, None]
    ridge = RIDGE * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(features_w.T @ features_w + ridge, features_w.T @ targets_w)
    return Model(languages, marks, weights.astype(np.float32))


def scores(texts: list[str | None], model: Model, letters: np.ndarray) -> np.ndarray:
    """Mean score of each text's windows for every language; NaN for texts without letters."""
    windows, owners = [], []
    totals = np.zeros((len(texts), len(model.languages)))
    counts = np.zeros(len(texts))

    def add() -> None:
        kernel = unit_rows(windows) @ model.landmarks.T
        np.add.at(totals, owners, kernel @ model.weights)
        np.add.at(counts, owners, 1)
        windows.clear()
        owners.clear()

    for row, text in enumerate(texts):
        for window in presence(text or "", letters):
            windows.append(window)
            owners.append(row)
            if len(windows) == 512:
                add()
    if windows:
        add()
    return np.where(counts[:, None] > 0, totals / np.maximum(counts, 1)[:, None], np.nan)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of those names are replaced.

    Only ``text_col`` is looked at.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in slices(batches, text_col):
            languages, found = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if model.languages:
                each = scores(batch.column(text_col).to_pylist(), model, letters)
                known = ~np.isnan(each[:, 0])
                best = np.argmax(np.nan_to_num(each), axis=1)
                languages = [model.languages[n] if k else UNKNOWN for n, k in zip(best, known)]
                found = np.where(known, np.clip((each[np.arange(len(best)), best] + 1) / 2, 0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(found, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(rows, schema)
