"""Language identification with a blended-spectrum string kernel.

Two texts are compared by the character n-grams that both contain, whatever
their counts. The kernel is approximated from landmark texts (Nyström), and
kernel ridge regression gives one score per language, so a batch of texts is
scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.sources.tables import read_table

UNKNOWN = "und"

# Slots for the presence of hashed n-grams, by the length of the n-gram.
SLOTS = {1: 1 << 10, 2: 1 << 12, 3: 1 << 14}

# The classifier is fitted on at most this many labelled texts of each language,
# taken in order of a hash of their ids. Some of them are the landmarks.
TRAINING_TEXTS = 500
LANDMARKS = 48
RIDGE = 1e-3

# Lower-case letter (or 0) of every character below 65,536; letters beyond count as they are.
_FOLD = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)


def ngram_presence(text: str | None) -> np.ndarray | None:
    """Normalised presence of the text's n-grams; None when it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    beyond = np.unique(codes[codes >= 1 << 16])
    others = [c for c in beyond.tolist() if not chr(c).isalpha()]
    codes = np.where(codes < 1 << 16, _FOLD[codes & 0xFFFF], codes)
    if others:
        codes[np.isin(codes, others)] = 0
    keep = codes != 0
    if not keep.any():
        return None
    # Any run of other characters is one word boundary.
    keep[1:] |= codes[:-1] != 0
    codes = np.concatenate([[0], codes[keep], [0]]).astype(np.uint32)
    parts, total = [], np.zeros(len(codes), np.uint32)
    for n, slots in SLOTS.items():
        total = (total[:len(codes) - n + 1] * np.uint32(0x01000193)) ^ (codes[n - 1:] * np.uint32(0x9E3779B1))
        present = np.zeros(slots, np.float32)
        present[(total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - slots.bit_length() + 1)] = 1
        parts.append(present / np.sqrt(present.sum() * len(SLOTS)))
    return np.concatenate(parts)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-gram slots x landmarks
    weights: np.ndarray  # landmarks x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language of every text and its share of the positive scores."""
        features = [ngram_presence(t) for t in texts]
        known = [i for i, f in enumerate(features) if f is not None]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known and self.languages:
            kernel = np.stack([features[i] for i in known]) @ self.landmarks
            raw = np.clip(kernel @ self.weights, 1e-6, None)
            best = raw.argmax(axis=1)
            for i, b in zip(known, best):
                names[i] = self.languages[b]
            scores[known] = raw.max(axis=1) / raw.sum(axis=1)
        return names, scores


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``), bounded as documented above.

    N-grams are extracted on the executors; the driver gets one packed row per
    training text and solves a system as large as the number of landmarks.
    """
    labelled = labelled.where("lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= TRAINING_TEXTS).select("doc_id").distinct())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_presence(t) for t in batch.text]
            keep = [f is not None for f in found]
            yield pd.DataFrame({"doc_id": batch.doc_id[keep], "lang": batch.lang[keep],
                                "present": [np.packbits(f > 0).tobytes() for f in found if f is not None]})

    rows = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", "text")
            .mapInPandas(extract, "doc_id long, lang string, present binary").toPandas()
            .sort_values(["lang", "doc_id", "present"]).groupby("lang").head(TRAINING_TEXTS))
    languages = sorted(rows.lang.unique())
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))
    features = np.stack([np.unpackbits(np.frombuffer(p, np.uint8)) for p in rows.present]).astype(np.float32)
    low = 0
    for slots in SLOTS.values():
        part = features[:, low:low + slots]
        part /= np.sqrt(part.sum(axis=1, keepdims=True) * len(SLOTS))
        low += slots
    landmarks = features[rows.groupby("lang").cumcount().to_numpy() < LANDMARKS]
    kernel = (features @ landmarks.T).astype(np.float64)
    target = (rows.lang.to_numpy()[:, None] == np.array(languages)[None, :]).astype(np.float64)
    # Every language weighs the same, however many training texts it has.
    weight = (1 / target.sum(axis=0))[target.argmax(axis=1)][:, None]
    system = kernel.T @ (kernel * weight) + RIDGE * (landmarks @ landmarks.T) + 1e-8 * np.eye(len(landmarks))
    weights = np.linalg.solve(system, kernel.T @ (target * weight))
    return LanguageModel(languages, landmarks.T.copy(), weights.astype(np.float32))


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    ``docs`` needs ``doc_id`` (long) and ``text``; nothing else is read. Texts
    that are missing or have no letter get ``und`` and score 0. Repeated rows
    are scored each, and an empty table gives an empty result.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 128):
                part = batch.iloc[low:low + 128]
                names, scores = shared.value.predict(list(part.text))
                yield pd.DataFrame({"doc_id": part.doc_id, "lang_pred": names, "score": scores})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double")


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all ``documents``, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return predict_languages(spark, docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
