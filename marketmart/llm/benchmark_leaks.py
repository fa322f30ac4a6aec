"""Benchmark passages that documents contain, found by latent semantic retrieval.

Passages become TF-IDF vectors over the benchmark's words. A randomised singular
value decomposition of the passages of all documents, computed from sums over
the partitions, gives a small latent space. Windows of every document are compared with the benchmark there,
and what comes near is checked word by word: by the longest common subsequence,
which forgives inserted, dropped and replaced words, and by the passage's rarest
words, which carry its answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.words import split_words
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

# A document is read in steps of so many words; windows are these numbers of steps long.
STEP = 8
WINDOW_STEPS = (1, 2, 4, 8)

# Longer benchmark texts are searched for in pieces of this many words.
PIECE_WORDS = 64

# Benchmark texts searched for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 5000

# The latent space is fitted on the benchmark and on the passages of all documents.
DIMENSIONS = 64
POWER_PASSES = 2
SLICES = 16  # parts of the partitions' products that are added up separately
PASSAGES_TOGETHER = 64

NEAR = 0.6  # cosine from which a window is checked
COMMON = 0.8  # share of a passage's words that a leak has in order
PARAPHRASE = 0.6  # enough if the answer is there too
ANSWER_WORDS = 4


@dataclass
class Pieces:
    """Pieces of benchmark texts as word numbers of a common vocabulary."""

    items: np.ndarray
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, items: pd.DataFrame) -> Pieces:
        vocabulary: dict[bytes, int] = {}
        names, pieces = [], []
        for item_id, text in zip(items.item_id, items.text):
            words = [vocabulary.setdefault(w, len(vocabulary)) for w in split_words(text)]
            count = -(-len(words) // PIECE_WORDS)
            for part in np.array_split(np.array(words, np.int32), count) if count else ():
                names.append(item_id)
                pieces.append(part)
        return cls(np.array(names, np.int64), pieces, vocabulary)

    def encode(self, text: str | None) -> np.ndarray:
        """Word numbers of a text; the vocabulary's size stands for all other words."""
        words, other = split_words(text), len(self.vocabulary)
        get = self.vocabulary.get
        return np.fromiter((get(w, other) for w in words), self.number_type(), len(words))

    def number_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.vocabulary))

    def decode(self, words: Iterable[bytes]) -> list[np.ndarray]:
        """Word numbers from the bytes of what ``encode`` returns."""
        return [np.frombuffer(w, self.number_type()) for w in words]


def _encode(pieces: Pieces):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "words": [pieces.encode(t).tobytes() for t in batch.text]})
    return encode


def count_words(texts: list[np.ndarray], other: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word counts of the texts' passages, some passages at a time.

    Yields the distinct words that these passages have, apart from ``other``, and a row of
    counts for each passage.
    """
    if not texts:
        return
    sizes = np.array([len(t) for t in texts])
    passages = -(-sizes // PIECE_WORDS)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    number = np.repeat(np.cumsum(passages) - passages, sizes) + place // PIECE_WORDS
    words = np.concatenate(texts)
    number, words = number[words != other], words[words != other]
    bounds = np.searchsorted(number, np.arange(0, passages.sum() + PASSAGES_TOGETHER, PASSAGES_TOGETHER))
    for low, high in zip(bounds[:-1], bounds[1:]):
        if low < high:
            met, column = np.unique(words[low:high], return_inverse=True)
            cells = number[low:high] % PASSAGES_TOGETHER * len(met) + column
            yield met, np.bincount(cells, minlength=PASSAGES_TOGETHER * len(met)).reshape(-1, len(met))


def _document_frequencies(pieces: Pieces):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        other = len(pieces.vocabulary)
        total = np.zeros(other + 1, np.int64)
        for batch in batches:
            texts = pieces.decode(batch.words)
            for met, counts in count_words(texts, other):
                total[met] += np.count_nonzero(counts, axis=0)
            total[other] += sum(-(-len(t) // PIECE_WORDS) for t in texts)
        yield pd.DataFrame({"word": np.arange(other + 1), "n": total})
    return count


def gram_product(texts: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Product of ``basis`` with the Gram matrix of the texts' passages as unit TF-IDF rows."""
    total = np.zeros_like(basis)
    for met, counts in count_words(texts, len(weights) - 1):
        rows = counts * weights[met]
        rows = (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        total[met] += rows.T @ (rows @ basis[met])
    return total


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, total in zip(batch.slice, batch.total):
            sums[number] = sums.get(number, 0) + np.frombuffer(total, np.float64)
    for number, total in sums.items():
        yield pd.DataFrame({"slice": [number], "total": [total.tobytes()]})


def latent_space(encoded: DataFrame, pieces: Pieces, weights: np.ndarray, passages: int) -> np.ndarray:
    """Leading right singular vectors (words x dimensions) of the TF-IDF passages.

    Each pass multiplies the Gram matrix of all ``passages`` of the documents with a narrow
    matrix. The partitions' products are added up in slices, so the driver gets one of them.
    The benchmark's own passages weigh as much as the documents'.
    """
    basis = np.random.default_rng(11).normal(size=(len(weights), DIMENSIONS)).astype(np.float32)

    def multiply(basis: np.ndarray):
        def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(basis.shape)
            for batch in batches:
                total += gram_product(pieces.decode(batch.words), weights, basis)
            yield pd.DataFrame({"slice": range(SLICES), "total": [t.tobytes() for t in np.array_split(total, SLICES)]})
        return product

    schema = "slice int, total binary"
    for _ in range(POWER_PASSES):
        found = (encoded.select("words").mapInPandas(multiply(basis), schema).repartition(SLICES, "slice")
                 .mapInPandas(_add_up, schema).toPandas().sort_values("slice"))
        total = np.frombuffer(b"".join(found.total), np.float64).reshape(-1, DIMENSIONS) if len(found) else 0
        share = max(1, passages) / max(1, len(pieces.words))
        basis = np.linalg.qr(total + share * gram_product(pieces.words, weights, basis))[0].astype(np.float32)
    return basis


def common_subsequence(piece: np.ndarray, words: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``piece``."""
    places: dict[int, int] = {}
    for i, word in enumerate(piece.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(piece)) - 1
    state = full
    for word in words:
        match = places.get(word)
        if match:
            match &= state
            state = ((state + match) | (state - match)) & full
    return len(piece) - state.bit_count()


class Search:
    """Finds pieces in whole texts."""

    def __init__(self, pieces: Pieces, weights: np.ndarray, basis: np.ndarray):
        self.pieces = pieces
        self.rows = np.vstack([basis[:len(weights) - 1] * weights[:-1, None], np.zeros((1, basis.shape[1]), np.float32)])
        places = np.stack([self.rows[w].sum(axis=0) for w in pieces.words])
        places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        sizes = np.array([len(w) for w in pieces.words])
        # A piece is looked for in windows of about its own length.
        nearest = np.abs(np.log(np.array(WINDOW_STEPS) * STEP)[None, :] - np.log(sizes)[:, None]).argmin(axis=1)
        self.by_window = {w: (np.flatnonzero(nearest == i), places[nearest == i].T.copy()) for i, w in enumerate(WINDOW_STEPS)}
        self.answers = [set(w[np.argsort(-weights[w], kind="stable")][:ANSWER_WORDS].tolist()) for w in pieces.words]

    def find(self, words: np.ndarray) -> dict[int, tuple[float, float, int]]:
        """For each benchmark text that leaked: shares of words and answer found, and the first word."""
        if not len(words):
            return {}
        sums = np.add.reduceat(self.rows[words], np.arange(0, len(words), STEP), axis=0)
        leaks: dict[int, tuple[float, float, int]] = {}
        width = 1
        for window, (numbers, places) in self.by_window.items():
            while width < window:
                # Windows of double length; at the end of the text they stay shorter.
                longer = sums.copy()
                longer[:-width] += sums[width:]
                sums, width = longer, 2 * width
            if not len(numbers):
                continue
            near = (sums @ places) >= NEAR * np.linalg.norm(sums, axis=1, keepdims=True)
            near &= np.abs(sums).max(axis=1, keepdims=True) > 0
            for at, column in np.argwhere(near):
                piece = numbers[column]
                size = len(self.pieces.words[piece])
                begin = max(0, at * STEP - size)
                part = words[begin:at * STEP + window * STEP + size].tolist()
                common = common_subsequence(self.pieces.words[piece], part) / size
                if common < PARAPHRASE:
                    continue
                answer = len(self.answers[piece] & set(part)) / len(self.answers[piece])
                item = int(self.pieces.items[piece])
                if (common >= COMMON or answer == 1) and (common, answer) > leaks.get(item, (0, 0))[:2]:
                    leaks[item] = (common, answer, begin)
        return leaks


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark texts that ``docs`` contain, whole or in pieces of up to 64 words.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs ``item_id``
    (long) and ``text``; further columns are ignored. Returns a row for each
    document and benchmark text found in it: ``doc_id``, ``item_id``, ``common``
    (share of the passage's words found in order), ``answer`` (share of its rarest
    words) and ``near_word`` (where to look in the document). Missing and empty
    texts match nothing; repeated rows are reported each.
    """
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = spark.createDataFrame([], "doc_id long, item_id long, common double, answer double, near_word long")
    for number in range(passes):
        pieces = Pieces.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas())
        if not len(pieces.items):
            continue
        encoded = docs.mapInPandas(_encode(pieces), "doc_id long, words binary").checkpoint()
        frequencies = (encoded.select("words").mapInPandas(_document_frequencies(pieces), "word int, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros(len(pieces.vocabulary) + 1)
        counts[frequencies.word] = frequencies.n
        weights = np.log((counts[-1] + 1) / (counts + 1)).astype(np.float32) + np.float32(0.01)
        weights[-1] = 0
        search = spark.sparkContext.broadcast(Search(pieces, weights, latent_space(encoded, pieces, weights, int(counts[-1]))))

        def report(batches: Iterator[pd.DataFrame], search=search) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, item, *leak) for doc_id, words in zip(batch.doc_id, search.value.pieces.decode(batch.words))
                        for item, leak in search.value.find(words).items()]
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "common", "answer", "near_word"])

        # Written at once, so that the encoded texts need not be kept.
        found = found.union(encoded.mapInPandas(report, found.schema)).checkpoint()
    return found


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Leaks of ``benchmark`` into all ``documents``."""
    return find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
