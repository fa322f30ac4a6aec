"""Alignment of two tokenizers' ids over a corpus.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, B a
sentencepiece model. Both cut the bytes of a text; wherever a token of A and one
of B end at the same byte, a group ends and these two ids are linked.

Most groups hold one token on either side, with the same bytes. An array that
gives every A id the B id of the same bytes recognises their links, which are
counted in vectors of the vocabulary's length. Only the other links enter a
shuffle of id pairs.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmart.session import new_run_dir
from marketmart.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# A pair with at least this share of all irregular links is frequent. There are at
# most as many such pairs as the share's inverse, so they may go to every task.
FREQUENT_SHARE = 1 / 65_536

# Words whose ids a Python worker remembers; the memory is emptied beyond it.
REMEMBERED_WORDS = 500_000

# New words are encoded so many at a time, as one text.
WORDS_PER_TEXT = 5_000

ROW_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
              "regular binary, irregular array<long>")


class Alignment(NamedTuple):
    """``documents`` has one row per input row, ``pairs`` one per linked id pair."""

    documents: DataFrame
    pairs: DataFrame


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes follow
    from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Encodes texts with both tokenizers and aligns their ids.

    A word is what follows a space up to the next space that has no white space
    before it. No token of either vocabulary reaches across such a place, so a
    text's ids are those of its words, which a worker remembers.
    """

    def __init__(self, file_a: str, file_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(file_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        byte_of = _byte_characters()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        bytes_a = [bytes(map(byte_of.get, e)) if all(c in byte_of for c in e) else e.encode() for e in entries]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        # Where bytes have both a piece and a byte id, the encoder prefers the piece.
        ids_b = {piece: i for i, piece in enumerate(bytes_b) if self.b.is_byte(i)}
        ids_b |= {piece: i for i, piece in enumerate(bytes_b) if not self.b.is_byte(i)}
        self.same = np.array([ids_b.get(piece, -1) for piece in bytes_a], np.int64)
        self.bytes_a, self.bytes_b = np.array(bytes_a, object), np.array(bytes_b, object)
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (bytes_a, bytes_b))
        # Ids as text, first within a group and then at the end of its half.
        self.text_a = np.array([f"{i}{end}" for end in ",|" for i in range(len(bytes_a))], object)
        self.text_b = np.array([f"{i}{end}" for end in ",;" for i in range(len(bytes_b))], object)
        self.space_b = self.b.piece_to_id("▁")
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and ``text``; None if a tokenizer doesn't keep its bytes."""
        a = np.array(self.a.encode(f" {text}", add_special_tokens=False).ids, np.uint32)
        # The encoder of B adds the space itself, but not to an empty text.
        b = np.array(self.b.encode(text) if text else [self.space_b], np.uint32)
        whole = f" {text}".encode()
        return (a, b) if b"".join(self.bytes_a[a]) == whole == b"".join(self.bytes_b[b]) else None

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text, and one by one where that isn't possible."""
        joined = [w for w in words if w and not w[-1].isspace()]
        found = self._encode(" ".join(joined)) if joined else None
        if found:
            ends = np.cumsum([len(w.encode()) + 1 for w in joined])
            halves = []
            for ids, length in zip(found, (self.length_a, self.length_b)):
                cuts = (np.searchsorted(np.cumsum(length[ids]), ends, "right") * ids.itemsize).tolist()
                data = ids.tobytes()
                halves.append([data[low:high] for low, high in zip([0, *cuts], cuts)])
            self.known.update(zip(joined, zip(*halves)))
        for word in words:
            if word not in self.known:
                found = self._encode(word)
                self.known[word] = found and (found[0].tobytes(), found[1].tobytes())

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, np.ndarray, int, int] | None]:
        """For each text its groups, the linked A and B ids, and the numbers of A and B ids.

        None stands for a text that is missing or empty, or whose tokens don't
        hold exactly its bytes.
        """
        split = [_words(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        for low in range(0, len(new), WORDS_PER_TEXT):
            self._learn(new[low:low + WORDS_PER_TEXT])
        for words in split:
            parts = [self.known[w] for w in words]
            if parts and None not in parts:
                a, b = (np.frombuffer(b"".join(ids), np.uint32) for ids in zip(*parts))
                yield self._groups(a, b)
            else:
                yield None

    def _groups(self, a: np.ndarray, b: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, int, int]:
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        is_end = np.zeros((2, ends_a[-1] + 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]
        # Each group's A ids stand before its B ids.
        until_a, until_b = (np.r_[0, np.flatnonzero(last) + 1] for last in (last_a, last_b))
        texts = np.empty(len(a) + len(b), object)
        texts[np.arange(len(a)) + until_b[np.cumsum(last_a) - last_a]] = self.text_a[a + last_a * len(self.bytes_a)]
        texts[np.arange(len(b)) + until_a[np.cumsum(last_b) - last_b + 1]] = self.text_b[b + last_b * len(self.bytes_b)]
        return "".join(texts.tolist())[:-1], a[last_a], b[last_b], len(a), len(b)


_RUN = re.compile(r"(?:^|\s) ")
_CUT = re.compile(r"(?<=\S)(?= )")


def _words(text: str) -> list[str]:
    """The words of ``text``, each without the space before it."""
    if _RUN.search(text):
        return [w[1:] for w in _CUT.split(f" {text}")]
    return text.split(" ")


@functools.lru_cache(maxsize=1)
def aligner(file_a: str, file_b: str) -> WordAligner:
    """One aligner per worker process."""
    return WordAligner(file_a, file_b)


def _align_rows(file_a: str, file_b: str):
    def align_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = aligner(file_a, file_b)
        size_b = len(words.bytes_b)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part, rows = batch.iloc[low:low + 256], []
                for found in words.align(list(part.text)):
                    if found is None:
                        rows.append((0, 0, 0, "", b"", []))
                        continue
                    groups, a, b, n_a, n_b = found
                    same = words.same[a] == b
                    rows.append((n_a, n_b, len(a), hashlib.sha256(groups.encode()).hexdigest(),
                                 a[same].astype("<u4").tobytes(), a[~same].astype(np.int64) * size_b + b[~same]))
                out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups_sha256", "regular", "irregular"])
                out.insert(0, "doc_id", part.doc_id.array)
                yield out
    return align_rows


def _count_ids(size: int):
    def count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.regular:
                counts += np.bincount(np.frombuffer(ids, "<u4"), minlength=size)
        met = np.flatnonzero(counts)
        yield pd.DataFrame({"a_id": met, "links": counts[met]})
    return count_ids


def _sum_links(regular: np.ndarray, regular_best: np.ndarray, frequent: pd.DataFrame):
    """Per row the links' counts and how many are best, without those of rare pairs, which it passes on."""
    codes = frequent.pair.to_numpy(np.int64)
    order = np.argsort(codes)
    codes, counts, best = codes[order], frequent.links.to_numpy()[order], frequent.best.to_numpy(bool)[order]

    def sum_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ids, pairs in zip(batch.pop("regular"), batch.pop("irregular")):
                ids = np.frombuffer(ids, "<u4")
                total, n_best = int(regular[ids].sum()), int(regular_best[ids].sum())
                pairs = np.asarray(pairs, np.int64)
                at = np.searchsorted(codes, pairs)
                hit = np.append(codes, -1)[at] == pairs
                rows.append((total + int(counts[at[hit]].sum()), n_best + int(best[at[hit]].sum()), pairs[~hit]))
            yield batch.assign(**dict(zip(("count_sum", "n_best", "rare"), map(list, zip(*rows)))))
    return sum_links


def align_tokens(spark: SparkSession, docs: DataFrame, file_a: str, file_b: str) -> Alignment:
    """Link the ids of tokenizers A and B over all ``docs``.

    ``docs`` needs ``doc_id`` (long) and ``text``; further columns are ignored.
    ``documents`` returns for every row ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links to the A id that its B id is
    most often linked with, ties included), ``count_sum`` (sum of its links'
    counts over the corpus) and ``groups_sha256`` (digest of
    ``a1,a2|b1;a3|b2,b3``). ``pairs`` returns ``a_id``, ``b_id``, ``links`` and
    ``best``.

    Texts that are missing or empty, or that a tokenizer doesn't keep byte for
    byte, have no tokens: their numbers are 0 and their digest is empty.
    Repeated rows count each on their own, rows without a doc_id are kept, and
    an empty table gives empty results. Both files must lie at the same path on
    every executor.
    """
    words = aligner(file_a, file_b)
    size_a, size_b, same = len(words.bytes_a), len(words.bytes_b), words.same
    folder = new_run_dir(spark, "alignment")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInPandas(_align_rows(file_a, file_b), ROW_SCHEMA)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.parquet(folder)

    # As many rows as A has ids.
    counted = (rows.select("regular").mapInPandas(_count_ids(size_a), "a_id int, links long")
               .groupBy("a_id").agg(F.sum("links").alias("links")).toPandas())
    regular = np.zeros(size_a, np.int64)
    regular[counted.a_id] = counted.links
    irregular = (rows.select(F.explode("irregular").alias("pair")).groupBy("pair")
                 .agg(F.count("*").alias("links")).checkpoint())

    # As many rows as B has ids.
    highest = irregular.groupBy((F.col("pair") % size_b).alias("b_id")).agg(F.max("links").alias("links")).toPandas()
    best = np.zeros(size_b + 1, np.int64)  # the last one stands for A ids without a B id of their bytes
    best[highest.b_id.astype("int64")] = highest.links
    np.maximum.at(best, same, regular)
    regular_best = regular == best[same]
    bests = spark.createDataFrame(pd.DataFrame({"b_id": np.arange(size_b), "most": best[:-1]}), "b_id long, most long")
    judged = (irregular.withColumn("b_id", F.col("pair") % size_b).join(F.broadcast(bests), "b_id")
              .select("pair", "links", (F.col("links") == F.col("most")).alias("best")))

    total = irregular.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
    is_frequent = F.col("links") >= total * FREQUENT_SHARE
    frequent = judged.where(is_frequent).toPandas()
    known = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    summed = rows.mapInPandas(_sum_links(regular, regular_best, frequent),
                              "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, row long, "
                              "count_sum long, n_best long, rare array<long>")
    rare = (summed.select("row", F.explode("rare").alias("pair")).join(judged.where(~is_frequent), "pair")
            .groupBy("row").agg(F.sum("links").alias("count_sum"), F.count_if("best").alias("n_best")))
    documents = (summed.drop("rare").unionByName(rare, allowMissingColumns=True).groupBy("row")
                 .agg(*[F.max(c).alias(c) for c in known], F.sum("n_best").alias("n_best"),
                      F.sum("count_sum").alias("count_sum"))
                 .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best",
                         "count_sum", "groups_sha256"))

    met = np.flatnonzero(regular)
    plain = spark.createDataFrame(pd.DataFrame({"a_id": met, "b_id": same[met], "links": regular[met],
                                                "best": regular_best[met]}),
                                  "a_id long, b_id long, links long, best boolean")
    pairs = plain.union(judged.select(F.floor(F.col("pair") / size_b).alias("a_id"),
                                      (F.col("pair") % size_b).alias("b_id"), "links", "best"))
    return Alignment(documents, pairs)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of all ``documents`` between the two vocabularies that TOKENIZER_DIR holds."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark, read_table(spark, root, "documents"), os.path.join(folder, BYTE_TOKENIZER),
                        os.path.join(folder, PIECE_TOKENIZER)).documents
