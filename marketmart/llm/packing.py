"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted, each with a cost. Pieces are placed in
descending size, each into the open bin that it fills best; when none has
room, the bin size of least cost for each token it can expect to hold is
opened. At the end every bin shrinks to the smallest length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tokens import default_tokenizer_file, encoder
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)

# Pieces that are packed together in one task. Bins left partly empty at the end
# of a group are few against this number.
GROUP_PIECES = 10_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of one training sequence: its tokens, attention, and a fixed part."""
    return capacity * (1 + capacity / 65_536) + 64


def pack_pieces(sizes: Sequence[int], capacities: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of every piece, and the final capacity of every bin."""
    capacities = sorted(capacities)
    place, offset = [0] * len(sizes), [0] * len(sizes)
    filled: list[int] = []
    free: list[tuple[int, int]] = []  # (room, bin), ascending
    left = int(sum(sizes))
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, bin_ = free.pop(at)
        else:
            room = min((c for c in capacities if c >= size),
                       key=lambda c: (sequence_cost(c) / min(c, left), c))
            bin_ = len(filled)
            filled.append(0)
        place[i], offset[i] = bin_, filled[bin_]
        filled[bin_] += size
        left -= size
        if room > size:
            insort(free, (room - size, bin_))
    return place, offset, [capacities[bisect_left(capacities, f)] for f in filled]


def _pack_group(capacities: Sequence[int]):
    def pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["row", "piece"])
        place, offset, sizes = pack_pieces(pieces.n_tokens.tolist(), capacities)
        place = np.array(place, np.int64)
        return pieces[["doc_id", "piece", "start", "n_tokens"]].assign(
            bin_id=pieces["group"].to_numpy() * (1 << 32) + place, bin_offset=offset,
            capacity=np.array(sizes)[place])
    return pack_group


def pack_documents(spark: SparkSession, lengths: DataFrame,
                   capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its first
    token in the document), ``n_tokens``, ``bin_id``, ``bin_offset`` (its place
    in the sequence) and ``capacity`` (the sequence's final length). Documents
    longer than the largest capacity are cut into full pieces and a rest; every
    other document stays whole. A null or negative length counts as 0: such a
    document has one empty piece. Repeated rows are packed each on their own,
    and an empty table gives an empty result.
    """
    shared_dir(spark)
    largest = max(capacities)
    n = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    rows = lengths.select(F.col("doc_id").cast("long").alias("doc_id"), n.alias("total"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    last = F.greatest(F.ceil(F.col("total") / largest) - 1, F.lit(0))
    pieces = (rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
              .withColumn("start", F.col("piece") * largest)
              .withColumn("n_tokens", F.least(F.col("total") - F.col("start"), F.lit(largest))))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = ("doc_id long, piece long, start long, n_tokens long, bin_id long, bin_offset long, capacity long")
    return (pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(_pack_group(capacities), schema))


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text, an end token included."""
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low:low + 256]
                yield pd.DataFrame({"doc_id": part.doc_id, "n_tokens": [
                    len(ids) // encode.dtype.itemsize + 1 for ids in encode.encode(list(part.text))]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        count, "doc_id long, n_tokens long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences that hold all ``documents``."""
    docs = read_table(spark, root, "documents")
    return pack_documents(spark, token_lengths(docs, default_tokenizer_file()))
