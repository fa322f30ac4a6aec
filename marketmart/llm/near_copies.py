"""Near-copies of documents by min-max hashing.

Every document becomes the set of its distinct word shingles. One linear
permutation of the shingle hashes yields two signature values, its minimum and
its maximum, so a signature needs half the hash evaluations. Signature values
are banded; sets that agree in a band form loose classes, and inside each class
the full sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.components import connected_components
from marketmart.llm.words import WordHashes, shingle_hashes, split_words
from marketmart.operators.joins import likely_matches
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

# 120 permutations give 240 values in 40 bands of 6 (3 minima, 3 maxima). Two sets
# of similarity 0.8 miss all bands with probability (1 - 0.8^6)^40 = 5e-6.
PERMUTATIONS = 120
BANDS = 40
_draw = np.random.default_rng(20240229).integers(0, 2**32, (2, PERMUTATIONS), dtype=np.uint64)
MULTIPLIERS = (_draw[0] | np.uint64(1)).astype(np.uint32)
OFFSETS = _draw[1].astype(np.uint32)

# Sets are compared block against block; a block holds about this many sets and shingles.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000

# Sets of a many-block class that are compared with the whole class first.
PIVOTS = 64

WORDS = WordHashes()

SET_SCHEMA = "doc_id long, n_shingles long, set_hash binary, bands array<long>"


def min_max_bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` band hashes per non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(sets), 2, PERMUTATIONS), np.uint32)
    for k in range(PERMUTATIONS):
        permuted = values * MULTIPLIERS[k] + OFFSETS[k]
        signature[:, 0, k] = np.minimum.reduceat(permuted, starts)
        signature[:, 1, k] = np.maximum.reduceat(permuted, starts)
    banded = signature.reshape(len(sets), 2, BANDS, -1).transpose(0, 2, 1, 3)
    banded = np.ascontiguousarray(banded).reshape(len(sets), BANDS, -1)
    return np.array([[xxhash.xxh3_64_intdigest(banded[i, b].tobytes(), b) for b in range(BANDS)]
                     for i in range(len(sets))], np.uint64).view(np.int64)


def _describe(size: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 64):
                part = batch.iloc[low:low + 64]
                sets = [shingle_hashes(WORDS.of(split_words(t)), size) for t in part.text]
                full = [s for s in sets if len(s)]
                bands = iter(min_max_bands(full) if full else ())
                yield pd.DataFrame({
                    "doc_id": part.doc_id.to_numpy(), "n_shingles": [len(s) for s in sets],
                    "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bands": [next(bands) if len(s) else [] for s in sets]})
    return describe


def _sets(size: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 64):
                part = batch.iloc[low:low + 64]
                found = [shingle_hashes(WORDS.of(split_words(t)), size) for t in part.text]
                yield part.drop(columns="text").assign(shingles=[s.tobytes() for s in found])
    return sets


def link_sets(queries: list[np.ndarray], members: list[np.ndarray], percent: int,
              same: bool) -> list[tuple[int, int]]:
    """Links (query, member) that connect all that similar pairs connect.

    A pair is similar when 100 * intersection >= percent * union. Links that
    would only close a cycle are left out, so their number stays below the
    number of sets. ``same`` says that both lists are one list; the search
    then ends when all sets that were not yet queries are connected.
    """
    sizes = np.array([len(s) for s in members])
    starts = np.cumsum(np.r_[0, sizes[:-1]])
    known, ids = np.unique(np.concatenate(members), return_inverse=True)
    label = np.arange(len(queries) + len(members))
    offset = 0 if same else len(queries)
    waiting = np.ones(len(members), bool)
    links = []
    for _ in range(len(queries)):
        if same:
            # Next comes a set outside the largest connected part.
            left = np.flatnonzero(waiting)
            names, counts = np.unique(label[left], return_counts=True)
            if len(names) == 1 and len(left) < len(members):
                break
            small = left[label[left] != names[counts.argmax()]] if len(names) > 1 else left
            q = int(small[0])
            waiting[q] = False
        else:
            q = _
        query = queries[q]
        at = np.searchsorted(known, query)
        at[at == len(known)] = 0
        present = np.zeros(len(known), bool)
        present[at[known[at] == query]] = True
        common = np.add.reduceat(present[ids].astype(np.int32), starts)
        near = np.flatnonzero(100 * common >= percent * (sizes + len(query) - common))
        for m in near:
            old, new = label[m + offset], label[q]
            if old != new:
                label[label == old] = new
                links.append((q, int(m)))
    return links


def _link_block(percent: int):
    def link_block(block: pd.DataFrame) -> pd.DataFrame:
        asked, ids = block.asked.to_numpy(), block.id.to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in block.shingles]
        members, queries = np.flatnonzero(~asked), np.flatnonzero(asked)
        same = not len(queries)
        queries = members if same else queries
        links = link_sets([sets[i] for i in queries], [sets[i] for i in members], percent, same) if len(members) else []
        return pd.DataFrame({"a": [ids[queries[q]] for q, _ in links],
                             "b": [ids[members[m]] for _, m in links]}, dtype="int64")
    return link_block


def _compare(sets: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links between ``queries`` and all sets of their class, block by block."""
    n = F.greatest(F.lit(1), F.ceil(F.col("n_queries") / BLOCK_SETS)).cast("int")
    counted = queries.groupBy("class").agg(F.count("*").alias("n_queries"))
    members = (sets.join(counted, "class")
               .withColumn("row", F.explode(F.sequence(F.lit(0), n - 1)))
               .select("class", "row", "block", "id", "shingles", F.lit(False).alias("asked")))
    asked = (queries.join(counted, "class")
             .withColumn("row", F.pmod(F.xxhash64("id", F.lit(1)), n).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "row", "block", "id", "shingles", F.lit(True).alias("asked")))
    return (members.union(asked).groupBy("class", "row", "block")
            .applyInPandas(_link_block(percent), "a long, b long"))


def near_copy_components(spark: SparkSession, docs: DataFrame, shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """Class of near-copies of every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; further columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links, the own one included) and ``kept``
    (whether the row carries that smallest id). Two documents are linked when
    100 * |A and B| >= percent * |A or B| for their full shingle sets.

    Missing, empty and blank texts have no shingles and are linked with
    nothing. Rows that repeat a doc_id count as one document. Rows without a
    doc_id take no part: their ``component_id`` is null and they are kept. An
    empty table gives an empty result.
    """
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = docs.mapInPandas(_describe(shingle_words), SET_SCHEMA).checkpoint()

    # Equal sets are one set from here on, named by the smallest doc_id that has it.
    sets = (described.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
            .agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("size"),
                 F.any_value("bands").alias("bands")))
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    loose = connected_components(spark, banded.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))

    members = loose.select("id", F.col("component_id").alias("class")).join(sets.select("id", "set_hash", "size"), "id")
    blocks = members.groupBy("class").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (members.join(blocks, "class")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumnRenamed("id", "doc_id").checkpoint())
    full = (likely_matches(docs, placed, ["doc_id"]).join(placed, "doc_id")
            .select(F.col("doc_id").alias("id"), "class", "block", "blocks", "text")
            .mapInPandas(_sets(shingle_words), "id long, class long, block int, blocks int, shingles binary")
            .checkpoint())

    small = (full.where("blocks = 1").withColumn("asked", F.lit(False)).groupBy("class")
             .applyInPandas(_link_block(percent), "a long, b long"))
    links = small.checkpoint()
    large = full.where("blocks > 1")
    if not large.isEmpty():
        # First a few sets against their whole class, then all that these did not
        # connect with the largest part: every pair across two parts is compared.
        share = F.lit(PIVOTS / BLOCK_SETS) / F.col("blocks")
        pivots = large.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000)
        first = _compare(large, pivots, percent).checkpoint()
        parts = large.select("id", "class").join(connected_components(spark, first), "id", "left").select(
            "id", "class", F.coalesce("component_id", "id").alias("part"))
        main = (parts.groupBy("class", "part").count().groupBy("class")
                .agg(F.max_by("part", F.struct("count", "part")).alias("main")))
        rest = parts.join(main, "class").where("part != main").select("id").distinct()
        links = links.union(first).union(_compare(large, large.join(rest, "id", "left_semi"), percent)).checkpoint()

    linked = connected_components(spark, links)
    named = sets.select("set_hash", "id").join(linked, "id", "left").select(
        "set_hash", F.coalesce("component_id", "id").alias("component_id"))
    by_id = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_hash"))
    return (described.select("doc_id", "n_shingles", by_id.alias("set_hash")).join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all ``documents``, by two-word shingles and similarity 0.8."""
    return near_copy_components(spark, read_table(spark, root, "documents"), shingle_words=2)
