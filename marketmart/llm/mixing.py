"""Mixing of text sources to target weights, as blocks of a fixed number of words.

The documents of a source form one stream of words, which is cut into blocks of
equal length. Every output shard draws how many blocks it takes from each source
from a multinomial distribution. A source's blocks are numbered through over the
shards, and a pseudorandom permutation of its block indices tells which block
each number stands for. A join on that index fetches the documents' spans.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.operators.joins import broadcast_checked
from marketmart.operators.ranking import number_within_groups
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_BLOCKS = 65_536

# Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)

# A source is read this many times at most.
MOST_PASSES = 3

# Rounds of the index permutation.
ROUNDS = 40

# Draws find their source in one of so many equal parts of the range of draws.
CELLS = 4096


class Mixture(NamedTuple):
    """``documents`` has one row per input row, ``spans`` one per use of a document in a block."""

    documents: DataFrame
    spans: DataFrame


def _hash_below(limit: Column, *parts: Column | int) -> Column:
    return F.pmod(F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts]), limit)


def permuted(index: Column, size: Column, *key: Column | int) -> Column:
    """Pseudorandom permutation of 0 .. ``size`` - 1 for each ``key``, by swap-or-not rounds.

    In each round an index and its partner trade places, or not, by a bit that
    both compute alike.
    """
    size = F.greatest(size, F.lit(1)).cast("long")

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(_hash_below(size, 1, turn, *key) - at, size)
        return F.when(_hash_below(F.lit(2), 2, turn, F.greatest(at, partner), *key) == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def _targets(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """Number, size and target of every source.

    All sources share the words of all documents by weight. None gets more than
    ``MOST_PASSES`` times its size; the excess goes to the others by weight.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("every", F.lit(0))
    sources = (number_within_groups(spark, sources, ["every"], [F.asc_nulls_last("source")], "number").drop("every")
               .withColumn("weight", F.element_at(weights, (F.pmod(F.col("number") - 1, F.lit(len(WEIGHTS))) + 1)))
               .withColumn("most", MOST_PASSES * F.col("source_size")).checkpoint())
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, full = 0.0, -1
    while words:
        is_full = F.col("weight") * share >= F.col("most")
        now, taken, weight = sources.agg(
            F.count_if(is_full), F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0))).first()
        if now == full or not weight:
            break
        share, full = (words - taken) / weight, now
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(share), F.col("most").cast("double")))


def _streams(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """Add ``row`` and ``start``, the number of words before a row in its source's stream.

    Rows are sorted over many tasks, so that a large source has many parts;
    each part sums up on its own and then adds the parts before it.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["number", "doc_id", "size"]
    rows = (sizes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
            .checkpoint())
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("number", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("number", "part").agg(F.sum("size").alias("words"))
               .select("number", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    return (rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(broadcast_checked(offsets), ["number", "part"])
            .withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset"))


def _drawn_slots(spark: SparkSession, sources: DataFrame, seed: int) -> DataFrame:
    """The mixture's slots: ``shard`` and, for each source ``number``, ``slot`` from 0 on.

    ``sources`` holds the wanted ``slots`` of each source. A shard's draws are
    multinomial. Draws beyond a source's slots are void, and slots that were
    not drawn are dealt to shards by a hash, so every source gets exactly its slots.
    """
    last = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    shards = max(1, -(-total // SHARD_BLOCKS))
    cell = lambda draw: F.floor(draw * CELLS / F.lit(max(1, total))).cast("int")
    ranges = (sources.where("slots > 0").withColumn("low", F.coalesce(F.sum("slots").over(last), F.lit(0)))
              .withColumn("high", F.col("low") + F.col("slots"))
              .withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1))))
              .select("number", "low", "high", "cell"))
    draws = spark.range(total).select(F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"),
                                      _hash_below(F.lit(max(1, total)), F.col("id"), seed).alias("draw"))
    counts = (draws.withColumn("cell", cell(F.col("draw"))).join(broadcast_checked(ranges), "cell")
              .where("draw >= low and draw < high").groupBy("shard", "number").agg(F.count("*").alias("blocks"))
              .checkpoint())
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    wanted = broadcast_checked(sources.select("number", "slots"))
    drawn = (counts.withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0))).join(wanted, "number")
             .withColumn("end", F.least(F.col("first") + F.col("blocks"), F.col("slots"))).where("first < end")
             # Few rows become many slots, so they must not share a task for their small size.
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "number")
             .select("shard", "number", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot")))
    missing = (sources.join(counts.groupBy("number").agg(F.sum("blocks").alias("first")), "number", "left")
               .withColumn("first", F.coalesce("first", F.lit(0))).where("first < slots")
               .select("number", F.explode(F.sequence("first", F.col("slots") - 1)).alias("slot"))
               .select(_hash_below(F.lit(shards), "number", "slot", seed).alias("shard"), "number", "slot"))
    return drawn.union(missing)


def mix_sources(spark: SparkSession, docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> Mixture:
    """Mix ``docs`` so that each source's words come to its target.

    ``docs`` needs ``doc_id`` (long), ``source`` and ``text``; further columns
    are ignored. A word is a run of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return.

    ``documents`` returns for every row ``row`` (its number in this mixture),
    ``doc_id``, ``size`` (words), ``source_size`` and ``target`` (of its source).
    ``spans`` returns what the blocks hold: ``shard``, ``place`` (the blocks of a
    shard are read in this order), ``row``, ``doc_id``, ``first_word`` and
    ``n_words``. Each source's words add up to its target, rounded, and no word
    occurs more than three times.

    Missing and empty texts have no words and no spans. A missing source is a
    source of its own, the last one. Repeated rows count each on their own, rows
    without a doc_id come first in their source, and an empty table gives empty
    results. Equal tables give equal mixtures.
    """
    shared_dir(spark)
    # The sort below reads its input twice; this keeps it from counting twice.
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    size, target = F.col("source_size"), F.col("target")
    used = F.when(size > 0, F.pmod(F.round(target).cast("long"), size)).otherwise(0)
    passes = F.when(size > 0, F.floor(F.round(target) / size)).otherwise(0)
    sources = (_targets(spark, sizes)
               .withColumn("words", F.round(target).cast("long"))
               .withColumn("blocks", F.ceil(size / block_words))
               .withColumn("slots", passes * F.col("blocks") + F.ceil(used / block_words)).checkpoint())
    known = broadcast_checked(sources.select(F.col("source").alias("name"), "number", "source_size", "target"))
    rows = _streams(spark, sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")).checkpoint()

    # A pass takes all full blocks in permuted order, then the source's last, shorter one.
    turn, at = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    full = F.floor(size / block_words)
    slots = (_drawn_slots(spark, sources.select("number", "slots"), seed)
             .join(broadcast_checked(sources.select("number", "source_size", "blocks", "words")), "number")
             .select("shard", F.xxhash64("number", "slot", F.lit(seed)).alias("place"), "number",
                     F.when(at < full, permuted(at, full, F.col("number"), turn, seed)).otherwise(at).alias("block"),
                     (F.col("words") - turn * size - at * block_words).alias("left")))
    end = F.col("start") + F.col("size")
    pieces = (rows.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((end - 1) / block_words))))
              .withColumn("low", F.greatest(F.col("start"), F.col("block") * block_words))
              .withColumn("high", F.least(end, (F.col("block") + 1) * block_words))
              .select("number", "block", "row", "doc_id", (F.col("low") - F.col("start")).alias("first_word"),
                      (F.col("low") - F.col("block") * block_words).alias("within"),
                      (F.col("high") - F.col("low")).alias("length")))
    spans = (slots.join(pieces, ["number", "block"])
             .withColumn("n_words", F.least(F.col("length"), F.col("left") - F.col("within"))).where("n_words > 0")
             .select("shard", "place", "row", "doc_id", "first_word", "n_words"))
    return Mixture(rows.select("row", "doc_id", "size", "source_size", "target"), spans)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture of all ``documents`` takes from each."""
    mixture = mix_sources(spark, read_table(spark, root, "documents"))
    taken = mixture.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (mixture.documents.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
