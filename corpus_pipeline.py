"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its decisions
take effect at once. ``run`` writes every stage's result to the shared folder and
reads it back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmart.llm import benchmark_leaks, language_id, near_copies, packing, toxicity
from marketmart.llm.selection import drop_documents, drop_repeated_rows, keep_texts
from marketmart.llm.tokens import default_tokenizer_file
from marketmart.session import new_run_dir
from marketmart.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Rows that a Python worker gets at once. Whole texts are long, and a worker holds several copies of them.
BATCH_ROWS = 1000

# A text whose best language has less than this share of the scores has no language.
LANGUAGE_SHARE = 0.3


def text_batches(stage: Stage) -> Stage:
    """``stage`` in a session that hands whole texts to Python workers in small batches."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)
    return run_stage


@text_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    model = spark.sparkContext.broadcast(language_id.fit_languages(docs))

    def decide(texts: list[str | None]) -> list[bool]:
        names, scores = model.value.predict(texts)
        return [n != language_id.UNKNOWN and s >= LANGUAGE_SHARE for n, s in zip(names, scores)]

    return keep_texts(docs, decide)


@text_batches
def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    model = spark.sparkContext.broadcast(toxicity.fit_toxicity(spark, docs, read_table(spark, sf_dir, "labels")))
    return keep_texts(docs, lambda texts: model.value.score(texts) < toxicity.TOXIC_FROM)


@text_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id."""
    removed = near_copies.near_copy_components(spark, docs).where("not kept")
    return drop_repeated_rows(drop_documents(docs, removed))


@text_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_documents(docs, benchmark_leaks.find_leaks(spark, docs, read_table(spark, sf_dir, "benchmark")))


@text_batches
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(spark, packing.token_lengths(docs, default_tokenizer_file()))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
