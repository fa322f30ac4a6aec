"""Row selection that leaves a table's columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.operators.joins import drop_matching, keep_matching

SELECTED_TOGETHER = 256


def keep_texts(docs: DataFrame, decide: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """Rows whose ``text`` passes ``decide``, which is called with lists of texts."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, SELECTED_TOGETHER):
                part = batch.slice(low, SELECTED_TOGETHER)
                texts = part.column(part.schema.get_field_index("text")).to_pylist()
                yield part.filter(pa.array(decide(texts), pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is not in ``ids``; rows without one stay.

    Texts are only shuffled where their id may be in ``ids``.
    """
    return drop_matching(docs, ids.select("doc_id").distinct().checkpoint(), ["doc_id"])


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text; rows without a ``doc_id`` stay.

    Texts are only shuffled where their id occurs more than once.
    """
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id").checkpoint()
    text_hash = max(docs.columns, key=len) + " hash"  # a name that no column has
    one_each = (keep_matching(docs, repeated, ["doc_id"]).withColumn(text_hash, F.xxhash64("text"))
                .dropDuplicates(["doc_id", text_hash]).drop(text_hash))
    return drop_matching(docs, repeated, ["doc_id"]).union(one_each)
