"""Training sequences as Arrow files with random access.

A dataset is a folder of ``part-NNNNN.arrow`` files in the Arrow IPC file
format. Each record batch holds equal-length sequences as fixed-size lists:
``ids`` and ``mask`` (false on the padding after the last document of a file).
A mapped file gives any sequence as a view without a copy. Beside each file,
``part-NNNNN.index`` tells where its documents begin, and the ``manifest``
table lists the files with their sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tokens import default_tokenizer_file, encoder
from marketmart.session import new_run_dir, shared_dir
from marketmart.sources.tables import read_table

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 1


class SequenceWriter:
    """Cuts a stream of token ids into equal sequences and writes them in batches."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                                 "mask": pa.list_(pa.bool_(), length)})
        self.writer = ipc.new_file(sink, self.schema)
        self.pending: list[np.ndarray] = []
        self.waiting = self.total = 0

    def add(self, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._flush(self.length * BATCH_SEQUENCES)

    def _flush(self, batch: int) -> None:
        ids = np.concatenate(self.pending)
        full = len(ids) // batch * batch
        for low in range(0, full, batch):
            self._write(ids[low:low + batch], batch)
        self.pending, self.waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._flush(self.length * BATCH_SEQUENCES)
        if self.waiting:
            ids = np.concatenate(self.pending)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


class SequenceFile:
    """Reads sequences, or runs of tokens, of one file at any position."""

    def __init__(self, source):
        self.reader = ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def _batch(self, number: int) -> pa.RecordBatch:
        if self.at != number:
            self.at, self.batch = number, self.reader.get_batch(number)
        return self.batch

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of one sequence."""
        batch = self._batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return (batch.column("ids")[row].values.to_numpy(),
                batch.column("mask")[row].values.to_numpy(zero_copy_only=False))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream of ids."""
        size, found = self.length * BATCH_SEQUENCES, []
        while count:
            low = start % size
            ids = self._batch(start // size).column("ids").flatten().to_numpy()[low:low + count]
            found.append(ids)
            start, count = start + len(ids), count - len(ids)
        return found[0] if len(found) == 1 else np.concatenate(found or [np.empty(0, np.uint16)])


def _write_part(folder: str, tokenizer_json: str, end_id: int, length: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, attempt = f"part-{TaskContext.get().partitionId():05d}", uuid.uuid4().hex
        end = np.array([end_id], encode.dtype).tobytes()
        ids, sizes = [], []
        with store.open_output_stream(f"{path}/.{name}.{attempt}") as sink:
            writer = SequenceWriter(sink, encode.dtype, length)
            for batch in batches:
                for low in range(0, len(batch), 256):
                    for doc_id, tokens in zip(batch.doc_id[low:low + 256],
                                              encode.encode(list(batch.text[low:low + 256]))):
                        tokens = np.frombuffer(tokens + end, encode.dtype)
                        writer.add(tokens)
                        ids.append(None if pd.isna(doc_id) else int(doc_id))
                        sizes.append(len(tokens))
            writer.close()
        index = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        with store.open_output_stream(f"{path}/.{name}.{attempt}.index") as sink, \
                ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        # A repeated task writes the same contents under the same names.
        store.move(f"{path}/.{name}.{attempt}", f"{path}/{name}.arrow")
        store.move(f"{path}/.{name}.{attempt}.index", f"{path}/{name}.index")
        yield pd.DataFrame({"part": [name], "documents": [len(ids)], "tokens": [writer.total]})
    return write


def write_sequences(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str,
                    end_id: int = END_ID, length: int = SEQUENCE_LENGTH) -> None:
    """Write the ids of all ``docs`` in ascending doc_id order.

    ``docs`` needs ``doc_id`` (long) and ``text``; further columns are ignored.
    Every document is its whole text's ids plus ``end_id``; a missing or empty
    text gives the end id alone. Rows without a doc_id come first, and rows
    that repeat one follow each other in order of their texts' hashes.
    ``folder`` is a new folder that all executors can reach, given as a URI or
    an absolute path. The number of files is ``spark.sql.shuffle.partitions``.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    order = ["doc_id", F.xxhash64("text")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInPandas(_write_part(folder, tokenizer_json, end_id, length), "part string, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))


def _read_part(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, start in zip(batch.part, batch.start):
                opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
                with opened(f"{path}/{part}.index") as source:
                    index = ipc.open_file(source).read_all().to_pandas(integer_object_nulls=True)
                with opened(f"{path}/{part}.arrow") as source:
                    file, at = SequenceFile(source), 0
                    for low in range(0, len(index), 1000):
                        rows = index[low:low + 1000]
                        begins = at + np.cumsum(np.r_[0, rows.n_tokens])
                        yield pd.DataFrame({
                            "doc_id": rows.doc_id, "start": start + begins[:-1], "n_tokens": rows.n_tokens,
                            "ids": [file.tokens(b, n).astype("<u4").tobytes()
                                    for b, n in zip(begins[:-1].tolist(), rows.n_tokens.tolist())]})
                        at = int(begins[-1])
    return read


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a dataset, read back from its files.

    Returns ``doc_id``, ``start`` (ids before it in the dataset), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). The driver handles
    one manifest row per file.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").where("documents > 0").toPandas().sort_values("part")
    starts = [int(n) for n in np.cumsum([0, *manifest.tokens])[:-1]]
    parts = spark.createDataFrame(list(zip(manifest.part, starts)), "part string, start long")
    return (parts.repartition(max(1, len(manifest)))
            .mapInPandas(_read_part(folder), "doc_id long, start long, n_tokens long, ids binary"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Encode all ``documents``, write them as sequence files and digest what the files hold."""
    shared_dir(spark)
    folder = new_run_dir(spark, "sequences")
    write_sequences(spark, read_table(spark, root, "documents"), folder, default_tokenizer_file())
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
