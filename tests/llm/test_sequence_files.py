import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketmart.llm import sequence_files
from marketmart.llm.tokens import default_tokenizer_file
from marketmart.session import new_run_dir
from marketmart.sources.tables import read_table


def expected(rows):
    """Digest of every document, encoded text by text."""
    tokenizer, start, out = Tokenizer.from_file(default_tokenizer_file()), 0, []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_documents_round_trip(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").orderBy("doc_id").collect()]
    found = sequence_files.document_sequences(spark, root)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == expected(rows)


def test_odd_texts_and_random_access(spark):
    texts = ["It's  A test\x1cof., ,.x 1.5 a.b.", None, "", "é É. İ ΣΣ. K", "<|endoftext|>, <|ENDOFTEXT|>",
             "word " * 9000, "\U0001f600‍　x", "..,, don't. we'LL, ", "a\x85b\x0bc", "new | words x|y || |z |"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, start string")
    folder = new_run_dir(spark, "sequences")
    sequence_files.write_sequences(spark, docs, folder, default_tokenizer_file(), length=16)
    back = sequence_files.read_documents(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in back] == expected(rows)

    local = folder.removeprefix("file:")
    parts = sorted(p for p in os.listdir(local) if p.startswith("part-") and p.endswith(".arrow"))
    ids = []
    for part in parts:
        with pa.memory_map(os.path.join(local, part)) as source:
            file = sequence_files.SequenceFile(source)
            for number in range(sum(file.reader.get_batch(i).num_rows for i in range(file.reader.num_record_batches))):
                tokens, mask = file.sequence(number)
                assert len(tokens) == len(mask) == 16
                ids += tokens[mask].tolist()
    assert ids == np.frombuffer(b"".join(r.ids for r in back), "<u4").tolist()


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a"), (2, "a"), (None, "b"), (1, "c")], "doc_id long, text string")
    folder = new_run_dir(spark, "sequences")
    sequence_files.write_sequences(spark, docs, folder, default_tokenizer_file())
    back = sequence_files.read_documents(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in back] == [(None, 0), (1, 2), (2, 4), (2, 6)]
    folder = new_run_dir(spark, "sequences")
    sequence_files.write_sequences(spark, docs.limit(0), folder, default_tokenizer_file())
    assert sequence_files.read_documents(spark, folder).collect() == []
