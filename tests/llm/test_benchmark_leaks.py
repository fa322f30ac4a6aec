import os
import random

import numpy as np
import pandas as pd

from marketmart.llm.benchmark_leaks import (DIMENSIONS, PIECE_WORDS, POWER_PASSES, Pieces, common_subsequence, find_leaks,
                                            latent_space, leaked_documents)
from marketmart.sources.tables import read_table


def contained(docs, items):
    """Pairs where the document has the benchmark text's words in one run."""
    items = {i: b" " + b" ".join(t.encode().lower().split()) + b" " for i, t in items}
    return {(d, i) for d, text in docs for i, t in items.items()
            if t in b" " + b" ".join((text or "").encode().lower().split()) + b" "}


def in_order(item, text):
    """Share of the item's words that the text has in order, by dynamic programming."""
    item = item.lower().split()
    row = [0] * (len(item) + 1)
    for word in text.lower().split():
        old = row[:]
        for i, own in enumerate(item):
            row[i + 1] = old[i] + 1 if own == word else max(old[i + 1], row[i])
    return row[-1] / len(item)


def test_documents_with_whole_passages_are_found(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    expected = contained(read_table(spark, root, "documents").select("doc_id", "text").collect(),
                         read_table(spark, root, "benchmark").select("item_id", "text").collect())
    found = {(r.doc_id, r.item_id) for r in leaked_documents(spark, root).collect()}
    assert expected and expected <= found
    # What else is found are passages with changed words.
    docs, items = (dict(read_table(spark, root, t).select(i, "text").collect())
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert len(found - expected) < 0.1 * len(expected)
    assert all(in_order(items[i], docs[d]) >= 0.6 for d, i in found - expected)


def test_paraphrases_and_odd_rows(spark):
    # Made-up words; one document holds a passage with every seventh word replaced.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in (12, 30, 45, 60, 200)]
    other = lambda n: [word() for _ in range(n)]
    changed = [word() if i % 7 == 6 else w for i, w in enumerate(items[2])]
    texts = [other(50) + items[0] + other(33), other(500) + items[1], changed + other(9), other(40) + items[3][:20],
             other(3) + items[4][70:200], items[3], [], other(20000)]
    docs = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(texts)] + [(None, None, 0), (5, " ".join(items[3]), 0)],
                                 "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)] + [(9, None), (10, ""), (None, "x")],
                                      "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in find_leaks(spark, docs, benchmark).collect())
    assert found == [(0, 0), (1, 1), (2, 2), (4, 4), (5, 3), (5, 3)]
    assert find_leaks(spark, docs.limit(0), benchmark).collect() == []
    assert find_leaks(spark, docs, benchmark.limit(0)).collect() == []


def test_latent_space_learns_from_all_documents(spark):
    # Made-up words; against the singular vectors of the whole matrix of passages.
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(90)]
    topics = rng.dirichlet(np.full(90, 0.05), 3)
    texts = [" ".join(rng.choice(words, 150, p=topics[i % 3])) for i in range(5000)]
    pieces = Pieces.of(pd.DataFrame({"item_id": [1, 2], "text": [" ".join(words[:45]), " ".join(words[45:])]}))
    weights = np.r_[rng.uniform(1, 2, 90), 0].astype(np.float32)
    passages = [pieces.encode(t)[i:i + PIECE_WORDS] for t in texts for i in (0, 64, 128)]
    unit = lambda parts: (lambda m: m / np.linalg.norm(m, axis=1, keepdims=True))(
        np.stack([np.bincount(p, minlength=91) * weights for p in parts]))
    rows, own = unit(passages), unit(pieces.words)
    basis = np.random.default_rng(11).normal(size=(91, DIMENSIONS))
    for _ in range(POWER_PASSES):
        basis = np.linalg.qr(rows.T @ (rows @ basis) + len(rows) / 2 * own.T @ (own @ basis))[0]
    encoded = spark.createDataFrame([(pieces.encode(t).tobytes(),) for t in texts], "words binary")
    found = latent_space(encoded, pieces, weights, len(passages))
    assert np.allclose(np.abs((found * basis).sum(axis=0))[:20], 1, atol=1e-3)


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 2, 5]), [9, 1, 3, 2, 2, 5]) == 4
