import itertools
import os
import random

import pytest

from marketmart.llm import near_copies
from marketmart.sources.tables import read_table

SCHEMA = "doc_id long, text string, component_id string, kept int"


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(rows, size, percent=80):
    """Smallest linked id of every doc_id, from all pairs."""
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def found(spark, rows, size):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    out = near_copies.near_copy_components(spark, docs, size).collect()
    assert len(out) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in out}


def edited_copies(count, words, edits, seed):
    """Made-up texts: copies of one text, each with some words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(count):
        text = list(base)
        for at in rng.sample(range(words), rng.randrange(edits + 1)):
            text[at] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize("size", [2, 5])
def test_odd_rows_and_edited_copies_match_all_pairs(spark, size):
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two", "Ünder Über", "ünder über",
             "a b " * 3000, "a b c", "a\x0bb\x0cc", *edited_copies(60, 80, 12, 1), *edited_copies(30, 40, 6, 2)]
    rows = list(enumerate(texts, 5))
    random.Random(3).shuffle(rows)
    assert found(spark, rows, size) == expected(rows, size)


def test_large_class_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", 20)
    monkeypatch.setattr(near_copies, "PIVOTS", 4)
    rows = list(enumerate([*edited_copies(150, 80, 14, 4), *edited_copies(5, 50, 3, 5)]))
    assert found(spark, rows, 2) == expected(rows, 2)


def test_documents_match_all_pairs(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]
    out = near_copies.near_copy_documents(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected(rows, 2)


def test_repeated_and_missing_ids_and_empty_table(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text, "", 0), (1, text, "", 0), (None, text, "", 0), (3, text, "", 0)], SCHEMA)
    out = sorted(near_copies.near_copy_components(spark, docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in out] == [
        (1, 1, True), (1, 1, True), (3, 1, False), (None, None, True)]
    assert near_copies.near_copy_components(spark, docs.limit(0)).collect() == []
