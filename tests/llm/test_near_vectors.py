import os

import numpy as np

from marketmart.llm import near_vectors as nv
from marketmart.llm.near_vectors import near_vector_components, near_vectors
from marketmart.sources.tables import read_table


def all_pairs(rows):
    """Linked ids of every vector, by brute force in double precision."""
    found = {r.vec_id: set() for r in rows}
    by_label = {}
    for r in rows:
        if r.label is not None and r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding):
            by_label.setdefault((r.label, len(r.embedding)), []).append(r)
    for group in by_label.values():
        v = np.array([r.embedding for r in group], np.float64)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        for i, j in np.argwhere(v @ v.T >= 0.98):
            if i != j:
                found[group[i].vec_id].add(group[j].vec_id)
    return found


def audit(rows, out):
    """Recall of links; no vector may have more links than there are."""
    expected = all_pairs(rows)
    assert len(out) == len(rows)
    assert all(r.n_links <= len(expected[r.vec_id]) for r in out)
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)
    total = sum(map(len, expected.values()))
    return sum(r.n_links for r in out) / total if total else 1.0


def test_recall_on_embeddings(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    rows = read_table(spark, root, "embeddings").collect()
    assert audit(rows, near_vectors(spark, root).collect()) >= 0.98


def test_crowded_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=16)
    data = [(i, (base + rng.normal(size=16) * 0.12).tolist(), 1, "x") for i in range(700)]
    data += [(1000 + i, rng.normal(size=16).tolist(), i % 3, "x") for i in range(300)]
    data += [(2000, None, 1, ""), (2001, [0.0] * 16, 1, ""), (2002, [float("nan")] * 16, 1, ""), (2003, [None, 1.0], 1, ""),
             (2004, data[0][1], None, ""), (2005, data[0][1], 2, ""), (2006, [2 * x for x in data[1][1]], 1, ""),
             (2007, data[1][1], 1, ""), (2008, [], 1, ""), (2009, [1e300] * 16, 1, "")]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, component_id string")
    assert audit(frame.collect(), near_vector_components(spark, frame).collect()) >= 0.95
    assert near_vector_components(spark, frame.limit(0)).collect() == []


def test_a_crowd_over_many_shards_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(nv, "SHARD_VECTORS", 40)
    rng = np.random.default_rng(6)
    base = rng.normal(size=16)
    data = [(i, (base + rng.normal(size=16) * 0.1).tolist(), 1) for i in range(800)]
    frame = spark.createDataFrame(data + [(900, data[0][1], 1)], "vec_id long, embedding array<double>, label int")
    out = near_vector_components(spark, frame).collect()
    assert audit(frame.collect(), out) >= 0.99
    assert len({r.component_id for r in out if r.n_links}) == 1


def test_missed_links_are_found_by_all_pairs():
    v = np.random.default_rng(7).normal(size=(50, 8)).astype(np.float32)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    # A graph without any edge: a walk sees nothing but its start.
    found = nv.audited_search(v, v, np.full((50, 1), -1, np.int32), 0.98)
    assert [f.tolist() for f in found] == [[i] for i in range(50)]
