import os

import numpy as np
import pytest

from marketmart.llm.whitening import largest_components, whiten_vectors, whitened_embeddings
from marketmart.sources.tables import read_table


def check(rows, vectors, components=32):
    """Every row against numpy's own eigenvectors, up to their signs."""
    x = np.floor(64 * np.array([v for _, v in vectors], np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    expected = centred @ basis / np.sqrt(values)
    deviations = [sum((n * int(e) - int(s)) ** 2 for e, s in zip(row, sums)) for row in x]
    found = {}
    for r in rows:
        found.setdefault(r.vec_id, {})[r.component] = r
    assert len(rows) == n * len(values) and sorted(found) == sorted(i for i, _ in vectors)
    whitened = np.array([[found[i][c + 1].whitened for c in range(len(values))] for i, _ in vectors])
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened - signs * expected).max() < 1e-8
    for (i, _), deviation in zip(vectors, deviations):
        assert all(int(r.deviation) == deviation and r.n == n and r.identity_error < 1e-9 for r in found[i].values())
    shares = [found[vectors[0][0]][c + 1].explained for c in range(len(values))]
    assert np.allclose(shares, values / np.trace(centred.T @ centred / n), rtol=1e-10)


def test_embeddings(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    vectors = [tuple(r) for r in read_table(spark, root, "embeddings").select("vec_id", "embedding").collect()]
    check(whitened_embeddings(spark, root).collect(), vectors)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=5).tolist()) for i in range(40)]
    odd = [(100, None), (101, []), (102, [1.0, None, 1.0, 1.0, 1.0]), (103, [float("inf")] * 5), (104, [float("nan")] * 5),
           (105, [1.0, 2.0]), (106, [1e300] * 5)]
    schema = "vec_id long, embedding array<double>, n string"
    rows = whiten_vectors(spark, spark.createDataFrame([(*r, "x") for r in good + odd], schema)).collect()
    check(rows, good)
    for some in ([], good[:1], good[:1] * 3, odd[:5]):
        assert whiten_vectors(spark, spark.createDataFrame([(*r, "x") for r in some], schema)).collect() == []


@pytest.mark.parametrize("values", [
    np.arange(64, 0, -1.0), 0.5 ** np.arange(64), np.ones(64), np.r_[np.full(20, 3.0), np.full(20, 1.0), np.zeros(24)],
    np.r_[5.0, np.full(50, 1.0), np.full(13, 0.5)], 1 + 1e-7 * np.arange(64), np.r_[1e12, np.ones(3)], [2.0], [1.0, 1.0]])
def test_no_component_is_missed(values):
    """Spectra that are even, steep, flat, of low rank, crowded or nearly equal."""
    values = np.sort(np.array(values))[::-1]
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, basis = largest_components(matrix)
    kept = values[:32][values[:32] > 1e-12 * values[0]]
    assert np.abs(found - kept).max() < 1e-12 * values[0]
    assert np.abs(matrix @ basis - basis * found).max() < 1e-12 * values[0]
    assert np.abs(basis.T @ basis - np.eye(len(kept))).max() < 1e-12
