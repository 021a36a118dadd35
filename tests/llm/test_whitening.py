"""Whitening against numpy's own eigensolver, on small tables with unusable rows."""

from __future__ import annotations

import numpy as np
import pytest

from crewbook.llm import whitening

ROWS = "id long, embedding array<float>, x string, out string, whitened string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in enumerate(vectors)], ROWS)


@pytest.mark.parametrize("spectrum", [[5.0, 3.0, 2.0, 1.0, 0.5], [3.0, 2.0, 1.0], [2.0, 2.0, 1.0, 1.0], [1.0] * 6, [4.0, 0.0, 0.0], [7.0],
                                      [1e6, 1.0, 1e-6, 1e-9]])
def test_components_equal_the_eigenvectors(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))
    a = (turn * spectrum) @ turn.T
    values, vectors = whitening.leading_components((a + a.T) / 2, 4)
    assert np.allclose(values, spectrum[:4], atol=1e-12 * max(spectrum), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * max(spectrum), rtol=0)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    usable = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1).astype(np.float32).tolist()
    usable += [usable[0]] * 150  # one vector holds a third of the rows
    odd = [None, [], [None] + [0.0] * 5, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0, 2.0]]
    table = _table(spark, usable + odd)
    model = whitening.fit(table, components=3)
    got = {r["id"]: r for r in whitening.whiten(table, model).collect()}
    assert sorted(got) == list(range(len(usable)))
    x = np.floor(np.array(usable, float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    white = np.array([got[i]["whitened"] for i in range(len(x))])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert [int(got[i]["deviation"]) for i in range(len(x))] == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]
    assert model.identity_error < 1e-9 and model.n == n


def test_large_entries_keep_exact_deviations(spark):
    table = _table(spark, [[1e12, 0.0], [-1e12, 0.0], [0.0, 1e12]])
    got = whitening.whiten(table, whitening.fit(table)).orderBy("id").collect()
    far = 256 * int(np.float32(1e12))
    x = np.array([[far, 0], [-far, 0], [0, far]], object)
    assert [int(r["deviation"]) for r in got] == [int(d) for d in ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1)]


def test_tables_without_spread_or_rows(spark):
    same = _table(spark, [[1.0, 2.0]] * 3)
    assert [r["whitened"] for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[None, None]] * 3
    for empty in (_table(spark, []), _table(spark, [None, []])):
        assert whitening.fit(empty) is None
        assert whitening.whiten(empty, None).collect() == []
