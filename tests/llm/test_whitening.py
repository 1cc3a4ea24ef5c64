"""Whitening against NumPy's symmetric eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import jobs, whitening
from gridlens.llm.bidiagonal import right_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("spread", [np.ones(12), np.logspace(0, -6, 12), np.r_[np.ones(6), np.zeros(6)], np.zeros(12)])
def test_values_and_vectors_of_a_triangular_factor(spread):
    x = np.random.default_rng(1).normal(size=(60, 12)) * spread
    r = np.linalg.qr(x, mode="r")
    values, vectors = right_vectors(r, 4)
    assert np.allclose(values, np.linalg.svd(r, compute_uv=False) ** 2, rtol=1e-12, atol=1e-25)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    assert np.allclose(r.T @ r @ vectors, vectors * values[:4], atol=1e-12 * max(1.0, values[0]))


def test_equal_singular_values():
    values, vectors = right_vectors(np.eye(9) * 3, 4)
    assert np.allclose(values, 9) and np.allclose(vectors.T @ vectors, np.eye(4))
    wilkinson = np.diag([abs(i) + 20.0 for i in range(-10, 11)]) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    factor = np.linalg.cholesky(wilkinson).T  # its largest values agree to fourteen digits
    values, vectors = right_vectors(factor, 4)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(wilkinson @ vectors, vectors * values[:4], atol=1e-10)


def test_components_equal_the_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 8)) * np.arange(1, 9) / 10).astype(np.float32)
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(900 + i, x[0].tolist(), None) for i in range(200)]
    odd = [(800, None, None), (801, [None] * 8, None), (802, [float("nan")] * 8, None), (803, [float("-inf")] * 8, None),
           (804, [1.0], None), (805, [], None)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(40).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(got) == 4 * len(rows) and not {r.vec_id for r in got} & {800, 801, 802, 803, 804, 805}

    whole = np.floor(x.astype(float) * 256).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    for c in range(4):
        mine = {r.vec_id: r for r in got if r.component == c + 1}
        want = (whole - fit.mean(0)) @ vectors[:, c] / np.sqrt(values[c])
        sign = np.sign(want[0] * mine[0].whitened)
        assert np.allclose([mine[i].whitened * sign for i in range(300)], want, atol=1e-9)
        assert all(r.n == n and abs(r.explained / (values[c] / values.sum()) - 1) < 1e-9 for r in mine.values())
    exact = {i: sum((n * int(v) - int(s)) ** 2 for v, s in zip(whole[i], fit.sum(0))) for i in range(300)}
    assert all(r.deviation == exact[r.vec_id] for r in got if r.vec_id < 300)
    assert got[0].identity_error < 1e-10


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None)] * 5, SCHEMA)
    out, found = whitening.whiten(same)
    assert [(r.whitened, r.deviation) for r in out.collect()] == [([], 0)] * 5 and found.count == 1
    assert whitening.whiten(same.limit(0))[0].count() == 0


def test_deviation_is_exact_or_null():
    w = whitening.Whitening(3_000_000_000, [7_000_000_001], np.ones((1, 1)), np.ones(1), np.ones(1))
    got = w.deviation(np.array([[2], [3], [2 ** 30]]))
    assert got[0] == 1_000_000_001 ** 2 and got[1] == 1_999_999_999 ** 2 and got.isna()[2]
