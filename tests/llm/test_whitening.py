"""Whitening against numpy's own eigenvalues, and the solver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from vaultkit.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, deviation string"


def table(spark, vectors, ids=None):
    """Vectors with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "x", "x") for i, v in zip(ids or range(len(vectors)), vectors)], SCHEMA)


def vectors(count, size=6):
    rng = np.random.default_rng(5)
    mixing = rng.standard_normal((size, size))
    return (rng.standard_normal((count, size)) @ mixing + 3).astype(np.float32).tolist()


def test_query_equals_numpy(spark, tmp_path):
    good = vectors(80)
    odd = [None, [], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    table(spark, good + [good[0]] * 40 + odd).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array(good, float) * 256).astype(int)
    n, sums = len(x), x.sum(0)
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * 120 and {r.n for r in found} == {n}
    for k in range(4):
        rows = {r.vec_id: r for r in found if r.component == k + 1}
        expected = (x - sums / n) @ parts[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([rows[i].whitened for i in range(80)])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert rows[100].whitened == rows[0].whitened
        assert [rows[i].deviation for i in range(80)] == ((n * x - sums) ** 2).sum(1).tolist()
        assert rows[0].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    assert max(r.identity_error for r in found) < 1e-9


@pytest.mark.parametrize("rows", [[], [None, []], [[1.0, 2.0]] * 3])
def test_tables_without_variance_give_no_rows(spark, rows):
    vectors = table(spark, rows)
    model = whitening.fit(vectors)
    assert model is None and whitening.whiten(vectors, model).count() == 0


def test_only_directions_with_variance_are_components(spark):
    model = whitening.fit(table(spark, [[float(i), 2.0 * i, 1.0] for i in range(9)]))
    assert len(model.eigenvalues) == 1 and model.identity_error < 1e-9


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10 ** 9, np.zeros(2, np.int64), np.eye(2), np.ones(2), 2.0)
    assert model.deviations(np.array([[1, 2], [3, 1]])) == [5 * 10 ** 18, None]


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 1, 0, 0], [3, 3 - 1e-12, 2, 2, 2, 1], [1] * 6, [1e9, 1, 1e-3, 0, 0, 0]])
def test_close_and_equal_eigenvalues_give_orthogonal_vectors(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    for matrix in (turn * spectrum @ turn.T, np.diag(np.array(spectrum, float))):
        diagonal, beside, back = whitening.householder(matrix)
        values = whitening.leading_eigenvalues(diagonal, beside, 4)
        found = back @ whitening.eigenvectors(diagonal, beside, values)
        scale = max(spectrum)
        assert np.abs(values - spectrum[:4]).max() < 1e-13 * scale
        assert np.abs(found.T @ found - np.eye(4)).max() < 1e-12
        assert np.abs(matrix @ found - found * values).max() < 1e-12 * scale
