"""Whitened embeddings against plain linear algebra, on vectors made up for the tests."""

import numpy as np
import pytest

from storeledger.llm.whitening import principal_components, whitened_components

VECTORS = "vec_id long, embedding array<float>, n string"  # `n` clashes with a result


def test_rows_equal_plain_algebra(spark):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(400, 12)) @ r.normal(size=(12, 12)) * 0.3).astype(np.float32)
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), "again")]
    bad = [(1000, None, ""), (1001, [1.0] * 11 + [None], ""), (1002, [1.0] * 11 + [float("nan")], ""), (1003, [-float("inf")] * 12, "")]
    got = whitened_components(spark.createDataFrame(rows + bad, VECTORS).repartition(5), components=5).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in rows]).astype(np.float32).astype(np.float64)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    c = x - total / n
    values, axes = np.linalg.eigh(c.T @ c / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 5 * n and set(got.n) == {n} and set(got.component) == {1, 2, 3, 4, 5}
    exact = {v[0]: sum((n * int(e) - int(t)) ** 2 for e, t in zip(row, total)) for v, row in zip(rows, x)}
    assert dict(zip(got.vec_id, got.deviation)) == exact
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for k in range(5):
        mine = got[got.component == k + 1].set_index("vec_id").loc[[v[0] for v in rows]]
        want = c @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(want @ mine.whitened.to_numpy())
        assert np.allclose(mine.whitened, sign * want, atol=1e-8)
        assert np.allclose(mine.explained, values[k] / values.sum())


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5],
    [5, 5 - 1e-9, 5 - 2e-9, 2, 2 - 1e-11, 1],
    [3, 3, 3, 1, 1, 1],
    [1e6, 1 + 1e-7, 1, 1e-3, 0, 0],
    [0, 0, 0, 0, 0, 0],
])
def test_eigenvectors_of_close_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(4).normal(size=(6, 6)))[0]
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, axes = principal_components(matrix)
    scale = max(values) or 1
    assert np.allclose(found, values, atol=2e-15 * scale, rtol=1e-14)
    assert np.abs(axes.T @ axes - np.eye(6)).max() < 1e-15
    exact = axes.astype(np.longdouble)
    assert np.abs(matrix @ exact - exact * found).max() < 2e-15 * scale


def test_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], ""), (2, [0.5, 0.25], ""), (3, [0.5], "short"), (4, [], "empty")], VECTORS)
    got = whitened_components(same).collect()
    assert len(got) == 8
    got = whitened_components(same.where("vec_id < 3")).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in got if r.vec_id == 1] == [
        (1, 0, None, None, None), (2, 0, None, None, None)
    ]
    huge = spark.createDataFrame([(1, [3e38], ""), (2, [-3e38], "")], VECTORS)
    assert [r.deviation for r in whitened_components(huge).collect()] == [None, None]


def test_no_vectors(spark):
    for rows in ([], [(1, None, "")]):
        got = whitened_components(spark.createDataFrame(rows, VECTORS))
        assert got.count() == 0 and len(got.columns) == 7
