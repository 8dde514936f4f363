"""Whitening against numpy and exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from helpdesk_lake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"
NAN, INFINITE = float("nan"), float("inf")


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(vectors)], SCHEMA)


def integers(vectors):
    return [[int(np.floor(float(np.float32(c)) * 1024)) + 100_000 for c in v] for v in vectors]


def exact_covariance(x):
    n, size = len(x), len(x[0])
    means = [Fraction(sum(row[i] for row in x), n) for i in range(size)]
    return np.array([[float(sum((r[i] - means[i]) * (r[j] - means[j]) for r in x) / n) for j in range(size)] for i in range(size)])


@pytest.mark.parametrize("far", [1.0, 3e9])
def test_covariance_is_exact(spark, far):
    """Also where squares do not fit 64 bits."""
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(40, 5)) * [1, far, 2, 0.1, 1]).tolist()
    x = integers(vectors)
    rows = whitening.fixed_point(table(spark, vectors).repartition(3), "embedding")
    sums = whitening.column_sums(rows, 5)
    assert sums == [sum(column) for column in zip(*x, strict=True)]
    np.testing.assert_array_equal(whitening.covariance(rows, 40, sums), exact_covariance(x))


def test_whitened_rows(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(200, 10)) @ np.random.default_rng(3).normal(size=(10, 10))
    odd = [None, [None] + [0.0] * 9, [NAN] * 10, [INFINITE] + [0.0] * 9]
    rows = whitening.whiten(table(spark, vectors.tolist() + odd), "vec_id", "embedding").collect()
    assert len(rows) == 200 * 8 and {r.n for r in rows} == {200}
    assert rows[0].identity_error < 1e-9
    x = np.array(integers(vectors.tolist()))
    values, axes = np.linalg.eigh(exact_covariance(x.tolist()))
    got = np.zeros((200, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(((200 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    np.testing.assert_allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-7)


def test_few_dimensions_and_rows(spark):
    flat = whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]]), "vec_id", "embedding").collect()
    assert sorted((r.vec_id, r.component, r.whitened is None) for r in flat) == [(i, c, c == 2) for i in range(3) for c in (1, 2)]
    assert flat[0].identity_error < 1e-9
    one = whitening.whiten(table(spark, [[1.0, 2.0]]), "vec_id", "embedding").collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, None, None), (2, 0, None, None)]
    assert whitening.whiten(table(spark, [None]), "vec_id", "embedding").isEmpty()
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(table(spark, [[1.0], [1.0, 2.0]]), "vec_id", "embedding")


def test_query_returns_every_component(spark, data_root):
    out = whitening.whitened_embeddings(spark, f"{data_root}/sf0.001")
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    n = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").count()
    assert out.count() == 8 * n
