"""Whitening against numpy's covariance, and on odd vectors."""

import math

import numpy as np
import pytest

from clickwell.llm.whitening import covariance, whiten

VECTORS = "vec_id long, embedding array<float>, component string, vector int"


def table(spark, rows):
    return spark.createDataFrame([(vec_id, vector, "extra", 1) for vec_id, vector in rows], VECTORS).repartition(3)


def whole(vectors):
    return np.floor(np.array(vectors, dtype="float32").astype("float64") * 64).astype("int64") + 1_000_000


def test_whitened_values_agree_with_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 6)) * [5, 4, 3, 2, 1, 0.5] @ rng.normal(size=(6, 6))).astype("float32").tolist()
    found = whiten(table(spark, enumerate(vectors)), components=4).orderBy("vec_id", "component").toPandas()
    x = whole(vectors)
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - sums / n) @ directions / np.sqrt(variances))[:, :-5:-1]
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(n, 4)), np.abs(expected), atol=1e-8)
    assert [int(d) for d in found.deviation[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.explained[:4], variances[:-5:-1] / variances.sum())
    assert found.identity_error.max() < 1e-10 and set(found.n) == {n}


@pytest.mark.parametrize("scale", [1.0, 1e12])
def test_covariances_are_exact_for_entries_of_any_size(spark, scale):
    x = np.round(np.random.default_rng(4).normal(size=(40, 3)) * scale).tolist()
    n, sums, cross = covariance(spark.createDataFrame([(v,) for v in x], "vector array<double>").repartition(4), 3)
    rows = [[math.floor(64 * c) + 1_000_000 for c in v] for v in x]
    assert (n, sums) == (40, [sum(column) for column in zip(*rows, strict=True)])
    centred = [[n * c - s for c, s in zip(row, sums, strict=True)] for row in rows]
    assert cross == [[sum(row[a] * row[b] for row in centred) // n for b in range(3)] for a in range(3)]


def test_odd_vectors(spark):
    good = [(1, [1.0, 2.0, 0.5]), (1, [1.0, 2.0, 0.5]), (None, [0.0, 4.0, 0.5]), (4, [-3.0, 1.0, 0.5])]
    bad = [(5, None), (6, []), (7, [1.0, None, 2.0]), (8, [float("nan"), 1.0, 1.0]), (9, [1.0, float("inf"), 1.0]), (10, [1.0, 2.0]), (11, [1e30, 0.0, 0.0])]
    found = whiten(table(spark, good + bad)).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(vec_id) for vec_id, _ in good for _ in range(3))
    assert all((r.whitened is None) == (r.component == 3) and r.n == 4 for r in found)
    assert max(r.identity_error for r in found) < 1e-10
    same = whiten(table(spark, good[:2])).collect()
    assert len(same) == 6 and {(r.whitened, r.explained, r.identity_error) for r in same} == {(None, None, None)}
    assert whiten(table(spark, bad[:2])).count() == 0
