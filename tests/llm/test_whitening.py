"""Components equal those of a dense eigensolver; rows that are no vectors do no harm."""

from __future__ import annotations

import numpy as np
import pytest

from martlake.llm import whitening


def expected(vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(256 * vectors.astype(np.float64))
    fit = np.unique(x, axis=0)
    values, columns = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, columns = values[::-1], columns[:, ::-1]
    deviation = np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1)
    return (x - fit.mean(axis=0)) @ (columns / np.sqrt(values))[:, :wanted], values / values.sum(), deviation


@pytest.mark.parametrize("d, stretch", [(3, 1.0), (64, 1.0), (64, 3.0), (150, 1.2)])
def test_components_equal_dense_ones(spark, d, stretch):
    draw = np.random.default_rng(d)
    vectors = (draw.standard_normal((900, d)) * np.linspace(stretch, 1, d) * 0.3).astype(np.float32)
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 300, axis=0)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = whitening.whiten(rows).orderBy("vec_id", "component").toPandas()
    k = min(d, 4)
    white, explained, deviation = expected(vectors, k)
    got = found["whitened"].to_numpy().reshape(-1, k)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-8)
    assert np.allclose(found["explained"][:k], explained[:k], rtol=1e-10) and found["identity_error"].max() < 1e-10
    assert set(found["n"]) == {900} and (found["deviation"].to_numpy().reshape(-1, k)[:, 0] == deviation).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [1.0, inf]), (5, []), (6, [1.0])]
    good = [(None, [0.1, -0.0]), (7, [0.5, -0.5]), (7, [0.5, -0.5]), (8, [-0.3, 0.2])]
    rows = spark.createDataFrame([(*r, 0, 0) for r in odd + good], "vec_id long, embedding array<float>, x int, part int")
    found = whitening.whiten(rows).collect()
    assert sorted(str(r["vec_id"]) for r in found if r["component"] == 1) == ["7", "7", "8", "None"] and {r["n"] for r in found} == {3}
    assert whitening.whiten(rows.filter("vec_id < 6")).collect() == [] == whitening.whiten(rows.filter("false")).collect()
    same = whitening.whiten(rows.filter("vec_id = 7")).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in same)
