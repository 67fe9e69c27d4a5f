"""Whitened embeddings against plain arithmetic on small tables."""

from fractions import Fraction

import numpy as np
import pytest

from cinegrid.llm.whitening import cross_products, whitened_components

TABLE = "vec_id long, embedding array<double>, n long"


def plain(x):
    """Grid values, exact deviations and covariance of the vectors ``x``."""
    grid = [[int(np.floor(64 * c)) + 1_000_000 for c in row] for row in x]
    n, sums = len(grid), [sum(c) for c in zip(*grid)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in grid]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(row, sums)] for row in grid])
    return deviation, centred, centred.T @ centred / n


def test_whitened_values_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 40)) @ rng.normal(size=(40, 40)) / 6
    x[100:150] = x[:50]
    odd = [(900, None, 1), (901, [None] * 40, 1), (902, [float("nan")] * 40, 1), (903, [float("inf")] + [0.0] * 39, 1), (904, [], 1)]
    got = whitened_components(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + odd, TABLE)).toPandas()
    deviation, centred, covariance = plain(x)
    assert len(got) == 500 * 32 and set(got["n"]) == {500}
    assert got[got.component == 1].set_index("vec_id")["deviation"].sort_index().tolist() == deviation
    z = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(z.T @ z / 500 - np.eye(32)).max() < 1e-9 and got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    values, directions = np.linalg.eigh(covariance)
    want = centred @ directions[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert np.allclose(np.abs(z), np.abs(want), atol=1e-7)
    explained = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[::-1][:32] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("spread", [3, 1 << 20, 1 << 61])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(4).integers(-spread, spread, (130, 5))
    want = x.astype(object).T @ x.astype(object)
    assert (cross_products(x) == want).all()


def test_vectors_without_variance_and_of_other_lengths(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 5.0]), (3, [7.0]), (4, [1e300, 0.0]), (5, [0.0, 0.0]), (5, [0.0, 0.0])]
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    by = {(r["vec_id"], r["component"]): r for r in got}
    assert [abs(by[1, c]["whitened"]) for c in (1, 2, 3)] == pytest.approx([1, 0, 0]) and by[1, 1]["explained"] == pytest.approx(1)
    assert by[1, 1]["deviation"] == 128**2 and by[3, 1]["whitened"] == 0 and by[3, 1]["n"] == 1
    assert by[4, 1]["deviation"] is None and by[4, 1]["n"] == 3 and len(got) == 6 + 1 + 6
    assert whitened_components(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
