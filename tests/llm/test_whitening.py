"""Whitened embeddings against plain exact arithmetic, on vectors invented for the test."""

from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from custodia.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


def plain_products(x):
    return [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j], strict=True)) if j >= i else 0
             for j in range(x.shape[1])] for i in range(x.shape[1])]


@pytest.mark.parametrize("reach", [1, 2, 1000, 1 << 40])
def test_bit_planes_give_exact_cross_products(reach):
    x = np.random.default_rng(reach).integers(-reach, reach, (131, 5))
    assert whitening.cross_products(x).tolist() == plain_products(x)


def test_whitened_vectors_equal_exact_arithmetic(spark):
    r = np.random.default_rng(3)
    good = (r.normal(size=(300, 4)) @ r.normal(size=(4, 4))).tolist()
    good += [good[0], good[0]]
    odd = [None, [], [1.0], [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]
    rows = [(i, v, "x", "y") for i, v in enumerate([*good, *odd])]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), 3).collect()
    assert sorted((f.vec_id, f.component) for f in found) == [(i, c) for i in range(302) for c in (1, 2, 3)]

    x = [[floor(1024 * Fraction(c)) + 100_000 for c in v] for v in good]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    gaps = [[n * a - s for a, s in zip(v, sums, strict=True)] for v in x]
    covariance = np.array([[sum(g[i] * g[j] for g in gaps) / n ** 3 for j in range(4)] for i in range(4)])
    variances = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert {f.vec_id: f.deviation for f in found} == {i: Decimal(sum(a * a for a in g)) for i, g in enumerate(gaps)}
    whitened = np.zeros((n, 3))
    for f in found:
        whitened[f.vec_id, f.component - 1] = f.whitened
        assert f.explained == pytest.approx(variances[f.component - 1] / variances.sum())
        assert f.n == n and f.identity_error < 1e-9
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)
    # Scaled back by its deviation, a coordinate is the projection on an eigenvector.
    back = np.linalg.lstsq(np.array(gaps) / n, whitened * np.sqrt(variances[:3]), rcond=None)[0]
    assert covariance @ back == pytest.approx(back * variances[:3], rel=1e-6, abs=1e-3)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten_gives_no_rows(spark, vectors):
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)]
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], "x", "y") for i in range(20)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
