"""Whitening against the eigenvectors of a covariance that numpy computes whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from creditwh.llm.whitening import fit_whitening, whitened

COLUMNS = "vec_id long, x array<double>"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if row is None else list(map(float, row))) for i, row in enumerate(rows)], COLUMNS)


def test_equals_the_whole_covariance(spark):
    """A long block of close variances, far from zero, with unusable vectors between."""
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 40)) * np.linspace(2.0, 1.0, 40) + 1e5
    bad = [None, [], [np.nan] * 40, [np.inf] + [0.0] * 39, [1.0, 2.0]]
    vectors = frame(spark, [*x, *bad]).repartition(5)
    model = fit_whitening(vectors, "x", 4)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    np.testing.assert_allclose(model.variances, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs(model.components @ directions), np.eye(4), atol=1e-8)
    assert model.count == 900 and model.identity_error < 1e-10
    rows = vectors.select("vec_id", whitened(F.col("x"), model).alias("w")).orderBy("vec_id").collect()
    white = np.array([r.w for r in rows[:900]])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-8)
    assert [r.w for r in rows[900:]] == [None] * len(bad)


def test_tables_without_enough_variance(spark):
    one = fit_whitening(frame(spark, [[1.0, 2.0, 3.0]] * 4), "x", 2)
    assert one.count == 4 and len(one.variances) == 0
    line = fit_whitening(frame(spark, [[n, 2.0 * n, 5.0] for n in range(9)]), "x", 2)
    assert len(line.variances) == 1
    np.testing.assert_allclose(np.abs(line.components[0]), np.array([1, 2, 0]) / 5**0.5, atol=1e-9)
    nothing = frame(spark, [None])
    empty = fit_whitening(nothing, "x", 2)
    assert empty.count == 0 and nothing.select(whitened(F.col("x"), empty)).first()[0] is None
