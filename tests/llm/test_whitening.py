"""Whitening against numpy's eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm.whitening import fit, whitened


def frame(spark, rows, kind="double"):
    return spark.createDataFrame([(i, None if r is None else [float(x) for x in r]) for i, r in enumerate(rows)],
                                 f"id long, vector array<{kind}>")


def test_components_are_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    values = np.floor(rng.normal(size=(400, 9)) * [90, 70, 50, 40, 30, 20, 10, 5, 0] @ rng.normal(size=(9, 9)))
    df = frame(spark, [*values, *values[:150], None])  # repeated vectors count once
    model = fit(df)
    variance, axes = np.linalg.eigh(np.cov(values.T, bias=True))
    assert model.count == 400 and model.error < 1e-9
    for i in range(4):
        axis = axes[:, -1 - i]
        assert np.allclose(model.components[i] * np.sign(axis @ model.components[i]), axis, atol=1e-10)
        assert np.isclose(model.explained[i], variance[-1 - i] / variance.sum())
    got = {r.id: r.whitened for r in whitened(df.withColumn("whitened", F.lit(0)), model).collect()}
    assert len(got) == 551 and got[550] is None and got[0] == got[400]
    want = (values - values.mean(0)) @ model.components.T / np.sqrt(variance[::-1][:4])
    assert np.allclose([got[i] for i in range(400)], want, atol=1e-8)


def test_equal_deviations_are_all_found(spark):
    model = fit(frame(spark, np.eye(5) * 7))
    assert len(model.components) == 4 and np.allclose(model.deviations, 7 / np.sqrt(5)) and model.error < 1e-9


@pytest.mark.parametrize("rows, count, found", [([], 0, 0), ([None], 0, 0), ([[1, 2]] * 3, 1, 0), ([[]], 1, 0),
                                                ([[1], [3, 0], [5, 0, 0]], 3, 1)])
def test_directions_without_variance_are_left_out(spark, rows, count, found):
    df = frame(spark, rows)
    model = fit(df)
    assert (model.count, len(model.components)) == (count, found)
    assert [len(r.whitened) for r in whitened(df.where("vector IS NOT NULL"), model).collect()] == [found] * sum(r is not None for r in rows)
