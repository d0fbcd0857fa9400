"""The classifier trained by many tasks at once equals one fitted in one place."""

import numpy as np
import pytest

from batchferry.operators.training import train_softmax


def fitted(x, y, steps=100):
    x = np.hstack((np.asarray(x, float), np.ones((len(x), 1))))
    w = np.zeros((10, x.shape[1]))
    for _ in range(steps):
        odds = np.exp(x @ w.T)
        odds /= odds.sum(axis=1, keepdims=True)
        w -= 0.1 * (odds - np.eye(10)[y]).T @ x / len(x)
    return w


def as_array(rows, width):
    out = np.full((10, width + 1), np.nan)
    for r in rows:
        out[r.label, r.dim] = r.weight
    return out


@pytest.mark.parametrize("tasks", [1, 20])
def test_any_number_of_tasks_gives_the_same_weights(spark, tasks):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(500, 3)), rng.integers(0, 9, 500)
    rows = spark.createDataFrame([(int(b), a.tolist()) for a, b in zip(x, y, strict=True)], "label int, features array<double>").repartition(tasks)
    assert np.allclose(as_array(train_softmax(rows, 3).collect(), 3), fitted(x, y), atol=1e-12)
    assert {r.weight for r in train_softmax(rows.limit(0), 3).collect()} == {0.0}
