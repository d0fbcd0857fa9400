"""Training a linear classifier where the rows lie, with all tasks in every step.

The rows are packed into matrices once and kept on the executors.  Every step is
a small job over them: each task computes the gradient over its own rows for the
weights it is sent, and only these sums, one small array a task, come back.
There may be any number of tasks, also more than run at a time, and matrices of a
lost executor are packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchferry.functions.schema import spark_struct
from batchferry.session import prepare

WEIGHTS = spark_struct("label int, dim int, weight double")


def gradient(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of the summed log loss of softmax regression; the last column of rows is 1."""
    scores = rows @ weights.T
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    odds[np.arange(len(labels)), labels] -= 1
    return odds.T @ rows


def packed(rows: DataFrame, width: int) -> DataFrame:
    """rows (label, features) as matrices with a last column of 1, one for each Arrow batch."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            matrix = np.hstack((values.astype(np.float64), np.ones((batch.num_rows, 1))))
            labels = batch.column("label").to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "matrix": [matrix.tobytes()], "labels": [labels.tobytes()]})

    return rows.select("label", "features").mapInArrow(pack, "n long, matrix binary, labels binary")


def summed_gradient(matrices: DataFrame, weights: np.ndarray) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weights.shape)
        for matrix, labels in ((m.as_buffer(), y.as_buffer()) for b in batches for m, y in zip(b.column("matrix"), b.column("labels"), strict=True)):
            total += gradient(np.frombuffer(matrix).reshape(-1, weights.shape[1]), np.frombuffer(labels, np.int64), weights)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    found = matrices.select("matrix", "labels").mapInArrow(add, "sums binary").collect()
    return sum((np.frombuffer(r.sums).reshape(weights.shape) for r in found), np.zeros(weights.shape))


def train_softmax(rows: DataFrame, width: int, classes: int = 10, steps: int = 100, rate: float = 0.1) -> DataFrame:
    """Weights of softmax regression after `steps` steps of gradient descent from
    0 on the mean loss: label, dim (from 0; `width` for the bias) and weight.

    rows has label (0 to classes - 1) and features (an array of `width` numbers),
    none null.  Without rows all weights stay 0."""
    spark = prepare(rows.sparkSession)
    matrices = packed(rows, width).persist()
    try:
        n, weights = matrices.groupBy().sum("n").first()[0], np.zeros((classes, width + 1))
        for _ in range(steps if n else 0):
            weights = weights - rate / n * summed_gradient(matrices, weights)
    finally:
        matrices.unpersist()
    return spark.createDataFrame([(k, d, float(w)) for (k, d), w in np.ndenumerate(weights)], WEIGHTS)
