"""Networks with one hidden layer, trained where their rows are.

Every task goes through its own rows in small batches, starting from the shared weights, and the mean of what the tasks
reach is shared again. Only weights travel, and a task holds one batch of rows at a time, so neither memory nor the number
of passes grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 512
RATE = 0.01


@dataclass(frozen=True)
class Shape:
    """Inputs and hidden units; ``indicators`` if a row lists its inputs that are 1 instead of the values of all."""

    inputs: int
    hidden: int
    indicators: bool

    @property
    def size(self) -> int:
        return (self.inputs + 2) * self.hidden + 1

    def layers(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of the weights into the hidden layer, its offsets, the weights out of it, and the last offset."""
        w, b, v, c = np.split(flat, np.cumsum([self.inputs * self.hidden, self.hidden, self.hidden]))
        return w.reshape(self.inputs, self.hidden), b, v, c

    def matrix(self, rows: pa.ListArray) -> np.ndarray:
        values = rows.flatten().to_numpy(zero_copy_only=False)
        if not self.indicators:
            return values.astype(np.float32).reshape(len(rows), self.inputs)
        x = np.zeros((len(rows), self.inputs), np.float32)
        x[np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy(zero_copy_only=False)), values] = 1
        return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def gradient(shape: Shape, flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient of the mean log loss over the rows, and the sum of their losses."""
    w, b, v, c = shape.layers(flat)
    h = sigmoid(x @ w + b)
    p = sigmoid(h @ v + c)
    error = (p - y) / len(y)
    back = np.outer(error, v) * h * (1 - h)
    loss = -np.log(np.where(y == 1, p, 1 - p)).sum(dtype=float)
    return np.concatenate([(x.T @ back).ravel(), back.sum(0), h.T @ error, [error.sum()]]).astype(np.float32), loss


def train_pass(shape: Shape, state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over a task's rows by Adam; ``state`` has the weights and the running means of gradient and square."""
    (flat, mean, square), rows, loss = state.copy(), 0, 0.0
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            part = batch.slice(at, BATCH)
            g, lost = gradient(shape, flat, shape.matrix(part.column(0)), part.column(1).to_numpy(zero_copy_only=False))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            flat -= RATE * mean / (np.sqrt(square) + 1e-6)
            rows, loss = rows + len(part), loss + lost
    if rows:
        yield pa.RecordBatch.from_pydict({"rows": [rows], "loss": [loss], "state": [np.stack([flat, mean, square]).tobytes()]})


@dataclass(frozen=True)
class Network:
    shape: Shape
    flat: np.ndarray
    column: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the vector of both classes' probabilities."""
        shape, flat = self.shape, self.flat

        @F.arrow_udf("double")
        def positive(rows: pa.Array) -> pa.Array:
            w, b, v, c = shape.layers(flat)
            parts = [sigmoid(sigmoid(shape.matrix(rows.slice(at, BATCH)) @ w + b) @ v + c) for at in range(0, len(rows), BATCH)]
            return pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

        scored = df.withColumn("_p", positive(self.column))
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))).drop("_p")


def fit_network(train: DataFrame, column: str, label: str, shape: Shape, seed: int, passes: int, least_gain: float = 0.002) -> Network:
    """Train on the array ``column`` until a pass lowers the mean log loss by less than ``least_gain`` of it.

    ``train`` is read once for each pass, so it should be stored, with rows in no order that matters.
    """
    flat = np.random.default_rng(seed).normal(0, 0.1, shape.size)
    state, before = np.stack([flat, np.zeros(shape.size), np.full(shape.size, 1e-8)]).astype(np.float32), np.inf
    rows = train.select(column, F.col(label).cast("float").alias("y"))
    for _ in range(passes):
        start = state
        done = rows.mapInArrow(lambda batches: train_pass(shape, start, batches), "rows long, loss double, state binary")
        total, loss, state = 0, 0.0, np.zeros(start.shape)
        for part in done.collect():  # one row of weights for each task
            total, loss = total + part.rows, loss + part.loss
            state += part.rows * np.frombuffer(part.state, np.float32).reshape(start.shape)
        if not total:
            return Network(shape, start[0], column)
        state = (state / total).astype(np.float32)
        if loss / total > before * (1 - least_gain):
            break
        before = loss / total
    return Network(shape, state[0], column)
