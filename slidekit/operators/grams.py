"""Second moments of features and label per group: one pass over the rows, after which linear fits, their errors
and correlations follow from small matrices.

The moments of a group are the matrix Z'Z of its rows Z = (1, features, label).  They can be added, so those
of all groups but one are the sum less that group's."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.session import ship_package


def group_moments(df: DataFrame, group: str, size: int, features: str = "features",
                  label: str = "label") -> DataFrame:
    """``group`` and ``moments``, the flattened (size + 2) x (size + 2) matrix.  Rows must be complete.

    A task adds up the groups of one batch at a time and passes on one matrix for each, so its memory
    does not grow with the number of groups."""
    side = size + 2

    def run(batches):
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            z = np.ones((batch.num_rows, side))
            z[:, 1:-1] = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            z[:, -1] = batch.column(2).to_numpy(zero_copy_only=False)
            own = codes.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            present = np.unique(own)
            names = codes.dictionary.take(pa.array([None if i < 0 else i for i in present], pa.int32()))
            sums = [(z[own == i].T @ z[own == i]).ravel() for i in present]
            yield pa.RecordBatch.from_arrays([names, pa.array(sums, pa.list_(pa.float64()))], [group, "moments"])

    ship_package(df.sparkSession)
    kind = df.schema[group].dataType.simpleString()
    parts = df.select(group, features, F.col(label).cast("double")).mapInArrow(
        run, f"`{group}` {kind}, moments array<double>")
    return sum_moments(parts, group)


def sum_moments(moments: DataFrame, *keys: str) -> DataFrame:
    """Adds moments up per key, or all of them."""
    total = Summarizer.sum(array_to_vector("moments"))
    # A constant key keeps a table without rows from becoming a row without moments.
    return moments.groupBy(*(keys or [F.lit("all")])).agg(total.alias("m")).select(*keys, vector_to_array("m").alias("moments"))


def least_squares(moments: np.ndarray) -> np.ndarray:
    """Intercept and weights with the least squared error, the shortest such vector if there are several."""
    return np.linalg.pinv(moments[:-1, :-1], rcond=1e-13, hermitian=True) @ moments[:-1, -1]


def squared_error(moments: np.ndarray, weights: np.ndarray) -> float:
    """Sum of squared errors of intercept and weights over the rows behind ``moments``."""
    signed = np.append(weights, -1.0)
    return max(float(signed @ moments @ signed), 0.0)


def correlations(moments: np.ndarray) -> np.ndarray:
    """Correlation of every feature with the label; NaN where there are fewer than two rows or no variance."""
    n, total = moments[0, 0], moments[0]
    spread = np.diag(moments) - total**2 / max(n, 1)
    varied = spread > 1e-12 * np.diag(moments)  # below this a spread is rounding
    shared = moments[:, -1] - total * total[-1] / max(n, 1)
    with np.errstate(invalid="ignore", divide="ignore"):
        r = np.where(varied & varied[-1] & (n >= 2), shared / np.sqrt(spread * spread[-1]), np.nan)
    return np.clip(r[1:-1], -1, 1)


def standardised(moments: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """The moments of the same rows with every feature less its ``mean`` and divided by its ``std``."""
    change = np.eye(len(moments))
    change[0, 1:-1] = -mean / std
    change[range(1, len(mean) + 1), range(1, len(mean) + 1)] = 1 / std
    return change.T @ moments @ change


def descend(train: np.ndarray, held_out: np.ndarray, epochs: int, rate: float) -> tuple[np.ndarray, list[tuple]]:
    """Gradient descent on the mean squared error from zero weights and the mean label as intercept, with all
    rows in every step.  Returns intercept and weights, and per epoch the mean squared error on the training rows
    before the step and on the held-out rows after it."""
    n = max(train[0, 0], 1.0)
    w = np.zeros(len(train) - 1)
    w[0] = train[0, -1] / n
    history = []
    for _ in range(epochs):
        before = squared_error(train, w) / n
        w = w - rate * 2 / n * (train[:-1, :-1] @ w - train[:-1, -1])
        after = float(squared_error(held_out, w) / held_out[0, 0]) if held_out[0, 0] else None
        history.append((float(before), after))
    return w, history
