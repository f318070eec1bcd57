"""Embedding whitening: leading components with unit variance and no correlation.

The covariance is a sum over tasks of centred outer products.  The driver turns
this one small matrix into a tridiagonal one by Householder reflections, brackets
its leading eigenvalues by Sturm counts, and finds their vectors by inverse
iteration, kept orthogonal inside clusters of close eigenvalues.  Every vector is
then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import stored

GRID = 256  # steps per unit to which entries are rounded down, so that sums are exact
COMPONENTS = 4
SUMS = 16  # partial sums that reach the driver
ROWS = 4096
EPS = np.finfo(float).eps


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, beside, turn)`` with ``turn.T @ matrix @ turn`` tridiagonal, for a symmetric ``matrix``."""
    a, size = np.array(matrix, float), len(matrix)
    turn = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            turn[:, k + 1:] -= 2 * np.outer(turn[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), turn


def below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of the tridiagonal matrix are less than each value of ``at``."""
    least = EPS * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    count, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - at - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues, falling, by bisection."""
    around = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = (np.full(many, edge) for edge in ((diagonal - around).min(), (diagonal + around).max()))
    wanted = len(diagonal) - np.arange(many)  # as many eigenvalues are at most this one
    for _ in range(110):
        middle = (low + high) / 2
        less = below(diagonal, beside, middle) >= wanted
        low, high = np.where(less, low, middle), np.where(less, middle, high)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns for falling eigenvalues of the tridiagonal matrix."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm, rng = np.abs(matrix).sum(1).max(), np.random.default_rng(0)
    found = np.empty((len(diagonal), len(values)))
    for i, value in enumerate(values):
        close = [j for j in range(i) if values[j] - value <= 1e-3 * norm]
        shifted = matrix - (value + (i + 1) * 4 * EPS * norm) * np.eye(len(diagonal))
        vector = rng.standard_normal(len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):  # once more removes what rounding left
                vector -= found[:, close] @ (found[:, close].T @ vector)
        found[:, i] = vector / np.linalg.norm(vector)
    return found


@dataclass
class Whitening:
    """Sums and components of the different vectors that a whitening is fitted to."""

    n: int
    sums: np.ndarray  # by dimension, in steps of the grid
    components: np.ndarray  # unit eigenvectors as columns
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of vectors in steps of the grid."""
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times ``n ** 2``; None where a 64-bit number can't hold it."""
        most = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if x.shape[1] * most ** 2 < 2 ** 63:
            return ((self.n * x - self.sums) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return [value if value < 2 ** 63 else None for value in exact]


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, grid: int) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps of the grid, of the rows whose vector is there and finite."""

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    entries = F.col("entries")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("entries"))
    return rows.where(entries.isNotNull() & (F.size(entries) > 0) & F.forall(entries, finite)).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * grid)).alias("x"))


def total(fit_list: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of ``add`` over all vectors of ``fit_list``, taken in blocks.

    Each task sends one sum; these are added in ``SUMS`` tasks before they reach the driver.
    """

    def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [add(np.stack(batch["x"].iloc[at:at + ROWS])) for batch in batches for at in range(0, len(batch), ROWS)]
        if sums:
            yield pd.DataFrame({"part": [sum(sums).tobytes()]})

    def of_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for batch in batches:
            for part in batch["part"]:
                one = np.frombuffer(part, kind)
                whole = one if whole is None else whole + one
        if whole is not None:
            yield pd.DataFrame({"part": [whole.tobytes()]})

    parts = fit_list.select("x").mapInPandas(of_blocks, "part binary").repartition(SUMS).mapInPandas(of_parts, "part binary")
    return sum(np.frombuffer(r["part"], kind) for r in parts.collect())


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, components: int = COMPONENTS,
        grid: int = GRID) -> Whitening | None:
    """Fit up to ``components`` components to the different vectors of a table.

    Repeated vectors count once.  Vectors that are null or have null or
    non-finite entries are left out, and so are those of another length than
    most (of equally common lengths, the larger one counts).  Directions without
    any variance give no component; without any variance at all, or without
    vectors, the result is None.
    """
    found = stored(on_grid(vectors, id_col, vector_col, grid).select("x").distinct(), "fit-list")
    lengths = found.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return None
    size, n = lengths["d"], lengths["count"]
    found = found.where(F.size("x") == size)
    sums = total(found, lambda x: x.sum(0), np.int64)
    mean = sums / n

    def outer(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = total(found, outer, np.float64).reshape(size, size) / n
    diagonal, beside, turn = householder(covariance)
    values = leading_eigenvalues(diagonal, beside, min(components, size))
    values = values[values > size * EPS * max(values[0], 0)]
    if not len(values):
        return None
    found_vectors = turn @ eigenvectors(diagonal, beside, values)
    signs = np.sign(found_vectors[np.abs(found_vectors).argmax(0), np.arange(len(values))])  # the largest entry is positive
    model = Whitening(n, sums, found_vectors * signs, values, float(np.trace(covariance)))

    def whitened(x: np.ndarray) -> np.ndarray:
        out = model.project(x)
        return np.concatenate([out.sum(0), (out.T @ out).ravel()])

    seen = total(found, whitened, np.float64) / n
    means, products = seen[:len(values)], seen[len(values):].reshape(len(values), -1)
    model.identity_error = float(np.abs(products - np.outer(means, means) - np.eye(len(values))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding", *,
           grid: int = GRID) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (an array, one entry for each component) of every complete vector.

    Rows that :func:`fit` leaves out are left out here too; without a model there are none.
    """
    rows = on_grid(vectors, id_col, vector_col, grid)
    if model is None:
        return rows.limit(0).select("vec_id", F.lit(0).cast("bigint").alias("deviation"), F.array(F.lit(0.0)).alias("whitened"))

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def projected(x: pd.Series) -> pd.DataFrame:
        deviation, whitened = [], []
        for at in range(0, len(x), ROWS):
            block = np.stack(x.iloc[at:at + ROWS])
            deviation += model.deviations(block)
            whitened += list(model.project(block))
        return pd.DataFrame({"deviation": pd.Series(deviation, dtype="Int64"), "whitened": pd.Series(whitened, dtype=object)})

    return rows.where(F.size("x") == len(model.sums)).select("vec_id", projected("x").alias("p")).select("vec_id", "p.*")
