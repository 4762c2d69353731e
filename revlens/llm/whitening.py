"""Whitening of embeddings: their leading principal components, each of variance one.

The components are eigenvectors of the covariance of all distinct vectors, found
by the Jacobi-Davidson method.  The covariance itself is never formed.  Spark
multiplies it with a few vectors at a time, as sums over centred rows; everything
else works on a basis of a few dozen vectors:

* Rayleigh-Ritz in that basis gives approximate eigenvectors and their residuals;
* a vector whose residual has reached double precision is locked and leaves the basis;
* for each of the others a correction equation, projected off the vectors found so
  far, is solved roughly by MINRES, and its solution joins the basis.  All equations
  take their steps together, so that one pass over the rows serves them all.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read, stored
from revlens.session import persisted

COMPONENTS = 4
SCALE = 256
BLOCK_BYTES = 4 << 20
# However many rows there are, the driver adds up the sums of so many tasks at most.
MOST_TASKS = 4096
INNER_STEPS = 12
MOST_ROUNDS = 100
_LONG = 1 << 63


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, x``: vectors in whole steps of ``1 / scale``, whose sums are exact.

    Rows whose vector is null or holds null, NaN or infinite entries are left
    out.  Vectors shorter than the longest go on with zeros.
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = rows.filter(F.col("v").isNotNull() & F.forall("v", finite))
    size = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    steps = F.transform("v", lambda c: F.floor(c * scale))
    return rows.select("vec_id", F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v"))).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _largest(x: np.ndarray) -> int:
    """No entry of ``x`` is farther from zero."""
    return 2 * int(np.abs(x.astype(float)).max(initial=0))


def exact_sums(x: np.ndarray) -> np.ndarray:
    """The sum of each column, as Python integers."""
    fits = _largest(x) * len(x) < _LONG
    return x.astype(np.int64 if fits else object).sum(0).astype(object)


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the sum of squares of ``n * x - sums``; None if it takes more than 64 bits."""
    reach = n * _largest(x) + max((abs(s) for s in sums), default=0)
    kind = np.int64 if x.shape[1] * reach * reach < _LONG else object
    away = n * x.astype(kind) - sums.astype(kind)
    return [int(d) if d < _LONG else None for d in (away * away).sum(1)]


class Vectors:
    """All distinct vectors in blocks, with their number and exact sums."""

    def __init__(self, blocks: DataFrame, dim: int):
        self.blocks, self.dim = blocks, dim
        self.n = self.added(lambda x: len(x), 0)
        self.sums = self.added(exact_sums, np.zeros(dim, object))
        self.mean = np.array([s / self.n for s in self.sums], float) if self.n else np.zeros(dim)

    def added(self, f: Callable[[np.ndarray], object], nothing):
        """The sum of ``f`` over all blocks."""
        dim = self.dim

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = nothing
            for batch in batches:
                for block in batch.column(0):
                    total = total + f(np.frombuffer(block.as_py(), "<i8").reshape(-1, dim))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["total"])

        parts = self.blocks.coalesce(MOST_TASKS).mapInArrow(add, "total binary").collect()
        return sum((pickle.loads(p.total) for p in parts), nothing)

    def times(self, u: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``u``."""
        mean = self.mean

        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ u)

        return self.added(product, np.zeros(u.shape)) / self.n

    def variance(self) -> float:
        """The trace of the covariance."""
        mean = self.mean
        return float(self.added(lambda x: ((x - mean) ** 2).sum(), 0.0)) / self.n


def distinct_vectors(whole: DataFrame) -> DataFrame:
    """Blocks of the distinct ``x``, as bytes."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0)).astype("<i8")
            step = max(1, BLOCK_BYTES // max(1, 8 * x.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i : i + step].tobytes() for i in range(0, len(x), step)], pa.binary())], ["block"])

    return stored(whole.select("x").distinct().mapInArrow(block, "block binary"))


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Solves one symmetric system for each column of ``b``, all in step.

    ``apply`` takes a column for each system and multiplies it by its matrix.
    Ends after ``steps``, or when every residual is ``enough`` times its start.
    """
    norm = lambda a: np.sqrt((a * a).sum(0))
    divide = lambda a, by: np.divide(a, by, out=np.zeros(np.broadcast_shapes(np.shape(a), np.shape(by))), where=by > 0)
    x, before, w1, w2 = (np.zeros_like(b) for _ in range(4))
    beta = left = start = norm(b)
    v = divide(b, beta)
    c1, c2, s1, s2 = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        av = apply(v)
        alpha = (v * av).sum(0)
        following = av - alpha * v - beta * before
        size = norm(following)
        size = np.where(size > 1e-14 * norm(av), size, 0)
        # the rotations that keep the tridiagonal system triangular; c2, s2 are the last, c1, s1 the one before
        diagonal = c2 * alpha - c1 * s2 * beta
        radius = np.hypot(diagonal, size)
        above, far_above = s2 * alpha + c1 * c2 * beta, s1 * beta
        w1, w2 = w2, divide(v - far_above * w1 - above * w2, radius)
        c1, s1, c2, s2 = c2, s2, divide(diagonal, radius), divide(size, radius)
        x += c2 * left * w2
        left = -s2 * left
        before, v, beta = v, divide(following, size), size
        if (np.abs(left) <= enough * start).all():
            break
    return x


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Directions that ``new`` adds to the bases, each of length one."""
    found = np.zeros((len(new), 0))
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):  # once more after rounding
            for basis in (*bases, found):
                column = column - basis @ (basis.T @ column)
        if np.linalg.norm(column) > 1e-10 * size > 0:
            found = np.column_stack([found, column / np.linalg.norm(column)])
    return found


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], dim: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric, nowhere negative matrix, falling, and their vectors as columns.

    ``times`` multiplies the matrix with columns.  Vectors are as exact as the
    products are; fewer than ``k`` come back where ``dim`` is smaller.
    """
    k = min(k, dim)
    rng = np.random.default_rng(0)
    locked, values = np.zeros((dim, 0)), []
    basis = _orthonormal(rng.standard_normal((dim, min(dim, 3 * k))))
    image = times(basis)
    for _ in range(MOST_ROUNDS):
        ritz, s = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        order = np.argsort(-ritz)
        ritz, basis, image = ritz[order], basis @ s[:, order], image @ s[:, order]
        wanted = k - len(values)
        residual = image - basis * ritz
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        whole = basis.shape[1] + len(values) == dim  # nothing is left to search
        precise = 4 * np.finfo(float).eps * np.sqrt(dim) * max([*values, ritz[0]])
        done = 0
        while done < wanted and (whole or size[done] <= precise):
            done += 1
        locked, values = np.column_stack([locked, basis[:, :done]]), [*values, *ritz[:done]]
        basis, image, ritz, residual = basis[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if len(values) == k:
            order = np.argsort(-np.array(values))
            return np.array(values)[order], locked[:, order]
        open_ones = slice(0, wanted - done)
        known = np.column_stack([locked, basis[:, open_ones]])
        away = lambda a: a - known @ (known.T @ a)
        shifted = lambda a: away(times(away(a)) - ritz[open_ones] * away(a))
        correction = minres(shifted, -away(residual[:, open_ones]), INNER_STEPS, 0.01)
        if basis.shape[1] > 10 * k:
            basis, image = basis[:, : 3 * k], image[:, : 3 * k]
        new = _orthonormal(correction, locked, basis)
        if not new.shape[1]:
            new = _orthonormal(rng.standard_normal((dim, 1)), locked, basis)
        basis, image = np.column_stack([basis, new]), np.column_stack([image, times(new)])
    raise ArithmeticError(f"no double precision after {MOST_ROUNDS} rounds")


def whiten(embeddings: DataFrame, k: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, whitened, deviation, n, explained, identity_error``: one row per usable vector.

    ``whitened`` holds its place on each of the ``k`` leading components, over the
    component's deviation.  ``deviation`` is the exact squared distance from the
    mean times n squared, n being the number of distinct vectors (null if it
    needs more than 64 bits).  ``explained`` is each component's share of the
    variance, ``identity_error`` how far the covariance of ``whitened`` is from
    the identity at most.  Components without variance are left out.  Vectors
    are taken as :func:`whole_vectors` gives them; repeated rows weigh nothing.
    """
    whole = whole_vectors(embeddings, id_col, vector_col, scale)
    first = whole.select(F.size("x")).first()
    dim = first[0] if first else 0
    with persisted(distinct_vectors(whole)) as blocks:
        fit = Vectors(blocks, dim)
        values, vectors, variance, error = np.zeros(0), np.zeros((dim, 0)), 0.0, 0.0
        if fit.n and dim:
            variance = fit.variance()
            if variance:
                values, vectors = leading_eigenvectors(fit.times, dim, k)
                real = values > dim * np.finfo(float).eps * variance
                values, vectors = values[real], vectors[:, real]
        n, sums, mean, axes = fit.n, fit.sums, fit.mean, vectors / np.sqrt(values)
        if len(values):
            centre = fit.added(lambda x: ((x - mean) @ axes).sum(0), np.zeros(len(values))) / n

            def spread(x: np.ndarray) -> np.ndarray:
                w = (x - mean) @ axes - centre
                return w.T @ w

            error = float(np.abs(fit.added(spread, np.zeros((len(values),) * 2)) / n - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            white = ((x - mean) @ axes).tolist()
            squares = exact_deviations(x, n, sums)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(white, pa.list_(pa.float64())), pa.array(squares, pa.int64())], ["vec_id", "whitened", "deviation"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    placed = whole.mapInArrow(place, f"vec_id {kind}, whitened array<double>, deviation long")
    shares = F.lit([float(v / variance) for v in values]).cast("array<double>")
    return placed.select("*", F.lit(n).cast("long").alias("n"), shares.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(embeddings: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, numbered from 1."""
    rows = whiten(embeddings, k).select("*", F.posexplode("whitened").alias("i", "place"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", F.col("place").alias("whitened"),
        F.get("explained", F.col("i")).alias("explained"), "identity_error",
    )


def whitened_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitened_components(read(spark, tables_dir, "embeddings"))
