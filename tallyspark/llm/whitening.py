"""Whiten vectors by their leading principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stage
from tallyspark.llm.vectors import complete, matrix

ROWS_IN_BLOCK = 8192
EXACT = 2.0**62  # larger sums of squares could pass the largest long
SETTLED = 1e-14  # error of a singular value, as a share of the largest


def _blocks(vectors: DataFrame) -> DataFrame:
    """vec_ids and the matrix of many rows in one row each, so that each pass reads them without parsing."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_IN_BLOCK):
                part = batch.slice(at, ROWS_IN_BLOCK)
                values = matrix(part.column(1), len(part)).astype("<i8")
                ids = pa.array([part.column(0).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([values.tobytes()], pa.binary())], names=["ids", "vectors"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return stage(rows.mapInArrow(pack, "ids array<long>, vectors binary"), "vector-blocks")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    for batch in batches:
        for ids, vectors in zip(*batch.columns):
            yield ids, np.frombuffer(vectors.as_py(), "<i8").reshape(len(ids), -1)


def total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the array that ``part`` gives for each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(part(rows) for _, rows in _unpacked(batches))
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["place", "value"])

    sums = blocks.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def bidiagonalise(
    product: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    dims: int,
    basis: list[np.ndarray],
    done: Callable[[np.ndarray, np.ndarray], bool],
) -> tuple[np.ndarray, np.ndarray]:
    """Leading singular values and right vectors of X among the directions outside ``basis``, which grows.

    Golub-Kahan-Lanczos: X v gives the next left vector u, and X'u the next v, both made
    orthogonal to all before them. A left vector has an entry for each row of X, so it's
    kept as the vector w with u = X w. ``product(v, W)`` returns \\|X v\\|^2, (X W)'X v and X'X v in
    one pass over the rows. ``done`` sees the values found so far and how far each may be off.
    Only settled values are returned.
    """
    first, lefts, images, columns, scale = len(basis), [], [], [], 0.0
    v = orthogonal(np.random.default_rng(first).standard_normal(dims), basis)
    while True:
        basis.append(v)
        start, known = np.array(lefts).reshape(-1, dims).T, np.array(images).reshape(-1, dims)
        size, overlap, image = product(v, start)
        w, image = v - start @ overlap, image - known.T @ overlap
        # The same once more against rounding; X'u of all earlier u is known, so no pass is needed.
        again = known @ w
        w, image, overlap = w - start @ again, image - known.T @ again, overlap + again
        alpha = float(np.sqrt(max(w @ image, 0.0)))
        columns.append([*overlap, alpha])
        scale, beta, v = max(scale, float(np.sqrt(size))), 0.0, None
        if alpha > SETTLED * scale:
            lefts.append(w / alpha)
            images.append(image / alpha)
            rest = orthogonal(images[-1] - alpha * basis[-1], basis, unit=False)
            beta = float(np.linalg.norm(rest))
            v = rest / beta if beta > SETTLED * scale else None
        # Bidiagonal but for rounding, which is kept.
        bidiagonal = np.zeros((len(columns), len(columns)))
        for i, column in enumerate(columns):
            bidiagonal[: len(column), i] = column
        left, values, right = np.linalg.svd(bidiagonal)
        errors = beta * np.abs(left[-1])
        if v is None or len(basis) == dims or done(values, errors):
            settled = errors <= SETTLED * scale if len(basis) < dims else errors >= 0
            return values[settled], (right @ np.array(basis[first:]))[settled]


def orthogonal(vector: np.ndarray, basis: list[np.ndarray], unit: bool = True) -> np.ndarray:
    """``vector`` without its parts along ``basis``, taken out twice against rounding."""
    known = np.array(basis).reshape(-1, len(vector))
    for _ in range(2):
        vector = vector - known.T @ (known @ vector)
    return vector / np.linalg.norm(vector) if unit else vector


def components_of(product: Callable, dims: int, wanted: int) -> np.ndarray:
    """The ``wanted`` leading right singular vectors, fewer if X has fewer directions.

    One run from a random start finds one vector for each singular value. Where a value belongs to
    several vectors, the others lie outside all directions tried so far, so further runs
    search there until nothing as large is left.
    """
    basis, values, axes = [], np.zeros(0), np.zeros((0, dims))
    while len(basis) < dims:
        least = values[wanted - 1] if len(values) == wanted else 0.0

        def done(found: np.ndarray, errors: np.ndarray) -> bool:
            if not len(values):
                return len(found) >= wanted and (errors[:wanted] <= SETTLED * found[0]).all()
            return errors[0] <= SETTLED * found[0] or (len(found) >= 10 and found[0] + errors[0] < least)

        more, directions = bidiagonalise(product, dims, basis, done)
        order = np.argsort(-np.concatenate([values, more]), kind="stable")[:wanted]
        largest = more.max(initial=0.0)
        values, axes = np.concatenate([values, more])[order], np.concatenate([axes, directions])[order]
        if largest <= max(least, 1e-12 * values.max(initial=0.0)):
            break
    return axes


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates along the leading principal components, scaled to unit variance.

    ``vectors`` has vec_id and vector (array of long; integers keep sums exact in any order). All
    usable rows set the mean and the covariance, with divisor n. Components are found by passes over the
    centred rows that return one number for each dimension and earlier step; there are at most as
    many passes as dimensions, a few at the end aside, and no covariance matrix is formed.

    Returns per row and component vec_id, component from 1, n (rows used), deviation (sum over dimensions of
    the square of n times the entry less the dimension's sum; null if beyond a long), whitened,
    explained (the component's share of the total variance) and identity_error, the largest
    difference between the covariance of all whitened values and the identity. Components without
    variance are left out. Rows whose vector is null, empty or holds nulls, and those that
    differ in length from most, take no part. Repeated rows count each time; other columns are ignored.
    """
    blocks = _blocks(complete(vectors, "vector"))
    sums = total(blocks, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long")
    n, sums = (int(sums[0]), sums[1:]) if len(sums) else (1, sums)
    dims = len(sums)
    centred = lambda x: (n * x - sums) / n

    def product(v: np.ndarray, lefts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            u = x @ v
            return np.concatenate([[u @ u], (x @ lefts).T @ u, x.T @ u])

        size, *rest = total(blocks, part)
        return size, np.array(rest[:-dims]), np.array(rest[-dims:])

    axes = components_of(product, dims, components)
    square = lambda y: np.concatenate([y.sum(0), (y.T @ y).ravel()])
    spread = total(blocks, lambda x: np.concatenate([[(centred(x) ** 2).sum()], square(centred(x) @ axes.T)])) / n
    variance = spread[0] if dims else 0.0
    # Turned so that the components' own covariance is diagonal to the last digit.
    eigenvalues, turn = np.linalg.eigh(spread[1 + len(axes) :].reshape(len(axes), -1)) if len(axes) else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-eigenvalues) if eigenvalues[i] > 1e-20 * variance]
    eigenvalues, axes = eigenvalues[order], turn[:, order].T @ axes
    scaled = axes.T / np.sqrt(eigenvalues)
    moments = total(blocks, lambda x: square(centred(x) @ scaled)) / n
    k = len(order)
    covariance = moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k])
    identity_error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _unpacked(batches):
            whole = n * x - sums
            deviation, about = (whole**2).sum(1), (whole.astype(float) ** 2).sum(1)
            columns = {
                "vec_id": ids.values.take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "deviation": pa.array(np.repeat(deviation, k), mask=np.repeat(about > EXACT, k)),
                "whitened": pa.array((centred(x) @ scaled).ravel()),
                "explained": pa.array(np.tile(eigenvalues / variance, len(x))),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    found = blocks.mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(identity_error).alias("identity_error")
    )
